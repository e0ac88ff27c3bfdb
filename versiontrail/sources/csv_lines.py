"""Raw CSV deliveries stored one physical line per row.

Parsing is per line with built-in expressions, so a delivery of any size is
split across tasks like any table.  Per file, one trailing carriage return is
removed from every line and a byte-order mark from line 1; line 1 is a header
when it then equals the expected header exactly.  Fields split at commas
outside double quotes; inside quotes a comma is text and ``""`` is one quote.
An empty unquoted field is null and an empty quoted field is the empty
string; nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versiontrail.functions.columns import parse_key
from versiontrail.operators.changes import q

# One field with the comma before it: text outside quotes, which ends at a comma, and
# quoted runs, in which a comma is text.  A last quote without a partner is text too.  Every
# match takes a comma, so an empty field is never skipped, and the possessive runs keep
# the matcher's stack flat however long a field is.
FIELD = ',([^",]*+(?:"[^"]*+"[^",]*+)*+(?:"[^,]*+)?+)'
# A field that is one quoted run; quotes within it are doubled.
QUOTED = '^"[^"]*+(?:""[^"]*+)*+"\\z'
# The byte-order mark U+FEFF that some editors put before line 1.
BOM = "\ufeff"


def split_fields(text: Column) -> Column:
    """Array of the line's fields, unquoted; empty unquoted fields are null."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), 1)
    return F.transform(tokens, _unquote)


def _unquote(f: Column) -> Column:
    quoted = f.rlike(QUOTED)
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).when(f == F.lit(""), F.lit(None)).otherwise(f)


def scan_lines(
    lines: DataFrame,
    columns: list[str],
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per data line with ``n_fields`` and the first ``columns`` as text.

    Header lines and empty lines give no row.
    """
    keep = keep or []
    header = ",".join(columns)
    text = lines.withColumn(
        "__text",
        F.when(
            q(line_col).endswith("\r"),
            F.expr(f"substring(`{line_col}`, 1, length(`{line_col}`) - 1)"),
        ).otherwise(q(line_col)),
    )
    text = text.withColumn(
        "__text",
        F.when(
            (q(line_no_col) == 1) & q("__text").startswith(BOM), F.expr("substring(__text, 2)")
        ).otherwise(q("__text")),
    )
    data = text.where(
        (q("__text") != F.lit(""))
        & ~((q(line_no_col) == 1) & (q("__text") == F.lit(header)))
    )
    fields = data.withColumn("__f", split_fields(q("__text")))
    return fields.select(
        q(file_col),
        q(line_no_col),
        *[q(c) for c in keep],
        F.size("__f").cast("int").alias("n_fields"),
        *[F.try_element_at(q("__f"), F.lit(i + 1)).alias(c) for i, c in enumerate(columns)],
        q("__text"),
        q(line_col).alias("__line"),
    )


def ingest_lines(
    lines: DataFrame,
    columns: list[str],
    key: str,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    keep: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines of a CSV delivery.

    A line is valid with exactly ``len(columns)`` fields and a ``key`` of 1 to
    18 ASCII digits after trimming spaces.  Valid lines repeated within a file
    count once, at their smallest line number.  Returns ``(rows, quarantine)``;
    the quarantine holds file name, line number, text and reason.
    """
    keep = keep or []
    scanned = scan_lines(lines, columns, file_col, line_no_col, keep=keep)
    parsed_key = parse_key(q(key), " ")
    ok_count = q("n_fields") == F.lit(len(columns))
    valid = ok_count & parsed_key.isNotNull()
    reason = F.when(~ok_count, F.lit("field_count")).otherwise(F.lit("bad_key"))
    quarantine = scanned.where(~valid).select(
        q(file_col), q(line_no_col), *[q(c) for c in keep], q("__line").alias("line"), reason.alias("reason")
    )
    # Equal text parses to equal fields, so one aggregate keeps the first line
    # of every repeated text and carries its fields along.
    good = scanned.where(valid).withColumn(key, parsed_key)
    rows = good.groupBy(q(file_col), q("__text")).agg(
        F.min(q(line_no_col)).alias(line_no_col),
        *[F.first(q(c)).alias(c) for c in keep + columns],
    )
    rows = rows.select(q(file_col), q(line_no_col), *[q(c) for c in keep], *[q(c) for c in columns])
    return rows, quarantine
