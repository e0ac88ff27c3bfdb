"""Column expressions shared by the dimension operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versiontrail.spec import DimensionSpec

# A key given as text is valid when, after trimming, it is 1 to 18 ASCII
# digits; 18 digits always fit in a bigint.
KEY_DIGITS = r"\A[0-9]{1,18}\z"


def parse_key(text: Column, trim: str = " \t") -> Column:
    """The bigint value of a text key, or null when it is not 1-18 ASCII digits.

    Leading zeros are ignored; anything else (letters, signs, non-ASCII digits,
    empty text) gives null.  The regular expression guards the cast, so the
    cast can never fail under ANSI mode.
    """
    trimmed = F.btrim(text, F.lit(trim))
    return F.when(trimmed.rlike(KEY_DIGITS), trimmed.cast(T.LongType()))


def with_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Append ``suffix`` to every column name (one projection)."""
    return df.select([F.col(f"`{c}`").alias(c + suffix) for c in df.columns])


def strip_suffix(df: DataFrame, suffix: str, columns: list[str]) -> DataFrame:
    """Project ``columns`` back out of suffixed names, removing only a trailing suffix."""
    return df.select([F.col(f"`{c}{suffix}`").alias(c) for c in columns])


def stamp_open(df: DataFrame, spec: DimensionSpec, as_of: str) -> DataFrame:
    """Mark rows as versions opened at ``as_of`` and still valid."""
    return df.withColumns(
        {
            spec.valid_from: F.lit(as_of),
            spec.valid_to: F.lit(spec.open_end),
            spec.flag: F.lit(True),
        }
    )


def stamp_closed(df: DataFrame, spec: DimensionSpec, as_of: str) -> DataFrame:
    """Close versions at ``as_of``; every other column is left alone."""
    return df.withColumns({spec.valid_to: F.lit(as_of), spec.flag: F.lit(False)})


def fingerprint(cols: list[str]) -> Column:
    """Lower-case hex MD5 of the columns' text joined with no separator, nulls skipped.

    With no columns it is the MD5 of the empty string.
    """
    if not cols:
        return F.md5(F.lit(""))
    return F.md5(F.concat_ws("", *[F.col(f"`{c}`").cast("string") for c in cols]))


def values_equal(left: Column, right: Column, dtype: T.DataType) -> Column:
    """Null-safe equality: null equals only null; text compares exactly.

    Arrays compare element by element in order, structs field by field.  Maps
    have no equality in Spark, so their entries are sorted and compared.
    """
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(left)).eqNullSafe(F.array_sort(F.map_entries(right)))
    return left.eqNullSafe(right)


def rows_equal(pairs: list[tuple[Column, Column, T.DataType]]) -> Column:
    """True when every pair is equal in the sense of `values_equal`."""
    cond = F.lit(True)
    for left, right, dtype in pairs:
        cond = cond & values_equal(left, right, dtype)
    return cond


def as_of_text(value) -> str:
    """Render a load time as validity text; accepts text or a datetime."""
    if hasattr(value, "strftime"):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    return str(value)
