"""Database tables over JDBC: balanced parallel reads, query pushdown, replacement in one transaction.

A plain JDBC read runs in one task.  `JdbcStore.read` spreads it over ranges of a numeric column;
Spark makes the first and last range open-ended, so bounds only affect balance, never which rows
arrive.  Where values are skewed or not numeric, `JdbcStore.read_balanced` asks the database for cut
points that hold equally many rows and reads one range per task.

`JdbcStore.overwrite` never touches the target until every row has arrived: tasks write to a
staging table in parallel, its rows are counted, and then the database swaps the two tables in one
transaction.  Rows computed from the target itself are safe, and a process killed at any
point leaves the old rows or the new ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from versiontrail.sources.catalog import exists as listing_exists


def sql_literal(value) -> str:
    """A number, text, date or time as databases write it."""
    if isinstance(value, (int, float, Decimal)) and not isinstance(value, bool):
        return str(value)
    if isinstance(value, (str, dt.date)):
        return "'" + str(value).replace("'", "''") + "'"
    raise TypeError(f"no range starts at {value!r}")


def range_predicates(column: str, cuts: Sequence) -> list[str]:
    """Conditions that each row meets exactly one of: the rows below the first cut, between cuts, and from the last one on.

    Rows whose column is null belong to the first range.  Repeated cuts count once, and their order does not matter.
    """
    cuts = sorted({c for c in cuts if c is not None})
    if not cuts:
        return ["1 = 1"]
    named = [sql_literal(c) for c in cuts]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(named, named[1:])]
    return [f"{column} < {named[0]} OR {column} IS NULL", *between, f"{column} >= {named[-1]}"]


@dataclass
class JdbcStore:
    """One table of a database.  ``table`` may be qualified by its schema."""

    spark: SparkSession
    url: str
    table: str
    driver: str | None = None
    properties: dict = field(default_factory=dict)
    staging_suffix: str = "_staging"
    previous_suffix: str = "_previous"
    fetchsize: int = 10_000
    batchsize: int = 10_000

    def _options(self) -> dict:
        opts = {"url": self.url, "fetchsize": str(self.fetchsize), **self.properties}
        if self.driver:
            opts["driver"] = self.driver
        return opts

    def _load(self, options: dict) -> DataFrame:
        return self.spark.read.format("jdbc").options(**options).load()

    # Reading ----------------------------------------------------------------

    def read_options(
        self,
        table: str | None = None,
        partition_column: str | None = None,
        lower: int | None = None,
        upper: int | None = None,
        num_partitions: int | None = None,
    ) -> dict:
        opts = {**self._options(), "dbtable": table or self.table}
        if partition_column is not None:
            if lower is None or upper is None or not num_partitions:
                raise ValueError("a range read needs lower, upper and num_partitions")
            opts.update(
                partitionColumn=partition_column,
                lowerBound=str(lower),
                upperBound=str(upper),
                numPartitions=str(num_partitions),
            )
        return opts

    def read(
        self,
        partition_column: str | None = None,
        lower: int | None = None,
        upper: int | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """The whole table, optionally read as ranges of equal width of ``partition_column``."""
        return self._load(self.read_options(None, partition_column, lower, upper, num_partitions))

    def query_options(self, sql: str) -> dict:
        return {**self._options(), "query": sql}

    def query(self, sql: str) -> DataFrame:
        """Rows of ``sql`` evaluated by the database; only its result is transferred."""
        return self._load(self.query_options(sql))

    def bounds(self, column: str) -> tuple[int, int]:
        """Smallest and largest value of ``column``, evaluated by the database."""
        row = self.query(f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self.table}").first()
        return int(row[0] or 0), int(row[1] or 0)

    def cut_query(self, column: str, ranges: int) -> str:
        """The SQL that gives the first value of each of ``ranges`` equally large parts of the table."""
        tiles = f"SELECT {column} AS v, NTILE({ranges}) OVER (ORDER BY {column}) AS tile FROM {self.table} WHERE {column} IS NOT NULL"
        return f"SELECT tile, MIN(v) AS cut FROM ({tiles}) tiles GROUP BY tile"

    def read_balanced(self, column: str, ranges: int) -> DataFrame:
        """The whole table, read as ranges of ``column`` that hold about equally many rows.

        The column may be a number, text, date or time.  One value that fills several ranges makes one of them.
        """
        cuts = [r["cut"] for r in self.query(self.cut_query(column, ranges)).collect() if r["tile"] > 1]
        options = self._options()
        url = options.pop("url")
        return self.spark.read.jdbc(url, self.table, predicates=range_predicates(column, cuts), properties=options)

    def exists(self, schema: str, name: str) -> bool:
        """Whether ``schema.name`` is a base table, from ``information_schema.tables``."""
        listing = self._load(self.read_options("information_schema.tables")).select("table_schema", "table_name", "table_type")
        return listing_exists(listing, schema, name)

    # Replacing --------------------------------------------------------------

    @property
    def staging_table(self) -> str:
        return self.table + self.staging_suffix

    def write_options(self, table: str, num_partitions: int | None = None) -> dict:
        opts = {**self._options(), "dbtable": table, "batchsize": str(self.batchsize)}
        return opts | ({"numPartitions": str(num_partitions)} if num_partitions else {})

    def _write(self, df: DataFrame, table: str, num_partitions: int | None) -> None:
        df.write.format("jdbc").options(**self.write_options(table, num_partitions)).mode("overwrite").save()

    def swap_statements(self, replace: bool = True) -> list[str]:
        """What puts the staging table in the target's place; with ``replace``, the target is there and goes.

        New names carry no schema: a renamed table stays in its own.  For databases with another syntax, override this.
        """
        name = self.table.rsplit(".", 1)[-1]
        take_place = f"ALTER TABLE {self.staging_table} RENAME TO {name}"
        if not replace:
            return [take_place]
        previous = self.table + self.previous_suffix
        return [f"ALTER TABLE {self.table} RENAME TO {name}{self.previous_suffix}", take_place, f"DROP TABLE {previous}"]

    def run_in_transaction(self, statements: list[str]) -> None:
        """Run statements over one connection; all of them take effect or none."""
        jvm = self.spark.sparkContext._jvm
        if self.driver:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(self.driver)
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, str(value))
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            for sql in statements:
                statement.executeUpdate(sql)
            connection.commit()
        finally:
            connection.close()  # rolls back what was not committed

    def overwrite(self, df: DataFrame, exists: bool, num_partitions: int | None = None) -> int:
        """Replace the table by ``df``, or create it; returns the row count.

        ``exists`` comes from the table listing (`exists`).  Up to ``num_partitions`` tasks write at a time.
        Grants and indexes belong to the replaced table; recreate them in `swap_statements` if it had any.
        """
        self._write(df, self.staging_table, num_partitions)
        rows = int(self.query(f"SELECT COUNT(*) AS n FROM {self.staging_table}").first()[0])
        self.run_in_transaction(self.swap_statements(replace=exists))
        return rows
