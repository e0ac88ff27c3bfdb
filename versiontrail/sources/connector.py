"""Tables behind a named Spark data source, such as a cloud warehouse connector.

The store is configured by a format name and options and passes them to Spark untouched; the
option naming the table (``table`` for warehouse connectors, ``path`` for file formats,
``dbtable`` for JDBC) is the one the store varies.  A replacement is atomic in one of three ways:

- A table of a Spark catalog (``catalog=True``) is replaced by ``writeTo(...).createOrReplace()``.
- Files addressed by ``path`` are written to a folder beside the table, and two renames switch
  over.  A process killed between them leaves both folders; `ConnectorStore.recover`, which every
  read and replacement starts with, then completes the switch.
- Any other source gets the rows from a staging table in one overwrite of its own.

Credentials are never logged: `ConnectorStore.describe` masks secret options.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from versiontrail.sources.files import list_names, path_exists, rename

SECRET_HINTS = ("password", "secret", "token", "credential", "key")


#: Names of the folders beside a table while it is being replaced; both end in the same random part.
NEXT, PREVIOUS = "__next-", "__previous-"


@dataclass
class ConnectorStore:
    spark: SparkSession
    format: str
    table: str
    table_option: str = "table"
    options: dict = field(default_factory=dict)
    write_options: dict = field(default_factory=dict)
    staging_suffix: str = "__staging"
    catalog: bool = False

    def _reader(self, table: str):
        return self.spark.read.format(self.format).options(**self.options).option(
            self.table_option, table
        )

    def read(self) -> DataFrame:
        """The whole table; a missing table is an error, not an empty result."""
        if self.catalog:
            return self.spark.read.options(**self.options).table(self.table)
        self.recover()
        return self._reader(self.table).load()

    def query(self, sql: str, query_option: str = "query") -> DataFrame:
        """Rows of ``sql`` evaluated by the source itself."""
        return self.spark.read.format(self.format).options(**self.options).option(
            query_option, sql
        ).load()

    def _write(self, df: DataFrame, table: str) -> None:
        (
            df.write.format(self.format)
            .options(**self.options)
            .options(**self.write_options)
            .option(self.table_option, table)
            .mode("overwrite")
            .save()
        )

    @property
    def staging_table(self) -> str:
        return self.table + self.staging_suffix

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table with ``df``, or create it.

        ``df`` may be computed from the target itself: it is completely written before the
        target is touched.  If this process fails or is killed at any point, the next read
        finds all of the old rows or all of the new ones.
        """
        if self.catalog:
            df.writeTo(self.table).using(self.format).options(**self.write_options).createOrReplace()
        elif self.table_option == "path":
            self.recover()
            name = uuid.uuid4().hex
            self._write(df, self.table + NEXT + name)
            self._switch(name)
        else:
            self._write(df, self.staging_table)
            self._write(self._reader(self.staging_table).load(), self.table)

    def _switch(self, name: str) -> None:
        """Put the new folder in the table's place.  The old one keeps its new name until its owner removes it."""
        if path_exists(self.spark, self.table):
            self._rename(self.table, self.table + PREVIOUS + name)
        self._rename(self.table + NEXT + name, self.table)

    def _rename(self, path: str, new_path: str) -> None:
        rename(self.spark, path, new_path)

    def recover(self) -> None:
        """Finish a replacement that stopped halfway.

        Only a table moved away leaves its place empty, and its new folder was complete by then.
        New folders of replacements that never got so far are left alone.
        """
        if self.table_option != "path" or path_exists(self.spark, self.table):
            return
        folder, _, table = self.table.rstrip("/").rpartition("/")
        beside = set(list_names(self.spark, folder)) if folder else set()
        for previous in beside:
            name = previous.removeprefix(table + PREVIOUS)
            if name != previous and table + NEXT + name in beside:
                self._rename(self.table + NEXT + name, self.table)
                return

    def describe(self) -> dict:
        """Format and options with secret values masked, for logs."""
        opts = {**self.options, **self.write_options, self.table_option: self.table}
        return {
            "format": self.format,
            "options": {
                k: ("***" if any(h in k.lower() for h in SECRET_HINTS) else v)
                for k, v in opts.items()
            },
        }


def store_exists(store: ConnectorStore, listing: DataFrame | None = None, schema: str | None = None) -> bool:
    """Ask the store whether its table exists.

    With a table listing (``information_schema.tables`` read through the same
    source) the listing decides; path-addressed sources are asked of their
    file system; Spark's own tables of the session catalog.  Any other store is an
    error without a listing, and an unreadable one always: neither is taken for a missing table.
    A name qualified by a project and schema is looked up by its last two parts.
    """
    if listing is not None:
        from versiontrail.sources.catalog import exists

        *_, named_schema, name = [schema or "", *store.table.replace("`", "").split(".")]
        return exists(listing, named_schema, name)
    if store.table_option == "path":
        store.recover()
        return path_exists(store.spark, store.table)
    if store.catalog or store.format in ("parquet", "orc", "csv", "json", "delta", "iceberg"):
        return bool(store.spark.catalog.tableExists(store.table))
    raise ValueError(f"whether {store.table} exists can only be told from a table listing of {store.format}")
