"""File stores: plain tables, headed CSV, and a versioned history folder.

`VersionedFolder` is how a history is published safely to files.  Each new
history is first written completely to its own staging folder, then a
manifest with its row count is written next to it.  Publishing writes the
commit marker ``_commits/<n>``, which names the staged folder, with an
atomic create-if-absent.  Readers take the newest committed version, so they
see the old history or the new one, never a half-written one.  Two writers
racing for the same version number cannot both win: the loser gets
`ConcurrentPublish` and can rebase onto the new version.  Nothing is moved
or deleted; older versions stay until their owner removes them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet; an existing folder is an error unless ``mode`` says otherwise."""
    df.write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# Headed CSV -----------------------------------------------------------------

# Writer and reader agree on these so that a round trip is exact: quotes are
# doubled inside quoted fields, fields may hold line breaks, and spaces are
# kept.  A null is written as an empty unquoted field and the empty string as
# a quoted empty field.  When reading, the parser hands back its null marker
# only for an empty unquoted field, so a marker no text field equals keeps
# the two apart.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
CSV_NULL_MARKER = "\u0000versiontrail-null\u0000"
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": CSV_NULL_MARKER,
    "emptyValue": "",
}


def read_csv_snapshot(
    spark: SparkSession, path: str, columns: list[str], header: bool = True
) -> DataFrame:
    """A snapshot delivered as CSV files, every column read as text.

    With ``header`` the first line of each file names the columns and is
    skipped; without it the lines are data and ``columns`` names them.  Nothing
    is inferred, so a key such as ``0007`` keeps its text for strict parsing.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("header", "true" if header else "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def csv_export(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` to a folder as headed CSV files; an existing folder is an error unless ``replace`` is asked for."""
    df.write.mode("overwrite" if replace else "errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def csv_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files written by `csv_export`, with the given column types."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


# Hadoop file system access through the session's JVM --------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Give a file or folder a new name in one step; the new name must be free."""
    fs, p, jvm = _fs(spark, path)
    if path_exists(spark, new_path) or not fs.rename(p, jvm.org.apache.hadoop.fs.Path(new_path)):
        raise OSError(f"{path} cannot be renamed to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


class ConcurrentPublish(RuntimeError):
    """Another writer committed the version this writer tried to commit."""


def create_exclusive(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text`` unless it exists; False when it already did.

    The text is written under another name first and then takes its own in one step, so a
    reader finds it whole or not at all, even if this writer stops in between.
    """
    fs, p, jvm = _fs(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}-{uuid.uuid4().hex}")
    write_text(spark, draft.toString(), text)
    try:
        if fs.getUri().getScheme() == "file":  # a local rename would replace the file; a link never does
            local = lambda x: jvm.java.io.File(x.toUri().getPath()).toPath()
            jvm.java.nio.file.Files.createLink(local(p), local(draft))
        else:
            options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), fs.getConf()).rename(draft, p, options)
            return True
    except Exception as e:
        if "FileAlreadyExists" not in str(e) and not fs.exists(p):
            raise
        fs.delete(draft, False)
        return False
    fs.delete(draft, False)
    return True


@dataclass
class VersionedFolder:
    """A history kept as committed versions under ``root``, partitioned by ``flag``."""

    spark: SparkSession
    root: str
    partition: str | None = "flag"

    def _commits(self) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, f"{self.root}/_commits") if n.isdigit())

    def exists(self) -> bool:
        return bool(self._commits())

    def latest(self) -> dict | None:
        """The newest commit record (version, rows, label), or None."""
        commits = self._commits()
        if not commits:
            return None
        return json.loads(read_text(self.spark, f"{self.root}/_commits/{commits[-1]:09d}"))

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """Rows of the newest committed version; an error when there is none."""
        rec = self.latest()
        if rec is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self._read_version(rec, schema)

    def _read_version(self, rec: dict, schema: T.StructType | None = None) -> DataFrame:
        path = f"{rec['path']}/data"
        if schema is None:
            schema = T.StructType.fromJson(json.loads(rec["schema"]))
        df = self.spark.read.option("basePath", path).schema(schema).parquet(path)
        return df.select(*[f.name for f in schema.fields])

    def stage(self, df: DataFrame, label: str | None = None, meta: dict | None = None) -> str:
        """Write ``df`` completely to a new staging folder, then its manifest.

        The manifest records the row count found in the written files, so a
        staged result can later be verified without recomputing it, and any
        ``meta`` the writer wants the next reader to know.
        """
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if self.partition:
            writer = writer.partitionBy(self.partition)
        writer.parquet(f"{staging}/data")
        rows = self.spark.read.schema(df.schema).parquet(f"{staging}/data").count()
        manifest = {"rows": rows, "label": label, "schema": df.schema.json(), "meta": meta or {}}
        write_text(self.spark, f"{staging}/_MANIFEST", json.dumps(manifest))
        return staging

    def publish_staged(
        self, staging: str, expected_rows: int | None = None, version: int | None = None
    ) -> dict:
        """Verify a staged result and commit it as the next version.

        ``version`` is the version this writer expects to create (by default
        the one after the newest); if another writer created it first,
        `ConcurrentPublish` is raised and nothing is committed.
        """
        manifest = json.loads(read_text(self.spark, f"{staging}/_MANIFEST"))
        if expected_rows is not None and manifest["rows"] != expected_rows:
            raise RuntimeError(
                f"staged rows {manifest['rows']} differ from the expected {expected_rows}"
            )
        if version is None:
            commits = self._commits()
            version = (commits[-1] + 1) if commits else 1
        record = {**manifest, "version": version, "path": staging}
        if not create_exclusive(self.spark, f"{self.root}/_commits/{version:09d}", json.dumps(record)):
            raise ConcurrentPublish(f"version {version} of {self.root} was committed by another writer")
        return record

    def publish(
        self,
        df: DataFrame,
        label: str | None = None,
        expected_rows: int | None = None,
        meta: dict | None = None,
    ) -> dict:
        """Stage ``df`` and publish it as the newest committed version."""
        return self.publish_staged(self.stage(df, label, meta), expected_rows)

    def pending(self) -> list[str]:
        """Complete staging folders that no commit names (a stop before publish)."""
        committed = set()
        for n in self._commits():
            committed.add(json.loads(read_text(self.spark, f"{self.root}/_commits/{n:09d}"))["path"])
        out = []
        for name in list_names(self.spark, f"{self.root}/_staging"):
            path = f"{self.root}/_staging/{name}"
            if path in committed:
                continue
            if path_exists(self.spark, f"{path}/_MANIFEST"):
                out.append(path)
        return out

    def recover(self) -> list[dict]:
        """Finish interrupted publishes: publish every complete staged result.

        A staged result is published only if its load comes after the newest
        committed one, so a restart never applies a snapshot twice.
        Incomplete staging folders (no manifest) are ignored; their load is
        simply run again.
        """
        done = []
        for path in sorted(self.pending(), key=lambda p: _label_key(
            json.loads(read_text(self.spark, f"{p}/_MANIFEST")).get("label")
        )):
            manifest = json.loads(read_text(self.spark, f"{path}/_MANIFEST"))
            latest = self.latest()
            if latest is not None and _label_key(manifest.get("label")) <= _label_key(latest.get("label")):
                continue
            rows = self.spark.read.parquet(f"{path}/data").count()
            if rows != manifest["rows"]:
                continue
            done.append(self.publish_staged(path))
        return done


def _label_key(label) -> tuple:
    if label is None:
        return (-1,)
    try:
        return (int(label),)
    except (TypeError, ValueError):
        return (0, str(label))
