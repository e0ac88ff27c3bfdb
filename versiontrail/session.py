"""Where a job may write its intermediate tables.

Loads cut their lineage with reliable checkpoints and stage results as
written tables.  Both live under the shared folder the cluster names in
``spark.checkpoint.dir``, so that a lost executor never takes data with it.
Only a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, setting a private one only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
                "checkpoints and staged tables"
            )
        root = tempfile.mkdtemp(prefix="versiontrail-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for one run's tables."""
    return f"{checkpoint_root(spark)}/versiontrail/{name}-{uuid.uuid4().hex[:12]}"


def materialize(
    df: DataFrame, observation=None, metrics=None, name: str = "stage", partition_by: tuple[str, ...] = (), path: str | None = None
) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint folder and read it back.

    Later actions read the files instead of recomputing the plan, every action
    sees the same rows, and the lineage stops here.  Parquet keeps the table
    columnar, so later passes read only the columns they use.  When
    ``observation`` and ``metrics`` are given, the metrics are computed during
    the same write (no extra pass over the data).  Later filters on the columns of
    ``partition_by`` read only the files they need.  A caller that needs the table after a
    restart names its ``path``; an earlier attempt there is replaced.
    """
    spark = df.sparkSession
    mode, path = ("overwrite", path) if path else ("errorifexists", scratch_path(spark, name))
    if observation is not None:
        df = df.observe(observation, *metrics)
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*[f"`{c}`" for c in df.columns])
