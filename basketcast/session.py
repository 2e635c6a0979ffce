"""Session helpers: the shared checkpoint folder and per-run output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from basketcast.sources.writers import _open_writers


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, setting one only where none is named.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder; it is read from the
    session. Only a local-mode session without that setting gets a private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if named:
        sc.setCheckpointDir(named)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketcast-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for the outputs of one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/basketcast-runs/{name}-{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, name: str) -> str:
    """A folder under ``spark.checkpoint.dir`` that later runs find again, those of other applications too.

    Spark's own checkpoint folder has a part that differs for each application; that is used only where the
    setting names no folder, as in local sessions.
    """
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir") or checkpoint_dir(spark)
    return f"{named.rstrip('/')}/basketcast-store/{name}"


def keep_partitioned(df: DataFrame, *cols: str, partitions: int | None = None, dealt: bool = False) -> DataFrame:
    """Write ``df`` as a table bucketed by ``cols`` in the shared checkpoint folder and read it back.

    The written table cuts the lineage (a lost executor re-reads files instead of
    recomputing), and its buckets tell Spark the rows are hash-partitioned by ``cols``,
    so later aggregates, windows and joins keyed by them need no shuffle of their own. There are as many
    buckets as shuffle partitions, and rows are dealt to them before the write: a bucket is one file. Rows that are
    ``dealt`` by ``cols`` to as many partitions already are neither moved nor sorted again.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"basketcast_kept_{uuid.uuid4().hex[:12]}"
    path = f"{checkpoint_dir(spark).rstrip('/')}/basketcast-kept/{name}"
    if dealt:
        with _open_writers(spark, 2):
            df.write.format("parquet").bucketBy(n, *cols).option("path", path).saveAsTable(name)
    else:
        df.repartition(n, *cols).write.format("parquet").bucketBy(n, *cols).sortBy(*cols).option("path", path).saveAsTable(name)
    return spark.table(name)
