"""A table that a stream keeps current by key."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: One batch in this many merges what is stored into a whole table; the others only add their own rows.
MERGE_EVERY = 16


class KeyedTable:
    """The newest row of each key under ``root``, written by a stream in update mode.

    ``columns`` maps each column to its type; ``key`` names those of the key. A batch holds the current values of the keys
    that it touched. Stored rows carry their batch's number, and of a key's rows the one with the highest number counts, so
    a batch that runs again after a failure changes nothing.

    Every ``merge_every``-th batch writes the newest row of each key as a whole table, in turn to one of two places. The
    batches between have a place each, which is written over once a whole table holds its rows. What is stored and read
    therefore grows with the keys, not with the batches, and most batches write only what changed. A reader that takes
    longer than the batches between two whole tables may miss a file; it fails then, and can read again.
    """

    def __init__(self, root: str, columns: dict[str, str], key: list[str], merge_every: int = MERGE_EVERY):
        if merge_every < 1:
            raise ValueError("merge_every must be at least 1")
        self.root, self.columns, self.key, self.merge_every = root.rstrip("/"), columns, key, merge_every

    def write(self, batch: DataFrame, number: int) -> None:
        """Put the rows of a batch in the table; a ``foreachBatch`` function."""
        rows = batch.select(*self.columns, F.lit(number).cast("bigint").alias("_batch"))
        turn, place = divmod(number, self.merge_every)
        target = f"batch-{place}"
        if place == 0:
            target = f"whole-{turn % 2}"
            rows = self._newest(self._stored(batch.sparkSession, f"{{whole-{1 - turn % 2},batch-*}}").unionByName(rows))
        rows.write.mode("overwrite").parquet(f"{self.root}/{target}")

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key; none before the first batch."""
        return self._newest(self._stored(spark, "{whole,batch}-*")).drop("_batch")

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.key]
        return rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), "_batch").alias("newest")).select(*self.key, "newest.*")

    def _stored(self, spark: SparkSession, places: str) -> DataFrame:
        schema = ", ".join(f"`{name}` {kind}" for name, kind in {**self.columns, "_batch": "bigint"}.items())
        try:
            return spark.read.schema(schema).parquet(f"{self.root}/{places}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)
