"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each linked node can reach, from rows (a, b).

    Links are turned into stars in rounds: each node hands its larger neighbours to its smallest one, then
    its smaller neighbours and itself. A round's links are written under ``folder`` and read again, so a lost
    executor costs one round at most. Returns ``node`` and ``root``; nodes without links are absent.
    """
    spark, step, before = links.sparkSession, 0, None
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    while True:
        links.write.parquet(f"{folder}/round-{step}")
        links = spark.read.parquet(f"{folder}/round-{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b")).distinct()
        before, step = state, step + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).filter("a <> b").distinct()
