"""The timing classifier's training rows: all of them, in no more partitions than they need."""

from pyspark.sql import functions as F

from basketcast.plans import timing as tm


def test_few_rows_are_read_by_one_task(spark):
    columns = [F.col("id").cast("double").alias(name) for name in tm.FEATURES]
    rows = spark.range(300).repartition(40).select(*columns, (F.col("id") % 3).cast("int").alias("label"))
    kept = tm.training_table(rows)
    assert kept.rdd.getNumPartitions() == 1
    assert sorted((r["recency"], r["label_value"]) for r in kept.collect()) == [(float(i), float(i % 3)) for i in range(300)]
