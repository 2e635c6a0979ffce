"""Ranks over a whole table, made by sorted ranges."""

import random

from pyspark.sql import functions as F

from basketcast.operators.ranking import rank_all


def test_ranks_are_those_of_one_sorted_list(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 1.0, 2.0, rng.random()]), "x") for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, score double, range string").repartition(7)
    ranked = rank_all(df, F.desc("score"), F.asc("id"))
    assert ranked.columns == ["id", "score", "range", "rank"]
    wanted = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [r["id"] for r in sorted(ranked.collect(), key=lambda r: r["rank"])] == [r[0] for r in wanted]
    assert sorted(r["rank"] for r in ranked.collect()) == [*range(1, 3001)]


def test_ranks_of_an_empty_table(spark):
    assert rank_all(spark.range(0), F.col("id")).count() == 0
