"""Reports that judge the models: honest scores, expected demand and the choice of tree depth."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketcast.operators.backtest import calibration
from basketcast.plans import jobs, reports
from basketcast.plans import timing as tm


def test_calibration_bands(spark):
    scored = spark.createDataFrame(
        [("A", "P1", 0.3, 1), ("A", "P2", 0.2999999999, 1), ("A", "P3", 1.0, 1), ("A", "P4", 0.95, 1), ("A", "P5", 0.0, 0), ("never back", "P1", 0.3, 1)],
        "customer_id string, product_code string, score double, is_actual int",
    )
    orders = spark.createDataFrame([("A", ["P1", "P3"])], "customer_id string, items array<string>")
    found = sorted(tuple(r) for r in calibration(scored, orders).collect())
    assert found == [(0, 0, 1, 0.0, 0, 0.0), (1, 3, 2, pytest.approx(0.3), 1, 0.5), (1, 9, 2, pytest.approx(0.975), 1, 0.5)]


def test_calibration_counts_every_scored_product(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = reports.score_calibration(spark, folder).collect()
    r = jobs._recommender(spark, folder)
    customers = r.future_universe_lines.select("customer_id").distinct().join(r.ratings, "customer_id", "left_semi").count()
    assert sum(x["n_pairs"] for x in rows) == customers * r.ratings.select("product_code").distinct().count()
    assert all(x["band"] / 10 - 1e-9 <= x["mean_score"] <= (x["band"] + 1) / 10 + 1e-9 for x in rows)
    known = r.ratings.join(r.future_universe_lines.select("customer_id").distinct(), "customer_id", "left_semi").count()
    assert sum(x["n_pairs"] for x in rows if x["is_actual"]) == known


def test_demand_forecast(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = reports.product_demand_forecast(spark, folder).collect()
    assert sorted(x["product_code"] for x in rows) == sorted(x["product_code"] for x in jobs.product_universe(spark, folder).collect())
    (n,) = {x["n_soon"] for x in rows}
    assert n > 0 and sum(x["actual_customers"] for x in rows) > 0
    assert all(0 <= x["expected_customers"] <= n and 0 <= x["actual_customers"] <= n for x in rows)


def test_depths_are_compared_on_whole_folds(spark, data_root):
    features = tm.TimingFeatures(spark, f"{data_root}/sf0.001/receipt_lines.parquet", dt.date(2022, 9, 30)).feature_matrix()
    rows = tm.compare_depths(features, [2, 1], folds=2).collect()
    assert [(x["max_depth"], x["fold"]) for x in rows] == [(2, 0), (2, 1), (1, 0), (1, 1)]
    right = {d: sum(x["n_correct"] for x in rows if x["max_depth"] == d) for d in (1, 2)}
    best = 2 if right[2] > right[1] else 1
    assert all(x["chosen"] == (x["max_depth"] == best) and x["accuracy"] == x["n_correct"] / x["n_customers"] for x in rows)
    assert sum(x["n_customers"] for x in rows if x["max_depth"] == 1) == features.count()
    nobody = tm.compare_depths(features.where(F.lit(False)), [3], folds=2).collect()
    assert [tuple(x) for x in nobody] == [(3, 0, 0, 0, None, 1), (3, 1, 0, 0, None, 1)]
