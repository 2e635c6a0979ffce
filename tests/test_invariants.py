"""Invariants: order- and partition-independence, rate bounds, disjoint origins, monotone hits."""

import pytest
from pyspark.sql import functions as F

from basketcast.plans import jobs
from compare import compare
from tables import write_folder


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    base = f"{data_root}/sf0.001"
    shuffled = str(tmp_path_factory.mktemp("shuffled"))
    lines = spark.read.parquet(f"{base}/receipt_lines.parquet").orderBy(F.rand(7)).repartition(5)
    traits = spark.read.parquet(f"{base}/product_traits.parquet").orderBy(F.rand(8))
    classes = spark.read.parquet(f"{base}/timing_classes.parquet")
    lines.write.parquet(f"{shuffled}/receipt_lines.parquet")
    write_folder(shuffled, product_traits=traits, timing_classes=classes)
    return base, shuffled


@pytest.mark.parametrize("name", ["reorder_backtest", "inclusion_rates", "latest_gap_features", "rfm_segments", "next_order"])
def test_results_ignore_row_order_and_partitioning(spark, folders, name):
    base, shuffled = folders
    f = getattr(jobs, name)
    a, b = f(spark, base), f(spark, shuffled)
    diff = compare([tuple(r) for r in a.collect()], a.columns, [tuple(r) for r in b.collect()], b.columns)
    assert diff is None, diff


def test_rates_and_origins(spark, data_root):
    folder = f"{data_root}/sf0.001"
    recs = jobs.union_actual_predicted(spark, folder).collect()
    actual = {(r["customer_id"], r["product_code"]) for r in recs if r["is_actual"] == 1}
    predicted = {(r["customer_id"], r["product_code"]) for r in recs if r["is_actual"] == 0}
    assert actual and predicted and not actual & predicted
    assert all(0 < r["score"] <= 1 for r in recs if r["is_actual"] == 1)
    assert all(0 <= r["score"] <= 1 for r in recs)


@pytest.mark.parametrize("name", ["reorder_backtest", "recommendation_backtest", "daypart_backtest"])
def test_hits_never_fall_as_basket_grows(spark, data_root, name):
    summary = {r["metric"]: r["value"] for r in getattr(jobs, name)(spark, f"{data_root}/sf0.001").collect()}
    values = [summary[f"basket_size_{n}"] for n in range(1, 11)]
    assert values == sorted(values) and values[-1] <= summary["customers"]
