"""Approximate reach and quantiles stay within their stated error."""

import bisect

import duckdb
import pytest
from pyspark.sql import functions as F

from basketcast.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_daypart_reach_within_three_percent(spark, folder):
    got = {(r["daypart"], r["month"]): r["n_customers"] for r in jobs.approx_daypart_reach(spark, folder).collect()}
    exact = dict(
        ((d, m), n)
        for d, m, n in duckdb.sql(
            f"SELECT daypart_name, CAST(date_trunc('month', business_date) AS DATE), count(DISTINCT token_primary_account_identifier) "
            f"FROM '{folder}/receipt_lines.parquet' WHERE token_primary_account_identifier IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.03 * n, (k, got[k], n)


def test_product_reach_within_three_percent(spark, folder):
    got = {r["product_code"]: r["n_customers"] for r in jobs.approx_product_reach(spark, folder).collect()}
    hist = jobs._recommender(spark, folder).history
    exact = {r["product_code"]: r["n"] for r in hist.groupBy("product_code").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.03 * n, (k, got[k], n)


def test_cadence_quantiles_are_near_rank(spark, folder):
    rows = jobs.approx_cadence_quantiles(spark, folder).collect()
    t = jobs._timing(spark, folder)
    base = t.latest_gaps.select("customer_id", "gap_mean").join(t.next_purchase_gap, "customer_id").collect()
    for measure in ("gap_mean", "next_purchase_day"):
        values = sorted(float(r[measure]) for r in base if r[measure] is not None)
        n = len(values)
        for r in (r for r in rows if r["measure"] == measure):
            lo, hi = bisect.bisect_left(values, r["value"]), bisect.bisect_right(values, r["value"])
            assert r["value"] in values
            target = r["q"] * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (measure, r["q"], r["value"])
