"""The planning reports: small cases worked by hand, and laws between reports that share a fit."""

import datetime as dt

import pytest

from basketcast.operators.backtest import lift_over_fixed_basket
from basketcast.plans import jobs, reports
from basketcast.plans.timing import TimingFeatures, accuracy_by_class
from tables import receipt_lines, write_folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    lines = [
        ("A", 1, dt.date(2022, 1, 5), "P1"), ("A", 1, dt.date(2022, 1, 5), "P2"), ("A", 2, dt.date(2022, 3, 1), "P1"),
        ("B", 3, dt.date(2022, 1, 31), "P1"), (None, 4, dt.date(2022, 2, 1), "P2"), ("C", 5, dt.date(2022, 12, 1), "P3"),
    ]
    rows = [
        dict(token_primary_account_identifier=t, dw_gc_header=o, lineitem_sequence=i, business_date=d, child_product_code=p)
        for i, (t, o, d, p) in enumerate(lines)
    ]
    return write_folder(str(tmp_path_factory.mktemp("reports")), receipt_lines=receipt_lines(spark, rows + rows[:1]))


def test_cohort_retention(spark, folder):
    found = sorted(tuple(r) for r in reports.cohort_retention(spark, folder).collect())
    january, december = dt.date(2022, 1, 1), dt.date(2022, 12, 1)
    assert found == [(january, 0, 2, 2, 1.0), (january, 2, 1, 2, 0.5), (december, 0, 1, 1, 1.0)]


def test_product_pair_affinity(spark, folder):
    found = [tuple(r) for r in reports.product_pair_affinity(spark, folder).collect()]
    assert found == [("P1", "P2", 1, 3, 2, pytest.approx(5 / 6))]


def test_lift_over_fixed_basket(spark):
    pairs = spark.createDataFrame([("A", ["P1"], ["P2", "P1"]), ("B", ["P3"], ["P3"])], "customer_id string, ordered array<string>, recommended array<string>")
    found = sorted(tuple(r) for r in lift_over_fixed_basket(pairs, ["P9", "P8", "P1"]).collect())
    assert found[:3] == [(1, 2, 1, 0, None), (2, 2, 2, 0, None), (3, 2, 2, 1, 2.0)] and found[9] == (10, 2, 2, 1, 2.0)
    nobody = lift_over_fixed_basket(pairs.limit(0), []).collect()
    assert sorted(tuple(r) for r in nobody) == [(n, 0, 0, 0, None) for n in range(1, 11)]


def test_accuracy_by_class(spark):
    rows = spark.createDataFrame([(2, 2), (2, 1), (0, 1), (1, 1)], "label int, predicted_class int")
    found = sorted(tuple(r) for r in accuracy_by_class(rows).collect())
    assert found == [("0", 1, 0, 0, None), ("1", 1, 3, 1, pytest.approx(1 / 3)), ("2", 2, 1, 1, 1.0), ("all", 4, 4, 2, 0.5)]


def test_training_sees_no_line_after_the_limit(spark, folder):
    features = TimingFeatures(spark, f"{folder}/receipt_lines.parquet", dt.date(2022, 1, 31), until=dt.date(2022, 2, 28))
    assert {r["customer_id"]: r["next_purchase_day"] for r in features.next_purchase_gap.collect()} == {"A": 999, "B": 999}


def test_personal_hits_are_those_of_the_backtest(spark, data_root):
    tables = f"{data_root}/sf0.001"
    lift = {r["basket_size"]: r for r in reports.personalisation_lift(spark, tables).collect()}
    backtest = {r["metric"]: r["value"] for r in jobs.recommendation_backtest(spark, tables).collect()}
    assert [lift[n]["personal_hits"] for n in range(1, 11)] == [backtest[f"basket_size_{n}"] for n in range(1, 11)]
    assert {r["n_customers"] for r in lift.values()} == {backtest["customers"]}


def test_ratio_rankings_are_those_of_single_runs(spark, data_root):
    r = reports._recommender(spark, f"{data_root}/sf0.001")
    ranked = r.ranked_by_ratio([0.25, 1.0]).where("content_ratio = 0.25")
    def rows(df, rank):
        return sorted((x["customer_id"], x[rank], x["product_code"]) for x in df.collect())
    assert rows(ranked.where("rank <= 10"), "rank") == rows(r.recommendations(ratio=0.25, n=10), "rank")
    new = r.with_settings(new_only=True)
    new.__dict__["candidate_inputs"], new.__dict__["ratings"] = r.candidate_inputs, r.ratings
    assert rows(ranked.where("is_actual = 0 and new_rank <= 10"), "new_rank") == rows(new.recommendations(ratio=0.25, n=10), "rank")
