"""A hand-worked recommender case with one customer group and one product group."""

import datetime as dt

import pytest

from basketcast.plans.recommendation import Recommender, RecommenderSettings
from tables import product_traits, receipt_lines, trait_vector, write_folder


@pytest.fixture(scope="module")
def rec(spark, tmp_path_factory):
    seq = iter(range(1, 1000))
    rows = []

    def order(token, oid, day, products):
        for p in products:
            rows.append(dict(token_primary_account_identifier=token, dw_gc_header=oid, lineitem_sequence=next(seq),
                             business_date=day, child_product_code=p, actgrosssales=2.0))

    order("U1", 1, dt.date(2022, 9, 1), ["P1", "P1", "P2"])
    order("U1", 2, dt.date(2022, 9, 2), ["P1"])
    order("U1", 3, dt.date(2022, 9, 3), ["P9"])
    order("U2", 4, dt.date(2022, 9, 4), ["P3", "P4"])
    order("U1", 5, dt.date(2022, 10, 1), ["P2"])
    order("U1", 6, dt.date(2022, 10, 2), ["P1"])
    order("U2", 7, dt.date(2022, 10, 1), ["P9"])
    order("U2", 8, dt.date(2022, 10, 3), ["P3"])
    food = trait_vector(food=1, beef=1)
    drink = trait_vector(beverage=1, price_lt_2=1)
    traits = product_traits(spark, {"P1": food, "P2": food, "P4": food, "P3": drink})
    folder = write_folder(str(tmp_path_factory.mktemp("rec")), receipt_lines=receipt_lines(spark, rows), product_traits=traits)
    settings = RecommenderSettings(customer_groups=1, product_groups=1)
    return Recommender(spark, f"{folder}/receipt_lines.parquet", f"{folder}/product_traits.parquet", settings)


def test_product_clusters(rec):
    clusters = {r["product_code"]: r["cluster_id"] for r in rec.product_clusters.collect()}
    assert clusters == {"P1": 0, "P2": 0, "P4": 0, "P3": 1}


def test_order_counts_and_rates(rec):
    counts = {r["customer_id"]: r["n_orders"] for r in rec.order_counts.collect()}
    assert counts == {"U1": 2.0, "U2": 1.0}
    rates = {(r["customer_id"], r["product_code"]): r["rate"] for r in rec.ratings.collect()}
    assert rates == {("U1", "P1"): 1.0, ("U1", "P2"): 0.5, ("U2", "P3"): 1.0, ("U2", "P4"): 1.0}


def test_ranked_recommendations(rec):
    got = [(r["customer_id"], r["rank"], r["product_code"], r["is_actual"], r["score"]) for r in rec.recommendations().orderBy("customer_id", "rank").collect()]
    expected = [
        ("U1", 1, "P1", 1, 1.0), ("U1", 2, "P4", 0, 0.630131), ("U1", 3, "P2", 1, 0.5), ("U1", 4, "P3", 0, 0.4375),
        ("U2", 1, "P3", 1, 1.0), ("U2", 2, "P4", 1, 1.0), ("U2", 3, "P1", 0, 0.562655), ("U2", 4, "P2", 0, 0.375155),
    ]
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    for g, e in zip(got, expected):
        assert g[4] == pytest.approx(e[4], abs=1e-6)


def test_estimates_and_content(rec):
    rows = {(r["customer_id"], r["product_code"]): r for r in rec.candidate_inputs.collect()}
    assert rows[("U1", "P4")]["collaborative"] == pytest.approx(0.875)
    assert rows[("U2", "P1")]["collaborative"] == pytest.approx(1.0)
    assert rows[("U2", "P2")]["collaborative"] == pytest.approx(0.625)
    assert rows[("U1", "P4")]["content"] == pytest.approx(0.385261, abs=1e-6)
    assert rows[("U1", "P3")]["content"] == pytest.approx(0.0)
    assert rows[("U2", "P1")]["content"] == pytest.approx(0.125310, abs=1e-6)


def test_backtest(rec):
    summary = {r["metric"]: (r["value"], r["accuracy"]) for r in rec.backtest(rec.recommendations(n=10)).collect()}
    assert summary["customers"] == (2, 1.0)
    assert summary["basket_size_1"][1] == 0.5 and summary["basket_size_2"][1] == 0.5
    for n in range(3, 11):
        assert summary[f"basket_size_{n}"] == (2, 1.0)
