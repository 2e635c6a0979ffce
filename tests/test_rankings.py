"""Rankings that are made inside customer rows or by ranges are those of a full sort in plain Python."""

import datetime as dt

import pytest

from basketcast.plans import jobs
from basketcast.plans import timing as tm
from tables import product_traits, receipt_lines, trait_vector, write_folder


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def rec(spark, folder):
    return jobs._recommender(spark, folder)


@pytest.fixture(scope="module")
def scores(rec):
    """All rows before any ranking, as (customer, product, is_actual, score)."""
    predicted = [(r["customer_id"], r["product_code"], 0, r["score"]) for r in rec.hybrid_scores().collect()]
    return predicted + [(r["customer_id"], r["product_code"], 1, r["rate"]) for r in rec.ratings.collect()]


def top(rows, n):
    """The n best per customer: by score (nine places), bought before unseen, then product code."""
    ranked, by_customer = [], {}
    for row in sorted(rows, key=lambda r: (r[0], -round(r[3], 9), -r[2], r[1])):
        by_customer.setdefault(row[0], []).append(row)
    for own in by_customer.values():
        ranked += [(r[0], rank, r[1]) for rank, r in enumerate(own[:n], 1)]
    return sorted(ranked)


def rows(df):
    return sorted((r["customer_id"], r["rank"], r["product_code"]) for r in df.collect())


def test_top_predictions(spark, folder, scores):
    assert rows(jobs.top_n_predictions(spark, folder)) == top([s for s in scores if not s[2]], 10)


def test_top_recommendations(spark, folder, scores):
    assert rows(jobs.rank_recommendations(spark, folder)) == top(scores, 10)


def test_new_item_recommendations(spark, folder, scores):
    assert rows(jobs.new_item_recommendations(spark, folder)) == top([s for s in scores if not s[2]], 10**6)


def test_audience_of_a_product(spark, folder, rec, scores):
    product = rec.universe.where("rank = 1").first()["product_code"]
    found = sorted((r["rank"], r["customer_id"], r["is_actual"]) for r in jobs.product_audience(spark, folder).collect())
    wanted = sorted((s for s in scores if s[1] == product), key=lambda s: (-round(s[3], 9), s[0]))
    assert found == [(rank, s[0], s[2]) for rank, s in enumerate(wanted, 1)]
    assert jobs.product_audience(spark, folder, product="unheard-of").count() == 0


def test_class_targeting_only_leaves_customers_out(spark, folder, scores):
    scored = {r["customer_id"] for r in jobs.timing_scores_load(spark, folder).where("predicted_class = 2").collect()}
    found = jobs.class_targeted_recommendations(spark, folder)
    assert {r["predicted_class"] for r in found.collect()} == {2}
    assert rows(found) == top([s for s in scores if s[0] in scored], 10**6)


def test_content_ratio_sweep_is_each_backtest(spark, folder, rec):
    found = [r for r in jobs.content_ratio_sweep(spark, folder).collect() if r["ratio"] == 0.25]
    single = rec.backtest(rec.recommendations(ratio=0.25, n=10)).collect()
    assert [tuple(r[1:]) for r in found] == [tuple(r) for r in single]


def test_every_customer_has_ten_clusters(spark, scratch):
    bought = [("A", 1, "P1"), ("A", 2, "P2"), ("B", 3, "P3")]
    lines = [dict(token_primary_account_identifier=c, dw_gc_header=o, lineitem_sequence=1, business_date=dt.date(2022, 9, 1), child_product_code=p) for c, o, p in bought]
    traits = {"P1": trait_vector(food=1), "P2": trait_vector(beverage=1), "P3": trait_vector(combo=1)}
    small = write_folder(scratch, receipt_lines=receipt_lines(spark, lines), product_traits=product_traits(spark, traits))
    shares = {(r["customer_id"], r["cluster_id"]): r["share"] for r in jobs.cluster_order_share(spark, small).collect()}
    assert sorted(shares) == [(c, k) for c in "AB" for k in range(10)]
    assert sorted(shares.values()) == [0.0] * 17 + [0.5, 0.5, 1.0]
    assert jobs.content_affinity(spark, small).count() == 20


def test_accuracy_counts_each_split(spark):
    predicted = [("train", 2, 2), ("train", 1, 2), ("train", 0, 0), ("test", 1, 1), ("test", 0, 2)]
    found = tm.accuracy_by_split(spark.createDataFrame(predicted, "split string, label int, predicted_class int"))
    assert [tuple(r) for r in found.collect()] == [("train", 3, 2 / 3), ("test", 2, 0.5)]
