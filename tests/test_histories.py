"""Each customer's history in one row, and the steps that read it."""

import pytest
from pyspark.sql import functions as F

from basketcast.operators.backtest import recommendation_baskets
from basketcast.operators.baskets import customer_histories
from basketcast.plans import jobs


@pytest.fixture(scope="module")
def recommender(spark, data_root):
    return jobs._recommender(spark, f"{data_root}/sf0.001")


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_history_of_a_customer_with_most_orders(spark):
    many = [("A", 1.0, ["p", "q"] if i % 4 else ["r"]) for i in range(400)]
    orders = spark.createDataFrame([*many, ("B", 0.5, ["q", "q2"]), ("B", 1.5, ["x"])], "customer_id string, order_weight double, products array<string>").repartition(7)
    found = customer_histories(orders, ["p", "q"], {"p": 0, "q": 0, "q2": 0, "r": 1}, 3).orderBy("customer_id").collect()
    assert [r["n_orders"] for r in found] == [400.0, 2.0]
    assert [[tuple(x) for x in r["ratings"]] for r in found] == [[(0, 0.75), (1, 0.75)], [(1, 0.25)]]
    assert [r["n_inclusions"] for r in found] == [[300.0, 300.0], [0.5]]
    assert [r["shares"] for r in found] == [[0.75, 0.25, 0.0], [0.25, 0.0, 0.0]]
    assert [r["umean"] for r in found] == [0.75, 0.25]


def test_best_ten_are_ranked_where_the_customer_is(recommender):
    found = plan(recommender.recommendations(n=10))
    assert not any(step in found for step in ("Window", "Union", "Join", "Aggregate"))


def test_score_totals_add_up_every_score(recommender):
    some = recommender.rated_customers.orderBy("customer_id").limit(20).select("customer_id").checkpoint()
    wanted = {r["product_code"]: r["s"] for r in recommender.union_actual_predicted(customers=some).groupBy("product_code").agg(F.sum("score").alias("s")).collect()}
    assert {r["product_code"]: r["score"] for r in recommender.score_totals(some).collect()} == pytest.approx(wanted)


def test_ratios_are_ranked_without_a_shuffle(recommender):
    ranked = recommender.ranked_by_ratio([0.0, 1.0], 10, new=False)
    assert "Window" not in plan(ranked)
    assert ranked.agg(F.max("rank")).first()[0] == 10


def test_a_class_is_ranked_after_one_join(recommender):
    some = recommender.rated_customers.select("customer_id").limit(5).checkpoint()
    assert plan(recommender.recommendations(customers=some)).count("Join") == 1


def test_new_items_need_no_join(recommender):
    assert "Join" not in plan(recommender.best_unseen(0.5, 10))


def test_customers_carry_their_content_scores(recommender):
    assert "Join" not in plan(recommender.candidate_customers)


def test_fit_reads_the_histories(recommender):
    assert recommender.cocluster.rounds > 0
    assert "ratings" in recommender.histories.columns and "Join" not in plan(recommender.kept_ratings)


def test_baskets_take_one_grouping(recommender):
    found = plan(recommendation_baskets(recommender.recommendations(n=10)))
    assert found.count("Aggregate") == 1 and "Window" not in found and "Join" not in found


def test_full_ranking_regroups_no_ratings(recommender):
    found = plan(recommender.recommendations())
    assert "Aggregate" not in found and "Join" not in found
