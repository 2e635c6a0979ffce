"""Rankings of all rated products, made for a batch of customers at a time."""

import pytest

from basketcast.functions.columns import score_key
from basketcast.operators.reorder import top_per_customer
from basketcast.plans import jobs


@pytest.fixture(scope="module")
def recommender(spark, data_root):
    return jobs._recommender(spark, f"{data_root}/sf0.001")


def rows(df):
    found = df.select("customer_id", "rank", "product_code", "n_orders", "n_inclusions", score_key("score").alias("score"), "is_actual").collect()
    return sorted((tuple(r) for r in found), key=lambda r: r[:2])


def test_full_ranking_equals_one_window_over_all_rows(recommender):
    every = recommender.union_actual_predicted()
    assert rows(recommender.recommendations()) == rows(top_per_customer(every, "score", None, [every["is_actual"].desc()]))


def test_full_ranking_sorts_no_customer_and_product_rows(recommender):
    plan = recommender.recommendations()._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Union" not in plan


def test_new_items_keep_every_unseen_product(recommender):
    new = recommender.with_settings(new_only=True)
    new.__dict__["cocluster"] = recommender.cocluster
    every = recommender.union_actual_predicted().where("is_actual = 0")
    assert rows(new.recommendations()) == rows(top_per_customer(every, "score", None))
