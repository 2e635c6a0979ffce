"""The co-clustering fit and its estimates on small tables of rates."""

import random

import numpy as np
import pytest

from basketcast.operators import coclustering as cc


@pytest.fixture(scope="module")
def fitted(spark):
    rng = random.Random(4)
    rows = [(f"c{c}", f"p{p:02d}", rng.randint(1, 8) / 8) for c in range(60) for p in range(12) if rng.random() < 0.4]
    return rows, *cc.fit_coclustering(spark.createDataFrame(rows, "customer_id string, product_code string, rate double").repartition(5))


def test_each_customer_is_in_the_cluster_with_the_least_error(spark, fitted):
    rows, model, kept = fitted
    found = {r["customer_id"]: r for r in cc.customer_clusters(model, kept).collect()}
    assert {c: sorted(r["rated"]) for c, r in found.items()} == {c: sorted(p for one, p, _ in rows if one == c) for c in {c for c, _, _ in rows}}
    for c, r in found.items():
        errors = [round(sum((x - r["umean"] + model.user_offsets[g] - model.user_terms[p][g]) ** 2 for one, p, x in rows if one == c), 9) for g in range(3)]
        assert r["customer_cluster"] == errors.index(min(errors))


def test_estimates_of_a_batch_equal_those_of_rows(spark, fitted):
    _, model, kept = fitted
    customers, products = cc.customer_clusters(model, kept), sorted(model.item_mean)
    people = {r["customer_id"]: r for r in customers.collect()}
    both = cc.estimates(
        model, np.array([r["customer_cluster"] for r in people.values()]), np.array([r["umean"] for r in people.values()]),
        np.array([model.item_cluster[p] for p in products]), np.array([model.item_mean[p] for p in products]),
    )
    rows = cc.candidate_estimates(model, customers).collect()
    assert rows
    for r in rows:
        assert both[list(people).index(r["customer_id"]), products.index(r["product_code"])] == pytest.approx(r["estimate"], abs=1e-12)
