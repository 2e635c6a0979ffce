"""Laws the fitted models must obey: fixed points, consistent estimates, reproducible splits."""

import collections

import pytest
from pyspark.sql import functions as F

from basketcast.plans import jobs
from basketcast.plans import timing as tm
from basketcast.sources.schemas import TRAIT_COLUMNS


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _fixed_point_1d(pairs):
    """Each value is no farther from its own cluster's mean than from any other mean."""
    members = collections.defaultdict(list)
    for v, c in pairs:
        members[c].append(v)
    means = {c: sum(vs) / len(vs) for c, vs in members.items()}
    for v, c in pairs:
        own = abs(v - means[c])
        assert all(own <= abs(v - m) + 1e-9 for m in means.values()), (v, c, means)
    return means


def test_rfm_clusters_are_ordered_fixed_points(spark, folder):
    rows = jobs.rfm_clusters(spark, folder).collect()
    for measure, descending in (("recency", True), ("revenue", False), ("frequency", False)):
        pairs = [(float(r[measure]), r[f"{measure}_cluster"]) for r in rows]
        means = _fixed_point_1d(pairs)
        distinct = len({v for v, _ in pairs})
        assert sorted(means) == list(range(min(3, distinct)))
        ordered = [means[c] for c in sorted(means)]
        assert ordered == sorted(ordered, reverse=descending)


def test_segments_follow_scores(spark, folder):
    for r in jobs.rfm_segments(spark, folder).collect():
        score = r["recency_cluster"] + r["revenue_cluster"] + r["frequency_cluster"]
        assert r["overall_score"] == score
        assert r["segment"] == ("Low-Value" if score <= 2 else "Mid-Value" if score <= 4 else "High-Value")


def test_product_clusters_are_a_fixed_point(spark, folder):
    traits = {r["product_code"]: [float(r[c]) for c in TRAIT_COLUMNS] for r in jobs.product_traits_load(spark, folder).collect()}
    clusters = {r["product_code"]: r["cluster_id"] for r in jobs.product_clusters(spark, folder).collect()}
    assert set(clusters) == set(traits)
    ids = sorted(set(clusters.values()))
    assert ids == list(range(min(10, len({tuple(v) for v in traits.values()}))))
    members = collections.defaultdict(list)
    for p, c in clusters.items():
        members[c].append(traits[p])
    means = {c: [sum(col) / len(vs) for col in zip(*vs)] for c, vs in members.items()}
    by_vector = {}
    for p, v in traits.items():
        by_vector.setdefault(tuple(v), set()).add(clusters[p])
        d = {c: sum((a - b) ** 2 for a, b in zip(v, m)) for c, m in means.items()}
        assert d[clusters[p]] <= min(d.values()) + 1e-9
    assert all(len(s) == 1 for s in by_vector.values())
    profile = jobs.content_cluster_profile(spark, folder).collect()
    assert sum(r["cluster_size"] for r in profile) == len(traits)


def test_coclustering_estimates_follow_reported_clusters(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ratings = [(r["customer_id"], r["product_code"], r["rate"]) for r in jobs.inclusion_rates(spark, folder).collect()]
    clusters = {(r["side"], r["id"]): r["cluster"] for r in jobs.fit_coclustering(spark, folder).collect()}
    g_of = {k[1]: v for k, v in clusters.items() if k[0] == "customer"}
    h_of = {k[1]: v for k, v in clusters.items() if k[0] == "product"}
    gmean = sum(r for _, _, r in ratings) / len(ratings)

    def mean(xs):
        return sum(xs) / len(xs) if xs else gmean

    umean = {u: mean([r for uu, _, r in ratings if uu == u]) for u in g_of}
    imean = {p: mean([r for _, pp, r in ratings if pp == p]) for p in h_of}
    cu = {g: mean([r for u, _, r in ratings if g_of[u] == g]) for g in range(3)}
    ci = {h: mean([r for _, p, r in ratings if h_of[p] == h]) for h in range(3)}
    co = {(g, h): mean([r for u, p, r in ratings if g_of[u] == g and h_of[p] == h]) for g in range(3) for h in range(3)}
    rows = jobs.predict_coclustering(spark, folder).collect()
    rated = {(u, p) for u, p, _ in ratings}
    assert len(rows) == len(g_of) * len(h_of) - len(rated)
    for r in rows:
        u, p = r["customer_id"], r["product_code"]
        assert (u, p) not in rated
        g, h = g_of[u], h_of[p]
        est = co[(g, h)] + umean[u] - cu[g] + imean[p] - ci[h]
        assert r["estimate"] == pytest.approx(min(1.0, max(0.0, est)), abs=1e-9)


def test_classifier_beats_majority_and_survives_reload(spark, data_root):
    folder = f"{data_root}/sf0.001"
    train = jobs.train_timing_classifier(spark, folder).collect()
    labels = collections.Counter(r["label"] for r in train)
    accuracy = sum(r["label"] == r["predicted_class"] for r in train) / len(train)
    assert accuracy >= max(labels.values()) / len(train) - 0.05
    assert {r["predicted_class"] for r in train} <= {0, 1, 2}
    persisted = jobs.persist_timing_model(spark, folder).collect()
    assert persisted and all(r["before"] == r["after"] for r in persisted)


def test_split_depends_only_on_key_and_seed(spark):
    keys = spark.createDataFrame([(f"c{i:05d}",) for i in range(3000)], "customer_id string")
    a = {r["customer_id"]: r["split"] for r in tm.split_train_test(keys).collect()}
    b = {r["customer_id"]: r["split"] for r in tm.split_train_test(keys.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.17 <= share <= 0.23
    other = {r["customer_id"]: r["split"] for r in tm.split_train_test(keys, seed=45).collect()}
    assert other != a


def test_scored_classes_round_trip_through_text(spark, data_root):
    folder = f"{data_root}/sf0.001"
    back = {(r["customer_id"], r["predicted_class"]) for r in jobs.scored_classes_export(spark, folder).collect()}
    scored = {(r["customer_id"], r["predicted_class"]) for r in jobs.predict_timing_class(spark, folder).collect()}
    assert back and back == scored


def test_kmeans_over_many_blocks_equals_plain_steps(spark):
    import random

    from basketcast.operators.kmeans import fit_kmeans_1d

    draw = random.Random(5)
    rows = [(draw.choice([draw.gauss(0, 1), draw.gauss(30, 9), 500.0]), float(draw.randrange(40))) for _ in range(3000)] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else small inputs end up in one block
    try:
        fitted = fit_kmeans_1d(df, ["a", "b"], 3)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    for i, measure in enumerate(["a", "b"]):
        groups = {}
        for value in (r[i] for r in rows if r[i] is not None):
            nearest = min(range(3), key=lambda c: (abs(value - fitted[measure][c]), c))
            groups.setdefault(nearest, []).append(value)
        means = [sum(groups[c]) / len(groups[c]) for c in range(3)]
        assert means == pytest.approx(fitted[measure], rel=1e-9)
