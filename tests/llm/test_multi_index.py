"""Links and groups of near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from basketcast.llm import multi_index
from basketcast.llm.multi_index import near_duplicate_vectors


def all_pairs(vectors, least):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    for a, b in zip(*np.nonzero(linked)):
        if group[a] != group[b]:
            group[group == max(group[a], group[b])] = min(group[a], group[b])
    return [(i, int(n), int(g), i == g) for i, (n, g) in enumerate(zip(linked.sum(1), group))]


def clouds(seed, dimensions=16):
    """Unrelated vectors, loose groups with links on either side of the limit, one crowd and exact copies."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, dimensions))
    loose = np.repeat(centres, 8, 0) + rng.normal(size=(320, dimensions)) * 0.2
    crowd = rng.normal(size=dimensions) + rng.normal(size=(150, dimensions)) * 0.08
    vectors = np.concatenate([rng.normal(size=(400, dimensions)), loose, crowd, np.repeat(centres[:3], 5, 0)])
    return rng.permutation(vectors * rng.uniform(0.1, 9, (len(vectors), 1)))


@pytest.mark.parametrize("small", [False, True])
def test_links_are_those_of_all_pairs(spark, monkeypatch, small):
    if small:  # many cells and shelves, each divided among tasks
        for name, value in {"CELL_ROWS": 30, "SHELF_ROWS": 20, "VISITORS": 50}.items():
            monkeypatch.setattr(multi_index, name, value)
    vectors = clouds(4)
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, node string").repartition(3)
    found = sorted(map(tuple, near_duplicate_vectors(table, recall=0.999).collect()))
    wanted = all_pairs(vectors, 0.9)
    assert [r[0] for r in found] == [r[0] for r in wanted] and all(f[1] <= w[1] for f, w in zip(found, wanted))
    assert sum(r[1] for r in found) >= 0.99 * sum(r[1] for r in wanted)
    assert np.mean([f[2:] == w[2:] for f, w in zip(found, wanted)]) >= 0.99
    usual = near_duplicate_vectors(table).collect()
    assert sum(r["n_links"] for r in usual) >= 0.9 * sum(r[1] for r in wanted)


def test_vectors_that_take_no_part(spark):
    one = [1.0, 0.0, 0.0]
    odd = [(1, None), (2, []), (3, [0.0] * 3), (4, [float("nan"), 1.0, 1.0]), (5, [None, 1.0, 1.0]), (6, [float("inf")] * 3), (7, [1.0])]
    near = [(9, one), (8, [0.9, 0.19**0.5, 0.0]), (10, [-1.0, 0.0, 0.0]), (9, one)]
    table = spark.createDataFrame(odd + near, "vec_id long, embedding array<double>")
    found = {tuple(r) for r in near_duplicate_vectors(table.filter("vec_id <> 8")).collect()}
    assert found == {(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 7, 9, 10)}
    for kind in ("float", "double"):
        linked = near_duplicate_vectors(table.withColumn("embedding", table.embedding.cast(f"array<{kind}>")), least=0.89)
        assert {tuple(r) for r in linked.filter("n_links > 0").collect()} == {(8, 1, 8, True), (9, 1, 8, False)}
    assert near_duplicate_vectors(table.limit(0)).count() == 0
    assert near_duplicate_vectors(table.filter("vec_id = 1")).collect() == [(1, 0, 1, True)]
