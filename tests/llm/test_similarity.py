"""Near duplicates and nearest vectors against brute force."""

import random
import re

import numpy as np
import pytest

from basketcast.llm import jaccard
from basketcast.llm.nearest import nearest_vectors


def shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets, group = [shingles(t) for t in texts], [*range(len(texts))]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def edited_texts():
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "É x", "é x", passage, passage]
    for _ in range(12):
        words = [f"w{rng.randint(0, 500)}" for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(1, 8)):
            copy = [*words]
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = f"e{rng.randint(0, 9)}"
            texts.append(" ".join(copy) + (" " + passage if rng.random() < 0.4 else ""))
            words = copy if rng.random() < 0.5 else words
    return texts


@pytest.mark.parametrize("cell", [3_000_000, 900])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(jaccard, "CELL_SHINGLES", cell)  # small cells: large blocks are joined part by part
    texts = edited_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, node string, n int").repartition(3)
    found = jaccard.near_duplicates(docs).collect()
    assert sorted(map(tuple, found)) == brute_force(texts)


def test_common_passages_do_not_chain_blocks(spark, scratch):
    rows = []
    for pair in range(40):  # two near copies each; a tenth of their shingles also occurs in the next pair
        own = [1000 * pair + i for i in range(80)] + [-pair * 10 - i for i in range(20)]
        for copy in range(2):
            rows += [(s, 2 * pair + copy, 101) for s in [*own, 1000 * pair + 900 + copy]]
    sets = spark.createDataFrame(rows + rows[:150], "shingle long, node long, n long")
    found = jaccard.exact_blocks(sets, 80, f"{scratch}/blocks").collect()
    assert sorted(map(tuple, found)) == [(i, i - i % 2) for i in range(80)]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, "other"), (0, None), (None, "a b c")], "doc_id long, text string")
    found = sorted(map(tuple, jaccard.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(1, 1, 1), (1, 1, 1), (1, 1, 1), (0, 0, 0), (None, 1, 1)], key=str)
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("slice_rows", [10_000, 30])
def test_nearest_vectors(spark, slice_rows):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 8)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:180] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] + [1.0] * 7), (2060, [None] + [1.0] * 7), (2080, [float("inf")] * 8), (2100, [1.0]), (2120, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.filter("vec_id % 20 = 0"), k=10, leaf_rows=50, branch_rows=60, slice_rows=slice_rows).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append(r)
    assert sorted(by_query) == [*range(0, 1500, 20)]
    hits = []
    for query, own in by_query.items():
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(1500) if i != query), key=lambda i: (-round(scores[i], 12), i))[:10]
        assert [r["rank"] for r in own] == [*range(1, 11)] and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        hits.append(len({r.vec_id for r in own} & {*best}) / 10)
    assert np.mean(hits) >= 0.9
    assert nearest_vectors(table.limit(0), table).count() == 0
    few = table.filter("vec_id < 3")
    assert nearest_vectors(few, few).count() == 6
