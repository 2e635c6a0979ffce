"""Importance draws and lexical ranking against plain versions of both, text by text."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from basketcast.llm import importance, lexical

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD = [None, "", " \n\t", "...", "One", "one ONE one", "É é È 中文 x", "a\x00b c\x7fd", "snow_case-word's 42nd", "w" * 200 + " " + "w" * 64, "tie tie", "tie tie", "İstanbul K"]


def texts(n, seed):
    rng = random.Random(seed)
    words = [f"{rng.choice(['Wort', 'mot', 'слово', 'w0rd'])}{i}" for i in range(60)]
    return [rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(n)]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def features(text):
    words = terms(text)
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_draw(docs, target, percent, least_words):
    own, wanted = (Counter(f for t in part for f in features(t)) for part in (docs, target))
    n_own, n_wanted = own.total() + 10_000, wanted.total() + 10_000
    rows = []
    for i, text in enumerate(docs):
        gains = [math.floor(1000 * math.log((wanted[f] + 1) * n_own / ((own[f] + 1) * n_wanted))) for f in features(text)]
        chance = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows.append([i, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 2**32))), None])
    long_enough = sorted((r for r in rows if len(terms(docs[r[0]])) >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long_enough[: percent * len(long_enough) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("slice_chars, part_bytes", [(1_000_000, 8_000_000), (50, 300)])
def test_importance_draw_is_the_plain_one(spark, monkeypatch, slice_chars, part_bytes):
    monkeypatch.setattr(importance, "SLICE_CHARS", slice_chars)  # long texts and columns are cut
    monkeypatch.setattr(importance, "PART_BYTES", part_bytes)
    docs, target = ODD + texts(150, 1), [None, "tie"] + texts(20, 2)[:9]
    table = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(docs)], "doc_id long, text string, id string, rank int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.importance_draw(table, wanted, percent=40, least_words=20)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_draw(docs, target, 40, 20)


def test_importance_draw_without_rows_or_target(spark):
    table = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    nothing = table.limit(0)
    assert importance.importance_draw(nothing, table).count() == 0
    found = importance.importance_draw(table, nothing.select("text"), percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3] and sorted(r["n_features"] for r in found) == [1, 3, 3]


def plain_ranking(docs, items, k):
    def cut(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))

    held = [cut(t) for t in docs]
    n_docs, n_terms, df = sum(map(bool, held)), sum(c.total() for c in held), Counter(t for c in held for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in enumerate(held):
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in cut(text) if t in c)
            scores += [(-score, i)] * (score > 0)
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("tile, item_bytes", [(1024, 8_000_000), (7, 400)])
def test_lexical_ranking_is_the_plain_one(spark, monkeypatch, tile, item_bytes):
    monkeypatch.setattr(lexical, "TILE", tile)  # terms, documents and items in several blocks
    monkeypatch.setattr(lexical, "ITEM_BYTES", item_bytes)
    docs = ODD + texts(120, 3) + texts(10, 3)  # ties between copies
    items = [(0, None), (1, "..."), (2, "tie"), (3, "unheard-of"), *enumerate(texts(12, 4), 4), (20, docs[20])]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id long, text string, item long").repartition(4)
    found = lexical.rank_documents(table, spark.createDataFrame(items, "item_id int, text string"), k=5)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 5)


def test_lexical_ranking_of_nothing(spark):
    table = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a"), ("x", "a")], "item_id string, text string")
    assert lexical.rank_documents(table.limit(0), items).count() == 0
    assert lexical.rank_documents(table, items.limit(0)).count() == 0
    assert [r["item_id"] for r in lexical.rank_documents(table, items).collect()] == ["x"] * 4


def test_best_documents_are_kept_through_many_tiles():
    best, rng, rows = lexical._Best(3, 2), random.Random(1), []
    for _ in range(40):
        scores = [[rng.randint(0, 9) for _ in range(4000)] for _ in range(2)]
        ids = [rng.randint(0, 10**6) for _ in range(4000)]
        rows += [(item, -s, i) for item in (0, 1) for s, i in zip(scores[item], ids) if s]
        best.add(np.array(scores), pa.array(ids))
    found = [(r["item"], -r["score"], r["id"]) for r in best.table().to_pylist()]
    assert found == sorted(x for x in rows if x[0] == 0)[:3] + sorted(x for x in rows if x[0] == 1)[:3]
