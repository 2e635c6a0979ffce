"""Rank documents for text items by weighted terms, as dense matrix products over tiles of terms and documents."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.llm.spans import small_parts, span_hashes, text_bytes, word_bounds
from basketcast.session import run_folder

ITEM_BYTES = 8_000_000
TILE = 1024
EXACT = 1 << 53


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all terms of the texts in a row, A-Z lower-cased, and the bounds of each text's terms."""
    data, bounds = text_bytes(texts)
    starts, ends, upto = word_bounds(data, bounds, letters=True, digits=True)
    return span_hashes(data, starts, ends, lower=True), upto


class _Best:
    """The k best documents of each item so far; of equal scores the smaller ids."""

    def __init__(self, k: int, items: int):
        self.k, self.least, self.rows, self.waiting = k, np.ones(items, np.int64), [], 0

    def add(self, scores: np.ndarray, ids: pa.Array) -> None:
        """Take the scores (items x documents) that are above 0 and not below an item's k-th so far."""
        item, doc = np.nonzero(scores >= self.least[:, None])
        self.rows.append(pa.table({"item": item, "id": ids.take(pa.array(doc)), "score": scores[item, doc]}))
        self.waiting += len(item)
        if self.waiting > 4 * self.k * len(self.least) + 100_000:
            self.rows = [self.table()]
            self.waiting = len(self.rows[0])

    def table(self) -> pa.Table:
        rows = pa.concat_tables(self.rows).sort_by([("item", "ascending"), ("score", "descending"), ("id", "ascending")])
        item = rows["item"].to_numpy()
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.k - 1
        self.least[item[last]] = rows["score"].to_numpy()[last]
        return rows.filter(pa.array(place < self.k))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item's text.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, A-Z lower-cased. Of N documents with a
    term, df hold the term, which weighs ``floor(1000 ln((2 N + 2) / (2 df + 1)))``; the L terms of all documents make n
    of this one, whose length counts as m = 50 + 50 n N div L. It scores the sum over the item's distinct terms of weight *
    (10^9 tf div (1000 tf + 20 m)), where tf is how often it holds the term. All but the logarithm is in whole numbers.

    Documents are cut into terms once: what is kept of each is its length and how often it holds the items' terms. A
    tile of documents then makes a dense matrix of impacts (terms x documents), which the matrix of the items (items x terms)
    multiplies in float64, at most so many terms at once that no sum reaches 2^53: the products are exact. Each
    task keeps the best ``k`` of its documents for each item. Items are taken in blocks of about ``ITEM_BYTES`` of
    text, each with its own pass over the documents. Terms are known by 64-bit hashes.

    Returns the item column, ``rank`` (from 1), the id column and ``score``; equal scores are ranked by ascending id, a null
    id last. Items without text or terms have no rows, nor has an empty table. A repeated item has its rows repeated, and repeated documents each take part. Only the named columns are read.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "lexical")
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + total // ITEM_BYTES
    found = None
    for number in range(n_blocks):
        block = asked.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == number) if n_blocks > 1 else asked
        part = _rank_for_block(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), block.toArrow(), k, f"{folder}/{number}")
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("item").cast(items.schema[item_col].dataType).alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _rank_for_block(docs: DataFrame, items: pa.Table, k: int, folder: str) -> DataFrame:
    spark, id_field = docs.sparkSession, docs.schema[0]
    hashes, upto = _terms(items["text"].combine_chunks())
    vocabulary, column = np.unique(hashes, return_inverse=True)
    holds = np.zeros((len(items), len(vocabulary)), bool)
    holds[np.repeat(np.arange(len(items)), np.diff(upto)), column] = True

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, 1):
                terms, bounds = _terms(part.column(1))
                place = np.minimum(np.searchsorted(vocabulary, terms), max(0, len(vocabulary) - 1))
                known = np.flatnonzero(vocabulary[place] == terms) if len(vocabulary) else np.zeros(0, np.int64)
                owner = np.searchsorted(bounds, known, "right") - 1
                pairs, tf = np.unique(owner * len(vocabulary) + place[known], return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(1, len(part)) * len(vocabulary))
                held = [x.astype("<i4").tobytes() for x in np.split(pairs % max(1, len(vocabulary)), cuts)]
                times = [x.astype("<i8").tobytes() for x in np.split(tf, cuts)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(bounds)), pa.array(held, pa.binary()), pa.array(times, pa.binary())], ["id", "n", "terms", "tf"])

    def holders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            df += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=len(df))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(df))), pa.array(df)], ["term", "docs"])

    counted = T.StructType([id_field, T.StructField("n", T.LongType()), T.StructField("terms", T.BinaryType()), T.StructField("tf", T.BinaryType())])
    docs.mapInArrow(count, counted).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    n_docs, n_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in counts.select("terms").mapInArrow(holders, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    most = 10**6 * max(1, int(weights.max(initial=0)))  # what a term adds to a score at most
    width = min(TILE, EXACT // most)
    shared = spark.sparkContext.broadcast((holds, weights))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holds, weights = shared.value
        best = _Best(k, len(holds))
        for batch in batches:
            for at in range(0, len(batch), TILE):
                part = batch.slice(at, TILE)
                terms = [np.frombuffer(x.as_py(), "<i4") for x in part.column(2)]
                doc = np.repeat(np.arange(len(part)), [len(x) for x in terms])
                term, tf = np.concatenate(terms), np.frombuffer(b"".join(part.column(3).to_pylist()), "<i8")
                m = np.array([50 + 50 * n * n_docs // max(1, n_terms) for n in part.column(1).to_pylist()], np.int64)  # Python's integers can't overflow
                impact = weights[term] * (10**9 * tf // (1000 * tf + 20 * m[doc]))
                scores = np.zeros((len(holds), len(part)), np.int64)
                for left in range(0, len(weights), width):
                    own = (term >= left) & (term < left + width)
                    tile = np.zeros((min(width, len(weights) - left), len(part)))
                    tile[term[own] - left, doc[own]] = impact[own]
                    scores += (holds[:, left : left + width].astype(np.float64) @ tile).astype(np.int64)
                best.add(scores, part.column(0))
        if best.rows:
            yield from best.table().combine_chunks().to_batches()

    def top(rows: DataFrame, *keys: str) -> DataFrame:
        order = W.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("id"))
        return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    scored = counts.mapInArrow(score, T.StructType([T.StructField("item", T.LongType()), id_field, T.StructField("score", T.LongType())]))
    # first within shares of an item's rows, so that no task gets what all tasks have kept for an item
    ranked = top(top(scored.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(64))), "item", "share"), "item")
    names = spark.createDataFrame(pa.table({"number": np.arange(len(items)), "name": items["item"]}))
    return ranked.join(F.broadcast(names), F.col("item") == F.col("number")).select(F.col("name").alias("item"), "rank", "id", "score")
