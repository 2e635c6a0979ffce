"""Draw documents that resemble a target text collection, by importance weights over hashed word features."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from basketcast.llm.spans import small_parts, span_hashes, text_bytes, word_bounds
from basketcast.operators.ranking import rank_all
from basketcast.session import run_folder

SLICE_CHARS = 1_000_000
PART_BYTES = 8_000_000
BREAK = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


@lru_cache(maxsize=1)
def _splitter() -> Tokenizer:
    """An untrained tokenizer that only cuts lower-cased text into words: runs of a-z, digits and characters beyond ASCII."""
    splitter = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    splitter.pre_tokenizer = pre_tokenizers.Split(Regex(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "removed", invert=True)
    return splitter


def _word_offsets(data: bytes) -> np.ndarray:
    """Start and end byte of each word of a lower-cased text; long texts are cut between words."""
    text, at, upto, found = data.decode(), 0, 0, [np.zeros((0, 2), np.int64)]
    while at < len(text):
        cut = BREAK.search(text, at + SLICE_CHARS) if len(text) > at + SLICE_CHARS else None
        part = text[at : cut.start() if cut else len(text)]
        offsets = np.array(_splitter().encode(part).offsets, np.int64).reshape(-1, 2)
        size = len(part)
        if not part.isascii():
            encoded = np.frombuffer(part.encode(), np.uint8)
            size = len(encoded)
            offsets = np.append(np.flatnonzero((encoded & 0xC0) != 0x80), size)[offsets]
        found.append(offsets + upto)
        at, upto = at + len(part), upto + size
    return np.concatenate(found)


@lru_cache(maxsize=1)
def _crc_steps() -> np.ndarray:
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> 1) ^ (np.uint32(0xEDB88320) * (steps & 1))
    return steps


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | int = 0) -> np.ndarray:
    """The CRC-32 of each span of bytes, going on from the CRC-32 of what stands before it."""
    order = np.argsort(starts - ends, kind="stable")  # longest first, so that those with a next byte come first
    start, length = starts[order], (ends - starts)[order]
    crc = ~np.broadcast_to(np.asarray(before, np.uint32), len(starts))[order]
    for k in range(min(64, int(length[0]) if len(length) else 0)):
        n = np.searchsorted(-length, -k)
        crc[:n] = _crc_steps()[(crc[:n] ^ data[start[:n] + k]) & 255] ^ (crc[:n] >> 8)
    crc = ~crc
    for i in range(np.searchsorted(-length, -64)):
        crc[i] = zlib.crc32(data[start[i] + 64 : start[i] + length[i]], int(crc[i]))
    out = np.empty(len(starts), np.uint32)
    out[order] = crc
    return out


def feature_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and pair of neighbouring words of each text, in a row, and each text's number of words.

    No word holds a space, so texts are first divided there, and of equal parts one is cut into words for all.
    """
    data, bounds = text_bytes(texts)
    raw = data.tobytes().lower()  # of bytes, only A-Z
    data = np.frombuffer(raw, np.uint8)
    starts, ends, upto = word_bounds(data, bounds)
    which, distinct = pd.factorize(span_hashes(data, starts, ends))
    first = np.empty(len(distinct), np.int64)
    first[which[::-1]] = np.arange(len(which) - 1, -1, -1)
    parts = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    begins = np.cumsum([0, *(len(part) + 1 for part in parts)])
    offsets = _word_offsets(b" ".join(parts))
    held = np.searchsorted(offsets[:, 0], begins)  # the words of part i are held[i] to held[i + 1]
    counts = np.diff(held)[which]
    ends_at = np.cumsum(counts)
    word = np.repeat(held[which] - ends_at + counts, counts) + np.arange(counts.sum())
    shift = np.repeat(starts - begins[which], counts)
    starts, ends = offsets[word, 0] + shift, offsets[word, 1] + shift
    n = np.diff(np.append(0, ends_at)[upto])

    joined = np.frombuffer(b" ".join(parts), np.uint8)
    words = crc32_of_spans(joined, offsets[:, 0], offsets[:, 1])[word]
    owner = np.repeat(np.arange(len(n)), n)
    left = np.flatnonzero(owner[1:] == owner[:-1])
    space = _crc_steps()[(~words[left] ^ 32) & 255] ^ (~words[left] >> 8)
    pairs = crc32_of_spans(data, starts[left + 1], ends[left + 1], ~space)
    place = 2 * np.arange(len(words)) - np.cumsum(n > 0)[owner] + 1  # a text of n words has 2n - 1 features
    found = np.empty(len(words) + len(pairs), np.uint32)
    found[place], found[place[left] + 1] = words, pairs
    return found % buckets, n


def importance_draw(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Draw ``percent`` of the documents, those most like the texts of ``target`` with the greatest chance.

    Features are words and pairs of neighbouring words, A-Z lower-cased, counted in ``buckets`` by CRC-32. A bucket's gain
    is the logarithm (in thousandths, rounded down) of its share in the target over its share in ``docs``, each with one more
    count a bucket. A document's weight is the mean gain of its features, rounded down. Adding Gumbel noise, which a hash of
    ``seed`` and the id gives, and taking the highest scores draws without replacement in proportion to the weights.

    Texts are cut into words once; their buckets are written and read again. Only ``buckets`` gains go through the driver.

    Returns the id column, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1 by score, then the smaller id; null
    if not drawn), a row for each input row. Texts that are null or without words have weight 0; documents of fewer than
    ``least_words`` words are never drawn. A null id counts as empty text in the hash. Repeated rows each take part. Without
    documents there are no rows, and without target texts all gains follow from empty counts. Only the two named columns are read.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "importance")
    id_field, small = T.StructField("id", docs.schema[id_col].dataType), "<u2" if buckets <= 1 << 16 else "<u4"

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch, 1, PART_BYTES):
                found, n = feature_buckets(part.column(1), buckets)
                ends = np.cumsum(np.maximum(0, 2 * n - 1))
                own = [x.astype(small).tobytes() for x in np.split(found, ends[:-1])]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n), pa.array(own, pa.binary())], ["id", "n_words", "features"])

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch.column(0):
                total += np.bincount(np.frombuffer(own.as_py(), small), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    def histogram(rows: DataFrame, name: str) -> tuple[DataFrame, np.ndarray]:
        rows.mapInArrow(hashed, T.StructType([rows.schema[0], T.StructField("n_words", T.LongType()), T.StructField("features", T.BinaryType())])).write.parquet(f"{folder}/{name}")
        kept, total = spark.read.parquet(f"{folder}/{name}"), np.zeros(buckets)
        for bucket, n in kept.select("features").mapInArrow(counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
            total[bucket] = n
        return kept, total

    kept, own = histogram(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "documents")
    _, wanted = histogram(target.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), "target")
    all_own, all_wanted = own.sum() + buckets, wanted.sum() + buckets
    gains = np.array([math.floor(1000 * math.log((t + 1) * all_own / ((s + 1) * all_wanted))) for s, t in zip(own.tolist(), wanted.tolist())], np.int64)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [np.frombuffer(x.as_py(), small) for x in batch.column(2)]
            n = np.array([len(x) for x in features], np.int64)
            weight = np.array([gains[x].sum() for x in features], np.int64) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(n), pa.array(weight)], ["id", "n_words", "n_features", "weight"])

    longs = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    kept.mapInArrow(weigh, T.StructType([id_field, *longs])).withColumn("score", score).write.parquet(f"{folder}/weights")
    scored = spark.read.parquet(f"{folder}/weights")
    long_enough = F.col("n_words") >= least_words
    drawn = percent * scored.filter(long_enough).count() // 100
    ranked = rank_all(scored.filter(long_enough), F.desc("score"), F.asc_nulls_last("id"))
    rest = scored.filter(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    result = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest)
    return result.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
