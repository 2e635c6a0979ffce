"""Language identification with hyperdimensional n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIMENSIONS = 1024
LETTERS = 64
BLOCK_CHARS = 1_000_000


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of each code point: letters have 1 to 63, shared where there are more; all else has 0."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x40000):
        if (c := chr(code)).isalpha():
            table[code] = 1 + ord(c.lower()[0]) % (LETTERS - 1)
    return table


class Profiles:
    """Vectors of trigrams and of whole texts.

    Each letter has a random vector of +1 and -1. A trigram binds (multiplies) its letters' vectors, the first
    rotated twice and the second once, so that order counts. A text bundles (adds) its trigrams' vectors.
    """

    def __init__(self) -> None:
        letters = np.random.default_rng(5).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
        self.third, self.second, self.first = letters, np.roll(letters, 1, 1), np.roll(letters, 2, 1)
        self.bound = np.zeros((LETTERS**3, DIMENSIONS), np.int8)  # filled in as trigrams turn up
        self.has = np.zeros(LETTERS**3, bool)

    def text(self, text: str) -> np.ndarray | None:
        """The vector of a whole text, or None if it has no letter."""
        counts = np.zeros(LETTERS**3, np.int64) if len(text) > BLOCK_CHARS else None
        for at in range(0, len(text), BLOCK_CHARS):
            codes = np.frombuffer(text[max(0, at - 2) : at + BLOCK_CHARS].encode("utf-32-le", "replace"), np.uint32)
            s = np.concatenate([[0], _symbols()[codes], [0]]).astype(np.int32)
            s = s[np.concatenate([[True], (s[1:] != 0) | (s[:-1] != 0)])]
            grams = (s[:-2] * LETTERS + s[1:-1]) * LETTERS + s[2:]
            if counts is None:
                grams, weights = np.unique(grams[s[1:-1] > 0], return_counts=True)
            else:
                counts += np.bincount(grams[s[1:-1] > 0], minlength=LETTERS**3)
        if not text:
            return None
        if counts is not None:
            grams = np.flatnonzero(counts)
            weights = counts[grams]
        if not len(grams):
            return None
        new = grams[~self.has[grams]]
        if len(new):
            a, b, c = new // LETTERS**2, new // LETTERS % LETTERS, new % LETTERS
            self.bound[new] = self.first[a] * self.second[b] * self.third[c]
            self.has[new] = True
        return weights.astype(np.float32) @ self.bound[grams].astype(np.float32)


@lru_cache(maxsize=1)
def profiles() -> Profiles:
    return Profiles()


def language_prototypes(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """The bundle of all texts of each language, scaled to length 1.

    Each text counts with length 1, whatever its size. Rows without a language or letters teach nothing.
    What comes to the driver is one vector per language.
    """

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if (v := profiles().text(text.as_py() or "")) is not None and v.any():
                    sums[lang] = sums.get(lang, 0) + v.astype(np.float64) / np.linalg.norm(v)
        for lang, v in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(v)), pa.array(np.arange(len(v)), pa.int32()), pa.array(v)], ["lang", "place", "value"])

    found = (
        docs.filter(F.col(lang_col).isNotNull())
        .select(lang_col, text_col)
        .mapInArrow(bundle, "lang string, place int, value double")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "value"))), lambda x: x["value"]).alias("vector"))
        .orderBy("lang")
        .collect()
    )
    return {r["lang"]: np.array(r["vector"]) / (np.linalg.norm(r["vector"]) or 1) for r in found}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language whose prototype has the largest cosine with each whole text's vector.

    Prototypes are compared without what they have in common (their mean), which sharpens small
    differences. Returns the id column, ``lang_pred`` and ``score`` (the cosine, 0 to 1), a row for each input row.
    Texts that are null or have no letter, and all texts if there are no prototypes, get ``und`` and 0.
    An empty table gives no rows. Only the two named columns are read.
    """
    names = sorted(prototypes)
    known = np.array([prototypes[n] for n in names]) if names else np.zeros((0, DIMENSIONS))
    if len(names) > 1:
        known = known - known.mean(0)
        known /= np.maximum(np.linalg.norm(known, axis=1, keepdims=True), 1e-12)
    known = known.astype(np.float32)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1):
                v = profiles().text(text.as_py() or "") if names else None
                if v is None:
                    langs.append("und")
                    scores.append(0.0)
                else:
                    cosines = known @ v / max(float(np.linalg.norm(v)), 1e-12)
                    langs.append(names[int(cosines.argmax())])
                    scores.append(min(1.0, max(0.0, float(cosines.max()))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], [id_col, "lang_pred", "score"])

    schema = T.StructType([docs.schema[id_col], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select(id_col, text_col).mapInArrow(predict, schema)
