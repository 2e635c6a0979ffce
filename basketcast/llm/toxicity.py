"""Severity of toxic language: ordinal regression with cumulative links on words and word beginnings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.llm.spans import mix, span_hashes, text_bytes, word_bounds

BEGINNING = 5
SAMPLE = 16_000
LEAST_TEXTS = 4


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word of each text and of its first ``BEGINNING`` bytes, and the number of the text of each."""
    data, bounds = text_bytes(column)
    starts, ends, words = word_bounds(data, bounds, letters=True)
    text = np.repeat(np.arange(len(column)), np.diff(words))
    whole = span_hashes(data, starts, ends, lower=True)
    beginning = mix(span_hashes(data, starts, np.minimum(ends, starts + BEGINNING), lower=True) + np.uint64(1))
    return np.concatenate([whole, beginning]), np.concatenate([text, text])


@dataclass(frozen=True)
class SeverityModel:
    """P(grade > k) = sigmoid(score - thresholds[k]); the score sums the weights of a text's features.

    All thresholds share the weights. No weight is below 0, so harmless words can't make up for an insult,
    however long the text. ``features`` is sorted.
    """

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, texts: list[np.ndarray], grades: np.ndarray, steps: int = 250, rate: float = 0.1) -> SeverityModel:
        """Maximum likelihood by Adam over the feature sets of texts and their grades 0, 1, 2, ...

        A feature has a weight only if it explains more than about three texts (a linear penalty).
        """
        features, texts_with = np.unique(np.concatenate([*texts, np.zeros(0, np.uint64)]), return_counts=True)
        features = features[texts_with >= LEAST_TEXTS]
        # text by text and, below, in slices: the arrays over all features of all texts are large
        places = []
        for text in texts:
            at = np.searchsorted(features, text).astype(np.int32)
            places.append(at[features.take(at, mode="clip") == text] if len(features) else at[:0])
        row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(p) for p in places])
        place = np.concatenate([*places, np.zeros(0, np.int32)])
        del places, texts_with
        slices = [slice(at, at + 1_000_000) for at in range(0, len(row), 1_000_000)]
        cuts = int(grades.max(initial=0))
        above = (grades[:, None] > np.arange(cuts)).mean(0) if len(grades) else np.zeros(0)
        start = np.log((1 - above + 1e-6) / (above + 1e-6))
        x = np.concatenate([np.zeros(len(features)), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
        first = second = np.zeros(len(x))
        n = len(features)

        def thresholds(x: np.ndarray) -> np.ndarray:
            return np.cumsum(np.concatenate([x[n : n + 1], np.exp(x[n + 1 :])]))

        for step in range(1, steps + 1 if cuts else 1):
            t = thresholds(x)
            score = sum((np.bincount(row[s], x[:n][place[s]], len(texts)) for s in slices), np.zeros(len(texts)))
            over = 1 / (1 + np.exp(np.clip(np.concatenate([[-np.inf], t, [np.inf]]) - score[:, None], -500, 500)))
            low, high = over[np.arange(len(texts)), grades], over[np.arange(len(texts)), grades + 1]
            chance = np.maximum(low - high, 1e-9)
            by_score = -(low * (1 - low) - high * (1 - high)) / chance / len(texts)
            by_cut = np.zeros(cuts + 2)
            np.add.at(by_cut, grades, low * (1 - low) / chance / len(texts))
            np.add.at(by_cut, grades + 1, -high * (1 - high) / chance / len(texts))
            later = np.cumsum(by_cut[1:-1][::-1])[::-1]
            by_feature = sum((np.bincount(place[s], by_score[row[s]], n) for s in slices), np.zeros(n))
            gradient = np.concatenate([by_feature + 3 / len(texts), later[:1], later[1:] * np.exp(x[n + 1 :])])
            first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
            x -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            np.maximum(x[:n], 0, out=x[:n])
        used = x[:n] > 0
        return cls(features[used], x[:n][used], thresholds(x) if cuts else np.zeros(0))

    def chances(self, column: pa.Array) -> np.ndarray:
        """P(grade > k) of each text, for k = 0, 1, ...; 0 for texts without words."""
        score = np.zeros(len(column))
        flat, text = text_features(column)
        if len(self.features):
            place = np.minimum(np.searchsorted(self.features, flat), len(self.features) - 1)
            known = self.features[place] == flat
            pairs = np.unique(text[known] * len(self.features) + place[known])
            score = np.bincount(pairs // len(self.features), self.weights[pairs % len(self.features)], len(column))
        has_words = np.bincount(text, minlength=len(column)) > 0
        return has_words[:, None] / (1 + np.exp(np.clip(self.thresholds - score[:, None], -500, 500)))


def severity_grades(texts: list[np.ndarray], toxic: np.ndarray, most: int = 3) -> np.ndarray:
    """Grades for documents that are only labelled toxic or not: 0 if not, else 1 to ``most``.

    A toxic text's grade is the number of different words and beginnings in it that occur in several toxic
    texts and in no other, in equal steps over the toxic texts.
    """
    none = np.zeros(0, np.uint64)
    telling, held = np.unique(np.concatenate([*(t for t, bad in zip(texts, toxic) if bad), none]), return_counts=True)
    telling = np.setdiff1d(telling[held >= LEAST_TEXTS], np.concatenate([*(t for t, bad in zip(texts, toxic) if not bad), none]))
    own = np.array([np.isin(t, telling).sum() for t, bad in zip(texts, toxic) if bad])
    cuts = np.quantile(own, np.arange(1, most) / most) if len(own) else np.zeros(0)
    grades = np.zeros(len(texts), np.int64)
    grades[toxic > 0] = 1 + np.searchsorted(cuts, own, "left")
    return grades


def fit_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE) -> SeverityModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    Rows without a label or text teach nothing. Only sets of feature hashes come to the driver, and of these only
    features that ``LEAST_TEXTS`` toxic texts hold: the penalty keeps the weights of all others at 0.
    """
    chosen = labels.filter(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label")).dropDuplicates([id_col])
    chosen = chosen.join(docs.filter(F.col(text_col).isNotNull()).select(id_col).distinct(), id_col).orderBy(F.xxhash64(id_col), id_col).limit(sample)

    def features(batches: Iterable[pa.RecordBatch], known: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, text = text_features(batch.column(1))
            if known is not None:
                held = np.isin(flat, known)
                flat, text = flat[held], text[held]
            order = np.lexsort([flat, text])
            flat, text = flat[order], text[order]
            new = np.concatenate([[True], (flat[1:] != flat[:-1]) | (text[1:] != text[:-1])]) if len(flat) else np.zeros(0, bool)
            flat, cuts = flat[new], np.searchsorted(text[new], np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([flat[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["label", "features"])

    labelled = docs.join(F.broadcast(chosen), id_col).select("label", text_col)
    toxic = labelled.filter("label > 0").mapInArrow(features, "label int, features binary").collect()
    held, texts_with = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(r["features"], np.uint64) for r in toxic)]), return_counts=True)
    known = docs.sparkSession.sparkContext.broadcast(held[texts_with >= LEAST_TEXTS])
    found = labelled.mapInArrow(lambda batches: features(batches, known.value), "label int, features binary").collect()
    texts = [np.frombuffer(r["features"], np.uint64) for r in found]
    return SeverityModel.fit(texts, severity_grades(texts, np.array([r["label"] > 0 for r in found], np.int64)))


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The expected severity grade of every whole text.

    Returns the id column, ``severity`` (the sum over k of P(grade > k)) and ``toxic`` (whether grade 1 or more is
    likelier than not), a row for each input row. Texts that are null or have no word have 0, and with a
    model fitted on no toxic texts all have. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                chances = shared.value.chances(part.column(1))
                toxic = chances[:, 0] > 0.5 if chances.shape[1] else np.zeros(len(part), bool)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(chances.sum(1)), pa.array(toxic)], [id_col, "severity", "toxic"])

    schema = T.StructType([docs.schema[id_col], T.StructField("severity", T.DoubleType()), T.StructField("toxic", T.BooleanType())])
    return docs.select(id_col, text_col).mapInArrow(score, schema)
