"""Token counts through a cache keyed by content and tokenizer digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.spans import small_parts
from basketcast.llm.tokens import encoder

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def tokenizer_digest(path: str) -> str:
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """One row (digest, n_tokens) per text counted before with this tokenizer; none where no cache exists."""
    try:
        kept = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        kept = spark.createDataFrame([], CACHE_SCHEMA)
    return kept.filter(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text, encoding only contents that the cache folder lacks.

    Texts are normalised by taking null as empty and digested with SHA-256. Of each digest that the
    cache doesn't hold for this tokenizer file, one text is encoded, without added special tokens;
    the counts are appended to the cache, and all rows take theirs from it. Only digests meet in
    the joins that may be skewed; texts move once, spread by digest and id.

    Returns the id column, ``n_bytes`` (UTF-8) and ``n_tokens``, a row for each input row: repeated
    rows and null ids included. An empty table gives no rows. Only the two named columns are read.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    digests = texts.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    missing = (
        digests.groupBy("digest")
        .agg(F.min("id").alias("id"))
        .join(stored_counts(spark, cache, version), "digest", "left_anti")
        .select(F.col("digest").alias("missing"), F.col("id").alias("holder"))
    )
    to_encode = texts.join(
        missing.hint("shuffle_hash"), (F.col("digest") == F.col("missing")) & F.col("id").eqNullSafe(F.col("holder")), "left_semi"
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in small_parts(whole, 1)):
            _, bounds = encoder(tokenizer).ids(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(bounds), pa.int64())], ["digest", "n_tokens"])

    (
        to_encode.select("digest", "text")
        .mapInArrow(encode, "digest binary, n_tokens long")
        .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
        .write.mode("append")
        .parquet(cache)
    )
    counted = digests.join(stored_counts(spark, cache, version), "digest")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
