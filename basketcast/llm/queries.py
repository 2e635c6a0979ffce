"""Jobs over the text tables of a folder; each takes a session and the folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm import importance, jaccard, languages, lexical, mixing, multi_index, nearest, packing, quality, secrets, token_counts, toxicity, warc
from basketcast.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read the archives back, and list each page's payload and record type."""
    archives = f"{run_folder(spark, 'archives')}/warc"
    pages = _table(spark, folder, "pages")
    warc.write_archives(pages, archives)
    key = pages.schema["page_id"].dataType
    return warc.read_archives(spark, archives).select(
        F.col("key").cast(key).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(key).alias("refers_to"), "complete"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from profiles of the documents that aren't held out (a quarter is)."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    prototypes = languages.language_prototypes(docs.filter(~F.col("held_out")))
    found = languages.predict_language(docs, prototypes)
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    ledger = quality.quality_ledger(_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes(F.col("failures"), "base")).alias("base_failed"),
        quality.passes(F.col("failures"), "v1").alias("kept"),
        "failures",
    )


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they are over 1024; the run starts with an empty cache."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer(), f"{run_folder(spark, 'token-counts')}/cache")
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes at the target weights."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    mix = mixing.plan_mix(docs, size=F.col("words"))
    return mix.select("document.doc_id", "size", "source_size", "target", "taken", "copies")


def secret_spans_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"), words=_tokenizer())

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(secrets.span_list(patterns), 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans")
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, _table(spark, folder, "labels")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, those most like the benchmark's texts with the greatest chance."""
    return importance.importance_draw(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return multi_index.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item's terms best."""
    return lexical.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
