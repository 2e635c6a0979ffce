"""Content-based side of the recommender: product trait clusters and customer affinity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions.columns import history_discount
from basketcast.operators.joins import bounded_broadcast
from basketcast.operators.kmeans import fit_kmeans_vectors, nearest_centre
from basketcast.sources.schemas import TRAIT_COLUMNS


def product_clusters(traits: DataFrame, k: int = 10) -> tuple[DataFrame, list[list[float]]]:
    """Cluster products on their 17 traits; return (product_code, cluster_id) and the centres.

    ``traits`` has ``product_code`` and the trait columns. Products with equal vectors
    share a cluster because assignment is a function of the vector.
    """
    centres = fit_kmeans_vectors(traits, TRAIT_COLUMNS, k)
    assigned = traits.select("product_code", nearest_centre(TRAIT_COLUMNS, centres).alias("cluster_id"))
    return assigned, centres


def cluster_profile(traits: DataFrame, clusters: DataFrame) -> DataFrame:
    """Mean trait vector and size of each cluster."""
    joined = traits.join(bounded_broadcast(clusters), "product_code")
    return (
        joined.groupBy("cluster_id")
        .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in TRAIT_COLUMNS], F.count(F.lit(1)).alias("cluster_size"))
        .orderBy("cluster_id")
    )


def cluster_order_share(shares: DataFrame) -> DataFrame:
    """The share of each customer's orders that hold a product of each cluster, from the ``shares`` of ``customer_histories``."""
    return shares.select("customer_id", "n_orders", F.posexplode("shares").alias("cluster_id", "share")).select("customer_id", "cluster_id", "n_orders", "share")


def _content_score(share: Column) -> Column:
    """Share discounted for short histories: ``abs(share * (1 - (n + 0.25) ** -0.6))``."""
    return F.abs(share * history_discount("n_orders"))


def content_affinity(shares: DataFrame) -> DataFrame:
    """Content score of each customer and cluster, from the rows of ``cluster_order_share``."""
    return shares.select("customer_id", "cluster_id", _content_score(F.col("share")).alias("content_score"))


def content_by_cluster(histories: DataFrame) -> DataFrame:
    """``customer_histories`` with the same scores, as one array per customer."""
    return histories.withColumn("content_by_cluster", F.transform("shares", _content_score))
