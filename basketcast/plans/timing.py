"""Timing job: features, value segments and a three-class next-purchase classifier.

Class 2 means the customer is expected back within 20 days, class 1 within 21 to 50 days,
class 0 later or never. Training labels the history at a cutoff with what happened after
it; scoring rebuilds the same features at an as-of date and applies the saved model.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property
from math import ceil
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast import DEFAULT_AS_OF
from basketcast.functions.columns import SEGMENTS, business_day, date_side, timing_text, value_segment
from basketcast.operators import timing_features as tf
from basketcast.operators.cleaning import purchase_lines
from basketcast.operators.kmeans import fit_kmeans_1d, label_1d
from basketcast.session import keep_partitioned, run_folder
from basketcast.sources.readers import read_receipt_lines
from basketcast.sources.writers import write_table

#: Columns the timing job needs from the receipt lines.
TIMING_INPUT_COLUMNS = [
    "token_primary_account_identifier", "dw_gc_header", "business_date", "actqtysold", "actprodprice",
]

#: The 15 classifier features, in order.
FEATURES = [
    "recency", "recency_cluster", "revenue", "revenue_cluster", "frequency", "frequency_cluster",
    "overall_score", "day_diff", "day_diff2", "day_diff3", "gap_mean", "gap_std",
    "segment_high", "segment_low", "segment_mid",
]

#: Training rows of one task: more tasks aren't worth it below the first number, and a task has no more than the second.
LEAST_ROWS_A_TASK, MOST_ROWS_A_TASK = 5_000, 500_000

SEGMENT_INDICATORS = [("segment_high", SEGMENTS[2]), ("segment_low", SEGMENTS[0]), ("segment_mid", SEGMENTS[1])]


class TimingFeatures:
    """Features of every history customer at one cutoff date; lines after ``until`` are never read."""

    def __init__(self, spark: SparkSession, lines_path: str, cutoff: date = DEFAULT_AS_OF, rfm_clusters: int = 3, until: date | None = None):
        self.spark = spark
        self.lines_path = lines_path
        self.cutoff = cutoff
        self.until = until
        self.k = rfm_clusters
        self.raw = read_receipt_lines(spark, lines_path, required=TIMING_INPUT_COLUMNS)
        if until is not None:
            self.raw = self.raw.where(business_day("business_date") <= F.lit(until))

    def at(self, cutoff: date, until: date) -> TimingFeatures:
        """The features at another cutoff, from no line after ``until``.

        If the (customer, day) totals of this one are there and reach so far, the receipt lines aren't read again.
        """
        other = TimingFeatures(self.spark, self.lines_path, cutoff, self.k, until)
        if "daily" in self.__dict__ and (self.until is None or until <= self.until):
            other.__dict__["daily"] = self.daily.where(F.col("day") <= F.lit(until)).withColumn("side", date_side("day", cutoff))
            if cutoff == self.cutoff <= until:  # the same history has the same value clusters
                other.__dict__["rfm_centres"] = self.rfm_centres
        return other

    @cached_property
    def lines(self) -> DataFrame:
        return purchase_lines(self.raw, self.cutoff)

    @cached_property
    def daily(self) -> DataFrame:
        # (customer, day) totals feed every feature and the k-means fits read them
        # repeatedly, so they are kept, partitioned by customer, rather than rebuilt.
        return keep_partitioned(tf.daily_totals(self.lines), "customer_id")

    @property
    def purchase_days(self) -> DataFrame:
        return tf.purchase_days(self.daily)

    @cached_property
    def bounds(self) -> DataFrame:
        return tf.purchase_date_bounds(self.daily)

    @property
    def next_purchase_gap(self) -> DataFrame:
        return tf.next_purchase_gap(self.bounds)

    @property
    def labels(self) -> DataFrame:
        return tf.timing_labels(self.next_purchase_gap)

    @cached_property
    def rfm(self) -> DataFrame:
        return tf.customer_rfm(self.daily)

    @cached_property
    def lags(self) -> DataFrame:
        return tf.purchase_gap_lags(tf.history_days(self.daily))

    @property
    def gap_stats(self) -> DataFrame:
        return tf.purchase_gap_stats(self.lags)

    @property
    def latest_gaps(self) -> DataFrame:
        return tf.latest_gap_features(self.lags)

    @cached_property
    def rfm_centres(self) -> dict[str, list[float]]:
        return fit_kmeans_1d(self.rfm, ["recency", "revenue", "frequency"], self.k)

    @cached_property
    def rfm_clusters(self) -> DataFrame:
        c = self.rfm_centres
        return self.rfm.select(
            "customer_id",
            "recency",
            label_1d(F.col("recency"), c["recency"], descending=True).alias("recency_cluster"),
            "revenue",
            label_1d(F.col("revenue"), c["revenue"]).alias("revenue_cluster"),
            "frequency",
            label_1d(F.col("frequency"), c["frequency"]).alias("frequency_cluster"),
        )

    @cached_property
    def segments(self) -> DataFrame:
        score = (F.col("recency_cluster") + F.col("revenue_cluster") + F.col("frequency_cluster")).cast("int")
        return self.rfm_clusters.withColumn("overall_score", score).withColumn("segment", value_segment("overall_score"))

    def feature_matrix(self, with_label: bool = True) -> DataFrame:
        """The 15 features (and the label) of customers with at least four purchase days.

        Value clusters are fitted on every history customer before this filter.
        """
        fm = self.segments.join(self.latest_gaps, "customer_id")
        cols = [
            "customer_id", "recency", "recency_cluster", "revenue", "revenue_cluster", "frequency",
            "frequency_cluster", "overall_score", "day_diff", "day_diff2", "day_diff3", "gap_mean", "gap_std",
        ] + [(F.col("segment") == v).cast("int").alias(name) for name, v in SEGMENT_INDICATORS]
        if with_label:
            fm = fm.join(self.labels.select("customer_id", "label"), "customer_id")
            cols.append("label")
        else:
            cols.append("segment")
        return fm.select(*cols)


def split_train_test(customers: DataFrame, seed: int = 44, test_share: float = 0.2) -> DataFrame:
    """Assign each customer to 'train' or 'test' from a hash of the seed and its key alone."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("customer_id")), F.lit(1_000_000))
    return customers.withColumn(
        "split", F.when(bucket < F.lit(int(round(test_share * 1_000_000))), F.lit("test")).otherwise(F.lit("train"))
    )


def timing_pipeline(max_depth: int = 5, rounds: int = 10, seed: int = 44) -> Pipeline:
    """Feature vector, then one boosted-tree model per class (one-vs-rest)."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(maxDepth=max_depth, maxIter=rounds, seed=seed, labelCol="label_value", featuresCol="features")
    ovr = OneVsRest(classifier=gbt, labelCol="label_value", featuresCol="features", predictionCol="prediction", parallelism=3)
    return Pipeline(stages=[assembler, ovr])


def training_table(train_rows: DataFrame) -> DataFrame:
    """The columns that the classifier learns from, written once and read in few partitions.

    A fit runs hundreds of short jobs over these rows, and each task of each job reports to the driver. So there are no more
    tasks than cores until a task has ``MOST_ROWS_A_TASK`` rows, however many shuffle partitions the features came from.
    """
    spark = train_rows.sparkSession
    label = F.col("label").cast("double").alias("label_value")
    kept = write_table(train_rows.select(*FEATURES, label), f"{run_folder(spark, 'timing-training')}/rows")
    n = kept.count()
    tasks = max(min(spark.sparkContext.defaultParallelism, ceil(n / LEAST_ROWS_A_TASK)), ceil(n / MOST_ROWS_A_TASK), 1)
    return kept.coalesce(tasks)


def train_timing_model(train_rows: DataFrame, max_depth: int = 5, rounds: int = 10, seed: int = 44) -> PipelineModel:
    """Fit the classifier on labelled feature rows."""
    return timing_pipeline(max_depth, rounds, seed).fit(training_table(train_rows))


def predict_timing(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Attach ``predicted_class`` (0, 1 or 2) to feature rows."""
    keep = rows.columns
    return model.transform(rows).select(*keep, F.col("prediction").cast("int").alias("predicted_class"))


def compare_depths(rows: DataFrame, depths: Sequence[int], folds: int = 5, seed: int = 44) -> DataFrame:
    """Cross-validate the classifier at each tree depth: per depth and fold, customers and how many are predicted right.

    A customer's fold depends on the seed and its key alone. ``chosen`` marks the depth with most customers right over all
    folds, the smallest of equals. Only these counts reach the driver; the feature rows are written once for all fits.
    """
    spark = rows.sparkSession
    # the word keeps folds independent of the hash that splits off the test customers
    fold = F.pmod(F.xxhash64(F.lit("fold"), F.lit(seed), F.col("customer_id")), F.lit(folds)).cast("int")
    kept = keep_partitioned(rows.withColumn("fold", fold), "customer_id")
    sizes = {r["fold"]: r["count"] for r in kept.groupBy("fold").count().collect()}

    def n_correct(depth: int, k: int) -> int:
        if not sizes.get(k) or sizes[k] == sum(sizes.values()):  # nobody to predict, or nobody to learn from
            return 0
        model = train_timing_model(kept.where(F.col("fold") != k), depth, seed=seed)
        return predict_timing(model, kept.where(F.col("fold") == k)).where(F.col("predicted_class") == F.col("label")).count()

    runs = [(depth, k) for depth in depths for k in range(folds)]
    with ThreadPool(folds) as pool:  # a fit is a chain of short jobs, so several share the cluster
        right = dict(zip(runs, pool.map(inheritable_thread_target(spark)(lambda run: n_correct(*run)), runs)))
    best = max(sorted(depths), key=lambda depth: sum(right[depth, k] for k in range(folds)))
    found = [(depth, k, sizes.get(k, 0), right[depth, k], int(depth == best)) for depth, k in runs]
    return spark.createDataFrame(found, "max_depth int, fold int, n_customers long, n_correct long, chosen int").select(
        "max_depth", "fold", "n_customers", "n_correct", F.try_divide(F.col("n_correct").cast("double"), F.col("n_customers").cast("double")).alias("accuracy"), "chosen"
    )


def accuracy_by_split(predicted: DataFrame) -> DataFrame:
    """Customers and share of correct predictions per split."""
    return predicted.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg((F.col("predicted_class") == F.col("label")).cast("double")).alias("accuracy"),
    ).orderBy(F.col("split").desc())


def accuracy_by_class(predicted: DataFrame) -> DataFrame:
    """Per timing class and for all: customers who are in it, are predicted in it, and both."""
    actual, guess = F.col("label"), F.col("predicted_class")
    totals = predicted.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(actual == guess).alias("agree"),
        *[F.count_if(test).alias(f"{name}_{c}") for c in (0, 1, 2) for name, test in (("actual", actual == c), ("guess", guess == c), ("both", (actual == c) & (guess == c)))],
    )
    groups = [(str(c), f"actual_{c}", f"guess_{c}", f"both_{c}") for c in (0, 1, 2)] + [("all", "n", "n", "agree")]
    rows = [
        F.struct(F.lit(name).alias("timing_class"), F.col(a).alias("n_actual"), F.col(g).alias("n_predicted"), F.col(b).alias("n_correct"))
        for name, a, g, b in groups
    ]
    return totals.select(F.inline(F.array(*rows))).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_predicted").cast("double")))


def input_fingerprint(lines: DataFrame, until: date | None = None) -> DataFrame:
    """One row that tells whether the timing job's columns of all lines up to ``until`` (by default the last day) are the same.

    Row order and files don't matter; ``content`` adds up a hash of each line.
    """
    day = business_day("business_date")
    kept = lines if until is None else lines.where(day <= F.lit(until))
    return kept.agg(F.max(day).alias("until"), F.count(F.lit(1)).alias("n_lines"), F.sum(F.xxhash64(*TIMING_INPUT_COLUMNS).cast("decimal(20,0)")).alias("content"))


def save_model(model: PipelineModel, path: str) -> None:
    """Save the model, replacing an earlier one at the same path."""
    model.write().overwrite().save(path)


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Load a saved model, optionally through another session than the active one."""
    reader = PipelineModel.read()
    return (reader.session(spark) if spark is not None else reader).load(path)


def class_text(scored: DataFrame, legacy: bool = False) -> DataFrame:
    """Attach display text matching the class meaning used in training."""
    return scored.withColumn("next_purchase", timing_text("predicted_class", legacy))
