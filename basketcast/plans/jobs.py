"""Runnable jobs over a folder of Parquet tables (receipt_lines, product_traits, timing_classes).

Each job takes a SparkSession and the folder, and returns a DataFrame. Jobs whose purpose
is to produce a table publish it in the job's result store (see ``result_store``), where it
replaces the result of the run before, and return the written table.
"""

from __future__ import annotations

import hashlib
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast import DEFAULT_AS_OF
from basketcast.functions.columns import business_day, timing_text
from basketcast.operators import backtest as bt
from basketcast.operators.cleaning import (
    TOKEN,
    dedupe_transactions,
    filter_daypart,
    filter_modifications,
    split_by_date,
)
from basketcast.operators.joins import bounded_broadcast
from basketcast.plans import timing as tm
from basketcast.plans.recommendation import Recommender, RecommenderSettings, scored_classes
from basketcast.session import run_folder, stable_folder
from basketcast.sources.readers import read_product_traits, read_receipt_lines, table_path, validate_product_traits
from basketcast.sources.schemas import TRAIT_COLUMNS
from basketcast.sources.results import ResultStore
from basketcast.sources.writers import write_table

log = logging.getLogger(__name__)

AS_OF = DEFAULT_AS_OF
LIVE_DATE = date(2022, 12, 31)
DECAYS = (0.0, 0.05, 0.1)
CONTENT_RATIOS = (0.0, 0.25, 0.5, 0.75, 1.0)
SOONEST_CLASS = 2


def _lines(folder: str) -> str:
    return table_path(folder, "receipt_lines")


def _traits(folder: str) -> str:
    return table_path(folder, "product_traits")


def _classes(folder: str) -> str:
    return table_path(folder, "timing_classes")


def _recommender(spark: SparkSession, folder: str, validate: bool = False, keep_lines: bool = True, **settings) -> Recommender:
    return Recommender(
        spark, _lines(folder), _traits(folder), RecommenderSettings(**settings), validate=validate, classes_path=_classes(folder), keep_lines=keep_lines
    )


def _timing(spark: SparkSession, folder: str, cutoff: date = AS_OF) -> tm.TimingFeatures:
    return tm.TimingFeatures(spark, _lines(folder), cutoff)


def result_store(spark: SparkSession, folder: str, job: str) -> ResultStore:
    """Where a job keeps its results for a folder of input tables; each run replaces those of the one before."""
    return ResultStore(spark, stable_folder(spark, f"results/{job}-{hashlib.sha1(_lines(folder).encode()).hexdigest()[:16]}"))


def _publish(spark: SparkSession, folder: str, job: str, df: DataFrame, name: str | None = None) -> DataFrame:
    """Make ``df`` the current result of a job, in one table."""
    with result_store(spark, folder, job).new_version() as run:
        return run.write(name or job, df)


# ============================================================== cleaning and splitting


def purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines for the timing features, marked history or future."""
    return _timing(spark, folder).lines


def sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated ordinary lines of products with traits, marked history or future."""
    return _recommender(spark, folder, keep_lines=False).lines.select(
        "customer_id", "order_id", "line_seq", "product_code", "day", "daypart", "gross_sales", "side"
    )


def dedupe_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt lines without rows that repeat another row in every column."""
    return dedupe_transactions(read_receipt_lines(spark, _lines(folder)))


def filter_modifications_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinary receipt lines (modification code exactly N/A); repeats stay."""
    return filter_modifications(read_receipt_lines(spark, _lines(folder))).select(
        F.col("dw_gc_header").alias("order_id"),
        F.col("lineitem_sequence").alias("line_seq"),
        F.col("child_product_code").alias("product_code"),
        F.col(TOKEN).alias("customer_id"),
    )


def filter_daypart_job(spark: SparkSession, folder: str, daypart: str = "Lunch") -> DataFrame:
    """Receipt lines of one daypart."""
    return filter_daypart(read_receipt_lines(spark, _lines(folder)), daypart).select(
        F.col("dw_gc_header").alias("order_id"),
        F.col("lineitem_sequence").alias("line_seq"),
        F.col("daypart_name").alias("daypart"),
    )


def split_by_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every receipt line marked history (on or before the cutoff) or future."""
    return split_by_date(read_receipt_lines(spark, _lines(folder)), AS_OF)


def time_decay_weight(spark: SparkSession, folder: str, decay: float = 0.05) -> DataFrame:
    """Months before the as-of date and decay weight of every sales line."""
    return _recommender(spark, folder, decay=decay, keep_lines=False).lines.select("order_id", "line_seq", "months", "weight")


def distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with at least one history purchase line."""
    return _timing(spark, folder).lines.where(F.col("side") == "history").select("customer_id").distinct()


def product_traits_load(spark: SparkSession, folder: str) -> DataFrame:
    """Product traits read with the declared schema and validated."""
    return validate_product_traits(read_product_traits(spark, _traits(folder)))


def products_without_traits(spark: SparkSession, folder: str) -> DataFrame:
    """Sold products that have no traits row, with the lines, orders and sales they carry."""
    raw = read_receipt_lines(spark, _lines(folder))
    codes = bounded_broadcast(read_product_traits(spark, _traits(folder)).select("child_product_code").distinct())
    lines = dedupe_transactions(filter_modifications(raw).join(codes, "child_product_code", "left_anti"))
    return lines.groupBy(F.col("child_product_code").alias("product_code")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("dw_gc_header").alias("n_orders"),
        F.coalesce(F.sum("actgrosssales"), F.lit(0.0)).alias("gross_sales"),
    )


# ============================================================== reorder statistics


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """History gross sales per product."""
    return _recommender(spark, folder, keep_lines=False).revenue


def product_universe(spark: SparkSession, folder: str) -> DataFrame:
    """The 125 best-selling products of the history."""
    return _recommender(spark, folder).universe


def weighted_order_count(spark: SparkSession, folder: str, decay: float = 0.05) -> DataFrame:
    """Time-weighted distinct history orders per customer."""
    return _recommender(spark, folder, decay=decay).order_counts


def weighted_product_inclusions(spark: SparkSession, folder: str, decay: float = 0.05) -> DataFrame:
    """Time-weighted distinct history orders holding each product, per customer."""
    from basketcast.operators.reorder import weighted_product_inclusions as wpi

    return wpi(_recommender(spark, folder, decay=decay).items)


def inclusion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Order inclusion rate of each universe product a customer bought."""
    return _recommender(spark, folder).ratings


def reorder_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's ten most reordered universe products, written as a table."""
    return _publish(spark, folder, "reorder_recommendations", _recommender(spark, folder).reorder_ranking(10))


def decayed_reorder_recommendations(spark: SparkSession, folder: str, decay: float = 0.05) -> DataFrame:
    """Reorder ranking when recent orders weigh more."""
    return _recommender(spark, folder, decay=decay).reorder_ranking(10)


def daypart_reorder_recommendations(spark: SparkSession, folder: str, daypart: str = "Breakfast") -> DataFrame:
    """Reorder ranking from one daypart's lines only."""
    return _recommender(spark, folder, daypart=daypart).reorder_ranking(10)


def class_targeted_reorders(spark: SparkSession, folder: str, timing_class: int = SOONEST_CLASS) -> DataFrame:
    """Reorder ranking of the customers the scored-customer file puts in one class."""
    keep = scored_classes(spark, _classes(folder)).where(F.col("predicted_class") == timing_class).select("customer_id").distinct()
    return _recommender(spark, folder).reorder_ranking(10).join(keep, "customer_id", "left_semi")


# ============================================================== backtest pieces


def future_universe_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct universe products of each order after the as-of date."""
    return _recommender(spark, folder).future_universe_lines


def next_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first order after the as-of date holding a universe product."""
    return bt.next_order(_recommender(spark, folder).future_universe_lines)


def order_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted universe products of every future order."""
    return bt.order_baskets(_recommender(spark, folder).future_universe_lines)


def recommendation_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's reorder basket in rank order."""
    return bt.recommendation_baskets(_recommender(spark, folder).reorder_ranking(10))


def evaluation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Next order items paired with the reorder basket, for customers who have both."""
    r = _recommender(spark, folder)
    return bt.evaluation_pairs(r.future_universe_lines, bt.recommendation_baskets(r.reorder_ranking(10)))


def recommendation_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Ten hit flags per evaluated customer."""
    return bt.recommendation_hits(evaluation_pairs(spark, folder))


def basket_size_success(spark: SparkSession, folder: str) -> DataFrame:
    """Per evaluated customer, success at basket sizes 1 to 10."""
    return bt.basket_size_success(recommendation_hits(spark, folder))


def reorder_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hit rates of the reorder ranking, written as the accuracy table."""
    r = _recommender(spark, folder)
    return _publish(spark, folder, "reorder_backtest", r.backtest(r.reorder_ranking(10)), "reorder_accuracy")


def daypart_backtest(spark: SparkSession, folder: str, daypart: str = "Dinner") -> DataFrame:
    """Backtest of one daypart's reorder ranking against that daypart's next orders."""
    r = _recommender(spark, folder, daypart=daypart)
    return r.backtest(r.reorder_ranking(10))


def class_targeted_backtest(spark: SparkSession, folder: str, timing_class: int = SOONEST_CLASS) -> DataFrame:
    """Reorder backtest of the customers of one scored timing class."""
    r = _recommender(spark, folder)
    keep = scored_classes(spark, _classes(folder)).where(F.col("predicted_class") == timing_class).select("customer_id").distinct()
    return r.backtest(r.reorder_ranking(10).join(keep, "customer_id", "left_semi"))


def decay_sweep_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder backtests at decay 0, 0.05 and 0.1, to tune the decay factor."""
    base = _recommender(spark, folder)
    out = None
    for d in DECAYS:
        r = base.with_settings(decay=d)
        part = r.backtest(r.reorder_ranking(10)).select(F.lit(float(d)).alias("decay"), "metric", "value", "accuracy")
        out = part if out is None else out.unionByName(part)
    return out


# ============================================================== content and collaborative models


def product_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Trait cluster of every product."""
    return _recommender(spark, folder).product_clusters


def content_cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean trait vector and size of each product cluster, written as a table."""
    return _publish(spark, folder, "content_cluster_profile", _recommender(spark, folder).cluster_profile, "content_clusters")


def cluster_order_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each customer's orders holding a product of each cluster."""
    return _recommender(spark, folder).cluster_shares


def content_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Content score of each customer for each product cluster."""
    return _recommender(spark, folder).affinity


def unseen_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Rated products each rated customer has not rated."""
    return _recommender(spark, folder).unseen_candidates()


def fit_coclustering(spark: SparkSession, folder: str) -> DataFrame:
    """Co-cluster of every rated customer and product."""
    return _recommender(spark, folder).coclusters()


def predict_coclustering(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped co-clustering estimate of every unseen candidate pair."""
    return _recommender(spark, folder).candidate_estimates


def hybrid_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Blend of collaborative and content scores for every candidate."""
    return _recommender(spark, folder).hybrid_scores()


def top_n_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-scored unseen products per customer."""
    return _recommender(spark, folder).top_predictions(10)


def union_actual_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Actual rates and predicted scores in one table, flagged by origin."""
    return _recommender(spark, folder).union_actual_predicted()


def rank_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten over actual and predicted rows per customer."""
    return _recommender(spark, folder).recommendations(n=10).select("customer_id", "rank", "product_code", "score", "is_actual")


def product_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """The full recommender run: cluster profile and ranked recommendations, both written."""
    r = _recommender(spark, folder, validate=True)
    recs = r.recommendations().select("customer_id", "product_code", "n_orders", "n_inclusions", "score", "is_actual", "rank")
    with result_store(spark, folder, "product_recommendation").new_version() as run:
        run.write("content_clusters", r.cluster_profile)
        return run.write("recommendations", recs)


def new_item_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations of products the customer never ordered, written as a table."""
    r = _recommender(spark, folder, new_only=True)
    return _publish(spark, folder, "new_item_recommendations", r.recommendations().select("customer_id", "product_code", "score", "rank"))


def product_audience(spark: SparkSession, folder: str, product: str | None = None) -> DataFrame:
    """Rated customers ranked for one product (by default the best seller)."""
    base = _recommender(spark, folder)
    if product is None:
        top = base.universe.where(F.col("rank") == 1).select("product_code").first()
        product = top["product_code"] if top else ""
    r = base.with_settings(product=product)
    return r.recommendations().select("customer_id", "score", "is_actual", "rank")


def class_targeted_recommendations(spark: SparkSession, folder: str, timing_class: int = SOONEST_CLASS) -> DataFrame:
    """Recommendations of customers whose scored timing class is the given one."""
    r = _recommender(spark, folder, timing_class=timing_class)
    return r.recommendations().select("customer_id", "product_code", "score", "is_actual", "rank", "predicted_class")


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hit rates of the full recommender, written as the accuracy table."""
    r = _recommender(spark, folder)
    return _publish(spark, folder, "recommendation_backtest", r.backtest(r.recommendations(n=10)), "recommendation_accuracy")


def new_items_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hit rates of new-items-only recommendations."""
    r = _recommender(spark, folder, new_only=True)
    return r.backtest(r.recommendations(n=10))


def content_ratio_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Full backtests at content ratios 0 to 1, sharing one fitted model and one pass over the customers."""
    r = _recommender(spark, folder)
    run = run_folder(spark, "content_ratio_sweep")
    ranked = write_table(r.ranked_by_ratio(CONTENT_RATIOS, 10, new=False), f"{run}/ranked")
    future = write_table(r.future_universe_lines, f"{run}/future")
    out = None
    for ratio in CONTENT_RATIOS:
        part = bt.backtest(ranked.where(F.col("content_ratio") == ratio), future).select(F.lit(float(ratio)).alias("ratio"), "metric", "value", "accuracy")
        out = part if out is None else out.unionByName(part)
    return out


# ============================================================== timing features


def purchase_days(spark: SparkSession, folder: str) -> DataFrame:
    """History purchase days per customer with lines bought."""
    return _timing(spark, folder).purchase_days


def purchase_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Last history day and first future day per history customer."""
    return _timing(spark, folder).bounds


def next_purchase_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Days from the last history purchase to the next purchase, 999 if none."""
    return _timing(spark, folder).next_purchase_gap


def customer_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each customer's last purchase to the latest purchase of anyone."""
    return _timing(spark, folder).rfm.select("customer_id", "recency")


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """History revenue per customer."""
    return _timing(spark, folder).rfm.select("customer_id", "revenue")


def customer_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """History purchase lines per customer."""
    return _timing(spark, folder).rfm.select("customer_id", "frequency")


def purchase_gap_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the three previous purchase days, per customer and purchase day."""
    return _timing(spark, folder).lags


def purchase_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation of consecutive purchase-day gaps."""
    return _timing(spark, folder).gap_stats


def latest_gap_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cadence features at the latest purchase day of customers with four or more days."""
    return _timing(spark, folder).latest_gaps


def timing_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Next-purchase timing class of every history customer."""
    return _timing(spark, folder).labels


def rfm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered recency, revenue and frequency clusters of every history customer."""
    return _timing(spark, folder).rfm_clusters


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Overall value score and segment of every history customer."""
    return _timing(spark, folder).segments.select(
        "customer_id", "recency_cluster", "revenue_cluster", "frequency_cluster", "overall_score", "segment"
    )


def timing_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 classifier features and the label of every eligible customer."""
    return _timing(spark, folder).feature_matrix()


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible train/test assignment of eligible customers."""
    return tm.split_train_test(_timing(spark, folder).feature_matrix().select("customer_id")).select("customer_id", "split")


def timing_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible customers per timing class, with shares."""
    fm = _timing(spark, folder).feature_matrix()
    counts = fm.agg(F.count(F.lit(1)).alias("n"), *[F.sum((F.col("label") == c).cast("long")).alias(f"c{c}") for c in (0, 1, 2)])
    rows = counts.select(
        "n", F.explode(F.array(*[F.struct(F.lit(c).alias("label"), F.coalesce(F.col(f"c{c}"), F.lit(0)).alias("k")) for c in (0, 1, 2)])).alias("r")
    )
    return rows.select(
        F.col("r.label").cast("int").alias("label"),
        F.col("r.k").cast("bigint").alias("n_customers"),
        F.try_divide(F.col("r.k").cast("double"), F.col("n").cast("double")).alias("share"),
    )


def customer_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, revenue, lines and mean recency per value segment."""
    return _timing(spark, folder).segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("revenue").alias("revenue"),
        F.sum("frequency").cast("bigint").alias("frequency"),
        F.avg("recency").alias("mean_recency"),
    )


def segment_label_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Value segment against actual timing class for eligible customers."""
    t = _timing(spark, folder)
    fm = t.segments.join(t.latest_gaps.select("customer_id"), "customer_id").join(t.labels.select("customer_id", "label"), "customer_id")
    return fm.groupBy("segment", "label").agg(F.count(F.lit(1)).alias("n_customers"))


# ============================================================== timing classifier


def _fit(spark: SparkSession, folder: str, cutoff: date = AS_OF, features: tm.TimingFeatures | None = None):
    rows = tm.split_train_test((features or _timing(spark, folder, cutoff)).feature_matrix())
    return tm.train_timing_model(rows.where(F.col("split") == "train")), rows


def model_store(spark: SparkSession, folder: str, cutoff: date) -> ResultStore:
    """Where the timing model of a training cutoff is, with a table ``trained_on`` that describes its input."""
    return result_store(spark, folder, f"timing-model-{cutoff.isoformat()}")


def _save_model(spark: SparkSession, folder: str, cutoff: date, model) -> None:
    """Save the model with the fingerprint of the lines that it learned from, replacing the one before."""
    with model_store(spark, folder, cutoff).new_version() as run:
        tm.save_model(model, run.path("model"))
        run.write("trained_on", tm.input_fingerprint(read_receipt_lines(spark, _lines(folder), tm.TIMING_INPUT_COLUMNS)))


def saved_model(spark: SparkSession, folder: str, cutoff: date = AS_OF, features: tm.TimingFeatures | None = None):
    """The saved timing model of a training cutoff, trained and saved first if there is none or its lines have changed.

    Lines of days after the last one that the model saw change nothing. Training uses ``features`` of the cutoff, if given.
    """
    store = model_store(spark, folder, cutoff)
    if store.current_version():
        before = store.read("trained_on")
        lines = read_receipt_lines(spark, _lines(folder), tm.TIMING_INPUT_COLUMNS)
        if before.first() == tm.input_fingerprint(lines, before.first()["until"]).first():
            return tm.load_model(store.path("model"))
        log.warning("the receipt lines that the timing model of %s learned from have changed; training it again", cutoff)
    model, _ = _fit(spark, folder, cutoff, features)
    _save_model(spark, folder, cutoff, model)
    return tm.load_model(store.path("model"))


def train_timing_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the freshly fitted classifier on its training customers.

    The model is kept in the model store of this input, where scoring jobs find it.
    """
    model, rows = _fit(spark, folder)
    _save_model(spark, folder, AS_OF, model)
    train = rows.where(F.col("split") == "train")
    return tm.predict_timing(model, train).select("customer_id", "label", "predicted_class")


def classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct predictions on the train and test customers."""
    model, rows = _fit(spark, folder)
    return tm.accuracy_by_split(tm.predict_timing(model, rows))


def persist_timing_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions before saving and after loading the model in a separate session.

    The model is saved to the model store of this input, replacing an earlier one.
    """
    model, rows = _fit(spark, folder)
    _save_model(spark, folder, AS_OF, model)
    loaded = tm.load_model(model_store(spark, folder, AS_OF).path("model"), spark.newSession())
    feats = rows.drop("split")
    before = tm.predict_timing(model, feats).select("customer_id", F.col("predicted_class").alias("before"))
    after = tm.predict_timing(loaded, feats).select("customer_id", F.col("predicted_class").alias("after"))
    return before.join(after, "customer_id")


def timing_model_training(spark: SparkSession, folder: str, cutoff: date = AS_OF) -> DataFrame:
    """Train at the cutoff, save the model for scoring, and write the train/test accuracy table."""
    model, rows = _fit(spark, folder, cutoff)
    _save_model(spark, folder, cutoff, model)
    return _publish(spark, folder, "timing_model_training", tm.accuracy_by_split(tm.predict_timing(model, rows)), "timing_accuracy")


def predict_timing_class(spark: SparkSession, folder: str) -> DataFrame:
    """Saved model's timing class for every eligible customer at the as-of date."""
    return scored_customers(spark, folder).select("customer_id", "predicted_class")


def scored_customers(spark: SparkSession, folder: str, as_of: date = AS_OF, cutoff: date = AS_OF) -> DataFrame:
    """Features at ``as_of`` and the class that the model trained at ``cutoff`` predicts from them; later lines change nothing."""
    features = _timing(spark, folder, cutoff)
    model = saved_model(spark, folder, cutoff, features)
    feats = features.at(as_of, until=as_of).feature_matrix(with_label=False)
    return tm.class_text(tm.predict_timing(model, feats)).select(
        "customer_id", "recency", "recency_cluster", "revenue", "revenue_cluster", "frequency", "frequency_cluster",
        "overall_score", "segment", "day_diff", "day_diff2", "day_diff3", "gap_mean", "gap_std", "predicted_class", "next_purchase",
    )


def timing_customer_scoring(spark: SparkSession, folder: str, as_of: date = AS_OF, cutoff: date = AS_OF) -> DataFrame:
    """Score eligible customers with the saved model and write the scored-customer table."""
    return _publish(spark, folder, "timing_customer_scoring", scored_customers(spark, folder, as_of, cutoff), "scored_customers")


def scored_class_recommendations(spark: SparkSession, folder: str, timing_class: int = SOONEST_CLASS) -> DataFrame:
    """Score customers, then make the recommendations of those predicted in the given class."""
    r = _recommender(spark, folder)
    with result_store(spark, folder, "scored_class_recommendations").new_version() as run:
        with r.fitting():
            scored = run.write("scored_customers", scored_customers(spark, folder))
        out = r.class_targeted(scored.select("customer_id", "predicted_class"), timing_class)
        return run.write("class_recommendations", out.select("customer_id", "product_code", "score", "is_actual", "rank", "predicted_class"))


def live_campaign_list(spark: SparkSession, folder: str, as_of: date = LIVE_DATE, cutoff: date = AS_OF) -> DataFrame:
    """For a campaign at ``as_of``: when each customer will likely order next, their usual product and the best new one.

    The classifier was trained at an earlier ``cutoff``; features, reorder rates and recommendations are rebuilt at
    ``as_of``, and later lines change nothing. Lists customers with at least four purchase days.
    """
    r = _recommender(spark, folder, as_of=as_of)
    scored = scored_customers(spark, folder, as_of, cutoff).select("customer_id", "predicted_class", "next_purchase")
    usual = r.reorder_ranking(1).select("customer_id", F.col("product_code").alias("usual_product"), F.col("rate").alias("usual_rate"))
    new = r.top_predictions(1).select("customer_id", F.col("product_code").alias("new_product"), F.col("score").alias("new_score"))
    return _publish(spark, folder, "live_campaign_list", scored.join(usual, "customer_id", "left").join(new, "customer_id", "left"))


def winback_list(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Customers who have stayed away longer than ever before, with their revenue and usual product.

    Lists those with at least four purchase days; lines after ``as_of`` are ignored.
    """
    t = tm.TimingFeatures(spark, _lines(folder), as_of, until=as_of)
    silent = F.datediff(F.lit(as_of), F.col("last_purchase"))
    away = (
        t.lags.groupBy("customer_id")
        .agg(F.max("day").alias("last_purchase"), F.max("day_diff").alias("longest_gap"), F.count(F.lit(1)).alias("n_days"))
        .where((F.col("n_days") >= 4) & (silent > F.col("longest_gap")))
        .select("customer_id", "last_purchase", silent.alias("days_silent"), "longest_gap")
    )
    usual = _recommender(spark, folder, as_of=as_of).reorder_ranking(1).select("customer_id", F.col("product_code").alias("usual_product"))
    revenue = t.rfm.select("customer_id", "revenue")
    found = away.join(revenue, "customer_id").join(usual, "customer_id", "left")
    return _publish(spark, folder, "winback_list", found.select("customer_id", "last_purchase", "days_silent", "longest_gap", "revenue", "usual_product"))


# ============================================================== scored-customer file


def timing_scores_load(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct readable (customer, class) pairs of the scored-customer file."""
    return scored_classes(spark, _classes(folder))


def timing_class_text(spark: SparkSession, folder: str) -> DataFrame:
    """Scored classes with display text matching the training meaning."""
    return scored_classes(spark, _classes(folder)).withColumn("next_purchase", timing_text("predicted_class"))


# ============================================================== approximate reach


def approx_daypart_reach(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct customers per daypart and month (HyperLogLog++)."""
    raw = read_receipt_lines(spark, _lines(folder), required=[TOKEN, "business_date", "daypart_name"])
    return (
        raw.where(F.col(TOKEN).isNotNull())
        .groupBy(F.col("daypart_name").alias("daypart"), F.trunc(business_day("business_date"), "month").alias("month"))
        .agg(F.approx_count_distinct(TOKEN, rsd).cast("double").alias("n_customers"))
    )


def approx_product_reach(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct history customers per product."""
    r = _recommender(spark, folder)
    return r.history.groupBy("product_code").agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("n_customers"))


def approx_cadence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of cadence and next-purchase gap."""
    t = _timing(spark, folder)
    qs = [0.25, 0.5, 0.75, 0.9]
    base = t.latest_gaps.select("customer_id", "gap_mean").join(t.next_purchase_gap, "customer_id")
    agg = base.agg(
        F.percentile_approx("gap_mean", qs, 100000).alias("gap_mean"),
        F.percentile_approx(F.col("next_purchase_day").cast("double"), qs, 100000).alias("next_purchase_day"),
    )
    rows = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.lit(q).alias("q"), F.try_element_at(F.col(m), F.lit(i + 1)).cast("double").alias("value"))
                    for m in ("gap_mean", "next_purchase_day")
                    for i, q in enumerate(qs)
                ]
            )
        ).alias("r")
    )
    return rows.select("r.measure", "r.q", "r.value")


# ============================================================== batch ingest


def receipt_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, validated receipt lines; unusable rows go to a quarantine table with a reason."""
    from basketcast.plans.ingest import ingest_receipt_lines

    clean, _ = ingest_receipt_lines(spark, _lines(folder), run_folder(spark, "receipt_line_ingest"))
    return clean


# ============================================================== CSV exports


def recommendations_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked recommendations and the cluster profile written as headed CSV files.

    This is the file layout downstream campaign tools read; the written recommendations
    are read back and returned.
    """
    r = _recommender(spark, folder)
    recs = r.recommendations().select("customer_id", "product_code", "n_orders", "n_inclusions", "score", "is_actual", "rank")
    with result_store(spark, folder, "recommendations_csv").new_version() as run:
        run.write("content_clusters", r.cluster_profile, fmt="csv")
        return run.write("recommendations", recs, fmt="csv")


# ============================================================== tuning reports


UNIVERSE_SIZES = (25, 50, 125, None)


def timing_class_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder backtest of each scored timing class (0, 1 and 2) separately.

    Shows whether customers scored as soon buyers really reorder their usual products in
    their next order more often; a customer listed with several classes counts in each.
    """
    r = _recommender(spark, folder)
    ranked = r.reorder_ranking(10)
    classes = scored_classes(spark, _classes(folder))
    out = None
    for c in (0, 1, 2):
        keep = classes.where(F.col("predicted_class") == c).select("customer_id").distinct()
        part = r.backtest(ranked.join(keep, "customer_id", "left_semi")).select(
            F.lit(c).alias("predicted_class"), "metric", "value", "accuracy"
        )
        out = part if out is None else out.unionByName(part)
    return out


def universe_size_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder backtests at universe sizes 25, 50, 125 and all products (null size).

    The universe narrows the ratings and the next orders alike, so both the number of
    evaluated customers and the hit rates move with it.
    """
    base = _recommender(spark, folder)
    out = None
    for size in UNIVERSE_SIZES:
        r = base.with_settings(universe_size=size if size is not None else 2**31 - 1)
        part = r.backtest(r.reorder_ranking(10)).select(
            F.lit(size).cast("int").alias("universe_size"), "metric", "value", "accuracy"
        )
        out = part if out is None else out.unionByName(part)
    return out


def daypart_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each customer's history orders placed in each daypart.

    Counts distinct orders of the recommender's sales lines up to the as-of date; an order
    with lines in two dayparts counts in both, so shares may add up to more than 1. Used to
    choose the daypart setting of the recommender per customer group.
    """
    hist = _recommender(spark, folder).history
    per_daypart = hist.groupBy("customer_id", "daypart").agg(F.count_distinct("order_id").alias("n_orders"))
    totals = hist.groupBy("customer_id").agg(F.count_distinct("order_id").alias("all_orders"))
    return per_daypart.join(totals, "customer_id").select(
        "customer_id", "daypart", "n_orders", (F.col("n_orders") / F.col("all_orders")).alias("share")
    )


def scored_classes_export(spark: SparkSession, folder: str) -> DataFrame:
    """Score customers and write the scored-customer file in its text layout, then read it back.

    The file has the token, the predicted class and the run date as text, the layout the
    class-targeted recommender runs read; the returned rows are those read back through
    the same normalisation, so the round trip is checked end to end.
    """
    scored = scored_customers(spark, folder)
    text = scored.select(
        F.col("customer_id").alias("token_primary_account_identifier"),
        F.col("predicted_class").cast("string").alias("predicted_cluster"),
        F.lit(AS_OF.isoformat()).alias("run_date"),
    )
    with result_store(spark, folder, "scored_classes_export").new_version() as run:
        run.write("timing_classes.csv", text, fmt="csv")
        return scored_classes(spark, run.path("timing_classes.csv"))


# ============================================================== campaign content


def class_trait_demand(spark: SparkSession, lines_path: str, traits_path: str, classes_path: str, as_of: date = AS_OF) -> DataFrame:
    """What kinds of product the customers of each predicted timing class order, to choose campaign content.

    Traits and classes may be headed CSV files, read by column name. For each class with an order and each trait:
    ``n_orders`` of its customers, ``n_with_trait`` of them holding a product with the trait, and their ``share``. A customer
    listed with two classes counts in both.
    """
    r = Recommender(spark, lines_path, traits_path, RecommenderSettings(as_of=as_of), keep_lines=False)
    flags = [F.max(c).alias(c) for c in TRAIT_COLUMNS]
    orders = r.history.join(bounded_broadcast(r.traits), "product_code").groupBy("customer_id", "order_id").agg(*flags)
    totals = orders.join(scored_classes(spark, classes_path), "customer_id").groupBy("predicted_class").agg(
        F.count(F.lit(1)).alias("n_orders"), *[F.count_if(F.col(c) == 1).alias(c) for c in TRAIT_COLUMNS]
    )
    rows = totals.unpivot(["predicted_class", "n_orders"], TRAIT_COLUMNS, "trait", "n_with_trait")
    return rows.select("predicted_class", "trait", "n_orders", "n_with_trait", (F.col("n_with_trait") / F.col("n_orders")).alias("share"))
