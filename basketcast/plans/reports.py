"""Reports for planning: do customers come back, what sells together, and what do recommendations add?

Each takes a SparkSession and a folder of tables and returns a DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast import DEFAULT_AS_OF
from basketcast.functions.columns import business_day
from basketcast.operators import backtest as bt
from basketcast.operators.cleaning import TOKEN, dedupe_lines, filter_modifications, purchase_lines
from basketcast.plans import timing as tm
from basketcast.plans.jobs import CONTENT_RATIOS, SOONEST_CLASS
from basketcast.plans.recommendation import Recommender
from basketcast.sources.readers import read_product_traits, read_receipt_lines, table_path
from basketcast.sources.schemas import LINE_KEY

EARLIER_CUTOFF = date(2022, 6, 30)
TREE_DEPTHS = (3, 5, 7)
#: Price bands of the product traits: lowest price, and the price at which the next band starts.
PRICE_BANDS = {
    "price_lt_2": (None, 2), "price_2_4": (2, 4), "price_4_6": (4, 6), "price_6_8": (6, 8), "price_8_10": (8, 10), "price_ge_10": (10, None),
}


def _recommender(spark: SparkSession, folder: str) -> Recommender:
    return Recommender(spark, table_path(folder, "receipt_lines"), table_path(folder, "product_traits"))


def earlier_features(spark: SparkSession, lines: str) -> tm.TimingFeatures:
    """Timing features at an earlier cutoff, from no line after the as-of date."""
    return tm.TimingFeatures(spark, lines, EARLIER_CUTOFF, until=DEFAULT_AS_OF)


def earlier_timing_model(earlier: tm.TimingFeatures) -> PipelineModel:
    """The timing classifier trained at an earlier cutoff; it isn't saved."""
    return tm.train_timing_model(tm.split_train_test(earlier.feature_matrix()).where(F.col("split") == "train"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in the months after.

    Months in which nobody of a cohort bought have no row.
    """
    raw = read_receipt_lines(spark, table_path(folder, "receipt_lines"), required=tm.TIMING_INPUT_COLUMNS)
    # a customer's months are few, so even one with a large share of all lines stays a short row
    months = purchase_lines(raw, DEFAULT_AS_OF).groupBy("customer_id").agg(F.collect_set(F.trunc("day", "month")).alias("months"))
    active = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    later = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    return active.withColumn("cohort_size", size).select(
        "cohort_month", later.cast("int").alias("months_later"), "n_active", "cohort_size", (F.col("n_active") / F.col("cohort_size")).alias("retention")
    )


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Products ordered together, and how much more often than chance (lift), over all ordinary lines.

    An order's pairs are made from its distinct products, which the menu bounds. Each order also yields a pair
    of every product with itself and one without products, so that a single count gives all three totals.
    """
    raw = read_receipt_lines(
        spark, table_path(folder, "receipt_lines"), required=["dw_gc_header", "child_product_code", "modification_product_code"]
    )
    orders = (
        filter_modifications(raw)
        .where(F.col("dw_gc_header").isNotNull())
        .groupBy("dw_gc_header")
        .agg(F.array_sort(F.collect_set("child_product_code")).alias("items"))
    )

    def with_later(a, i):
        return F.transform(F.slice("items", i + 1, F.size("items")), lambda b: F.struct(a.alias("a"), b.alias("b")))

    none = F.lit(None).cast("string")
    pairs = F.concat(F.flatten(F.transform("items", with_later)), F.array(F.struct(none.alias("a"), none.alias("b"))))
    counts = orders.select(F.inline(pairs)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    single = counts.where(F.col("a") == F.col("b"))
    all_orders = counts.where(F.col("a").isNull()).select("n").scalar()
    return (
        counts.where(F.col("a") < F.col("b"))
        .join(single.select("a", F.col("n").alias("n_a")), "a")
        .join(single.select("b", F.col("n").alias("n_b")), "b")
        .select(
            F.col("a").alias("product_a"),
            F.col("b").alias("product_b"),
            F.col("n").alias("n_both"),
            "n_a",
            "n_b",
            (F.col("n").cast("double") * all_orders / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
        )
    )


def personalisation_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of personal recommendations on the next orders, beside those of the same ten best sellers for everyone."""
    r = _recommender(spark, folder)
    best = [row["product_code"] for row in r.universe.where(F.col("rank") <= 10).orderBy("rank").collect()]
    return bt.lift_over_fixed_basket(bt.evaluation_pairs(r.future_universe_lines, bt.recommendation_baskets(r.recommendations(n=10))), best)


def recommendation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the universe that is in at least one customer's top ten, by content ratio, with and without known products."""
    r = _recommender(spark, folder)
    n_universe = r.universe.count()
    settings = spark.createDataFrame([(new, ratio) for new in (0, 1) for ratio in CONTENT_RATIOS], "new_items_only int, content_ratio double")
    ranked = r.ranked_by_ratio(CONTENT_RATIOS)
    every = ranked.where(F.col("rank") <= 10).select(F.lit(0).alias("new_items_only"), "content_ratio", "product_code")
    new = ranked.where((F.col("is_actual") == 0) & (F.col("new_rank") <= 10)).select(F.lit(1).alias("new_items_only"), "content_ratio", "product_code")
    found = every.unionByName(new).distinct().groupBy("new_items_only", "content_ratio").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce("n", F.lit(0).cast("long"))
    return settings.join(found, ["new_items_only", "content_ratio"], "left").select(
        "new_items_only",
        "content_ratio",
        F.lit(n_universe).cast("long").alias("n_universe"),
        n.alias("n_recommended"),
        F.try_divide(n.cast("double"), F.lit(float(n_universe))).alias("coverage"),
    )


def timing_out_of_time_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Train the timing classifier at an earlier cutoff, score at the as-of date, and compare with what customers did.

    Training sees no line after the as-of date. The model is not saved, so the one that scoring jobs use stays.
    """
    lines = table_path(folder, "receipt_lines")
    return tm.accuracy_by_class(tm.predict_timing(earlier_timing_model(earlier_features(spark, lines)), tm.TimingFeatures(spark, lines, DEFAULT_AS_OF).feature_matrix()))


def modification_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Which changes guests ask for on which product, and the share of the product's lines changed that way.

    A modification names the line that it changes by its sequence number in the order; one that names no ordinary line
    changes nothing. Changes meet their line in one aggregate, in which repeated rows and repeated changes count once.
    """
    raw = read_receipt_lines(
        spark,
        table_path(folder, "receipt_lines"),
        required=[*LINE_KEY, "lineitem_seq_parent", "child_product_code", "modification_product_code", "modification_description"],
    )
    code, ordinary = F.col("modification_product_code"), F.col("modification_product_code") == "N/A"
    changed_line = F.when(ordinary, F.col("lineitem_sequence")).otherwise(F.col("lineitem_seq_parent"))
    lines = (
        raw.where(code.isNotNull())
        .select("dw_gc_header", changed_line.alias("line"), F.when(ordinary, F.col("child_product_code")).alias("product_code"), F.when(~ordinary, code).alias("code"))
        .where(F.col("line").isNotNull())
        .groupBy("dw_gc_header", "line")
        .agg(F.max("product_code").alias("product_code"), F.collect_set("code").alias("codes"))
        .where(F.col("product_code").isNotNull())
    )
    # a line counts once for each of its changes, and once without a code for the product's total
    every = F.concat("codes", F.array(F.lit(None).cast("string")))
    counts = lines.select("product_code", F.explode(every).alias("modification_code")).groupBy("product_code", "modification_code").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.where(F.col("modification_code").isNull()).select("product_code", F.col("n").alias("n_lines"))
    texts = dedupe_lines(raw.where(~ordinary & F.col("modification_description").isNotNull()).select(*LINE_KEY, code, "modification_description"))
    usual_text = (
        texts.groupBy(code.alias("modification_code"), "modification_description")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("modification_code")
        .agg(F.min(F.struct((-F.col("n")).alias("order"), F.col("modification_description").alias("text")))["text"].alias("description"))
    )
    return (
        counts.where(F.col("modification_code").isNotNull())
        .join(totals, "product_code")
        .join(usual_text, "modification_code", "left")
        .select("product_code", "modification_code", "description", F.col("n").alias("n_changed"), "n_lines", (F.col("n") / F.col("n_lines")).alias("share"))
    )


def price_band_check(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each product's prices on receipts lie in the price band of its traits, and the band that holds most of them.

    Lists every product with traits, sold or not; of bands that hold equally many prices, the lowest is named.
    """
    raw = read_receipt_lines(spark, table_path(folder, "receipt_lines"), required=[*LINE_KEY, "child_product_code", "modification_product_code", "actprodprice"])
    price = F.col("actprodprice")
    prices = dedupe_lines(filter_modifications(raw).where(price.isNotNull()).select(*LINE_KEY, "child_product_code", price))

    def within(low, high):
        return (F.lit(True) if low is None else price >= low) & (F.lit(True) if high is None else price < high)

    per_band = prices.groupBy("child_product_code").agg(
        F.count(F.lit(1)).alias("n_prices"), F.array(*[F.count_if(within(*limits)) for limits in PRICE_BANDS.values()]).alias("n_by_band")
    )
    flagged = F.array(*[(F.col(band) == 1).cast("long") for band in PRICE_BANDS])
    in_band = F.aggregate(F.zip_with("n_by_band", flagged, lambda n, flag: n * flag), F.lit(0).cast("long"), lambda total, n: total + n)
    fullest = F.array_position("n_by_band", F.array_max("n_by_band")).cast("int")
    n_prices, n_in_band = (F.coalesce(n, F.lit(0).cast("long")) for n in (F.col("n_prices"), in_band))
    return (
        read_product_traits(spark, table_path(folder, "product_traits"))
        .join(per_band, "child_product_code", "left")
        .select(
            F.col("child_product_code").alias("product_code"),
            n_prices.alias("n_prices"),
            n_in_band.alias("n_in_band"),
            F.try_divide(n_in_band.cast("double"), n_prices.cast("double")).alias("share_in_band"),
            F.when(F.col("n_prices") > 0, F.get(F.array(*map(F.lit, PRICE_BANDS)), fullest - 1)).alias("usual_band"),
        )
    )


def promotion_return_rate(spark: SparkSession, folder: str, within_days: int = 20) -> DataFrame:
    """Do customers order again within some days more often after an order with a promotion than after their other orders?

    Compares each customer with themselves: only those with orders of both kinds take part, all with equal weight. Orders
    too close to the end of the data to be followed in time aren't judged. Orders are added up by customer and day
    first, so a customer's window holds days, however many orders there are.
    """
    raw = read_receipt_lines(spark, table_path(folder, "receipt_lines"), required=[TOKEN, "dw_gc_header", "business_date", "actpromosales"])
    day, promoted = F.col("day"), F.col("promoted")
    orders = (
        raw.where(F.col(TOKEN).isNotNull())
        .groupBy(TOKEN, "dw_gc_header")
        .agg(F.min(business_day("business_date")).alias("day"), F.coalesce(F.max(F.col("actpromosales") > 0), F.lit(False)).alias("promoted"))
    )
    days = orders.groupBy(TOKEN, "day").agg(F.count_if(promoted).alias("n_1"), F.count_if(~promoted).alias("n_0"))
    next_day = F.lead("day").over(Window.partitionBy(TOKEN).orderBy("day"))
    followed = F.coalesce(F.datediff(next_day, day) <= within_days, F.lit(False))
    last_judged = F.date_sub(raw.select(F.max(business_day("business_date"))).scalar(), within_days)
    customers = (
        days.withColumn("followed", followed)
        .where(day <= last_judged)
        .groupBy(TOKEN)
        .agg(*[F.sum(n).alias(n) for n in ("n_1", "n_0")], *[F.sum(F.when(F.col("followed"), F.col(f"n_{k}")).otherwise(0)).alias(f"followed_{k}") for k in (1, 0)])
        .where((F.col("n_1") > 0) & (F.col("n_0") > 0))
    )
    none = F.lit(0).cast("long")
    totals = customers.agg(
        F.count(F.lit(1)).alias("n_customers"),
        *[F.coalesce(F.sum(f"{name}_{k}"), none).alias(f"{name}_{k}") for k in (1, 0) for name in ("n", "followed")],
        *[F.avg(F.col(f"followed_{k}") / F.col(f"n_{k}")).alias(f"rate_{k}") for k in (1, 0)],
    )
    rows = [
        F.struct(
            F.lit(k).alias("promoted"), F.col("n_customers").alias("n_customers"), F.col(f"n_{k}").alias("n_orders"),
            F.col(f"followed_{k}").alias("n_followed"), F.col(f"rate_{k}").alias("return_rate"),
        )
        for k in (1, 0)
    ]
    return totals.select(F.inline(F.array(*rows)))


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Are recommendation scores honest: of the products scored about 0.3, are about 30 % in the customer's next order?

    Takes every scored product of the customers who ordered again, in ten bands of the score. Rates of products that the
    customer knows (``is_actual`` 1) and estimates for new ones stay apart.
    """
    r = _recommender(spark, folder)
    return bt.calibration_bands(r.scored_with(bt.next_order_items(r.future_universe_lines).select("customer_id", "items")))


def product_demand_forecast(spark: SparkSession, folder: str, within_days: int = 20) -> DataFrame:
    """How many of the customers expected to order soon will order each product, and how many then did.

    The timing classifier, trained at an earlier cutoff, chooses the customers; the sum of their scores for a product is
    its expected number of buyers. Lines after the as-of date count only as what they then did.
    """
    lines = table_path(folder, "receipt_lines")
    earlier = earlier_features(spark, lines)
    r = _recommender(spark, folder)
    with r.fitting():
        model = earlier_timing_model(earlier)
    features = earlier.at(DEFAULT_AS_OF, until=DEFAULT_AS_OF).feature_matrix(with_label=False)
    expected_soon = tm.predict_timing(model, features).where(F.col("predicted_class") == SOONEST_CLASS)
    soon = expected_soon.join(r.rated_customers, "customer_id", "left_semi").select("customer_id").checkpoint()
    last_day = F.date_add(F.lit(DEFAULT_AS_OF), within_days)
    ordered = bt.next_order_items(r.future_universe_lines).where(F.col("day") <= last_day).join(soon, "customer_id", "left_semi")
    expected = r.score_totals(soon).withColumnRenamed("score", "expected")
    actual = ordered.select(F.explode("items").alias("product_code")).groupBy("product_code").agg(F.count(F.lit(1)).alias("actual"))
    return (
        r.universe.select("product_code")
        .join(expected, "product_code", "left")
        .join(actual, "product_code", "left")
        .select(
            "product_code",
            F.lit(soon.count()).cast("long").alias("n_soon"),
            F.coalesce("expected", F.lit(0.0)).alias("expected_customers"),
            F.coalesce("actual", F.lit(0).cast("long")).alias("actual_customers"),
        )
    )


def timing_model_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Compare tree depths of the timing classifier by cross-validation on the training customers, and mark the best.

    Test customers take no part, and the model that scoring jobs use stays as it is.
    """
    rows = tm.split_train_test(tm.TimingFeatures(spark, table_path(folder, "receipt_lines"), DEFAULT_AS_OF).feature_matrix())
    return tm.compare_depths(rows.where(F.col("split") == "train").drop("split"), TREE_DEPTHS)
