"""Lloyd's k-means as DataFrame jobs, iterated to a fixed point.

Each step assigns points to the nearest centre with a built-in expression over the k
centres (passed as literals) and aggregates the new centres; only the k centres travel to
the driver. Both fits run on distinct values with a weight (how many rows share the value),
so equal values always share a cluster and the iterated table is as small as it can be.
In one dimension clusters are ranges, so there a step adds up the totals of sorted blocks
and reads only blocks that a cut goes through.
Starting centres are deterministic, ties go to the lower cluster id, and a cluster that
empties is moved to the point farthest from its centre, so min(k, distinct values)
clusters come out.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.session import checkpoint_dir, run_folder
from basketcast.functions.literals import double_array, nested_double_array, quoted, sql_string, view_name

MAX_STEPS = 300


# ---------------------------------------------------------------- one-dimensional fits


def _doubles(xs: list[float]) -> Column:
    """An array literal, parsed from SQL text in one call."""
    return F.expr(double_array(xs))


def _nearest_1d(value: Column, centres: list[float]) -> Column:
    """Index of the nearest of ascending centres; a value midway goes to the lower one."""
    if len(centres) < 2:
        return F.lit(0)
    mids = _doubles(_midpoints(centres))
    return F.size(F.filter(mids, lambda m: value > m))


def fit_kmeans_1d(values: DataFrame, measures: list[str], k: int = 3, max_steps: int = MAX_STEPS) -> dict[str, list[float]]:
    """Fit one 1-D k-means per measure column; return ascending centres per measure.

    All measures advance together: one aggregate job per step computes every measure's
    cluster sums.
    """
    hist = None
    for m in measures:
        part = values.groupBy(F.col(m).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("w"))
        part = part.where(F.col("v").isNotNull()).select(F.lit(m).alias("measure"), "v", "w")
        hist = part if hist is None else hist.unionByName(part)
    return _lloyd_1d(_SortedValues(hist), measures, k, max_steps)


class _SortedValues:
    """Weighted distinct values, written in sorted blocks whose totals are known.

    There are at most as many blocks as shuffle partitions, so their totals fit the driver however many values there are.
    """

    def __init__(self, hist: DataFrame):
        self.spark = hist.sparkSession
        folder = run_folder(self.spark, "sorted-values")
        hist.repartitionByRange("measure", "v").withColumn("block", F.spark_partition_id()).write.partitionBy("block").parquet(folder)
        self.rows = self.spark.read.schema("measure string, v double, w bigint, block int").parquet(folder)
        self.blocks = self.rows.groupBy("measure", "block").agg(
            F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("w").alias("w"), F.sum(F.col("w") * F.col("v")).alias("wv")
        ).orderBy("measure", "block").collect()

    def cluster_totals(self, centres: dict[str, list[float]]) -> dict[str, dict[int, tuple[int, float]]]:
        """Weight and weighted sum of the values nearest to each of a measure's ascending centres."""
        cuts = {m: _midpoints(cs) for m, cs in centres.items()}
        totals: dict[str, dict[int, tuple[int, float]]] = {m: {} for m in centres}

        def add(measure: str, cluster: int, w: int, wv: float) -> None:
            had_w, had_wv = totals[measure].get(cluster, (0, 0.0))
            totals[measure][cluster] = (had_w + w, had_wv + wv)

        divided = set()
        for b in self.blocks:
            # a value on a cut belongs below it
            first, last = (bisect_left(cuts[b["measure"]], b[end]) for end in ("lo", "hi"))
            if first == last:
                add(b["measure"], first, b["w"], b["wv"])
            else:
                divided.add((b["measure"], b["block"]))
        if divided:
            inside = self.rows.where(F.col("block").isin(sorted({block for _, block in divided})))
            parts = inside.groupBy("measure", "block", F.expr(_assign_1d_sql(cuts)).alias("cluster")).agg(
                F.sum("w").alias("w"), F.sum(F.col("w") * F.col("v")).alias("wv")
            )
            for r in sorted(parts.collect()):
                if (r["measure"], r["block"]) in divided:
                    add(r["measure"], r["cluster"], r["w"], r["wv"])
        return totals


def _midpoints(centres: list[float]) -> list[float]:
    return [(lo + hi) / 2.0 for lo, hi in zip(centres, centres[1:])]


def _initial_centres_1d(hist: DataFrame, measures: list[str], k: int) -> dict[str, list[float]]:
    qs = [(2 * j + 1) / (2.0 * k) for j in range(k)]
    rows = hist.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.percentile_approx("v", qs, 10000).alias("q"),
    ).collect()
    out = {}
    for r in rows:
        want = min(k, r["n"])
        cs = sorted(set(float(x) for x in (r["q"] or [])))
        for extra in (r["lo"], r["hi"]):
            if len(cs) < want and float(extra) not in cs:
                cs = sorted(cs + [float(extra)])
        out[r["measure"]] = cs[:want] if len(cs) > want else cs
    for m in measures:
        out.setdefault(m, [])
    return out


def _assign_1d_sql(cuts: dict[str, list[float]]) -> str:
    branches = [f"WHEN measure = {sql_string(m)} THEN size(filter({double_array(mids)}, x -> v > x))" for m, mids in cuts.items() if mids]
    return "CASE " + " ".join(branches) + " ELSE 0 END" if branches else "0"


def _lloyd_1d(values: _SortedValues, measures: list[str], k: int, max_steps: int) -> dict[str, list[float]]:
    centres = _initial_centres_1d(values.rows, measures, k)
    previous = None
    for _ in range(max_steps):
        by_measure = values.cluster_totals(centres)
        # in one dimension the cluster sizes settle the clusters, and unlike sums they are exact
        snapshot = {m: sorted((c, w) for c, (w, _) in d.items()) for m, d in by_measure.items()}
        if snapshot == previous:
            return centres
        previous = snapshot
        new = {}
        for m, cs in centres.items():
            d = by_measure[m]
            means = [d[i][1] / d[i][0] if i in d else None for i in range(len(cs))]
            if any(x is None for x in means):
                means = _refill_empty_1d(values.rows, m, cs, means)
            new[m] = sorted(means)
        centres = new
    raise RuntimeError(f"k-means has not settled after {max_steps} steps")


def _refill_empty_1d(hist: DataFrame, measure: str, cs: list[float], means: list[float | None]) -> list[float]:
    """Move each empty cluster to the value farthest from its nearest centre."""
    kept = [x for x in means if x is not None]
    for _ in range(len(means) - len(kept)):
        dist = F.least(*[F.abs(F.col("v") - F.lit(c)) for c in kept])
        far = hist.where(F.col("measure") == measure).where(~F.col("v").isin(kept)).orderBy(dist.desc(), F.col("v")).select("v").first()
        if far is None:
            break
        kept.append(float(far["v"]))
    return kept


def label_1d(value: Column, centres: list[float], descending: bool = False) -> Column:
    """Cluster label of a value, renumbered from 0 by centre: ascending, or descending."""
    if not centres:
        return F.lit(None).cast("int")
    idx = _nearest_1d(value.cast("double"), centres)
    return (F.lit(len(centres) - 1) - idx if descending else idx).cast("int")


# ---------------------------------------------------------------- vector fits


def _vector(cols: list[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def _distances(vec: Column, centres: list[list[float]]) -> Column:
    """Squared distances (nine places) from a vector to each centre."""
    cs = F.expr(nested_double_array(centres))
    return F.transform(
        cs,
        lambda c: F.round(
            F.aggregate(F.zip_with(vec, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x), 9
        ),
    )


def nearest_centre(cols: list[str], centres: list[list[float]]) -> Column:
    """0-based index of the nearest centre by squared distance (nine places); ties to the lower id."""
    dists = _distances(_vector(cols), centres)
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def fit_kmeans_vectors(points: DataFrame, cols: list[str], k: int, max_steps: int = MAX_STEPS) -> list[list[float]]:
    """Fit k-means on vector columns; return min(k, distinct vectors) centres.

    Starts from the heaviest vector, then repeatedly adds the vector farthest from the
    chosen centres (ties by the vector's text), so the start is deterministic.
    """
    key = F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
    checkpoint_dir(points.sparkSession)
    distinct = points.groupBy(*cols).agg(F.count(F.lit(1)).alias("w")).withColumn("vkey", key).checkpoint()
    n_distinct = distinct.count()
    k_eff = min(k, n_distinct)
    if k_eff == 0:
        return []
    centres = _initial_centres(distinct, cols, k_eff)
    previous = None
    spark = distinct.sparkSession
    view = view_name("kmeans_vectors")
    distinct.createOrReplaceTempView(view)
    vec = "array(" + ", ".join(f"CAST({quoted(c)} AS DOUBLE)" for c in cols) + ")"
    sums = ", ".join(f"sum(w * {quoted(c)}) AS {quoted(c)}" for c in cols)
    for _ in range(max_steps):
        dists = (
            f"transform({nested_double_array(centres)}, "
            f"c -> round(aggregate(zip_with({vec}, c, (a, b) -> (a - b) * (a - b)), 0D, (acc, x) -> acc + x), 9))"
        )
        stats = spark.sql(
            f"SELECT c, sum(w) AS sw, {sums} FROM "
            f"(SELECT *, array_position(d, array_min(d)) - 1 AS c FROM (SELECT *, {dists} AS d FROM {view})) GROUP BY c"
        ).collect()
        snapshot = tuple(sorted((r["c"], r["sw"], tuple(r[c] for c in cols)) for r in stats))
        if snapshot == previous:
            break
        previous = snapshot
        by_id = {r["c"]: [r[c] / r["sw"] for c in cols] for r in stats}
        new = [by_id.get(i) for i in range(len(centres))]
        kept = [c for c in new if c is not None]
        while len(kept) < k_eff:
            kept.append(_farthest(distinct, cols, kept))
        centres = kept
    else:
        raise RuntimeError(f"k-means has not settled after {max_steps} steps")
    spark.catalog.dropTempView(view)
    return centres


def _initial_centres(distinct: DataFrame, cols: list[str], k: int) -> list[list[float]]:
    """Farthest-first seeding: the heaviest vector, then the vector farthest from the
    chosen ones, ties by the vector's text."""
    first = distinct.orderBy(F.col("w").desc(), F.col("vkey")).first()
    centres = [[float(first[c]) for c in cols]]
    while len(centres) < k:
        centres.append(_farthest(distinct, cols, centres))
    return centres


def _farthest(distinct: DataFrame, cols: list[str], centres: list[list[float]]) -> list[float]:
    dist = F.array_min(_distances(_vector(cols), centres))
    row = distinct.orderBy(dist.desc(), F.col("vkey")).first()
    return [float(row[c]) for c in cols]


