"""Distributed statistics behind the usual profiling charts.

Charts become the tables behind them: histograms, box statistics, correlations, kernel densities
and bootstrap intervals. Exact order statistics use running counts of distinct values over range
partitions, so neither a hot group nor a hot value lands in one task; approximate ones use mergeable quantile sketches. Densities and
bootstrap replicates are generated map-side and reduced by partial aggregation, so only
``groups x grid points`` (or ``x replicates``) rows are shuffled.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.ordering import broadcast_if_small, running_totals


def _p_name(p: float) -> str:
    return f"q{round(p * 1000):04d}"


def exact_quantiles(values: DataFrame, value_col: str, group_cols: Sequence[str],
                    probs: Sequence[float], count_col: str | None = None) -> DataFrame:
    """Linearly interpolated quantiles at position ``(n - 1) p`` of each group's sorted values.

    Equal values are counted first, so what is sorted is one row per group and distinct value, with
    running counts: a value that fills half of a group costs no more than any other. With
    ``count_col``, each row stands for so many values. NULL values must be removed beforehand.
    Columns: group..., n, and one ``q<p*1000>`` column per probability (for example ``q0250``).
    """
    amount = F.count(F.lit(1)) if count_col is None else F.sum(count_col)
    counts = values.groupBy(*group_cols, value_col).agg(amount.alias("_c"))
    ranked = running_totals(counts, "_c", [value_col], group_cols, "_before", "_n")
    spots = {p: (F.col("_n") - 1) * F.lit(p) for p in probs}

    def covers(spot: Column) -> Column:
        return (F.col("_before") <= spot) & (spot < F.col("_before") + F.col("_c"))

    picks = [covers(edge(spot)) for spot in spots.values() for edge in (F.floor, F.ceil)]
    aggs = [F.max("_n").alias("n")]
    for p, spot in spots.items():
        for name, edge in (("lo", F.floor), ("hi", F.ceil)):
            aggs.append(F.max(F.when(covers(edge(spot)), F.col(value_col))).alias(f"_{name}{_p_name(p)}"))
    table = ranked.where(reduce(or_, picks)).groupBy(*group_cols).agg(*aggs)
    out = []
    for p in probs:
        low, high, spot = F.col(f"_lo{_p_name(p)}"), F.col(f"_hi{_p_name(p)}"), (F.col("n") - 1) * F.lit(p)
        out.append((low + (high - low) * (spot - F.floor(spot))).alias(_p_name(p)))
    return table.select(*group_cols, F.col("n").cast("bigint"), *out)


def approx_quantiles(values: DataFrame, value_col: str, group_cols: Sequence[str],
                     probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Sketch-based quantiles (rank error about ``n / accuracy``) plus the exact count."""
    q = F.percentile_approx(value_col, list(probs), accuracy)
    table = values.groupBy(*group_cols).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                            q.alias("_q"))
    return table.select(*group_cols, "n",
                        *[F.col("_q")[i].alias(_p_name(p)) for i, p in enumerate(probs)])


def box_summary(values: DataFrame, value_col: str, group_cols: Sequence[str],
                quartiles: DataFrame) -> DataFrame:
    """Whiskers and outlier counts from given quartiles (q0250, q0500, q0750).

    whisker_low is the smallest value at or above q1 - 1.5 IQR, whisker_high the largest at or
    below q3 + 1.5 IQR; outliers lie outside the whiskers.
    """
    fences = quartiles.select(*group_cols, "n", F.col("q0250").alias("q1"),
                              F.col("q0500").alias("median"), F.col("q0750").alias("q3"),
                              (F.col("q0250") - 1.5 * (F.col("q0750") - F.col("q0250")))
                              .alias("_lo"),
                              (F.col("q0750") + 1.5 * (F.col("q0750") - F.col("q0250")))
                              .alias("_hi"))
    fences = broadcast_if_small(fences)
    v = F.col(value_col)
    whiskers = values.join(fences, list(group_cols), "inner").groupBy(*group_cols).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"))
    joined = values.join(fences, list(group_cols)).join(broadcast_if_small(whiskers),
                                                        list(group_cols))
    outliers = joined.groupBy(*group_cols).agg(F.count_if(
        (v < F.col("whisker_low")) | (v > F.col("whisker_high"))).cast("bigint").alias("outliers"))
    return (fences.join(whiskers, list(group_cols)).join(outliers, list(group_cols))
            .select(*group_cols, "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                    "outliers"))


def histogram_bins(values: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram per group with the automatic bin-width rule.

    Width is the smaller of Sturges ``(hi - lo) / (log2 n + 1)`` and Freedman-Diaconis
    ``2 IQR n^(-1/3)`` (Sturges alone when IQR is 0); ``b = ceil((hi - lo) / width)`` bins, at
    least 1. Bin i covers ``[lo + (i-1)(hi-lo)/b, lo + i(hi-lo)/b)``, the last bin also holds
    ``hi``. Empty bins are listed. Columns: group..., bin, lower, upper, count.
    """
    whole = not group_cols
    if whole:
        values, group_cols = values.withColumn("_all", F.lit(1)), ["_all"]
    group_cols = list(group_cols)
    quart = exact_quantiles(values, value_col, group_cols, [0.25, 0.75])
    ranges = values.groupBy(*group_cols).agg(F.min(value_col).alias("lo"),
                                             F.max(value_col).alias("hi"))
    stats = quart.join(ranges, group_cols)
    n = F.col("n").cast("double")
    span = F.col("hi") - F.col("lo")
    sturges = span / (F.log2(n) + 1)
    iqr = F.col("q0750") - F.col("q0250")
    fd = 2 * iqr * F.pow(n, F.lit(-1.0 / 3.0))
    width = F.when(iqr == 0, sturges).otherwise(F.least(sturges, fd))
    bins = F.when(span == 0, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(span / width))).cast("int")
    stats = broadcast_if_small(stats.select(*group_cols, "lo", "hi", bins.alias("b")))
    x = F.col(value_col)
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.col("b"), F.floor((x - F.col("lo")) / ((F.col("hi") - F.col("lo")) / F.col("b")))
                .cast("int") + 1))
    counts = values.join(stats, group_cols).groupBy(*group_cols, idx.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = stats.select(*group_cols, "lo", "hi", "b",
                        F.explode(F.sequence(F.lit(1), F.col("b"))).alias("bin"))
    step = (F.col("hi") - F.col("lo")) / F.col("b")
    out = grid.join(counts, [*group_cols, "bin"], "left")
    keep = [] if whole else group_cols
    return out.select(*keep, F.col("bin").cast("int"),
                      (F.col("lo") + (F.col("bin") - 1) * step).alias("lower"),
                      (F.col("lo") + F.col("bin") * step).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, each on its complete rows, in one aggregation.

    NULL (never an error) when fewer than two complete rows or a constant column.
    """
    aggs = []
    for a in columns:
        for b in columns:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            corr = F.try_divide(F.regr_sxy(F.col(b), F.col(a)),
                                F.sqrt(F.regr_sxx(F.col(b), F.col(a))
                                       * F.regr_syy(F.col(b), F.col(a))))
            aggs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 F.count_if(both).cast("bigint").alias("n"),
                                 corr.alias("corr")))
    return df.agg(F.array(*aggs).alias("_pairs")).select(F.explode("_pairs").alias("_p")).select(
        "_p.col_a", "_p.col_b", "_p.n",
        F.when(F.col("_p.n") >= 2, F.col("_p.corr")).alias("corr"))


def gaussian_density(values: DataFrame, value_col: str, group_cols: Sequence[str],
                     points: int = 100, cut: float = 2.0) -> DataFrame:
    """Gaussian kernel density per group on an even grid, the table behind a violin chart.

    Bandwidth ``s * n^(-1/5)`` (Scott's rule with the sample standard deviation); the grid runs
    from ``min - cut h`` to ``max + cut h``. Groups with fewer than two values or no spread are
    left out. Each row contributes to all grid points map-side; only ``groups x points`` partial
    sums are shuffled.
    """
    group_cols = list(group_cols)
    stats = values.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp(value_col).alias("_s"),
        F.min(value_col).alias("_min"), F.max(value_col).alias("_max"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    stats = broadcast_if_small(stats)
    lo = F.col("_min") - cut * F.col("_h")
    step = (F.col("_max") - F.col("_min") + 2 * cut * F.col("_h")) / F.lit(points - 1)
    joined = values.join(stats, group_cols).select(
        *group_cols, value_col, "_n", "_h", lo.alias("_lo"), step.alias("_step"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    grid = F.col("_lo") + F.col("point") * F.col("_step")
    z = (grid - F.col(value_col)) / F.col("_h")
    summed = joined.groupBy(*group_cols, "point").agg(
        F.sum(F.exp(-z * z / 2)).alias("_k"), F.first("_n").alias("_n"),
        F.first("_h").alias("_h"), F.first(grid).alias("_g"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return summed.select(*group_cols, F.col("point").cast("int"), F.col("_g").alias("grid_value"),
                         (F.col("_k") / norm).alias("density"))


# Upper cumulative probabilities of Poisson(1) for k = 0..9, used to draw bootstrap weights.
POISSON1_CDF = [0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
                0.9963401531726563, 0.9994058151824183, 0.9999167588507119, 0.9999897508033253,
                0.9999988747974534, 0.9999998885745217]


def poisson_weight(u: Column) -> Column:
    """Poisson(1) draw from a uniform ``u`` in [0, 1) by inverting the distribution function."""
    expr = F.lit(len(POISSON1_CDF))
    for k in reversed(range(len(POISSON1_CDF))):
        expr = F.when(u < F.lit(POISSON1_CDF[k]), F.lit(k)).otherwise(expr)
    return expr


def bootstrap_mean_interval(values: DataFrame, value_col: str, group_cols: Sequence[str],
                            id_col: str, replicates: int = 200, seed: int = 0,
                            level: float = 0.95) -> DataFrame:
    """Percentile bootstrap interval of the group mean with Poisson(1) resampling weights.

    Each row's weight in replicate r is drawn from a hash of (seed, id, r), so results are
    repeatable and independent of partitioning. Replicate sums are reduced map-side; only
    ``groups x replicates`` rows are shuffled. Columns: group..., n, mean, ci_low, ci_high.
    """
    group_cols = list(group_cols)
    rep = F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("_r")
    exploded = values.select(*group_cols, id_col, value_col, rep)
    h = F.xxhash64(F.lit(seed), F.col(id_col), F.col("_r"))
    u = (F.abs(h % F.lit(1 << 30)).cast("double")) / F.lit(float(1 << 30))
    # Each draw is a column of its own, so it is made once, and rows that aren't drawn are never summed.
    drawn = exploded.withColumn("_u", u).withColumn("_w", poisson_weight(F.col("_u"))).where("_w > 0")
    per_rep = drawn.groupBy(*group_cols, "_r").agg(
        F.try_divide(F.sum(F.col("_w") * F.col(value_col)), F.sum("_w").cast("double")).alias("_m"))
    alpha = (1 - level) / 2
    intervals = per_rep.groupBy(*group_cols).agg(
        F.percentile(F.col("_m"), F.lit(alpha)).alias("ci_low"),
        F.percentile(F.col("_m"), F.lit(1 - alpha)).alias("ci_high"))
    point = values.groupBy(*group_cols).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                            F.avg(value_col).alias("mean"))
    return point.join(intervals, group_cols, "left").select(*group_cols, "n", "mean", "ci_low", "ci_high")


def top_by(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank`` (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(n)
    # At most n rows: an unpartitioned window is fine here.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
