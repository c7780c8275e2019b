"""Profiling queries over the listing tables: missing values, distributions, quantiles, price by
category, correlations, densities, category drift and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.missing import is_missing
from tabforge.operators import profiling as prof
from tabforge.operators.encoders import long_values
from tabforge.operators.ordering import broadcast_if_small
from tabforge.sources.listings import (CATEGORIES, ROOMS, all_rows, read_clean, read_raw,
                                       test_rows, training_rows)

BOX_COLUMNS = ("price", *ROOMS)


def _numeric_long(rows: DataFrame, columns) -> DataFrame:
    """(column, value) pairs of the non-missing values of numeric columns."""
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
               for c in columns]
    return (rows.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
            .where(F.col("value").isNotNull()))


def missing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and ratio of every training column as loaded, largest ratio first."""
    raw = read_raw(spark, data_dir, "house_train")
    entries = [F.struct(F.lit(f.name).alias("column"),
                        F.count_if(is_missing(f.name, f.dataType)).alias("missing"))
               for f in raw.schema.fields]
    table = raw.agg(F.count(F.lit(1)).alias("_rows"), F.array(*entries).alias("_m")).select(
        "_rows", F.explode("_m").alias("_e")).select("_rows", "_e.column", "_e.missing")
    # One row per column: an unpartitioned window is fine here.
    order = Window.orderBy(F.desc("ratio"), F.asc("column"))
    table = table.withColumn("ratio", F.col("missing") / F.col("_rows"))
    return table.select("column", F.col("missing").cast("bigint"), "ratio",
                        F.row_number().over(order).cast("int").alias("position"))


def _column_profile(raw: DataFrame, table_name: str) -> DataFrame:
    entries = []
    for f in raw.schema.fields:
        missing = is_missing(f.name, f.dataType)
        present = F.when(~missing, F.col(f.name))
        numeric = isinstance(f.dataType, T.NumericType)
        entries.append(F.struct(
            F.lit(f.name).alias("column"),
            F.count_if(missing).cast("bigint").alias("missing"),
            F.count_distinct(present).cast("bigint").alias("distinct"),
            (F.min(present).cast("double") if numeric else F.lit(None).cast("double"))
            .alias("min_value"),
            (F.max(present).cast("double") if numeric else F.lit(None).cast("double"))
            .alias("max_value"),
            (F.avg(present).cast("double") if numeric else F.lit(None).cast("double"))
            .alias("mean_value")))
    return raw.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                   F.array(*entries).alias("_p")).select(
        F.lit(table_name).alias("table_name"), "rows", F.explode("_p").alias("_e")).select(
        "table_name", "_e.column", "rows", "_e.missing", "_e.distinct", "_e.min_value",
        "_e.max_value", "_e.mean_value")


def data_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing and distinct values and numeric range of every column of both tables."""
    return _column_profile(read_raw(spark, data_dir, "house_train"), "house_train").unionByName(
        _column_profile(read_raw(spark, data_dir, "house_test"), "house_test"))


def _approx_distinct(raw: DataFrame, table_name: str, exact_below: int = 1000) -> DataFrame:
    """HyperLogLog estimates (1% relative error); columns estimated below ``exact_below`` are
    recounted exactly, which is cheap because their distinct sets are small."""
    present = {f.name: F.when(~is_missing(f.name, f.dataType), F.col(f.name))
               for f in raw.schema.fields}
    row = raw.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.approx_count_distinct(p, 0.01).alias(c) for c, p in present.items()]).first()
    small = [c for c in present if row[c] < exact_below]
    exact = {}
    if small:
        ex = raw.agg(*[F.count_distinct(present[c]).alias(c) for c in small]).first()
        exact = {c: ex[c] for c in small}
    data = [(table_name, c, row["_rows"], exact.get(c, row[c])) for c in present]
    schema = "table_name string, column string, rows bigint, approx_distinct bigint"
    return raw.sparkSession.createDataFrame(data, schema)


def approx_distinct_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-missing values of every column of both tables."""
    return _approx_distinct(read_raw(spark, data_dir, "house_train"), "house_train").unionByName(
        _approx_distinct(read_raw(spark, data_dir, "house_test"), "house_test"))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quartiles, 1.5-IQR whiskers and outlier counts per numeric column."""
    values = _numeric_long(training_rows(spark, data_dir), BOX_COLUMNS)
    quart = prof.exact_quantiles(values, "value", ["column"], [0.25, 0.5, 0.75])
    return prof.box_summary(values, "value", ["column"], quart)


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics from sketch quartiles, for tables too large for exact order statistics."""
    values = _numeric_long(training_rows(spark, data_dir), BOX_COLUMNS)
    quart = prof.approx_quantiles(values, "value", ["column"], [0.25, 0.5, 0.75])
    return prof.box_summary(values, "value", ["column"], quart)


def approx_price_quantiles_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch 10th, 50th and 90th percentile of price per location, with exact counts."""
    rows = training_rows(spark, data_dir).where(F.col("loc").isNotNull())
    q = prof.approx_quantiles(rows, "price", ["loc"], [0.1, 0.5, 0.9])
    return q.select("loc", "n", F.col("q0100").alias("p10"), F.col("q0500").alias("p50"),
                    F.col("q0900").alias("p90"))


def bootstrap_price_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded percentile-bootstrap 95% interval of mean price per title and per room count."""
    long = long_values(training_rows(spark, data_dir), ("title", *ROOMS), keep=["id", "price"])
    long = long.where(F.col("value").isNotNull())
    out = prof.bootstrap_mean_interval(long, "price", ["column", "value"], "id",
                                       replicates=200, seed=0)
    return out.select("column", "value", "n", F.col("mean").alias("mean_price"), "ci_low",
                      "ci_high")


def location_price_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations ranked by exact median price, with listings and mean price."""
    rows = training_rows(spark, data_dir).where(F.col("loc").isNotNull())
    med = prof.exact_quantiles(rows, "price", ["loc"], [0.5])
    means = rows.groupBy("loc").agg(F.avg("price").alias("mean_price"))
    table = med.join(means, "loc")
    # One row per location: the ranking window runs over the small per-location table.
    order = Window.orderBy(F.desc("q0500"), F.asc("loc"))
    return table.select(F.row_number().over(order).cast("int").alias("rank"), "loc",
                        F.col("n").alias("listings"), "mean_price",
                        F.col("q0500").alias("median_price"))


def price_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training listings priced outside the 1.5-IQR fences of their own location."""
    rows = training_rows(spark, data_dir).where(F.col("loc").isNotNull())
    quart = prof.exact_quantiles(rows, "price", ["loc"], [0.25, 0.75]).select(
        "loc", F.col("q0250").alias("q1"), F.col("q0750").alias("q3"))
    joined = rows.join(broadcast_if_small(quart), "loc")
    iqr = F.col("q3") - F.col("q1")
    low = F.col("price") < F.col("q1") - 1.5 * iqr
    high = F.col("price") > F.col("q3") + 1.5 * iqr
    return joined.where(low | high).select(
        "id", "loc", "price", "q1", "q3",
        F.when(low, F.lit("low")).otherwise(F.lit("high")).alias("direction"))


def spelling_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values of loc and title that differ only in case or surrounding spaces."""
    long = long_values(all_rows(spark, data_dir), CATEGORIES).where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    canonical = F.lower(F.expr("trim(BOTH ' ' FROM value)"))
    counts = counts.withColumn("canonical", canonical)
    # Windows over the per-value table: each (column, canonical) group holds a few spellings.
    variants = F.count(F.lit(1)).over(Window.partitionBy("column", "canonical"))
    return counts.withColumn("_v", variants).where(F.col("_v") >= 2).select(
        "column", "canonical", "value", "rows")


def title_room_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings by title and bedroom count, missing as its own level on both sides."""
    return training_rows(spark, data_dir).groupBy("title", "bedroom").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"))


def missingness_cohorts() -> dict:
    """The five overlapping cohorts by missing location and title, as row conditions."""
    return {
        "loc_and_title_missing": F.col("loc").isNull() & F.col("title").isNull(),
        "title_missing": F.col("title").isNull(),
        "loc_missing": F.col("loc").isNull(),
        "title_present": F.col("title").isNotNull(),
        "loc_present": F.col("loc").isNotNull(),
    }


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price histograms of five overlapping cohorts defined by missing location and title."""
    rows = training_rows(spark, data_dir)
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in missingness_cohorts().items()])
    tagged = rows.select("price", F.explode(F.array_compact(names)).alias("cohort"))
    return prof.histogram_bins(tagged, "price", ["cohort"])


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of training prices with the automatic bin-width rule."""
    return prof.histogram_bins(training_rows(spark, data_dir).select("price"), "price")


def mean_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per value of each room count and of title, with a 95% normal interval."""
    long = long_values(training_rows(spark, data_dir), (*ROOMS, "title"), keep=["price"])
    stats = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("std"))
    half = F.lit(1.96) * F.col("std") / F.sqrt(F.col("n"))
    return stats.select("column", "value", "n", "mean_price", "std",
                        (F.col("mean_price") - half).alias("ci_low"),
                        (F.col("mean_price") + half).alias("ci_high"))


def mean_by_two_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and row count for each present (title, bedroom) pair."""
    rows = training_rows(spark, data_dir).where(
        F.col("title").isNotNull() & F.col("bedroom").isNotNull())
    return rows.groupBy("title", "bedroom").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                                F.avg("price").alias("mean_price"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns on complete rows."""
    return prof.pairwise_correlation(training_rows(spark, data_dir), (*ROOMS, "price"))


def violin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of price per title on a 100-point grid."""
    rows = training_rows(spark, data_dir).where(F.col("title").isNotNull()).select("title",
                                                                                  "price")
    dens = prof.gaussian_density(rows, "price", ["title"], points=100, cut=2.0)
    return dens.select("title", "point", F.col("grid_value").alias("price"), "density")


def scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings by title, bedroom count and price band (a tenth of a decade each)."""
    rows = training_rows(spark, data_dir).where(
        F.col("bedroom").isNotNull() & (F.col("price") > 0))
    band = F.floor(10 * F.log10("price")).cast("int")
    return rows.groupBy("title", "bedroom", band.alias("price_band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("count"))


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test locations and titles absent from training, with their test row counts."""
    train = long_values(read_clean(spark, data_dir, "house_train"),
                        CATEGORIES).where(F.col("value").isNotNull())
    test = long_values(test_rows(spark, data_dir), CATEGORIES).where(F.col("value").isNotNull())
    seen = train.select("column", "value").distinct()
    return (test.join(seen, ["column", "value"], "left_anti")
            .groupBy("column", "value").agg(F.count(F.lit(1)).cast("bigint").alias("test_rows")))


def train_test_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each location and title value in training versus test rows."""
    long = long_values(all_rows(spark, data_dir), CATEGORIES, keep=["split"])
    counts = long.groupBy("column", "value").agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("train_rows"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("test_rows"))
    # Every row contributes one value per column, so column totals are the table sizes; the
    # windows run over the small per-value table.
    per_col = Window.partitionBy("column")
    train_share = F.col("train_rows") / F.sum("train_rows").over(per_col)
    test_share = F.col("test_rows") / F.sum("test_rows").over(per_col)
    return counts.select("column", "value", "train_rows", "test_rows",
                         train_share.alias("train_share"), test_share.alias("test_share"),
                         (test_share - train_share).alias("share_diff"))


def duplicate_listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ids stored more than once and whether all their copies agree exactly."""
    raw = read_raw(spark, data_dir, "house_train")
    # Grouping compares NULL with NULL and NaN with NaN as equal, as wanted here.
    variants = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_id = variants.groupBy("id").agg(F.sum("_c").cast("bigint").alias("copies"),
                                        F.count(F.lit(1)).alias("_variants"))
    return per_id.where(F.col("copies") > 1).select(
        "id", "copies", (F.col("_variants") == 1).alias("identical"))


def price_per_bedroom_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: listings with a positive bedroom count, and the mean and exact median of
    price per bedroom, a size-adjusted price level for comparing locations."""
    rows = training_rows(spark, data_dir).where(F.col("loc").isNotNull() & (F.col("bedroom") > 0))
    rows = rows.select("loc", (F.col("price") / F.col("bedroom")).alias("ppb"))
    med = prof.exact_quantiles(rows, "ppb", ["loc"], [0.5])
    means = rows.groupBy("loc").agg(F.avg("ppb").alias("mean_price_per_bedroom"))
    return med.join(means, "loc").select("loc", F.col("n").alias("listings"),
                                         "mean_price_per_bedroom",
                                         F.col("q0500").alias("median_price_per_bedroom"))
