"""Feature queries: vocabularies, encodings, group ranks and the arithmetic features built on them.

Unless a query says otherwise, encoders are fitted on training listings (one row per id) and test
listings together, the way the house-price recipe fits them, and every output row is one listing
tagged by ``split``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.rowwise import (cross_key, floor_div_interaction, ln_positive,
                                        log1p_product, threshold_bucket)
from tabforge.operators import encoders as enc
from tabforge.operators.ordering import broadcast_if_small
from tabforge.sources.listings import (ATTRIBUTES, CATEGORIES, ROOMS, all_rows, test_rows,
                                       training_rows)


def _stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct values of each listing attribute with positions, feature names and counts."""
    return enc.vocabulary(all_rows(spark, data_dir), ATTRIBUTES)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """loc and title codes fitted on training values; missing or unseen values get NULL."""
    train = training_rows(spark, data_dir)
    rows = all_rows(spark, data_dir)
    for c in CATEGORIES:
        rows = enc.apply_ordinal(rows, enc.ordinal_codes(train, c), c, f"{c}_code")
    return rows.select("id", "split", "loc_code", "title_code")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one set indicator per listing and attribute, in long form."""
    long = enc.long_values(all_rows(spark, data_dir), ATTRIBUTES, keep=["id"])
    return long.select("id", "column", enc.feature_name("column", "value").alias("feature"),
                       F.lit(1.0).alias("value"))


def ranks(rows: DataFrame) -> DataFrame:
    return enc.rank_groups(rows, CATEGORIES, ROOMS)


def rank_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of locations and titles by descending room totals, from 0, ties by value."""
    return ranks(all_rows(spark, data_dir))


def ranked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All listings with their location and title ranks and rank sums attached."""
    rows = _stacked(spark, data_dir)
    return enc.attach_ranks(rows, broadcast_if_small(ranks(rows)), CATEGORIES, ROOMS)


RANK_COLUMNS = [f"map_{g}_{m}" for g in ("loc",) for m in ROOMS] + ["map_loc_sum_weighted"] + \
    [f"map_title_{m}" for m in ROOMS] + ["map_title_sum_weighted"]


def rank_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's location and title ranks on the three room totals and their sums."""
    return ranked_rows(spark, data_dir).select("id", "split", *RANK_COLUMNS)


def weighted_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set loc indicator weighted by the location's rank sum ('loc_nan' keeps 1); the set
    title indicator stays 1."""
    rows = ranked_rows(spark, data_dir)
    loc = rows.select("id", F.lit("loc").alias("column"),
                      enc.feature_name(F.lit("loc"), "loc").alias("feature"),
                      F.when(F.col("loc").isNull(), F.lit(1.0))
                      .otherwise(F.col("map_loc_sum_weighted").cast("double")).alias("value"))
    title = rows.select("id", F.lit("title").alias("column"),
                        enc.feature_name(F.lit("title"), "title").alias("feature"),
                        F.lit(1.0).alias("value"))
    return loc.unionByName(title)


CROSS_PAIRS = [("loc", b) for b in ("title", *ROOMS)] + [("title", b) for b in ROOMS]


def cross_count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each title and room-count category within each location, and of each room-count
    category within each title."""
    return enc.cross_counts(all_rows(spark, data_dir), CROSS_PAIRS)


def weighted_cross_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title and location feature: rows and the sum of their weighted location values."""
    rows = ranked_rows(spark, data_dir).where(F.col("title").isNotNull())
    weighted = F.when(F.col("loc").isNull(), F.lit(1.0)).otherwise(
        F.col("map_loc_sum_weighted").cast("double"))
    return (rows.groupBy("title", enc.feature_name(F.lit("loc"), "loc").alias("feature"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(weighted).alias("weighted_sum")))


TARGET_COLUMNS = ("loc", "title", "bedroom")


def target_encoded(train: DataFrame, rows: DataFrame, columns=TARGET_COLUMNS) -> DataFrame:
    """Rows with ``<c>_te`` = ln(training mean price of the value) for each column."""
    for c in columns:
        rows = rows.join(broadcast_if_small(enc.target_encoding(train, c)), c, "left")
    return rows


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln of the training mean price for each listing's location, title and bedroom count."""
    train = training_rows(spark, data_dir)
    rows = target_encoded(train, all_rows(spark, data_dir))
    return rows.select("id", "split", "loc_te", "title_te", "bedroom_te")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room counts standardised with training means and population standard deviations."""
    stats = enc.fit_standard(training_rows(spark, data_dir), ROOMS)
    return enc.apply_standard(all_rows(spark, data_dir), stats).select("id", "split", *ROOMS)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room counts rescaled with the training minimum and maximum."""
    stats = enc.fit_minmax(training_rows(spark, data_dir), ROOMS)
    return enc.apply_minmax(all_rows(spark, data_dir), stats).select("id", "split", *ROOMS)


def with_rank_products(rows: DataFrame) -> DataFrame:
    """Add N_loc_weighted, N_title_weighted and N_Unweighted to ranked rows."""
    return rows.withColumns({
        "N_loc_weighted": log1p_product(*[f"map_loc_{m}" for m in ROOMS]),
        "N_title_weighted": log1p_product(*[f"map_title_{m}" for m in ROOMS]),
        "N_Unweighted": floor_div_interaction("map_loc_sum_weighted", "map_title_sum_weighted",
                                              *ROOMS, divisor=3),
    })


def rank_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-products of ranks and the floor-division interaction of rank sums and room counts."""
    return with_rank_products(ranked_rows(spark, data_dir)).select(
        "id", "split", "N_loc_weighted", "N_title_weighted", "N_Unweighted")


CHECKS = [f"{m}_check" for m in ROOMS]


def with_bucket_sums(rows: DataFrame) -> DataFrame:
    """Add room-count buckets and their sums, means and logs with the rank sums."""
    rows = rows.withColumns({f"{m}_check": threshold_bucket(m, 3) for m in ROOMS})
    total = (F.col("map_loc_sum_weighted") + F.col("map_title_sum_weighted")
             + F.col("bedroom_check") + F.col("bathroom_check") + F.col("parking_space_check"))
    rows = rows.withColumns({"sum_weighted": total.cast("bigint"),
                             "mean_weighted": total.cast("double") / F.lit(5.0)})
    log_product = F.col("N_loc_weighted") * F.col("N_title_weighted")
    for c in CHECKS:
        log_product = log_product * F.col(c)
    return rows.withColumns({
        "N_log_weighted": log_product,
        "N_weighted": ln_positive(F.col("sum_weighted") * F.col("mean_weighted")),
    })


def bucket_sum_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room-count buckets, their sums and means with the rank sums, and two log features."""
    rows = with_bucket_sums(with_rank_products(ranked_rows(spark, data_dir)))
    return rows.select("id", "split", *CHECKS, "sum_weighted", "mean_weighted",
                       "N_log_weighted", "N_weighted")


def with_cross_key_means(rows: DataFrame) -> DataFrame:
    """Add the location-title key and the mean of each room count within it."""
    rows = rows.withColumn("loc_title", cross_key("loc", "title"))
    means = enc.key_means(rows, "loc_title", ROOMS)
    return rows.join(broadcast_if_small(means), "loc_title", "left")


def cross_key_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's location-title key and the key's mean room counts."""
    rows = with_cross_key_means(all_rows(spark, data_dir))
    return rows.select("id", "split", "loc_title",
                       *[F.col(f"{m}_mean") for m in ROOMS])


def location_room_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and total room counts per location."""
    return enc.group_totals(all_rows(spark, data_dir), "loc", ROOMS).select(
        "loc", F.col("listings").cast("bigint"), "bedroom_total", "bathroom_total",
        "parking_space_total")


def group_transform_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's location totals of the three room counts (NULL for a missing location)."""
    rows = _stacked(spark, data_dir)
    totals = enc.group_totals(rows, "loc", ROOMS, suffix="_sum").drop("listings")
    totals = totals.select("loc", *[F.col(f"{m}_sum").alias(f"loc_{m}_sum") for m in ROOMS])
    return rows.join(broadcast_if_small(totals), "loc", "left").select(
        "id", "split", *[f"loc_{m}_sum" for m in ROOMS])


def location_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, mean price and its log per location over training rows."""
    train = training_rows(spark, data_dir).where(F.col("loc").isNotNull())
    return train.groupBy("loc").agg(F.count(F.lit(1)).cast("bigint").alias("listings"),
                                    F.avg("price").alias("mean_price")).withColumn(
        "ln_mean_price", ln_positive("mean_price"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five training listings in id order (a top-k, not a full sort)."""
    top = training_rows(spark, data_dir).orderBy("id").limit(5)
    # Five rows: an unpartitioned window is fine here.
    return top.select(F.row_number().over(Window.orderBy("id")).cast("int").alias("position"),
                      "id", *ATTRIBUTES, "price")


def baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """loc and title as training ordinal codes, every missing value 0, price on training rows."""
    train = training_rows(spark, data_dir)
    rows = all_rows(spark, data_dir)
    for c in CATEGORIES:
        rows = enc.apply_ordinal(rows, enc.ordinal_codes(train, c), c, f"_{c}_code")
    return rows.select(
        "id", "split",
        *[F.coalesce(F.col(f"_{c}_code").cast("double"), F.lit(0.0)).alias(c) for c in CATEGORIES],
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in ROOMS],
        "price")
