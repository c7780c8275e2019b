"""What delivered training files change: which records count, and how asking prices move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabforge.operators.ordering import with_previous
from tabforge.operators.profiling import exact_quantiles
from tabforge.session import stored
from tabforge.sources.csv_lines import TRAIN_SUFFIX, classify_lines
from tabforge.sources.listings import read_raw, training_rows

LINE_TABLES = ("listing_csv_lines", "listing_csv_redeliveries")


def training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all delivered training files, first deliveries and later ones."""
    first, later = (read_raw(spark, data_dir, name) for name in LINE_TABLES)
    return first.unionByName(later).where(F.col("file_name").endswith(TRAIN_SUFFIX))


def priced_records(lines: DataFrame) -> DataFrame:
    """The valid records of ``lines`` that have a price, repeated lines each time."""
    return classify_lines(lines).where((F.col("status") == "valid") & F.col("price").isNotNull()).select(
        "file_name", "line_no", "line_id", "id", "loc", "price")


def merge_audit(lines: DataFrame, train: DataFrame) -> DataFrame:
    """Per file: its ``records``, and what became of them when all files are merged into ``train`` by id.

    An id's last record in its last file wins, and is ``inserted`` or has ``replaced`` a row. Records
    are counted per id and file first, so what is compared is one row for each. Files without records
    are listed with zeros.
    """
    counts = priced_records(lines).groupBy("id", "file_name").agg(F.count(F.lit(1)).alias("n"))
    wins = F.col("file_name") == F.max("file_name").over(W.partitionBy("id"))
    known = train.select("id", F.lit(True).alias("known")).distinct()
    judged = counts.withColumn("wins", wins).join(known, "id", "left")
    totals = judged.groupBy("file_name").agg(
        F.sum("n").alias("records"),
        F.count_if(F.col("wins") & F.col("known").isNull()).alias("inserted"),
        F.count_if(F.col("wins") & F.col("known").isNotNull()).alias("replaced"),
        F.sum(F.when(~F.col("wins"), F.col("n"))).alias("lost_to_later_file"),
        F.sum(F.when(F.col("wins"), F.col("n") - 1)).alias("lost_in_file"))
    return lines.select("file_name").distinct().join(totals, "file_name", "left").na.fill(0)


def csv_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivered training file added to the training table."""
    return merge_audit(training_lines(spark, data_dir), read_raw(spark, data_dir, "house_train"))


def price_changes(train: DataFrame, records: DataFrame) -> DataFrame:
    """``loc``, ``price`` and ``before`` of every record that changed its listing's price.

    A listing's price in ``train`` comes first, then those of its records in order of file and line.
    Prices that are missing or not above 0 are passed over.
    """
    # The training row has no file name, and missing values are sorted first.
    prices = records.unionByName(train.select("id", "price"), allowMissingColumns=True).where("price > 0")
    told = with_previous(prices, ["price"], ["file_name", "line_no", "line_id"], ["id"])
    return told.where(F.col("file_name").isNotNull() & (F.col("previous.price") != F.col("price"))).select(
        "loc", "price", F.col("previous.price").alias("before"))


def change_summary(changes: DataFrame) -> DataFrame:
    """Per location: prices ``raised`` and ``lowered``, and the median of new price / price before."""
    ratios = stored(changes.groupBy("loc", (F.col("price") / F.col("before")).alias("ratio")).agg(
        F.count_if(F.col("price") > F.col("before")).alias("raised"),
        F.count_if(F.col("price") < F.col("before")).alias("lowered"), F.count(F.lit(1)).alias("n")), "price-changes")
    medians = exact_quantiles(ratios, "ratio", ["loc"], [0.5], "n").select(F.col("loc").alias("of"), F.col("q0500").alias("median_ratio"))
    totals = ratios.groupBy("loc").agg(F.sum("raised").alias("raised"), F.sum("lowered").alias("lowered"))
    return totals.join(medians, F.col("loc").eqNullSafe(F.col("of"))).drop("of")


def relisted_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where asking prices rise or fall when listings are delivered again."""
    # Finding each price's place reads the records several times; their lines are parsed once.
    records = stored(priced_records(training_lines(spark, data_dir)), "delivered-records")
    return change_summary(price_changes(training_rows(spark, data_dir), records))
