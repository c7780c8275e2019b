"""Reading listing tables with declared schemas.

Every reader declares its schema rather than inferring it, normalises missing values to NULL and
returns a lazy DataFrame, so filters and projections downstream still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.missing import normalise_missing

ATTRIBUTES = ("loc", "title", "bedroom", "bathroom", "parking_space")
CATEGORIES = ("loc", "title")
ROOMS = ("bedroom", "bathroom", "parking_space")

LISTING_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("loc", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("bedroom", T.DoubleType()),
    T.StructField("bathroom", T.DoubleType()),
    T.StructField("parking_space", T.DoubleType()),
]
TRAIN_SCHEMA = T.StructType(LISTING_FIELDS + [T.StructField("price", T.DoubleType())])
TEST_SCHEMA = T.StructType(LISTING_FIELDS)
TEMPLATE_SCHEMA = T.StructType([T.StructField("id", T.LongType()),
                                T.StructField("price", T.DoubleType())])
REVISION_SCHEMA = T.StructType([
    T.StructField("rev_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("action", T.StringType()),
    *LISTING_FIELDS[1:],
    T.StructField("event_time", T.TimestampType()),
    T.StructField("ingest_time", T.TimestampType()),
])
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "house_train": TRAIN_SCHEMA,
    "house_test": TEST_SCHEMA,
    "submission_template": TEMPLATE_SCHEMA,
    "listing_revisions": REVISION_SCHEMA,
    "listing_csv_lines": CSV_LINES_SCHEMA,
    "listing_csv_redeliveries": CSV_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as stored, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_clean(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table with every missing form turned into NULL."""
    return normalise_missing(read_raw(spark, data_dir, name))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training listings, one row per id.

    Repeated deliveries of a listing are exact copies, so dropping duplicate rows keeps one row
    per id. The shuffle is on all columns; partial aggregation removes copies map-side.
    """
    return read_clean(spark, data_dir, "house_train").dropDuplicates()


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test listings (ids are unique), normalised."""
    return read_clean(spark, data_dir, "house_test")


def stacked_rows(train: DataFrame, test: DataFrame) -> DataFrame:
    """Training and test listings in one table tagged by ``split``; price is NULL on test rows."""
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test")), allowMissingColumns=True))


def all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training (one per id) and test listings stacked, with a ``split`` column."""
    return stacked_rows(training_rows(spark, data_dir), test_rows(spark, data_dir))
