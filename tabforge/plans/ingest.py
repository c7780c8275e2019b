"""Ingest queries and jobs: loading listing tables and parsing, auditing and merging delivered CSV
files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.sources import csv_lines as csv
from tabforge.sources.listings import (ATTRIBUTES, read_clean, read_raw, stacked_rows,
                                       training_rows)
from tabforge.sources.csv_dataset import read_csv_dataset
from tabforge.sources.sinks import (commit_version, differing_ids, newest_version, read_or_none,
                                    write_table)


def combined(train: DataFrame, test: DataFrame, template: DataFrame) -> DataFrame:
    """Training and test listings stacked and tagged by split.

    Fails when an id is in both tables or when the submission template's ids differ from the
    test ids. Both checks are joins on id that stop at the first offending row.
    """
    overlap = train.select("id").join(test.select("id"), "id", "left_semi")
    if overlap.limit(1).count() > 0:
        raise ValueError("an id appears in both the training and the test table")
    if differing_ids(template, test).limit(1).count() > 0:
        raise ValueError("submission template ids differ from the test ids")
    return stacked_rows(train, test).select("id", "split", *ATTRIBUTES, "price")


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training (repeats once) and test listings of the Parquet tables, stacked and tagged by split."""
    return combined(training_rows(spark, data_dir), read_clean(spark, data_dir, "house_test"),
                    read_raw(spark, data_dir, "submission_template"))


def load_csv_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The same from a folder with the three CSV files of the data set."""
    return combined(*read_csv_dataset(spark, folder))


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.classify_lines(read_raw(spark, data_dir, "listing_csv_lines"))


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records of the delivered CSV files, typed, with missing tokens as NULL."""
    return csv.valid_records(classified_lines(spark, data_dir))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are neither headers, blank lines nor valid records, with the rule broken."""
    return csv.rejected_lines(classified_lines(spark, data_dir))


def csv_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, valid, rejected and skipped lines, ids and repeated lines."""
    return csv.file_summary(classified_lines(spark, data_dir))


def latest_csv_records(records: DataFrame) -> DataFrame:
    """The record with the greatest (file_name, line_no) per id among labelled training records."""
    labelled = records.where((F.col("split") == "train") & F.col("price").isNotNull())
    order = F.struct("file_name", "line_no")
    latest = labelled.groupBy("id").agg(
        F.max_by(F.struct(*ATTRIBUTES, "price"), order).alias("_r"))
    return latest.select("id", *[F.col(f"_r.{c}").alias(c) for c in (*ATTRIBUTES, "price")])


def merge_records(base: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert by id: the latest CSV record of an id replaces its base row; other base rows stay.

    Merging the same records again into the result changes nothing.
    """
    latest = latest_csv_records(records)
    kept = base.join(latest.select("id"), "id", "left_anti").select(
        "id", *ATTRIBUTES, "price",
        (F.col("source") if "source" in base.columns else F.lit("table")).alias("source"))
    return kept.unionByName(latest.withColumn("source", F.lit("csv")))


def merge_csv_into_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training listings with the valid labelled CSV records upserted by id."""
    return merge_records(training_rows(spark, data_dir), csv_ingest(spark, data_dir))


# --- writing jobs -------------------------------------------------------------------------------

def ingest_csv_files(spark: SparkSession, lines: DataFrame, target: str) -> dict[str, int]:
    """Parse files not ingested before into ``target``: valid records under ``records``, rejected
    lines under ``quarantine``, and the file names under ``manifest``.

    Each run writes its output in a new batch folder and commits it by appending the manifest
    last; readers use committed batches only (``committed``). A run interrupted before the commit
    leaves an ignored folder, and a restart re-processes exactly the uncommitted files.
    """
    manifest = read_or_none(spark, f"{target}/manifest")
    todo = lines
    if manifest is not None:
        todo = lines.join(manifest.select("file_name"), "file_name", "left_anti")
    classified = csv.classify_lines(todo).persist()
    files = classified.select("file_name").distinct()
    n_files = files.count()
    if n_files == 0:
        classified.unpersist()
        return {"files": 0, "records": 0, "rejected": 0}
    batch = uuid.uuid4().hex
    records = csv.valid_records(classified)
    rejected = csv.rejected_lines(classified)
    write_table(records, f"{target}/records/batch={batch}")
    write_table(rejected, f"{target}/quarantine/batch={batch}")
    write_table(files.withColumn("batch", F.lit(batch)), f"{target}/manifest", mode="append")
    out = {"files": n_files, "records": records.count(), "rejected": rejected.count()}
    classified.unpersist()
    return out


def committed(spark: SparkSession, target: str, part: str) -> DataFrame:
    """The committed rows of ``records`` or ``quarantine`` written by ``ingest_csv_files``."""
    manifest = spark.read.parquet(f"{target}/manifest").select("batch").distinct()
    return spark.read.parquet(f"{target}/{part}").join(manifest, "batch", "left_semi").drop("batch")


def merge_csv_job(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Ingest the delivered files, then write the training table with the records merged in.

    Re-running it with the same files changes nothing: already ingested files are skipped and
    the merge of identical records is idempotent.
    """
    ingest_csv_files(spark, read_raw(spark, data_dir, "listing_csv_lines"), f"{target}/ingest")
    records = committed(spark, f"{target}/ingest", "records")
    base = newest_version(spark, f"{target}/train")
    if base is None:
        base = training_rows(spark, data_dir)
    return commit_version(merge_records(base, records), f"{target}/train")
