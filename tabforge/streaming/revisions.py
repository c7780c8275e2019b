"""Structured Streaming jobs over the listing revision feed.

The feed arrives in ingest order and may re-deliver a revision as an exact copy (same rev_id). Every job:

* reads the feed with ``readStream`` and a declared schema;
* removes copies with ``dropDuplicates(rev_id)``. There is no watermark, since it would
  drop revisions from files that are picked up late; the state holds one key per revision, which
  the RocksDB state store keeps on disk;
* keeps its progress in a checkpoint under the given target folder, so a restart after a stop
  resumes where the last committed micro-batch ended, and nothing committed is emitted twice.

Stateful results (current listing state, scores, window counts) run as update-mode aggregations
whose changed rows are appended per micro-batch to a log keyed by ``batch_id``; writing a batch
is idempotent (its folder is overwritten on retry), and the table's current content is the
latest logged row per key (``current_rows``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.missing import clean_double, clean_string
from tabforge.operators.group_mean import GroupMeans
from tabforge.sources.listings import REVISION_SCHEMA
from tabforge.sources.sinks import commit_version, newest_version

ATTRS = ("loc", "title", "bedroom", "bathroom", "parking_space")
DAY_SECONDS = 86400
#: Logged batches that readers go through before they are merged.
MERGE_AFTER = 20


def revision_stream(spark: SparkSession, path: str) -> DataFrame:
    """The revision feed as a stream. ``path`` is a folder of Parquet files or a single file (then
    its folder is watched for that file name)."""
    reader = spark.readStream.schema(REVISION_SCHEMA)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def without_copies(stream: DataFrame) -> DataFrame:
    """Drop re-delivered copies of a revision, however late they or the revision arrive."""
    return stream.dropDuplicates(["rev_id"])


def _normalised(prefix: str = "") -> list[Column]:
    cols = []
    for c in ATTRS:
        src = F.col(f"{prefix}{c}")
        cols.append((clean_string(src) if c in ("loc", "title") else clean_double(src)).alias(c))
    return cols


def latest_state(stream: DataFrame) -> DataFrame:
    """Per listing: the latest revision (greatest event time, then ingest time, then rev_id), the
    first listing time and the number of distinct revisions."""
    order = F.struct("event_time", "ingest_time", "rev_id")
    latest = F.max_by(F.struct("action", *ATTRS, "event_time"), order)
    return without_copies(stream).groupBy("id").agg(
        latest.alias("_last"),
        F.min(F.when(F.col("action") == "list", F.col("event_time"))).alias("listed_at"),
        F.count(F.lit(1)).alias("revisions"))


def _log_batches(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
    return write


def _run_logged(result: DataFrame, target: str, keys: list[str], transform=None) -> None:
    """Run an update-mode stream until the available input is processed, logging each batch.

    After every ``MERGE_AFTER`` batches the log is merged into one table.
    """
    writer = _log_batches(f"{target}/log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        writer(transform(batch) if transform else batch, batch_id)

    query = (result.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{target}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    last = query.lastProgress
    if last and last["batchId"] >= MERGE_AFTER and last["batchId"] - _merged(result.sparkSession, target)[1] >= MERGE_AFTER:
        merge_log(result.sparkSession, target, keys)


def _merged(spark: SparkSession, target: str) -> tuple[DataFrame | None, int]:
    """The merged part of a logged table, or nothing yet, and the last batch in it."""
    merged = newest_version(spark, f"{target}/merged")
    return merged, -1 if merged is None else merged.agg(F.max("batch_id")).first()[0]


def _last_rows(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The last logged row of each key, with its ``batch_id``: from the merged table and later batches."""
    log = spark.read.parquet(f"{target}/log")
    merged, last = _merged(spark, target)
    if merged is not None:
        log = merged.unionByName(log.where(F.col("batch_id") > last))
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    rows = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"),
                                  F.max("batch_id").alias("batch_id"))
    return rows.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], "batch_id")


def merge_log(spark: SparkSession, target: str, keys: list[str]) -> None:
    """Write the current content of a logged table as one table, so that readers skip the batches in it."""
    commit_version(_last_rows(spark, target, keys), f"{target}/merged")


def current_rows(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The current content of a logged table: the last logged row of each key."""
    return _last_rows(spark, target, keys).drop("batch_id")


def run_dedup(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Append each revision once to ``target/rows``; returns the deduplicated table."""
    query = (without_copies(revision_stream(spark, source))
             .writeStream.format("parquet").outputMode("append")
             .option("path", f"{target}/rows")
             .option("checkpointLocation", f"{target}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(REVISION_SCHEMA).parquet(f"{target}/rows")


def state_rows(batch: DataFrame) -> DataFrame:
    return batch.select("id", F.col("_last.action").alias("action"), *_normalised("_last."),
                        "listed_at", F.col("_last.event_time").alias("updated_at"),
                        F.col("revisions").cast("bigint"))


def run_latest_state(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Upsert the current state of every listing by id; returns listings not withdrawn."""
    _run_logged(latest_state(revision_stream(spark, source)), target, ["id"], state_rows)
    state = current_rows(spark, target, ["id"])
    return state.where(F.col("action") != "withdraw").drop("action")


def run_stream_scoring(spark: SparkSession, source: str, model: GroupMeans,
                       target: str) -> DataFrame:
    """Price each changed listing with a fitted location group-mean model as its revisions
    arrive; returns the current scores of listings not withdrawn."""
    def score(batch: DataFrame) -> DataFrame:
        rows = state_rows(batch)
        return model.predict(rows, prediction_col="price").select(
            "id", "action", "loc", "price", "updated_at")

    _run_logged(latest_state(revision_stream(spark, source)), target, ["id"], score)
    scores = current_rows(spark, target, ["id"])
    return scores.where(F.col("action") != "withdraw").drop("action")


def revision_lists(stream: DataFrame) -> DataFrame:
    """Per listing: all its revisions, each once, with missing forms as NULL."""
    revision = F.struct("event_time", "ingest_time", "rev_id", "action", *_normalised())
    return without_copies(stream).groupBy("id").agg(F.collect_list(revision).alias("revisions"))


def with_periods(lists: DataFrame) -> DataFrame:
    """Per listing: the periods in which its states held, worked out anew from all its revisions.

    A revision holds from its event time to that of the next one. Those that end at once, and
    withdrawals, have no period.
    """
    ordered = lists.select("id", F.array_sort("revisions").alias("r"))
    numbers = F.sequence(F.lit(0), F.size("r") - 1)
    periods = F.transform(numbers, lambda i: F.struct(
        *[F.get("r", i)[c].alias(c) for c in ("rev_id", "action", *ATTRS)],
        F.get("r", i)["event_time"].alias("valid_from"), F.get("r", i + 1)["event_time"].alias("valid_to")))
    holds = F.filter(periods, lambda p: (p["action"] != "withdraw") & ~p["valid_to"].eqNullSafe(p["valid_from"]))
    return ordered.select("id", holds.alias("periods"))


def run_history(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Keep every listing's periods up to date as revisions arrive, in whatever order; returns them all.

    A late revision mends the periods around it, since a batch logs the listing's whole history.
    """
    _run_logged(revision_lists(revision_stream(spark, source)), target, ["id"], with_periods)
    rows = current_rows(spark, target, ["id"]).select("id", F.inline("periods"))
    return rows.select("rev_id", "id", *ATTRS, "valid_from", "valid_to")


def _day_start(ts: str) -> Column:
    secs = F.floor(F.unix_micros(F.col(ts)) / F.lit(1_000_000 * DAY_SECONDS)) * DAY_SECONDS
    return F.timestamp_seconds(secs)


def window_counts(stream: DataFrame, allowance_hours: int = 6) -> DataFrame:
    """Per UTC event-time day and location: revisions by action that arrived within
    ``allowance_hours`` after the day ended, and how many arrived later."""
    rows = without_copies(stream).select(
        _day_start("event_time").alias("window_start"), clean_string("loc").alias("loc"),
        "action", "ingest_time")
    deadline = F.col("window_start") + F.expr(f"INTERVAL {24 + allowance_hours} HOURS")
    on_time = F.col("ingest_time") <= deadline
    return rows.groupBy("window_start", "loc").agg(
        F.count_if(on_time & (F.col("action") == "list")).alias("listed"),
        F.count_if(on_time & (F.col("action") == "update")).alias("updated"),
        F.count_if(on_time & (F.col("action") == "withdraw")).alias("withdrawn"),
        F.count_if(~on_time).alias("late_dropped"))


def run_window_counts(spark: SparkSession, source: str, target: str) -> DataFrame:
    _run_logged(window_counts(revision_stream(spark, source)), target, ["window_start", "loc"])
    out = current_rows(spark, target, ["window_start", "loc"])
    return out.select("window_start", "loc", *[F.col(c).cast("bigint") for c in
                                               ("listed", "updated", "withdrawn", "late_dropped")])


def lateness(stream: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC ingest day: revisions, how many lagged more than ``late_seconds`` behind their
    event time, and the largest lag."""
    lag = (F.unix_micros(F.col("ingest_time")) - F.unix_micros(F.col("event_time"))) / 1e6
    days = F.floor(F.unix_micros(F.col("ingest_time")) / F.lit(1_000_000 * DAY_SECONDS))
    rows = without_copies(stream).select(days.cast("int").alias("_day"), lag.alias("_lag"))
    return rows.groupBy("_day").agg(F.count(F.lit(1)).alias("revisions"),
                                    F.count_if(F.col("_lag") > late_seconds).alias("late"),
                                    F.max("_lag").alias("max_lag_seconds"))


def run_lateness_profile(spark: SparkSession, source: str, target: str) -> DataFrame:
    _run_logged(lateness(revision_stream(spark, source)), target, ["_day"])
    out = current_rows(spark, target, ["_day"])
    return out.select(F.date_from_unix_date("_day").alias("day"),
                      F.col("revisions").cast("bigint"), F.col("late").cast("bigint"),
                      (F.col("late") / F.col("revisions")).alias("late_share"),
                      F.col("max_lag_seconds").cast("double"))
