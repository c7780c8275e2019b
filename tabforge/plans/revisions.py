"""Revision-feed queries: each runs a streaming job over the feed into a fresh folder under the
shared checkpoint root and returns the job's table; ``merge_revisions_into_test`` applies the
current listing states to the test table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.group_mean import fit_group_means
from tabforge.operators.ordering import with_previous
from tabforge.session import run_folder
from tabforge.sources.listings import (ATTRIBUTES, read_clean, read_raw, table_path, test_rows,
                                       training_rows)
from tabforge.sources.sinks import commit_version, newest_version
from tabforge.streaming import revisions as rv


def _source(data_dir: str) -> str:
    return table_path(data_dir, "listing_revisions")


def revision_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of the feed exactly once."""
    return rv.run_dedup(spark, _source(data_dir), run_folder(spark, "revision_dedup"))


def revision_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every listing that is not withdrawn."""
    out = rv.run_latest_state(spark, _source(data_dir), run_folder(spark, "revision_state"))
    return out.select("id", *ATTRIBUTES, "listed_at", "updated_at", "revisions")


def revision_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings priced by the training location means as their revisions arrive."""
    model = fit_group_means(training_rows(spark, data_dir), ["loc"])
    out = rv.run_stream_scoring(spark, _source(data_dir), model,
                                run_folder(spark, "revision_scores"))
    return out.select("id", "loc", "price", "updated_at")


def revision_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily event-time counts by action and location, with rows over the allowance set apart."""
    return rv.run_window_counts(spark, _source(data_dir), run_folder(spark, "revision_windows"))


def revision_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest day: revisions, late arrivals, their share and the largest lag."""
    return rv.run_lateness_profile(spark, _source(data_dir), run_folder(spark, "revision_lag"))


def apply_revisions(base: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revision of each listing into ``base`` by id; withdrawn listings leave.

    Re-applying the same revisions to the result changes nothing.
    """
    state = rv.state_rows(rv.latest_state(revisions))
    kept = base.join(state.select("id"), "id", "left_anti").select(
        "id", *ATTRIBUTES,
        (F.col("origin") if "origin" in base.columns else F.lit("test")).alias("origin"))
    live = state.where(F.col("action") != "withdraw").select(
        "id", *ATTRIBUTES, F.lit("revision").alias("origin"))
    return kept.unionByName(live)


def merge_revisions_job(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Write the next version of the test table below ``target``, with the feed applied by id.

    The first run starts from the delivered test table. Running it again changes no row.
    """
    base = newest_version(spark, target)
    if base is None:
        base = test_rows(spark, data_dir)
    return commit_version(apply_revisions(base, read_raw(spark, data_dir, "listing_revisions")), target)


def merge_revisions_into_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test table as written with the feed's current listing states applied by id."""
    return merge_revisions_job(spark, data_dir, run_folder(spark, "test-table"))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each state of every listing held, to rebuild the listings as of any moment."""
    return rv.run_history(spark, _source(data_dir), run_folder(spark, "listing_history"))


def attribute_changes(revisions: DataFrame) -> DataFrame:
    """Per listing: its revisions with attributes, and how many of them changed each attribute.

    ``revisions`` has missing forms as NULL; a value that appears or goes missing has changed.
    """
    once = revisions.dropDuplicates(["rev_id"])
    told = once.where(F.col("action") != "withdraw").select("id", "event_time", "ingest_time", "rev_id", *ATTRIBUTES)
    compared = with_previous(told, ATTRIBUTES, ["event_time", "ingest_time", "rev_id"], ["id"])
    changed = {c: F.count_if(F.col("previous").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"previous.{c}"))) for c in ATTRIBUTES}
    counts = compared.groupBy("id").agg(F.count(F.lit(1)).alias("revisions"), *[n.alias(f"{c}_changes") for c, n in changed.items()])
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("revisions", *[f"{c}_changes" for c in ATTRIBUTES])]
    return once.select("id").distinct().join(counts, "id", "left").select("id", *numbers)


def revision_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed churn: how often revisions changed each attribute of a listing."""
    return attribute_changes(read_clean(spark, data_dir, "listing_revisions"))
