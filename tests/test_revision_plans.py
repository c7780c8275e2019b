"""Revision-feed streaming queries against DuckDB reference SQL, and restart behaviour."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tabforge.operators.group_mean import fit_group_means
from tabforge.plans import revisions as r
from tabforge.plans import revisions_sql as s
from tabforge.session import checkpoint_root
from tabforge.sources.listings import read_raw, training_rows
from tabforge.streaming import revisions as rv
from tests.support import assert_matches_sql, rows_of

NAMES = ["revision_dedup", "revision_latest_state", "revision_stream_scoring",
         "revision_window_counts", "revision_lateness_profile", "merge_revisions_into_test",
         "listing_history", "revision_attribute_changes"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    sql = getattr(s, name.upper() + "_SQL")
    assert_matches_sql(getattr(r, name)(spark, data_dir), data_dir, sql)


def _split_feed(spark, data_dir):
    """The feed cut in two at its median ingest time: the part delivered first and the rest."""
    ordered = read_raw(spark, data_dir, "listing_revisions").withColumn(
        "_i", F.unix_micros("ingest_time"))
    mid = ordered.approxQuantile("_i", [0.5], 0.0)[0]
    return (ordered.where(F.col("_i") <= mid).drop("_i"),
            ordered.where(F.col("_i") > mid).drop("_i"))


@pytest.mark.parametrize("job", ["dedup", "state", "windows", "lag", "scores", "history"])
def test_restart_resumes_without_repeats(spark, small_dir, job):
    root = f"{checkpoint_root(spark)}/restart-{job}-{uuid.uuid4().hex}"
    source, target = f"{root}/source", f"{root}/target"
    first, second = _split_feed(spark, small_dir)
    first.coalesce(1).write.parquet(f"{source}/part=1")
    model = fit_group_means(training_rows(spark, small_dir), ["loc"])
    runs = {
        "dedup": lambda src, tgt: rv.run_dedup(spark, src, tgt),
        "state": lambda src, tgt: rv.run_latest_state(spark, src, tgt),
        "windows": lambda src, tgt: rv.run_window_counts(spark, src, tgt),
        "history": lambda src, tgt: rv.run_history(spark, src, tgt),
        "lag": lambda src, tgt: rv.run_lateness_profile(spark, src, tgt),
        "scores": lambda src, tgt: rv.run_stream_scoring(spark, src, model, tgt),
    }
    run = runs[job]
    run(source, target)
    second.coalesce(1).write.parquet(f"{source}/part=2")
    resumed = run(source, target).drop("part").toPandas()
    whole = run(os.path.join(small_dir, "listing_revisions.parquet"), f"{root}/whole").toPandas()
    assert rows_of(resumed) == rows_of(whole)
    if job == "dedup":
        assert resumed["rev_id"].is_unique


def test_late_revisions_mend_periods(spark):
    at = lambda hour: dt.datetime(2026, 1, 5, hour)
    feed = [(4, 1, "update", "D", at(9), at(9)), (2, 1, "update", "B", at(5), at(12)), (1, 1, "list", "A", at(3), at(3)),
            (3, 1, "update", "C", at(9), at(9)), (5, 1, "withdraw", None, at(11), at(11)), (6, 2, "list", "NA", at(1), at(1)),
            (6, 2, "list", "NA", at(1), at(1)), (7, 3, "withdraw", None, at(2), at(2))]
    schema = "rev_id long, id long, action string, loc string, event_time timestamp, ingest_time timestamp"
    empty = [F.lit(None).cast(t).alias(c) for c, t in (("title", "string"), ("bedroom", "double"),
                                                       ("bathroom", "double"), ("parking_space", "double"))]
    expected = {(1, "A", 3, 5), (2, "B", 5, 9), (4, "D", 9, 11), (6, None, 1, None)}
    for rows in (feed, feed[::-1]):
        root = f"{checkpoint_root(spark)}/late-{uuid.uuid4().hex}"
        for part in range(0, len(rows), 3):
            spark.createDataFrame(rows[part:part + 3], schema).select("*", *empty).coalesce(1).write.parquet(f"{root}/in/p={part}")
            found = rv.run_history(spark, f"{root}/in", f"{root}/out").collect()
        assert {(p.rev_id, p.loc, p.valid_from.hour, p.valid_to and p.valid_to.hour) for p in found} == expected
        assert len(found) == len(expected)


def test_merged_log_reads_the_same(spark, small_dir, monkeypatch):
    monkeypatch.setattr(rv, "MERGE_AFTER", 2)
    root = f"{checkpoint_root(spark)}/merge-{uuid.uuid4().hex}"
    feed = read_raw(spark, small_dir, "listing_revisions")
    for part in range(6):
        feed.where(F.col("rev_id") % 6 == part).coalesce(1).write.parquet(f"{root}/in/p={part}")
        found = rv.run_latest_state(spark, f"{root}/in", f"{root}/out")
    whole = rv.run_latest_state(spark, os.path.join(small_dir, "listing_revisions.parquet"), f"{root}/whole")
    assert rows_of(found.toPandas()) == rows_of(whole.toPandas())
    assert spark.read.parquet(f"{root}/out/merged/versions").count() == 2
