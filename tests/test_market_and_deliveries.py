"""Market supply, time on the market, and what delivered files change. Small tables are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabforge.plans import deliveries, deliveries_sql, market, market_sql, revisions
from tests.support import assert_matches_sql, rows_of

JOBS = [(market, market_sql, "market_supply_by_day"), (market, market_sql, "time_on_market"),
        (deliveries, deliveries_sql, "csv_merge_audit"), (deliveries, deliveries_sql, "relisted_price_changes")]
FEED = "rev_id long, id long, action string, loc string, event_time timestamp, ingest_time timestamp"


@pytest.mark.parametrize("plans,sql,name", JOBS, ids=[name for *_, name in JOBS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, plans, sql, name):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(plans, name)(spark, data_dir), data_dir, getattr(sql, f"{name.upper()}_SQL"))


def _feed(spark, *events):
    rows = [(i, listing, action, loc, *[dt.datetime(2026, 1, day, 12, tzinfo=dt.timezone.utc)] * 2)
            for i, (listing, action, loc, day) in enumerate(events)]
    return spark.createDataFrame(rows + rows[:2], FEED)


def test_supply_follows_moves_and_withdrawals(spark):
    feed = _feed(spark, (1, "list", "a", 1), (2, "list", None, 1), (1, "update", "b", 3), (2, "withdraw", None, 4), (3, "withdraw", None, 5))
    found = {(r.day.day, r["loc"]): r.listings for r in market.supply_by_day(feed).collect()}
    assert found == {(1, "a"): 1, (2, "a"): 1, (3, "b"): 1, (4, "b"): 1, (5, "b"): 1, (1, None): 1, (2, None): 1, (3, None): 1}


def test_last_supply_is_the_current_state(spark, small_dir):
    supply = market.market_supply_by_day(spark, small_dir)
    last = supply.groupBy("day").agg(F.sum("listings").alias("n")).orderBy(F.desc("day")).first()
    assert last.n == revisions.revision_latest_state(spark, small_dir).count()


def test_listings_still_listed_count_as_at_risk(spark):
    feed = _feed(spark, (1, "list", "a", 1), (1, "withdraw", None, 3), (2, "list", "a", 1), (2, "withdraw", None, 11),
                 (3, "list", "a", 1), (4, "list", "a", 10), (5, "list", "b", 1))
    rows = {r["loc"]: tuple(r)[1:] for r in market.still_listed(market.times_on_market(feed)).collect()}
    assert rows["a"] == pytest.approx((4, 2, 2 / 3, 2 / 3 * 1 / 2)) and rows["b"] == (1, 0, 1.0, 1.0)


def test_empty_feed_and_files(spark):
    feed = spark.createDataFrame([], FEED)
    assert market.supply_by_day(feed).collect() == []
    assert market.still_listed(market.times_on_market(feed)).collect() == []
    lines = spark.createDataFrame([(1, "a-train.csv", 1, "")], "line_id long, file_name string, line_no int, line string")
    train = spark.createDataFrame([], "id long, price double")
    assert [tuple(r) for r in deliveries.merge_audit(lines, train).collect()] == [("a-train.csv", 0, 0, 0, 0, 0)]
    assert deliveries.change_summary(deliveries.price_changes(train, deliveries.priced_records(lines))).collect() == []


def test_a_line_delivered_twice_changes_no_price(spark):
    train = spark.createDataFrame([(1, 100.0), (2, 0.0)], "id long, price double")
    records = [("a", 1, 1, 1, "x", 150.0), ("a", 2, 2, 1, "x", 150.0), ("b", 1, 3, 1, None, 75.0), ("b", 2, 4, 2, "x", 9.0)]
    once = spark.createDataFrame(records, "file_name string, line_no int, line_id long, id long, loc string, price double")
    changes = deliveries.price_changes(train, once)
    assert rows_of(changes.toPandas()) == [("x", 150.0, 100.0), (None, 75.0, 150.0)]
    assert {tuple(r) for r in deliveries.change_summary(changes).collect()} == {("x", 1, 0, 1.5), (None, 0, 1, 0.5)}
