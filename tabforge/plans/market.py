"""How many listings are on the market, and for how long, rebuilt from the revision feed.

A revision's place in the history of its listing is given by event time, then ingest time, then
``rev_id``, so late and repeated deliveries don't change a result. Both jobs reduce the feed to one
row per listing (and day) before anything is compared; a busy location costs as much as its distinct
days or times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabforge.operators.ordering import running_totals
from tabforge.sources.listings import read_clean

DAY_MICROS = 86_400_000_000
IN_ORDER = ("event_time", "ingest_time", "rev_id")


def _utc_day(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(DAY_MICROS)).cast("int")


def supply_by_day(revisions: DataFrame) -> DataFrame:
    """``day``, ``loc`` and ``listings``: what was on the market when each UTC day ended.

    Days run from the first event to the last, those without events included. A listing counts under
    the location of its last revision so far (NULL is a location of its own) until it is withdrawn.
    Locations without listings have no row for that day.
    """
    day = _utc_day(F.col("event_time"))
    state = F.struct((F.col("action") != "withdraw").alias("listed"), "loc")
    ends = revisions.dropDuplicates(["rev_id"]).groupBy("id", day.alias("day")).agg(
        F.max_by(state, F.struct(*IN_ORDER)).alias("now"))
    # A listing has at most one row per day here, so this window stays small.
    moves = ends.withColumn("past", F.lag("now").over(W.partitionBy("id").orderBy("day")))
    steps = F.array(*[F.struct(F.col(f"{of}.loc").alias("loc"), F.when(F.col(f"{of}.listed"), sign).otherwise(0).alias("step"))
                      for of, sign in (("now", 1), ("past", -1))])
    changes = moves.select("day", F.inline(steps)).groupBy("loc", "day").agg(F.sum("step").alias("step")).where("step <> 0")
    of_loc = W.partitionBy("loc").orderBy("day")
    last_day = revisions.select(F.max(day)).scalar()
    spans = changes.select("loc", "day", F.sum("step").over(of_loc).alias("listings"),
                           F.coalesce(F.lead("day").over(of_loc) - 1, last_day).alias("until"))
    return spans.where("listings > 0").select(
        F.explode(F.sequence("day", "until")).alias("day"), "loc", "listings").select(
        F.date_from_unix_date("day").alias("day"), "loc", "listings")


def market_supply_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings on the market at the end of every day, per location."""
    return supply_by_day(read_clean(spark, data_dir, "listing_revisions"))


def times_on_market(revisions: DataFrame) -> DataFrame:
    """Per listing: its first ``loc``, whether it has ``left``, and the microseconds it was listed.

    Listings whose last revision isn't a withdrawal are still listed when the feed ends.
    """
    order = F.struct(*IN_ORDER)
    listings = revisions.dropDuplicates(["rev_id"]).groupBy("id").agg(
        F.min_by("loc", order).alias("loc"), (F.max_by("action", order) == "withdraw").alias("left"),
        F.min("event_time").alias("since"), F.max("event_time").alias("last"))
    end = F.when(F.col("left"), F.col("last")).otherwise(revisions.select(F.max("event_time")).scalar())
    return listings.select("id", "loc", "left", (F.unix_micros(end) - F.unix_micros("since")).alias("time"))


def still_listed(times: DataFrame, days: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Kaplan-Meier shares of each location's listings that are still listed after so many ``days``.

    A listing that hasn't left counts among those at risk for as long as it was seen.
    """
    counts = times.groupBy("loc", "time").agg(F.count(F.lit(1)).alias("n"), F.count_if("left").alias("gone"))
    ranked = running_totals(counts, "n", ["time"], ["loc"])
    stay = 1 - F.col("gone") / (F.col("total") - F.col("before"))
    shares = [F.coalesce(F.product(F.when(F.col("time") <= d * DAY_MICROS, stay)), F.lit(1.0)).alias(f"still_{d}d") for d in days]
    return ranked.groupBy("loc").agg(F.sum("n").alias("listings"), F.sum("gone").alias("withdrawn"), *shares)


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long listings stay on the market per location, those still listed included."""
    return still_listed(times_on_market(read_clean(spark, data_dir, "listing_revisions")))
