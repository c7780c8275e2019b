"""Price evidence from comparable listings, and listings with one spelling per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.encoders import long_values
from tabforge.operators.ordering import null_safe_on
from tabforge.operators.profiling import exact_quantiles
from tabforge.sources.listings import ATTRIBUTES, CATEGORIES, all_rows, test_rows, training_rows

ALIKE = ("loc", "title", "bedroom")
#: What comparable listings share, from the closest level to the last, which takes all.
LEVELS = (("loc", "title", "bedroom"), ("loc", "title"), ("loc",), ())
LEVEL_KEYS = ("level", "in_loc", "in_title", "in_bedroom")


def _levels() -> Column:
    """The groups of comparables that a listing belongs to, one row each; a missing value joins none."""
    groups = []
    for level, shared in enumerate(LEVELS, 1):
        unused = {"loc": F.lit(""), "title": F.lit(""), "bedroom": F.lit(0.0)}
        key = F.struct(F.lit(level).alias("level"), *[(F.col(c) if c in shared else unused[c]).alias(f"in_{c}") for c in ALIKE])
        present = F.lit(True)
        for c in shared:
            present = present & F.col(c).isNotNull()
        groups.append(F.when(present, key))
    return F.inline(F.array_compact(F.array(*groups)))


def comparable_prices(train: DataFrame, listings: DataFrame, least: int = 5) -> DataFrame:
    """Each listing's ``level``, number of ``comparables``, and ``q1``, ``median`` and ``q3`` of their prices.

    The first level with ``least`` comparables counts, the last one with any number. Prices are counted
    per group once, and listings only meet the finished figures of their groups. Without training
    rows there are no comparables and no figures.
    """
    prices = train.where(F.col("price").isNotNull()).groupBy(*ALIKE, "price").agg(F.count(F.lit(1)).alias("copies"))
    figures = exact_quantiles(prices.select(_levels(), "price", "copies"), "price", LEVEL_KEYS, [0.25, 0.5, 0.75], "copies")
    asked = listings.select(*ALIKE).distinct()
    enough = (F.col("n") >= least) | (F.col("level") == len(LEVELS))
    found = (asked.select(*[F.col(c).alias(f"of_{c}") for c in ALIKE], _levels()).join(figures, list(LEVEL_KEYS)).where(enough)
             .groupBy(*[f"of_{c}" for c in ALIKE]).agg(F.min_by(F.struct("level", "n", "q0250", "q0500", "q0750"), "level").alias("best")))
    found = found.withColumnsRenamed({f"of_{c}": c for c in ALIKE})
    return listings.join(found, null_safe_on(listings, found, ALIKE), "left").select(
        listings["id"], F.coalesce("best.level", F.lit(len(LEVELS))).alias("level"),
        F.coalesce("best.n", F.lit(0)).cast("bigint").alias("comparables"), F.col("best.q0250").alias("q1"),
        F.col("best.q0500").alias("median"), F.col("best.q0750").alias("q3"))


def comparable_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and price quartiles of the training listings comparable to each test listing."""
    return comparable_prices(training_rows(spark, data_dir), test_rows(spark, data_dir))


def frequent_spellings(rows: DataFrame, columns: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """``column``, ``value`` and ``spelling``: the most frequent variant of every value.

    Variants differ in letter case and outer spaces only. Of equally frequent ones the shortest
    counts, then the first in code-point order.
    """
    counts = (long_values(rows, columns).where(F.col("value").isNotNull()).groupBy("column", "value")
              .agg(F.count(F.lit(1)).alias("n")).withColumn("form", F.lower(F.trim("value"))))
    best = counts.groupBy("column", "form").agg(
        F.min(F.struct((-F.col("n")).alias("less"), F.length("value").alias("size"), "value")).alias("best"))
    return counts.join(best, ["column", "form"]).select("column", "value", F.col("best.value").alias("spelling"))


def with_frequent_spellings(rows: DataFrame, columns: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """The rows with every value of ``columns`` in its most frequent spelling; doing it again changes nothing."""
    spellings = frequent_spellings(rows, columns).where("value <> spelling")
    order = rows.columns
    for c in columns:
        own = spellings.where(F.col("column") == c).select(F.col("value").alias(c), "spelling")
        rows = rows.join(own, c, "left").withColumn(c, F.coalesce("spelling", c)).drop("spelling")
    return rows.select(order)


def canonical_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test listings with one spelling per location and title."""
    return with_frequent_spellings(all_rows(spark, data_dir)).select("id", "split", *ATTRIBUTES, "price")
