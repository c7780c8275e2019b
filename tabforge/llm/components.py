"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that links reach) of every id in ``a`` or ``b``.

    Alternating large and small stars hang each id below ever smaller ids until all hang below the
    smallest; the rounds grow with the logarithm of the longest path. Rows with a null end and
    links of an id to itself add nothing.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")).distinct(), "components")
    before, state = None, _state(edges)
    while state != before and state[0]:
        ways = edges.union(edges.select("component", "id"))
        lowest = ways.groupBy("id").agg(F.least(F.min("component"), F.col("id")).alias("low"))
        large = (ways.join(lowest, "id").where("component > id")
                 .select(F.col("component").alias("id"), F.col("low").alias("component")))
        least = large.groupBy("id").agg(F.min("component").alias("low"))
        small = (large.join(least, "id").where("component <> low")
                 .select(F.col("component").alias("id"), F.col("low").alias("component")))
        edges = stored(small.union(least).distinct(), "components")
        before, state = state, _state(edges)
    return edges


def _state(edges: DataFrame) -> tuple:
    """Tells sets of edges apart."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(20,0)"))).first())
