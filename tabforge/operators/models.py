"""Model inputs, and k-means with a result that doesn't depend on partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_below_minimum(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NULLs of each column by a value below the column's minimum (1 below, or 1 when the
    column is entirely NULL)."""
    row = df.agg(*[F.min(F.col(f"`{c}`")).alias(f"_m{i}") for i, c in enumerate(columns)]).first()
    cols = {}
    for i, c in enumerate(columns):
        lo = row[f"_m{i}"]
        fill = (lo - abs(lo) - 1.0) if lo is not None else -1.0
        cols[c] = F.coalesce(F.col(f"`{c}`"), F.lit(fill))
    return df.withColumns(cols)


def assemble(df: DataFrame, features: Sequence[str], keep: Sequence[str],
             label: str | None = "price") -> DataFrame:
    """``features`` vector plus ``keep`` columns and ``label``; feature names are aliased to
    positional names first, since generated names may hold dots and slashes."""
    safe = [f"f{i}" for i in range(len(features))]
    renamed = df.select(*keep, *([F.col(label).alias("label")] if label else []),
                        *[F.col(f"`{c}`").alias(s) for c, s in zip(features, safe)])
    out = VectorAssembler(inputCols=safe, outputCol="features").transform(renamed)
    return out.select(*keep, *(["label"] if label else []), "features")


def _distance(columns: Sequence[str], centre: Sequence[float]) -> Column:
    return sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(columns, centre)), F.lit(0.0))


def nearest_centre(columns: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Position of the nearest centre; ties go to the first."""
    apart = F.array(*[_distance(columns, c) for c in centres])
    return (F.array_position(apart, F.array_min(apart)) - 1).cast("int")


def kmeans_centres(rows: DataFrame, columns: Sequence[str], k: int) -> list[tuple[float, ...]]:
    """Centres that are the means of their nearest rows, for ``k`` clusters at most.

    Equal rows count as one weighted point. The first centre is the point farthest from the mean
    and each next one the point farthest from all before, so neither partitions nor row order
    matter. Moves end when no centre changes; every move lowers the sum of squares, so they do end.
    """
    points = rows.groupBy(*columns).agg(F.count("*").alias("weight")).persist()
    mean = points.agg(*[F.sum(F.col(c) * F.col("weight")) / F.sum("weight") for c in columns]).first()
    if mean is None or mean[0] is None:
        points.unpersist()
        return []
    centres: list[tuple[float, ...]] = []
    while len(centres) < k:
        apart = F.array_min(F.array(*[_distance(columns, c) for c in centres or [mean]]))
        far = points.agg(F.max(F.struct(apart.alias("apart"), *columns)).alias("far")).first().far
        if centres and far.apart == 0:
            break
        centres.append(tuple(far)[1:])
    while True:
        means = points.groupBy(nearest_centre(columns, centres).alias("cluster")).agg(
            *[F.round(F.sum(F.col(c) * F.col("weight")) / F.sum("weight"), 9).alias(c) for c in columns]).collect()
        moved = list(centres)
        for row in means:
            moved[row.cluster] = tuple(row)[1:]
        if moved == centres:
            points.unpersist()
            return centres
        centres = moved
