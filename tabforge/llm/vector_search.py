"""Exact search for the vectors with the highest inner products.

Vectors are keyed by their nearest pivot and the distance to it, sorted, and packed into blocks: each
holds a ring (annulus) around a pivot. Queries are packed the same way. By the triangle inequality a
ring's distances to the pivot bound how near its vectors can be to a query, and so their inner
products with it. Blocks whose bound is below what a query has already found in a sample are never
compared with it; all others are, as one matrix product for a block of queries and a ring.

Pivots and first scores come from a bounded sample. It only decides how much is skipped: results are
exact. Vectors that are null, empty or hold null or non-finite components take no part. Shorter
vectors count as filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tabforge.session import shuffle_partitions, stored

BLOCK_ROWS = 2048
BLOCK = ("pivot int, near double, far double, norm double, lowest double, nearest array<double>, "
         "farthest array<double>, ids array<long>, known array<double>, points array<double>")


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def filled(vector: Column, length: int) -> Column:
    return F.concat(vector, F.array_repeat(F.lit(0.0), F.lit(length) - F.size(vector)))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def sampled(vectors: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and points of a repeatable sample of ``most`` rows at most."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).collect()
    return np.array([r.vec_id for r in rows]), np.array([r.vector for r in rows])


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _blocks(vectors: DataFrame, pivots: np.ndarray, known: tuple[np.ndarray, np.ndarray], k: int) -> DataFrame:
    """Vectors in rings around their pivots, with what their bounds need."""
    width = pivots.shape[1]

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = _distances(matrix(batch.column("vector"), width), pivots)
                nearest = apart.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(nearest.astype(np.int32)),
                     pa.array(apart[np.arange(len(apart)), nearest])], ["vec_id", "vector", "pivot", "distance"])

    def packed(ids: np.ndarray, points: np.ndarray, pivot: int, distance: np.ndarray) -> dict:
        scores = np.where(ids[:, None] == known[0], -np.inf, points @ known[1].T)
        found = np.sort(scores, axis=1)[:, -k] if len(known[0]) >= k else np.full(len(ids), -np.inf)
        apart = _distances(points, pivots)
        return {"pivot": pivot, "near": distance.min(), "far": distance.max(),
                "norm": (points ** 2).sum(1).max(), "lowest": found.min(), "nearest": apart.min(axis=0),
                "farthest": apart.max(axis=0), "ids": ids, "known": found, "points": points.ravel()}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pivot, distance = (batch.column(c).to_numpy() for c in ("vec_id", "pivot", "distance"))
            points = matrix(batch.column("vector"), width)
            rings = np.flatnonzero(np.append(True, pivot[1:] != pivot[:-1])) if len(ids) else []
            for start, end in zip(rings, [*rings[1:], len(ids)]):
                for at in range(start, end, BLOCK_ROWS):
                    part = slice(at, min(at + BLOCK_ROWS, end))
                    row = packed(ids[part], points[part], int(pivot[at]), distance[part])
                    yield pa.RecordBatch.from_pylist([row], schema=_SCHEMA)

    keyed = vectors.mapInArrow(key, "vec_id long, vector array<double>, pivot int, distance double")
    order = ["pivot", "distance", "vec_id"]
    return (keyed.repartitionByRange(shuffle_partitions(vectors.sparkSession), *order)
            .sortWithinPartitions(*order).mapInArrow(pack, BLOCK)
            .withColumn("block", F.monotonically_increasing_id()))


_SCHEMA = pa.schema([
    ("pivot", pa.int32()), ("near", pa.float64()), ("far", pa.float64()), ("norm", pa.float64()),
    ("lowest", pa.float64()), ("nearest", pa.list_(pa.float64())), ("farthest", pa.list_(pa.float64())),
    ("ids", pa.list_(pa.int64())), ("known", pa.list_(pa.float64())), ("points", pa.list_(pa.float64()))])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, pivots: int = 32,
                       sample: int = 2048) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best other vectors.

    Both inputs have ``vec_id`` and ``vector`` (doubles); an id never finds itself. Ties go to the
    smaller id. A repeated query id is asked once, with the greatest of its vectors.
    """
    result = "query_id long, rank int, vec_id long, score double"
    vectors, queries = (x.where(usable(F.col("vector"))) for x in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return vectors.sparkSession.createDataFrame([], result)
    widest = max(width, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    vectors, queries = (x.select("vec_id", filled(F.col("vector"), widest).alias("vector")) for x in (vectors, queries))
    known = sampled(vectors, sample)
    centres = known[1][:pivots]
    rings = stored(_blocks(vectors, centres, (known[0][:0], known[1][:0]), k), "vector-search")
    asked = stored(_blocks(queries, centres, known, k), "vector-search")

    gap = F.greatest(F.col("near") - F.get("farthest", "pivot"), F.get("nearest", "pivot") - F.col("far"), F.lit(0.0))
    likely = (F.col("query_norm") + F.col("norm") - gap * gap) / 2 >= F.col("lowest") - 1e-6
    met = (rings.select("block", "pivot", "near", "far", "norm")
           .join(asked.select(F.col("block").alias("query_block"), F.col("norm").alias("query_norm"),
                              "lowest", "nearest", "farthest"), likely).select("block", "query_block"))
    pairs = (met.join(rings.select("block", "ids", "points"), "block")
             .join(asked.select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), "known",
                                F.col("points").alias("query_points")), "query_block"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, points, query_ids, least, query_points = (
                    batch.column(c)[row].values.to_numpy() for c in ("ids", "points", "query_ids", "known", "query_points"))
                scores = query_points.reshape(-1, widest) @ points.reshape(-1, widest).T
                scores[query_ids[:, None] == ids] = -np.inf
                for query, own, low in zip(query_ids, scores, least, strict=True):
                    good = np.flatnonzero((own >= low) & (own > -np.inf))
                    good = good[np.lexsort((ids[good], -own[good]))[:k]]
                    if len(good):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(good), query)), pa.array(ids[good]), pa.array(own[good])],
                            ["query_id", "vec_id", "score"])

    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(compare, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
