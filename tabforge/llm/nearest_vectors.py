"""Approximate search for the vectors with the highest inner products, by multiprobe hashing.

Each of a few tables projects vectors onto random directions (a 2-stable hash) and cuts every
projection into slots; the slots together name a bucket. A query visits the buckets of a table in the
order of how likely its neighbours are to lie there, which follows from where its own projections lie
in their slots, until the tables together reach the wanted chance of ``success``. What the visited
buckets hold is compared exactly, and the tables' finds are merged.

Inner products become distances on a sphere: vectors are divided by the largest norm and get one more
component that fills them up to length 1. A bounded sample (``sample`` rows) tells how far neighbours
are and how fine the buckets pay off; every vector is indexed. Full buckets are cut into blocks, so
one may hold any share of the rows. Of equal vectors, only those that can be among the best ``k`` are
compared.

Vectors that are null, empty, zero, or hold null or non-finite components take no part. Shorter ones
count as filled up with zeros. Repeated rows count once; of an id's several vectors the greatest
counts, by the first component that differs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tabforge.llm.vector_search import filled, matrix, sampled, usable
from tabforge.session import shuffle_partitions

SLOTS, WIDTH = 4, 1.5
BLOCK_ROWS = 1024
#: Finds that a task holds before it merges them.
MERGE_ROWS = 1_000_000
#: What handing a query to one more bucket costs, in rows compared.
VISIT_COST = 200

_GRID = np.linspace(-6, 6, 2401)
_NORMAL = np.array([(1 + erf(x / sqrt(2))) / 2 for x in _GRID])


def on_sphere(points: np.ndarray, norm: float | None = None) -> np.ndarray:
    """Points at length 1: filled up after a division by ``norm``, or simply scaled without one."""
    if norm is None:
        return np.hstack([points / np.linalg.norm(points, axis=1, keepdims=True), np.zeros((len(points), 1))])
    scaled = points / norm
    return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(1, keepdims=True)))])


@dataclass
class Tables:
    """Directions and offsets of every table, and how far away the neighbours sought are."""

    directions: np.ndarray
    offsets: np.ndarray
    distance: float

    @classmethod
    def drawn(cls, tables: int, projections: int, width: int, distance: float, seed: int = 11) -> Tables:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(size=(tables, projections, width)), rng.uniform(-0.5, 0.5, (tables, projections)), distance)

    def places(self, points: np.ndarray, table: int) -> np.ndarray:
        """Projections in units of a slot, counted from the border of the lowest one."""
        return points @ self.directions[table].T / WIDTH + self.offsets[table] + SLOTS / 2

    def buckets(self, points: np.ndarray, table: int) -> np.ndarray:
        slots = np.clip(np.floor(self.places(points, table)), 0, SLOTS - 1).astype(np.int64)
        return slots @ SLOTS ** np.arange(slots.shape[1], dtype=np.int64)

    def visits(self, points: np.ndarray, table: int, success: float, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Buckets by falling chance to hold a neighbour, and which of them reach ``success``.

        Adding one projection after the other and keeping the ``most`` likeliest beginnings gives
        the likeliest buckets exactly, since what follows is the same for every beginning.
        """
        places = self.places(points, table)
        borders = (np.arange(1, SLOTS) - places[..., None]) * WIDTH / self.distance
        below = np.interp(borders, _GRID, _NORMAL)
        chances = np.diff(below, axis=2, prepend=0.0, append=1.0)
        found, codes = np.ones((len(points), 1)), np.zeros((len(points), 1), dtype=np.int64)
        for at in range(places.shape[1]):
            found = (found[:, :, None] * chances[:, at, None, :]).reshape(len(points), -1)
            codes = (codes[:, :, None] + np.arange(SLOTS) * SLOTS ** at).reshape(len(points), -1)
            order = np.argsort(-found, axis=1, kind="stable")[:, :most]
            found, codes = np.take_along_axis(found, order, 1), np.take_along_axis(codes, order, 1)
        return codes, np.cumsum(found, axis=1) - found < success


def fitted(points: np.ndarray, norm: float, rows: int, k: int, tables: int, success: float, most: int) -> Tables:
    """Tables with as many projections as make a search over ``rows`` rows cheapest."""
    stored, asked = on_sphere(points, norm), on_sphere(points)[:256]
    products = np.sort(asked @ stored.T, axis=1)[:, -min(k + 1, len(points))]
    distance = max(0.05, float(np.sqrt(2 - 2 * np.median(products))))
    best, least = None, np.inf
    for projections in range(2, 13):
        made = Tables.drawn(tables, projections, stored.shape[1], distance)
        codes, wanted = made.visits(asked, 0, success, most)
        held, counts = np.unique(made.buckets(stored, 0), return_counts=True)
        at = np.minimum(np.searchsorted(held, codes), len(held) - 1)
        compared = (np.where(held[at] == codes, counts[at], 0) * wanted).sum(1).mean() / len(points) * rows
        cost = compared + VISIT_COST * wanted.sum(1).mean()
        if cost < least and (best is None or not wanted[:, -1].any()):
            best, least = made, cost
        elif cost > 1.5 * least:
            break
    return best


def _nonzero(vector: Column) -> Column:
    return usable(vector) & F.exists(vector, lambda x: x != 0)


_BLOCK = pa.schema([("bucket", pa.int64()), ("ids", pa.list_(pa.int64())), ("points", pa.list_(pa.float64()))])


def _blocks(placed: DataFrame) -> DataFrame:
    """Rows of one bucket packed together, ``BLOCK_ROWS`` at most."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, ids, points = (batch.column(c) for c in ("bucket", "vec_id", "vector"))
            codes = bucket.to_numpy()
            starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            for start, end in zip(starts, [*starts[1:], len(codes)], strict=True):
                for at in range(start, end, BLOCK_ROWS):
                    n = min(BLOCK_ROWS, end - at)
                    yield pa.RecordBatch.from_arrays(
                        [bucket.slice(at, 1), *(pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat)
                                                for flat in (ids.slice(at, n), points.slice(at, n).flatten()))], schema=_BLOCK)

    parts = shuffle_partitions(placed.sparkSession)
    return (placed.repartitionByRange(parts, "bucket", "vec_id").sortWithinPartitions("bucket")
            .mapInArrow(pack, "bucket long, ids array<long>, points array<double>"))


_NONE = np.array([], np.int64), np.array([], np.int64), np.array([], np.float64)


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best finds of every query, each once."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    new = np.append(True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]))[:len(query)]
    query, ids, score = query[new], ids[new], score[new]
    good = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[good], ids[good], score[good]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, success: float = 0.95, tables: int = 2,
                    most_buckets: int = 1024, sample: int = 2048) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best other vectors found.

    Both inputs have ``vec_id`` and ``vector`` (doubles); an id never finds itself. Scores are inner
    products of the given vectors; ties go to the smaller id. ``success`` is the estimated chance to
    find a neighbour: a higher one compares more rows. A query visits ``most_buckets`` buckets of a
    table at most; buckets are chosen wide enough for that where the sample allows it.
    """
    vectors, queries = (x.where(_nonzero(F.col("vector"))).groupBy("vec_id").agg(F.max("vector").alias("vector"))
                        for x in (vectors, queries))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, longest, width = vectors.agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()
    if not rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = max(width, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    vectors, queries = (x.select("vec_id", filled(F.col("vector"), width).alias("vector")) for x in (vectors, queries))
    norm, each = sqrt(longest), 1 - (1 - success) ** (1 / tables)
    made = fitted(sampled(vectors, sample)[1], norm, rows, k, tables, each, most_buckets)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = on_sphere(matrix(batch.column("vector"), width), norm)
            for table in range(tables if batch.num_rows else 0):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made.buckets(points, table) * tables + table), *batch.columns], ["bucket", "vec_id", "vector"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = on_sphere(matrix(batch.column("vector"), width))
            for at in range(0, batch.num_rows, 256):
                for table in range(tables):
                    codes, wanted = made.visits(points[at:at + 256], table, each, most_buckets)
                    who = pa.array(at + np.nonzero(wanted)[0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes[wanted] * tables + table), *(c.take(who) for c in batch.columns)],
                        ["bucket", "vec_id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _NONE
        for batch in batches:
            for row in range(batch.num_rows):
                ids, points, query_ids, asked = (batch.column(c)[row].values.to_numpy()
                                                 for c in ("ids", "points", "query_ids", "query_points"))
                points, asked = points.reshape(-1, width), asked.reshape(-1, width)
                scores = asked @ points.T
                scores[query_ids[:, None] == ids] = -np.inf
                least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                # Matrix products round differently from block to block, so what may tie is scored again.
                margin = 1e-9 * norm * np.linalg.norm(asked, axis=1)
                query, at = np.nonzero((scores >= (least - margin)[:, None]) & (scores > -np.inf))
                found = query_ids[query], ids[at], (asked[query] * points[at]).sum(axis=1)
                best = tuple(np.concatenate(pair) for pair in zip(best, found, strict=True))
                if len(best[0]) > MERGE_ROWS:
                    best = _best(*best, k)
                    if len(best[0]) > MERGE_ROWS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["query_id", "vec_id", "score"])
                        best = _NONE
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in _best(*best, k)], ["query_id", "vec_id", "score"])

    placed = "bucket long, vec_id long, vector array<double>"
    # A query's own id may be among equal vectors, so one more than k of them can matter.
    equal = W.partitionBy("vector").orderBy("vec_id")
    kept = (vectors.withColumn("at", F.row_number().over(equal)).where(F.col("at") <= k + 1)
            .select("vec_id", "vector"))
    stored = _blocks(kept.mapInArrow(store, placed))
    asked = _blocks(queries.mapInArrow(ask, placed)).select(
        "bucket", F.col("ids").alias("query_ids"), F.col("points").alias("query_points"))
    found = (stored.join(asked, "bucket").mapInArrow(compare, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
