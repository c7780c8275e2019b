"""Links between vectors within a cosine, as an exact metric range join.

On the unit sphere a lowest cosine is a greatest distance. Pivots cut the vectors into cells, each
vector at home with its nearest pivot. By the triangle inequality a vector within that distance of
another cell's vectors lies as near to the plane between the two pivots, so it is copied to that
cell. Every cell then finds all links of its own vectors by itself, block against block.

Equal vectors are compared once and counted as often as they occur. Pivots come from a bounded
sample and only decide how the work is cut; the links are exact. Vectors that are null, zero or hold
null or non-finite components link with nothing. Shorter vectors count as filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components
from tabforge.llm.vector_search import filled, matrix, sampled, usable
from tabforge.session import stored

BLOCK_ROWS = 1024


def _spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id of two blocks with the smallest id that links inside the blocks reach."""
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    linked, ids = linked[rows][:, columns], np.concatenate([left[rows], right[columns]])
    low, high = left[rows].copy(), right[columns].copy()
    most = np.iinfo(np.int64).max
    while len(low):
        new_low = np.minimum(low, np.where(linked, high, most).min(axis=1))
        new_high = np.minimum(high, np.where(linked, new_low[:, None], most).min(axis=0))
        if (new_low == low).all() and (new_high == high).all():
            break
        low, high = new_low, new_high
    return ids, np.concatenate([low, high])


def linked_vectors(vectors: DataFrame, cosine: float, pivots: int = 4) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``vector`` (doubles). ``n_links`` counts the other rows that a row
    is linked with directly; ``component_id`` is the smallest id that links reach.
    """
    rows = vectors.select("vec_id", F.when(
        usable(F.col("vector")) & F.exists("vector", lambda x: x != 0), F.col("vector")).alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    same = stored(rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vector-links")
    points = same.select("vec_id", "copies", filled(F.col("vector"), width).alias("vector"))
    centres = sampled(points, pivots)[1]
    if not len(centres):
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    centres = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reach = np.sqrt(2 - 2 * cosine) + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = matrix(batch.column("vector"), width)
            unit = unit / np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            near = unit @ centres.T
            home = near.argmax(axis=1)
            # Distance to the plane between the own pivot and each other one, times theirs.
            beyond = near.max(axis=1)[:, None] - near
            row, cell = np.nonzero(beyond <= reach * between[home] + 1e-9)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)), batch.column("copies").take(pa.array(row)),
                 pa.array(cell.astype(np.int32)), pa.array(cell == home[row]),
                 pa.FixedSizeListArray.from_arrays(pa.array(unit[row].ravel()), width).cast(pa.list_(pa.float64()))],
                ["vec_id", "copies", "cell", "home", "unit"])

    members = stored(points.mapInArrow(
        place, "vec_id long, copies long, cell int, home boolean, unit array<double>"), "vector-links")
    parts = members.groupBy("cell", "home").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    blocks = stored(
        members.join(F.broadcast(parts), ["cell", "home"])
        .groupBy("cell", "home", F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part"))
        .agg(F.collect_list(F.struct("vec_id", "copies", "unit")).alias("rows"))
        .select("cell", "home", *[F.col(f"rows.{c}").alias(c) for c in ("vec_id", "copies")],
                F.flatten("rows.unit").alias("unit")), "vector-links")
    pairs = blocks.where("home").drop("home", "copies").join(
        blocks.select("cell", *[F.col(c).alias(f"other_{c}") for c in ("vec_id", "copies", "unit")]), "cell")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("vec_id", "unit", "other_vec_id", "other_copies", "other_unit")
        for batch in batches:
            for row in range(batch.num_rows):
                ids, unit, others, copies, other = (batch.column(c)[row].values.to_numpy() for c in names)
                linked = unit.reshape(-1, width) @ other.reshape(-1, width).T >= cosine
                linked &= ids[:, None] != others
                found = linked.any(axis=1)
                nodes, lowest = _spanning_links(linked, ids, others)
                none = np.zeros(len(nodes), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(ids[found], nodes)), pa.array(np.append(ids[found], lowest)),
                     pa.array(np.append(linked[found] @ copies, none))], ["a", "b", "n"])

    found = stored(pairs.mapInArrow(compare, "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n"))
    groups = connected_components(found).withColumnRenamed("id", "first_id")
    placed = (same.select(F.col("vector").alias("point"), F.col("vec_id").alias("first_id"), "copies")
              .join(counts, "first_id", "left").join(groups, "first_id", "left"))
    component = F.coalesce("component", "first_id", "vec_id")
    return rows.join(placed, rows.vector == placed.point, "left").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
