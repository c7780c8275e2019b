"""Exact positions, folds and holdout splits without a single-task window.

A global ``row_number()`` or ``ntile()`` with no partition key moves every row into one task, and a
window partitioned by a low-cardinality key does the same for each hot group. ``positions`` instead
range-partitions on ``(group, order)`` keys, so a hot group is spread over many tasks; it numbers
rows inside each range partition and adds the offset of each (partition, group) pair taken from a
table of partition counts. That table has at most ``partitions + groups`` rows.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import checkpoint_root, shuffle_partitions

# Fitted-state tables up to this many rows are broadcast; larger ones are shuffle-joined.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Persist a fitted-state table and mark it for broadcast only if its row count is within
    ``max_rows``; otherwise it is returned unmarked and joins fall back to a shuffle join."""
    small = small.persist()
    return F.broadcast(small) if small.count() <= max_rows else small


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition matching NULL to NULL on each of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def _ranged(df: DataFrame, keys: Sequence[str], parts: int) -> DataFrame:
    """Rows sorted by ``keys`` over range partitions, tagged with ``_part`` and a rising ``_row``."""
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    tagged = ranged.select("*", F.spark_partition_id().alias("_part"),
                           F.monotonically_increasing_id().alias("_row"))
    # Range bounds are sampled from the input, whose row order after a shuffle is not fixed, so
    # two evaluations may cut the ranges differently. The tagged rows are therefore written once
    # to the shared checkpoint folder; the partition table and the rows both read that copy,
    # which also survives the loss of executors.
    checkpoint_root(df.sparkSession)
    cached = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = cached.checkpoint(eager=True)
    cached.unpersist()
    return tagged


def _with_earlier_parts(tagged: DataFrame, group_cols: Sequence[str], amount: Column, total_col: str,
                        small: bool) -> DataFrame:
    """Add ``_offset``, the ``amount`` of the group's earlier range partitions, ``_first``, the first
    ``_row`` of the group in its partition, and the group's total."""
    stats = tagged.groupBy("_part", *group_cols).agg(F.min("_row").alias("_first"), amount.alias("_count"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    stats = stats.select(
        F.col("_part").alias("_spart"), *[F.col(c).alias(f"_s_{c}") for c in group_cols],
        "_first",
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"),
        F.sum("_count").over(whole).alias(total_col))
    if small:
        stats = F.broadcast(stats)
    cond = F.col("_part") == F.col("_spart")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    return tagged.join(stats, cond, "inner")


def positions(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (),
              position_col: str = "position", size_col: str = "group_size",
              num_partitions: int | None = None, max_groups: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a 0-based ``position`` of each row within its ``partition_by`` group, ordered by
    ``order_by`` ascending (NULLs first, as in Spark's ascending sort), and the group size.

    Rows tied on every key get distinct consecutive positions in an unspecified order, which is
    harmless when only the key values at given positions are read.
    """
    parts = num_partitions or shuffle_partitions(df.sparkSession)
    group_cols = list(partition_by)
    tagged = _ranged(df, [*group_cols, *order_by], parts)
    # The partition table is bounded by partitions + groups. Without groups it is always small;
    # with groups, a cheap distinct count over the group columns decides the join strategy.
    small = not group_cols or df.select(*group_cols).distinct().count() + parts <= max_groups
    joined = _with_earlier_parts(tagged, group_cols, F.count(F.lit(1)), size_col, small)
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_row") - F.col("_first")).alias(position_col),
        F.col(size_col))


def running_totals(df: DataFrame, amount: str, order_by: Sequence[str], partition_by: Sequence[str],
                   before_col: str = "before", total_col: str = "total") -> DataFrame:
    """Add the sum of ``amount`` over the earlier rows of each row's group, and over the whole group.

    A group may span many range partitions: each is summed up by itself, and the sums of earlier
    ones are added. No join is forced, so adaptive execution picks it by the sizes it finds.
    """
    groups = list(partition_by)
    tagged = _ranged(df, [*groups, *order_by], shuffle_partitions(df.sparkSession))
    joined = _with_earlier_parts(tagged, groups, F.sum(amount), total_col, small=False)
    earlier = Window.partitionBy("_part", *groups).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(*df.columns, (F.col("_offset") + F.coalesce(F.sum(amount).over(earlier), F.lit(0)))
                         .alias(before_col), total_col)


def with_previous(df: DataFrame, columns: Sequence[str], order_by: Sequence[str],
                  partition_by: Sequence[str]) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` of the row before in the same group, NULL for the first.

    Rows meet by their exact positions, so the row before is found across the borders of range
    partitions too and no group has to fit into one task.
    """
    ranked = positions(df, order_by, partition_by, position_col="_at")
    before = ranked.select(*[F.col(c).alias(f"_g_{c}") for c in partition_by], (F.col("_at") + 1).alias("_next"),
                           F.struct(*columns).alias("previous"))
    same = F.col("_at") == F.col("_next")
    for c in partition_by:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    return ranked.join(before, same, "left").select(*df.columns, "previous")


def fold_of_position(position: Column, n: Column, k: int) -> Column:
    """1-based fold of a 0-based position among ``n`` rows cut into ``k`` contiguous folds, the
    first ``n mod k`` folds holding one extra row."""
    q = F.floor(n / F.lit(k))
    r = n - q * F.lit(k)
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1))).otherwise(
        r + F.floor((position - big) / F.greatest(q, F.lit(1)))).cast("int") + F.lit(1)


def assign_kfold(df: DataFrame, k: int = 5, order_by: str = "id", fold_col: str = "fold",
                 keep_position: bool = False) -> DataFrame:
    """Unshuffled, contiguous k-fold assignment in ascending ``order_by`` order.

    ``order_by`` must be unique. Folds are numbered from 1. The result does not depend on file
    order or on any seed.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    ranked = positions(df, [order_by], size_col="_n")
    out = ranked.withColumn(fold_col, fold_of_position(F.col("position"), F.col("_n"), k))
    drop = ["_n"] if keep_position else ["_n", "position"]
    return out.drop(*drop)


def holdout_key(id_col: str | Column, seed: int) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<id>'``, a layout-independent shuffle key."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))


def assign_holdout(df: DataFrame, valid_fraction: float = 0.2, seed: int = 0, id_col: str = "id",
                   part_col: str = "part", keep_position: bool = False) -> DataFrame:
    """Seeded, repeatable holdout split: ids sorted by ``holdout_key`` then id; the first
    ``ceil(valid_fraction * n)`` are 'valid', the rest 'fit'. The ceiling uses exact decimal
    arithmetic, so 0.2 of 15 rows is 3."""
    keyed = df.withColumn("_hkey", holdout_key(id_col, seed))
    ranked = positions(keyed, ["_hkey", id_col], size_col="_n")
    n_valid = F.ceil(F.col("_n").cast("decimal(38,0)") * F.lit(Decimal(str(valid_fraction))))
    out = ranked.withColumn(part_col, F.when(F.col("position") < n_valid, F.lit("valid"))
                            .otherwise(F.lit("fit")))
    drop = ["_n", "_hkey"] + ([] if keep_position else ["position"])
    return out.drop(*drop)
