"""Category encoders, group statistics and scalers.

Every learned encoder is a fit step that produces a small state table (one row per category or per
group) and an apply step that joins it back, broadcast after a size check. Group statistics are
plain aggregations with map-side partial aggregation, so a hot category does not put its rows in
one task. Missing categories form no group: joins on them use ordinary equality, so a NULL key
never matches.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.rowwise import ln_positive, row_sum, value_text
from tabforge.operators.ordering import broadcast_if_small, positions
from tabforge.session import stored


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.NumericType)


def numbered(levels: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """``levels`` with the 0-based ``position`` of each row in its group.

    Free-text categories grow with the listings, so they are numbered range by range, not in one
    task. They are written once first, so the listings behind them are read only once.
    """
    return positions(stored(levels, "levels"), order_by, partition_by)


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, column): ``column``, ``num`` (numeric value or NULL), ``value`` (text or
    NULL when missing). ``keep`` columns are carried along."""
    entries = []
    for c in columns:
        num = F.col(c).cast("double") if _is_numeric(df, c) else F.lit(None).cast("double")
        entries.append(F.struct(F.lit(c).alias("column"), num.alias("num"),
                                value_text(c).alias("value")))
    return df.select(*keep, F.explode(F.array(*entries)).alias("_e")).select(
        *keep, "_e.column", "_e.num", "_e.value")


def feature_name(column: Column | str, value: Column | str) -> Column:
    """``<column>_<value>``, or ``<column>_nan`` for a missing value."""
    column = F.col(column) if isinstance(column, str) else column
    value = F.col(value) if isinstance(value, str) else value
    return F.concat(column, F.lit("_"), F.coalesce(value, F.lit("nan")))


def vocabulary(df: DataFrame, columns: Sequence[str], include_missing: bool = True) -> DataFrame:
    """Sorted distinct values per column with their 0-based position and row counts.

    Strings sort by code point, numbers by value, and the missing value (written 'nan') comes
    last. Columns: column, value, position, feature, rows.
    """
    levels = (long_values(df, columns)
              .groupBy("column", "num", "value").agg(F.count(F.lit(1)).alias("rows")))
    if not include_missing:
        levels = levels.where(F.col("value").isNotNull())
    levels = levels.withColumn("missing", F.col("value").isNull())
    return numbered(levels, ["missing", "num", "value"], ["column"]).select(
        "column", F.coalesce(F.col("value"), F.lit("nan")).alias("value"),
        F.col("position").cast("int"),
        feature_name("column", "value").alias("feature"),
        F.col("rows").cast("bigint"))


def ordinal_codes(fit_rows: DataFrame, column: str) -> DataFrame:
    """(value, code): 0-based position of each distinct non-missing value in sorted order."""
    levels = fit_rows.where(F.col(column).isNotNull()).select(column).distinct()
    return numbered(levels, [column]).select(column, F.col("position").cast("int").alias("_code"))


def apply_ordinal(rows: DataFrame, codes: DataFrame, column: str, out: str) -> DataFrame:
    """Left join of the codes; missing or unseen values get NULL."""
    codes = broadcast_if_small(codes.withColumnRenamed("_code", out))
    return rows.join(codes, column, "left")


def group_totals(df: DataFrame, key: str, measures: Sequence[str],
                 suffix: str = "_total") -> DataFrame:
    """Per non-missing key: row count and the NULL-skipping sum of each measure (0 when all are
    missing). Missing keys form no group."""
    aggs = [F.coalesce(F.sum(m), F.lit(0.0)).cast("double").alias(f"{m}{suffix}")
            for m in measures]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("listings"), *aggs)


def rank_groups(df: DataFrame, group_cols: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Rank each group value by descending total of each measure, from 0, ties by value.

    Columns: column, value, measure, total, rank. One aggregation per group column computes all
    measure totals; only the per-category table is ranked.
    """
    parts = []
    for g in group_cols:
        totals = group_totals(df, g, measures)
        entries = [F.struct(F.lit(m).alias("measure"), F.col(f"{m}_total").alias("total"))
                   for m in measures]
        parts.append(totals.select(F.lit(g).alias("column"), F.col(g).cast("string")
                                   .alias("value"), F.explode(F.array(*entries)).alias("_m"))
                     .select("column", "value", "_m.measure", "_m.total"))
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    table = table.withColumn("descending", 0 - F.col("total"))
    return numbered(table, ["descending", "value"], ["column", "measure"]).select(
        "column", "value", "measure", "total", F.col("position").cast("int").alias("rank"))


def rank_columns(ranks: DataFrame, group_col: str, measures: Sequence[str]) -> DataFrame:
    """Wide per-category rank table for one group column: value, map_<g>_<m>..., and
    map_<g>_sum_weighted (the sum of the ranks)."""
    wide = (ranks.where(F.col("column") == group_col)
            .groupBy("value")
            .agg(*[F.max(F.when(F.col("measure") == m, F.col("rank"))).alias(f"map_{group_col}_{m}")
                   for m in measures]))
    return wide.select(F.col("value").alias(group_col),
                       *[f"map_{group_col}_{m}" for m in measures])


def attach_ranks(rows: DataFrame, ranks: DataFrame, group_cols: Sequence[str],
                 measures: Sequence[str]) -> DataFrame:
    """Add each row's ranks and rank sums; ranks are NULL and the sum is 0 for a missing group."""
    out = rows
    for g in group_cols:
        out = out.join(broadcast_if_small(rank_columns(ranks, g, measures)), g, "left")
        rank_cols = [f"map_{g}_{m}" for m in measures]
        out = out.withColumn(f"map_{g}_sum_weighted", row_sum(*rank_cols).cast("int"))
    return out


def cross_counts(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """For each (A, B) pair, each non-missing A value and each B feature: the number of rows of
    that A group with that B value ('<B>_nan' counts missing B). Columns: a_column, a_value,
    feature, name, count."""
    entries = []
    for a, b in pairs:
        entries.append(F.struct(F.lit(a).alias("a_column"), F.col(a).cast("string").alias("a_value"),
                                feature_name(F.lit(b), value_text(b)).alias("feature")))
    long = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    counts = (long.where(F.col("a_value").isNotNull())
              .groupBy("a_column", "a_value", "feature").agg(F.count(F.lit(1)).alias("count")))
    return counts.select("a_column", "a_value", "feature",
                         F.concat("feature", F.lit("_"), "a_column", F.lit("_sum")).alias("name"),
                         F.col("count").cast("bigint"))


def key_means(df: DataFrame, key: str, measures: Sequence[str], suffix: str = "_mean") -> DataFrame:
    """Per non-missing key, the mean of each measure over rows where it is not missing."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.avg(m).alias(f"{m}{suffix}") for m in measures])


def target_encoding(fit_rows: DataFrame, column: str, label: str = "price",
                    out: str | None = None) -> DataFrame:
    """(value, encoding): ln of the mean label per non-missing value, NULL if not positive."""
    out = out or f"{column}_te"
    return (fit_rows.where(F.col(column).isNotNull()).groupBy(column)
            .agg(ln_positive(F.avg(label)).alias(out)))


def fit_standard(fit_rows: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column (NULLs skipped)."""
    row = fit_rows.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def apply_standard(rows: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / std, 0 when std is 0, NULL stays NULL."""
    cols = {}
    for c, (mean, std) in stats.items():
        x = F.col(c)
        if std is None or std == 0:
            cols[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            cols[c] = (x - F.lit(mean)) / F.lit(std)
    return rows.withColumns(cols)


def fit_minmax(fit_rows: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each column (NULLs skipped)."""
    row = fit_rows.agg(*[F.min(c).alias(f"lo_{c}") for c in columns],
                       *[F.max(c).alias(f"hi_{c}") for c in columns]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in columns}


def apply_minmax(rows: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - min) / (max - min), 0 when max equals min, NULL stays NULL."""
    cols = {}
    for c, (lo, hi) in stats.items():
        x = F.col(c)
        if lo is None or hi is None or hi == lo:
            cols[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            cols[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return rows.withColumns(cols)
