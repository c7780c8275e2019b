"""The house-price feature recipe: the baseline table and the engineered table.

The engineered table is fitted on training and test listings together (as the recipe does), then
target-encoded with training labels and pruned. All category vocabularies are collected once as
small fitted state (checked against ``MAX_LEVELS``), so the wide projection has a fixed schema and
``transform`` never depends on data order.

Recipe, with m over bedroom, bathroom, parking_space and g over loc, title:

1. indicators ``<col>_<value>`` / ``<col>_nan`` for loc, title and the room counts;
2. ``map_<g>_<m>``: 0-based rank of the group by descending room total, NULL for a missing group;
3. ``map_<g>_sum_weighted``: sum of the three ranks (L for loc, T for title);
4. loc indicators weighted by L ('loc_nan' stays 0/1); title indicators stay 0/1;
5. ``N_<g>_weighted`` = ln(1 + product of the three ranks);
6. ``N_Unweighted`` = floor(floor(L / 3) * T / 3) * bedroom * bathroom * parking_space;
7. ``<feature>_loc_sum`` (title and room indicators counted per loc) and ``<feature>_title_sum``
   (room indicators counted per title);
8. ``loc/title`` key and ``loc/title_<m>_mean``;
9. ``<m>_check`` buckets, ``sum_weighted``, ``mean_weighted``;
10. ``N_log_weighted``, ``N_weighted``;
11. bedroom, loc and title replaced by ln(training mean price);
12. ``loc/title`` ordinal-encoded on training values (unseen gives NULL);
13. pruning by family: bedroom, parking and title indicators, ``parking_space_*_loc_sum``, the
    title rank columns, the ``loc/title`` key with its bedroom and parking means, and the raw
    bathroom and parking_space counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.rowwise import cross_key
from tabforge.operators import encoders as enc
from tabforge.operators.ordering import MAX_BROADCAST_ROWS, broadcast_if_small
from tabforge.operators.tree_fits import CategoryTable, value_bins
from tabforge.plans.features import (CROSS_PAIRS, with_bucket_sums, with_rank_products)
from tabforge.session import stored
from tabforge.sources.listings import ATTRIBUTES, CATEGORIES, ROOMS, all_rows, training_rows

MAX_LEVELS = 20_000
PRUNED_PREFIXES = ("bedroom_", "parking_space_", "title_")
#: Columns whose values keep an indicator each.
INDICATED = ("loc", "bathroom")
PRUNED_COLUMNS = ("loc/title", "loc/title_bedroom_mean", "loc/title_parking_space_mean",
                  "map_title_bedroom", "map_title_bathroom", "map_title_parking_space",
                  "parking_space", "bathroom")


@dataclass
class FeatureTable:
    """Listings with their model features: ``rows`` has id, split, price and one column per
    feature. ``features`` are the feature names in training order and ``columns`` the matching
    column names of ``rows``; generated names can differ only in letter case, which Spark's
    case-insensitive resolution cannot tell apart, so columns may carry positional names."""

    rows: DataFrame
    features: list[str]
    columns: list[str]

    def named(self) -> DataFrame:
        """``rows`` with the feature columns under their feature names; a name that an earlier one
        equals but for letter case gets its position added, since files can't tell them apart."""
        seen, names = {"id", "split", "price"}, []
        for at, name in enumerate(self.features):
            names.append(name if name.lower() not in seen else f"{name} #{at}")
            seen.add(names[-1].lower())
        return self.rows.select("id", "split", *[F.col(c).alias(n) for c, n in
                                                 zip(self.columns, names)], "price")


def _levels(rows: DataFrame, columns) -> dict[str, list[str | None]]:
    vocab = enc.vocabulary(rows, columns).where(F.col("rows") > 0)
    if vocab.count() > MAX_LEVELS:
        raise ValueError("category vocabulary larger than MAX_LEVELS")
    out: dict[str, list] = {c: [] for c in columns}
    for r in vocab.orderBy("column", "position").collect():
        out[r["column"]].append(r["value"])
    return out


def _indicator(column: str, value: str, data_type_numeric: bool):
    c = F.col(column)
    if value == "nan":
        return c.isNull()
    target = F.lit(float(value)) if data_type_numeric else F.lit(value)
    return c == target


def baseline_table(spark: SparkSession, data_dir: str) -> FeatureTable:
    """Ordinal codes for loc and title (missing or unseen share code 0), missing rooms as 0."""
    from tabforge.plans.features import baseline_features
    names = [*CATEGORIES, *ROOMS]
    return FeatureTable(baseline_features(spark, data_dir), names, names)


def _with_narrow_features(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Listings with every feature that is one column whatever values the categories have."""
    ranks = broadcast_if_small(enc.rank_groups(rows, CATEGORIES, ROOMS))
    ranked = enc.attach_ranks(rows, ranks, CATEGORIES, ROOMS)
    ranked = with_bucket_sums(with_rank_products(ranked))

    # Step 8: crossed key and its room means.
    ranked = ranked.withColumn("loc/title", cross_key("loc", "title"))
    means = enc.key_means(ranked, "loc/title", ROOMS, suffix="_mean").select(
        "loc/title", *[F.col(f"{m}_mean").alias(f"loc/title_{m}_mean") for m in ROOMS])
    ranked = ranked.join(broadcast_if_small(means), "loc/title", "left")

    # Step 11: target encoding on training labels.
    for c in ("bedroom", "loc", "title"):
        ranked = ranked.join(broadcast_if_small(enc.target_encoding(train, c, out=f"_{c}_te")),
                             c, "left")

    # Step 12: ordinal code of the crossed key over training values.
    codes = enc.ordinal_codes(ranked.where(F.col("split") == "train"), "loc/title")
    ranked = ranked.join(broadcast_if_small(codes.withColumnRenamed("_code", "_lt_code")),
                         "loc/title", "left")
    return ranked


def _narrow_columns() -> dict:
    """Feature names and columns of what ``_with_narrow_features`` adds, in order."""
    features = {c: F.col(f"_{c}_te") for c in ("loc", "title", "bedroom")}
    features.update({m: F.col(m) for m in ROOMS if m != "bedroom"})
    for g in CATEGORIES:
        features.update({f"map_{g}_{m}": F.col(f"map_{g}_{m}") for m in ROOMS})
        features[f"map_{g}_sum_weighted"] = F.col(f"map_{g}_sum_weighted")
        features[f"N_{g}_weighted"] = F.col(f"N_{g}_weighted")
    features["N_Unweighted"] = F.col("N_Unweighted")
    features["loc/title"] = F.col("_lt_code")
    features.update({f"loc/title_{m}_mean": F.col(f"`loc/title_{m}_mean`") for m in ROOMS})
    features.update({c: F.col(c) for c in ("bedroom_check", "bathroom_check", "parking_space_check", "sum_weighted",
                                           "mean_weighted", "N_log_weighted", "N_weighted")})
    return features


@dataclass
class SparseFeatureTable:
    """``rows`` has id, split, price, the narrow features, and ``per_category``: the features that exist
    once per location, title or room count, as (feature number, value) wherever they aren't 0.
    ``names`` has ``feature`` and ``name`` of these."""

    rows: DataFrame
    names: DataFrame


def sparse_engineered_table(spark: SparkSession, data_dir: str) -> SparseFeatureTable:
    """The engineered features of ``engineered_table`` without a column for every category value.

    Each location's and each title's counts are put together once, and listings join them, so
    categories may have any number of values and none of them reach the driver.
    """
    rows = all_rows(spark, data_dir)
    ranked = _with_narrow_features(rows, training_rows(spark, data_dir))
    counts = stored(enc.cross_counts(rows, CROSS_PAIRS).where(
        ~((F.col("a_column") == "loc") & F.col("feature").startswith("parking_space_"))).drop("feature"), "cross-counts")
    marks = {c: enc.feature_name(F.lit(c), F.col(c).cast("string")) for c in INDICATED}
    indicators = rows.select(F.explode(F.array(*marks.values())).alias("name")).distinct()
    names = stored(enc.numbered(indicators.union(counts.select("name")).distinct(), ["name"]).select(
        F.col("position").alias("feature"), "name"), "feature-names")
    blocks = counts.join(names, "name").groupBy("a_column", "a_value").agg(F.array_sort(F.collect_list(
        F.struct("feature", F.col("count").cast("double").alias("value")))).alias("block"))
    for c, mark in marks.items():
        number = rows.select(c).distinct().withColumn("name", mark).join(names, "name").select(
            F.col(c).alias("_of"), F.col("feature").alias(f"_{c}_mark"))
        ranked = ranked.join(broadcast_if_small(number), F.col(c).eqNullSafe(F.col("_of"))).drop("_of")
    weight = {"loc": F.when(F.col("loc").isNull(), 1.0).otherwise(F.col("map_loc_sum_weighted").cast("double")),
              "bathroom": F.lit(1.0)}
    none = F.array().cast("array<struct<feature: bigint, value: double>>")
    own = F.filter(F.array(*[F.struct(F.col(f"_{c}_mark").alias("feature"), weight[c].alias("value")) for c in INDICATED]),
                   lambda f: f["value"] != 0)
    narrow = [c.cast("double").alias(n) for n, c in _narrow_columns().items() if not _pruned(n)]
    # Lists are far longer than the listings' own features, so they come last, to listings in their final order:
    # then none of them is shuffled or sorted, and equal lists lie together in written files.
    of = {c: f"_{c}_value" for c in CATEGORIES}
    listings = stored(ranked.select("id", "split", "price", *[F.col(c).alias(v) for c, v in of.items()], *narrow, own.alias("_own"))
                      .repartitionByRange(*of.values()).sortWithinPartitions(*of.values()), "narrow-features")
    small = counts.count() <= MAX_BROADCAST_ROWS
    for c, value in of.items():
        block = blocks.where(F.col("a_column") == c).select(F.col("a_value").alias(value), F.col("block").alias(f"_{c}_block"))
        listings = listings.join(F.broadcast(block) if small else block, value, "left")
    return SparseFeatureTable(listings.select(
        "id", "split", *[F.col(f"`{n}`") for n in _narrow_columns() if not _pruned(n)],
        F.concat("_own", *[F.coalesce(f"_{c}_block", none) for c in CATEGORIES]).alias("per_category"), "price"), names)


@dataclass
class ModelTable:
    """What tree models learn from: ``rows`` has id, split, price and ``columns``; ``tables`` has the features
    that one category decides. ``features`` names the columns and then those of the tables, None for a
    column that only numbers a category's values. ``repeated`` names features that can't split listings in
    any way that an earlier one can't."""

    rows: DataFrame
    columns: list[str]
    features: list[str | None]
    tables: list[CategoryTable]
    repeated: list[str]


def _category_features(values, counts) -> tuple[np.ndarray, list[str], list[str]]:
    """Bins per value of a category, the names of its features, and names of those that split no differently.

    ``values`` has ``name``, ``rows``, ``weight`` and further features of every value, in order; ``counts`` has the
    number of a ``value``, a feature's ``name`` and its ``count``.
    """
    rows, kept, names, repeated = values["rows"].to_numpy(float), {}, [], []

    def add(name: str, feature: np.ndarray) -> None:
        bins = value_bins(feature, rows)
        if bins.any() and bins.tobytes() not in kept:
            kept[bins.tobytes()] = bins
            names.append(name)
        else:
            repeated.append(name)

    for name in values.columns[3:]:
        feature = values[name].to_numpy(float)
        known = feature[~np.isnan(feature)]
        add(name, np.where(np.isnan(feature), known.min(initial=0) - 1, feature))
    for at, (name, weight) in enumerate(zip(values["name"], values["weight"])):
        if name is not None:
            add(name, np.where(np.arange(len(values)) == at, weight, 0.0))
    for name, own in counts.groupby("name"):
        feature = np.zeros(len(values))
        feature[own["value"]] = own["count"]
        add(name, feature)
    return np.stack(list(kept.values()), axis=1) if kept else np.zeros((len(values), 0), np.uint8), names, repeated


def model_table(spark: SparkSession, data_dir: str) -> ModelTable:
    """The engineered features of ``engineered_table`` in the form that tree models learn from.

    Listings hold the number of their location, title and bathroom count, and what these decide alone is
    held once per value. So a listing stays a few numbers wide however many categories there are.
    """
    # Every statistic below reads the listings, so copies are dropped once and not for each of them.
    rows = stored(all_rows(spark, data_dir), "listings")
    narrow = {n: c.cast("double") for n, c in _narrow_columns().items() if not _pruned(n)}
    per_value = {c: [n for n in narrow if n == c or n.startswith((f"map_{c}_", f"N_{c}_"))] for c in CATEGORIES}
    per_value["bathroom"] = []
    safe = {n: f"_f{i}" for i, n in enumerate(narrow)}
    ranked = stored(_with_narrow_features(rows, rows.where("split = 'train'")).select(
        "id", "split", "price", *[F.col(c).alias(f"_{c}_value") for c in per_value],
        *[c.alias(safe[n]) for n, c in narrow.items()]), "narrow-features")
    counts = enc.cross_counts(rows, CROSS_PAIRS).select("a_column", "a_value", "name", "count").toPandas()
    counts = counts[~counts["name"].map(_pruned)]
    plain = [n for n in narrow if not any(n in own for own in per_value.values())]
    columns, features, tables, table_features, repeated = [safe[n] for n in plain], list(plain), [], [], []
    for c, own in per_value.items():
        value = F.col(f"_{c}_value")
        weight = F.when(value.isNull() | F.lit(c != "loc"), 1.0).otherwise(F.max(safe["map_loc_sum_weighted"]))
        name = enc.feature_name(F.lit(c), value.cast("string")) if c in INDICATED else F.lit(None).cast("string")
        values = ranked.groupBy(value).agg(
            name.alias("name"), F.count(F.lit(1)).alias("rows"), weight.alias("weight"),
            *[F.max(safe[n]).alias(n) for n in own]).orderBy(F.asc_nulls_first(value)).collect()
        names = ["value", "name", "rows", "weight", *own]
        numbers = {v[0]: i for i, v in enumerate(values)}
        found = pd.DataFrame([tuple(v) for v in values], columns=names)[names[1:]]
        of_category = counts[counts["a_column"] == c]
        bins, own_names, same = _category_features(found, of_category.assign(value=of_category["a_value"].map(numbers)))
        number = spark.createDataFrame([(v, float(i)) for v, i in numbers.items()],
                                       T.StructType([T.StructField("_of", ranked.schema[f"_{c}_value"].dataType),
                                                     T.StructField(f"_{c}_number", T.DoubleType())]))
        ranked = ranked.join(broadcast_if_small(number), value.eqNullSafe(F.col("_of"))).drop("_of")
        tables.append(CategoryTable(len(columns), bins))
        columns.append(f"_{c}_number")
        features.append(None)
        table_features += own_names
        repeated += same
    return ModelTable(ranked.select("id", "split", "price", *columns), columns, features + table_features, tables, repeated)


def engineered_table(spark: SparkSession, data_dir: str) -> FeatureTable:
    """The full engineered feature table of training and test listings (see the module text)."""
    rows = all_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    train = training_rows(spark, data_dir)
    levels = _levels(rows, ATTRIBUTES)
    ranked = _with_narrow_features(rows, train)

    # Steps 1 and 4: indicators, loc weighted by its rank sum.
    numeric = {c: c in ROOMS for c in ATTRIBUTES}
    indicators = {}
    for c in ATTRIBUTES:
        for v in levels[c]:
            hit = _indicator(c, v, numeric[c])
            name = f"{c}_{v}"
            if c == "loc" and v != "nan":
                indicators[name] = F.when(hit, F.col("map_loc_sum_weighted").cast("double")) \
                    .otherwise(F.lit(0.0))
            else:
                indicators[name] = F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0))

    # Step 7: cross counts per group, one column per feature name (a pivot of the small count
    # table; columns get positional names). These blocks are joined last: the table is too wide
    # for whole-stage code generation, so every join after them would copy all their columns.
    cross = enc.cross_counts(rows, CROSS_PAIRS).persist()
    cross_names = {}
    for a in CATEGORIES:
        names = sorted(r["name"] for r in cross.where(F.col("a_column") == a)
                       .select("name").distinct().collect())
        if len(names) > MAX_LEVELS:
            raise ValueError("cross-count vocabulary larger than MAX_LEVELS")
        cross_names[a] = names
        # Pivot on each name's position: names may differ only in letter case.
        index = spark.createDataFrame(list(enumerate(names)), "_j int, name string")
        pivoted = (cross.where(F.col("a_column") == a).join(F.broadcast(index), "name")
                   .groupBy("a_value").pivot("_j", list(range(len(names))))
                   .agg(F.first("count")))
        wide = pivoted.select(F.col("a_value").alias(a), *[
            F.coalesce(F.col(f"`{j}`"), F.lit(0)).cast("double").alias(f"_x_{a}_{j}")
            for j in range(len(names))])
        ranked = ranked.join(broadcast_if_small(wide), a, "left")

    features: dict = {}
    features.update({c: F.col(f"_{c}_te") for c in ("loc", "title", "bedroom")})
    features.update({m: F.col(m) for m in ROOMS if m != "bedroom"})
    features.update(indicators)
    for m in ROOMS:
        features[f"map_loc_{m}"] = F.col(f"map_loc_{m}").cast("double")
    features["map_loc_sum_weighted"] = F.col("map_loc_sum_weighted").cast("double")
    features["N_loc_weighted"] = F.col("N_loc_weighted")
    for m in ROOMS:
        features[f"map_title_{m}"] = F.col(f"map_title_{m}").cast("double")
    features["map_title_sum_weighted"] = F.col("map_title_sum_weighted").cast("double")
    features["N_title_weighted"] = F.col("N_title_weighted")
    features["N_Unweighted"] = F.col("N_Unweighted")
    for a in CATEGORIES:
        features.update({n: F.col(f"_x_{a}_{j}") for j, n in enumerate(cross_names[a])})
    features["loc/title"] = F.col("_lt_code").cast("double")
    features.update({f"loc/title_{m}_mean": F.col(f"`loc/title_{m}_mean`") for m in ROOMS})
    for c in ("bedroom_check", "bathroom_check", "parking_space_check", "sum_weighted"):
        features[c] = F.col(c).cast("double")
    for c in ("mean_weighted", "N_log_weighted", "N_weighted"):
        features[c] = F.col(c)

    kept = [n for n in features if not _pruned(n)]
    columns = [f"_f{i}" for i in range(len(kept))]
    table = ranked.select("id", "split", "price",
                          *[features[n].cast("double").alias(c) for n, c in zip(kept, columns)])
    return FeatureTable(table, kept, columns)


def _pruned(name: str) -> bool:
    if name in PRUNED_COLUMNS:
        return True
    if name.startswith("parking_space_") and name.endswith("_loc_sum"):
        return True
    indicator = any(name.startswith(p) for p in PRUNED_PREFIXES)
    return indicator and not name.endswith(("_loc_sum", "_title_sum", "_check"))
