"""The engineered feature table: shape, cross-count blocks and weighted location indicators,
checked against DuckDB over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabforge.plans import recipe
from tabforge.plans.listing_sql import LISTING_CTES
from tests.support import duckdb_frame

PAIR_COUNTS_SQL = f"""
WITH {LISTING_CTES}
SELECT loc, title, count(*)::BIGINT AS n FROM stacked
WHERE loc IS NOT NULL AND title IS NOT NULL GROUP BY loc, title
"""

STACKED_SQL = f"""
WITH {LISTING_CTES}
SELECT id, split, loc, title FROM stacked
"""


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_engineered_table_cross_counts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    table = recipe.engineered_table(spark, data_dir)
    position = {name: i for i, name in enumerate(table.features)}
    assert len(position) == len(table.features)
    rows = {(r["id"], r["split"]): r for r in table.rows.collect()}
    stacked = duckdb_frame(data_dir, STACKED_SQL)
    assert len(rows) == len(stacked)
    pairs = {(r.loc, r.title): r.n for r in duckdb_frame(data_dir, PAIR_COUNTS_SQL).itertuples()}
    checked = 0
    for r in stacked.itertuples():
        if r.loc is None or r.title is None:
            continue
        name = f"title_{r.title}_loc_sum"
        got = rows[(r.id, r.split)][table.columns[position[name]]]
        assert got == pairs[(r.loc, r.title)], (r.id, name)
        checked += 1
    assert checked > 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_engineered_table_location_indicators(spark, request, which):
    data_dir = request.getfixturevalue(which)
    table = recipe.engineered_table(spark, data_dir)
    loc_columns = [(n, c) for n, c in zip(table.features, table.columns)
                   if n.startswith("loc_") and not n.endswith("_sum") and n != "loc_nan"]
    weight = table.columns[table.features.index("map_loc_sum_weighted")]
    stacked = {(r.id, r.split): r.loc for r in duckdb_frame(data_dir, STACKED_SQL).itertuples()}
    for r in table.rows.collect():
        loc = stacked[(r["id"], r["split"])]
        hot = [n for n, c in loc_columns if r[c] != 0.0]
        if loc is None or r[weight] == 0.0:
            assert hot == []
        else:
            assert hot == [f"loc_{loc}"]
            assert r[table.columns[table.features.index(hot[0])]] == r[weight]


def test_names_that_differ_in_case_can_be_written(spark, tmp_path):
    from tabforge.plans.recipe import FeatureTable
    rows = spark.createDataFrame([(1, "train", 1.0, 0.0, 9.0)], ["id", "split", "f0", "f1", "price"])
    FeatureTable(rows, ["loc_Lekki", "loc_lekki"], ["f0", "f1"]).named().write.parquet(f"{tmp_path}/t")
    assert spark.read.parquet(f"{tmp_path}/t").columns == ["id", "split", "loc_Lekki", "loc_lekki #1", "price"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_sparse_features_equal_the_wide_ones(spark, request, which):
    data_dir = request.getfixturevalue(which)
    wide, sparse = recipe.engineered_table(spark, data_dir), recipe.sparse_engineered_table(spark, data_dir)
    names = {r.feature: r.name for r in sparse.names.collect()}
    plain = [c for c in sparse.rows.columns if c not in ("id", "split", "price", "per_category")]
    assert set(plain) | set(names.values()) == set(wide.features)
    expected = {(r["id"], r["split"]): {n: r[c] for n, c in zip(wide.features, wide.columns)} for r in wide.rows.collect()}
    rows = sparse.rows.collect()
    assert len(rows) == len(expected)
    for r in rows:
        own = expected[r["id"], r["split"]]
        filled = {names[f.feature]: f.value for f in r.per_category}
        assert len(filled) == len(r.per_category)
        assert filled == {n: v for n, v in own.items() if n not in plain and v}
        assert [r[c] for c in plain] == [pytest.approx(own[c]) if own[c] is not None else None for c in plain]


def test_listings_with_equal_lists_lie_together(spark, small_dir):
    rows = recipe.sparse_engineered_table(spark, small_dir).rows.select(
        "per_category", F.spark_partition_id().alias("part")).collect()
    changes = sum(a != b for a, b in zip(rows, rows[1:]))
    assert changes < len(set(map(str, rows))) * 1.3 < 0.9 * len(rows)


def test_many_titles_need_no_columns(spark, tmp_path):
    rows = spark.range(60_000).selectExpr("id", "concat('place ', id % 300) AS loc", "concat('house ', id) AS title",
                                          "1.0D + id % 4 AS bedroom", "2.0D AS bathroom", "1.0D AS parking_space")
    rows.where("id < 50000").selectExpr("*", "1000.0D + id AS price").write.parquet(f"{tmp_path}/house_train.parquet")
    rows.where("id >= 50000").write.parquet(f"{tmp_path}/house_test.parquet")
    table = recipe.sparse_engineered_table(spark, str(tmp_path))
    assert table.rows.count() == 60_000 and table.names.count() > 60_000


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_models_learn_from_every_engineered_feature(spark, request, which):
    data_dir = request.getfixturevalue(which)
    wide, table = recipe.engineered_table(spark, data_dir), recipe.model_table(spark, data_dir)
    names = [name for name in table.features if name is not None] + table.repeated
    assert sorted(names) == sorted(wide.features)
    assert table.rows.count() == wide.rows.count()
    assert len(table.features) == len(table.columns) + sum(t.bins.shape[1] for t in table.tables)


def test_listings_stay_narrow_for_models_with_many_titles(spark, tmp_path):
    rows = spark.range(25_000).selectExpr("id", "concat('place ', id % 30) AS loc", "concat('house ', id) AS title",
                                          "1.0D + id % 4 AS bedroom", "2.0D AS bathroom", "1.0D AS parking_space")
    rows.where("id < 22000").selectExpr("*", "1000.0D + id AS price").write.parquet(f"{tmp_path}/house_train.parquet")
    rows.where("id >= 22000").write.parquet(f"{tmp_path}/house_test.parquet")
    table = recipe.model_table(spark, str(tmp_path))
    assert table.rows.count() == 25_000 and len(table.columns) < 20


def test_statistics_for_models_share_one_set_of_listings(spark, small_dir, monkeypatch):
    made, every = spark.sparkContext.accumulator(0), recipe.all_rows(spark, small_dir)

    @F.udf("boolean")
    def counted(_):
        made.add(1)
        return True

    monkeypatch.setattr(recipe, "all_rows", lambda *_: every.where(counted.asNondeterministic()("id")))
    assert recipe.model_table(spark, small_dir).rows.count() == made.value == every.count()
