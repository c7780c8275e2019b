"""Approximate and seeded profiling queries, checked against exact counterparts by property."""

from __future__ import annotations

import math

import numpy as np

from tabforge.plans import profiles as p
from tabforge.plans import profiles_sql as s
from tests.support import duckdb_frame
from tabforge.plans.listing_sql import LISTING_CTES


def _train(data_dir):
    return duckdb_frame(data_dir, f"WITH {LISTING_CTES} SELECT * FROM train")


def _rank_ok(sorted_vals, value, target_rank, tol):
    """Some 1-based rank holding ``value`` lies within ``tol`` of ``target_rank``."""
    lo = np.searchsorted(sorted_vals, value, side="left") + 1
    hi = np.searchsorted(sorted_vals, value, side="right")
    return lo <= hi and (lo - tol <= target_rank <= hi + tol)


def test_box_stats_approx_ranks_and_rules(spark, odd_dir):
    train = _train(odd_dir)
    got = p.box_stats_approx(spark, odd_dir).toPandas().set_index("column")
    for col in ["price", "bedroom", "bathroom", "parking_space"]:
        vals = np.sort(train[col].dropna().to_numpy())
        n = len(vals)
        row = got.loc[col]
        assert row["n"] == n
        tol = max(1, 0.01 * n)
        for q, pr in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            assert _rank_ok(vals, row[q], 1 + (n - 1) * pr, tol), (col, q)
        iqr = row["q3"] - row["q1"]
        assert row["whisker_low"] == vals[vals >= row["q1"] - 1.5 * iqr].min()
        assert row["whisker_high"] == vals[vals <= row["q3"] + 1.5 * iqr].max()
        out = ((vals < row["whisker_low"]) | (vals > row["whisker_high"])).sum()
        assert row["outliers"] == out


def test_approx_price_quantiles_by_location(spark, odd_dir):
    train = _train(odd_dir).dropna(subset=["loc"])
    got = p.approx_price_quantiles_by_location(spark, odd_dir).toPandas()
    assert len(got) == train["loc"].nunique()
    for row in got.itertuples():
        vals = np.sort(train.loc[train["loc"] == row.loc, "price"].to_numpy())
        n = len(vals)
        assert row.n == n
        assert row.p10 <= row.p50 <= row.p90
        for v, pr in [(row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)]:
            assert _rank_ok(vals, v, math.ceil(pr * n), max(1, 0.01 * n))


def test_approx_distinct_within_bounds(spark, odd_dir):
    got = p.approx_distinct_per_column(spark, odd_dir).toPandas()
    exact = duckdb_frame(odd_dir, s.DATA_PROFILE_REPORT_SQL)
    merged = got.merge(exact, on=["table_name", "column"])
    assert len(merged) == len(got) == 13
    for row in merged.itertuples():
        assert row.rows_x == row.rows_y
        if row.distinct < 100:
            assert row.approx_distinct == row.distinct
        else:
            assert abs(row.approx_distinct - row.distinct) <= 0.05 * row.distinct


def test_bootstrap_interval_is_repeatable_and_brackets_mean(spark, small_dir):
    first = p.bootstrap_price_interval(spark, small_dir).toPandas()
    again = p.bootstrap_price_interval(spark, small_dir.rstrip("/") + "/").toPandas()
    key = ["column", "value"]
    a = first.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert np.allclose(a["ci_low"], b["ci_low"]) and np.allclose(a["ci_high"], b["ci_high"])
    big = a[a["n"] >= 30]
    assert ((big["ci_low"] <= big["mean_price"]) & (big["mean_price"] <= big["ci_high"])).all()
    assert set(a["column"]) == {"title", "bedroom", "bathroom", "parking_space"}
