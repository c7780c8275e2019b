"""Profiling queries against DuckDB reference SQL, and properties of the approximate ones."""

from __future__ import annotations

import duckdb
import pytest

from tabforge.plans import profiles as p
from tabforge.plans import profiles_sql as s
from tests.support import assert_matches_sql, duckdb_frame

NAMES = ["missing_ratio", "data_profile_report", "box_stats", "location_price_leaderboard",
         "price_outlier_report", "spelling_variant_report", "title_room_crosstab",
         "price_histogram", "missingness_profile", "mean_by_category", "mean_by_two_categories",
         "correlation_matrix", "violin_density", "scatter_bins", "unseen_category_report",
         "train_test_category_drift", "duplicate_listing_report",
         "price_per_bedroom_by_location"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    sql = getattr(s, name.upper() + "_SQL")
    assert_matches_sql(getattr(p, name)(spark, data_dir), data_dir, sql)
