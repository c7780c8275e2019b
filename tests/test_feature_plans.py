"""Feature queries against their DuckDB reference SQL, on the small and the dirty tables."""

from __future__ import annotations

import pytest

from tabforge.plans import features as f
from tabforge.plans import features_sql as s
from tests.support import assert_matches_sql

NAMES = ["category_vocabulary", "ordinal_encode", "one_hot_encode", "rank_groups", "rank_encode",
         "weighted_one_hot", "cross_count_encode", "weighted_cross_sum", "target_encode",
         "standard_scale", "minmax_scale", "rank_product_features", "bucket_sum_features",
         "cross_key_means", "location_room_totals", "group_transform_sum",
         "location_mean_price", "preview_rows", "baseline_features"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    sql = getattr(s, name.upper() + "_SQL")
    assert_matches_sql(getattr(f, name)(spark, data_dir), data_dir, sql)
