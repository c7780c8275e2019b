"""Comparable prices, spellings, CSV files, submissions and the linear model. Small tables are made up."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.operators.linear_model import fit_fold_lines
from tabforge.operators.ordering import running_totals, with_previous
from tabforge.operators.profiling import exact_quantiles
from tabforge.plans import comparables, comparables_sql, linear
from tabforge.sources import listings
from tests.support import assert_matches_sql, rows_of


@pytest.mark.parametrize("name", ["comparable_price_estimate", "canonical_listings"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(comparables, name)(spark, data_dir), data_dir,
                       getattr(comparables_sql, f"{name.upper()}_SQL"))


def test_listings_without_any_comparable(spark):
    schema = "id long, loc string, title string, bedroom double, price double"
    asked = spark.createDataFrame([(1, "a", "b", 2.0, None), (1, None, None, None, None)], schema)
    rows = comparables.comparable_prices(spark.createDataFrame([], schema), asked).collect()
    assert [tuple(r) for r in rows] == [(1, 4, 0, None, None, None)] * 2


def test_respelling_twice_changes_nothing(spark, odd_dir):
    once = comparables.canonical_listings(spark, odd_dir)
    assert rows_of(comparables.with_frequent_spellings(once).toPandas()) == rows_of(once.toPandas())
    forms = once.select("loc").distinct().groupBy(F.lower(F.trim("loc"))).count()
    assert forms.where("count > 1").count() == 0


def test_quantiles_of_a_hot_value(spark):
    rng = np.random.default_rng(1)
    groups = {"hot": [5.0] * 3000 + list(rng.normal(5, 2, 2000)), "one": [7.0], "two": [1.0, 2.0], None: [3.0, 3.0, 9.0]}
    rows = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double")
    for row in exact_quantiles(rows, "v", ["g"], [0.1, 0.5, 1.0]).collect():
        assert row.n == len(groups[row.g])
        assert [row.q0100, row.q0500, row.q1000] == pytest.approx(np.quantile(groups[row.g], [0.1, 0.5, 1.0]).tolist())


def test_running_totals_and_previous_rows_cross_partitions(spark):
    rows = spark.createDataFrame([("a" if i % 3 else None, i, i % 7) for i in range(400)], "g string, at long, n long").repartition(5)
    last: dict = {}
    total: dict = {}
    told = {r.at: r.before for r in running_totals(rows, "n", ["at"], ["g"]).collect()}
    seen = {r.at: r.previous and r.previous.at for r in with_previous(rows, ["at"], ["at"], ["g"]).collect()}
    for i in range(400):
        group = i % 3 > 0
        assert (told[i], seen[i]) == (total.get(group, 0), last.get(group))
        last[group], total[group] = i, total.get(group, 0) + i % 7


def least_squares(train: np.ndarray, own: np.ndarray) -> tuple:
    """Intercept, coefficients and error of the smallest solution on standardised columns, the label last."""
    with np.errstate(all="ignore"):
        mean = np.array([np.nanmean(c) if np.isfinite(c).any() else 0 for c in train.T[:-1]])
        scale = np.array([np.nanstd(c) if np.isfinite(c).any() else 0 for c in train.T[:-1]])
    flat = scale < 1e-12
    ready = lambda x: np.where(flat | np.isnan(x[:, :-1]), 0, (x[:, :-1] - mean) / np.where(flat, 1, scale))
    weights = np.linalg.lstsq(ready(train), train[:, -1] - train[:, -1].mean(), rcond=1e-8)[0]
    error = own[:, -1] - train[:, -1].mean() - ready(own) @ weights
    return train[:, -1].mean(), weights, np.sqrt((error ** 2).mean())


def test_lines_equal_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 6)) * [1, 50, 1, 1, 1, 9] + [0, 1000, 0, 0, 3, 1e6]
    x[:, 2], x[:, 3] = 4.2, 2 * x[:, 0] + 1
    x[:, 5] += 3 * x[:, 0] - x[:, 1] / 10
    x[rng.random(200) < 0.2, 1] = np.nan
    x[50:, 4] = np.nan
    fold = np.arange(200) // 50 + 1
    rows = spark.createDataFrame([(int(f), *[None if np.isnan(v) else float(v) for v in r]) for f, r in zip(fold, x)],
                                 "fold int, a double, b double, c double, d double, e double, price double")
    model = fit_fold_lines(rows, "abcde")
    scored = model.predict(rows).groupBy("fold").agg(F.sqrt(F.avg((F.col("price") - F.col("prediction")) ** 2))).collect()
    errors = dict(map(tuple, scored))
    for row in model.table(rows).collect():
        intercept, weights, error = least_squares(x[fold != row.fold], x[fold == row.fold])
        assert row.intercept == pytest.approx(intercept) and errors[row.fold] == pytest.approx(error)
        assert list(row)[2:] == pytest.approx(weights.tolist(), abs=1e-6)
