"""Tree fits and k-means: laws on small generated rows."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tabforge.operators import models as md
from tabforge.plans import modeling


def _points(n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = np.stack([rng.random(n), rng.integers(0, 9, n), rng.random(n) > 0.9], axis=1)
    return x, 10 * x[:, 0] + 5 * (x[:, 1] > 4) + rng.random(n)


def _matrix(spark, n=400):
    x, y = _points(n)
    rows = [(i, Vectors.dense(v), float(t), i % 4 + 1) for i, (v, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, ["id", "features", "label", "fold"])


def test_kmeans_reaches_the_same_fixed_point_for_any_partitions(spark):
    x, _ = _points(300)
    rows = spark.createDataFrame([tuple(map(float, v)) for v in x], ["a", "b", "c"])
    centres = md.kmeans_centres(rows.repartition(3), ["a", "b", "c"], 4)
    assert centres == md.kmeans_centres(rows.repartition(16), ["a", "b", "c"], 4)
    own = ((x[:, None] - np.array(centres)) ** 2).sum(axis=2).argmin(axis=1)
    for i, centre in enumerate(centres):
        assert x[own == i].mean(axis=0) == pytest.approx(centre, abs=1e-8)
    assert len(md.kmeans_centres(rows.limit(1), ["a", "b", "c"], 4)) == 1
    assert md.kmeans_centres(rows.limit(0), ["a", "b", "c"], 4) == []


def test_errors_by_segment(spark):
    rows = [("a", "Flat", 3.0, 100.0, 110.0), ("a", None, 3.0, 100.0, 70.0), (None, "Flat", None, 0.0, 5.0)]
    scored = spark.createDataFrame(rows, "loc string, title string, bedroom double, price double, prediction double")
    found = {(r.segment, r["value"]): (r.n, r.mean_price, r.rmse, r.bias) for r in modeling.segment_errors(scored).collect()}
    pair, last = (2, 100.0, pytest.approx(500 ** 0.5), -10.0), (1, 0.0, 5.0, 5.0)
    assert found == {("loc", "a"): pair, ("bedroom", "3.0"): pair, ("price_band", "20"): pair,
                     ("loc", None): last, ("bedroom", None): last, ("price_band", None): last,
                     ("title", None): (1, 100.0, 30.0, -30.0), ("title", "Flat"): (2, 50.0, pytest.approx(62.5 ** 0.5), 7.5)}


def test_segments_hold_the_errors_of_the_validation(spark, small_dir):
    segments = modeling.cv_error_by_segment(spark, small_dir).toPandas()
    folds = modeling.cv_score_engineered(spark, small_dir).where("fold > 0").toPandas()
    squares = (segments.n * segments.rmse ** 2).groupby(segments.segment).sum()
    assert squares.tolist() == pytest.approx([(folds.n * folds.rmse ** 2).sum()] * 4)
    assert set(segments.groupby("segment").n.sum()) == {folds.n.sum()} and (segments.rmse >= segments.bias.abs() - 1e-6).all()
