"""Ordinary least squares on standardised features, for all folds from one pass over the rows.

Everything that a fit needs is a sum of products of two columns: the label, the features with 0 for
missing values, and whether each is present. These sums are taken per fold; the sums behind a fold's
model are the total minus its own. Only they reach the driver, about 80 numbers a fold for 5 features.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Directions of the features that vary less than this, against the strongest one, have no coefficient.
SMALLEST_SHARE = 1e-10


@dataclass
class FoldLines:
    """Per fold: its intercept, and each feature's mean, deviation (1 for a constant) and coefficient."""

    features: tuple[str, ...]
    lines: dict[int, tuple[float, np.ndarray, np.ndarray, np.ndarray]]

    def table(self, rows: DataFrame, fold_col: str = "fold") -> DataFrame:
        """One row per fold with ``intercept`` and the coefficients under the features' names."""
        data = [(fold, line[0], *map(float, line[3])) for fold, line in self.lines.items()]
        schema = f"{fold_col} int, intercept double, " + ", ".join(f"`{f}` double" for f in self.features)
        return rows.sparkSession.createDataFrame(data, schema)

    def predict(self, rows: DataFrame, fold_col: str = "fold", prediction_col: str = "prediction") -> DataFrame:
        """Score each row with the model of the fold in ``fold_col``, which never saw it."""
        data = [(fold, intercept, means.tolist(), (coefficients / scales).tolist())
                for fold, (intercept, means, scales, coefficients) in self.lines.items()]
        lines = rows.sparkSession.createDataFrame(
            data, f"{fold_col} int, _intercept double, _means array<double>, _slopes array<double>")
        score = F.col("_intercept")
        for i, f in enumerate(self.features):
            score = score + F.coalesce((F.col(f) - F.get("_means", F.lit(i))) * F.get("_slopes", F.lit(i)), F.lit(0.0))
        # One row per fold.
        return rows.join(F.broadcast(lines), fold_col).withColumn(prediction_col, score).drop(
            "_intercept", "_means", "_slopes")


def _solved(sums: np.ndarray, constant: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Intercept, means, deviations and coefficients from the products of (1, label, present, values)."""
    k = len(constant)
    present, values = slice(2, 2 + k), slice(2 + k, 2 + 2 * k)
    n = np.maximum(1, sums[0, present])
    means = sums[0, values] / n
    scales = np.sqrt(np.maximum(0, np.diag(sums)[values] / n - means ** 2))
    flat = constant | (scales == 0)
    scales = np.where(flat, 1, scales)
    crossed = sums[values, present] * means
    products = (sums[values, values] - crossed - crossed.T + np.outer(means, means) * sums[present, present]) / np.outer(scales, scales)
    with_label = (sums[values, 1] - means * sums[present, 1]) / scales
    products[flat], products[:, flat], with_label[flat] = 0, 0, 0
    coefficients = np.linalg.pinv(products, rcond=SMALLEST_SHARE, hermitian=True) @ with_label
    return sums[0, 1] / sums[0, 0], means, scales, coefficients


def fit_fold_lines(rows: DataFrame, features: Sequence[str], label: str = "price", fold_col: str = "fold") -> FoldLines:
    """Fit each fold's model on the other folds.

    A feature is standardised by its values in those folds; missing values, and features that are
    constant or missing there, then count as 0. Among equally good solutions, the one with the
    smallest sum of squared coefficients counts.
    """
    features = tuple(features)
    centre = rows.agg(F.avg(label), *[F.avg(f) for f in features]).first()
    # Sums of squares lose digits far from 0, so all columns are moved to their means first.
    middle = [m or 0.0 for m in centre]
    columns = [F.lit(1.0), F.col(label) - middle[0], *[F.col(f).isNotNull().cast("double") for f in features],
               *[F.coalesce(F.col(f) - m, F.lit(0.0)) for f, m in zip(features, middle[1:], strict=True)]]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    found = rows.groupBy(fold_col).agg(
        F.array(*[F.sum(columns[i] * columns[j]) for i, j in pairs]).alias("sums"),
        F.array(*[F.min(f) for f in features]).alias("low"), F.array(*[F.max(f) for f in features]).alias("high")).collect()
    each = {}
    for row in found:
        sums = np.zeros((len(columns), len(columns)))
        for (i, j), total in zip(pairs, row["sums"], strict=True):
            sums[i, j] = sums[j, i] = total
        each[row[fold_col]] = sums
    lines = {}
    for own in found:
        others = [r for r in found if r is not own]
        ranges = [([r["low"][i] for r in others if r["low"][i] is not None], [r["high"][i] for r in others if r["high"][i] is not None])
                  for i in range(len(features))]
        constant = np.array([not low or min(low) == max(high) for low, high in ranges])
        intercept, means, scales, coefficients = _solved(sum(each[r[fold_col]] for r in others), constant)
        lines[own[fold_col]] = (float(intercept + middle[0]), means + middle[1:], scales, coefficients)
    return FoldLines(features, lines)
