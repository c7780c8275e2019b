"""The group-mean estimator and its k-fold and holdout validation.

The estimator predicts the label by the mean label of training rows sharing the key; rows whose
key is missing (any part NULL) or unseen get the overall training mean. It is simple enough to be
stated in SQL, which makes it the checkable stand-in for the tree models in fold, ensemble and
metric logic.

Fitting all k fold models costs one aggregation: per-(fold, key) cells of sum and count are reduced
to per-key totals, and each fold's out-of-fold statistics are ``total - own cell``. The fitted
state has ``k x keys`` rows and is broadcast after a size check.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.ordering import broadcast_if_small


def _key_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


@dataclass
class KFoldGroupMeans:
    """Fitted out-of-fold group means: ``state`` (fold, keys..., mean) and ``prior`` (fold, mean)."""

    keys: tuple[str, ...]
    k: int
    state: DataFrame | None
    prior: DataFrame

    def predict(self, rows: DataFrame, fold_col: str = "fold",
                prediction_col: str = "prediction") -> DataFrame:
        """Score rows with the model of the fold in ``fold_col``."""
        scored = rows.join(self.prior.withColumnRenamed("fold", fold_col), fold_col, "left")
        if self.state is not None:
            st = self.state.withColumnRenamed("fold", fold_col)
            st = st.select(fold_col, *[F.col(k).alias(f"_k_{k}") for k in self.keys],
                           F.col("mean").alias("_kmean"))
            cond = scored[fold_col] == st[fold_col]
            for k in self.keys:
                cond = cond & (scored[k] == st[f"_k_{k}"])
            scored = scored.join(st, cond, "left").drop(st[fold_col])
            pred = F.coalesce(F.col("_kmean"), F.col("_prior"))
            drop = ["_kmean", "_prior"] + [f"_k_{k}" for k in self.keys]
        else:
            pred = F.col("_prior")
            drop = ["_prior"]
        return scored.withColumn(prediction_col, pred).drop(*drop)

    def fold_average(self) -> tuple[DataFrame | None, DataFrame]:
        """Mean over the k fold models of the prediction for each seen key, and for missing or
        unseen keys. Scoring new rows with the ensemble then needs one join, not k."""
        prior_avg = self.prior.agg(F.avg("_prior").alias("_prior_avg"))
        if self.state is None:
            return None, prior_avg
        per_key = (self.state.join(self.prior, "fold")
                   .groupBy(*self.keys)
                   .agg(F.avg(F.coalesce(F.col("mean"), F.col("_prior"))).alias("_avg")))
        return per_key, prior_avg


def fit_kfold_group_means(rows: DataFrame, keys: Sequence[str], k: int, label: str = "price",
                          fold_col: str = "fold") -> KFoldGroupMeans:
    """Fit the k out-of-fold group-mean models of rows carrying a 1-based ``fold_col``."""
    keys = tuple(keys)
    totals = rows.groupBy(fold_col).agg(F.sum(label).alias("_s"), F.count(F.lit(1)).alias("_n"))
    # ``totals`` has one row per fold, so a window without a partition key is cheap here.
    all_s = F.sum("_s").over(Window.partitionBy())
    all_n = F.sum("_n").over(Window.partitionBy())
    prior = totals.select(F.col(fold_col).alias("fold"),
                          F.try_divide(all_s - F.col("_s"), all_n - F.col("_n")).alias("_prior"))
    prior = broadcast_if_small(prior)
    if not keys:
        return KFoldGroupMeans(keys, k, None, prior)

    keyed = rows.where(_key_present(keys))
    cells = keyed.groupBy(fold_col, *keys).agg(F.sum(label).alias("_cs"),
                                               F.count(F.lit(1)).alias("_cn"))
    per_key = cells.groupBy(*keys).agg(F.sum("_cs").alias("_ts"), F.sum("_cn").alias("_tn"))
    # One row per (fold, key): explode the fold numbers instead of a cross join.
    expanded = per_key.select(F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"), *keys,
                              "_ts", "_tn")
    state = (expanded.join(cells.withColumnRenamed(fold_col, "fold"), ["fold", *keys], "left")
             .select("fold", *keys,
                     F.try_divide(F.col("_ts") - F.coalesce(F.col("_cs"), F.lit(0.0)),
                                  F.col("_tn") - F.coalesce(F.col("_cn"), F.lit(0)))
                     .alias("mean")))
    return KFoldGroupMeans(keys, k, broadcast_if_small(state), prior)


@dataclass
class GroupMeans:
    """A single fitted group-mean model: ``state`` (keys..., mean) and the overall mean ``prior``."""

    keys: tuple[str, ...]
    state: DataFrame | None
    prior: float | None

    def predict(self, rows: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        scored = rows.withColumn("_prior", F.lit(self.prior).cast("double"))
        if self.state is not None:
            st = self.state.select(*[F.col(k).alias(f"_k_{k}") for k in self.keys],
                                   F.col("mean").alias("_kmean"))
            cond = F.lit(True)
            for k in self.keys:
                cond = cond & (scored[k] == st[f"_k_{k}"])
            scored = scored.join(st, cond, "left")
            pred = F.coalesce(F.col("_kmean"), F.col("_prior"))
            drop = ["_kmean", "_prior"] + [f"_k_{k}" for k in self.keys]
        else:
            pred, drop = F.col("_prior"), ["_prior"]
        return scored.withColumn(prediction_col, pred).drop(*drop)


def fit_group_means(rows: DataFrame, keys: Sequence[str], label: str = "price") -> GroupMeans:
    """Fit one group-mean model on all of ``rows``."""
    keys = tuple(keys)
    prior = rows.agg(F.avg(label)).first()[0]
    if not keys:
        return GroupMeans(keys, None, prior)
    state = (rows.where(_key_present(keys)).groupBy(*keys)
             .agg(F.avg(label).alias("mean")))
    return GroupMeans(keys, broadcast_if_small(state), prior)


def error_metrics(errors: DataFrame, group_cols: Sequence[str], label: str = "price",
                  prediction: str = "prediction", huber_deltas: Sequence[float] = (),
                  include: Sequence[str] = ("rmse",)) -> DataFrame:
    """Regression metrics per group in one aggregation: n, rmse, mae, mse, mape (a fraction over
    rows with a non-zero label, NULL if none) and Huber losses named ``huber_<delta digits>``."""
    e = F.col(label) - F.col(prediction)
    ae = F.abs(e)
    aggs = {"n": F.count(F.lit(1)),
            "rmse": F.sqrt(F.avg(e * e)),
            "mae": F.avg(ae),
            "mse": F.avg(e * e),
            "mape": F.avg(F.when(F.col(label) != 0, ae / F.abs(F.col(label))))}
    exprs = [F.count(F.lit(1)).alias("n")]
    exprs += [aggs[m].alias(m) for m in include if m != "n"]
    for d in huber_deltas:
        name = "huber_" + str(d).replace("0.", "0").replace(".", "")
        loss = F.when(ae <= d, e * e / 2).otherwise(F.lit(d) * (ae - F.lit(d / 2)))
        exprs.append(F.avg(loss).alias(name))
    return errors.groupBy(*group_cols).agg(*exprs)


def with_mean_row(per_fold: DataFrame, fold_col: str = "fold", n_col: str = "n",
                  value_cols: Sequence[str] = ("rmse",)) -> DataFrame:
    """Append the summary row ``fold = 0``: total n and the unweighted mean of each value over
    the folds (not a pooled value)."""
    summary = per_fold.agg(F.lit(0).alias(fold_col), F.sum(n_col).alias(n_col),
                           *[F.avg(c).alias(c) for c in value_cols])
    return per_fold.select(fold_col, n_col, *value_cols).unionByName(summary)
