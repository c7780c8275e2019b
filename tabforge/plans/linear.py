"""Cross-validation of a linear price model on standardised features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.group_mean import error_metrics, with_mean_row
from tabforge.operators.linear_model import fit_fold_lines
from tabforge.plans.features import target_encoded
from tabforge.plans.validation import folded_training

FEATURES = ("loc_te", "title_te", "bedroom_te", "bathroom", "parking_space")


def linear_model_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold: RMSE, intercept and coefficients of the model fitted on the other folds; fold 0 has their means."""
    train = folded_training(spark, data_dir)
    rows = target_encoded(train, train).select("id", "fold", "price", *FEATURES)
    model = fit_fold_lines(rows, FEATURES)
    per_fold = error_metrics(model.predict(rows), ["fold"]).join(F.broadcast(model.table(rows)), "fold")
    return with_mean_row(per_fold, value_cols=("rmse", "intercept", *FEATURES)).select(
        F.col("fold").cast("int"), F.col("n").cast("bigint"), "rmse", "intercept", *FEATURES)
