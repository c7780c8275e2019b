"""Model queries: boosted-tree cross-validation, fold ensembles, holdout scoring, importances,
early-stopping curves, a random forest and k-means.

Fitted fold models are kept for the life of the process, keyed by data folder, feature set,
preset and fold scheme, so queries that share models (scores, predictions, importances, curves)
fit them once.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators import models as md
from tabforge.operators import tree_fits as tf
from tabforge.operators.ordering import assign_holdout, assign_kfold
from tabforge.plans.features import ranked_rows
from tabforge.plans.recipe import ModelTable, baseline_table, model_table, sparse_engineered_table
from tabforge.plans.validation import submitted
from tabforge.session import stored
from tabforge.sources.listings import ROOMS, training_rows

K = 5
RATE043_DEPTH6 = tf.BoostingPreset("rate043_depth6", 0.043, 6, 1000)
RATE08_DEPTH9 = tf.BoostingPreset("rate08_depth9", 0.08, 9, 5000)
RATE30_DEPTH6 = tf.BoostingPreset("rate30_depth6", 0.3, 6, 100)
# Holdout scoring uses a leaf-limited, faster-learning preset with a patience of 100 rounds.
HOLDOUT_PRESET = tf.BoostingPreset("rate10_depth5", 0.1, 5, 1000, patience=100, min_rows=20)
NOTEBOOK_PRESETS = (RATE043_DEPTH6, RATE08_DEPTH9, RATE30_DEPTH6)
NOTEBOOK_FOLDS = {"baseline": 20, "engineered": 5}

_CACHE: dict = {}
_LOCK = threading.Lock()


def _memo(key, build):
    with _LOCK:
        if key in _CACHE:
            return _CACHE[key]
    value = build()
    with _LOCK:
        return _CACHE.setdefault(key, value)


def feature_table(spark: SparkSession, data_dir: str, feature_set: str) -> ModelTable:
    def build():
        if feature_set == "engineered":
            return model_table(spark, data_dir)
        table = baseline_table(spark, data_dir)
        return ModelTable(stored(table.rows, "baseline-features"), table.columns, table.features, [], [])
    return _memo(("table", data_dir, feature_set), build)


def assembled(spark: SparkSession, data_dir: str, feature_set: str) -> DataFrame:
    """All listings as (id, split, label, features), written once to the shared folder to cut the long
    feature lineage. Equal listings lie together, so that models look most of them up once."""
    def build():
        table = feature_table(spark, data_dir, feature_set)
        rows = md.fill_below_minimum(table.rows, table.columns).sortWithinPartitions("split", *table.columns)
        return stored(md.assemble(rows, table.columns, keep=["id", "split"]), f"{feature_set}-matrix")
    return _memo(("matrix", data_dir, feature_set), build)


def training_matrix(spark: SparkSession, data_dir: str, feature_set: str, k: int) -> DataFrame:
    def build():
        train = assembled(spark, data_dir, feature_set).where(F.col("split") == "train")
        return assign_kfold(train, k=k).persist(StorageLevel.MEMORY_AND_DISK)
    return _memo(("folded", data_dir, feature_set, k), build)


def test_matrix(spark: SparkSession, data_dir: str, feature_set: str) -> DataFrame:
    return assembled(spark, data_dir, feature_set).where(F.col("split") == "test")


def fold_fits(spark: SparkSession, data_dir: str, feature_set: str = "engineered",
              preset: tf.BoostingPreset = RATE043_DEPTH6, k: int = K) -> dict[int, tf.Fit]:
    return _memo(("fits", data_dir, feature_set, preset, k), lambda: tf.fit_folds(
        training_matrix(spark, data_dir, feature_set, k), preset, list(range(1, k + 1)),
        tables=feature_table(spark, data_dir, feature_set).tables))


def _own_predictions(matrix: DataFrame, models: dict) -> DataFrame:
    """``id``, ``fold``, ``label`` and ``prediction`` of every row, by the model that has its fold left out."""
    parts = [matrix.where(F.col("fold") == f).select(
        "id", F.lit(f).alias("fold"), "label", tf.prediction(m, F.col("features")).alias("prediction"))
        for f, m in models.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _cv_table(spark: SparkSession, matrix: DataFrame, models: dict) -> DataFrame:
    """RMSE of every fold under its own model, and their unweighted mean as fold 0."""
    errors = _own_predictions(matrix, models).select("fold", (F.col("label") - F.col("prediction")).alias("error"))
    per_fold = errors.groupBy("fold").agg(F.count("*").alias("n"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"))
    return _with_mean(per_fold)


def _with_mean(per_fold: DataFrame) -> DataFrame:
    return per_fold.unionByName(per_fold.agg(
        F.lit(0).alias("fold"), F.sum("n").alias("n"), F.avg("rmse").alias("rmse")))


def _boosted_cv(spark: SparkSession, data_dir: str, feature_set: str) -> DataFrame:
    """The validation RMSE of every fold's model at its best round, over all rows of the fold, and their mean."""
    return _with_mean(spark.createDataFrame(
        [(f, m.valid_rows, m.best_rmse) for f, m in fold_fits(spark, data_dir, feature_set).items() if m.valid_rows],
        "fold int, n bigint, rmse double"))


def cv_score_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold early-stopped validation RMSE on baseline features and their unweighted mean."""
    return _boosted_cv(spark, data_dir, "baseline")


def cv_score_engineered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold early-stopped validation RMSE on engineered features and their unweighted mean."""
    return _boosted_cv(spark, data_dir, "engineered")


def segment_errors(scored: DataFrame) -> DataFrame:
    """``n``, ``mean_price``, ``rmse`` and ``bias`` of predictions by location, title, bedrooms and price band.

    Every row counts once in each of the four segments; a missing value is a segment value of its own.
    A price band is a tenth of a decade, and missing for prices that aren't above 0.
    """
    band = F.when(F.col("price") > 0, F.floor(10 * F.log10("price")).cast("int"))
    values = {"loc": F.col("loc"), "title": F.col("title"), "bedroom": F.col("bedroom"), "price_band": band}
    segments = F.array(*[F.struct(F.lit(name).alias("segment"), value.cast("string").alias("value"))
                         for name, value in values.items()])
    error = F.col("prediction") - F.col("price")
    return scored.select("price", "prediction", F.inline(segments)).groupBy("segment", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias"))


def cv_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the price model errs: out-of-fold errors of the boosted trees on engineered features."""
    models = {f: m.trees for f, m in fold_fits(spark, data_dir, "engineered").items()}
    scored = _own_predictions(training_matrix(spark, data_dir, "engineered", K), models)
    return segment_errors(training_rows(spark, data_dir).join(scored.select("id", "prediction"), "id"))


def _fold_predictions(spark: SparkSession, data_dir: str, feature_set: str) -> DataFrame:
    test = test_matrix(spark, data_dir, feature_set)
    parts = [test.select("id", F.lit(f).alias("fold"), tf.prediction(m.trees, F.col("features")).alias("prediction"))
             for f, m in fold_fits(spark, data_dir, feature_set).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("id", F.col("fold").cast("int"), "prediction")


def kfold_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fold model's prediction for every test listing."""
    return _fold_predictions(spark, data_dir, "engineered")


def _ensemble(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("id").agg(F.avg("prediction").alias("price"))


def baseline_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test prices as the mean of the five baseline-feature fold models, as the submission file holds them."""
    return submitted(spark, data_dir, _ensemble(_fold_predictions(spark, data_dir, "baseline")))


def train_and_predict(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The full run: both CV scores are fitted (and cached for reporting), and test prices, the mean of
    the five engineered-feature fold models, are written as a submission below ``target``."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda name: fold_fits(spark, data_dir, name), ("baseline", "engineered")))
    return submitted(spark, data_dir, _ensemble(_fold_predictions(spark, data_dir, "engineered")), target)


def run_report(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Mean CV RMSE of baseline and engineered features, as the command line prints them."""
    out = {}
    for name in ("baseline", "engineered"):
        fits = fold_fits(spark, data_dir, name)
        out[name] = sum(f.best_rmse for f in fits.values()) / len(fits)
    return out


def _holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, tf.Fit]:
    def build():
        train = assembled(spark, data_dir, "engineered").where(F.col("split") == "train")
        parts = assign_holdout(train, valid_fraction=0.2, seed=0).withColumn(
            "fold", F.when(F.col("part") == "valid", 1).otherwise(2)).persist(StorageLevel.MEMORY_AND_DISK)
        return parts, tf.fit_folds(
            parts, HOLDOUT_PRESET, [1], tables=feature_table(spark, data_dir, "engineered").tables)[1]
    return _memo(("holdout", data_dir), build)


def holdout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE and MAE of the early-stopped model fitted on the 80% part."""
    parts, fit = _holdout(spark, data_dir)
    e = F.col("error")
    errors = parts.select("part", F.when(
        F.col("part") == "valid", F.col("label") - tf.prediction(fit.trees, F.col("features"))).alias("error"))
    return errors.agg(F.count_if(F.col("part") == "fit").alias("n_fit"), F.count_if(F.col("part") == "valid").alias("n_valid"),
                      F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"))


def holdout_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test prices from the holdout model (no refit on all rows); each id keeps its own."""
    _, fit = _holdout(spark, data_dir)
    test = test_matrix(spark, data_dir, "engineered")
    return test.select("id", tf.prediction(fit.trees, F.col("features")).alias("price"))


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test prices from one 1000-round model fitted on all training listings (baseline
    features, aligned to training order)."""
    def build():
        train = assembled(spark, data_dir, "baseline").where(F.col("split") == "train")
        return tf.fit_folds(train.withColumn("fold", F.lit(0)), RATE043_DEPTH6, [1])[1]
    fit = _memo(("batch", data_dir), build)
    return test_matrix(spark, data_dir, "baseline").select(
        "id", tf.prediction(fit.trees, F.col("features")).alias("price"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over the five fold models of importances scaled to sum to one."""
    table = feature_table(spark, data_dir, "engineered")
    per_model = [tf.importances(m.trees) for m in fold_fits(spark, data_dir, "engineered").values()]
    mean = (sum(per_model) / len(per_model)).tolist()
    named = [(name, share) for name, share in zip(table.features, mean) if name is not None]
    return spark.createDataFrame(named + [(name, 0.0) for name in table.repeated], "feature string, importance double")


def top_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most important engineered features, most important first."""
    imp = feature_importance(spark, data_dir)
    top = imp.orderBy(F.desc("importance"), F.asc("feature")).limit(20)
    # At most 20 rows: an unpartitioned window is fine here.
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))
    return top.select(rank.cast("int").alias("rank"), "feature", "importance")


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best round, stopping round and best validation RMSE of each fold."""
    fits = fold_fits(spark, data_dir, "engineered")
    rows = [(f, s.best_round, s.stopped_round, s.best_rmse) for f, s in fits.items()]
    return spark.createDataFrame(rows, "fold int, best_round int, stopped_round int, "
                                       "best_rmse double")


def best_iteration_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and metric, the best validation value over the rounds up to the stopping round
    and the first round reaching it."""
    rows = [(f, metric, float(curve.min()), int(curve.argmin()) + 1)
            for f, fit in fold_fits(spark, data_dir, "engineered").items() for metric, curve in fit.losses.items()]
    return spark.createDataFrame(rows, "fold int, metric string, best_value double, best_round int")


def random_forest_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold RMSE of a hundred-tree random forest (all features at each split)."""
    matrix = training_matrix(spark, data_dir, "engineered", K)
    return _cv_table(spark, matrix, tf.fit_forests(
        matrix, list(range(1, K + 1)), tables=feature_table(spark, data_dir, "engineered").tables))


KMEANS_FEATURES = ("map_loc_sum_weighted", "map_title_sum_weighted", *ROOMS)


def kmeans_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with the clustering features (missing set to 0), unscaled."""
    return ranked_rows(spark, data_dir).select(
        "id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in KMEANS_FEATURES])


def kmeans_cluster(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each listing's cluster among five, on rank sums and room counts."""
    rows = kmeans_rows(spark, data_dir)
    return rows.select("id", md.nearest_centre(
        KMEANS_FEATURES, md.kmeans_centres(rows, KMEANS_FEATURES, k)).alias("cluster"))


def kmeans_centroids(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The centroid table: one row per (cluster, feature)."""
    centres = md.kmeans_centres(kmeans_rows(spark, data_dir), KMEANS_FEATURES, k)
    rows = [(c, name, float(v)) for c, centre in enumerate(centres) for name, v in zip(KMEANS_FEATURES, centre)]
    return spark.createDataFrame(rows, "cluster int, feature string, value double")


def notebook_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean k-fold RMSE of three boosted-tree presets on baseline (20 folds) and engineered
    (5 folds) features, every preset on the same folds of a feature set."""
    groups = [(feature_set, k, preset) for feature_set, k in NOTEBOOK_FOLDS.items()
              for preset in NOTEBOOK_PRESETS]
    # The presets of a feature set fit side by side; each group bounds its own fold fits.
    with ThreadPoolExecutor(max_workers=len(NOTEBOOK_PRESETS)) as pool:
        fitted = list(pool.map(lambda g: fold_fits(spark, data_dir, g[0], g[2], g[1]), groups))
    rows = []
    for (feature_set, k, preset), fits in zip(groups, fitted):
        mean = sum(f.best_rmse for f in fits.values()) / k
        rows.append((preset.name, feature_set, k, sum(f.valid_rows for f in fits.values()), mean))
    return spark.createDataFrame(rows, "model string, feature_set string, folds int, "
                                       "valid_rows bigint, mean_rmse double")


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engineered features of training and test listings, those per category value in sparse form."""
    return sparse_engineered_table(spark, data_dir).rows


def engineered_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and name of every feature that ``engineered_features`` has in sparse form."""
    return sparse_engineered_table(spark, data_dir).names
