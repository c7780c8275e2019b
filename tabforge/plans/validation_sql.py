"""DuckDB reference SQL for the validation queries (tables registered as views by name)."""

from tabforge.plans.listing_sql import LISTING_CTES

KFOLD_SPLIT_SQL = """
WITH ids AS (SELECT DISTINCT id FROM house_train)
SELECT id, ntile(5) OVER (ORDER BY id) AS fold,
       (row_number() OVER (ORDER BY id) - 1)::BIGINT AS position
FROM ids
"""

HOLDOUT_SPLIT_SQL = """
WITH ids AS (SELECT DISTINCT id FROM house_train),
ranked AS (
  SELECT id, (row_number() OVER (ORDER BY md5('0:' || id::VARCHAR), id) - 1)::BIGINT AS position,
         count(*) OVER () AS n
  FROM ids
)
SELECT id, CASE WHEN position < ceil(0.2 * n) THEN 'valid' ELSE 'fit' END AS part, position
FROM ranked
"""

# Out-of-fold location means: per-(fold, loc) cells subtracted from per-loc totals.
_OOF_LOC = """
cell AS (
  SELECT fold, loc, sum(price) AS s, count(*) AS n FROM folded WHERE loc IS NOT NULL
  GROUP BY fold, loc
), by_loc AS (
  SELECT f.fold, t.loc, (t.s - coalesce(c.s, 0)) / nullif(t.n - coalesce(c.n, 0), 0) AS m
  FROM (SELECT loc, sum(s) AS s, sum(n) AS n FROM cell GROUP BY loc) t
  CROSS JOIN (SELECT DISTINCT fold FROM folded) f
  LEFT JOIN cell c ON c.fold = f.fold AND c.loc = t.loc
), fold_tot AS (
  SELECT fold, sum(price) AS s, count(*) AS n FROM folded GROUP BY fold
), prior AS (
  SELECT fold, (sum(s) OVER () - s) / (sum(n) OVER () - n) AS m FROM fold_tot
), scored AS (
  SELECT t.id, t.fold, t.price, coalesce(l.m, p.m) AS prediction
  FROM folded t LEFT JOIN by_loc l ON t.fold = l.fold AND t.loc = l.loc
  JOIN prior p ON t.fold = p.fold
)"""

GROUP_MEAN_CV_SQL = f"""
WITH {LISTING_CTES}, {_OOF_LOC}, per_fold AS (
  SELECT fold, count(*)::BIGINT AS n, sqrt(avg(power(price - prediction, 2))) AS rmse
  FROM scored GROUP BY fold
)
SELECT fold::INT AS fold, n, rmse FROM per_fold
UNION ALL
SELECT 0, sum(n)::BIGINT, avg(rmse) FROM per_fold
"""

FOLD_ERROR_METRICS_SQL = f"""
WITH {LISTING_CTES}, {_OOF_LOC}
SELECT fold::INT AS fold, count(*)::BIGINT AS n,
       sqrt(avg(power(price - prediction, 2))) AS rmse,
       avg(abs(price - prediction)) AS mae,
       avg(power(price - prediction, 2)) AS mse,
       avg(CASE WHEN price <> 0 THEN abs(price - prediction) / abs(price) END) AS mape,
       avg(CASE WHEN abs(price - prediction) <= 0.5 THEN power(price - prediction, 2) / 2
                ELSE 0.5 * (abs(price - prediction) - 0.25) END) AS huber_05,
       avg(CASE WHEN abs(price - prediction) <= 0.9 THEN power(price - prediction, 2) / 2
                ELSE 0.9 * (abs(price - prediction) - 0.45) END) AS huber_09
FROM scored GROUP BY fold
"""

FOLD_TRAIN_PREDICTIONS_SQL = f"""
WITH {LISTING_CTES}, {_OOF_LOC}
SELECT t.id, f.fold::INT AS fold, (t.fold = f.fold) AS is_validation,
       coalesce(l.m, p.m) AS prediction
FROM folded t CROSS JOIN (SELECT DISTINCT fold FROM folded) f
LEFT JOIN by_loc l ON l.fold = f.fold AND l.loc = t.loc
JOIN prior p ON p.fold = f.fold
"""

GROUP_MEAN_KFOLD_SUBMISSION_SQL = f"""
WITH {LISTING_CTES}, {_OOF_LOC}
SELECT t.id, avg(coalesce(l.m, p.m)) AS price
FROM test t CROSS JOIN prior p
LEFT JOIN by_loc l ON l.fold = p.fold AND l.loc = t.loc
GROUP BY t.id
"""

GROUP_MEAN_HOLDOUT_SCORE_SQL = f"""
WITH {LISTING_CTES}, ranked AS (
  SELECT *, row_number() OVER (ORDER BY md5('0:' || id::VARCHAR), id) - 1 AS position,
         count(*) OVER () AS n_all
  FROM train
), parts AS (
  SELECT *, CASE WHEN position < ceil(0.2 * n_all) THEN 'valid' ELSE 'fit' END AS part FROM ranked
), model AS (
  SELECT loc, avg(price) AS m FROM parts WHERE part = 'fit' AND loc IS NOT NULL GROUP BY loc
), prior AS (
  SELECT avg(price) AS m FROM parts WHERE part = 'fit'
), scored AS (
  SELECT v.price, coalesce(model.m, prior.m) AS prediction
  FROM parts v CROSS JOIN prior LEFT JOIN model ON model.loc = v.loc
  WHERE v.part = 'valid'
)
SELECT (SELECT count(*) FROM parts WHERE part = 'fit')::BIGINT AS n_fit,
       count(*)::BIGINT AS n_valid,
       sqrt(avg(power(price - prediction, 2))) AS rmse,
       avg(abs(price - prediction)) AS mae
FROM scored
"""

OUT_OF_FOLD_TARGET_ENCODING_SQL = f"""
WITH {LISTING_CTES}, {_OOF_LOC}, full_model AS (
  SELECT loc, avg(price) AS m FROM train WHERE loc IS NOT NULL GROUP BY loc
)
SELECT t.id, 'train' AS split, t.fold::INT AS fold,
       CASE WHEN l.m > 0 THEN ln(l.m) END AS loc_te
FROM folded t LEFT JOIN by_loc l ON l.fold = t.fold AND l.loc = t.loc
UNION ALL
SELECT t.id, 'test', NULL::INT, CASE WHEN f.m > 0 THEN ln(f.m) END
FROM test t LEFT JOIN full_model f ON f.loc = t.loc
"""

COMPARE_GROUP_MEAN_MODELS_SQL = f"""
WITH {LISTING_CTES}, keyed AS (
  SELECT id, fold, price, 'loc' AS model, loc AS key FROM folded
  UNION ALL SELECT id, fold, price, 'title', title FROM folded
  UNION ALL SELECT id, fold, price, 'loc_title',
         CASE WHEN loc IS NOT NULL AND title IS NOT NULL THEN to_json([loc, title])::VARCHAR END
         FROM folded
  UNION ALL SELECT id, fold, price, 'global', NULL FROM folded
), cell AS (
  SELECT model, fold, key, sum(price) AS s, count(*) AS n FROM keyed WHERE key IS NOT NULL
  GROUP BY model, fold, key
), tot AS (
  SELECT model, key, sum(s) AS s, sum(n) AS n FROM cell GROUP BY model, key
), fold_tot AS (
  SELECT fold, sum(price) AS s, count(*) AS n FROM folded GROUP BY fold
), prior AS (
  SELECT fold, (sum(s) OVER () - s) / (sum(n) OVER () - n) AS m FROM fold_tot
), scored AS (
  SELECT k.model, k.fold, k.price,
         coalesce((t.s - c.s) / nullif(t.n - c.n, 0), p.m) AS prediction
  FROM keyed k JOIN prior p ON p.fold = k.fold
  LEFT JOIN tot t ON t.model = k.model AND t.key = k.key
  LEFT JOIN cell c ON c.model = k.model AND c.key = k.key AND c.fold = k.fold
), per_fold AS (
  SELECT model, fold, sqrt(avg(power(price - prediction, 2))) AS rmse FROM scored
  GROUP BY model, fold
), per_model AS (
  SELECT model, count(*)::INT AS folds, avg(rmse) AS mean_rmse FROM per_fold GROUP BY model
)
SELECT model, folds, mean_rmse, row_number() OVER (ORDER BY mean_rmse, model) = 1 AS best
FROM per_model
"""
