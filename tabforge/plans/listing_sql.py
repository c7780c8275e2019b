"""Shared SQL building blocks for the DuckDB reference queries of the listing plans.

They state the same inputs as the Spark readers: missing tokens and NaN become NULL, training
listings appear once per id, and folds are contiguous in ascending id order.
"""

MISSING_LIST = "('', 'NA', 'NaN', 'nan', 'null', 'NULL', 'N/A', 'None')"


def _clean_str(c: str) -> str:
    return f"CASE WHEN {c} IN {MISSING_LIST} THEN NULL ELSE {c} END AS {c}"


def _clean_dbl(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


CLEAN_ATTRIBUTES = ", ".join([_clean_str("loc"), _clean_str("title"), _clean_dbl("bedroom"),
                              _clean_dbl("bathroom"), _clean_dbl("parking_space")])

# Common table expressions: ``train`` (one row per id), ``test`` and ``stacked`` (both, with split).
LISTING_CTES = f"""
train AS (
  SELECT DISTINCT id, {CLEAN_ATTRIBUTES}, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM house_train
), test AS (
  SELECT id, {CLEAN_ATTRIBUTES} FROM house_test
), stacked AS (
  SELECT id, 'train' AS split, loc, title, bedroom, bathroom, parking_space, price FROM train
  UNION ALL
  SELECT id, 'test' AS split, loc, title, bedroom, bathroom, parking_space, NULL::DOUBLE FROM test
), folded AS (
  SELECT *, ntile(5) OVER (ORDER BY id) AS fold FROM train
)"""
