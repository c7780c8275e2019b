"""DuckDB reference SQL for the profiling queries with exact results."""

from tabforge.plans.listing_sql import LISTING_CTES, MISSING_LIST

MISSING_RATIO_SQL = f"""
WITH m AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE id IS NULL) AS id,
         count(*) FILTER (WHERE loc IS NULL OR loc IN {MISSING_LIST}) AS loc,
         count(*) FILTER (WHERE title IS NULL OR title IN {MISSING_LIST}) AS title,
         count(*) FILTER (WHERE bedroom IS NULL OR isnan(bedroom)) AS bedroom,
         count(*) FILTER (WHERE bathroom IS NULL OR isnan(bathroom)) AS bathroom,
         count(*) FILTER (WHERE parking_space IS NULL OR isnan(parking_space)) AS parking_space,
         count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price
  FROM house_train
), l AS (
  SELECT 'id' AS "column", id AS missing, n FROM m
  UNION ALL SELECT 'loc', loc, n FROM m UNION ALL SELECT 'title', title, n FROM m
  UNION ALL SELECT 'bedroom', bedroom, n FROM m UNION ALL SELECT 'bathroom', bathroom, n FROM m
  UNION ALL SELECT 'parking_space', parking_space, n FROM m
  UNION ALL SELECT 'price', price, n FROM m
)
SELECT "column", missing::BIGINT AS missing, missing / n AS ratio,
       row_number() OVER (ORDER BY missing / n DESC, "column")::INT AS position
FROM l
"""


def _profile(table: str, cols: list[tuple[str, str]]) -> str:
    parts = []
    for c, kind in cols:
        if kind == "s":
            miss = f"({c} IS NULL OR {c} IN {MISSING_LIST})"
            parts.append(f"""SELECT '{table}' AS table_name, '{c}' AS "column", count(*) AS rows,
              count(*) FILTER (WHERE {miss}) AS missing,
              count(DISTINCT CASE WHEN NOT {miss} THEN {c} END) AS "distinct",
              NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean_value
              FROM {table}""")
        else:
            miss = f"({c} IS NULL)" if kind == "i" else f"({c} IS NULL OR isnan({c}))"
            v = f"CASE WHEN NOT {miss} THEN {c} END"
            parts.append(f"""SELECT '{table}' AS table_name, '{c}' AS "column", count(*) AS rows,
              count(*) FILTER (WHERE {miss}) AS missing, count(DISTINCT {v}) AS "distinct",
              min({v})::DOUBLE AS min_value, max({v})::DOUBLE AS max_value,
              avg({v})::DOUBLE AS mean_value
              FROM {table}""")
    return "\nUNION ALL\n".join(parts)


_TRAIN_COLS = [("id", "i"), ("loc", "s"), ("title", "s"), ("bedroom", "d"), ("bathroom", "d"),
               ("parking_space", "d"), ("price", "d")]

DATA_PROFILE_REPORT_SQL = f"""
SELECT table_name, "column", rows::BIGINT AS rows, missing::BIGINT AS missing,
       "distinct"::BIGINT AS "distinct", min_value, max_value, mean_value
FROM (
{_profile("house_train", _TRAIN_COLS)}
UNION ALL
{_profile("house_test", _TRAIN_COLS[:-1])}
)
"""

_BOX_LONG = """
vals AS (
  SELECT 'price' AS "column", price AS value FROM train WHERE price IS NOT NULL
  UNION ALL SELECT 'bedroom', bedroom FROM train WHERE bedroom IS NOT NULL
  UNION ALL SELECT 'bathroom', bathroom FROM train WHERE bathroom IS NOT NULL
  UNION ALL SELECT 'parking_space', parking_space FROM train WHERE parking_space IS NOT NULL
)"""

BOX_STATS_SQL = f"""
WITH {LISTING_CTES}, {_BOX_LONG}, q AS (
  SELECT "column", count(*)::BIGINT AS n, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM vals GROUP BY "column"
), w AS (
  SELECT q.*, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM q JOIN vals USING ("column") GROUP BY ALL
)
SELECT w."column", n, q1, median, q3, whisker_low, whisker_high,
       count(*) FILTER (WHERE value < whisker_low OR value > whisker_high)::BIGINT AS outliers
FROM w JOIN vals USING ("column") GROUP BY ALL
"""

LOCATION_PRICE_LEADERBOARD_SQL = f"""
WITH {LISTING_CTES}, s AS (
  SELECT loc, count(*)::BIGINT AS listings, avg(price) AS mean_price,
         quantile_cont(price, 0.5) AS median_price
  FROM train WHERE loc IS NOT NULL GROUP BY loc
)
SELECT row_number() OVER (ORDER BY median_price DESC, loc)::INT AS rank, loc, listings,
       mean_price, median_price
FROM s
"""

PRICE_OUTLIER_REPORT_SQL = f"""
WITH {LISTING_CTES}, q AS (
  SELECT loc, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
  FROM train WHERE loc IS NOT NULL GROUP BY loc
)
SELECT id, loc, price, q1, q3,
       CASE WHEN price < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS direction
FROM train JOIN q USING (loc)
WHERE price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)
"""

SPELLING_VARIANT_REPORT_SQL = f"""
WITH {LISTING_CTES}, vals AS (
  SELECT 'loc' AS "column", loc AS value FROM stacked WHERE loc IS NOT NULL
  UNION ALL SELECT 'title', title FROM stacked WHERE title IS NOT NULL
), counts AS (
  SELECT "column", value, lower(trim(value, ' ')) AS canonical, count(*)::BIGINT AS rows
  FROM vals GROUP BY ALL
)
SELECT "column", canonical, value, rows FROM counts
WHERE ("column", canonical) IN (
  SELECT ("column", canonical) FROM counts GROUP BY ALL HAVING count(*) >= 2)
"""

TITLE_ROOM_CROSSTAB_SQL = f"""
WITH {LISTING_CTES}
SELECT title, bedroom, count(*)::BIGINT AS listings FROM train GROUP BY ALL
"""

_HIST = """
q AS (
  SELECT cohort, count(*) AS n, min(price) AS lo, max(price) AS hi,
         quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS iqr
  FROM vals GROUP BY cohort
), w AS (
  SELECT *, (hi - lo) / (log2(n) + 1) AS sturges, 2 * iqr * pow(n, -1.0 / 3.0) AS fd FROM q
), b AS (
  SELECT cohort, lo, hi,
         CASE WHEN hi = lo THEN 1
              ELSE greatest(1, ceil((hi - lo) / CASE WHEN iqr = 0 THEN sturges
                                                      ELSE least(sturges, fd) END)) END::INT AS b
  FROM w
), grid AS (
  SELECT cohort, lo, hi, b, unnest(range(1, b + 1)) AS bin FROM b
), counts AS (
  SELECT v.cohort, CASE WHEN hi = lo THEN 1
                        ELSE least(b.b, floor((v.price - lo) / ((hi - lo) / b.b))::INT + 1) END
                   AS bin, count(*) AS c
  FROM vals v JOIN b USING (cohort) GROUP BY ALL
), hist AS (
  SELECT g.cohort, g.bin::INT AS bin, lo + (g.bin - 1) * ((hi - lo) / b) AS lower,
         lo + g.bin * ((hi - lo) / b) AS upper, coalesce(c.c, 0)::BIGINT AS count
  FROM grid g LEFT JOIN counts c ON c.cohort = g.cohort AND c.bin = g.bin
)"""

PRICE_HISTOGRAM_SQL = f"""
WITH {LISTING_CTES}, vals AS (SELECT 1 AS cohort, price FROM train), {_HIST}
SELECT bin, lower, upper, count FROM hist
"""

MISSINGNESS_PROFILE_SQL = f"""
WITH {LISTING_CTES}, vals AS (
  SELECT 'loc_and_title_missing' AS cohort, price FROM train
    WHERE loc IS NULL AND title IS NULL
  UNION ALL SELECT 'title_missing', price FROM train WHERE title IS NULL
  UNION ALL SELECT 'loc_missing', price FROM train WHERE loc IS NULL
  UNION ALL SELECT 'title_present', price FROM train WHERE title IS NOT NULL
  UNION ALL SELECT 'loc_present', price FROM train WHERE loc IS NOT NULL
), {_HIST}
SELECT cohort, bin, lower, upper, count FROM hist
"""

MEAN_BY_CATEGORY_SQL = f"""
WITH {LISTING_CTES}, vals AS (
  SELECT 'bedroom' AS "column", bedroom::VARCHAR AS value, price FROM train
    WHERE bedroom IS NOT NULL
  UNION ALL SELECT 'bathroom', bathroom::VARCHAR, price FROM train WHERE bathroom IS NOT NULL
  UNION ALL SELECT 'parking_space', parking_space::VARCHAR, price FROM train
    WHERE parking_space IS NOT NULL
  UNION ALL SELECT 'title', title, price FROM train WHERE title IS NOT NULL
), s AS (
  SELECT "column", value, count(*)::BIGINT AS n, avg(price) AS mean_price,
         stddev_samp(price) AS std
  FROM vals GROUP BY ALL
)
SELECT "column", value, n, mean_price, std, mean_price - 1.96 * std / sqrt(n) AS ci_low,
       mean_price + 1.96 * std / sqrt(n) AS ci_high
FROM s
"""

MEAN_BY_TWO_CATEGORIES_SQL = f"""
WITH {LISTING_CTES}
SELECT title, bedroom, count(*)::BIGINT AS n, avg(price) AS mean_price
FROM train WHERE title IS NOT NULL AND bedroom IS NOT NULL GROUP BY ALL
"""

CORRELATION_MATRIX_SQL = f"""
WITH {LISTING_CTES}, l AS (
  SELECT id, 'bedroom' AS c, bedroom AS v FROM train
  UNION ALL SELECT id, 'bathroom', bathroom FROM train
  UNION ALL SELECT id, 'parking_space', parking_space FROM train
  UNION ALL SELECT id, 'price', price FROM train
), p AS (
  SELECT a.c AS col_a, b.c AS col_b, count(*) FILTER (WHERE a.v IS NOT NULL AND b.v IS NOT NULL)
           AS n,
         regr_sxy(b.v, a.v) AS sxy, regr_sxx(b.v, a.v) AS sxx, regr_syy(b.v, a.v) AS syy
  FROM l a JOIN l b ON a.id = b.id GROUP BY ALL
)
SELECT col_a, col_b, n::BIGINT AS n,
       CASE WHEN n >= 2 AND sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS corr
FROM p
"""

VIOLIN_DENSITY_SQL = f"""
WITH {LISTING_CTES}, v AS (
  SELECT title, price FROM train WHERE title IS NOT NULL
), s AS (
  SELECT title, count(*) AS n, stddev_samp(price) AS sd, min(price) AS lo, max(price) AS hi
  FROM v GROUP BY title HAVING count(*) >= 2 AND stddev_samp(price) > 0
), g AS (
  SELECT title, n, sd * pow(n, -0.2) AS h, lo, hi, unnest(range(0, 100)) AS point FROM s
), grid AS (
  SELECT title, n, h, point,
         (lo - 2 * h) + point * ((hi - lo + 4 * h) / 99) AS gv FROM g
)
SELECT grid.title, point::INT AS point, gv AS price,
       sum(exp(-pow((gv - v.price) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM grid JOIN v USING (title) GROUP BY grid.title, point, gv, n, h
"""

SCATTER_BINS_SQL = f"""
WITH {LISTING_CTES}
SELECT title, bedroom, floor(10 * log10(price))::INT AS price_band, count(*)::BIGINT AS count
FROM train WHERE bedroom IS NOT NULL AND price > 0 GROUP BY ALL
"""

UNSEEN_CATEGORY_REPORT_SQL = f"""
WITH {LISTING_CTES}, t AS (
  SELECT 'loc' AS "column", loc AS value FROM test WHERE loc IS NOT NULL
  UNION ALL SELECT 'title', title FROM test WHERE title IS NOT NULL
), tr AS (
  SELECT 'loc' AS "column", loc AS value FROM train
  UNION ALL SELECT 'title', title FROM train
)
SELECT "column", value, count(*)::BIGINT AS test_rows FROM t
WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr."column" = t."column" AND tr.value = t.value)
GROUP BY ALL
"""

TRAIN_TEST_CATEGORY_DRIFT_SQL = f"""
WITH {LISTING_CTES}, l AS (
  SELECT split, 'loc' AS "column", loc AS value FROM stacked
  UNION ALL SELECT split, 'title', title FROM stacked
), c AS (
  SELECT "column", value, count(*) FILTER (WHERE split = 'train') AS train_rows,
         count(*) FILTER (WHERE split = 'test') AS test_rows
  FROM l GROUP BY ALL
), s AS (
  SELECT *, train_rows / sum(train_rows) OVER (PARTITION BY "column") AS train_share,
         test_rows / sum(test_rows) OVER (PARTITION BY "column") AS test_share
  FROM c
)
SELECT "column", value, train_rows::BIGINT AS train_rows, test_rows::BIGINT AS test_rows,
       train_share, test_share, test_share - train_share AS share_diff
FROM s
"""

DUPLICATE_LISTING_REPORT_SQL = """
WITH v AS (
  SELECT id, loc, title, bedroom, bathroom, parking_space, price, count(*) AS c
  FROM house_train GROUP BY ALL
)
SELECT id, sum(c)::BIGINT AS copies, count(*) = 1 AS identical
FROM v GROUP BY id HAVING sum(c) > 1
"""

PRICE_PER_BEDROOM_BY_LOCATION_SQL = f"""
WITH {LISTING_CTES}
SELECT loc, count(*)::BIGINT AS listings, avg(price / bedroom) AS mean_price_per_bedroom,
       quantile_cont(price / bedroom, 0.5) AS median_price_per_bedroom
FROM train WHERE loc IS NOT NULL AND bedroom > 0 GROUP BY loc
"""
