"""DuckDB reference SQL for the feature queries (tables registered as views by name)."""

from tabforge.plans.listing_sql import LISTING_CTES

_LONG = """
long AS (
  SELECT id, 'loc' AS "column", NULL::DOUBLE AS num, loc AS value FROM stacked
  UNION ALL SELECT id, 'title', NULL::DOUBLE, title FROM stacked
  UNION ALL SELECT id, 'bedroom', bedroom, bedroom::VARCHAR FROM stacked
  UNION ALL SELECT id, 'bathroom', bathroom, bathroom::VARCHAR FROM stacked
  UNION ALL SELECT id, 'parking_space', parking_space, parking_space::VARCHAR FROM stacked
)"""

CATEGORY_VOCABULARY_SQL = f"""
WITH {LISTING_CTES}, {_LONG}, levels AS (
  SELECT "column", num, value, count(*) AS rows FROM long GROUP BY ALL
)
SELECT "column", coalesce(value, 'nan') AS value,
       (row_number() OVER (PARTITION BY "column" ORDER BY value IS NULL, num, value) - 1)::INT
         AS position,
       "column" || '_' || coalesce(value, 'nan') AS feature, rows::BIGINT AS rows
FROM levels
"""

ORDINAL_ENCODE_SQL = f"""
WITH {LISTING_CTES},
lc AS (SELECT loc, (row_number() OVER (ORDER BY loc) - 1)::INT AS c
       FROM (SELECT DISTINCT loc FROM train WHERE loc IS NOT NULL)),
tc AS (SELECT title, (row_number() OVER (ORDER BY title) - 1)::INT AS c
       FROM (SELECT DISTINCT title FROM train WHERE title IS NOT NULL))
SELECT s.id, s.split, lc.c AS loc_code, tc.c AS title_code
FROM stacked s LEFT JOIN lc ON lc.loc = s.loc LEFT JOIN tc ON tc.title = s.title
"""

ONE_HOT_ENCODE_SQL = f"""
WITH {LISTING_CTES}, {_LONG}
SELECT id, "column", "column" || '_' || coalesce(value, 'nan') AS feature, 1.0::DOUBLE AS value
FROM long
"""

_RANKS = """
totals AS (
  SELECT 'loc' AS "column", loc AS value, coalesce(sum(bedroom), 0) AS bedroom,
         coalesce(sum(bathroom), 0) AS bathroom, coalesce(sum(parking_space), 0) AS parking_space
  FROM stacked WHERE loc IS NOT NULL GROUP BY loc
  UNION ALL
  SELECT 'title', title, coalesce(sum(bedroom), 0), coalesce(sum(bathroom), 0),
         coalesce(sum(parking_space), 0)
  FROM stacked WHERE title IS NOT NULL GROUP BY title
), measures AS (
  SELECT "column", value, 'bedroom' AS measure, bedroom::DOUBLE AS total FROM totals
  UNION ALL SELECT "column", value, 'bathroom', bathroom::DOUBLE FROM totals
  UNION ALL SELECT "column", value, 'parking_space', parking_space::DOUBLE FROM totals
), ranks AS (
  SELECT "column", value, measure, total,
         (row_number() OVER (PARTITION BY "column", measure ORDER BY total DESC, value) - 1)::INT
           AS rank
  FROM measures
), lr AS (
  SELECT value AS loc,
         max(rank) FILTER (WHERE measure = 'bedroom') AS map_loc_bedroom,
         max(rank) FILTER (WHERE measure = 'bathroom') AS map_loc_bathroom,
         max(rank) FILTER (WHERE measure = 'parking_space') AS map_loc_parking_space
  FROM ranks WHERE "column" = 'loc' GROUP BY value
), tr AS (
  SELECT value AS title,
         max(rank) FILTER (WHERE measure = 'bedroom') AS map_title_bedroom,
         max(rank) FILTER (WHERE measure = 'bathroom') AS map_title_bathroom,
         max(rank) FILTER (WHERE measure = 'parking_space') AS map_title_parking_space
  FROM ranks WHERE "column" = 'title' GROUP BY value
), ranked AS (
  SELECT s.*, map_loc_bedroom, map_loc_bathroom, map_loc_parking_space,
         (coalesce(map_loc_bedroom, 0) + coalesce(map_loc_bathroom, 0)
          + coalesce(map_loc_parking_space, 0))::INT AS map_loc_sum_weighted,
         map_title_bedroom, map_title_bathroom, map_title_parking_space,
         (coalesce(map_title_bedroom, 0) + coalesce(map_title_bathroom, 0)
          + coalesce(map_title_parking_space, 0))::INT AS map_title_sum_weighted
  FROM stacked s LEFT JOIN lr ON lr.loc = s.loc LEFT JOIN tr ON tr.title = s.title
)"""

RANK_GROUPS_SQL = f"""
WITH {LISTING_CTES}, {_RANKS}
SELECT "column", value, measure, total, rank FROM ranks
"""

RANK_ENCODE_SQL = f"""
WITH {LISTING_CTES}, {_RANKS}
SELECT id, split, map_loc_bedroom, map_loc_bathroom, map_loc_parking_space, map_loc_sum_weighted,
       map_title_bedroom, map_title_bathroom, map_title_parking_space, map_title_sum_weighted
FROM ranked
"""

WEIGHTED_ONE_HOT_SQL = f"""
WITH {LISTING_CTES}, {_RANKS}
SELECT id, 'loc' AS "column", 'loc_' || coalesce(loc, 'nan') AS feature,
       CASE WHEN loc IS NULL THEN 1.0 ELSE map_loc_sum_weighted END::DOUBLE AS value
FROM ranked
UNION ALL
SELECT id, 'title', 'title_' || coalesce(title, 'nan'), 1.0::DOUBLE FROM ranked
"""

CROSS_COUNT_ENCODE_SQL = f"""
WITH {LISTING_CTES}, pairs AS (
  SELECT 'loc' AS a_column, loc AS a_value, 'title_' || coalesce(title, 'nan') AS feature
  FROM stacked
  UNION ALL SELECT 'loc', loc, 'bedroom_' || coalesce(bedroom::VARCHAR, 'nan') FROM stacked
  UNION ALL SELECT 'loc', loc, 'bathroom_' || coalesce(bathroom::VARCHAR, 'nan') FROM stacked
  UNION ALL SELECT 'loc', loc, 'parking_space_' || coalesce(parking_space::VARCHAR, 'nan')
            FROM stacked
  UNION ALL SELECT 'title', title, 'bedroom_' || coalesce(bedroom::VARCHAR, 'nan') FROM stacked
  UNION ALL SELECT 'title', title, 'bathroom_' || coalesce(bathroom::VARCHAR, 'nan') FROM stacked
  UNION ALL SELECT 'title', title, 'parking_space_' || coalesce(parking_space::VARCHAR, 'nan')
            FROM stacked
)
SELECT a_column, a_value, feature, feature || '_' || a_column || '_sum' AS name,
       count(*)::BIGINT AS count
FROM pairs WHERE a_value IS NOT NULL GROUP BY a_column, a_value, feature
"""

WEIGHTED_CROSS_SUM_SQL = f"""
WITH {LISTING_CTES}, {_RANKS}
SELECT title, 'loc_' || coalesce(loc, 'nan') AS feature, count(*)::BIGINT AS rows,
       sum(CASE WHEN loc IS NULL THEN 1.0 ELSE map_loc_sum_weighted END)::DOUBLE AS weighted_sum
FROM ranked WHERE title IS NOT NULL GROUP BY ALL
"""

TARGET_ENCODE_SQL = f"""
WITH {LISTING_CTES},
le AS (SELECT loc, avg(price) AS m FROM train WHERE loc IS NOT NULL GROUP BY loc),
te AS (SELECT title, avg(price) AS m FROM train WHERE title IS NOT NULL GROUP BY title),
be AS (SELECT bedroom, avg(price) AS m FROM train WHERE bedroom IS NOT NULL GROUP BY bedroom)
SELECT s.id, s.split,
       CASE WHEN le.m > 0 THEN ln(le.m) END AS loc_te,
       CASE WHEN te.m > 0 THEN ln(te.m) END AS title_te,
       CASE WHEN be.m > 0 THEN ln(be.m) END AS bedroom_te
FROM stacked s LEFT JOIN le ON le.loc = s.loc LEFT JOIN te ON te.title = s.title
LEFT JOIN be ON be.bedroom = s.bedroom
"""

STANDARD_SCALE_SQL = f"""
WITH {LISTING_CTES}, st AS (
  SELECT avg(bedroom) AS mb, stddev_pop(bedroom) AS sb, avg(bathroom) AS ma,
         stddev_pop(bathroom) AS sa, avg(parking_space) AS mp, stddev_pop(parking_space) AS sp
  FROM train
)
SELECT id, split,
       CASE WHEN bedroom IS NULL THEN NULL WHEN sb = 0 THEN 0.0 ELSE (bedroom - mb) / sb END
         AS bedroom,
       CASE WHEN bathroom IS NULL THEN NULL WHEN sa = 0 THEN 0.0 ELSE (bathroom - ma) / sa END
         AS bathroom,
       CASE WHEN parking_space IS NULL THEN NULL WHEN sp = 0 THEN 0.0
            ELSE (parking_space - mp) / sp END AS parking_space
FROM stacked, st
"""

MINMAX_SCALE_SQL = f"""
WITH {LISTING_CTES}, st AS (
  SELECT min(bedroom) AS lb, max(bedroom) AS hb, min(bathroom) AS la, max(bathroom) AS ha,
         min(parking_space) AS lp, max(parking_space) AS hp
  FROM train
)
SELECT id, split,
       CASE WHEN bedroom IS NULL THEN NULL WHEN hb = lb THEN 0.0
            ELSE (bedroom - lb) / (hb - lb) END AS bedroom,
       CASE WHEN bathroom IS NULL THEN NULL WHEN ha = la THEN 0.0
            ELSE (bathroom - la) / (ha - la) END AS bathroom,
       CASE WHEN parking_space IS NULL THEN NULL WHEN hp = lp THEN 0.0
            ELSE (parking_space - lp) / (hp - lp) END AS parking_space
FROM stacked, st
"""

_PRODUCTS = """
products AS (
  SELECT *,
         ln(1 + map_loc_bedroom::DOUBLE * map_loc_bathroom * map_loc_parking_space)
           AS N_loc_weighted,
         ln(1 + map_title_bedroom::DOUBLE * map_title_bathroom * map_title_parking_space)
           AS N_title_weighted,
         floor(floor(map_loc_sum_weighted / 3) * map_title_sum_weighted / 3)
           * bedroom * bathroom * parking_space AS N_Unweighted
  FROM ranked
)"""

RANK_PRODUCT_FEATURES_SQL = f"""
WITH {LISTING_CTES}, {_RANKS}, {_PRODUCTS}
SELECT id, split, N_loc_weighted, N_title_weighted, N_Unweighted::DOUBLE AS N_Unweighted
FROM products
"""

BUCKET_SUM_FEATURES_SQL = f"""
WITH {LISTING_CTES}, {_RANKS}, {_PRODUCTS}, checks AS (
  SELECT *, CASE WHEN bedroom < 3 THEN 1 ELSE 2 END AS bedroom_check,
         CASE WHEN bathroom < 3 THEN 1 ELSE 2 END AS bathroom_check,
         CASE WHEN parking_space < 3 THEN 1 ELSE 2 END AS parking_space_check
  FROM products
), sums AS (
  SELECT *, (map_loc_sum_weighted + map_title_sum_weighted + bedroom_check + bathroom_check
             + parking_space_check)::BIGINT AS sum_weighted
  FROM checks
)
SELECT id, split, bedroom_check::INT AS bedroom_check, bathroom_check::INT AS bathroom_check,
       parking_space_check::INT AS parking_space_check, sum_weighted,
       sum_weighted / 5.0 AS mean_weighted,
       N_loc_weighted * N_title_weighted * bedroom_check * bathroom_check * parking_space_check
         AS N_log_weighted,
       CASE WHEN sum_weighted * (sum_weighted / 5.0) > 0
            THEN ln(sum_weighted * (sum_weighted / 5.0)) END AS N_weighted
FROM sums
"""

CROSS_KEY_MEANS_SQL = f"""
WITH {LISTING_CTES}, keyed AS (
  SELECT *, loc || '_' || title AS loc_title FROM stacked
), means AS (
  SELECT loc_title, avg(bedroom) AS bedroom_mean, avg(bathroom) AS bathroom_mean,
         avg(parking_space) AS parking_space_mean
  FROM keyed WHERE loc_title IS NOT NULL GROUP BY loc_title
)
SELECT k.id, k.split, k.loc_title, m.bedroom_mean, m.bathroom_mean, m.parking_space_mean
FROM keyed k LEFT JOIN means m ON m.loc_title = k.loc_title
"""

_LOC_TOTALS = """
loc_totals AS (
  SELECT loc, count(*)::BIGINT AS listings,
         coalesce(sum(bedroom), 0)::DOUBLE AS bedroom_total,
         coalesce(sum(bathroom), 0)::DOUBLE AS bathroom_total,
         coalesce(sum(parking_space), 0)::DOUBLE AS parking_space_total
  FROM stacked WHERE loc IS NOT NULL GROUP BY loc
)"""

LOCATION_ROOM_TOTALS_SQL = f"""
WITH {LISTING_CTES}, {_LOC_TOTALS}
SELECT loc, listings, bedroom_total, bathroom_total, parking_space_total FROM loc_totals
"""

GROUP_TRANSFORM_SUM_SQL = f"""
WITH {LISTING_CTES}, {_LOC_TOTALS}
SELECT s.id, s.split, t.bedroom_total AS loc_bedroom_sum, t.bathroom_total AS loc_bathroom_sum,
       t.parking_space_total AS loc_parking_space_sum
FROM stacked s LEFT JOIN loc_totals t ON t.loc = s.loc
"""

LOCATION_MEAN_PRICE_SQL = f"""
WITH {LISTING_CTES}
SELECT loc, count(*)::BIGINT AS listings, avg(price) AS mean_price,
       CASE WHEN avg(price) > 0 THEN ln(avg(price)) END AS ln_mean_price
FROM train WHERE loc IS NOT NULL GROUP BY loc
"""

PREVIEW_ROWS_SQL = f"""
WITH {LISTING_CTES}
SELECT (row_number() OVER (ORDER BY id))::INT AS position, id, loc, title, bedroom, bathroom,
       parking_space, price
FROM train ORDER BY id LIMIT 5
"""

BASELINE_FEATURES_SQL = f"""
WITH {LISTING_CTES},
lc AS (SELECT loc, row_number() OVER (ORDER BY loc) - 1 AS c
       FROM (SELECT DISTINCT loc FROM train WHERE loc IS NOT NULL)),
tc AS (SELECT title, row_number() OVER (ORDER BY title) - 1 AS c
       FROM (SELECT DISTINCT title FROM train WHERE title IS NOT NULL))
SELECT s.id, s.split, coalesce(lc.c, 0)::DOUBLE AS loc, coalesce(tc.c, 0)::DOUBLE AS title,
       coalesce(bedroom, 0)::DOUBLE AS bedroom, coalesce(bathroom, 0)::DOUBLE AS bathroom,
       coalesce(parking_space, 0)::DOUBLE AS parking_space, price
FROM stacked s LEFT JOIN lc ON lc.loc = s.loc LEFT JOIN tc ON tc.title = s.title
"""
