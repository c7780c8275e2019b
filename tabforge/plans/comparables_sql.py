"""DuckDB reference SQL for the comparable-price and spelling queries."""

from tabforge.plans.listing_sql import LISTING_CTES

COMPARABLE_PRICE_ESTIMATE_SQL = f"""
WITH {LISTING_CTES},
figures AS (
  SELECT CASE GROUPING(loc, title, bedroom) WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 3 THEN 3 ELSE 4 END AS level,
         loc, title, bedroom, count(*) AS comparables, quantile_cont(price, 0.25) AS q1,
         quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
  FROM train GROUP BY GROUPING SETS ((loc, title, bedroom), (loc, title), (loc), ())
), found AS (
  SELECT s.id, f.* FROM test s JOIN figures f ON f.level = 1 AND f.loc = s.loc AND f.title = s.title AND f.bedroom = s.bedroom
  UNION ALL SELECT s.id, f.* FROM test s JOIN figures f ON f.level = 2 AND f.loc = s.loc AND f.title = s.title
  UNION ALL SELECT s.id, f.* FROM test s JOIN figures f ON f.level = 3 AND f.loc = s.loc
  UNION ALL SELECT s.id, f.* FROM test s JOIN figures f ON f.level = 4
)
SELECT id, level::INT AS level, comparables, q1, median, q3 FROM found WHERE comparables >= 5 OR level = 4
QUALIFY row_number() OVER (PARTITION BY id ORDER BY level) = 1
"""

CANONICAL_LISTINGS_SQL = f"""
WITH {LISTING_CTES},
counted AS (
  SELECT 'loc' AS col, loc AS value, count(*) AS n FROM stacked WHERE loc IS NOT NULL GROUP BY loc
  UNION ALL SELECT 'title', title, count(*) FROM stacked WHERE title IS NOT NULL GROUP BY title
), spelt AS (
  SELECT col, value, first_value(value) OVER (PARTITION BY col, lower(trim(value, ' '))
                                              ORDER BY n DESC, length(value), value) AS spelling
  FROM counted
)
SELECT s.id, s.split, l.spelling AS loc, t.spelling AS title, s.bedroom, s.bathroom, s.parking_space, s.price
FROM stacked s LEFT JOIN spelt l ON l.col = 'loc' AND l.value = s.loc
LEFT JOIN spelt t ON t.col = 'title' AND t.value = s.title
"""
