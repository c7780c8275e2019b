"""DuckDB reference SQL for the queries on delivered training files (tables registered as views by name)."""

from tabforge.plans.ingest_sql import classified_records
from tabforge.plans.listing_sql import LISTING_CTES

_RECORDS = f"""
delivered AS (
  SELECT * FROM (SELECT * FROM listing_csv_lines UNION ALL SELECT * FROM listing_csv_redeliveries)
  WHERE ends_with(file_name, '-train.csv')
), {classified_records("delivered")}, priced AS (SELECT * FROM records WHERE price IS NOT NULL)"""

CSV_MERGE_AUDIT_SQL = f"""
WITH {_RECORDS}, ranked AS (
  SELECT *, row_number() OVER w AS place, first_value(file_name) OVER w AS winner,
         id IN (SELECT id FROM house_train) AS known
  FROM priced WINDOW w AS (PARTITION BY id ORDER BY file_name DESC, line_no DESC, line_id DESC)
)
SELECT f.file_name, count(id) AS records,
       count(*) FILTER (place = 1 AND NOT known) AS inserted,
       count(*) FILTER (place = 1 AND known) AS replaced,
       count(*) FILTER (place > 1 AND winner <> f.file_name) AS lost_to_later_file,
       count(*) FILTER (place > 1 AND winner = f.file_name) AS lost_in_file
FROM (SELECT DISTINCT file_name FROM delivered) f LEFT JOIN ranked r ON r.file_name = f.file_name
GROUP BY f.file_name
"""

RELISTED_PRICE_CHANGES_SQL = f"""
WITH {LISTING_CTES}, {_RECORDS}, prices AS (
  SELECT id, NULL AS loc, price, '' AS file_name, 0 AS line_no, 0 AS line_id FROM train WHERE price > 0
  UNION ALL
  SELECT id, loc, price, file_name, line_no, line_id FROM priced WHERE price > 0
), compared AS (
  SELECT *, lag(price) OVER (PARTITION BY id ORDER BY file_name, line_no, line_id) AS before FROM prices
)
SELECT loc, count(*) FILTER (price > before) AS raised, count(*) FILTER (price < before) AS lowered,
       quantile_cont(price / before, 0.5) AS median_ratio
FROM compared WHERE file_name <> '' AND price <> before GROUP BY loc
"""
