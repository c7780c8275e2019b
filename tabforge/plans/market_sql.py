"""DuckDB reference SQL for the market queries (tables registered as views by name)."""

from tabforge.plans.listing_sql import MISSING_LIST

_REVISIONS = f"""
revs AS (
  SELECT DISTINCT rev_id, id, action, event_time, ingest_time,
         CASE WHEN loc IN {MISSING_LIST} THEN NULL ELSE loc END AS loc,
         CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS day
  FROM listing_revisions
)"""

MARKET_SUPPLY_BY_DAY_SQL = f"""
WITH {_REVISIONS}, days AS (
  SELECT unnest(range(min(day), max(day) + 1)) AS day FROM revs
), states AS (
  SELECT d.day, id, arg_max(struct_pack(action, loc), struct_pack(event_time, ingest_time, rev_id)) AS s
  FROM days d JOIN revs r ON r.day <= d.day GROUP BY d.day, id
)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, s.loc AS loc, count(*) AS listings
FROM states WHERE s.action <> 'withdraw' GROUP BY ALL
"""

TIME_ON_MARKET_SQL = f"""
WITH {_REVISIONS}, listings AS (
  SELECT id, arg_min(struct_pack(loc), struct_pack(event_time, ingest_time, rev_id)).loc AS loc,
         arg_max(action, struct_pack(event_time, ingest_time, rev_id)) = 'withdraw' AS gone,
         min(epoch_us(event_time)) AS since, max(epoch_us(event_time)) AS last
  FROM revs GROUP BY id
), times AS (
  SELECT loc, gone, (CASE WHEN gone THEN last ELSE (SELECT max(epoch_us(event_time)) FROM revs) END) - since AS t
  FROM listings
), steps AS (
  SELECT a.loc, a.t, 1 - a.n / count(*) AS stay
  FROM (SELECT loc, t, count(*) AS n FROM times WHERE gone GROUP BY loc, t) a
  JOIN times b ON b.loc IS NOT DISTINCT FROM a.loc AND b.t >= a.t
  GROUP BY a.loc, a.t, a.n
), shares AS (
  SELECT loc, product(stay) FILTER (t <= 7 * 86400000000) AS still_7d,
         product(stay) FILTER (t <= 30 * 86400000000) AS still_30d
  FROM steps GROUP BY loc
)
SELECT t.loc, count(*) AS listings, count(*) FILTER (gone) AS withdrawn,
       coalesce(any_value(still_7d), 1) AS still_7d, coalesce(any_value(still_30d), 1) AS still_30d
FROM times t LEFT JOIN shares s ON s.loc IS NOT DISTINCT FROM t.loc GROUP BY t.loc
"""
