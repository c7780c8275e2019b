"""DuckDB reference SQL for the revision-feed queries (tables registered as views by name)."""

from tabforge.plans.listing_sql import CLEAN_ATTRIBUTES, LISTING_CTES

_LATEST = f"""
revs AS (SELECT DISTINCT * FROM listing_revisions),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time DESC, ingest_time DESC,
                                                        rev_id DESC) AS rn,
         min(CASE WHEN action = 'list' THEN event_time END) OVER (PARTITION BY id) AS listed_at,
         count(*) OVER (PARTITION BY id) AS revisions
  FROM revs
), latest AS (
  SELECT id, action, {CLEAN_ATTRIBUTES}, listed_at, event_time AS updated_at,
         revisions::BIGINT AS revisions
  FROM ranked WHERE rn = 1
)"""

REVISION_DEDUP_SQL = """
SELECT DISTINCT rev_id, id, action, loc, title, bedroom, bathroom, parking_space, event_time,
       ingest_time
FROM listing_revisions
"""

REVISION_LATEST_STATE_SQL = f"""
WITH {_LATEST}
SELECT id, loc, title, bedroom, bathroom, parking_space, listed_at, updated_at, revisions
FROM latest WHERE action <> 'withdraw'
"""

REVISION_STREAM_SCORING_SQL = f"""
WITH {LISTING_CTES}, {_LATEST},
m AS (SELECT loc, avg(price) AS m FROM train WHERE loc IS NOT NULL GROUP BY loc),
p AS (SELECT avg(price) AS m FROM train)
SELECT l.id, l.loc, coalesce(m.m, p.m) AS price, l.updated_at
FROM latest l CROSS JOIN p LEFT JOIN m ON m.loc = l.loc
WHERE l.action <> 'withdraw'
"""

REVISION_WINDOW_COUNTS_SQL = """
WITH revs AS (SELECT DISTINCT * FROM listing_revisions), w AS (
  SELECT to_timestamp(floor(epoch(event_time) / 86400) * 86400) AS window_start,
         CASE WHEN loc IN ('', 'NA', 'NaN', 'nan', 'null', 'NULL', 'N/A', 'None') THEN NULL
              ELSE loc END AS loc,
         action,
         ingest_time <= to_timestamp(floor(epoch(event_time) / 86400) * 86400)
                        + INTERVAL 30 HOURS AS on_time
  FROM revs
)
SELECT window_start, loc,
       count(*) FILTER (WHERE on_time AND action = 'list')::BIGINT AS listed,
       count(*) FILTER (WHERE on_time AND action = 'update')::BIGINT AS updated,
       count(*) FILTER (WHERE on_time AND action = 'withdraw')::BIGINT AS withdrawn,
       count(*) FILTER (WHERE NOT on_time)::BIGINT AS late_dropped
FROM w GROUP BY ALL
"""

REVISION_LATENESS_PROFILE_SQL = """
WITH revs AS (SELECT DISTINCT * FROM listing_revisions), l AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch(ingest_time) / 86400) AS INTEGER) AS day,
         (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS lag
  FROM revs
)
SELECT day, count(*)::BIGINT AS revisions, count(*) FILTER (WHERE lag > 3600)::BIGINT AS late,
       count(*) FILTER (WHERE lag > 3600) / count(*) AS late_share,
       max(lag)::DOUBLE AS max_lag_seconds
FROM l GROUP BY day
"""

MERGE_REVISIONS_INTO_TEST_SQL = f"""
WITH {LISTING_CTES}, {_LATEST}
SELECT id, loc, title, bedroom, bathroom, parking_space, 'test' AS origin FROM test
WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, loc, title, bedroom, bathroom, parking_space, 'revision' FROM latest
WHERE action <> 'withdraw'
"""

LISTING_HISTORY_SQL = f"""
WITH revs AS (SELECT DISTINCT * FROM listing_revisions), next AS (
  SELECT rev_id, id, action, {CLEAN_ATTRIBUTES}, event_time AS valid_from,
         lead(event_time) OVER (PARTITION BY id ORDER BY event_time, ingest_time, rev_id) AS valid_to
  FROM revs
)
SELECT rev_id, id, loc, title, bedroom, bathroom, parking_space, valid_from, valid_to
FROM next WHERE action <> 'withdraw' AND valid_to IS DISTINCT FROM valid_from
"""

_CHANGED = ", ".join(
    f"count(*) FILTER (place > 1 AND {c} IS DISTINCT FROM last_{c}) AS {c}_changes"
    for c in ("loc", "title", "bedroom", "bathroom", "parking_space"))
_LAST = ", ".join(f"lag({c}) OVER w AS last_{c}" for c in ("loc", "title", "bedroom", "bathroom", "parking_space"))

REVISION_ATTRIBUTE_CHANGES_SQL = f"""
WITH revs AS (SELECT DISTINCT * FROM listing_revisions), told AS (
  SELECT id, rev_id, event_time, ingest_time, {CLEAN_ATTRIBUTES} FROM revs WHERE action <> 'withdraw'
), compared AS (
  SELECT *, row_number() OVER w AS place, {_LAST} FROM told
  WINDOW w AS (PARTITION BY id ORDER BY event_time, ingest_time, rev_id)
), counts AS (SELECT id, count(*) AS revisions, {_CHANGED} FROM compared GROUP BY id)
SELECT i.id, coalesce(revisions, 0) AS revisions, coalesce(loc_changes, 0) AS loc_changes,
       coalesce(title_changes, 0) AS title_changes, coalesce(bedroom_changes, 0) AS bedroom_changes,
       coalesce(bathroom_changes, 0) AS bathroom_changes, coalesce(parking_space_changes, 0) AS parking_space_changes
FROM (SELECT DISTINCT id FROM revs) i LEFT JOIN counts c ON c.id = i.id
"""
