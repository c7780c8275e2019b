"""DuckDB reference SQL for the ingest queries (tables registered as views by name)."""

from tabforge.plans.listing_sql import LISTING_CTES, MISSING_LIST
from tabforge.sources.csv_lines import (DECIMAL_PATTERN, FIELD_PATTERN, ID_PATTERN, LINE_PATTERN,
                                        TEST_HEADER, TRAIN_HEADER)

# DuckDB's matcher has no possessive repeats and needs none.
_FIELDS, _LINE = FIELD_PATTERN.replace("*+", "*"), LINE_PATTERN.replace("*+", "*")


def _num_ok(x: str) -> str:
    return (f"({x} IS NULL OR trim({x}) IN {MISSING_LIST} "
            f"OR regexp_matches(trim({x}), '{DECIMAL_PATTERN}'))")


def _num_val(x: str) -> str:
    return f"CASE WHEN trim({x}) IN {MISSING_LIST} THEN NULL ELSE TRY_CAST(trim({x}) AS DOUBLE) END"


def _str_val(x: str) -> str:
    return f"CASE WHEN {x} IN {MISSING_LIST} THEN NULL ELSE {x} END"


def classified_records(lines: str) -> str:
    """The expressions ``classified`` and ``records``: the lines of a table, and the listings of valid ones."""
    return f"""
cleaned AS (
  SELECT *, regexp_replace(regexp_replace(line, chr(13) || '$', ''), '^' || chr(65279), '') AS text,
         CASE WHEN ends_with(file_name, '-train.csv') THEN 'train' ELSE 'test' END AS split
  FROM {lines}
), fielded AS (
  SELECT *, list_transform(regexp_extract_all(',' || text, '{_FIELDS}', 1),
              lambda x: CASE WHEN starts_with(x, '"')
                        THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f,
         CASE WHEN split = 'train' THEN '{TRAIN_HEADER}' ELSE '{TEST_HEADER}' END AS header,
         CASE WHEN split = 'train' THEN 7 ELSE 6 END AS width
  FROM cleaned
), classified AS (
  SELECT *,
    CASE WHEN trim(text) = '' OR text = header THEN NULL
         WHEN NOT regexp_matches(text, '{_LINE}') THEN 'unclosed_quote'
         WHEN len(f) <> width THEN 'field_count'
         WHEN NOT (regexp_matches(f[1], '{ID_PATTERN}') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
           THEN 'bad_id'
         WHEN NOT ({_num_ok('f[4]')} AND {_num_ok('f[5]')} AND {_num_ok('f[6]')}
                   AND (split = 'test' OR {_num_ok('f[7]')})) THEN 'bad_number'
    END AS reason,
    trim(text) = '' OR text = header AS skipped
  FROM fielded
), records AS (
  SELECT line_id, file_name, line_no, split, TRY_CAST(f[1] AS BIGINT) AS id, {_str_val('f[2]')} AS loc,
         {_str_val('f[3]')} AS title, {_num_val('f[4]')} AS bedroom,
         {_num_val('f[5]')} AS bathroom, {_num_val('f[6]')} AS parking_space,
         CASE WHEN split = 'train' THEN {_num_val('f[7]')} END AS price
  FROM classified WHERE NOT skipped AND reason IS NULL
)"""


_CLASSIFIED = classified_records("listing_csv_lines")

CSV_INGEST_SQL = f"""
WITH {_CLASSIFIED}
SELECT * EXCLUDE (line_id) FROM records
"""

CSV_QUARANTINE_SQL = f"""
WITH {_CLASSIFIED}
SELECT line_id, file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL
"""

CSV_FILE_SUMMARY_SQL = f"""
WITH {_CLASSIFIED}, prev AS (
  SELECT c.*, p.text AS prev_text FROM classified c
  LEFT JOIN classified p ON p.file_name = c.file_name AND p.line_no = c.line_no - 1
)
SELECT file_name, min(split) AS split, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE NOT skipped AND reason IS NULL)::BIGINT AS records,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected,
       count(*) FILTER (WHERE skipped)::BIGINT AS skipped,
       count(DISTINCT CASE WHEN NOT skipped AND reason IS NULL THEN TRY_CAST(f[1] AS BIGINT) END)
         ::BIGINT AS distinct_ids,
       count(*) FILTER (WHERE NOT skipped AND reason IS NULL AND text = prev_text)::BIGINT
         AS repeated_lines
FROM prev GROUP BY file_name
"""

MERGE_CSV_INTO_TRAIN_SQL = f"""
WITH {LISTING_CTES}, {_CLASSIFIED}, latest AS (
  SELECT id, arg_max(struct_pack(loc, title, bedroom, bathroom, parking_space, price),
                     struct_pack(file_name, line_no)) AS r
  FROM records WHERE split = 'train' AND price IS NOT NULL GROUP BY id
)
SELECT id, loc, title, bedroom, bathroom, parking_space, price, 'table' AS source
FROM train WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, r.loc, r.title, r.bedroom, r.bathroom, r.parking_space, r.price, 'csv' FROM latest
"""

LOAD_LISTINGS_SQL = f"""
WITH {LISTING_CTES}
SELECT id, split, loc, title, bedroom, bathroom, parking_space, price FROM stacked
"""

