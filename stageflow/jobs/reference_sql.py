"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a query over the data folder's tables registered as views
under their own names. The test suite runs them next to the Spark jobs and
compares the rows; they are a specification, not an execution path.
"""

# Shared pieces: base names, name parts and listed widths.
_NAMES = r"""
names AS (
  SELECT file_path, modification_time, b,
         CASE WHEN regexp_matches(b, '^(.+)_([0-9]{6,8})_([0-9]{6,8})_([0-9]{6,8})\.EXT$')
              THEN regexp_extract(b, '^(.+)_([0-9]{6,8})_([0-9]{6,8})_([0-9]{6,8})\.EXT$', 1) END
           AS name_table,
         regexp_extract(b, '^(.+)_([0-9]{6,8})_([0-9]{6,8})_([0-9]{6,8})\.EXT$', 2) AS g1,
         regexp_extract(b, '^(.+)_([0-9]{6,8})_([0-9]{6,8})_([0-9]{6,8})\.EXT$', 3) AS g2,
         regexp_extract(b, '^(.+)_([0-9]{6,8})_([0-9]{6,8})_([0-9]{6,8})\.EXT$', 4) AS g3
  FROM (SELECT file_path, modification_time, regexp_extract(file_path, '[^/]*$') AS b
        FROM landing_files)
),
parts AS (
  SELECT *,
         CASE WHEN length(g1) = 8 THEN try_strptime(g1, '%Y%m%d')::DATE END AS data_date,
         CASE WHEN length(g2) = 8 AND length(g3) = 6
                   AND substr(g3, 1, 2)::INT <= 23 AND substr(g3, 3, 2)::INT <= 59
                   AND substr(g3, 5, 2)::INT <= 59
              THEN try_strptime(g2 || g3, '%Y%m%d%H%M%S')::TIMESTAMP END AS extract_ts
  FROM names
),
valid AS (
  SELECT *, COALESCE(regexp_matches(b, '^.+_[0-9]{8}_[0-9]{8}_[0-9]{6}\.EXT$')
                     AND data_date IS NOT NULL AND extract_ts IS NOT NULL, false) AS valid_name
  FROM parts
)"""

_LISTED = r"""
listed AS (
  SELECT table_name, col_count FROM (
    SELECT split_part(list_line, ',', 1) AS table_name,
           CASE WHEN list_line LIKE '%,%'
                THEN TRY_CAST(regexp_extract(list_line, '[^,]*$') AS INTEGER) END AS col_count,
           row_number() OVER (PARTITION BY split_part(list_line, ',', 1) ORDER BY line_no) AS r
    FROM load_list) WHERE r = 1
)"""

_LINE_TABLE = r"""
CASE WHEN regexp_matches(regexp_extract(file_path, '[^/]*$'),
                         '^(.+)_([0-9]{6,8})_([0-9]{6,8})_([0-9]{6,8})\.EXT$')
     THEN regexp_extract(regexp_extract(file_path, '[^/]*$'),
                         '^(.+)_([0-9]{6,8})_([0-9]{6,8})_([0-9]{6,8})\.EXT$', 1) END"""

_NFIELDS = "CASE WHEN value = '' THEN 0 ELSE length(value) - length(replace(value, chr(9), '')) + 1 END"

FILE_CHECKSUMS_SQL = r"""
SELECT l.file_path,
       COALESCE(SUM(strlen(e.value) + 1), 0)::BIGINT AS length,
       md5(COALESCE(string_agg(e.value || chr(10), '' ORDER BY e.line_no), '')) AS md5
FROM landing_files l LEFT JOIN extract_lines e USING (file_path)
GROUP BY l.file_path
"""

HOT_FILE_CHECKSUM_SQL = r"""
WITH f AS (
  SELECT e.file_path, count(*) AS n_lines, SUM(strlen(e.value) + 1)::BIGINT AS length,
         md5(string_agg(e.value || chr(10), '' ORDER BY e.line_no)) AS md5
  FROM extract_lines e JOIN landing_files USING (file_path) GROUP BY e.file_path)
SELECT file_path, n_lines, length, md5 FROM f ORDER BY n_lines DESC, file_path LIMIT 1
"""

PARSE_EXTRACT_NAMES_SQL = "WITH" + _NAMES + r"""
SELECT file_path, name_table AS table_name, data_date, extract_ts FROM valid
WHERE name_table IS NOT NULL
"""

VALIDATE_EXTRACT_NAMES_SQL = "WITH" + _NAMES + r"""
SELECT file_path, valid_name AS name_ok,
       CASE WHEN NOT regexp_matches(b, '^.+_[0-9]{8}_[0-9]{8}_[0-9]{6}\.EXT$') THEN 'pattern'
            WHEN NOT valid_name THEN 'calendar' END AS reason
FROM valid WHERE b LIKE '%.EXT'
"""

PARSE_TABLE_LIST_SQL = r"""
SELECT line_no AS list_order, split_part(list_line, ',', 1) AS table_name,
       CASE WHEN list_line LIKE '%,%'
            THEN TRY_CAST(regexp_extract(list_line, '[^,]*$') AS INTEGER) END AS col_count
FROM load_list
"""

FIELD_COUNT_CHECK_SQL = "WITH" + _LISTED + f"""
SELECT e.file_path, e.line_no, ({_NFIELDS})::INT AS n_fields,
       ({_NFIELDS}) = l.col_count AS width_ok
FROM extract_lines e LEFT JOIN listed l ON l.table_name = {_LINE_TABLE}
"""

TOKEN_COUNT_CHECK_SQL = "WITH" + _LISTED + f"""
SELECT e.file_path, e.line_no, len(regexp_extract_all(e.value, '[^\\t]+'))::INT AS n_tokens,
       len(regexp_extract_all(e.value, '[^\\t]+')) = l.col_count AS token_ok
FROM extract_lines e LEFT JOIN listed l ON l.table_name = {_LINE_TABLE}
"""

VALIDATE_FILE_WIDTHS_SQL = "WITH" + _LISTED + f""",
w AS (SELECT e.file_path, e.line_no, ({_NFIELDS}) AS n, l.col_count
      FROM extract_lines e JOIN listed l ON l.table_name = {_LINE_TABLE})
SELECT file_path, count(*) AS rec_count, bool_and(n = col_count) AS ok,
       min(CASE WHEN n <> col_count THEN line_no END) AS first_bad_line,
       arg_min(CASE WHEN n <> col_count THEN n END,
               CASE WHEN n <> col_count THEN line_no END)::INT AS first_bad_width
FROM w GROUP BY file_path
"""

WIDTH_ERROR_PROFILE_SQL = "WITH" + _LISTED + f"""
SELECT l.table_name, ({_NFIELDS})::INT AS n_fields, any_value(l.col_count) AS expected,
       count(*) AS n_lines, count(DISTINCT e.file_path) AS n_files,
       min(e.file_path) AS first_file
FROM extract_lines e JOIN listed l ON l.table_name = {_LINE_TABLE}
GROUP BY 1, 2
"""

EXTRACT_FILE_STATS_SQL = r"""
SELECT file_path, count(*) AS n_lines, SUM(strlen(value) + 1)::BIGINT AS n_bytes,
       count(DISTINCT value) AS n_distinct, count(*) FILTER (WHERE value = '') AS n_empty,
       count(*) FILTER (WHERE value LIKE '%' || chr(13)) AS n_cr,
       arg_min(starts_with(value, chr(65279)), line_no) AS has_bom,
       count(*) FILTER (WHERE regexp_matches(value, '[^\x00-\x7F]')) AS n_non_ascii,
       max(length(value))::INT AS max_chars
FROM extract_lines GROUP BY file_path
"""

DISCOVER_EXTRACT_FILES_SQL = r"""
SELECT l.file_path, SUM(strlen(e.value) + 1)::BIGINT AS length
FROM landing_files l JOIN extract_lines e USING (file_path)
WHERE starts_with(l.file_path, '/landing/') AND regexp_extract(l.file_path, '[^/]*$') LIKE '%.EXT'
GROUP BY l.file_path
"""

LANDING_EXCEPTIONS_SQL = "WITH" + _NAMES + "," + _LISTED + r""",
present AS (SELECT DISTINCT file_path FROM extract_lines)
SELECT v.file_path,
       CASE WHEN NOT b LIKE '%.EXT' THEN 'not_ext'
            WHEN p.file_path IS NULL THEN 'empty'
            WHEN name_table IS NULL THEN 'no_table'
            WHEN l.table_name IS NULL THEN 'unlisted' END AS reason
FROM valid v LEFT JOIN present p USING (file_path)
LEFT JOIN listed l ON l.table_name = v.name_table
WHERE NOT b LIKE '%.EXT' OR p.file_path IS NULL OR name_table IS NULL OR l.table_name IS NULL
"""

DAILY_TABLE_VOLUMES_SQL = "WITH" + _NAMES + r"""
SELECT v.name_table AS table_name, v.data_date, count(DISTINCT v.file_path) AS n_files,
       count(*) AS n_lines, SUM(strlen(e.value) + 1)::BIGINT AS n_bytes
FROM valid v JOIN extract_lines e USING (file_path)
WHERE v.valid_name GROUP BY 1, 2
"""

LATE_EXTRACTS_SQL = "WITH" + _NAMES + r"""
SELECT file_path, name_table AS table_name, data_date, extract_ts::DATE AS extract_date,
       (extract_ts::DATE - data_date)::INT AS lag_days, modification_time AS arrived
FROM valid WHERE valid_name AND (extract_ts::DATE - data_date) > 1
"""

MISSING_EXTRACT_DAYS_SQL = "WITH" + _NAMES + "," + _LISTED + r""",
d AS (SELECT DISTINCT v.name_table AS table_name, v.data_date
      FROM valid v JOIN listed l ON l.table_name = v.name_table
      WHERE v.valid_name AND v.file_path IN (SELECT file_path FROM extract_lines)),
s AS (SELECT table_name, min(data_date) AS lo, max(data_date) AS hi FROM d GROUP BY 1),
days AS (SELECT table_name, unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY))::DATE AS missing_date
         FROM s WHERE hi - lo >= 2)
SELECT table_name, missing_date FROM days
WHERE (table_name, missing_date) NOT IN (SELECT table_name, data_date FROM d)
"""

DUPLICATE_SNAPSHOT_ROWS_SQL = f"""
SELECT {_LINE_TABLE} AS table_name, md5(value) AS row_hash, count(*) AS n, value
FROM extract_lines WHERE {_LINE_TABLE} IS NOT NULL
GROUP BY 1, value HAVING count(*) >= 2
"""

VALIDATE_HASH_STATE_SQL = r"""
SELECT table_name, count(*) AS n_rows, count(DISTINCT lower(row_hash)) AS n_distinct,
       count(*) FILTER (WHERE regexp_matches(row_hash, '[A-F]')) AS n_upper,
       count(*) FILTER (WHERE NOT regexp_matches(row_hash, '^[0-9a-fA-F]{32}$')) AS n_malformed,
       count(*) FILTER (WHERE NOT regexp_matches(row_hash, '^[0-9a-fA-F]{32}$')) = 0 AS ok
FROM prior_hashes GROUP BY table_name
"""

SNAPSHOT_DELTA_SQL = f"""
SELECT value, md5(value) AS row_hash FROM extract_lines
WHERE {_LINE_TABLE} = 'SUBSCRIBER'
  AND md5(value) NOT IN (SELECT lower(row_hash) FROM prior_hashes WHERE table_name = 'SUBSCRIBER')
"""

SNAPSHOT_HASH_STATE_SQL = f"""
SELECT md5(value) AS row_hash FROM extract_lines WHERE {_LINE_TABLE} = 'SUBSCRIBER'
"""

MULTI_COLUMN_ROW_HASH_SQL = f"""
SELECT file_path, line_no, md5(
  list_aggregate(list_transform(range(1, 13), lambda k:
    CASE WHEN value = '' OR k > len(string_split(value, chr(9))) THEN 'N'
         ELSE 'V' || length(string_split(value, chr(9))[k]) || ':' || string_split(value, chr(9))[k]
    END), 'string_agg', '')) AS row_hash
FROM extract_lines WHERE {_LINE_TABLE} = 'USAGE_EVENT'
"""

SNAPSHOT_CHURN_SUMMARY_SQL = f"""
WITH t AS (SELECT DISTINCT table_name FROM prior_hashes),
cur AS (SELECT {_LINE_TABLE} AS table_name, value FROM extract_lines),
cd AS (SELECT table_name, md5(value) AS h, count(*) AS n FROM cur
       WHERE table_name IN (SELECT table_name FROM t) GROUP BY table_name, value),
pv AS (SELECT DISTINCT table_name, lower(row_hash) AS h,
              regexp_matches(row_hash, '^[0-9a-fA-F]{{32}}$') AS ok FROM prior_hashes),
good AS (SELECT table_name, h FROM pv WHERE ok)
SELECT t.table_name,
  COALESCE((SELECT sum(n) FROM cd WHERE cd.table_name = t.table_name), 0)::BIGINT AS current_lines,
  (SELECT count(*) FROM cd WHERE cd.table_name = t.table_name) AS current_distinct,
  (SELECT count(*) FROM cd WHERE cd.table_name = t.table_name
     AND (cd.table_name, cd.h) NOT IN (SELECT table_name, h FROM good)) AS new_or_changed,
  (SELECT count(*) FROM cd WHERE cd.table_name = t.table_name
     AND (cd.table_name, cd.h) IN (SELECT table_name, h FROM good)) AS unchanged,
  (SELECT count(*) FROM good WHERE good.table_name = t.table_name
     AND (good.table_name, good.h) NOT IN (SELECT table_name, h FROM cd)) AS vanished,
  (SELECT count(*) FROM pv WHERE pv.table_name = t.table_name AND NOT pv.ok) AS malformed
FROM t
"""

BATCH_STATUS_SQL = r"""
WITH h AS (SELECT DISTINCT * FROM load_history),
latest AS (SELECT batch_id, file_path,
                  arg_max(status = 'problem', (logged_at, status = 'problem')) AS problem,
                  max(logged_at) AS last_logged
           FROM h GROUP BY 1, 2)
SELECT batch_id, count(*) AS n_files, count(*) FILTER (WHERE problem) AS n_problems,
       count(*) FILTER (WHERE problem) = 0 AS closed, max(last_logged) AS last_logged
FROM latest GROUP BY batch_id
"""

FILE_RETRY_HISTORY_SQL = r"""
WITH h AS (SELECT DISTINCT * FROM load_history)
SELECT file_path, count(DISTINCT batch_id) AS n_batches,
       arg_min(status, (logged_at, status = 'problem')) AS first_status,
       arg_max(status, (logged_at, status = 'problem')) AS last_status,
       arg_max(status, (logged_at, status = 'problem')) = 'ok' AS ended_ok,
       arg_max(table_name, logged_at) FILTER (WHERE table_name IS NOT NULL) AS table_name
FROM h GROUP BY file_path HAVING count(DISTINCT batch_id) >= 2
"""

LEDGER_CURRENT_STATE_SQL = r"""
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY md5 ORDER BY (state IS NULL), recorded_at DESC NULLS LAST,
      CASE state WHEN 'loaded' THEN 0 WHEN 'failed' THEN 1 WHEN 'rejected' THEN 2
                 WHEN 'duplicate' THEN 3 ELSE 4 END, file_path) AS k
  FROM file_ledger)
SELECT md5, (SELECT count(*) FROM file_ledger f WHERE f.md5 = r.md5) AS n_rows,
       COALESCE(state, 'legacy') AS state,
       CASE WHEN state IS NULL THEN (SELECT min(file_path) FROM file_ledger f WHERE f.md5 = r.md5)
            ELSE file_path END AS file_path,
       CASE WHEN state IS NULL THEN NULL ELSE batch_id END AS batch_id,
       (SELECT count(*) FROM file_ledger f WHERE f.md5 = r.md5 AND f.state = 'loaded') > 0 AS seen
FROM r WHERE k = 1
"""

TABLE_COLUMN_LISTS_SQL = r"""
SELECT table_name, string_agg(column_name, ',' ORDER BY ordinal) AS column_list,
       count(*)::INT AS n_columns
FROM catalog_columns WHERE starts_with(table_name, 'stg_') GROUP BY table_name
"""

SELECT_LOG_ATTEMPTS_SQL = r"""
SELECT job_id, job_name, task_type, attempt_id, url, html IS NOT NULL AS has_html
FROM (SELECT DISTINCT * FROM task_attempts) WHERE starts_with(url, 'http')
"""

RETRIED_TASK_REPORT_SQL = r"""
WITH a AS (SELECT DISTINCT * FROM task_attempts),
p AS (SELECT job_id, regexp_replace(attempt_id, '_[0-9]+$', '') AS task_id, attempt_id,
             any_value(task_type) AS task_type,
             max(regexp_extract(attempt_id, '_([0-9]+)$', 1)::DECIMAL(38, 0)) AS num,
             bool_or(COALESCE(starts_with(url, 'http') AND html IS NOT NULL, false)) AS has_log
      FROM a GROUP BY 1, 2, 3)
SELECT job_id, task_id, any_value(task_type) AS task_type, count(*) AS n_attempts,
       arg_max(attempt_id, num) AS final_attempt, arg_max(has_log, num) AS final_has_log
FROM p GROUP BY 1, 2 HAVING count(*) >= 2
"""

APPROX_FREQUENT_SUBSCRIBERS_SQL = f"""
WITH k AS (
  SELECT regexp_replace(string_split(value, chr(9))[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS k
  FROM extract_lines WHERE {_LINE_TABLE} = 'USAGE_EVENT' AND value <> ''
    AND len(string_split(value, chr(9))) >= 2),
c AS (SELECT k, count(*) AS n FROM k WHERE k <> '' GROUP BY k)
SELECT k AS subscriber_key, n AS approx_count FROM c
WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""

_DISCOVERED = f"""
disc AS (SELECT file_path FROM landing_files
         WHERE starts_with(file_path, '/landing/')
           AND regexp_extract(file_path, '[^/]*$') LIKE '%.EXT'
           AND file_path IN (SELECT file_path FROM extract_lines)),
named AS (SELECT file_path, {_LINE_TABLE} AS name_table FROM disc)"""

ROUTE_FILES_TO_TABLES_SQL = "WITH" + _DISCOVERED + r""",
listed_all AS (SELECT split_part(list_line, ',', 1) AS table_name,
                      CASE WHEN list_line LIKE '%,%'
                           THEN TRY_CAST(regexp_extract(list_line, '[^,]*$') AS INTEGER) END
                        AS col_count FROM load_list)
SELECT l.table_name, l.col_count, n.file_path,
       CASE WHEN n.file_path IS NULL THEN 'no_files' ELSE 'file' END AS route
FROM listed_all l LEFT JOIN named n ON n.name_table = l.table_name
"""

FILES_BY_TABLE_SQL = "WITH" + _DISCOVERED + r"""
SELECT name_table AS table_name, list_sort(list(DISTINCT file_path)) AS paths,
       count(DISTINCT file_path)::INT AS n_files
FROM named WHERE name_table IS NOT NULL GROUP BY 1
"""

DUPLICATE_CONTENT_FILES_SQL = r"""
WITH f AS (
  SELECT l.file_path, SUM(strlen(e.value) + 1)::BIGINT AS length,
         md5(string_agg(e.value || chr(10), '' ORDER BY e.line_no)) AS md5
  FROM landing_files l JOIN extract_lines e USING (file_path) GROUP BY 1)
SELECT md5, count(*)::INT AS n_files, list_sort(list(file_path)) AS paths,
       max(length) AS length
FROM f GROUP BY md5 HAVING count(*) >= 2
"""

STRICT_DATE_NORMALIZATION_SQL = f"""
WITH cm AS (SELECT DISTINCT table_name, position, column_name FROM column_map WHERE date_field),
l AS (SELECT file_path, line_no, value, {_LINE_TABLE} AS t FROM extract_lines),
v AS (SELECT l.file_path, l.line_no, cm.column_name,
             string_split(l.value, chr(9))[cm.position] AS raw
      FROM l JOIN cm ON cm.table_name = l.t
      WHERE l.value <> '' AND len(string_split(l.value, chr(9))) >= cm.position),
p AS (SELECT *, CASE WHEN regexp_matches(raw,
                  '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}( [0-9]{{2}}(:[0-9]{{2}}(:[0-9]{{2}})?)?)?$')
                     THEN coalesce(try_strptime(raw, '%m/%d/%Y %H:%M:%S'),
                                   try_strptime(raw, '%m/%d/%Y %H:%M'),
                                   try_strptime(raw, '%m/%d/%Y %H'),
                                   try_strptime(raw, '%m/%d/%Y')) END AS ts
      FROM v)
SELECT file_path, line_no, column_name, raw, ts IS NOT NULL AS parsed,
       CASE WHEN ts IS NOT NULL THEN strftime(ts, '%m/%d/%Y %H:%M:%S') ELSE raw END
         AS normalized
FROM p
"""

QUERIES = {
    "file_checksums": FILE_CHECKSUMS_SQL,
    "hot_file_checksum": HOT_FILE_CHECKSUM_SQL,
    "parse_extract_names": PARSE_EXTRACT_NAMES_SQL,
    "validate_extract_names": VALIDATE_EXTRACT_NAMES_SQL,
    "parse_table_list": PARSE_TABLE_LIST_SQL,
    "field_count_check": FIELD_COUNT_CHECK_SQL,
    "token_count_check": TOKEN_COUNT_CHECK_SQL,
    "validate_file_widths": VALIDATE_FILE_WIDTHS_SQL,
    "width_error_profile": WIDTH_ERROR_PROFILE_SQL,
    "extract_file_stats": EXTRACT_FILE_STATS_SQL,
    "discover_extract_files": DISCOVER_EXTRACT_FILES_SQL,
    "landing_exceptions": LANDING_EXCEPTIONS_SQL,
    "daily_table_volumes": DAILY_TABLE_VOLUMES_SQL,
    "late_extracts": LATE_EXTRACTS_SQL,
    "missing_extract_days": MISSING_EXTRACT_DAYS_SQL,
    "multi_column_row_hash": MULTI_COLUMN_ROW_HASH_SQL,
    "batch_status": BATCH_STATUS_SQL,
    "file_retry_history": FILE_RETRY_HISTORY_SQL,
    "ledger_current_state": LEDGER_CURRENT_STATE_SQL,
    "table_column_lists": TABLE_COLUMN_LISTS_SQL,
    "approx_frequent_subscribers": APPROX_FREQUENT_SUBSCRIBERS_SQL,
    "route_files_to_tables": ROUTE_FILES_TO_TABLES_SQL,
    "files_by_table": FILES_BY_TABLE_SQL,
    "duplicate_content_files": DUPLICATE_CONTENT_FILES_SQL,
    "strict_date_normalization": STRICT_DATE_NORMALIZATION_SQL,
}
