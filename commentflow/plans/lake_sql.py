"""What the lake queries return, stated in SQL (DuckDB dialect) over the
``lake_rows`` and ``lake_log`` tables; tests compare the Spark jobs with
these."""

_LOG = r"""
log AS (
  SELECT DISTINCT object_key, line_no, action FROM lake_log
  WHERE regexp_matches(object_key, '^lake/[^/]+/_delta_log/[0-9]{20}\.json$')
),
actions AS (
  SELECT regexp_extract(object_key, '^lake/([^/]+)/', 1) AS table_name,
         CAST(regexp_extract(object_key, '([0-9]{20})\.json$', 1) AS BIGINT) AS version,
         line_no, action
  FROM log
),
latest AS (SELECT table_name, max(version) AS latest FROM actions GROUP BY table_name),
adds AS (
  SELECT table_name, version, 'lake/' || table_name || '/' || json_extract_string(action, '$.add.path') AS file_key,
         CAST(json_extract(action, '$.add.size') AS BIGINT) AS size
  FROM actions WHERE json_extract(action, '$.add') IS NOT NULL
),
removes AS (
  SELECT table_name, version, 'lake/' || table_name || '/' || json_extract_string(action, '$.remove.path') AS file_key
  FROM actions WHERE json_extract(action, '$.remove') IS NOT NULL
),
live AS (
  SELECT a.table_name, l.latest AS version, a.file_key, max(a.size) AS size
  FROM adds a JOIN latest l ON a.table_name = l.table_name AND a.version <= l.latest
  WHERE NOT EXISTS (SELECT 1 FROM removes r JOIN latest l2 ON r.table_name = l2.table_name
                    WHERE r.file_key = a.file_key AND r.version <= l2.latest)
  GROUP BY a.table_name, l.latest, a.file_key
)"""

# Rows of each table's latest snapshot.
SNAPSHOT_ROWS_SQL = f"""
WITH {_LOG}
SELECT live.table_name, live.version, r.comment_text, r.labels
FROM lake_rows r JOIN live ON r.object_key = live.file_key
"""

# Every row under each table folder, as a plain glob reads them.
GLOB_ROWS_SQL = r"""
SELECT split_part(object_key, '/', 2) AS table_name, comment_text, labels FROM lake_rows
"""

# Tables under the prefix with data and log file counts.
DISCOVERED_TABLES_SQL = r"""
WITH keys AS (
  SELECT object_key FROM lake_rows UNION SELECT object_key FROM lake_log
)
SELECT regexp_extract(object_key, '^lake/([^/]+)/', 1) AS table_name,
       count(*) FILTER (WHERE NOT contains(object_key, '/_delta_log/') AND ends_with(object_key, '.parquet')) AS data_files,
       count(*) FILTER (WHERE contains(object_key, '/_delta_log/')) AS log_files
FROM keys
WHERE starts_with(object_key, 'lake/') AND regexp_extract(object_key, '^lake/([^/]+)/', 1) <> ''
GROUP BY 1
"""

# Latest version, live files, schema and reader version per table.
TABLE_DETAIL_SQL = f"""
WITH {_LOG},
meta AS (
  SELECT table_name, arg_max(json_extract_string(action, '$.metaData.schemaString'), version * 1000000 + line_no) AS schema_string
  FROM actions WHERE json_extract(action, '$.metaData') IS NOT NULL GROUP BY table_name
),
proto AS (
  SELECT table_name, arg_max(CAST(json_extract(action, '$.protocol.minReaderVersion') AS INTEGER), version * 1000000 + line_no) AS min_reader_version
  FROM actions WHERE json_extract(action, '$.protocol') IS NOT NULL GROUP BY table_name
)
SELECT live.table_name, live.version, live.file_key, live.size, meta.schema_string, proto.min_reader_version
FROM live LEFT JOIN meta USING (table_name) LEFT JOIN proto USING (table_name)
"""

# One row per commit.
TABLE_HISTORY_SQL = f"""
WITH {_LOG}
SELECT table_name, version,
       make_timestamptz(max(CAST(json_extract(action, '$.commitInfo.timestamp') AS BIGINT)) * 1000) AS committed_at,
       max(json_extract_string(action, '$.commitInfo.operation')) AS operation,
       max(json_extract_string(action, '$.commitInfo.operationParameters.mode')) AS mode,
       count(*) FILTER (WHERE json_extract(action, '$.add') IS NOT NULL) AS files_added,
       count(*) FILTER (WHERE json_extract(action, '$.remove') IS NOT NULL) AS files_removed
FROM actions GROUP BY table_name, version
"""

# Data files not live in the latest snapshot.
ORPHAN_FILES_SQL = f"""
WITH {_LOG},
files AS (
  SELECT object_key AS file_key, count(*) AS rows FROM lake_rows
  WHERE starts_with(object_key, 'lake/') AND NOT contains(object_key, '/_delta_log/')
  GROUP BY object_key
)
SELECT regexp_extract(f.file_key, '^lake/([^/]+)/', 1) AS table_name, f.file_key, f.rows,
       (SELECT min(version) FROM removes r WHERE r.file_key = f.file_key) AS removed_in
FROM files f WHERE f.file_key NOT IN (SELECT file_key FROM live)
"""

# Per data file: rows and min, max, nulls of both columns.
FILE_STATS_SQL = """
SELECT object_key AS file_key, count(*) AS num_records,
       min(comment_text) AS text_min, max(comment_text) AS text_max,
       count(*) FILTER (WHERE comment_text IS NULL) AS text_nulls,
       min(labels) AS labels_min, max(labels) AS labels_max,
       count(*) FILTER (WHERE labels IS NULL) AS labels_nulls
FROM lake_rows GROUP BY object_key
"""

# Snapshot rows against batch staging rows per table name.
LOAD_RECONCILE_SQL = f"""
WITH {_LOG},
names AS (
  SELECT DISTINCT regexp_extract(object_key, '^lake/([^/]+)/', 1) AS table_name
  FROM (SELECT object_key FROM lake_rows UNION SELECT object_key FROM lake_log)
  WHERE regexp_extract(object_key, '^lake/([^/]+)/', 1) <> ''
),
lake AS (
  SELECT names.table_name, count(r.object_key) AS n
  FROM names LEFT JOIN live ON live.table_name = names.table_name
  LEFT JOIN lake_rows r ON r.object_key = live.file_key
  GROUP BY names.table_name
),
stg AS (SELECT table_name, count(*) AS n FROM staging_rows WHERE table_name <> 'streaming' GROUP BY table_name)
SELECT coalesce(lake.table_name, stg.table_name) AS table_name,
       coalesce(lake.n, 0) AS lake_count, coalesce(stg.n, 0) AS staging_count,
       coalesce(stg.n, 0) - coalesce(lake.n, 0) AS difference
FROM lake FULL OUTER JOIN stg ON lake.table_name = stg.table_name
"""
