"""What the change-stream queries return, stated in SQL (DuckDB dialect)
over ``comment_changes``; tests compare the Spark jobs with these."""

_CHANGES = """
records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
  FROM comment_changes
),
env AS (
  SELECT topic, "partition", "offset", json_extract(value, '$.payload') AS p
  FROM records WHERE value IS NOT NULL
),
changes AS (
  SELECT topic, "partition", "offset", 'retract' AS change, 0 AS seq,
         json_extract_string(p, '$.op') AS op,
         CAST(json_extract(p, '$.source.lsn') AS BIGINT) AS lsn,
         make_timestamptz(CAST(json_extract(p, '$.source.ts_ms') AS BIGINT) * 1000) AS source_ts,
         json_extract_string(p, '$.before.comment_text') AS comment_text,
         CAST(json_extract(p, '$.before.labels') AS BIGINT) AS labels
  FROM env WHERE json_extract_string(p, '$.op') IN ('u', 'd')
  UNION ALL
  SELECT topic, "partition", "offset", 'insert', 1,
         json_extract_string(p, '$.op'),
         CAST(json_extract(p, '$.source.lsn') AS BIGINT),
         make_timestamptz(CAST(json_extract(p, '$.source.ts_ms') AS BIGINT) * 1000),
         json_extract_string(p, '$.after.comment_text'),
         CAST(json_extract(p, '$.after.labels') AS BIGINT)
  FROM env WHERE json_extract_string(p, '$.op') IN ('r', 'c', 'u')
)"""

# Insert and retract rows of comment images.
DECODED_CHANGES_SQL = f"""
WITH {_CHANGES}
SELECT topic, "partition", "offset", change, op, lsn, source_ts, comment_text, labels FROM changes
"""

# Live rows after all changes: per image, retractions remove the earliest
# inserts, so the inserts ranked after the image's retraction count live.
MIRRORED_ROWS_SQL = f"""
WITH {_CHANGES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY comment_text, labels, change
                               ORDER BY lsn, seq, "partition", "offset") AS k,
         count(*) FILTER (WHERE change = 'retract') OVER (PARTITION BY comment_text, labels) AS retracted
  FROM changes
)
SELECT "partition", "offset", comment_text, labels FROM ranked
WHERE change = 'insert' AND k > retracted
"""

# Per minute of the source: how long changes took to be captured and to reach the topic.
CHANGE_LAG_SQL = """
WITH records AS (
    SELECT DISTINCT ON (topic, "partition", "offset") epoch_us("timestamp") AS arrived, value -> '$.payload' AS p
    FROM comment_changes WHERE value IS NOT NULL
), lags AS (
    SELECT CAST(p ->> '$.source.ts_ms' AS BIGINT) AS changed, CAST(p ->> '$.ts_ms' AS BIGINT) - changed AS capture,
           CAST(floor((arrived - changed * 1000) / 1000) AS BIGINT) AS topic
    FROM records WHERE p ->> '$.op' <> 'r' AND p ->> '$.source.ts_ms' IS NOT NULL
)
SELECT make_timestamp(changed // 60000 * 60000000) AS minute, count(*) AS changes,
       quantile_disc(capture, 0.5) AS capture_p50, quantile_disc(capture, 0.95) AS capture_p95, max(capture) AS capture_max,
       quantile_disc(topic, 0.5) AS topic_p50, quantile_disc(topic, 0.95) AS topic_p95, max(topic) AS topic_max
FROM lags GROUP BY changed // 60000
"""
