"""What the alert queries return, stated in SQL (DuckDB dialect) over the
``node_samples`` table; tests compare the Spark jobs with these.

The statements follow the definitions directly: a join of samples to the
ticks whose window holds them, and runs of true ticks found as islands.
"""

_TICKS = """
ticks AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-11-03 10:00:00+00',
                                TIMESTAMPTZ '2026-11-03 10:30:00+00',
                                INTERVAL 15 SECOND)) AS tick
)"""

_SAMPLES = """
samples AS (SELECT DISTINCT metric, labels, ts, value FROM node_samples)"""

# Instant value: the latest sample with tick - 5 min < ts <= tick.
INSTANT_VALUES_SQL = f"""
WITH {_TICKS}, {_SAMPLES}
SELECT s.metric, s.labels, t.tick, max(s.ts) AS ts, arg_max(s.value, s.ts) AS value
FROM samples s JOIN ticks t ON s.ts <= t.tick AND s.ts > t.tick - INTERVAL 5 MINUTE
GROUP BY s.metric, s.labels, t.tick
"""

_RATIOS = f"""
instant AS ({INSTANT_VALUES_SQL}),
ratios AS (
  SELECT 'memory' AS ratio, n.labels, n.tick, n.value / d.value * 100 AS value
  FROM instant n JOIN instant d ON n.labels = d.labels AND n.tick = d.tick
  WHERE n.metric = 'node_memory_MemAvailable_bytes' AND d.metric = 'node_memory_MemTotal_bytes'
    AND d.value <> 0
  UNION ALL
  SELECT 'disk', n.labels, n.tick, n.value / d.value * 100
  FROM instant n JOIN instant d ON n.labels = d.labels AND n.tick = d.tick
  WHERE n.metric = 'node_filesystem_avail_bytes' AND d.metric = 'node_filesystem_size_bytes'
    AND d.value <> 0
)"""

# Memory and disk available in percent, per label set and tick.
GAUGE_RATIOS_SQL = f"WITH {_RATIOS} SELECT ratio, labels, tick, value FROM ratios"

_RATES = f"""
{_TICKS}, {_SAMPLES},
prev AS (
  SELECT metric, labels, ts, value,
         lag(value) OVER w AS pv, lag(ts) OVER w AS pts
  FROM samples WHERE metric = 'node_cpu_seconds_total'
  WINDOW w AS (PARTITION BY metric, labels ORDER BY ts)
),
inrange AS (
  SELECT p.*, t.tick FROM prev p JOIN ticks t
  ON p.ts <= t.tick AND p.ts >= t.tick - INTERVAL 120 SECOND
),
agg AS (
  SELECT labels, tick, count(*) AS n,
         (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span,
         (epoch_us(min(ts)) - (epoch_us(tick) - 120000000)) / 1e6 AS gap_start0,
         (epoch_us(tick) - epoch_us(max(ts))) / 1e6 AS gap_end0,
         arg_min(value, ts) AS first_value,
         sum(CASE WHEN pts >= tick - INTERVAL 120 SECOND
                  THEN CASE WHEN value >= pv THEN value - pv ELSE value END
                  ELSE 0 END) AS increase
  FROM inrange GROUP BY labels, tick HAVING count(*) >= 2
),
capped AS (
  SELECT *, CASE WHEN increase > 0 THEN least(gap_start0, span * first_value / increase)
                 ELSE gap_start0 END AS gap_start1,
         span / (n - 1) AS avg_gap
  FROM agg
),
rates AS (
  SELECT labels, tick,
         increase * (span
                     + CASE WHEN gap_start1 >= avg_gap * 1.1 THEN avg_gap / 2 ELSE gap_start1 END
                     + CASE WHEN gap_end0 >= avg_gap * 1.1 THEN avg_gap / 2 ELSE gap_end0 END)
         / span / 120 AS rate
  FROM capped
)"""

# Per-second increase of each CPU counter over the trailing two minutes.
COUNTER_RATES_SQL = f"WITH {_RATES} SELECT labels, tick, rate FROM rates"

_LABEL = """regexp_extract(labels, '[{{,]{key}="((?:[^"\\\\]|\\\\.)*)"', 1)"""

_IDLE_BY_INSTANCE = f"""
idle AS (
  SELECT {_LABEL.format(key="instance")} AS instance, tick, avg(rate) AS avg_rate,
         count(*) AS series
  FROM rates WHERE {_LABEL.format(key="mode")} = 'idle'
  GROUP BY 1, 2
)"""

# Mean idle CPU rate per instance and tick.
IDLE_RATE_BY_INSTANCE_SQL = f"""
WITH {_RATES}, {_IDLE_BY_INSTANCE}
SELECT instance, tick, avg_rate, series FROM idle
"""


def _hold(condition_rows: str, alert: str, hold_s: int) -> str:
    return f"""
cond_{alert} AS ({condition_rows}),
runs_{alert} AS (
  SELECT *, epoch(tick) / 15 - row_number() OVER (PARTITION BY labels ORDER BY tick) AS island
  FROM cond_{alert}
),
rows_{alert} AS (
  SELECT '{alert}' AS alert, labels, tick, value,
         CASE WHEN epoch(tick) - epoch(min(tick) OVER (PARTITION BY labels, island)) >= {hold_s}
              THEN 'firing' ELSE 'pending' END AS state,
         'warning' AS severity
  FROM runs_{alert}
)"""


_MEMORY = _hold("SELECT labels, tick, value FROM ratios WHERE ratio = 'memory' AND value < 5",
                "NodeOutOfMemory", 60)
_DISK = _hold(f"""SELECT labels, tick, value FROM ratios WHERE ratio = 'disk' AND value < 10
                  AND {_LABEL.format(key="fstype")} NOT IN ('tmpfs', 'overlay')""",
              "DiskSpaceLow", 120)
_CPU = _hold("""SELECT '{instance="' || instance || '"}' AS labels, tick, 100 - 100 * avg_rate AS value
                FROM idle WHERE 100 - 100 * avg_rate > 50""", "HighCPULoad", 120)

_COLS = "SELECT alert, labels, tick, value, state, severity FROM"

MEMORY_ALERTS_SQL = f"WITH {_RATIOS}, {_MEMORY} {_COLS} rows_NodeOutOfMemory"
DISK_ALERTS_SQL = f"WITH {_RATIOS}, {_DISK} {_COLS} rows_DiskSpaceLow"
CPU_ALERTS_SQL = f"WITH {_RATES}, {_IDLE_BY_INSTANCE}, {_CPU} {_COLS} rows_HighCPULoad"

# Runs of alert ticks that reached firing.
ALERT_EPISODES_SQL = f"""
WITH {_RATES}, {_IDLE_BY_INSTANCE}, {_CPU},
{_RATIOS}, {_MEMORY}, {_DISK},
alerts AS (
  {_COLS} rows_NodeOutOfMemory UNION ALL {_COLS} rows_DiskSpaceLow
  UNION ALL {_COLS} rows_HighCPULoad
),
isl AS (
  SELECT *, epoch(tick) / 15 - row_number() OVER (PARTITION BY alert, labels ORDER BY tick) AS island
  FROM alerts
)
SELECT alert, labels, min(tick) AS started_at,
       min(tick) FILTER (WHERE state = 'firing') AS fired_at,
       max(tick) AS ended_at, count(*) AS ticks,
       CASE WHEN alert = 'HighCPULoad' THEN max(value) ELSE min(value) END AS peak
FROM isl GROUP BY alert, labels, island
HAVING count(*) FILTER (WHERE state = 'firing') > 0
"""

# The three rules together, as the alert stream's final result.
ALL_ALERTS_SQL = f"""
WITH {_RATES}, {_IDLE_BY_INSTANCE}, {_CPU}, {_RATIOS}, {_MEMORY}, {_DISK}
{_COLS} rows_NodeOutOfMemory UNION ALL {_COLS} rows_DiskSpaceLow UNION ALL {_COLS} rows_HighCPULoad
"""
