"""Node-metric alert jobs over the ``node_samples`` table.

The three rules: available memory under 5% for one minute
(``NodeOutOfMemory``), 100 minus the mean idle CPU rate over 50% for two
minutes (``HighCPULoad``), and file-system space under 10% for two minutes,
ignoring tmpfs and overlay (``DiskSpaceLow``).  Rules are evaluated every 15
seconds over an evaluation window; instant values look back five minutes and
rates use a two-minute range.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.functions.labels import label_matches, label_set, label_value
from commentflow.operators import alerts as al
from commentflow.operators import series as ser
from commentflow.operators.notifications import notifications
from commentflow.session import read_table

UTC = _dt.timezone.utc
# The evaluation window of a rule run: every 15 s from 10:00 to 10:30 UTC
# on 2026-11-03, both ends included.
DEFAULT_GRID = ser.TickGrid(_dt.datetime(2026, 11, 3, 10, 0, tzinfo=UTC),
                            _dt.datetime(2026, 11, 3, 10, 30, tzinfo=UTC), 15)

CPU_COUNTER = "node_cpu_seconds_total"
MEM_AVAILABLE, MEM_TOTAL = "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes"
FS_AVAILABLE, FS_SIZE = "node_filesystem_avail_bytes", "node_filesystem_size_bytes"
RATIO_PAIRS = {"memory": (MEM_AVAILABLE, MEM_TOTAL), "disk": (FS_AVAILABLE, FS_SIZE)}
LOOKBACK_S, RATE_RANGE_S = 300, 120
LONGEST_HOLD_S = 120
# File systems the disk rule ignores (a fully matched pattern).
IGNORED_FSTYPE_PATTERN = "tmpfs|overlay"

MEMORY_ALERT, CPU_ALERT, DISK_ALERT = "NodeOutOfMemory", "HighCPULoad", "DiskSpaceLow"


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "node_samples")


# ------------------------------------------------------------ DataFrame rules

def memory_alerts(samples: DataFrame, grid: ser.TickGrid = DEFAULT_GRID) -> DataFrame:
    s = samples.where(F.col("metric").isin(MEM_AVAILABLE, MEM_TOTAL))
    r = ser.ratios(ser.instant_values(s, grid, LOOKBACK_S, ("labels",)), {"memory": RATIO_PAIRS["memory"]})
    return al.hold_states(r.where(F.col("value") < 5), 60, grid.step_s, MEMORY_ALERT)


def disk_alerts(samples: DataFrame, grid: ser.TickGrid = DEFAULT_GRID) -> DataFrame:
    s = samples.where(F.col("metric").isin(FS_AVAILABLE, FS_SIZE))
    s = s.where(~label_matches(F.col("labels"), "fstype", IGNORED_FSTYPE_PATTERN))
    r = ser.ratios(ser.instant_values(s, grid, LOOKBACK_S, ("labels",)), {"disk": RATIO_PAIRS["disk"]})
    return al.hold_states(r.where(F.col("value") < 10), 120, grid.step_s, DISK_ALERT)


def idle_rates_by_instance(samples: DataFrame, grid: ser.TickGrid = DEFAULT_GRID) -> DataFrame:
    s = samples.where(F.col("metric") == CPU_COUNTER)
    s = s.where(label_value(F.col("labels"), "mode") == "idle")
    rates = ser.counter_rates(s, grid, RATE_RANGE_S)
    return ser.average_by(rates, label_value(F.col("labels"), "instance"), "instance")


def cpu_alerts(samples: DataFrame, grid: ser.TickGrid = DEFAULT_GRID) -> DataFrame:
    avg = idle_rates_by_instance(samples, grid)
    v = avg.select(label_set("instance", F.col("instance")).alias("labels"), "_k", "tick",
                   (F.lit(100.0) - F.lit(100.0) * F.col("avg_value")).alias("value"))
    return al.hold_states(v.where(F.col("value") > 50), 120, grid.step_s, CPU_ALERT)


def all_alerts(samples: DataFrame, grid: ser.TickGrid = DEFAULT_GRID) -> DataFrame:
    return memory_alerts(samples, grid).unionByName(cpu_alerts(samples, grid)) \
        .unionByName(disk_alerts(samples, grid))


# ------------------------------------------------------------ table queries

def series_asof(spark: SparkSession, tables_dir: str, grid: ser.TickGrid = DEFAULT_GRID) -> DataFrame:
    """Each series' latest sample at each tick, at most five minutes old."""
    return ser.instant_values(_samples(spark, tables_dir), grid, LOOKBACK_S).select(
        "metric", "labels", "tick", "ts", "value")


def series_ratio(spark: SparkSession, tables_dir: str, grid: ser.TickGrid = DEFAULT_GRID) -> DataFrame:
    """Memory and disk available as percentages, per label set and tick."""
    metrics = [m for pair in RATIO_PAIRS.values() for m in pair]
    s = _samples(spark, tables_dir).where(F.col("metric").isin(*metrics))
    return ser.ratios(ser.instant_values(s, grid, LOOKBACK_S, ("labels",)), RATIO_PAIRS).select(
        "ratio", "labels", "tick", "value")


def counter_rate(spark: SparkSession, tables_dir: str, grid: ser.TickGrid = DEFAULT_GRID) -> DataFrame:
    """Per-second increase of each CPU counter over a two-minute range."""
    s = _samples(spark, tables_dir).where(F.col("metric") == CPU_COUNTER)
    return ser.counter_rates(s, grid, RATE_RANGE_S).select("labels", "tick", "rate")


def series_avg_by(spark: SparkSession, tables_dir: str, grid: ser.TickGrid = DEFAULT_GRID) -> DataFrame:
    """Mean idle CPU rate per instance and tick, with the series count."""
    return idle_rates_by_instance(_samples(spark, tables_dir), grid).select(
        "instance", "tick", F.col("avg_value").alias("avg_rate"), "series")


def alert_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NodeOutOfMemory: available memory under 5% for one minute."""
    return memory_alerts(_samples(spark, tables_dir)).select(*al.ALERT_COLUMNS)


def alert_cpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HighCPULoad: CPU busy over 50% on an instance for two minutes."""
    return cpu_alerts(_samples(spark, tables_dir)).select(*al.ALERT_COLUMNS)


def alert_disk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DiskSpaceLow: under 10% free for two minutes, tmpfs and overlay ignored."""
    return disk_alerts(_samples(spark, tables_dir)).select(*al.ALERT_COLUMNS)


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run of alert ticks that reached firing: start, fire and end."""
    rows = all_alerts(_samples(spark, tables_dir))
    return al.episodes(rows, {MEMORY_ALERT: True, DISK_ALERT: True, CPU_ALERT: False})


def alert_notifications(spark: SparkSession, tables_dir: str, receiver: str = "discord",
                        grid: ser.TickGrid = DEFAULT_GRID) -> DataFrame:
    """Each firing episode with the messages that the receiver gets about it."""
    rows = all_alerts(_samples(spark, tables_dir), grid)
    episodes = al.episodes(rows, {MEMORY_ALERT: True, DISK_ALERT: True, CPU_ALERT: False})
    return notifications(episodes, grid.end, grid.step_s, receiver)
