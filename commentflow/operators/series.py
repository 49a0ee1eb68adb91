"""Metric series over an evaluation grid of ticks.

Samples are long rows ``metric, labels, ts, value``; a series is one
``(metric, labels)``.  Ticks are ``start + k * step`` for ``k = 0..K``.
All operators first keep only the samples their look-back can reach (a
filter pushed to the scan), then work per series with window functions:
``lead``/``lag`` over the series ordered by time.  A series holds at most
(look-back + range) / scrape-interval samples, so no window group grows
with the data.  Each sample is then expanded to the ticks it serves and
aggregated by ``(series, tick)``; that aggregation reuses the series
partitioning, so it adds no shuffle.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_US = 1_000_000


@dataclass(frozen=True)
class TickGrid:
    """Evaluation ticks ``start, start + step, ..., end`` (UTC)."""
    start: _dt.datetime
    end: _dt.datetime
    step_s: int = 15

    @property
    def start_us(self) -> int:
        return int(self.start.timestamp()) * _US

    @property
    def end_us(self) -> int:
        return int(self.end.timestamp()) * _US

    @property
    def step_us(self) -> int:
        return self.step_s * _US

    @property
    def last_index(self) -> int:
        return (self.end_us - self.start_us) // self.step_us

    def tick(self, k: Column) -> Column:
        """Timestamp of tick index ``k``."""
        return F.timestamp_micros(F.lit(self.start_us) + k.cast("bigint") * F.lit(self.step_us))

    def index(self, tick: Column) -> Column:
        """Tick index of a tick timestamp."""
        return ((F.unix_micros(tick) - F.lit(self.start_us)) / F.lit(self.step_us)).cast("bigint")

    def first_at_or_after(self, us: Column) -> Column:
        """Index of the first tick at or after ``us`` (micros)."""
        return F.ceil((us - F.lit(self.start_us)) / F.lit(self.step_us)).cast("bigint")

    def last_before(self, us: Column) -> Column:
        """Index of the last tick strictly before ``us`` (micros)."""
        return (F.ceil((us - F.lit(self.start_us)) / F.lit(self.step_us)) - 1).cast("bigint")

    def last_at_or_before(self, us: Column) -> Column:
        return F.floor((us - F.lit(self.start_us)) / F.lit(self.step_us)).cast("bigint")


SERIES = ["metric", "labels"]


def _series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("ts")


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Drop repeated identical samples (same series and time) inside the
    series window, adding ``_us`` (time in micros)."""
    w = _series_window()
    return (
        samples.withColumn("_prev_ts", F.lag("ts").over(w))
        .where(F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col("ts")))
        .drop("_prev_ts")
        .withColumn("_us", F.unix_micros("ts"))
    )


def _expand(df: DataFrame, grid: TickGrid, k_lo: Column, k_hi: Column) -> DataFrame:
    lo = F.greatest(k_lo, F.lit(0))
    hi = F.least(k_hi, F.lit(grid.last_index))
    return (
        df.withColumn("_lo", lo).withColumn("_hi", hi)
        .where(F.col("_lo") <= F.col("_hi"))
        .withColumn("_k", F.explode(F.sequence("_lo", "_hi")))
        .drop("_lo", "_hi")
    )


def instant_values(samples: DataFrame, grid: TickGrid, lookback_s: int = 300,
                   cluster_by: tuple = ()) -> DataFrame:
    """Each series' latest sample at each tick, at most ``lookback_s`` old.

    A sample at ``ts`` is the instant value for the ticks ``t`` with
    ``ts <= t < next_ts`` and ``t - lookback < ts``.  ``cluster_by``
    (a subset of the series columns) hash-partitions the samples first, so
    a later aggregation on those columns needs no second shuffle.  Returns
    ``metric, labels, _k, tick, ts, value``.
    """
    lb = lookback_s * _US
    near = samples.where(
        (F.col("ts") > F.timestamp_micros(F.lit(grid.start_us - lb)))
        & (F.col("ts") <= F.timestamp_micros(F.lit(grid.end_us)))
    )
    if cluster_by:
        near = near.repartition(*cluster_by)
    d = distinct_samples(near)
    d = d.withColumn("_next_us", F.lead("_us").over(_series_window()))
    k_lo = grid.first_at_or_after(F.col("_us"))
    limit = F.least(F.coalesce(F.col("_next_us"), F.lit(2**62)), F.col("_us") + F.lit(lb))
    k_hi = grid.last_before(limit)
    return _expand(d, grid, k_lo, k_hi).select(
        "metric", "labels", "_k", grid.tick(F.col("_k")).alias("tick"), "ts", "value")


def counter_rates(samples: DataFrame, grid: TickGrid, range_s: int = 120) -> DataFrame:
    """Per-second increase of counters over ``[t - range, t]`` at each tick.

    The increase is last minus first plus the value before each drop (a
    counter reset).  It is extrapolated towards the range edges: the start
    gap is first capped at the time the counter would have been zero, and a
    gap of 1.1 average sample intervals or more is replaced by half an
    interval.  Ticks with fewer than two samples in range give no row.
    Returns ``metric, labels, _k, tick, rate``.
    """
    rg = range_s * _US
    near = samples.where(
        (F.col("ts") >= F.timestamp_micros(F.lit(grid.start_us - rg)))
        & (F.col("ts") <= F.timestamp_micros(F.lit(grid.end_us)))
    )
    d = distinct_samples(near)
    w = _series_window()
    prev_v = F.lag("value").over(w)
    d = (
        d.withColumn("_prev_us", F.lag("_us").over(w))
        .withColumn("_prev_v", prev_v)
        .withColumn("_delta", F.when(F.col("value") >= F.col("_prev_v"),
                                     F.col("value") - F.col("_prev_v"))
                    .otherwise(F.col("value")))
    )
    # A sample is inside the ranges of ticks t with ts <= t <= ts + range.
    k_lo = grid.first_at_or_after(F.col("_us"))
    k_hi = grid.last_at_or_before(F.col("_us") + F.lit(rg))
    e = _expand(d, grid, k_lo, k_hi)
    t_us = F.lit(grid.start_us) + F.col("_k") * F.lit(grid.step_us)
    pair_inside = F.col("_prev_us").isNotNull() & (F.col("_prev_us") >= t_us - F.lit(rg))
    agg = e.groupBy("metric", "labels", "_k").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_us").alias("first_us"),
        F.max("_us").alias("last_us"),
        F.min_by("value", "_us").alias("first_v"),
        F.sum(F.when(pair_inside, F.col("_delta")).otherwise(F.lit(0.0))).alias("increase"),
    ).where(F.col("n") >= 2)
    t_us = F.lit(grid.start_us) + F.col("_k") * F.lit(grid.step_us)
    span = (F.col("last_us") - F.col("first_us")) / F.lit(float(_US))
    gap_start = (F.col("first_us") - (t_us - F.lit(rg))) / F.lit(float(_US))
    gap_end = (t_us - F.col("last_us")) / F.lit(float(_US))
    inc = F.col("increase")
    gap_start = F.when(inc > 0, F.least(gap_start, span * F.col("first_v") / inc)).otherwise(gap_start)
    avg = span / (F.col("n") - 1)
    threshold = avg * 1.1
    gap_start = F.when(gap_start >= threshold, avg / 2).otherwise(gap_start)
    gap_end = F.when(gap_end >= threshold, avg / 2).otherwise(gap_end)
    rate = inc * (span + gap_start + gap_end) / span / F.lit(float(range_s))
    return agg.select("metric", "labels", "_k", grid.tick(F.col("_k")).alias("tick"),
                      rate.alias("rate"))


def average_by(rates: DataFrame, key: Column, key_name: str, value_col: str = "rate") -> DataFrame:
    """Mean of the series' values per ``key`` and tick, with the series count."""
    return rates.groupBy(key.alias(key_name), "_k", "tick").agg(
        F.avg(value_col).alias("avg_value"), F.count(F.lit(1)).alias("series"))


def ratios(instants: DataFrame, pairs: dict) -> DataFrame:
    """Divide gauges with identical labels at each tick, as percentages.

    ``pairs`` maps a ratio name to ``(numerator metric, denominator
    metric)``.  Unmatched series and zero denominators give no row.  The two
    sides meet in one aggregation keyed by ``(ratio, labels, tick)`` instead
    of a join.  Returns ``ratio, labels, _k, tick, value``.
    """
    ratio = None
    role = None
    for name, (num, den) in pairs.items():
        ratio = (F.when(F.col("metric").isin(num, den), F.lit(name)) if ratio is None
                 else ratio.when(F.col("metric").isin(num, den), F.lit(name)))
    for name, (num, den) in pairs.items():
        role = (F.when(F.col("metric") == num, F.lit("n")) if role is None
                else role.when(F.col("metric") == num, F.lit("n")))
    role = role.otherwise(F.lit("d"))
    tagged = instants.withColumn("ratio", ratio).withColumn("role", role).where(F.col("ratio").isNotNull())
    agg = tagged.groupBy("ratio", "labels", "_k", "tick").agg(
        F.max(F.when(F.col("role") == "n", F.col("value"))).alias("num"),
        F.max(F.when(F.col("role") == "d", F.col("value"))).alias("den"),
    )
    return (
        agg.where(F.col("num").isNotNull() & F.col("den").isNotNull() & (F.col("den") != 0))
        .select("ratio", "labels", "_k", "tick", (F.col("num") / F.col("den") * 100).alias("value"))
    )
