import datetime as dt

from pyspark.sql import functions as F

from commentflow.operators import series as ser
from commentflow.plans import alert_jobs as aj

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 3, 10, 0, tzinfo=UTC)
GRID = ser.TickGrid(T0, T0 + dt.timedelta(minutes=5), 15)
SCHEMA = "metric string, labels string, ts timestamp, value double"


def _at(seconds):
    return (T0 + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def _naive(t):
    """Collected timestamps are naive local times; the tests run in UTC."""
    return t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


def test_counter_increase_allows_for_resets(spark):
    lab = '{cpu="0",instance="h:9100",mode="idle"}'
    rows = [("node_cpu_seconds_total", lab, _at(s), v) for s, v in [(5, 10.0), (10, 20.0), (15, 5.0), (20, 15.0)]]
    rows.append(rows[1])  # a repeated sample counts once
    df = spark.createDataFrame(rows, SCHEMA)
    r = {_naive(x.tick): x.rate for x in ser.counter_rates(df, GRID, 120).collect()}
    # tick 10:00:30: samples at 5..20 s, increase 25, span 15 s, avg gap 5 s:
    # gap_start = min(5 + 90 ..., 15 * 10 / 25 = 6) -> 6 >= 5.5 -> 2.5; gap_end = 10 >= 5.5 -> 2.5
    assert abs(r[_at(30)] - 25 * (15 + 2.5 + 2.5) / 15 / 120) < 1e-12
    # tick 10:00:15 sees 5, 10, 15 s: increase 10 + 5 = 15
    assert abs(r[_at(15)] - 15 * (10 + 2.5 + 0) / 10 / 120) < 1e-12


def test_instant_values_look_back_five_minutes(spark):
    df = spark.createDataFrame([("m", "{a=\"1\"}", _at(1), 1.0), ("m", "{a=\"1\"}", _at(20), 2.0)], SCHEMA)
    got = {_naive(x.tick): x.value for x in ser.instant_values(df, GRID, 300).collect()}
    assert _at(0) not in got and got[_at(15)] == 1.0 and got[_at(30)] == 2.0
    assert got[_at(300)] == 2.0 and _at(300) in got
    grid = ser.TickGrid(T0, T0 + dt.timedelta(minutes=6), 15)
    late = {_naive(x.tick) for x in ser.instant_values(df, grid, 300).collect()}
    assert _at(330) not in late and _at(315) in late


def _memory(spark, free_pct):
    """Memory samples every 15 s with free percentages ``free_pct`` in order."""
    lab = '{instance="h:9100",job="node"}'
    rows = []
    for i, p in enumerate(free_pct):
        t = _at(i * 15)
        rows += [("node_memory_MemTotal_bytes", lab, t, 100.0),
                 ("node_memory_MemAvailable_bytes", lab, t, float(p))]
    return spark.createDataFrame(rows, SCHEMA)


def test_memory_alert_fires_on_the_fifth_true_tick(spark):
    grid = ser.TickGrid(T0, T0 + dt.timedelta(seconds=15 * 11), 15)
    rows = aj.memory_alerts(_memory(spark, [4, 4, 4, 4, 6, 4, 4, 4, 4, 4, 5, 4]), grid)
    states = {_naive(x.tick): x.state for x in rows.collect()}
    assert [states.get(_at(15 * i)) for i in range(12)] == [
        "pending", "pending", "pending", "pending", None,
        "pending", "pending", "pending", "pending", "firing", None, "pending"]


def test_disk_alert_ignores_tmpfs_and_overlay(spark):
    rows = []
    for fs in ("tmpfs", "overlay", "devtmpfs", "ext4"):
        lab = f'{{device="d",fstype="{fs}",instance="h:9100"}}'
        for i in range(10):
            rows += [("node_filesystem_size_bytes", lab, _at(i * 15), 100.0),
                     ("node_filesystem_avail_bytes", lab, _at(i * 15), 5.0)]
    out = aj.disk_alerts(spark.createDataFrame(rows, SCHEMA), GRID)
    fstypes = {x.labels.split('fstype="')[1].split('"')[0] for x in out.collect()}
    assert fstypes == {"devtmpfs", "ext4"}


def test_zero_denominator_raises_nothing(spark):
    lab = '{instance="h:9100",job="node"}'
    rows = [("node_memory_MemTotal_bytes", lab, _at(0), 0.0), ("node_memory_MemAvailable_bytes", lab, _at(0), 0.0)]
    assert aj.memory_alerts(spark.createDataFrame(rows, SCHEMA), GRID).count() == 0


def test_label_selectors_are_anchored(spark):
    from commentflow.functions.labels import label_matches, label_value

    df = spark.createDataFrame([('{fstype="tmpfs"}',), ('{fstype="devtmpfs"}',), ('{fstype="overlay2"}',),
                                ('{device="x"}',)], "labels string")
    out = df.select(label_matches(F.col("labels"), "fstype", "tmpfs|overlay").alias("m"),
                    label_value(F.col("labels"), "fstype").alias("v")).collect()
    assert [r.m for r in out] == [True, False, False, False]
    assert out[3].v == ""
