"""The alert rules over metric samples read as a stream.

Samples may arrive up to ``lateness_s`` after their time.  Each micro-batch
adds its samples to the per-series state (the recent samples every series
needs for look-back, rates and hold), advances the event-time watermark
(latest sample time minus the allowed lateness), and emits the alert rows
of every tick before the watermark that was not emitted yet: their input is
complete, so they are never revised.  State older than any pending tick
needs is dropped, and samples that came after a tick they belong to was emitted
are counted.  The remaining ticks are emitted when the caller says that the
input is complete; until then a later run goes on where this one stopped.
State, progress and output are versioned by micro-batch, so replays and
restarts neither lose nor repeat rows.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.operators import alerts as al
from commentflow.operators import series as ser
from commentflow.plans import alert_jobs as aj
from commentflow.streaming import versioned as vs

LATENESS_S = 11 * 60           # ten minutes of lateness, plus a tick of margin
SAMPLE_SCHEMA = "metric string, labels string, ts timestamp, value double"
PROGRESS_SCHEMA = "max_us bigint, emitted_k bigint, late bigint"
OUT_SCHEMA = "alert string, labels string, tick timestamp, value double, state string, severity string"


def _hold_ticks(grid: ser.TickGrid) -> int:
    """Earlier ticks that decide whether an alert fires."""
    return math.ceil(aj.LONGEST_HOLD_S / grid.step_s)


def _evaluate(samples: DataFrame, grid: ser.TickGrid, k_from: int, k_to: int) -> DataFrame:
    """Alert rows for ticks ``k_from..k_to`` of ``grid`` from ``samples``."""
    ctx_from = max(0, k_from - _hold_ticks(grid))
    sub = ser.TickGrid(grid.start + _dt.timedelta(seconds=ctx_from * grid.step_s),
                       grid.start + _dt.timedelta(seconds=k_to * grid.step_s), grid.step_s)
    rows = aj.all_alerts(samples, sub)
    lo = grid.start + _dt.timedelta(seconds=k_from * grid.step_s)
    return rows.where(F.col("tick") >= F.lit(lo)).select(*al.ALERT_COLUMNS)


def _step(spark: SparkSession, root: str, name: str, batch: DataFrame | None,
          grid: ser.TickGrid, lateness_s: int, final: bool) -> None:
    state_root, prog_root, out_root = f"{root}/state", f"{root}/progress", f"{root}/out"
    prev_name = vs.latest_before(spark, prog_root, name)
    state = vs.read_version(spark, state_root, prev_name, SAMPLE_SCHEMA)
    prog = vs.read_version(spark, prog_root, prev_name, PROGRESS_SCHEMA).first()
    max_us = prog["max_us"] if prog else None
    emitted_k = prog["emitted_k"] if prog else -1
    late = (prog["late"] or 0) if prog else 0
    if batch is not None:
        batch = batch.select("metric", "labels", "ts", "value")
        emitted_us = grid.start_us + emitted_k * grid.step_us
        b_max, missed = batch.agg(F.max(F.unix_micros("ts")), F.count_if(
            F.lit(emitted_k >= 0) & (F.unix_micros("ts") <= emitted_us))).first()
        late += missed
        if b_max is not None:
            max_us = b_max if max_us is None else max(max_us, b_max)
        samples = state.unionByName(batch)
    else:
        samples = state
    if final:
        ready_k = grid.last_index
    elif max_us is None:
        ready_k = -1
    else:
        wm_us = max_us - lateness_s * 1_000_000
        # ticks strictly before the watermark are complete
        ready_k = min(grid.last_index, -(-(wm_us - grid.start_us) // grid.step_us) - 1)
    # The samples feed three rule evaluations and the next state: keep them.
    samples = samples.persist()
    try:
        if ready_k > emitted_k:
            out = _evaluate(samples, grid, emitted_k + 1, ready_k)
            emitted_k = ready_k
        else:
            out = spark.createDataFrame([], OUT_SCHEMA)
        vs.write_version(out, out_root, name)
        needed_s = max(aj.LOOKBACK_S, aj.RATE_RANGE_S) + _hold_ticks(grid) * grid.step_s
        keep_from = grid.start_us + (emitted_k + 1) * grid.step_us - needed_s * 1_000_000
        vs.write_version(samples.where(F.unix_micros("ts") >= F.lit(keep_from)), state_root, name)
    finally:
        samples.unpersist()
    vs.write_version(spark.createDataFrame([(max_us, emitted_k, late)], PROGRESS_SCHEMA), prog_root, name)


def run(stream: DataFrame, root: str, grid: ser.TickGrid = aj.DEFAULT_GRID,
        lateness_s: int = LATENESS_S, complete: bool = False) -> None:
    """Process the available samples; emit the remaining ticks only when the
    input is ``complete``."""
    spark = stream.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch feeds the watermark, the evaluation and the state.
        batch = batch.persist()
        try:
            _step(spark, root, vs.version_name(batch_id), batch, grid, lateness_s, final=False)
        finally:
            batch.unpersist()

    q = (stream.writeStream.foreachBatch(sink)
         .option("checkpointLocation", f"{root}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if not complete:
        return
    last = vs.latest(spark, f"{root}/progress")
    if last is not None:
        prog = vs.read_version(spark, f"{root}/progress", last, PROGRESS_SCHEMA).first()
        if prog is not None and prog["emitted_k"] >= grid.last_index:
            return  # every tick is out already; a rerun changes nothing
    batch_no = int(last.split("_")[0]) if last else 0
    _step(spark, root, vs.version_name(batch_no, 1), None, grid, lateness_s, final=True)


def late_samples(spark: SparkSession, root: str) -> int:
    """Samples so far that arrived after a tick they belong to was emitted."""
    last = vs.latest(spark, f"{root}/progress")
    row = vs.read_version(spark, f"{root}/progress", last, PROGRESS_SCHEMA).first()
    return (row["late"] or 0) if row else 0


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    versions = vs.committed_versions(spark, f"{root}/out")
    if not versions:
        return spark.createDataFrame([], OUT_SCHEMA)
    return spark.read.schema(OUT_SCHEMA).parquet(*[f"{root}/out/version={v}" for v in versions])
