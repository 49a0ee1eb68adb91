"""How long source changes take to be captured and to reach the change topic.

Changes are first counted by minute and lag in milliseconds.  Counts of
separate batches add up, and exact percentiles follow from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentflow.sources.changes import envelopes

MINUTE = 60_000


def lag_counts(records: DataFrame) -> DataFrame:
    """``minute, kind, lag, n`` from distinct topic records.

    ``kind`` is 'capture' (the lag is null if the capture time is missing) or
    'topic'.  Rows copied at a snapshot (op r) and changes without a source
    time are left out.
    """
    p = F.col("e.payload")
    changed = p["source"]["ts_ms"]
    lags = F.array(
        F.struct(F.lit("capture").alias("kind"), (p["ts_ms"] - changed).alias("lag")),
        F.struct(F.lit("topic").alias("kind"), (F.unix_millis("timestamp") - changed).alias("lag")),
    )
    rows = envelopes(records).where((p["op"] != "r") & changed.isNotNull()).select(
        F.timestamp_millis(changed - F.pmod(changed, F.lit(MINUTE))).alias("minute"), F.inline(lags))
    return rows.groupBy("minute", "kind", "lag").agg(F.count(F.lit(1)).alias("n"))


def lag_summary(counts: DataFrame) -> DataFrame:
    """Per minute: ``changes``, and for each kind of lag the smallest value that
    50 and 95 % of its lags do not exceed, and the greatest; null without lags."""
    merged = counts.groupBy("minute", "kind", "lag").agg(F.sum("n").alias("n"))
    lags = Window.partitionBy("minute", "kind", F.col("lag").isNull())
    upto = F.sum("n").over(lags.orderBy("lag").rowsBetween(Window.unboundedPreceding, 0))
    placed = merged.withColumns({"upto": upto, "all": F.sum("n").over(lags)})

    def reached(kind: str, percent: int) -> Column:
        return F.min(F.when((F.col("kind") == kind) & (F.col("upto") * 100 >= F.col("all") * percent), F.col("lag")))

    columns = [F.sum(F.when(F.col("kind") == "topic", F.col("n"))).alias("changes")]
    for kind in ("capture", "topic"):
        columns += [reached(kind, 50).alias(f"{kind}_p50"), reached(kind, 95).alias(f"{kind}_p95"),
                    F.max(F.when(F.col("kind") == kind, F.col("lag"))).alias(f"{kind}_max")]
    return placed.groupBy("minute").agg(*columns)
