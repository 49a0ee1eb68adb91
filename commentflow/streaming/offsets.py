"""Which records of a topic a job has applied, as ranges of offsets.

Offsets have few gaps, so the ranges stay few however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = "topic string, partition int, first bigint, last bigint"
PARTITION = ["topic", "partition"]
# Offsets are first joined up within blocks of this length, which many tasks share.
BLOCK = 4096


def ranges_of(records: DataFrame) -> DataFrame:
    """Ranges of the offsets in ``records``; none crosses a block's end."""
    blocks = Window.partitionBy(*PARTITION, "block").orderBy("offset")
    points = records.select(*PARTITION, "offset").distinct().withColumn("block", F.floor(F.col("offset") / BLOCK))
    runs = points.withColumn("run", F.col("offset") - F.row_number().over(blocks))
    return runs.groupBy(*PARTITION, "block", "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("block", "run")


def joined_up(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible."""
    order = Window.partitionBy(*PARTITION).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("starts", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    runs = starts.withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*PARTITION, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def unapplied(records: DataFrame, applied: DataFrame) -> DataFrame:
    """Records outside the ``applied`` ranges.  Only ranges that reach the
    records' lowest offset are compared: one for each partition, or few."""
    lowest = records.groupBy(*PARTITION).agg(F.min("offset").alias("lowest"))
    near = applied.join(lowest, PARTITION).where(F.col("last") >= F.col("lowest"))
    r, a = records.alias("r"), near.alias("a")
    same = [F.col(f"r.{c}") == F.col(f"a.{c}") for c in PARTITION]
    return r.join(a, [*same, F.col("r.offset").between(F.col("a.first"), F.col("a.last"))], "left_anti")

