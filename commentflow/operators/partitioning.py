"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Inputs smaller than this many bytes per core are spread over the cores
# before a costly per-row step; larger inputs already arrive in enough
# scan partitions and are never reshuffled for it.
SMALL_BYTES_PER_CORE = 8 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame) -> DataFrame:
    """Give a costly per-row step at least one partition per core.

    Small inputs often arrive as one file with one row group, hence one
    task.  The decision uses only the plan's size estimate: a small input
    is repartitioned (a cheap shuffle), a large one is left as scanned.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) < cores * SMALL_BYTES_PER_CORE:
        return df.repartition(cores)
    return df


def dealt_out(df: DataFrame) -> DataFrame:
    """Rows dealt evenly to all tasks, before a step that costs far more per
    row than a shuffle does.

    How many partitions arrive is not known: Spark merges the small output of a
    join, for instance, into one.  The number is therefore set here, at every
    size: ``spark.sql.shuffle.partitions``, and one for each core at least.
    """
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
