"""Exact ranks over a whole DataFrame without a single-task window.

Rows are range-partitioned on the order key plus a per-row tiebreak, so no
key -- not even one value shared by a third of the rows -- lands in one
task.  Each partition is sorted and numbers its rows; the partitioned,
numbered rows are checkpointed to the shared checkpoint folder, which
fixes the numbering and survives executor loss.  Per-partition counts (one
row per partition and group) then give each partition's offset.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentflow.session import workspace


def with_tiebreak(df: DataFrame, name: str = "_tb") -> DataFrame:
    """A per-row id, unique within one evaluation of ``df``; it only orders
    rows that are otherwise equal, so which of them comes first is free."""
    return df.withColumn(name, F.monotonically_increasing_id())


def range_sorted(df: DataFrame, keys: list, partitions: int) -> DataFrame:
    """``df`` sorted over all tasks by ``keys`` and checkpointed, with the task of
    each row as ``_pid`` and an ascending position as ``_pos``."""
    # The range bounds come from a sample of the input, so the input is
    # kept for the two passes (sample, then partition) instead of computed twice.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return (
            source.repartitionByRange(partitions, *keys)
            .sortWithinPartitions(*keys)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_pos", F.monotonically_increasing_id())
        ).checkpoint(eager=True)
    finally:
        source.unpersist()


def exact_rank(df: DataFrame, order: list, group: list | None = None,
               rank_col: str = "_rank", partitions: int | None = None,
               total_col: str | None = None, max_groups: int | None = None) -> DataFrame:
    """Add ``rank_col`` (1-based) ranking rows by ``order`` within ``group``.

    ``order`` must end with a column that is unique per row (a tiebreak),
    so that the ranking is total.  With ``total_col``, each row also gets
    its group's row count.  ``max_groups``, when the caller knows it, bounds
    the offsets table (partitions x groups), which is then broadcast; without
    it Spark chooses the join.  Returns the ranked rows.
    """
    spark = df.sparkSession
    workspace(spark)  # makes sure a checkpoint folder is set
    group = list(group or [])
    keys = [F.col(g) for g in group] + [c if isinstance(c, Column) else F.col(c) for c in order]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = range_sorted(df, keys, n_parts)
    counts = ranged.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_cnt").over(Window.partitionBy(*group)))
    offsets = offsets.drop("_cnt")
    if not group:
        max_groups = 1
    if max_groups is not None:
        offsets = F.broadcast(offsets)
    ranked = ranged.join(offsets, ["_pid", *group]).withColumn(rank_col, F.col("_off") + F.col("_pos") - F.col("_first") + 1)
    return ranked.drop("_pid", "_pos", "_first", "_off")
