"""Versions of source comments, from the changes of a table without a key.

An update names the old row only by its content, so it continues the
earliest-added current version with that content.  Two steps find the chains of
versions, and neither gathers one content or one comment in a task:

* Per content, additions and endings are numbered over range-sorted rows; the
  k-th effective ending ends the k-th version.  An ending that finds no current
  version has no effect, which running minima of the live count tell.
* Each update links its new version to the one it ended.  Version numbers come
  from pointer jumping: every round doubles how far back a link reaches, so a
  comment with a million versions takes twenty rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentflow.operators.ranking import range_sorted
from commentflow.operators.upsert import image_digest
from commentflow.session import workspace

_EARLIER = (Window.unboundedPreceding, -1)


def numbered(changes: DataFrame) -> DataFrame:
    """``changes`` with ``k``: for an insert its number among those of its
    ``image``, for a retraction that of the insert it ends, or null if none is
    live.  Takes ``image``, ``change`` and ``order``, which is unique."""
    spark = changes.sparkSession
    workspace(spark)
    rows = range_sorted(changes, ["image", "order"], int(spark.conf.get("spark.sql.shuffle.partitions")))
    added = (F.col("change") == "insert").cast("int")
    within = Window.partitionBy("image", "_pid").orderBy("_pos")
    rows = rows.withColumns({"inserts": F.sum(added).over(within), "live": F.sum(2 * added - 1).over(within)})
    rows = rows.withColumn("low", F.min("live").over(within.rowsBetween(*_EARLIER)))

    # What the tasks before have counted; one row for each image and task.
    earlier = Window.partitionBy("image").orderBy("_pid").rowsBetween(*_EARLIER)
    tasks = rows.groupBy("image", "_pid").agg(F.sum(added).alias("i"), F.sum(2 * added - 1).alias("l"), F.min("live").alias("m"))
    tasks = tasks.select("image", "_pid", "m", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c + "_before") for c in "il"])
    tasks = tasks.withColumn("m_before", F.least(F.lit(0), F.min(F.col("m") + F.col("l_before")).over(earlier))).drop("m")

    inserts, live = F.col("inserts") + F.col("i_before"), F.col("live") + F.col("l_before")
    lowest = F.least("m_before", F.col("low") + F.col("l_before"))  # nulls don't count
    # Each new low below zero is an ending without effect; -lowest of them came before.
    ended = F.when(live >= lowest, inserts - live + lowest)
    return rows.join(tasks, ["image", "_pid"]).withColumn("k", F.when(F.col("change") == "insert", inserts).otherwise(ended)).select(*changes.columns, "k")


def chain_places(links: DataFrame) -> DataFrame:
    """Where each node of a chain stands: ``node, first, steps`` from ``node,
    previous``.  A node has one previous node and is that of one at most; first
    nodes, which have none, are left out."""
    known = links.select(F.col("node").alias("previous"), F.lit(True).alias("linked"))
    state = links.join(known, "previous", "left").select(
        "node", F.col("previous").alias("first"), F.lit(1).cast("long").alias("steps"), F.col("linked").isNull().alias("done")).checkpoint()
    while not state.where(~F.col("done")).isEmpty():
        # Open nodes reach back equally far, to different nodes: no key repeats.
        target = state.select(F.col("node").alias("first"), F.col("first").alias("f"), F.col("steps").alias("s"), F.col("done").alias("d"))
        moved = state.where(~F.col("done")).join(target, "first")
        moved = moved.select("node", F.col("f").alias("first"), (F.col("steps") + F.col("s")).alias("steps"), F.col("d").alias("done"))
        state = state.where("done").unionByName(moved).checkpoint()
    return state.drop("done")


def versions(changes: DataFrame) -> DataFrame:
    """One row per version, from decoded changes.

    Columns: ``topic, partition, offset`` of the record that added it; the same
    with ``first_`` for the comment's first version; ``version`` from 1;
    ``comment_text, labels``; ``valid_from``, ``valid_to`` and ``ended_by`` ('u'
    or 'd'), the latter two null while the version is current.
    """
    record = F.struct("topic", "partition", "offset").alias("node")
    events = changes.select(image_digest().alias("image"), "change", F.struct("lsn", "partition", "offset", "topic", "seq").alias("order"), record, "op", "source_ts")
    events = numbered(events).checkpoint()
    ends = events.where((F.col("change") == "retract") & F.col("k").isNotNull()).select(
        "image", "k", F.col("node").alias("ended"), F.col("op").alias("ended_by"), F.col("source_ts").alias("valid_to"))
    added = events.where(F.col("change") == "insert").select("image", "k", "node").join(ends, ["image", "k"], "left").drop("image", "k").checkpoint()
    links = added.where(F.col("ended_by") == "u").select(F.col("ended").alias("node"), F.col("node").alias("previous"))
    placed = added.drop("ended").join(chain_places(links), "node", "left")
    texts = changes.where(F.col("change") == "insert").select(record, "comment_text", "labels", F.col("source_ts").alias("valid_from"))
    first = F.coalesce("first", "node")
    return placed.join(texts, "node").select(
        "node.*", *[first[c].alias("first_" + c) for c in ("topic", "partition", "offset")],
        (F.coalesce("steps", F.lit(0)) + 1).cast("int").alias("version"), "comment_text", "labels", "valid_from", "valid_to", "ended_by")
