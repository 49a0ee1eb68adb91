"""Joining rows with what is known of their group, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group is broadcast when it holds more than this share of all rows, so
# fewer than this many groups ever are.
MOST_BROADCAST = 1000


def join_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add to each row the other columns of its group.

    Both sides have the column ``key``, which is never null.  ``groups`` has one
    row for every key and its number of rows as ``size``; it is read three
    times, so pass a stored or checkpointed table.  Large groups are joined by
    broadcast and stay where their rows are; only the rest is shuffled by key,
    so no key gathers a large share of the rows in one task.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    is_large = F.col("size") * MOST_BROADCAST > total
    large = F.broadcast(groups.where(is_large))
    spread = rows.join(large.select("key"), "key", "left_anti").join(groups.where(~is_large), "key")
    return rows.join(large, "key").unionByName(spread)
