"""What a receiver hears of firing alerts.

Alerts are sent in groups, so that an outage gives a few messages and not one
for each host.  A group opens when an alert fires, waits ``GROUP_WAIT_S`` for
others, and is then flushed every ``GROUP_INTERVAL_S`` until nothing fires any
more.  A flush lists what fires, and once what has resolved since.

When a group is flushed depends only on the times at which anything in it fires.
These are at most one span for each evaluation tick, however many alerts there
are, so the timers run over spans, one task for each group.  Episodes are then
compared with their group's few flush times, all in parallel.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_WAIT_S, GROUP_INTERVAL_S = 30, 300


def flush_times(spans: list, end: int, wait: int = GROUP_WAIT_S, interval: int = GROUP_INTERVAL_S) -> list:
    """``(time, sent)`` of each flush of a group up to ``end``, in seconds.

    ``spans`` are the (first, past-the-last) seconds at which something fires,
    by first second.  A group whose first flush finds nothing firing is closed
    without a message.
    """
    out, at, clear, first = [], None, -1, True
    for start, stop in [*spans, (end + 1, end + 1)]:
        # Flushes before this span see only what the spans before it fired.
        while at is not None and at < min(start, end + 1):
            firing = at < clear
            out.append((at, firing or not first))
            at, first = (at + interval, False) if firing else (None, True)
        if at is None:
            at, first = start + wait, True
        clear = max(clear, stop)
    return out


def notifications(episodes: DataFrame, end, step_s: int, receiver: str, group_by: tuple = ()) -> DataFrame:
    """Each episode with the messages about it that ``receiver`` gets by ``end``.

    ``episodes`` has ``alert, labels, fired_at, ended_at``; an episode is resolved
    ``step_s`` seconds after ``ended_at``.  Episodes that agree in the columns
    ``group_by`` share a group; without any, all do.  Of several episodes of one
    alert and label set, a flush takes the latest only.  Returns ``receiver,
    alert, labels, fired_at, first_sent_at, resolved_sent_at, messages``.
    """
    last = int(end.timestamp())
    series = Window.partitionBy("alert", "labels").orderBy("fired_at")
    rows = episodes.select(
        "alert", "labels", "fired_at", F.to_json(F.struct(F.lit(0).alias("group"), *group_by)).alias("group"),
        F.unix_seconds("fired_at").alias("fired"), (F.unix_seconds("ended_at") + step_s).alias("resolved"),
        F.lead(F.unix_seconds("fired_at")).over(series).alias("next"))

    def schedule(spans: pd.DataFrame) -> pd.DataFrame:
        ordered = spans.sort_values("fired")
        times = flush_times(list(zip(ordered["fired"].tolist(), ordered["resolved"].tolist())), last)
        return pd.DataFrame({"group": [spans["group"].iloc[0]], "flushes": [[{"at": at, "sent": sent} for at, sent in times]]})

    spans = rows.groupBy("group", "fired").agg(F.max("resolved").alias("resolved"))
    flushes = spans.groupBy("group").applyInPandas(schedule, "group string, flushes array<struct<at: bigint, sent: boolean>>")
    taken = F.filter("flushes", lambda f: (f["at"] >= F.col("fired")) & F.coalesce(f["at"] < F.col("next"), F.lit(True)))
    closing = F.get(F.filter("taken", lambda f: f["at"] >= F.col("resolved")), F.lit(0))
    sent = F.filter("taken", lambda f: f["sent"] & F.coalesce(f["at"] <= F.col("closing.at"), F.lit(True)))
    listed = rows.join(flushes, "group").withColumn("taken", taken).withColumn("closing", closing).withColumn("listed", sent)
    return listed.select(
        F.lit(receiver).alias("receiver"), "alert", "labels", "fired_at",
        F.timestamp_seconds(F.get("listed", F.lit(0))["at"]).alias("first_sent_at"),
        F.timestamp_seconds(F.when(F.col("closing.sent"), F.col("closing.at"))).alias("resolved_sent_at"),
        F.size("listed").cast("bigint").alias("messages"))
