"""Alert rules: a condition per label set and tick, held for a duration.

An alert row exists for each label set and tick where the condition holds.
It is ``pending`` until the condition has held without a break for the hold
duration, then ``firing``: ``tick - first_true >= hold``, where first_true
starts the current unbroken run of true ticks.  On a grid the run is
unbroken exactly when the row ``H = ceil(hold / step)`` rows back in the
label set's ordered rows is ``H`` ticks back, so one ``lag`` decides it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALERT_COLUMNS = ["alert", "labels", "tick", "value", "state", "severity"]


def hold_states(cond_rows: DataFrame, hold_s: int, step_s: int, alert: str,
                severity: str = "warning") -> DataFrame:
    """``cond_rows`` has ``labels, _k, tick, value`` where the condition held."""
    h = math.ceil(hold_s / step_s)
    w = Window.partitionBy("labels").orderBy("_k")
    if h == 0:
        firing = F.lit(True)
    else:
        back = F.lag("_k", h).over(w)
        firing = F.coalesce(back == F.col("_k") - h, F.lit(False))
    return cond_rows.select(
        F.lit(alert).alias("alert"), "labels", "_k", "tick", "value",
        F.when(firing, "firing").otherwise("pending").alias("state"),
        F.lit(severity).alias("severity"),
    )


def episodes(alert_rows: DataFrame, low_is_worse: dict) -> DataFrame:
    """Maximal unbroken runs of alert ticks that reached firing.

    ``low_is_worse`` maps an alert name to True when its peak is the lowest
    value.  Runs are found by ``k - row_number()`` (gaps and islands); the
    grouping reuses the window's partitioning.
    """
    w = Window.partitionBy("alert", "labels").orderBy("_k")
    runs = alert_rows.withColumn("_run", F.col("_k") - F.row_number().over(w))
    low = F.lit(False)
    for name, is_low in low_is_worse.items():
        low = F.when(F.col("alert") == name, F.lit(is_low)).otherwise(low)
    g = runs.withColumn("_low", low).groupBy("alert", "labels", "_run").agg(
        F.min("tick").alias("started_at"),
        F.min(F.when(F.col("state") == "firing", F.col("tick"))).alias("fired_at"),
        F.max("tick").alias("ended_at"),
        F.count(F.lit(1)).alias("ticks"),
        F.min("value").alias("_min"), F.max("value").alias("_max"),
        F.first("_low").alias("_low"),
    )
    return g.where(F.col("fired_at").isNotNull()).select(
        "alert", "labels", "started_at", "fired_at", "ended_at", "ticks",
        F.when(F.col("_low"), F.col("_min")).otherwise(F.col("_max")).alias("peak"),
    )
