"""Calibrated probabilities: the never-falling function of the score that fits
the outcomes best (isotonic regression).

Neighbouring scores whose outcomes fall are pooled until none do.  Pools made
within a range of scores stay together in the whole solution, so ranges are
pooled by tasks of their own first.  What is left for one task per group are the
pools: with strictly rising shares of whole numbers, n examples give at most
about n^(2/3) of them.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.operators.evaluation import score_range, sigmoid

# Neighbouring narrow ranges that one task pools together.
RANGES_AT_ONCE = 256


def pools(counts: Iterable[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Pools of neighbours as ``(entries, examples, positives)``, from the
    examples and positives of each entry in order.  Shares are compared exactly."""
    out: list[tuple[int, int, int]] = []
    for examples, positives in counts:
        entries = 1
        while out and out[-1][2] * examples >= positives * out[-1][1]:
            before = out.pop()
            entries, examples, positives = entries + before[0], examples + before[1], positives + before[2]
        out.append((entries, examples, positives))
    return out


def _pooled(rows: pd.DataFrame, order: str) -> tuple[pd.DataFrame, list]:
    rows = rows.sort_values(order, ignore_index=True)
    return rows, pools(zip(rows["examples"].tolist(), rows["positives"].tolist()))


def calibrated(df: DataFrame, group: list, logit_col: str = "logit", label_col: str = "labels") -> DataFrame:
    """One row per ``group`` and distinct logit: ``score, examples, positives``
    and the calibrated ``probability``.  A label other than 1 counts as
    negative; rows without a logit are left out."""
    per_logit = (df.where(F.col(logit_col).isNotNull())
                 .groupBy(*group, (F.col(logit_col) + F.lit(0.0)).alias(logit_col))  # -0.0 becomes 0.0
                 .agg(F.count(F.lit(1)).alias("examples"), F.count_if(F.coalesce(F.col(label_col) == 1, F.lit(False))).alias("positives")))

    def within_range(rows: pd.DataFrame) -> pd.DataFrame:
        rows, found = _pooled(rows, logit_col)
        rows["_pool"] = [number for number, pool in enumerate(found) for _ in range(pool[0])]
        return rows

    def over_ranges(rows: pd.DataFrame) -> pd.DataFrame:
        rows, found = _pooled(rows, "_first")
        rows["probability"] = [positives / examples for entries, examples, positives in found for _ in range(entries)]
        return rows.drop(columns=["_first", "examples", "positives"])

    names = ", ".join(f"`{name}` {df.schema[name].dataType.simpleString()}" for name in group)
    ranged = per_logit.withColumn("_range", F.floor(score_range(F.col(logit_col)) / RANGES_AT_ONCE))
    pooled = ranged.groupBy(*group, "_range").applyInPandas(
        within_range, f"{names}, `{logit_col}` double, examples long, positives long, _range long, _pool long")
    key = [*group, "_range", "_pool"]
    fitted = pooled.groupBy(*key).agg(F.min(logit_col).alias("_first"), F.sum("examples").alias("examples"), F.sum("positives").alias("positives"))
    fitted = fitted.groupBy(*group).applyInPandas(over_ranges, f"{names}, _range long, _pool long, probability double")
    return pooled.join(fitted, key).select(*group, logit_col, sigmoid(F.col(logit_col)).alias("score"), "examples", "positives", "probability")
