"""Classifier evaluation over logged logits.

Loss is binary cross-entropy on logits, written in the overflow-free form
``max(z, 0) - z*y + log1p(exp(-|z|))``; an epoch's loss is the plain mean of
its batch means.  AUC is exact: scores are grouped, and each distinct score
adds ``pos * (neg_below + neg / 2)``, where ``neg_below`` comes from a
running sum over the distinct scores.  Running sums go in two steps: within
narrow ranges of scores, then over the totals of the ranges, whose number
does not grow with the data.  So no task orders all scores of a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD = 0.45


def bce(z: Column, y: Column) -> Column:
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def dedupe_logged(df: DataFrame, keys=("run_id", "epoch", "example_id")) -> DataFrame:
    """Rows logged twice (same run, epoch and example) count once."""
    return df.dropDuplicates(list(keys))


def batch_mean_loss(df: DataFrame, group: list, batch_col: str = "batch_no",
                    logit_col: str = "logit", label_col: str = "labels") -> DataFrame:
    """Mean over batches of each batch's mean loss, per ``group``."""
    per_batch = df.groupBy(*group, batch_col).agg(
        F.avg(bce(F.col(logit_col), F.col(label_col).cast("double"))).alias("_bl"),
        F.count(F.lit(1)).alias("_n"),
    )
    return per_batch.groupBy(*group).agg(
        F.avg("_bl").alias("loss"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("_n").cast("bigint").alias("rows"),
    )


def score_range(score: Column) -> Column:
    """The number of the narrow range that holds ``score``; it never falls as
    the score rises.  Ranges widen with the distance from zero."""
    size = F.floor(F.log1p(F.abs(score) * 1000) * 1000)
    return F.when(F.isnan(score), F.lit(2**63 - 1)).when(score < 0, -size - 1).otherwise(size)


def exact_auc(df: DataFrame, group: list, score_col: str, label_col: str = "labels") -> DataFrame:
    """Exact ROC AUC per ``group`` (ties count half); null with one class."""
    per_score = df.groupBy(*group, score_col).agg(
        F.count_if(F.col(label_col) == 1).alias("_pos"),
        F.count_if(F.col(label_col) != 1).alias("_neg"),
    )
    per_score = per_score.withColumn("_range", score_range(F.col(score_col)))

    def below(keys: list, order: str) -> Column:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_neg").over(w), F.lit(0))

    ranges = per_score.withColumn("_below", below([*group, "_range"], score_col)).groupBy(*group, "_range").agg(
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_area"),
        F.sum("_pos").alias("_pos"),
        F.sum("_neg").alias("_neg"),
    )
    agg = ranges.withColumn("_below", below(group, "_range")).groupBy(*group).agg(
        F.sum(F.col("_area") + F.col("_pos") * F.col("_below")).alias("_area"),
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_area") / (F.col("positives") * F.col("negatives")))
    return agg.select(*group, auc.alias("auc"),
                      F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"))


def threshold_curve(df: DataFrame, group: list, logit_col: str = "logit", label_col: str = "labels") -> DataFrame:
    """How each distinct logit of a ``group`` divides its examples when only
    logits strictly above it count as positive.

    Returns ``threshold`` (the logit's sigmoid), ``tp, fp, fn, tn, precision,
    recall``; a ratio over nothing is null.  Rows without a logit are left out.
    """
    positive = F.coalesce(F.col(label_col) == 1, F.lit(False))
    per_logit = (df.where(F.col(logit_col).isNotNull())
                 .groupBy(*group, (F.col(logit_col) + F.lit(0.0)).alias(logit_col))  # -0.0 becomes 0.0
                 .agg(F.count_if(positive).alias("_pos"), F.count_if(~positive).alias("_neg"))
                 .withColumn("_range", score_range(F.col(logit_col))))

    def above(keys: list, order: str, count: str) -> Column:
        w = Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(count).over(w), F.lit(0))

    whole = Window.partitionBy(*group)
    ranges = per_logit.groupBy(*group, "_range").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg")).select(
        *group, "_range", above(group, "_range", "_pos").alias("_tp"), above(group, "_range", "_neg").alias("_fp"),
        F.sum("_pos").over(whole).alias("_positives"), F.sum("_neg").over(whole).alias("_negatives"))
    inside = [*group, "_range"]
    counts = per_logit.select(*inside, logit_col, above(inside, logit_col, "_pos").alias("_tp_inside"),
                              above(inside, logit_col, "_neg").alias("_fp_inside")).join(ranges, inside)
    tp, fp = F.col("_tp") + F.col("_tp_inside"), F.col("_fp") + F.col("_fp_inside")
    return counts.select(
        *group, logit_col, sigmoid(F.col(logit_col)).alias("threshold"), tp.alias("tp"), fp.alias("fp"),
        (F.col("_positives") - tp).alias("fn"), (F.col("_negatives") - fp).alias("tn"),
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(F.col("_positives") > 0, tp / F.col("_positives")).alias("recall"))


def scored(df: DataFrame, logit_col: str = "logit", threshold: float = THRESHOLD) -> DataFrame:
    """Sigmoid score and a prediction positive when the score is strictly above ``threshold``."""
    s = sigmoid(F.col(logit_col))
    return df.withColumn("score", s).withColumn("prediction", (s > F.lit(threshold)).cast("int"))
