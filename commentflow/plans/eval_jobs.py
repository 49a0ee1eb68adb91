"""Evaluation jobs over the ``eval_logits`` table (one row per example
scored in a training epoch, with its split and batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.operators import evaluation as ev
from commentflow.operators.calibration import calibrated
from commentflow.session import read_table


def _logits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.dedupe_logged(read_table(spark, tables_dir, "eval_logits"))


def bce_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of batch-mean cross-entropies per run, epoch and split."""
    return ev.batch_mean_loss(_logits(spark, tables_dir), ["run_id", "epoch", "split"]).select(
        "run_id", "epoch", "split", "loss", "batches", "rows")


def score_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sigmoid score and thresholded prediction per logged example."""
    return ev.scored(_logits(spark, tables_dir)).select(
        "run_id", "epoch", "split", "example_id", "labels", "score", "prediction")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact validation AUC per run and epoch."""
    val = _logits(spark, tables_dir).where(F.col("split") == "val")
    # Logits rank as the sigmoid scores do, so the AUC is computed on logits.
    return ev.exact_auc(val, ["run_id", "epoch"], "logit")


def threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each run and epoch classifies its validation examples at every
    possible threshold, to choose one."""
    val = _logits(spark, tables_dir).where(F.col("split") == "val")
    return ev.threshold_curve(val, ["run_id", "epoch"])


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each run, epoch and logit, how likely a comment with such a score is
    toxic, by the validation examples."""
    val = _logits(spark, tables_dir).where(F.col("split") == "val")
    return calibrated(val, ["run_id", "epoch"])


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and epoch: training loss, validation loss and AUC, and the
    distinct examples of each split."""
    lg = _logits(spark, tables_dir)
    loss = ev.batch_mean_loss(lg, ["run_id", "epoch", "split"])
    per_epoch = loss.groupBy("run_id", "epoch").agg(
        F.max(F.when(F.col("split") == "train", F.col("loss"))).alias("train_loss"),
        F.max(F.when(F.col("split") == "val", F.col("loss"))).alias("val_loss"),
        F.sum(F.when(F.col("split") == "train", F.col("rows")).otherwise(0)).cast("bigint").alias("n_train"),
        F.sum(F.when(F.col("split") == "val", F.col("rows")).otherwise(0)).cast("bigint").alias("n_val"),
    )
    auc = ev.exact_auc(lg.where(F.col("split") == "val"), ["run_id", "epoch"], "logit").select(
        "run_id", "epoch", F.col("auc").alias("val_auc"))
    return per_epoch.join(auc, ["run_id", "epoch"], "left").select(
        "run_id", "epoch", "train_loss", "val_loss", "val_auc", "n_train", "n_val")
