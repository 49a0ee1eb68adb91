"""Training-data preparation, the classifier, and recorded training runs.

Production rows are the cleaning model's result over the staging tables.
``train_test_split`` .. ``pad_batches`` prepare them as the training loop
consumes them; ``train_head`` fits the toxicity classifier and scores the
test split; ``training_run`` does the whole extract-split-train-evaluate
cycle and records parameters, per-epoch metrics and weights.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.operators import dataset as ds
from commentflow.operators import evaluation as ev
from commentflow.operators import model as mdl
from commentflow.plans import staging_jobs as sj
from commentflow.session import workspace

# Training parameters: batch 64, at most 512 ids, 30% held out, one epoch,
# threshold 0.45, learning rates 5e-4 (weights) and 1e-5 (bias), dropout 0.3.
PARAMS = {
    "batch_size": 64, "max_length": 512, "test_share": 0.3, "epochs": 1,
    "threshold": 0.45, "lr_weights": 5e-4, "lr_bias": 1e-5, "dropout": 0.3,
    "smoothing": 10.0, "doubt": 30.0, "seed": 0,
}
COLUMNS = ["split", "batch_id", "labels", "input_ids", "attention_mask"]


def _production(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sj.clean_table(spark, tables_dir)


def _labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("labels").isin(0, 1))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Production rows split 70/30 (exactly ceil(0.3 n) test rows), seeded."""
    return ds.split(_production(spark, tables_dir), seed).select(
        "split", "labels", "input_ids", "attention_mask")


def shuffle_batches(spark: SparkSession, tables_dir: str, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Each split's rows in batches of 64; training rows shuffled by seed and epoch."""
    sp = ds.split(_production(spark, tables_dir), seed)
    return ds.batches(sp, seed, epoch).select(*COLUMNS)


def pad_batches(spark: SparkSession, tables_dir: str, seed: int = 0, epoch: int = 1) -> DataFrame:
    """Batches with ids and mask right-padded to the batch's longest row."""
    sp = ds.split(_production(spark, tables_dir), seed)
    return ds.pad(ds.batches(sp, seed, epoch).select(*COLUMNS)).select(*COLUMNS)


def encode_features(spark: SparkSession, tables_dir: str, seed: int = 0, encoder=None) -> DataFrame:
    """The frozen encoder's first-position vector for each padded row."""
    padded = pad_batches(spark, tables_dir, seed)
    return mdl.encode_features(padded, encoder or mdl.SeededEncoder(seed)).select("split", "batch_id", "labels", "features")


def head_forward(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Logits from encoded features through the (freshly initialised) head."""
    feats = encode_features(spark, tables_dir, seed)
    return mdl.head_forward(feats, mdl.HeadWeights.init(seed)).select(
        "split", "batch_id", "labels", "logit")


def train_frozen_head(spark: SparkSession, tables_dir: str, epochs: int = 1, seed: int = 0,
                      encoder=None) -> DataFrame:
    """The frozen-encoder procedure: encode padded batches, train the head
    (dropout, 768 -> 3072, ReLU, 3072 -> 1) with Adam at 5e-4 on the first
    layer and 1e-5 on the second, and score the test split.  Returns
    ``labels, score`` per test row.  With the seeded stand-in encoder the
    scores carry little signal; pass a pretrained one as ``encoder``."""
    encoder = encoder or mdl.SeededEncoder(seed)
    sp = ds.split(_labelled(_production(spark, tables_dir)), seed)
    head = mdl.HeadWeights.init(seed)
    first = ds.pad(ds.batches(sp, seed, 1).select(*COLUMNS))
    for epoch in range(1, epochs + 1):
        batched = first if epoch == 1 else ds.pad(ds.batches(sp, seed, epoch).select(*COLUMNS))
        head, _ = mdl.train_head_epoch(batched.where(F.col("split") == "train"), head, PARAMS["lr_weights"],
                                       PARAMS["lr_bias"], PARAMS["dropout"], seed + epoch, encoder=encoder)
    # Test rows keep their split order in every epoch's numbering.
    test = mdl.encode_features(first.where(F.col("split") == "test"), encoder)
    return mdl.head_forward(test, head).select("labels", ev.sigmoid(F.col("logit")).alias("score"))


def _fit(prod: DataFrame, params: dict, on_epoch=None):
    """Split, start the model from the training rows' counts, train epochs.

    Returns the model and the split rows; ``on_epoch(epoch, model,
    train_loss)`` is called after each epoch."""
    sp = ds.split(_labelled(prod), params["seed"], params["test_share"])
    train = sp.where(F.col("split") == "train")
    model = mdl.initial_model(train, params["smoothing"], params["doubt"])
    for epoch in range(1, params["epochs"] + 1):
        batched = ds.batches(train, params["seed"], epoch, params["batch_size"])
        model, loss = mdl.train_epoch(batched, model, params["lr_weights"], params["dropout"],
                                      params["seed"] + epoch, lr_bias=params["lr_bias"])
        if on_epoch is not None:
            on_epoch(epoch, model, loss, sp)
    return model, sp


def train_head(spark: SparkSession, tables_dir: str, epochs: int = 1) -> DataFrame:
    """Fit the classifier on the training split and score the test split."""
    params = dict(PARAMS, epochs=epochs)
    model, sp = _fit(_production(spark, tables_dir), params)
    test = sp.where(F.col("split") == "test")
    return mdl.logits(test, model).select(
        "labels", ev.sigmoid(F.col("logit")).alias("score"))


def training_run(spark: SparkSession, tables_dir: str, runs_root: str | None = None,
                 epochs: int = 1, production: str | None = None) -> DataFrame:
    """Extract, split, batch, train and evaluate; record the run.

    Reads the table named ``production``, or without one the rows that cleaning
    the staging tables gives; writes neither.  Appends the run's parameters, one
    metrics row per epoch and the weights of each epoch under ``runs_root``, and
    returns this run's metrics rows.
    """
    runs_root = runs_root or f"{workspace(spark)}/commentflow/runs"
    run_id = uuid.uuid4().hex
    params = dict(PARAMS, epochs=epochs)
    prod = spark.table(production) if production else _production(spark, tables_dir)
    started = _dt.datetime.now(_dt.timezone.utc)
    spark.createDataFrame(
        [(run_id, k, str(v), started) for k, v in sorted(params.items())],
        "run_id string, key string, value string, recorded_at timestamp",
    ).write.mode("append").partitionBy("run_id").parquet(f"{runs_root}/params")

    def record(epoch, model, train_loss, sp):
        test = sp.where(F.col("split") == "test")
        val = ds.batches(test, params["seed"], epoch, params["batch_size"])
        scored = mdl.logits(val, model).persist()
        try:
            val_loss = ev.batch_mean_loss(scored.withColumn("_g", F.lit(1)), ["_g"], "batch_id").first()
            auc = ev.exact_auc(scored.withColumn("_g", F.lit(1)), ["_g"], "logit").first()
            counts = {r["split"]: r["count"] for r in sp.groupBy("split").count().collect()}
        finally:
            scored.unpersist()
        spark.createDataFrame(
            [(run_id, epoch, counts.get("train", 0), counts.get("test", 0), train_loss,
              val_loss["loss"] if val_loss else None, auc["auc"] if auc else None)],
            "run_id string, epoch int, n_train bigint, n_val bigint, train_loss double, "
            "val_loss double, val_auc double",
        ).write.mode("append").partitionBy("run_id").parquet(f"{runs_root}/metrics")
        weights = [(run_id, epoch, int(t), float(w)) for t, w in zip(model.tokens, model.weights)]
        weights.append((run_id, epoch, -1, float(model.bias)))
        spark.createDataFrame(weights, "run_id string, epoch int, token bigint, weight double") \
            .write.mode("append").partitionBy("run_id").parquet(f"{runs_root}/weights")

    _fit(prod, params, record)
    return (spark.read.parquet(f"{runs_root}/metrics").where(F.col("run_id") == run_id)
            .select("run_id", "epoch", "n_train", "n_val", "train_loss", "val_loss", "val_auc"))
