"""The toxicity classifier and its pieces, as Spark jobs.

Classifier: a linear model over the presence of tokens.  Every token of the
training rows has a weight, which starts at the smoothed log ratio of its
document frequency in positive and negative rows (one partially aggregated
count per token); the bias starts at the class log-odds.  Then
mini-batch Adam (batches of 64, dropout on the inputs) refines them.
Training is data-parallel: batches are dealt to shards, each shard runs
Adam over its batches in order inside ``mapInPandas`` (rows stream through
in Arrow batches, never a whole shard in memory), and the shard weights
are averaged by row count on the executors (iterative parameter mixing).
Only the model -- bounded by the vocabulary -- ever reaches the driver.

Frozen encoder and head (``encode_features``, ``head_forward``): an encoder
that maps padded token batches to a first-position vector per row, and the
head ``dropout -> linear(768, 3072) -> ReLU -> linear(3072, 1)``, in NumPy on
executors.  The caller passes a pretrained encoder; ``SeededEncoder`` stands
in for one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Callable, Iterator, Optional, Tuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentflow.session import ship_package

SPECIAL_TOKENS = (0, 100, 101, 102, 103)


@dataclass
class EvidenceModel:
    tokens: np.ndarray            # token ids, ascending
    weights: np.ndarray           # one weight per token
    bias: float
    params: dict = field(default_factory=dict)

    def index(self) -> dict:
        return {int(t): i for i, t in enumerate(self.tokens)}


def initial_model(train: DataFrame, smoothing: float = 10.0, doubt: float = 30.0,
                  ids_col: str = "input_ids", label_col: str = "labels") -> EvidenceModel:
    """One weight per token of the training rows, from its document frequencies.

    ``smoothing`` rows with the overall share of positives are added to each
    token's counts.  The weight is then scaled by ``c / (c + doubt)``, where
    ``c`` is the chi-square statistic of the token's positives against that
    share, so tokens without clear evidence start near zero but none is left
    out.  The vocabulary bounds the model.
    """
    totals = train.agg(F.count_if(F.col(label_col) == 1).alias("p"),
                       F.count_if(F.col(label_col) == 0).alias("n")).first()
    p, n = int(totals["p"]), int(totals["n"])
    per_token = (
        train.select(label_col, F.explode(F.array_distinct(ids_col)).alias("token"))
        .where(~F.col("token").isin(*SPECIAL_TOKENS))
        .groupBy("token")
        .agg(F.count_if(F.col(label_col) == 1).alias("pos"),
             F.count_if(F.col(label_col) == 0).alias("neg"))
    )
    bias = math.log((p + 1.0) / (n + 1.0))
    share = (p + 1.0) / (p + n + 2.0)
    ratio = F.log((F.col("pos") + smoothing * share) / (F.col("neg") + smoothing * (1 - share))) - bias
    expected = share * (F.col("pos") + F.col("neg"))
    clear = F.pow(F.col("pos") - expected, F.lit(2)) / (expected * (1 - share))
    weighted = per_token.select("token", (ratio * clear / (clear + doubt)).alias("w"))
    rows = sorted((int(r["token"]), float(r["w"])) for r in weighted.collect())
    tokens = np.array([t for t, _ in rows], dtype=np.int64)
    weights = np.array([w for _, w in rows], dtype=np.float64)
    return EvidenceModel(tokens, weights, bias, {"smoothing": smoothing, "doubt": doubt, "positives": p, "negatives": n})


def _features(ids_lists, index: dict, k: int):
    """Sparse presence rows: (row indices, feature indices)."""
    rows, cols = [], []
    for r, ids in enumerate(ids_lists):
        seen = {index[t] for t in ids if t in index}
        rows.extend([r] * len(seen))
        cols.extend(seen)
    return np.array(rows, dtype=np.int64), np.array(cols, dtype=np.int64)


def _logits(ids_lists, index: dict, w: np.ndarray, b: float, mask=None) -> np.ndarray:
    r, c = _features(ids_lists, index, len(w))
    contrib = w[c] if mask is None else w[c] * mask
    z = np.full(len(ids_lists), b, dtype=np.float64)
    np.add.at(z, r, contrib)
    return z


def _bce(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum(z, 0) - z * y + np.log1p(np.exp(-np.abs(z)))


def batch_loss_and_gradient(ids_lists, y: np.ndarray, index: dict, w: np.ndarray, b: float,
                            keep: Optional[np.ndarray] = None):
    """Mean cross-entropy of one batch and its gradient in ``w`` and ``b``.

    ``keep`` scales each (row, token) presence, as input dropout
    does; by default every presence counts once.
    """
    r, c = _features(ids_lists, index, len(w))
    keep = np.ones(len(c)) if keep is None else keep
    z = np.full(len(ids_lists), float(b))
    np.add.at(z, r, w[c] * keep)
    loss = float(_bce(z, y).mean())
    g = (1.0 / (1.0 + np.exp(-z)) - y) / len(ids_lists)
    gw = np.zeros_like(w)
    np.add.at(gw, c, g[r] * keep)
    return loss, gw, float(g.sum())


SHARD_RESULT = T.StructType([
    T.StructField("rows", T.LongType()),
    T.StructField("batches", T.LongType()),
    T.StructField("loss_sum", T.DoubleType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])


def _train_shards(rows: DataFrame, model: EvidenceModel, lr: float, lr_bias: float,
                  dropout: float, seed: int, shards: int) -> DataFrame:
    spark = rows.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast((model.tokens, model.weights, model.bias))

    def train(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, w0, b0 = bc.value
        index = {int(t): i for i, t in enumerate(tokens)}
        w, b = w0.copy(), float(b0)
        m, v = np.zeros_like(w), np.zeros_like(w)
        mb = vb = 0.0
        step = 0
        n_rows = n_batches = 0
        loss_sum = 0.0
        rng = None
        pending = []

        def run_batch(frame):
            nonlocal w, b, m, v, mb, vb, step, n_rows, n_batches, loss_sum, rng
            if rng is None:
                rng = np.random.default_rng([seed, int(frame["batch_id"].iloc[0])])
            ids = frame["input_ids"].tolist()
            y = frame["labels"].to_numpy(dtype=np.float64)
            n_pairs = sum(len({t for t in a if t in index}) for a in ids)
            keep = (rng.random(n_pairs) >= dropout) / (1.0 - dropout) if dropout > 0 else None
            loss, gw, gb = batch_loss_and_gradient(ids, y, index, w, b, keep)
            loss_sum += loss
            step += 1
            m = 0.9 * m + 0.1 * gw
            v = 0.999 * v + 0.001 * gw * gw
            w = w - lr * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
            mb = 0.9 * mb + 0.1 * gb
            vb = 0.999 * vb + 0.001 * gb * gb
            b = b - lr_bias * (mb / (1 - 0.9 ** step)) / (math.sqrt(vb / (1 - 0.999 ** step)) + 1e-8)
            n_rows += len(ids)
            n_batches += 1

        for chunk in it:
            for batch_id, frame in chunk.groupby("batch_id", sort=True):
                if pending and pending[0]["batch_id"].iloc[0] != batch_id:
                    run_batch(pd.concat(pending))
                    pending = []
                pending.append(frame)
        if pending:
            run_batch(pd.concat(pending))
        if n_rows:
            yield pd.DataFrame({"rows": [n_rows], "batches": [n_batches], "loss_sum": [loss_sum],
                                "bias": [b], "weights": [w.tolist()]})

    shard = F.pmod(F.col("batch_id"), F.lit(shards))
    return (rows.select("batch_id", "labels", "input_ids")
            .repartition(shards, shard).sortWithinPartitions("batch_id")
            .mapInPandas(train, SHARD_RESULT))


def train_epoch(batched_train: DataFrame, model: EvidenceModel, lr: float = 5e-4,
                dropout: float = 0.3, seed: int = 0, shards: Optional[int] = None,
                lr_bias: float = 1e-5):
    """One epoch over ``batched_train`` (rows with ``batch_id``).

    Returns the averaged model and the epoch's mean of batch-mean losses.
    """
    spark = batched_train.sparkSession
    n_batches = batched_train.select("batch_id").distinct().count()
    shards = max(1, min(shards or spark.sparkContext.defaultParallelism, n_batches))
    res = _train_shards(batched_train, model, lr, lr_bias, dropout, seed, shards)
    res = res.persist()
    try:
        totals = res.agg(F.sum("rows").alias("rows"), F.sum("batches").alias("batches"),
                         F.sum("loss_sum").alias("loss_sum"),
                         (F.sum(F.col("bias") * F.col("rows"))).alias("bias_sum")).first()
        total_rows = totals["rows"]
        # Average the shard weights by rows, on the executors.
        avg = (res.select("rows", F.posexplode("weights").alias("i", "w"))
               .groupBy("i").agg((F.sum(F.col("w") * F.col("rows")) / F.lit(float(total_rows))).alias("w"))
               .orderBy("i").collect())
    finally:
        res.unpersist()
    weights = np.array([r["w"] for r in avg], dtype=np.float64) if avg else model.weights.copy()
    new = EvidenceModel(model.tokens, weights, float(totals["bias_sum"]) / total_rows, dict(model.params))
    return new, float(totals["loss_sum"]) / float(totals["batches"])


def logits(df: DataFrame, model: EvidenceModel, ids_col: str = "input_ids") -> DataFrame:
    """Add ``logit`` for every row (a vectorized UDF; the model is broadcast)."""
    from pyspark.sql.functions import pandas_udf

    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast((model.tokens, model.weights, model.bias))

    @pandas_udf("double")
    def logit_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from commentflow.operators.model import _logits

        tokens, w, b = bc.value
        index = {int(t): i for i, t in enumerate(tokens)}
        for ids in batches:
            yield pd.Series(_logits(ids.tolist(), index, w, b))

    return df.withColumn("logit", logit_udf.asNondeterministic()(F.col(ids_col)))


# ------------------------------------------------------------ encoder + head

FEATURE_DIM = 768
HIDDEN_DIM = 3072


class SeededEncoder:
    """Stands in for a pretrained encoder: its first position attends evenly
    to all unmasked tokens, each of which has its own fixed random vector."""

    def __init__(self, seed: int = 0, dim: int = FEATURE_DIM):
        self.seed, self.dim = seed, dim
        self.vectors: dict = {}  # of the tokens seen so far, at most the vocabulary

    def vector(self, token: int) -> np.ndarray:
        if token not in self.vectors:
            rng = np.random.default_rng([self.seed, token % 2**32])
            self.vectors[token] = (rng.standard_normal(self.dim) / math.sqrt(self.dim)).astype(np.float32)
        return self.vectors[token]

    def __call__(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        tokens, place = np.unique(ids, return_inverse=True)
        if not len(tokens):
            return np.zeros((len(ids), self.dim), dtype=np.float32)
        counts = np.zeros((len(ids), len(tokens)), dtype=np.float32)
        np.add.at(counts, (np.arange(len(ids))[:, None], place.reshape(ids.shape)), mask)
        table = np.stack([self.vector(int(t)) for t in tokens])
        return np.tanh(counts @ table / np.maximum(counts.sum(axis=1, keepdims=True), 1.0))


def padded(lists: list, width: int) -> np.ndarray:
    """``lists`` as rows of ``width`` values, cut or filled with zeros."""
    out = np.zeros((len(lists), width), dtype=np.int64)
    for row, values in zip(out, lists):
        row[:len(values)] = values[:width]
    return out


def encode_features(df: DataFrame, encoder: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
                    chunk: int = 256) -> DataFrame:
    """Add ``features`` (``array<float>``), the first-position vector of each row.

    ``encoder`` takes the token ids and masks of up to ``chunk`` rows, as two
    equal-sized matrices padded with zeros, and returns one vector per row.
    A mask is cut or filled to the length of the ids.
    """
    from pyspark.sql.functions import pandas_udf

    ship_package(df.sparkSession)
    encoder = encoder or SeededEncoder()  # travels with the function, which Spark broadcasts when it is large

    @pandas_udf(T.ArrayType(T.FloatType()))
    def encode(it: Iterator[Tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        from commentflow.operators.model import padded

        for ids, masks in it:
            vectors: list = []
            for start in range(0, len(ids), chunk):
                some = ids.iloc[start:start + chunk].tolist()
                width = max(len(a) for a in some)
                seen = [m[:len(a)] for a, m in zip(some, masks.iloc[start:start + chunk].tolist())]
                vectors.extend(encoder(padded(some, width), padded(seen, width)))
            yield pd.Series(vectors, dtype=object)

    return df.withColumn("features", encode(F.col("input_ids"), F.col("attention_mask")))


@dataclass
class HeadWeights:
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    @staticmethod
    def init(seed: int = 0, dim: int = FEATURE_DIM, hidden: int = HIDDEN_DIM) -> "HeadWeights":
        """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) initialisation of both layers."""
        rng = np.random.default_rng(seed)
        a1, a2 = 1 / math.sqrt(dim), 1 / math.sqrt(hidden)
        return HeadWeights(rng.uniform(-a1, a1, (dim, hidden)).astype(np.float32),
                           rng.uniform(-a1, a1, hidden).astype(np.float32),
                           rng.uniform(-a2, a2, (hidden, 1)).astype(np.float32),
                           rng.uniform(-a2, a2, 1).astype(np.float32))


def head_logits(x: np.ndarray, h: HeadWeights, dropout: float = 0.0, rng=None) -> np.ndarray:
    if dropout > 0:
        x = x * (rng.random(x.shape) >= dropout) / (1.0 - dropout)
    hidden = np.maximum(x @ h.w1 + h.b1, 0.0)
    return (hidden @ h.w2 + h.b2).ravel()


def head_forward(df: DataFrame, weights: HeadWeights, dropout: float = 0.0, seed: int = 0) -> DataFrame:
    """Add ``logit`` from ``features`` through the head (dropout only when
    ``dropout`` > 0, as in training)."""
    from pyspark.sql.functions import pandas_udf

    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(weights)

    @pandas_udf("double")
    def forward(it: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from commentflow.operators.model import head_logits

        h = bc.value
        rng = np.random.default_rng(seed)
        for feats in it:
            x = np.stack([np.asarray(f, dtype=np.float32) for f in feats.tolist()]) if len(feats) else \
                np.zeros((0, h.w1.shape[0]), np.float32)
            yield pd.Series(head_logits(x, h, dropout, rng).astype(np.float64))

    return df.withColumn("logit", forward.asNondeterministic()(F.col("features")))


# ------------------------------------------------------------ head training

HEAD_PARAMS = ("w1", "b1", "w2", "b2")
# Weights are averaged in chunks of this many values: a chunk's group holds
# one row per shard, so it stays small even with thousands of shards.
WEIGHT_CHUNK = 8192


def head_loss_and_gradients(x: np.ndarray, y: np.ndarray, h: HeadWeights,
                            keep: Optional[np.ndarray] = None):
    """Mean cross-entropy of the head on one batch and its gradients.

    ``keep`` is the input dropout mask, already scaled by 1 / (1 - p)."""
    xin = x if keep is None else x * keep
    pre = xin @ h.w1 + h.b1
    hidden = np.maximum(pre, 0.0)
    z = (hidden @ h.w2 + h.b2).ravel()
    loss = float(_bce(z, y).mean())
    g = ((1.0 / (1.0 + np.exp(-z)) - y) / len(y))[:, None]
    gw2 = hidden.T @ g
    gb2 = g.sum(axis=0)
    gpre = (g @ h.w2.T) * (pre > 0)
    gw1 = xin.T @ gpre
    gb1 = gpre.sum(axis=0)
    return loss, {"w1": gw1, "b1": gb1, "w2": gw2, "b2": gb2}


def _flat(h: HeadWeights) -> np.ndarray:
    return np.concatenate([getattr(h, p).ravel().astype(np.float64) for p in HEAD_PARAMS])


def _unflat(v: np.ndarray, like: HeadWeights) -> HeadWeights:
    parts, pos = {}, 0
    for p in HEAD_PARAMS:
        ref = getattr(like, p)
        parts[p] = v[pos:pos + ref.size].reshape(ref.shape).astype(np.float32)
        pos += ref.size
    return HeadWeights(**parts)


HEAD_SHARD_RESULT = T.StructType([
    T.StructField("chunk", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    T.StructField("batches", T.LongType()),
    T.StructField("loss_sum", T.DoubleType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])


def _average_chunk(g: pd.DataFrame) -> pd.DataFrame:
    """Row-weighted mean of one weight chunk over the shards."""
    vals = np.stack([np.asarray(a) for a in g["values"]])
    w = g["rows"].to_numpy(dtype=np.float64)[:, None]
    return pd.DataFrame({"chunk": [int(g["chunk"].iloc[0])],
                         "values": [((vals * w).sum(0) / w.sum()).tolist()]})


def train_head_epoch(batched: DataFrame, weights: HeadWeights, lr1: float = 5e-4, lr2: float = 1e-5,
                     dropout: float = 0.3, seed: int = 0, shards: Optional[int] = None,
                     encoder: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None):
    """One epoch of the head over ``batched`` rows (``batch_id, labels,
    features``): Adam with ``lr1`` on the first layer and ``lr2`` on the
    second, input dropout, batches dealt to shards and run in order inside
    ``mapInPandas``.  Shard weights are averaged by rows on the executors,
    chunk by chunk, so no task or driver holds more than one model copy per
    chunk.  Returns the averaged weights and the mean of batch-mean losses.

    With an ``encoder``, rows hold ``input_ids`` and ``attention_mask`` instead
    of ``features``.  Each shard encodes its own rows, so the shuffle carries
    token ids, which are far smaller than the vectors.
    """
    spark = batched.sparkSession
    ship_package(spark)
    n_batches = batched.select("batch_id").distinct().count()
    shards = max(1, min(shards or spark.sparkContext.defaultParallelism, n_batches))
    bc = spark.sparkContext.broadcast(weights)

    def train(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from commentflow.operators.model import (
            HEAD_PARAMS, WEIGHT_CHUNK, HeadWeights, _flat, head_loss_and_gradients,
        )

        h0 = bc.value
        h = HeadWeights(*(getattr(h0, p).copy() for p in HEAD_PARAMS))
        m = {p: np.zeros_like(getattr(h, p)) for p in HEAD_PARAMS}
        v = {p: np.zeros_like(getattr(h, p)) for p in HEAD_PARAMS}
        rates = {"w1": lr1, "b1": lr1, "w2": lr2, "b2": lr2}
        state = {"step": 0, "rows": 0, "batches": 0, "loss": 0.0, "rng": None}
        pending = []

        def run_batch(frame):
            if state["rng"] is None:
                state["rng"] = np.random.default_rng([seed, int(frame["batch_id"].iloc[0])])
            x = np.stack([np.asarray(f, dtype=np.float32) for f in frame["features"]])
            y = frame["labels"].to_numpy(dtype=np.float64)
            keep = None
            if dropout > 0:
                keep = (state["rng"].random(x.shape) >= dropout) / (1.0 - dropout)
            loss, grads = head_loss_and_gradients(x, y, h, keep)
            state["step"] += 1
            t = state["step"]
            for p in HEAD_PARAMS:
                g = grads[p].reshape(getattr(h, p).shape)
                m[p] = 0.9 * m[p] + 0.1 * g
                v[p] = 0.999 * v[p] + 0.001 * g * g
                upd = rates[p] * (m[p] / (1 - 0.9 ** t)) / (np.sqrt(v[p] / (1 - 0.999 ** t)) + 1e-8)
                setattr(h, p, (getattr(h, p) - upd).astype(np.float32))
            state["rows"] += len(y)
            state["batches"] += 1
            state["loss"] += loss

        for chunk in it:
            for batch_id, frame in chunk.groupby("batch_id", sort=True):
                if pending and pending[0]["batch_id"].iloc[0] != batch_id:
                    run_batch(pd.concat(pending))
                    pending = []
                pending.append(frame)
        if pending:
            run_batch(pd.concat(pending))
        if state["rows"]:
            flat = _flat(h)
            n = -(-len(flat) // WEIGHT_CHUNK)
            yield pd.DataFrame({
                "chunk": list(range(n)),
                "rows": [state["rows"]] * n,
                "batches": [state["batches"] if i == 0 else 0 for i in range(n)],
                "loss_sum": [state["loss"] if i == 0 else 0.0 for i in range(n)],
                "values": [flat[i * WEIGHT_CHUNK:(i + 1) * WEIGHT_CHUNK].tolist() for i in range(n)],
            })

    shard = F.pmod(F.col("batch_id"), F.lit(shards))
    inputs = ["input_ids", "attention_mask"] if encoder else ["features"]
    dealt = (batched.select("batch_id", "labels", *inputs)
             .repartition(shards, shard).sortWithinPartitions("batch_id"))
    if encoder:
        dealt = encode_features(dealt, encoder).select("batch_id", "labels", "features")
    res = dealt.mapInPandas(train, HEAD_SHARD_RESULT).persist()
    try:
        totals = res.where(F.col("chunk") == 0).agg(
            F.sum("rows").alias("rows"), F.sum("batches").alias("batches"),
            F.sum("loss_sum").alias("loss")).first()

        avg = (res.select("chunk", "rows", "values").groupBy("chunk")
               .applyInPandas(_average_chunk, "chunk int, values array<double>")
               .orderBy("chunk").collect())
    finally:
        res.unpersist()
    flat = np.concatenate([np.asarray(r["values"]) for r in avg])
    return _unflat(flat, weights), float(totals["loss"]) / float(totals["batches"])
