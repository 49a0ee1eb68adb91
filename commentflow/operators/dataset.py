"""Training data preparation: split, batches and padding.

``split`` sends exactly ``ceil(test_share * n)`` rows to 'test', chosen by a
seeded hash of each row's content, so the split depends only on the seed
and the rows (equal rows are interchangeable), not on partitioning or
reruns.  This sorts the rows once and numbers them within their split.
``batches`` needs no further sort: a seeded permutation of those numbers
shuffles the training rows anew for each epoch; test rows keep split order,
and the short last batch stays.  ``pad`` right-pads ids and mask with zeros to
the longest row of each batch.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentflow.operators.ranking import exact_rank, with_tiebreak
from commentflow.session import ship_package

BATCH_SIZE = 64
TEST_SHARE = 0.3
CONTENT = ("labels", "input_ids", "attention_mask")
_ROUNDS = 6


def content_hash(seed: int, cols: tuple) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def split(df: DataFrame, seed: int = 0, test_share: float = TEST_SHARE, content_cols: tuple = CONTENT) -> DataFrame:
    """Add ``split`` ('train' or 'test'), and for ``batches`` each row's number
    within its split from 0 (``_i``) and the rows of the split (``_m``)."""
    d = with_tiebreak(df.withColumn("_h", content_hash(seed, content_cols)))
    ranked = exact_rank(d, ["_h", "_tb"], total_col="_n")
    # ceil(share * n) in integers: share = p / q exactly as written.
    share = Fraction(str(test_share)).limit_denominator(10**9)
    p, q = share.numerator, share.denominator
    n_test = F.expr(f"(_n * {p} + {q - 1}) div {q}")
    test = F.col("_rank") <= n_test
    return ranked.withColumns({
        "split": F.when(test, "test").otherwise("train"),
        "_i": F.col("_rank") - 1 - F.when(test, 0).otherwise(n_test),
        "_m": F.when(test, n_test).otherwise(F.col("_n") - n_test),
    }).drop("_rank", "_n", "_h", "_tb")


def permuted(index: np.ndarray, size: int, seed: tuple) -> np.ndarray:
    """Places of ``index`` in a random order of ``range(size)``.

    A Feistel network permutes the numbers of an even count of bits; places
    beyond ``size`` are permuted again until they fall below it, which keeps the
    order one-to-one.  Each place is computed alone, without the others.
    """
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    keys = np.random.default_rng(seed).integers(1, 2**63, _ROUNDS, dtype=np.uint64) | np.uint64(1)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)

    def shuffled(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & low
        for key in keys:
            mixed = (right + key) * key
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32)) & low
        return left << shift | right

    out = shuffled(index.astype(np.uint64))
    while (beyond := out >= size).any():
        out[beyond] = shuffled(out[beyond])
    return out.astype(np.int64)


def batches(df: DataFrame, seed: int = 0, epoch: int = 1, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add ``batch_id`` and ``position`` per split, from the numbers of ``split``."""
    ship_package(df.sparkSession)

    @F.pandas_udf("bigint")
    def shuffled(index: pd.Series, size: pd.Series) -> pd.Series:
        out = index.to_numpy().copy()
        for m in size.unique():  # one for all training rows
            out[size == m] = permuted(out[size == m], int(m), (seed, epoch))
        return pd.Series(out)

    position = F.when(F.col("split") == "train", shuffled("_i", "_m")).otherwise(F.col("_i"))
    return df.withColumn("position", position).withColumn("batch_id", F.floor(F.col("position") / batch_size).cast("bigint"))


def pad(df: DataFrame, ids_col: str = "input_ids", mask_col: str = "attention_mask") -> DataFrame:
    """Right-pad ids and mask with zeros to the longest ids of the batch.

    A batch holds at most ``BATCH_SIZE`` rows, so the window is small."""
    w = Window.partitionBy("split", "batch_id")
    longest = F.max(F.size(ids_col)).over(w)
    fill = lambda c: F.concat(F.col(c), F.array_repeat(F.lit(0), longest - F.size(c)))
    return df.withColumn(ids_col + "_padded", fill(ids_col)).withColumn(
        mask_col + "_padded", fill(mask_col)).drop(ids_col, mask_col) \
        .withColumnRenamed(ids_col + "_padded", ids_col).withColumnRenamed(mask_col + "_padded", mask_col)
