"""Whitening of vectors: uncorrelated components of variance one.

Equal vectors are grouped first.  A group enters the covariance once, weighted
by its number of rows (or by one), is whitened once, and its result is joined
back to its rows.  Sums and products are added up per task and then by Spark,
so the driver holds one covariance matrix, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.groups import join_groups
from commentflow.llm.vectors import matrix, whole_vectors
from commentflow.session import read_table, ship_package, workspace

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000

# A component with less than this share of the greatest variance is rounding
# noise and can't be brought to variance one.
_LEAST_VARIANCE = 1e-12
# Squares of n*x-S are added up in three parts that each fit 64 bits.
_HALF = 20


@dataclass(frozen=True)
class Whitened:
    """``rows``: vec_id, ``deviation`` (decimal) and ``whitened`` (one double per
    component).  ``n``: weight of all vectors.  ``explained``: each component's
    share of the variance.  ``identity_error``: largest absolute entry of the
    components' covariance minus the identity."""

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def _totals(vectors: DataFrame, column: str, kind: str) -> np.ndarray:
    """Weighted sum of each dimension of ``column``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch["weight"].to_numpy() @ matrix(batch[column]) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "total"])

    parts = vectors.select(column, "weight").mapInArrow(add, f"at long, total {kind}")
    return np.array([row["total"] for row in parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()])


def _covariance(vectors: DataFrame, column: str, n: int, total: np.ndarray) -> np.ndarray:
    """Weighted covariance of ``column`` with divisor ``n``, centred first."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((len(total), len(total)))
        for batch in batches:
            centred = (n * matrix(batch[column]) - total) / n
            product += (batch["weight"].to_numpy()[:, None] * centred).T @ centred
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(product[i, j])], ["i", "j", "product"])

    parts = vectors.select(column, "weight").mapInArrow(multiply, "i long, j long, product double")
    out = np.zeros((len(total), len(total)))
    for row in parts.groupBy("i", "j").agg(F.sum("product").alias("product")).toLocalIterator():
        out[row["i"], row["j"]] = out[row["j"], row["i"]] = row["product"] / n
    return out


def _projected(n: int, total: np.ndarray, axes: np.ndarray):
    """Arrow function from x to its whitened components and the parts of the
    sum of (n*x-S)^2, in units of 2^40, 2^21 and 1."""

    def project(vectors: pa.Array) -> pa.Array:
        deviation = n * matrix(vectors) - total
        high, low = deviation >> _HALF, deviation & (1 << _HALF) - 1
        sums = [pa.array((a * b).sum(axis=1)) for a, b in ((high, high), (high, low), (low, low))]
        return pa.StructArray.from_arrays([pa.array(list(deviation / n @ axes), pa.list_(pa.float64())), *sums], ["whitened", "high", "mixed", "low"])

    return F.arrow_udf(project, "whitened array<double>, high long, mixed long, low long").asNondeterministic()


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, shift: int = SHIFT, counted: bool = True) -> Whitened:
    """Whiten the integer vectors x = floor(scale * embedding) + shift.

    Takes vec_id and embedding.  The fit weighs equal vectors by their number,
    or by one if ``counted`` is false.  Components are the eigenvectors of x's
    covariance by falling variance; each value is x less its mean, projected on
    the component and divided by the component's standard deviation.
    ``deviation`` is the sum over dimensions of (n*x-S)^2, without rounding,
    where n is the weight and S the weighted sum of all vectors.

    Rows with a null or empty vector, or with null or non-finite parts, are left
    out, as are vectors of another length than most.  There are fewer components
    than asked for if the vectors vary in fewer directions: none for a single
    vector.  Null or repeated ids are rows like others, and other columns have
    no influence.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    workspace(spark)
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + shift)
    rows = whole_vectors(vectors).select("vec_id", x.alias("x"))
    rows = rows.withColumn("key", F.sha2(F.col("x").cast("string"), 256))
    distinct = rows.groupBy("key").agg(F.any_value("x").alias("x"), F.count("*").alias("size"))
    distinct = distinct.withColumn("weight", F.col("size") if counted else F.lit(1).cast("long")).checkpoint()

    n = distinct.agg(F.sum("weight")).first()[0] or 0
    total = _totals(distinct, "x", "long")
    covariance = _covariance(distinct, "x", n, total)
    variance, axes = np.linalg.eigh(covariance) if n else (np.zeros(0), np.zeros((0, 0)))
    order = [i for i in np.argsort(-variance, kind="stable") if variance[i] > _LEAST_VARIANCE * variance.max()][:components]

    whitened = distinct.select("key", "size", "weight", _projected(n, total, axes[:, order] / np.sqrt(variance[order]))("x").alias("p"))
    whitened = whitened.select("key", "size", "weight", "p.*").checkpoint()
    error = 0.0
    if order:
        remainder = _covariance(whitened, "whitened", n, _totals(whitened, "whitened", "double")) - np.eye(len(order))
        error = float(np.abs(remainder).max())
    exact = lambda name, bits: F.col(name).cast("decimal(20,0)") * F.lit(1 << bits).cast("decimal(13,0)")
    deviation = exact("high", 2 * _HALF) + exact("mixed", _HALF + 1) + exact("low", 0)
    groups = whitened.select("key", "size", deviation.cast("decimal(38,0)").alias("deviation"), "whitened")
    back = join_groups(rows.select("vec_id", "key"), groups).select("vec_id", "deviation", "whitened")
    return Whitened(back, n, (variance[order] / np.trace(covariance)).tolist() if order else [], error)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of all stored embeddings.

    One row for each vector and component: vec_id, component (from 1), n,
    deviation, whitened, explained and identity_error.
    """
    ship_package(spark)
    result = whiten(read_table(spark, tables_dir, "embeddings"))
    explained = F.array(*[F.lit(share) for share in result.explained]).cast("array<double>")
    each = result.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(result.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(result.identity_error).alias("identity_error"),
    )
