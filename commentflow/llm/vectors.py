"""Tables of number vectors: which rows count, and their matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is not null or empty and has only finite parts.

    Statistics over all vectors need one length, so where lengths differ, only
    rows of the most frequent one stay (of equally frequent ones, the longest).
    """
    odd = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    good = vectors.where((F.size("embedding") > 0) & ~odd)
    sizes = good.groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return good.where(F.size("embedding") == (common["size"] if common else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long rows without nulls as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
