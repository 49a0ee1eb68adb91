"""Short codes for vectors: the nearest codebook entry of each part.

Distances are looked up, not multiplied out.  In every dimension, the squared
differences of each distinct value to all entries are tabulated once; the
distance of a part is then the sum of the table rows that its values pick.
All arithmetic is on integers, so results don't depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.groups import join_groups
from commentflow.llm.vectors import matrix, whole_vectors
from commentflow.session import read_table, ship_package, workspace

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
ROWS_AT_ONCE = 1024


def part_distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``values`` to each row of ``entries``."""
    reach = int(np.abs(values).max(initial=0)) + int(np.abs(entries).max(initial=0))
    kind = np.int32 if reach**2 * max(1, values.shape[1]) < 1 << 31 else np.int64
    out = np.zeros((len(values), len(entries)), kind)
    for value, entry in zip(values.T, entries.T):
        distinct, code = np.unique(value, return_inverse=True)
        table = ((distinct[:, None] - entry) ** 2).astype(kind)
        out += table[code]
    return out


def nearest(x: np.ndarray, codebooks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each row: the nearest entry of every part (the first of equals), and
    the squared distances to them, summed."""
    codes, error = np.zeros((len(x), len(codebooks)), np.int64), np.zeros(len(x), np.int64)
    for at in range(0, len(x), ROWS_AT_ONCE):
        some = slice(at, at + ROWS_AT_ONCE)
        for k, (part, entries) in enumerate(zip(np.array_split(x[some], len(codebooks), axis=1), codebooks)):
            distance = part_distances(part, entries)
            codes[some, k] = distance.argmin(axis=1)
            error[some] += distance.min(axis=1)
    return codes, error


def _integers(embeddings: pa.Array, scale: int) -> np.ndarray:
    return np.floor(scale * matrix(embeddings).astype(float)).astype(np.int64)


def _improved(vectors: DataFrame, codebooks: list[np.ndarray], scale: int) -> list[np.ndarray]:
    """Each entry replaced by the mean of its parts, rounded down; an entry that
    is nearest to nothing stays.  Every task sends one sum for each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, uses = [np.zeros_like(entries) for entries in codebooks], [np.zeros(len(entries), np.int64) for entries in codebooks]
        for batch in batches:
            x = _integers(batch["embedding"], scale)
            codes, _ = nearest(x, codebooks)
            for k, part in enumerate(np.array_split(x, len(codebooks), axis=1)):
                np.add.at(sums[k], codes[:, k], part)
                np.add.at(uses[k], codes[:, k], 1)
        for k in range(len(codebooks)):
            used = np.flatnonzero(uses[k])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), k)), pa.array(used), pa.array(uses[k][used]), pa.array(list(sums[k][used]), pa.list_(pa.int64()))], ["part", "entry", "uses", "sums"])

    sums = vectors.select("embedding").mapInArrow(add, "part long, entry long, uses long, sums array<long>")
    width = max(entries.shape[1] for entries in codebooks)
    added = sums.groupBy("part", "entry").agg(F.sum("uses").alias("uses"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))
    out = [entries.copy() for entries in codebooks]
    for row in added.toLocalIterator():
        entry = out[row["part"]][row["entry"]]
        entry[:] = np.array(row["sums"][: len(entry)], np.int64) // row["uses"]
    return out


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of every part.

    Takes vec_id and embedding.  Vectors become integers, floor(scale *
    embedding), and are cut into ``parts`` consecutive parts (of lengths that
    differ by one at most).  A codebook starts as that part of the vectors with
    the ``entries`` smallest ids, and is improved ``rounds`` times: each part
    goes to its nearest entry, and each entry moves to the mean of its parts.

    Returns the input rows with the columns ``codes`` (index of the nearest
    entry in each part) and ``error`` (squared distances to them, summed), in
    place of columns of these names.  Rows with a null or empty vector, or with
    null or non-finite parts, are left out, as are vectors of another length
    than most.  Null ids start no codebook unless there are too few others.
    Fewer vectors than ``entries`` give smaller codebooks; an empty table gives
    no rows and empty codebooks.  ``vectors`` is read several times and must give
    the same rows each time, as a stored table does.
    """
    good = whole_vectors(vectors)
    first = good.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    x = np.array([np.floor(scale * np.array(row["embedding"], float)) for row in first]).astype(np.int64).reshape(len(first), -1 if first else 0)
    codebooks = np.array_split(x, parts, axis=1)
    for _ in range(rounds if len(x) else 0):
        codebooks = _improved(good, codebooks, scale)

    @F.arrow_udf("codes array<int>, error long")
    def code(embeddings: pa.Array) -> pa.Array:
        codes, error = nearest(_integers(embeddings, scale), codebooks)
        return pa.StructArray.from_arrays([pa.array(list(codes), pa.list_(pa.int32())), pa.array(error)], ["codes", "error"])

    coded = good.withColumn("codes", code.asNondeterministic()("embedding"))
    return coded.withColumns({"error": F.col("codes.error"), "codes": F.col("codes.codes")}), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all stored embeddings.

    Columns: vec_id; code, two hex digits a part; error; label_error, the errors
    of all vectors with this label, where null is a label too; codebooks_sha256,
    a digest of all codebook entries, so that codes of different runs are only
    compared when they mean the same.
    """
    ship_package(spark)
    workspace(spark)
    coded, codebooks = compress(read_table(spark, tables_dir, "embeddings"))
    numbers = ",".join(str(value) for entries in codebooks for value in entries.ravel())
    digits = F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0")))
    label = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    rows = coded.select("vec_id", label.alias("key"), F.array_join(digits, "").alias("code"), "error").checkpoint()
    labels = rows.groupBy("key").agg(F.count("*").alias("size"), F.sum("error").alias("label_error")).checkpoint()
    return join_groups(rows, labels).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
