"""Near-equal vectors by cross-polytope hashing.

Each hash table rotates a vector (random signs and fast Hadamard transforms)
and names the axes that it then lies closest to.  A vector is put in its own
bucket and in the next best ones, so vectors at the threshold share a bucket
of some table in all but about one of 100,000 cases.  Pairs within a bucket
are verified by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.components import smallest_reachable
from commentflow.llm.decontaminate import spread
from commentflow.session import read_table, ship_package, workspace

COSINE = 0.93
TABLES = 4
PROBES = 6
SPLIT_ROWS = 1024
PAIRS_AT_ONCE = 1 << 16
SEED = 11

_ROTATIONS, _POLYTOPES, _NEAREST = 3, 2, 4


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, keeping its length; the number of
    columns must be a power of two."""
    size, half = x.shape[1], 1
    while half < size:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
        half *= 2
    return x / np.sqrt(size)


def buckets(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Bucket numbers of each row, shaped (rows, tables, probes).

    A bucket combines the nearest signed axis in two rotations.  Probes are the
    combinations that the vector is nearest to, best first.
    """
    size = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    random = np.random.default_rng(SEED)
    out = np.zeros((len(vectors), tables, probes), np.int64)
    for table in range(tables):
        code, loss = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
        for _ in range(_POLYTOPES):
            x = padded
            for signs in random.choice([-1.0, 1.0], (_ROTATIONS, size)):
                x = hadamard(x * signs)
            nearest = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :_NEAREST]
            value = np.take_along_axis(x, nearest, axis=1)
            axis = 2 * nearest + (value < 0)
            gap = (np.abs(value[:, :1]) - np.abs(value)) ** 2
            code = (code[:, :, None] * 2 * size + axis[:, None]).reshape(len(x), -1)
            loss = (loss[:, :, None] + gap[:, None]).reshape(len(x), -1)
        best = np.argsort(loss, axis=1, kind="stable")[:, :probes]
        found = np.take_along_axis(code, best, axis=1)
        # Very short vectors have fewer buckets than probes.
        out[:, table] = found[:, np.minimum(np.arange(probes), found.shape[1] - 1)]
    return out


def usable(embeddings: pa.Array) -> np.ndarray:
    """Whether a vector can link: not null, empty or zero, all parts finite."""
    embeddings = embeddings.cast(pa.list_(pa.float64()))
    row = embeddings.value_parent_indices().to_numpy() if hasattr(embeddings, "value_parent_indices") else np.repeat(np.arange(len(embeddings)), embeddings.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(int))
    value = embeddings.flatten().to_numpy(zero_copy_only=False).astype(float)
    bad = np.bincount(row[~np.isfinite(value)], minlength=len(embeddings)) > 0
    return ~bad & (np.bincount(row[value != 0], minlength=len(embeddings)) > 0)


def _matrix(embeddings: pa.Array) -> np.ndarray:
    """Unit vectors as rows; all must have one length."""
    x = embeddings.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(embeddings), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _places(embeddings: pa.Array) -> pa.Array:
    """Distinct buckets of each vector; none for a vector that can't link."""
    out: list[list[dict]] = [[] for _ in range(len(embeddings))]
    good = np.flatnonzero(usable(embeddings))
    sizes = embeddings.value_lengths().to_numpy(zero_copy_only=False)[good]
    for size in np.unique(sizes):
        rows = good[sizes == size]
        for row, tables in zip(rows, buckets(_matrix(embeddings.take(pa.array(rows)))).tolist()):
            out[row] = [{"hash_table": i, "bucket": b} for i, codes in enumerate(tables) for b in sorted(set(codes))]
    return pa.array(out, pa.list_(pa.struct([("hash_table", pa.int32()), ("bucket", pa.int64())])))


_GROUP = ["label", "size", "hash_table", "bucket", "part_a", "part_b"]


def _link(cosine: float):
    """Compare the vectors of each bucket; input is sorted by bucket.

    Returns, per vector and bucket with a link: the smallest id that it reaches
    within the bucket, and how many vectors it links to.  A pair that shares
    several buckets counts in the first one only.
    """

    def compare(rows: pa.Table) -> pa.RecordBatch:
        x = _matrix(rows["embedding"].combine_chunks())
        keys = np.stack([rows[name].to_numpy() for name in _GROUP])
        new = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        end = np.append(np.flatnonzero(new), len(x))[np.cumsum(new)]
        ids, copies, part = (rows[name].to_numpy() for name in ("id", "copies", "part"))
        whole = keys[4] == keys[5]
        count, pairs = np.zeros(len(x), np.int64), []
        later = np.append(0, np.cumsum(end - np.arange(len(x)) - 1))
        at = 0
        while at < len(x):
            upto = max(at + 1, int(np.searchsorted(later, later[at] + PAIRS_AT_ONCE, "right")) - 1)
            i, j = spread(np.arange(at, upto) + 1, end[at:upto])
            i, at = i + at, upto
            apart = whole[i] | (part[i] != part[j])
            i, j = i[apart], j[apart]
            near = np.einsum("ij,ij->i", x[i], x[j]) >= cosine
            pairs.append(np.stack([i[near], j[near]]))
        i, j = np.concatenate(pairs, axis=1)
        linked = np.unique(np.concatenate([i, j]))
        codes = np.zeros((len(x), 1), np.int64)
        if len(linked):
            found = buckets(x[linked])
            codes = found[np.searchsorted(linked, np.arange(len(x))).clip(max=len(linked) - 1)]
        for a in range(0, len(i), PAIRS_AT_ONCE):
            p, q = i[a : a + PAIRS_AT_ONCE], j[a : a + PAIRS_AT_ONCE]
            both = (codes[p][:, :, :, None] == codes[q][:, :, None, :]).any(axis=3)
            before = np.arange(codes.shape[1]) < keys[2][p][:, None]
            same = np.arange(codes.shape[1]) == keys[2][p][:, None]
            earlier = both & (before[:, :, None] | same[:, :, None] & (codes[p] < keys[3][p][:, None, None]))
            first = ~earlier.any(axis=(1, 2))
            np.add.at(count, p[first], copies[q[first]])
            np.add.at(count, q[first], copies[p[first]])
        root = ids.copy()
        while len(i):
            least = np.minimum(root[i], root[j])
            if (root[i] == least).all() and (root[j] == least).all():
                break
            np.minimum.at(root, i, least)
            np.minimum.at(root, j, least)
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(root[linked]), pa.array(count[linked])], ["id", "reached", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            keys = np.stack([held[name].to_numpy() for name in _GROUP])
            # The last bucket may go on in the next batch.
            last = int(np.flatnonzero((keys != keys[:, -1:]).any(axis=0)).max(initial=-1)) + 1
            yield from pieces(held.slice(0, last))
            held = held.slice(last)
        if held is not None:
            yield from pieces(held)

    def pieces(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(rows):
            sizes = rows["size"].to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(sizes[1:] != sizes[:-1]) + 1, [len(rows)]])
            for a, b in zip(cuts, cuts[1:]):
                yield compare(rows.slice(a, b - a))

    return run


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between rows of one label whose cosine is ``cosine`` or more.

    Takes vec_id, embedding and label; returns vec_id, n_links (other vectors
    linked directly), component_id (smallest id reachable) and kept (whether
    that is the row itself).  Rows with a null label, and vectors that are null,
    zero, or hold null or non-finite parts, link with nothing; so do vectors
    of different lengths.  Equal vectors are compared as one and counted apart.

    A bucket of more than ``SPLIT_ROWS`` vectors is split into parts, and each
    pair of parts is compared by a task of its own.
    """
    workspace(vectors.sparkSession)
    places = F.arrow_udf(_places, "array<struct<hash_table:int,bucket:long>>").asNondeterministic()
    rows = vectors.select("vec_id", "embedding", "label")
    classes = (
        rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("places", places("embedding"))
        .where(F.size("places") > 0)
        .withColumn("size", F.size("embedding").cast("long"))
        .checkpoint()
    )
    bucket = ["label", "size", "hash_table", "bucket"]
    placed = classes.select("*", F.explode("places").alias("place")).select("id", "copies", "embedding", "label", "size", "place.*")
    large = placed.groupBy(*bucket).count().where(F.col("count") > SPLIT_ROWS)
    parts = placed.join(large, bucket, "left").withColumn("parts", F.coalesce(F.ceil(F.col("count") / SPLIT_ROWS), F.lit(1)))
    parts = parts.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    spreaded = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    spreaded = spreaded.select("id", "copies", "embedding", *bucket, "part", F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b"))
    found = (
        spreaded.repartition(*[F.col(name) for name in _GROUP])
        .sortWithinPartitions("size", *[name for name in _GROUP if name != "size"])
        .mapInArrow(_link(cosine), "id long, reached long, links long")
        .checkpoint()
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = smallest_reachable(found, "id", "reached").withColumnRenamed("node", "id")
    groups = classes.select("label", "embedding", "id", "copies").join(links, "id", "left").join(components, "id", "left")
    groups = groups.select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    whole = rows.join(groups, ["label", "embedding"], "left")
    return whole.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all stored embeddings at a cosine of 0.93."""
    ship_package(spark)
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
