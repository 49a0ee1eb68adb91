"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in few bits have several equal bytes in
equal positions: each differing bit spoils at most one of the eight bytes.  An
inverted index over positional bytes therefore finds every such pair.  Posting
lists combine three positions, so they stay short in large collections; a pair
is kept when its shared bytes reach the guaranteed number and its bits agree.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.components import smallest_reachable
from commentflow.session import read_table, ship_package, workspace

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
CHUNK = 1 << 17

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text, as a signed 64-bit number.

    Words are split at ASCII white space after lower-casing A-Z.  A bit is set
    when more than half of the shingles' XXH64 hashes have it, repeated
    shingles counted each time.  A text with fewer words than a shingle is one
    shingle; a null or blank text has fingerprint 0.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    edges = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=edges[1:])
    starts, ends = edges[: len(words) - size + 1], edges[size:] - 1
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprint(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the long column ``fingerprint``; an old one is replaced."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return documents.withColumn("fingerprint", fingerprints.asNondeterministic()("text"))


def position_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, at least one of which is equal in both members
    of any pair of fingerprints that differ in at most ``max_bits`` bits.

    Up to 4 bits leave four equal bytes.  Twenty triples meet every choice of
    four: the positions form a ring of three groups, and a triple lies within
    one group or has two positions in a group and one in the next.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be 0 to 7: more bits can spoil all eight bytes")
    if max_bits > 4:
        return list(combinations(range(8), 8 - max_bits))
    group = (0, 0, 0, 1, 1, 1, 2, 2)
    kept = []
    for triple in combinations(range(8), 3):
        held = [sum(group[p] == g for p in triple) for g in range(3)]
        if 3 in held or any(held[g] == 2 and held[(g + 1) % 3] == 1 for g in range(3)):
            kept.append(triple)
    return kept


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (id_a, id_b) of distinct fingerprints within ``max_bits`` bits.

    ``fingerprints`` has one row per fingerprint, with an ``id``.
    """
    masks = [sum(0xFF << (8 * p) for p in places) for places in position_sets(max_bits)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    postings = F.array(*[F.struct(F.lit(i).alias("list"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes")) for i, mask in enumerate(masks)])
    index = fingerprints.select("id", "fingerprint", F.explode(postings).alias("p")).select("id", "fingerprint", "p.list", "p.bytes")
    a, b = index.alias("a"), index.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    equal_bytes = sum(F.when(differing.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)) == 0, 1).otherwise(0) for mask in (0xFF << 8 * p for p in range(8)))
    first_list = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(mask)) == 0, F.lit(i)) for i, mask in enumerate(masks)])
    return a.join(
        b,
        (F.col("a.list") == F.col("b.list"))
        & (F.col("a.bytes") == F.col("b.bytes"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (equal_bytes >= 8 - max_bits)
        & (F.bit_count(differing) <= max_bits)
        & (first_list == F.col("a.list")),
    ).select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's ``doc_id``, ``fingerprint`` and ``component_id``, the
    smallest id that it reaches over fingerprints within ``max_bits`` bits.

    Rows that repeat an id keep their own fingerprints.  Null ids never name a
    component: a group without any other id has a null ``component_id``.
    """
    workspace(documents.sparkSession)
    signed = with_fingerprint(documents.select("doc_id", "text"), shingle_words).drop("text").checkpoint()
    groups = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    links = linked_fingerprints(groups.where(F.col("id").isNotNull()), max_bits)
    components = smallest_reachable(links, "id_a", "id_b")
    classes = groups.join(components, groups["id"] == components["node"], "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return signed.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of every group of near duplicates: the one with the smallest
    ``doc_id``, or any where no row has an id.

    Rows are told apart even if they share an id or are equal.
    """
    workspace(documents.sparkSession)
    rows = with_fingerprint(documents.select(F.struct(*documents.columns).alias("row"), "text"), shingle_words).drop("text")
    rows = rows.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "number")
    groups = rows.groupBy("fingerprint").agg(F.min(key).alias("first"))
    components = smallest_reachable(linked_fingerprints(groups.select("fingerprint", F.col("fingerprint").alias("id")), max_bits), "id_a", "id_b")
    named = groups.join(components, groups["fingerprint"] == components["node"], "left")
    kept = named.groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select("first.number")
    return rows.join(kept, "number", "left_semi").select("row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles and four
    bits.  Columns: doc_id, fingerprint (16 hex digits), component_id."""
    ship_package(spark)
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
