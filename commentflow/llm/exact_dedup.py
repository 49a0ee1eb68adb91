"""Equal documents by progressive refinement.

Texts are grouped by length, these groups by a hash of their first characters,
and only what is still together is read whole and grouped by a hash of the
full text.  Texts never travel: each refinement sends lengths and hashes.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.groups import join_groups
from commentflow.session import read_table, workspace

PREFIX_CHARS = 64
# Groups of equal length and prefix are passed on as numbers below this, so the
# broadcast list of them has a fixed bound.  Where two groups share a number, a
# text without a partner is hashed in vain, which changes no result.
SLOTS = 1 << 20


def folded(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else unchanged; null is empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def equal_documents(documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z.

    Takes doc_id and text; returns one row per input row with doc_id, the
    columns named in ``carry``, and

    * ``keep_id``: the largest doc_id of the group,
    * ``group_size``: its number of rows,
    * ``kept``: true for exactly one row of the group, one with that id.

    A null text counts as empty, and all empty texts are equal.  A null doc_id
    ranks below every other; rows may repeat an id.  Other columns of the
    input, whatever their names, have no influence.
    """
    workspace(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    length, start = F.octet_length(text), F.xxhash64(folded(F.substring(text, 1, PREFIX_CHARS)))
    slot = lambda length, start: F.pmod(F.xxhash64(length, start), F.lit(SLOTS)).alias("slot")

    alike = documents.select(length.alias("length"), start.alias("start")).groupBy("length", "start").count()
    together = alike.where(F.col("count") > 1).select(slot("length", "start")).distinct()

    rows = documents.select(F.struct("doc_id", *carry).alias("row"), "text", slot(length, start))
    refined = rows.join(F.broadcast(together.withColumn("together", F.lit(True))), "slot", "left").select(
        "row",
        F.monotonically_increasing_id().alias("number"),
        F.when(F.col("together"), F.sha2(folded(F.col("text")), 256)).alias("key"),
    ).checkpoint()
    compared = refined.where(F.col("key").isNotNull())
    groups = compared.groupBy("key").agg(
        F.max(F.struct("row.doc_id", "number")).alias("keep"), F.count("*").alias("size")).checkpoint()
    alone = refined.where(F.col("key").isNull()).select(
        "row.*", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return alone.unionByName(join_groups(compared, groups).select(
        "row.*", F.col("keep.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("number") == F.col("keep.number")).alias("kept")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with the copy that stays of its text.

    Columns: doc_id, keep_id, group_size, kept, and text_sha256, the SHA-256 of
    the text with A-Z in lower case.
    """
    documents = read_table(spark, tables_dir, "documents")
    digested = documents.select("doc_id", "text", F.sha2(folded(F.col("text")), 256).alias("text_sha256"))
    return equal_documents(digested, carry=("text_sha256",)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
