"""Learning rows: which documents may teach a model, and a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept for evaluation: crc32 of its id as text,
    modulo ``parts``, equals ``part``.  A null id is never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labels of 0 or 1, as (text, label).

    The rows are those with the smallest hash of ``doc_id``, so a rerun takes
    the same ones.  Their ids are broadcast, which ``rows`` bounds.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
