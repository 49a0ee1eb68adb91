"""Mirror a keyless source table from its insert and retract changes.

Changes apply in source log order (``lsn``; within one record the
retraction before the insertion).  An insert adds a row with the record's
surrogate id; a retraction removes the earliest-inserted live row whose
``(comment_text, labels)`` equals the image, nulls equal -- an error when
none is live.

Per image, removals are first-in first-out, so the k-th retraction removes the
k-th insert.  Both are numbered by ``exact_rank``, which range-partitions on
(image, log order), and then meet in a join on (image, k).  No two rows of a
side share that key, so even an image copied millions of times is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentflow.operators.ranking import exact_rank

NO_MATCH = "a retraction matches no live row with its image"


def image_digest(text_col: str = "comment_text", label_col: str = "labels") -> Column:
    """A digest of an image: equal images, nulls included, have equal ones."""
    text = F.coalesce(F.concat(F.lit("="), text_col), F.lit(""))
    return F.sha2(F.concat(F.coalesce(F.col(label_col).cast("string"), F.lit("null")), F.lit(":"), text), 256)


def paired(changes: DataFrame) -> DataFrame:
    """Inserts beside the retractions of the same rank within their image.

    ``changes`` has ``image``, ``change`` ('insert'/'retract'), ``lsn``, ``seq``
    (order within a record) and, where records have them, ``partition`` and
    ``offset``.  Returns the structs ``insert`` and ``retract``, each null where
    the other has no partner, and ``ended``: whether the retraction comes after
    the insert and so removes it.
    """
    tie = [c for c in ("partition", "offset") if c in changes.columns]
    rows = changes.select("image", "change", F.struct("lsn", "seq", *tie).alias("order"), F.struct(*changes.columns).alias("row"))
    ranked = exact_rank(rows, ["order"], group=["image", "change"], rank_col="k")
    inserts, retracts = (
        ranked.where(F.col("change") == kind).select("image", "k", "order", F.col("row").alias(kind)) for kind in ("insert", "retract"))
    both = inserts.alias("i").join(retracts.alias("r"), ["image", "k"], "full")
    return both.select("insert", "retract", F.coalesce(F.col("i.order") < F.col("r.order"), F.lit(False)).alias("ended"))


def apply_changes(changes: DataFrame) -> DataFrame:
    """Live rows after all changes.

    ``changes`` has ``change``, ``lsn``, ``seq``, ``comment_text`` and ``labels``;
    everything else is carried through.  Returns the live insert rows without
    ``change`` and ``seq``.  Fails the job when a retraction matches no live row.
    """
    pairs = paired(changes.withColumn("image", image_digest()))
    # One condition checks and selects, so the check can't be optimized away.
    unmatched = F.col("retract").isNotNull() & ~F.col("ended")
    live = pairs.where(F.when(unmatched, F.raise_error(F.lit(NO_MATCH)).cast("boolean")).otherwise(F.col("retract").isNull()))
    return live.select(*[F.col("insert")[c].alias(c) for c in changes.columns if c not in ("change", "seq")])
