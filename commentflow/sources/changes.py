"""The comment change topic: raw records and decoded changes.

Records carry ``topic, partition, offset, timestamp, key, value`` where
``value`` is a change envelope as JSON text.  Only ``payload`` is read:
``before`` and ``after`` row images, ``op`` (``r``/``c`` insert, ``u``
update, ``d`` delete), and ``source.lsn`` (the source's log position, which
orders changes).  A null value is a tombstone and is skipped.  Redelivered
records (same topic, partition and offset) count once.  A malformed
envelope fails the job: silently dropping a change would corrupt the
mirrored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentflow.functions.array_text import is_single_json
from pyspark.sql import types as T

IMAGE = T.StructType([
    T.StructField("comment_text", T.StringType()),
    T.StructField("labels", T.LongType()),
])
ENVELOPE = T.StructType([
    T.StructField("payload", T.StructType([
        T.StructField("before", IMAGE),
        T.StructField("after", IMAGE),
        T.StructField("source", T.StructType([
            T.StructField("lsn", T.LongType()),
            T.StructField("ts_ms", T.LongType()),
        ])),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ])),
])
RECORD_KEY = ["topic", "partition", "offset"]
INSERT_OPS = ("r", "c")


def distinct_records(records: DataFrame) -> DataFrame:
    """Each record once, tombstones included."""
    return records.dropDuplicates(RECORD_KEY)


def _fail(message: str, rec: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message + " at "), rec))


def envelopes(records: DataFrame) -> DataFrame:
    """``records`` with a value, each with its parsed envelope as ``e``; a
    malformed one fails the job."""
    rec = F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    env = records.where(F.col("value").isNotNull()).select(
        "*", F.from_json("value", ENVELOPE, {"mode": "FAILFAST"}).alias("e"), rec.alias("_rec"),
        is_single_json(F.col("value")).alias("_single"))
    p = F.col("e.payload")
    op = p["op"]
    needs_after = op.isin("r", "c", "u")
    needs_before = op.isin("u", "d")
    check = (
        F.when(~F.col("_single"), _fail("text after the change envelope", F.col("_rec")))
        .when(p.isNull(), _fail("change envelope without payload", F.col("_rec")))
        .when(op.isNull() | ~op.isin("r", "c", "u", "d"),
              _fail("unknown change op", F.col("_rec")))
        .when(needs_after & p["after"].isNull(), _fail("change without after image", F.col("_rec")))
        .when(needs_before & p["before"].isNull(), _fail("change without before image", F.col("_rec")))
        .otherwise(F.lit(True))
    )
    return env.where(check).drop("_rec", "_single")


def decode(records: DataFrame) -> DataFrame:
    """Insert and retract rows from envelopes (records already distinct).

    Returns ``topic, partition, offset, change, op, lsn, source_ts,
    comment_text, labels`` with ``change`` in ('insert', 'retract'); an
    update gives both, the retraction first.
    """
    p = F.col("e.payload")
    op = p["op"]
    changes = F.filter(
        F.array(
            F.when(op.isin("u", "d"), F.struct(F.lit("retract").alias("change"), F.lit(0).alias("seq"),
                                          p["before"].alias("image"))),
            F.when(op.isin("r", "c", "u"), F.struct(F.lit("insert").alias("change"), F.lit(1).alias("seq"),
                                         p["after"].alias("image"))),
        ),
        lambda x: x.isNotNull(),
    )
    return envelopes(records).select(
        *RECORD_KEY,
        op.alias("op"),
        p["source"]["lsn"].alias("lsn"),
        F.timestamp_millis(p["source"]["ts_ms"]).alias("source_ts"),
        F.explode(changes).alias("c"),
    ).select(
        *RECORD_KEY, F.col("c.change").alias("change"), "op", "lsn", "source_ts",
        F.col("c.image.comment_text").alias("comment_text"),
        F.col("c.image.labels").alias("labels"),
        F.col("c.seq").alias("seq"),
    )
