"""Jobs over the comment change topic (the ``comment_changes`` table)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.functions.ids import record_id
from commentflow.operators.drift import divergence, token_counts
from commentflow.operators.history import versions
from commentflow.operators.tokenize import load_vocab, tokenize
from commentflow.operators.upsert import apply_changes
from commentflow.session import read_table, run_folder
from commentflow.sources import changes as ch
from commentflow.sources import lake
from commentflow.streaming import change_stream as cs
from commentflow.streaming.keyed_table import KeyedTable


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.distinct_records(read_table(spark, tables_dir, "comment_changes"))


def cdc_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert and retract rows of comment images from change envelopes."""
    return ch.decode(_records(spark, tables_dir)).drop("seq")


def surrogate_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable UUID per inserting change record."""
    d = ch.decode(_records(spark, tables_dir)).where(F.col("change") == "insert")
    return d.select("topic", "partition", "offset",
                    record_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("id"))


def mirrored_rows(records: DataFrame) -> DataFrame:
    """Live rows of the source table after all changes, with their ids."""
    d = ch.decode(records).withColumn(
        "id", F.when(F.col("change") == "insert",
                     record_id(F.col("topic"), F.col("partition"), F.col("offset"))))
    return apply_changes(d.select("partition", "offset", "id", "comment_text", "labels",
                                  "lsn", "change", "seq"))


def comment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each source comment, with the time it was valid."""
    return versions(ch.decode(_records(spark, tables_dir))).drop("topic", "first_topic")


def stream_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, how far streamed comments differ from the lake's latest ones in
    wording (``divergence``, 0 to 1) and in their share of label 1."""
    vocab = load_vocab(read_table(spark, tables_dir, "wordpiece_vocab"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("source_ts") / 3600) * 3600).alias("hour")
    streamed = ch.decode(_records(spark, tables_dir)).where((F.col("change") == "insert") & F.col("source_ts").isNotNull())
    streamed = streamed.select(hour, "comment_text", "labels")
    stored = lake.snapshot_rows(read_table(spark, tables_dir, "lake_rows"), read_table(spark, tables_dir, "lake_log")).select("comment_text", "labels")

    def toxic_share(name: str) -> Column:
        return F.avg(F.when(F.col("labels").isin(0, 1), F.col("labels"))).alias(name)

    wording = divergence(token_counts(tokenize(streamed, vocab), ["hour"]), token_counts(tokenize(stored, vocab), []), ["hour"])
    hours = streamed.groupBy("hour").agg(F.count(F.lit(1)).alias("comments"), toxic_share("toxic_share"))
    # The lake's share is one row.
    both = hours.join(wording, "hour", "left").join(F.broadcast(stored.agg(toxic_share("lake_toxic_share"))), F.lit(True))
    return both.select("hour", "comments", F.coalesce("tokens", F.lit(0)).alias("tokens"), "toxic_share", "lake_toxic_share", "divergence")


def keyed_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The table keyed by id that mirrors the source after every change.

    The table is stored under ``root``; a rerun applies only new records to it.
    """
    root = root or run_folder(spark, "keyed_upsert")
    table = KeyedTable(spark, f"{root}/table", cs.MIRROR_COLUMNS)
    cs.start_table(cs.file_source(spark, tables_dir, "comment_changes"), table, root).awaitTermination()
    return table.live().select("partition", "offset", "id", "comment_text", "labels")
