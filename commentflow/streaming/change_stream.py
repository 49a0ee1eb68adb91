"""The continuous change-stream jobs.

``start_source`` keeps every distinct raw record of the change topic.
``start_tokenize`` keeps the stream staging table: each micro-batch is decoded,
its inserted comments tokenized, and its changes applied to the stored table
(see ``streaming.keyed_table``).  Both are ``foreachBatch`` sinks over versioned
folders, so a replayed micro-batch changes nothing and a restart resumes from
the checkpoint.  The source here is the topic's records in Parquet (the same
columns a Kafka source gives); with the Kafka connector, ``kafka_source`` reads
the topic from its earliest offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commentflow.functions.array_text import array_to_json_text
from commentflow.functions.ids import record_id
from commentflow.operators.classifier import Classifier, with_score
from commentflow.operators.lags import lag_counts, lag_summary
from commentflow.operators.partitioning import dealt_out
from commentflow.operators.tokenize import ones_like, token_ids_column, tokenize
from commentflow.operators.upsert import image_digest
from commentflow.sources import changes as ch
from commentflow.streaming import offsets as of
from commentflow.streaming import versioned as vs
from commentflow.streaming.keyed_table import KeyedTable

RECORD_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value string"


def file_source(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over ``<folder>/<table>.parquet`` and ``<table>-*.parquet``
    (arrivals in time order), oldest first.  Each may be a file or a folder of
    files, as Spark writes tables."""
    first = sorted(_table_files(spark, folder, table))[0]
    schema = spark.read.parquet(first).schema
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{table}{{.parquet,-*.parquet}}")


def _table_files(spark: SparkSession, folder: str, table: str) -> list:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().toString() for st in fs.listStatus(path)]
    return [n for n in names if n.rsplit("/", 1)[-1] == f"{table}.parquet"
            or (n.rsplit("/", 1)[-1].startswith(f"{table}-") and n.endswith(".parquet"))]


def kafka_source(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The change topic read from its earliest offsets (needs the Kafka connector)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
            .select("topic", "partition", "offset", "timestamp",
                    F.col("value").cast("string").alias("value")))


def _unapplied(batch: DataFrame, applied_root: str, name: str) -> DataFrame:
    """Each record of this micro-batch once, without those of earlier ones."""
    spark = batch.sparkSession
    applied = vs.read_version(spark, applied_root, vs.latest_before(spark, applied_root, name), of.RANGES)
    return of.unapplied(ch.distinct_records(batch), applied)


def _note_applied(records: DataFrame, ranges: vs.Written, name: str) -> None:
    spark = records.sparkSession
    before = vs.read_version(spark, ranges.root, vs.latest_before(spark, ranges.root, name), of.RANGES)
    ranges.write(of.joined_up(before.unionByName(of.ranges_of(records))).coalesce(1), name)
    ranges.remove_except(set())


def _start(stream: DataFrame, sink: Callable[[DataFrame, str], None], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    def kept(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # it is read for the result and for its offsets
        try:
            sink(batch, vs.version_name(batch_id))
        finally:
            batch.unpersist()

    return (stream.writeStream.foreachBatch(kept).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_source(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep every distinct record under ``root/records``.

    The query ends when all available records are read; with a trigger like
    ``{"processingTime": "1 minute"}`` it runs until stopped.
    """
    ranges = vs.Written(stream.sparkSession, f"{root}/applied")

    def sink(batch: DataFrame, name: str) -> None:
        new = _unapplied(batch, ranges.root, name).select("topic", "partition", "offset", "timestamp", "value")
        vs.write_version(new, f"{root}/records", name)
        _note_applied(batch, ranges, name)

    return _start(stream, sink, f"{root}/_checkpoint_source", trigger)


def _read_all(spark: SparkSession, root: str, schema: str) -> DataFrame:
    versions = vs.committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/version={v}" for v in versions])


def read_records(spark: SparkSession, root: str) -> DataFrame:
    return _read_all(spark, f"{root}/records", RECORD_SCHEMA)


SCORES = "topic string, partition int, offset bigint, labels bigint, score double, prediction int"


def start_scores(stream: DataFrame, root: str, vocab: dict, classifier: Classifier, threshold: float = 0.45,
                 trigger: dict | None = None) -> StreamingQuery:
    """Score each inserted comment once, under ``root/scores``.  Ends or runs on
    as ``start_source`` does."""
    ranges = vs.Written(stream.sparkSession, f"{root}/applied")

    def sink(batch: DataFrame, name: str) -> None:
        comments = ch.decode(_unapplied(batch, ranges.root, name)).where(F.col("change") == "insert")
        scored = with_score(tokenize(comments.select(*ch.RECORD_KEY, "labels", "comment_text"), vocab), classifier)
        prediction = (F.col("score") > threshold).cast("int").alias("prediction")
        vs.write_version(scored.select(*ch.RECORD_KEY, "labels", "score", prediction), f"{root}/scores", name)
        _note_applied(batch, ranges, name)

    return _start(stream, sink, f"{root}/_checkpoint_scores", trigger)


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    return _read_all(spark, f"{root}/scores", SCORES)


LAGS = "minute timestamp, kind string, lag bigint, n bigint"


def start_lags(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Count changes by minute and lag, under ``root/lags``; ``read_lags`` sums
    them up.  Ends or runs on as ``start_source`` does."""
    ranges = vs.Written(stream.sparkSession, f"{root}/applied")

    def sink(batch: DataFrame, name: str) -> None:
        vs.write_version(lag_counts(_unapplied(batch, ranges.root, name)), f"{root}/lags", name)
        _note_applied(batch, ranges, name)

    return _start(stream, sink, f"{root}/_checkpoint_lags", trigger)


def read_lags(spark: SparkSession, root: str) -> DataFrame:
    """Lags per minute of all changes counted so far."""
    return lag_summary(_read_all(spark, f"{root}/lags", LAGS))


POSITION_COLUMNS = ("image string, change string, seq int, lsn bigint, partition int, offset bigint, "
                    "source_ts timestamp, id string, labels bigint")
STAGING_COLUMNS = POSITION_COLUMNS + ", input_ids string, attention_mask string"
MIRROR_COLUMNS = POSITION_COLUMNS + ", comment_text string"


def keyed_changes(records: DataFrame) -> DataFrame:
    """Decoded changes with the digest of their image and, for inserts, an id."""
    return ch.decode(records).withColumns({
        "image": image_digest(),
        "id": F.when(F.col("change") == "insert", record_id(F.col("topic"), F.col("partition"), F.col("offset"))),
    })


def start_table(stream: DataFrame, table: KeyedTable, root: str, as_rows: Callable[[DataFrame], DataFrame] = lambda changes: changes,
                trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` equal to the source table; ``as_rows`` gives changes the
    table's own columns.  Ends or runs on as ``start_source`` does."""
    ranges = vs.Written(stream.sparkSession, f"{root}/applied")

    def sink(batch: DataFrame, name: str) -> None:
        table.apply(as_rows(keyed_changes(_unapplied(batch, ranges.root, name))), name)
        _note_applied(batch, ranges, name)

    return _start(stream, sink, f"{root}/_checkpoint", trigger)


def staging_table(spark: SparkSession, root: str) -> KeyedTable:
    """The stream staging table; ``live`` gives its rows."""
    return KeyedTable(spark, f"{root}/streaming", STAGING_COLUMNS)


def start_tokenize(stream: DataFrame, root: str, vocab: dict, max_length: int = 512, trigger: dict | None = None) -> StreamingQuery:
    """Keep the tokenized stream staging table under ``root``."""
    token_ids = token_ids_column(stream.sparkSession, vocab, max_length)

    def tokenized(changes: DataFrame) -> DataFrame:
        ids = F.when(F.col("change") == "insert", token_ids(F.coalesce(F.col("comment_text"), F.lit(""))))
        return dealt_out(changes).withColumn("ids", ids).withColumns({
            "input_ids": array_to_json_text(F.col("ids")), "attention_mask": array_to_json_text(ones_like(F.col("ids")))})

    return start_table(stream, staging_table(stream.sparkSession, root), root, tokenized, trigger)


def read_staging(spark: SparkSession, root: str) -> DataFrame:
    """The stream staging table: ``id, labels, input_ids, attention_mask`` as JSON text."""
    return staging_table(spark, root).live().select("id", "labels", "input_ids", "attention_mask")
