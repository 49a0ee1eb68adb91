"""Versioned lake tables: listing, commit logs and snapshots.

A lake table lives under ``<prefix><table>/``: Parquet data files plus a
``_delta_log/`` folder of JSON commit files named by a 20-digit version, one
action per line.  This module reads such logs with plain Spark (no table
format connector): it parses actions, finds the files live in a snapshot,
and reads data as of a version.  Only reader protocol version 1 is
supported; anything newer is refused rather than misread.

The lake is presented as two DataFrames: ``rows`` (``object_key`` plus the
data columns, as when data files are read with their file path) and ``log``
(``object_key, line_no, action``, one row per commit-file line).  ``read_lake``
builds both from a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentflow.session import path_below

DEFAULT_PREFIX = "lake/"
SUPPORTED_READER_VERSION = 1

ACTION_SCHEMA = T.StructType([
    T.StructField("protocol", T.StructType([
        T.StructField("minReaderVersion", T.IntegerType()),
        T.StructField("minWriterVersion", T.IntegerType()),
    ])),
    T.StructField("metaData", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("schemaString", T.StringType()),
        T.StructField("partitionColumns", T.ArrayType(T.StringType())),
        T.StructField("createdTime", T.LongType()),
    ])),
    T.StructField("add", T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modificationTime", T.LongType()),
        T.StructField("dataChange", T.BooleanType()),
        T.StructField("stats", T.StringType()),
    ])),
    T.StructField("remove", T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("deletionTimestamp", T.LongType()),
        T.StructField("dataChange", T.BooleanType()),
    ])),
    T.StructField("commitInfo", T.StructType([
        T.StructField("timestamp", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("operationParameters", T.MapType(T.StringType(), T.StringType())),
    ])),
])


def _escape(prefix: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in prefix)


def table_of(key: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """The first path segment below ``prefix`` (empty when outside it)."""
    return F.regexp_extract(key, "^" + _escape(prefix) + "([^/]+)/", 1)


def log_pattern(prefix: str = DEFAULT_PREFIX) -> str:
    return "^" + _escape(prefix) + r"([^/]+)/_delta_log/([0-9]{20})\.json$"


def read_lake(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> tuple[DataFrame, DataFrame]:
    """``rows`` and ``log`` of the lake tables stored as ``root/<table>/``."""
    key = F.concat(F.lit(prefix), path_below(spark, root, F.col("_metadata.file_path")))
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .parquet(root))  # Spark skips folders that start with an underscore
    commits = spark.read.text(f"{root.rstrip('/')}/*/_delta_log/*.json", wholetext=True)
    lines = commits.select(key.alias("object_key"), F.posexplode(F.split("value", "\r?\n")).alias("i", "action"))
    log = lines.where(F.trim("action") != "").select(
        "object_key", (F.col("i") + 1).alias("line_no"), "action")
    return files.select(key.alias("object_key"), "*"), log


def discover_tables(rows: DataFrame, log: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per table under ``prefix``: data files and log files seen.

    The listing is the union of both key sets, each key once.  Data files
    are keys ending in ``.parquet`` outside ``_delta_log``; stale files that
    later commits removed still count, as a listing sees them.
    """
    keys = (
        rows.select("object_key").union(log.select("object_key"))
        .where(F.col("object_key").startswith(prefix))
        .distinct()
    )
    table = table_of(F.col("object_key"), prefix)
    in_log = F.col("object_key").contains("/_delta_log/")
    return (
        keys.select(table.alias("table_name"), "object_key", in_log.alias("in_log"))
        .where(F.col("table_name") != "")
        .groupBy("table_name")
        .agg(
            F.count_if(~F.col("in_log") & F.col("object_key").endswith(".parquet")).alias("data_files"),
            F.count_if(F.col("in_log")).alias("log_files"),
        )
    )


def parse_log(log: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Parse commit-file lines into typed actions with table and version.

    A damaged line fails the job: a lost ``remove`` would bring deleted rows
    back."""
    pat = log_pattern(prefix)
    return (
        log.where(F.col("object_key").rlike(pat))
        .dropDuplicates(["object_key", "line_no"])
        .select(
            F.regexp_extract("object_key", pat, 1).alias("table_name"),
            F.regexp_extract("object_key", pat, 2).cast("bigint").alias("version"),
            "object_key", "line_no",
            F.from_json("action", ACTION_SCHEMA, {"mode": "FAILFAST"}).alias("a"),
        )
    )


def file_actions(actions: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``add`` and ``remove`` actions as ``table_name, version, kind, file_key, size``."""
    base = F.concat(F.lit(prefix), F.col("table_name"), F.lit("/"))
    adds = actions.where(F.col("a.add").isNotNull()).select(
        "table_name", "version", F.lit("add").alias("kind"),
        F.concat(base, F.col("a.add.path")).alias("file_key"), F.col("a.add.size").alias("size"),
    )
    removes = actions.where(F.col("a.remove").isNotNull()).select(
        "table_name", "version", F.lit("remove").alias("kind"),
        F.concat(base, F.col("a.remove.path")).alias("file_key"), F.lit(None).cast("bigint").alias("size"),
    )
    return adds.unionByName(removes)


def latest_versions(actions: DataFrame) -> DataFrame:
    """Each table's latest version.  A missing commit fails the job, since the
    files that it added or removed are unknown."""
    seen = actions.groupBy("table_name").agg(
        F.max("version").alias("latest"), F.count_distinct("version").alias("commits"))
    return seen.select("table_name", F.when(F.col("commits") == F.col("latest") + 1, F.col("latest")).otherwise(
        F.raise_error(F.concat(F.lit("commits are missing in the log of table "), F.col("table_name")))
    ).alias("latest_version"))


def chosen_versions(actions: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """``table_name, version`` of every table: as in ``asked``, else its latest.

    A table or version that the log does not hold fails the job."""
    latest = latest_versions(actions)
    if asked is None:
        return latest.withColumnRenamed("latest_version", "version")
    both = latest.join(asked.select("table_name", F.col("version").alias("asked")), "table_name", "full")
    known = F.coalesce(F.coalesce("asked", "latest_version").between(0, F.col("latest_version")), F.lit(False))
    return both.select("table_name", F.when(known, F.coalesce("asked", "latest_version")).otherwise(
        F.raise_error(F.concat(F.lit("no version "), F.coalesce(F.col("asked").cast("string"), F.lit("")),
                               F.lit(" of table "), F.col("table_name")))).alias("version"))


def check_protocol(actions: DataFrame) -> DataFrame:
    """Fail the job on a table whose log needs a newer reader than ours."""
    reader = F.col("a.protocol.minReaderVersion")
    too_new = F.coalesce(reader > SUPPORTED_READER_VERSION, F.lit(False))
    return actions.where(
        F.when(too_new, F.raise_error(F.concat(
            F.lit("table "), F.col("table_name"),
            F.lit(" needs reader version "), reader.cast("string"),
            F.lit(f"; only {SUPPORTED_READER_VERSION} is supported"),
        ))).otherwise(F.lit(True))
    )


def live_files(actions: DataFrame, versions: DataFrame | None = None,
               prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Files live in each table's chosen snapshot.

    A file is live at version v if an ``add`` for it appears at or below v
    and no ``remove`` of its path appears at or below v.  ``versions`` has
    ``table_name, version`` rows; by default each table's latest version.
    Returns ``table_name, version, file_key, size``.
    """
    if versions is None:
        versions = chosen_versions(actions)
    versions = versions.select("table_name", F.col("version").alias("snap_version"))
    fa = file_actions(actions, prefix).join(versions, "table_name")
    fa = fa.where(F.col("version") <= F.col("snap_version"))
    return (
        fa.groupBy("table_name", "snap_version", "file_key")
        .agg(
            F.count_if(F.col("kind") == "add").alias("adds"),
            F.count_if(F.col("kind") == "remove").alias("removes"),
            F.max(F.when(F.col("kind") == "add", F.col("size"))).alias("size"),
        )
        .where((F.col("adds") > 0) & (F.col("removes") == 0))
        .select("table_name", F.col("snap_version").alias("version"), "file_key", "size")
    )


def snapshot_rows(rows: DataFrame, log: DataFrame, versions: DataFrame | None = None,
                  prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Rows of each table as of its version in ``versions``, else its latest.

    Rows of files that are not live never appear.  Returns ``table_name,
    version`` plus the data columns of ``rows`` (without ``object_key``).
    """
    actions = check_protocol(parse_log(log, prefix))
    live = live_files(actions, chosen_versions(actions, versions), prefix).select(
        F.col("file_key").alias("object_key"), "table_name", "version"
    )
    data_cols = [c for c in rows.columns if c != "object_key"]
    return rows.join(live, "object_key").select("table_name", "version", *data_cols)


def glob_rows(rows: DataFrame) -> DataFrame:
    """Rows of every data file under each table folder, as a plain glob reads
    them: the commit log is ignored, so stale files are included.  The table
    is the key's second path segment."""
    data_cols = [c for c in rows.columns if c != "object_key"]
    return rows.select(F.element_at(F.split("object_key", "/"), 2).alias("table_name"), *data_cols)


def orphan_files(rows: DataFrame, log: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Data files a plain glob still reads but the latest snapshot does not
    reference: ``table_name, file_key, rows, removed_in``."""
    actions = check_protocol(parse_log(log, prefix))
    live = live_files(actions, None, prefix).select("file_key", F.lit(True).alias("live"))
    removed = (
        file_actions(actions, prefix).where(F.col("kind") == "remove")
        .groupBy("file_key").agg(F.min("version").alias("removed_in"))
    )
    per_file = (
        rows.where(F.col("object_key").startswith(prefix)
                   & ~F.col("object_key").contains("/_delta_log/"))
        .groupBy(F.col("object_key").alias("file_key")).agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_file.join(live, "file_key", "left")
        .where(F.col("live").isNull())
        .join(removed, "file_key", "left")
        .select(table_of(F.col("file_key"), prefix).alias("table_name"), "file_key",
                "rows", "removed_in")
    )


def table_detail(log: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Each table's latest version, schema, reader version and live files."""
    actions = parse_log(log, prefix)
    live = live_files(actions, None, prefix)
    meta = (
        actions.where(F.col("a.metaData").isNotNull())
        .groupBy("table_name")
        .agg(F.max_by(F.col("a.metaData.schemaString"),
                      F.struct("version", "line_no")).alias("schema_string"))
    )
    proto = (
        actions.where(F.col("a.protocol").isNotNull())
        .groupBy("table_name")
        .agg(F.max_by(F.col("a.protocol.minReaderVersion"),
                      F.struct("version", "line_no")).alias("min_reader_version"))
    )
    return (
        live.join(meta, "table_name", "left").join(proto, "table_name", "left")
        .select("table_name", "version", "file_key", "size", "schema_string",
                F.col("min_reader_version").cast("int"))
    )


def table_history(log: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per commit: time, operation, mode and files added/removed."""
    actions = parse_log(log, prefix)
    return (
        actions.groupBy("table_name", "version")
        .agg(
            F.max(F.col("a.commitInfo.timestamp")).alias("ts_ms"),
            F.max(F.col("a.commitInfo.operation")).alias("operation"),
            F.max(F.col("a.commitInfo.operationParameters")["mode"]).alias("mode"),
            F.count_if(F.col("a.add").isNotNull()).alias("files_added"),
            F.count_if(F.col("a.remove").isNotNull()).alias("files_removed"),
        )
        .select("table_name", "version", F.timestamp_millis("ts_ms").alias("committed_at"),
                "operation", "mode", "files_added", "files_removed")
    )


def file_stats(rows: DataFrame, text_col: str = "comment_text", label_col: str = "labels") -> DataFrame:
    """Per data file: rows, and min, max and null count of text and label."""
    return rows.groupBy(F.col("object_key").alias("file_key")).agg(
        F.count(F.lit(1)).alias("num_records"),
        F.min(text_col).alias("text_min"),
        F.max(text_col).alias("text_max"),
        F.count_if(F.col(text_col).isNull()).alias("text_nulls"),
        F.min(label_col).alias("labels_min"),
        F.max(label_col).alias("labels_max"),
        F.count_if(F.col(label_col).isNull()).alias("labels_nulls"),
    )


def snapshot_diff(rows: DataFrame, log: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Rows added and removed between each table's previous and latest
    version, from the live-file sets of both snapshots.

    Returns ``table_name, from_version, to_version, change, comment_text,
    labels`` with ``change`` 'added' or 'removed'.  Tables with one version
    compare against the empty table before it (version -1).
    """
    actions = check_protocol(parse_log(log, prefix))
    latest = latest_versions(actions)
    prev = latest.select("table_name", (F.col("latest_version") - 1).alias("version"))
    now = live_files(actions, None, prefix).select("table_name", "file_key", "version")
    before = live_files(actions, prev, prefix).select("table_name", "file_key")
    added = now.join(before, ["table_name", "file_key"], "left_anti").withColumn("change", F.lit("added"))
    removed = (before.join(now.select("table_name", "file_key"), ["table_name", "file_key"], "left_anti")
               .join(latest.withColumnRenamed("latest_version", "version"), "table_name")
               .withColumn("change", F.lit("removed")))
    files = added.unionByName(removed)
    data_cols = [c for c in rows.columns if c != "object_key"]
    return (rows.join(files, rows["object_key"] == files["file_key"])
            .select("table_name", (F.col("version") - 1).alias("from_version"),
                    F.col("version").alias("to_version"), "change", *data_cols))
