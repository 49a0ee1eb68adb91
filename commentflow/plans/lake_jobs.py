"""Jobs over the versioned comment lake and the tokenizing batch path.

Each public function takes ``(spark, tables_dir)``: ``tables_dir`` holds the
lake as the ``lake_rows`` and ``lake_log`` tables and the tokenizer
vocabulary as ``wordpiece_vocab``.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.functions.array_text import array_to_pg_text
from commentflow.operators import clean as clean_ops
from commentflow.operators.tokenize import load_vocab, tokenize as tokenize_op
from commentflow.session import read_table, run_folder
from commentflow.sources import lake

# Build time stamped on production rows when the caller gives none: a fixed
# instant, so that rebuilding from the same input gives the same rows.
PUBLISH_AT_ONCE = 8
PINNED_LOAD_TIME = _dt.datetime(2026, 11, 3, 12, 0, 0, tzinfo=_dt.timezone.utc)


def _lake(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "lake_rows"), read_table(spark, tables_dir, "lake_log")


def _vocab(spark: SparkSession, tables_dir: str) -> dict:
    return load_vocab(read_table(spark, tables_dir, "wordpiece_vocab"))


def lake_discover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables under the lake prefix with their data and log file counts."""
    rows, log = _lake(spark, tables_dir)
    return lake.discover_tables(rows, log)


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data file under each table folder, as a plain glob reads them."""
    rows, _ = _lake(spark, tables_dir)
    return lake.glob_rows(rows)


def snapshot_scan(spark: SparkSession, tables_dir: str, versions: DataFrame | None = None) -> DataFrame:
    """Each table's rows as of a version (default: its latest)."""
    rows, log = _lake(spark, tables_dir)
    return lake.snapshot_rows(rows, log, versions).select(
        "table_name", "version", "comment_text", "labels")


def table_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version, schema, reader version and live files of each table."""
    _, log = _lake(spark, tables_dir)
    return lake.table_detail(log)


def table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every commit of every table with time, operation, mode and file counts."""
    _, log = _lake(spark, tables_dir)
    return lake.table_history(log)


def orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files that the latest snapshot no longer references."""
    rows, log = _lake(spark, tables_dir)
    return lake.orphan_files(rows, log)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each table's latest commit added or removed."""
    rows, log = _lake(spark, tables_dir)
    return lake.snapshot_diff(rows, log)


def file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data file: row count and each column's min, max and null count."""
    rows, _ = _lake(spark, tables_dir)
    return lake.file_stats(rows)


def lake_publish(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Copy each table's current snapshot under ``target/<table>`` and check
    the row counts read back.  History is not copied; reruns replace."""
    rows, log = _lake(spark, tables_dir)
    target = target or run_folder(spark, "lake_publish")
    snap = lake.snapshot_rows(rows, log).select("table_name", "comment_text", "labels")
    # One pass over the lake sorts the rows by table; each table is then copied
    # to its own folder, and nothing else under the target is touched.
    staged = run_folder(spark, "lake_publish_staged")
    snap.write.partitionBy("table_name").parquet(staged)
    parts = spark.read.schema("comment_text string, labels bigint, table_name string").parquet(staged)
    names = [r[0] for r in lake.latest_versions(lake.parse_log(log)).select("table_name").collect()]

    def publish(name: str) -> tuple[str, int]:
        folder = f"{target}/{name}"
        parts.where(F.col("table_name") == name).drop("table_name").write.mode("overwrite").parquet(folder)
        return name, spark.read.parquet(folder).count()

    with ThreadPoolExecutor(PUBLISH_AT_ONCE) as pool:  # small jobs, so several share the cluster
        published = list(pool.map(publish, names))
    back = spark.createDataFrame(published, "table_name string, target_rows bigint")
    counts = snap.groupBy("table_name").agg(F.count(F.lit(1)).alias("source_rows"))
    # Every table with a log gets a row, an empty snapshot included.
    tables = lake.latest_versions(lake.parse_log(log)).select("table_name")
    src = tables.join(counts, "table_name", "left")
    return (
        src.join(back, "table_name", "left")
        .select("table_name",
                F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
                F.coalesce("target_rows", F.lit(0)).alias("target_rows"))
        .withColumn("ok", F.col("source_rows") == F.col("target_rows"))
    )


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WordPiece ids and mask for every lake row, other columns kept."""
    rows, _ = _lake(spark, tables_dir)
    return tokenize_op(rows, _vocab(spark, tables_dir)).select(
        "object_key", "labels", "input_ids", "attention_mask")


def _staged_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest snapshot rows tokenized and encoded as batch staging text."""
    rows, log = _lake(spark, tables_dir)
    snap = lake.snapshot_rows(rows, log).select("table_name", "comment_text", "labels")
    tok = tokenize_op(snap, _vocab(spark, tables_dir))
    return tok.select(
        "table_name", "labels",
        array_to_pg_text(F.col("input_ids")).alias("input_ids"),
        array_to_pg_text(F.col("attention_mask")).alias("attention_mask"),
    )


def label_token_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: comments that survive tokenizing and cleaning, their
    tokens, and how many reach the 512-id limit."""
    staged = _staged_latest(spark, tables_dir)
    prod = clean_ops.clean_table(staged, PINNED_LOAD_TIME).rows
    n = F.size("input_ids")
    return prod.groupBy("labels").agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum(n).cast("bigint").alias("tokens"),
        F.count_if(n == 512).alias("at_limit"),
    )


def _batch_load(spark: SparkSession, tables_dir: str, staging_root: str, load_id: str | None = None):
    from commentflow.plans.staging_jobs import BATCH_COLUMNS, append_tables

    staged = _staged_latest(spark, tables_dir)
    return append_tables(staged, staging_root, BATCH_COLUMNS, load_id=load_id)


def batch_tokenize(spark: SparkSession, tables_dir: str, staging_root: str | None = None,
                   load_id: str | None = None) -> DataFrame:
    """For every lake table, tokenize its latest snapshot and append it to
    the batch staging table of the same name (arrays as ``{1,2}`` text).

    Returns the rows appended by this load; ``batch_tokenize_report`` gives
    the rows before, after and inserted per table.  Passing the ``load_id``
    of an earlier load replaces that load instead of appending it again.
    """
    staging_root = staging_root or run_folder(spark, "batch_tokenize")
    return _batch_load(spark, tables_dir, staging_root, load_id).rows


def batch_tokenize_report(spark: SparkSession, tables_dir: str, staging_root: str | None = None) -> DataFrame:
    """The batch load's report: staging rows before, after and inserted per table."""
    staging_root = staging_root or run_folder(spark, "batch_tokenize")
    return _batch_load(spark, tables_dir, staging_root).report


def lake_to_production(spark: SparkSession, tables_dir: str, root: str | None = None,
                       loaded_at=PINNED_LOAD_TIME) -> DataFrame:
    """The main batch path: latest snapshots tokenized, appended to batch
    staging, cleaned, and written as the production table (by label).

    Returns the production rows read back, with the source table name.  The rows
    per table before and after the load are kept as ``root/report``.
    """
    root = root or run_folder(spark, "lake_to_production")
    load = _batch_load(spark, tables_dir, f"{root}/staging")
    load.report.write.mode("overwrite").parquet(f"{root}/report")
    prod = clean_ops.clean_table(load.rows, loaded_at, keep_cols=("table_name",)).rows
    (prod.write.mode("overwrite").partitionBy("labels").parquet(f"{root}/production"))
    return spark.read.schema(prod.schema).parquet(f"{root}/production").select(
        "table_name", "labels", "input_ids", "attention_mask", "dbt_loaded_at")


def load_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lake table's snapshot row count against the batch staging table
    of the same name."""
    rows, log = _lake(spark, tables_dir)
    counts = lake.snapshot_rows(rows, log).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("lake_count"))
    # Lake tables are those the listing shows, even with an empty snapshot.
    lake_counts = lake.discover_tables(rows, log).select("table_name").join(counts, "table_name", "left")
    staging = read_table(spark, tables_dir, "staging_rows").where(F.col("table_name") != "streaming")
    staging_counts = staging.groupBy("table_name").agg(F.count(F.lit(1)).alias("staging_count"))
    return (
        lake_counts.join(staging_counts, "table_name", "full")
        .select("table_name",
                F.coalesce("lake_count", F.lit(0)).alias("lake_count"),
                F.coalesce("staging_count", F.lit(0)).alias("staging_count"))
        .withColumn("difference", F.col("staging_count") - F.col("lake_count"))
    )
