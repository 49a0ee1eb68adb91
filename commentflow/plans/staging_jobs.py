"""Jobs over the staging tables: re-encoding, cleaning, checks and builds.

The warehouse's staging tables arrive as one ``staging_rows`` table with a
``table_name`` column: ``text_comment_<n>`` tables come from the batch load
(arrays as ``{1,2}``), ``streaming`` from the change stream (arrays as
``[1, 2]``, plus a UUID ``id``).  Each public function takes
``(spark, tables_dir)``.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentflow.functions import array_text as codec
from commentflow.functions.array_text import json_text_to_pg_text, pg_text_to_json_text
from commentflow.operators import clean as clean_ops
from commentflow.operators import quality as q
from commentflow.session import read_table, run_folder, workspace

STREAM_TABLE = "streaming"
# Columns of the two kinds of staging table.
STREAM_COLUMNS = ["id", "labels", "input_ids", "attention_mask"]
BATCH_COLUMNS = ["labels", "input_ids", "attention_mask"]
# Build time stamped on production rows when the caller gives none: a fixed
# instant, so that rebuilding from the same input gives the same rows.
PINNED_LOAD_TIME = _dt.datetime(2026, 11, 3, 12, 0, 0, tzinfo=_dt.timezone.utc)


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staging_rows")


def _production(spark: SparkSession, tables_dir: str, loaded_at=PINNED_LOAD_TIME) -> DataFrame:
    return clean_ops.clean_table(_staging(spark, tables_dir), loaded_at).rows


# ---------------------------------------------------------------- encodings

def array_to_pg_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream staging arrays re-encoded from JSON text to ``{1,2}`` literals."""
    s = _staging(spark, tables_dir).where(F.col("table_name") == STREAM_TABLE)
    return s.select(
        "id", "labels",
        json_text_to_pg_text(F.col("input_ids")).alias("input_ids"),
        json_text_to_pg_text(F.col("attention_mask")).alias("attention_mask"),
    )


def array_to_json_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch staging arrays re-encoded from ``{1,2}`` literals to ``[1, 2]``."""
    s = _staging(spark, tables_dir).where(F.col("table_name") != STREAM_TABLE)
    return s.select(
        "table_name", "labels",
        pg_text_to_json_text(F.col("input_ids")).alias("input_ids"),
        pg_text_to_json_text(F.col("attention_mask")).alias("attention_mask"),
    )


def parse_json_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``input_ids`` text of either encoding parsed to ``array<int>``."""
    return clean_ops.parse_arrays(_staging(spark, tables_dir), "input_ids")


def json_kind_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON kind and array length of each staging array text."""
    return q.json_kinds(_staging(spark, tables_dir))


# ---------------------------------------------------------------- cleaning

def clean_table(spark: SparkSession, tables_dir: str, loaded_at=PINNED_LOAD_TIME) -> DataFrame:
    """Typed production rows cleaned from all staging rows."""
    return _production(spark, tables_dir, loaded_at)


def clean_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept staging rows whose array text does not parse."""
    return clean_ops.clean_table(_staging(spark, tables_dir), PINNED_LOAD_TIME,
                                 keep_cols=("table_name",)).quarantine


def unknown_token_share(spark: SparkSession, tables_dir: str, unk_id: int = 100) -> DataFrame:
    """Per staging table: cleaned rows, their token ids, how many are the
    unknown-token id, and that share -- a watch on vocabulary coverage."""
    rows = clean_ops.clean_table(_staging(spark, tables_dir), PINNED_LOAD_TIME,
                                 keep_cols=("table_name",)).rows
    unk = F.size(F.filter("input_ids", lambda x: x == unk_id))
    agg = rows.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.size("input_ids")).cast("bigint").alias("tokens"),
        F.sum(unk).cast("bigint").alias("unknown"),
    )
    return agg.withColumn("share", F.when(F.col("tokens") > 0, F.col("unknown") / F.col("tokens")))


def check_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared production columns against the cleaning model's columns."""
    report = clean_ops.contract_report(_production(spark, tables_dir).schema)
    return spark.createDataFrame(report, clean_ops.CONTRACT_REPORT_SCHEMA)


def _ensure_database(spark: SparkSession, name: str) -> None:
    if name != "default" and not spark.catalog.databaseExists(name):
        location = f"{workspace(spark)}/commentflow/warehouse/{name}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def write_production(df: DataFrame, table: str = "production.table_clean") -> DataFrame:
    """Replace ``table`` with ``df`` laid out by label, gather column
    statistics, and return the table read back.  The contract is enforced
    before anything is written."""
    spark = df.sparkSession
    clean_ops.enforce_contract(df)
    db, name = table.split(".") if "." in table else ("default", table)
    _ensure_database(spark, db)
    # An external table at a fixed location: the catalog entry may be
    # session-scoped, the files are not, and overwrite replaces them.
    location = f"{workspace(spark)}/commentflow/warehouse/{db}.db/{name}"
    (df.write.mode("overwrite").format("parquet").partitionBy("labels")
       .option("path", location).saveAsTable(table))
    # Column statistics exist for scalar columns only; the same pass records
    # the table's row count and size.
    scalar = [f.name for f in df.schema.fields
              if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS {', '.join(scalar)}")
    return spark.table(table).select("labels", "input_ids", "attention_mask", "dbt_loaded_at")


def materialize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild ``production.table_clean`` from the cleaning model."""
    return write_production(_production(spark, tables_dir))


# ---------------------------------------------------------------- checks

def _suite(spark, tables_dir, rules) -> DataFrame:
    return q.run_suite(_staging(spark, tables_dir), rules, "table_name").select(
        "table_name", *q.RESULT_COLUMNS)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls of the label and both arrays in each staging table."""
    return _suite(spark, tables_dir, [q.Rule("not_null", c) for c in BATCH_COLUMNS])


def check_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels outside {0, 1} in each staging table."""
    return _suite(spark, tables_dir, [q.Rule("in_set", "labels", values=(0, 1))])


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose id repeats within each staging table."""
    return _suite(spark, tables_dir, [q.Rule("unique", "id")])


def check_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UUID, JSON-array and database-array patterns on each staging table."""
    res = q.run_suite(_staging(spark, tables_dir), q.REGEX_RULES, "table_name")
    return res.select("table_name", "pattern", *q.RESULT_COLUMNS)


def check_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine checks for stream staging, six for batch staging tables."""
    return q.check_staging_tables(_staging(spark, tables_dir), "table_name", STREAM_TABLE)


def check_json_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows whose id or mask text is not a non-empty JSON array."""
    return q.failing_json_arrays(_staging(spark, tables_dir)).select(
        "table_name", "id", "labels", "input_ids", "attention_mask")


def check_checkpoint(spark: SparkSession, tables_dir: str, results_table: str | None = None,
                     suite_json: str | None = None) -> DataFrame:
    """Run the saved stream-staging suite on every batch (staging table) and
    append the results, with the run time, to a results table.

    The suite is stored as JSON and read back before it runs, so a saved
    suite with failing checks keeps them; an empty suite is refused.
    Returns this run's result rows.
    """
    if suite_json is None:
        suite_json = q.suite_to_json(q.STREAM_STAGING_RULES)
    rules = q.suite_from_json(suite_json)
    results_table = results_table or f"{workspace(spark)}/commentflow/tables/check_results"
    run_id = run_folder(spark, "check_checkpoint").rsplit("/", 1)[-1]
    batches = _staging(spark, tables_dir).withColumnRenamed("table_name", "batch")
    res = q.run_suite(batches, rules, "batch").select("batch", *q.RESULT_COLUMNS)
    (res.withColumn("run_id", F.lit(run_id))
        .withColumn("run_time", F.current_timestamp())
        .write.mode("append").partitionBy("run_id").parquet(results_table))
    return (spark.read.parquet(results_table).where(F.col("run_id") == run_id)
            .select("batch", *q.RESULT_COLUMNS))


def gated_build(spark: SparkSession, tables_dir: str, source_table: str = "text_comment_1",
                loaded_at=PINNED_LOAD_TIME) -> DataFrame:
    """Test the source staging table; build the production table only when
    every source test passes; then test the model.  Returns the report."""
    src_rel, model_rel = f"staging.{source_table}", "production.table_clean"
    source = _staging(spark, tables_dir).where(F.col("table_name") == source_table)

    def row_tests(df: DataFrame, json_arrays: bool = False) -> list:
        # Every test of a relation in one aggregation: one scan.
        aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in BATCH_COLUMNS]
        aggs.append(F.count_if(F.col("labels").isNotNull() & ~F.col("labels").isin(0, 1)).alias("in_set"))
        if json_arrays:
            aggs.append(F.count_if(q.json_array_failure()).alias("json_arrays"))
        r = df.agg(*aggs).first()
        out = [("not_null", c, r[c]) for c in BATCH_COLUMNS] + [("in_set", "labels", r["in_set"])]
        return out + ([("json_arrays", "", r["json_arrays"])] if json_arrays else [])

    src = row_tests(source, json_arrays=True)
    report = [(t, src_rel, c, int(n)) for t, c, n in src]
    model_tests = [("contract", "")] + [("not_null", c) for c in BATCH_COLUMNS] + [("in_set", "labels")]
    if all(n == 0 for *_, n in report):
        prod = clean_ops.clean_table(source, loaded_at).rows
        bad_contract = [r for r in clean_ops.contract_report(prod.schema) if not r[3]]
        report.append(("contract", model_rel, "", 1 if bad_contract else 0))
        if not bad_contract:
            built = write_production(prod)
            report += [(t, model_rel, c, int(n)) for t, c, n in row_tests(built)]
        else:
            report += [(t, model_rel, c, None) for t, c in model_tests[1:]]
    else:
        report += [(t, model_rel, c, None) for t, c in model_tests]
    rows = [
        (t, rel, c, n, "skipped" if n is None else ("pass" if n == 0 else "fail"))
        for t, rel, c, n in report
    ]
    schema = "test string, relation string, column_name string, failures bigint, status string"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- profiling

def row_count(spark: SparkSession, tables_dir: str, asked_tables: tuple = ()) -> DataFrame:
    """Rows and columns of each staging table, plus any asked table name
    (an absent table counts zero rows and zero columns)."""
    counts = _staging(spark, tables_dir).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_rows"))
    asked = spark.createDataFrame([(t,) for t in asked_tables], "table_name string")
    n_cols = (F.when(F.col("n_rows") == 0, 0)
              .when(F.col("table_name") == STREAM_TABLE, len(STREAM_COLUMNS))
              .otherwise(len(BATCH_COLUMNS)))
    return (
        counts.join(asked, "table_name", "full")
        .select("table_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
        .withColumn("n_columns", n_cols.cast("int"))
    )


def column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and column: rows, nulls, approximate distinct, min, max."""
    s = _staging(spark, tables_dir)
    cols = ["id", "labels", "input_ids", "attention_mask"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.approx_count_distinct(c, 0.01).cast("double").alias(f"{c}__distinct"),
            F.min(c).cast("string").alias(f"{c}__min"),
            F.max(c).cast("string").alias(f"{c}__max"),
        ]
    wide = s.groupBy("table_name").agg(*aggs)
    per_col = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                 F.col(f"{c}__distinct").alias("distinct_estimate"),
                 F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"))
        for c in cols
    ])
    return (
        wide.select("table_name", "rows", F.inline(per_col))
        .select("table_name", "column_name", "rows", "nulls", "distinct_estimate",
                "min_value", "max_value")
    )


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each staging table in a fixed order.

    ``row_number() <= n`` lets Spark keep only the top rows per table in
    each task before the shuffle, so a large table moves ``n`` rows per task.
    """
    order = [F.col(c).asc_nulls_last() for c in ("id", "input_ids", "attention_mask", "labels")]
    w = Window.partitionBy("table_name").orderBy(*order)
    return (
        _staging(spark, tables_dir)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("table_name", F.col("rank").cast("int"), "id", "labels", "input_ids", "attention_mask")
    )


def warehouse_scan(spark: SparkSession, tables_dir: str, table: str = STREAM_TABLE,
                   columns: tuple = ("labels", "input_ids", "attention_mask"),
                   names_only: bool = False) -> DataFrame:
    """Chosen columns of one staging table, or only its column names."""
    own = STREAM_COLUMNS if table == STREAM_TABLE else BATCH_COLUMNS
    if names_only:
        return spark.createDataFrame([(c,) for c in own], "column_name string")
    missing = [c for c in columns if c not in own]
    if missing:
        raise ValueError(f"table {table} has no columns {missing}")
    return _staging(spark, tables_dir).where(F.col("table_name") == table).select(*columns)


# ---------------------------------------------------------------- loading

@dataclass
class AppendReport:
    rows: DataFrame    # the rows appended by this load
    report: DataFrame  # table_name, rows_before, rows_after, inserted


def _table_counts(spark: SparkSession, target_root: str, table_col: str, schema) -> dict:
    """Rows per table under ``target_root``; a missing target counts zero.
    The result has one entry per table, so it is small.  The given schema
    keeps table names text where they look like dates or numbers."""
    try:
        existing = spark.read.schema(schema).parquet(target_root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return {}
        raise
    return {r[0]: r[1] for r in existing.groupBy(table_col).count().collect()}


def append_tables(df: DataFrame, target_root: str, columns: list,
                  table_col: str = "table_name", load_id: str | None = None) -> AppendReport:
    """Append ``df`` to one table per ``table_col`` value under
    ``target_root`` (columns matched by name, nothing deduplicated) and
    report rows before, after and inserted per table.

    Each load is its own partition (``load_id``, fresh by default), written
    by dynamic partition overwrite: a rerun with the same ``load_id``
    replaces that load instead of appending it twice.
    """
    spark = df.sparkSession
    load_id = load_id or uuid.uuid4().hex
    names = [r[0] for r in df.select(table_col).distinct().collect()]
    load = df.select(table_col, *columns).withColumn("load_id", F.lit(load_id))
    before = _table_counts(spark, target_root, table_col, load.schema)
    (load.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(table_col, "load_id").parquet(target_root))
    after = _table_counts(spark, target_root, table_col, load.schema)
    report = spark.createDataFrame(
        [(n, before.get(n, 0), after.get(n, 0), after.get(n, 0) - before.get(n, 0)) for n in names],
        f"{table_col} string, rows_before bigint, rows_after bigint, inserted bigint",
    )
    rows = (spark.read.schema(load.schema).parquet(target_root).where(F.col("load_id") == load_id)
            .select(table_col, *columns))
    return AppendReport(rows, report)


def staging_append(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Append each batch staging table's rows to a target of the same name
    and report rows before, after and inserted."""
    target_root = target_root or run_folder(spark, "staging_append")
    rows = _staging(spark, tables_dir).where(F.col("table_name") != STREAM_TABLE)
    return append_tables(rows, target_root, BATCH_COLUMNS).report


def csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export production ids, mask and labels as headered CSV (arrays as JSON
    text) and return the file read back."""
    out_dir = out_dir or run_folder(spark, "csv_export")
    prod = _production(spark, tables_dir)
    (prod.select(codec.array_to_json_text(F.col("input_ids")).alias("input_ids"),
                 codec.array_to_json_text(F.col("attention_mask")).alias("attention_mask"),
                 "labels")
        .write.mode("overwrite")
        .option("header", True).option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(out_dir))
    schema = "input_ids string, attention_mask string, labels bigint"
    return (spark.read.schema(schema)
            .option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(out_dir))
