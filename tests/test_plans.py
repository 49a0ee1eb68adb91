"""Physical plan properties that matter at scale."""

from commentflow.plans import lake_jobs, staging_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tokenizer_runs_once_and_vectorized(spark, sf001):
    plan = _plan(lake_jobs.label_token_summary(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    df = staging_jobs.array_to_pg_text(spark, sf001)
    text = df._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(table_name), EqualTo(table_name,streaming)]" in _explain(df)
    stats = lake_jobs.file_stats(spark, sf001)
    assert "ReadSchema: struct<object_key:string,comment_text:string,labels:bigint>" in _explain(stats)
    assert text


def _explain(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_preview_limits_rows_before_the_shuffle(spark, sf001):
    plan = _explain(staging_jobs.preview(spark, sf001, 5))
    assert "WindowGroupLimit" in plan


def test_cleaning_has_no_shuffle_beyond_spreading(spark, sf001):
    plan = _explain(staging_jobs.clean_table(spark, sf001))
    assert "SortMergeJoin" not in plan and "HashAggregate" not in plan


def test_no_row_at_a_time_udf_and_no_single_partition_exchange(spark, sf001):
    from tests.test_sql_statements import CASES

    for query, _ in CASES:
        plan = _explain(query(spark, sf001))
        assert "BatchEvalPython" not in plan, query.__name__
        assert "SinglePartition" not in plan, query.__name__


def test_spread_uses_only_the_size_estimate(spark, sf001, monkeypatch):
    from commentflow.operators import partitioning

    df = spark.read.parquet(f"{sf001}/staging_rows.parquet")
    cores = spark.sparkContext.defaultParallelism
    assert partitioning.spread(df).rdd.getNumPartitions() == cores
    monkeypatch.setattr(partitioning, "SMALL_BYTES_PER_CORE", 0)
    assert partitioning.spread(df) is df
