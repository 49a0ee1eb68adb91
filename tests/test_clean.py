import datetime as dt

import pytest
from pyspark.sql import functions as F

from commentflow.operators import clean as c
from commentflow.operators.quality import failing_json_arrays, json_kinds

T0 = dt.datetime(2026, 11, 3, 12, 0, tzinfo=dt.timezone.utc)


def _staging(spark, rows):
    """Made-up staging rows, dirty on purpose."""
    return spark.createDataFrame(
        [("t", None, lab, i, m) for lab, i, m in rows],
        "table_name string, id string, labels bigint, input_ids string, attention_mask string")


def test_clean_follows_the_model(spark):
    rows = [
        (0, "{101,7,102}", "{1,1,1}"),      # kept
        (1, "[101, 7, 102]", "[1, 1, 1]"),  # kept
        (2, "{}", "{}"),                    # kept, empty; labels are not filtered
        (0, None, "{1}"),                   # dropped
        (0, "7", "7"),                      # dropped
        (0, " [7]", "[1]"),                 # dropped: outer white space
        (0, "{7,8", "{1,1"),                # dropped: not wrapped
        (0, "{7,x}", "{1,1}"),              # quarantined
        (0, '["7"]', "[1]"),                # quarantined
        (0, "{-7}", "{1}"),                 # kept
        (0, "{101,7,102}", "{1,1,1}"),      # repeat kept
    ]
    res = c.clean_table(_staging(spark, rows), T0)
    out = sorted((r.labels, r.input_ids, r.attention_mask) for r in res.rows.collect())
    assert out == sorted([(0, [101, 7, 102], [1, 1, 1]), (1, [101, 7, 102], [1, 1, 1]),
                          (2, [], []), (0, [-7], [1]), (0, [101, 7, 102], [1, 1, 1])])
    assert res.rows.select(F.countDistinct("dbt_loaded_at")).first()[0] == 1
    assert res.quarantine.count() == 2
    assert all(ok for *_, ok in c.contract_report(res.rows.schema))


def test_json_array_test_flags_as_the_singular_test(spark):
    rows = [(0, "{101,7,102}", "{1,1,1}"), (0, "[101, 7, 102]", "[1, 1, 1]"), (0, "{}", "{1}"),
            (0, None, "[1]"), (0, "7", "[1]"), (0, " [7]", "[1]"), (0, "{7,8", "{1}"),
            (0, "{-7}", "{1}"), (0, '["7"]', "[1]")]
    df = _staging(spark, rows)
    failing = sorted(r.input_ids or "" for r in failing_json_arrays(df).collect())
    assert failing == sorted(["{}", "", "7", "{7,8"])
    kinds = json_kinds(df).collect()
    assert kinds[0].ids_kind == "array" and kinds[0].ids_length == 3
    assert kinds[3].ids_kind is None and kinds[4].ids_kind == "number"


def test_contract_refuses_a_different_schema(spark):
    df = _staging(spark, [(0, "{1}", "{1}")])
    good = c.clean_table(df, T0).rows
    assert all(r[3] for r in c.contract_report(good.schema))
    bad = good.withColumn("labels", F.col("labels").cast("int")).withColumn("extra", F.lit(1))
    report = {r[0]: r for r in c.contract_report(bad.schema)}
    assert report["labels"][3] is False and report["extra"][1] is None
    with pytest.raises(c.ContractError):
        c.enforce_contract(bad)


def test_unknown_token_share(spark, sf001):
    from commentflow.plans.staging_jobs import clean_table, unknown_token_share

    got = {r.table_name: r for r in unknown_token_share(spark, sf001).collect()}
    rows = clean_table(spark, sf001).collect()
    tokens = sum(len(r.input_ids) for r in rows)
    unknown = sum(r.input_ids.count(100) for r in rows)
    assert sum(r.tokens for r in got.values()) == tokens
    assert sum(r.unknown for r in got.values()) == unknown


def test_gated_build_builds_only_after_clean_source_tests(spark, tmp_folder):
    from commentflow.plans.staging_jobs import gated_build

    good = f"{tmp_folder}/gate_good"
    rows = [("text_comment_1", None, 0, "{101,7,102}", "{1,1,1}"),
            ("text_comment_1", None, 1, "{101,102}", "{1,1}"),
            ("text_comment_2", None, 2, None, "{1}")]   # another table: not tested
    schema = "table_name string, id string, labels bigint, input_ids string, attention_mask string"
    spark.createDataFrame(rows, schema).write.parquet(f"{good}/staging_rows.parquet")
    report = {(r.test, r.relation, r.column_name): (r.failures, r.status) for r in gated_build(spark, good).collect()}
    assert all(v == (0, "pass") for v in report.values()) and len(report) == 10
    assert spark.table("production.table_clean").count() == 2

    bad = f"{tmp_folder}/gate_bad"
    spark.createDataFrame(rows + [("text_comment_1", None, 5, "{}", "{}")], schema) \
        .write.parquet(f"{bad}/staging_rows.parquet")
    report = {(r.test, r.relation, r.column_name): (r.failures, r.status) for r in gated_build(spark, bad).collect()}
    assert report[("in_set", "staging.text_comment_1", "labels")] == (1, "fail")
    assert report[("json_arrays", "staging.text_comment_1", "")] == (1, "fail")
    assert report[("contract", "production.table_clean", "")] == (None, "skipped")


def test_csv_export_reads_back_the_production_rows(spark, sf001, tmp_folder):
    from commentflow.functions.array_text import array_to_json_text
    from commentflow.plans.staging_jobs import clean_table, csv_export

    back = csv_export(spark, sf001, out_dir=f"{tmp_folder}/export")
    want = clean_table(spark, sf001).select(
        array_to_json_text(F.col("input_ids")).alias("input_ids"),
        array_to_json_text(F.col("attention_mask")).alias("attention_mask"), "labels")
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
