import re

import pytest
from pyspark.sql import functions as F

from commentflow.functions import patterns
from commentflow.operators import quality as q


@pytest.mark.parametrize("pattern", [patterns.UUID_PATTERN, patterns.JSON_IDS_PATTERN,
                                     patterns.JSON_MASK_PATTERN, patterns.DB_IDS_PATTERN])
def test_rewritten_patterns_match_as_python_does(spark, pattern):
    samples = [
        "0f8fad5b-d9cb-469f-a165-70867728950e", "0f8fad5b-d9cb-469f-a165-70867728950e\n",
        "0f8fad5b-d9cb-469f-a165-70867728950e\r", "0F8FAD5B-D9CB-469F-A165-70867728950E",
        "0f8fad5b-d9cb-669f-a165-70867728950e", "[101, 7, 102]", " [1,1]\n", "[1,1]\n\n",
        "[١٢]", "[1, 2]", "{101,7,102}", "{1,0}", "[]", "{}", "[-7]", "[1,2] x", "",
    ]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(F.col("t").rlike(patterns.to_java_regex(pattern))).collect()]
    want = [re.match(pattern, s) is not None for s in samples]
    assert got == want


def _brute(rows, rule):
    """The check semantics, row by row."""
    vals = [r[rule.column] for r in rows]
    n, nulls = len(vals), sum(v is None for v in vals)
    nonnull = [v for v in vals if v is not None]
    if rule.check == "not_null":
        bad, denom = nulls, n
    elif rule.check == "in_set":
        bad, denom = sum(v not in rule.values for v in nonnull), len(nonnull)
    elif rule.check == "unique":
        bad, denom = sum(nonnull.count(v) >= 2 for v in nonnull), len(nonnull)
    else:
        bad, denom = sum(re.match(rule.pattern, v) is None for v in nonnull), len(nonnull)
    pct = 100.0 * bad / denom if denom else None
    return n, nulls, bad, pct, denom == 0 or (denom - bad) / denom >= rule.mostly


def test_suite_matches_row_by_row_semantics(spark):
    # made-up staging rows, with repeats, nulls and malformed values
    rows = [
        {"b": "x", "id": "a", "labels": 0, "input_ids": "[1, 2]"},
        {"b": "x", "id": "a", "labels": 2, "input_ids": "[1,2"},
        {"b": "x", "id": "A", "labels": None, "input_ids": None},
        {"b": "x", "id": None, "labels": 1, "input_ids": " [3]\n"},
        {"b": "y", "id": None, "labels": None, "input_ids": None},
    ]
    df = spark.createDataFrame(rows, "b string, id string, labels bigint, input_ids string")
    rules = [q.Rule("not_null", "labels"), q.Rule("in_set", "labels", values=(0, 1)),
             q.Rule("unique", "id"), q.Rule("match_regex", "input_ids", pattern=patterns.JSON_IDS_PATTERN),
             q.Rule("in_set", "labels", values=(0, 1), mostly=0.5)]
    res = q.run_suite(df, rules, "b").collect()
    for r in res:
        rule = rules[r.rule_no]
        batch = [x for x in rows if x["b"] == r.b]
        n, nulls, bad, pct, ok = _brute(batch, rule)
        assert (r.element_count, r.missing_count, r.unexpected_count, r.success) == (n, nulls, bad, ok)
        assert (r.unexpected_percent is None) == (pct is None)
        if pct is not None:
            assert abs(r.unexpected_percent - pct) < 1e-9


def test_empty_suite_is_refused():
    with pytest.raises(ValueError):
        q.suite_from_json("[]")


def test_saved_suite_round_trips():
    rules = q.suite_from_json(q.suite_to_json(q.STREAM_STAGING_RULES))
    assert rules == q.STREAM_STAGING_RULES and len(rules) == 9
    assert len(q.staging_suite(has_id=False)) == 6


def test_staging_suite_sizes(spark):
    df = spark.createDataFrame(
        [("streaming", "0f8fad5b-d9cb-469f-a165-70867728950e", 0, "[101, 102]", "[1, 1]"),
         ("text_comment_1", None, 1, "{101,102}", "{1,1}")],
        "table_name string, id string, labels bigint, input_ids string, attention_mask string")
    counts = {r[0]: r[1] for r in q.check_staging_tables(df).groupBy("table_name").count().collect()}
    assert counts == {"streaming": 9, "text_comment_1": 6}


def test_row_count_reports_asked_missing_tables(spark, sf001):
    from commentflow.plans.staging_jobs import row_count

    rows = {r.table_name: (r.n_rows, r.n_columns) for r in row_count(spark, sf001, ("no_such_table",)).collect()}
    assert rows["no_such_table"] == (0, 0) and rows["streaming"][1] == 4
    assert all(v[1] == 3 for k, v in rows.items() if k.startswith("text_comment"))


def test_appends_double_but_a_rerun_load_replaces(spark, tmp_folder):
    from commentflow.plans.staging_jobs import BATCH_COLUMNS, append_tables

    df = spark.createDataFrame([("t1", 0, "{1}", "{1}"), ("t1", 1, "{2}", "{1}"), ("t2", 0, "{3}", "{1}")],
                               "table_name string, labels bigint, input_ids string, attention_mask string")
    root = f"{tmp_folder}/append_target"
    first = {r.table_name: (r.rows_before, r.rows_after, r.inserted) for r in append_tables(df, root, BATCH_COLUMNS).report.collect()}
    assert first == {"t1": (0, 2, 2), "t2": (0, 1, 1)}
    second = {r.table_name: r.rows_after for r in append_tables(df, root, BATCH_COLUMNS).report.collect()}
    assert second == {"t1": 4, "t2": 2}
    for _ in range(2):
        again = {r.table_name: r.rows_after for r in append_tables(df, root, BATCH_COLUMNS, load_id="load-7").report.collect()}
    assert again == {"t1": 6, "t2": 3}
