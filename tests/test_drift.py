"""Drift of wording, and lags of a stream that stops and goes on."""

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from commentflow.operators import drift
from commentflow.plans import cdc_jobs, stream_jobs
from commentflow.session import run_folder


def _divergence(a: Counter, b: Counter) -> float:
    total = 0.0
    for token in a | b:
        p, q = a[token] / a.total(), b[token] / b.total()
        total += sum(x * math.log2(2 * x / (p + q)) for x in (p, q) if x) / 2
    return total


def test_divergence_of_equal_distinct_and_mixed_wording(spark):
    texts = {"same": [101, 5, 6, 102], "other": [101, 8, 9, 102], "mixed": [101, 5, 5, 8, 102], "none": [101, 102]}
    rows = spark.createDataFrame(list(texts.items()), "hour string, input_ids array<int>")
    known = drift.token_counts(spark.createDataFrame([([101, 5, 6, 5, 6, 102],)], "input_ids array<int>"), [])
    found = {r.hour: r.divergence for r in drift.divergence(drift.token_counts(rows, ["hour"]), known, ["hour"]).collect()}
    assert found == pytest.approx({"same": 0, "other": 1, "mixed": _divergence(Counter([5, 5, 8]), Counter([5, 6]))})
    nothing = drift.divergence(drift.token_counts(rows, ["hour"]), known.limit(0), ["hour"]).collect()
    assert [r.divergence for r in nothing] == [None] * 3


def test_hours_of_the_stored_stream(spark, sf001):
    rows = cdc_jobs.stream_drift(spark, sf001).collect()
    inserts = cdc_jobs.cdc_decode(spark, sf001).where("change = 'insert' AND source_ts IS NOT NULL")
    assert {r.hour: r.comments for r in rows} == Counter(r.source_ts.replace(minute=0, second=0, microsecond=0) for r in inserts.collect())
    assert all(0 < r.divergence < 1 and r.tokens > 0 for r in rows)


def test_lags_after_a_stop_equal_those_of_one_run(spark, sf001, tmp_folder):
    table = pq.read_table(f"{sf001}/comment_changes.parquet")
    folder, root = f"{tmp_folder}/lags", run_folder(spark, "test_lags")
    os.makedirs(f"{folder}/comment_changes.parquet")
    pq.write_table(table.slice(0, 40), f"{folder}/comment_changes.parquet/part-0.parquet")
    first = stream_jobs.change_lag(spark, folder, root).collect()
    # The second file repeats ten records.
    pq.write_table(table.slice(30), f"{folder}/comment_changes.parquet/part-1.parquet")
    both = stream_jobs.change_lag(spark, folder, root).collect()
    assert first != both and sorted(both) == sorted(stream_jobs.change_lag(spark, sf001).collect())
