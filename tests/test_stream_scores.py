"""Scoring streamed comments with a classifier learned from a lake folder."""

import json
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from commentflow.operators import classifier
from commentflow.operators.model import SeededEncoder
from commentflow.plans import stream_jobs
from commentflow.session import read_table, run_folder
from commentflow.sources import changes as ch


@pytest.fixture(scope="module")
def lake_root(spark, sf01, tmp_folder):
    """A lake of one table: the labelled comments of the stored rows in one live
    file, and the same with wrong labels in a file that a later commit removed."""
    rows = read_table(spark, sf01, "lake_rows").where("labels IN (0, 1)").select("comment_text", "labels").toArrow()
    root = f"{tmp_folder}/score_lake"
    os.makedirs(f"{root}/comments/_delta_log")
    pq.write_table(rows, f"{root}/comments/live.parquet")
    wrong = rows.set_column(1, "labels", pa.array([1 - label for label in rows["labels"].to_pylist()]))
    pq.write_table(wrong, f"{root}/comments/removed.parquet")
    commits = [[{"add": {"path": "removed.parquet", "size": 1}}],
               [{"remove": {"path": "removed.parquet"}}, {"add": {"path": "live.parquet", "size": 1}}]]
    for version, actions in enumerate(commits):
        with open(f"{root}/comments/_delta_log/{version:020d}.json", "w") as file:
            file.write("\n".join(map(json.dumps, actions)))
    return root


@pytest.mark.parametrize("encoder", [None, SeededEncoder()], ids=["tokens", "encoder"])
def test_a_restart_goes_on_with_the_saved_model(spark, sf001, lake_root, tmp_folder, monkeypatch, encoder):
    table = pq.read_table(f"{sf001}/comment_changes.parquet")
    folder = f"{tmp_folder}/scored-{encoder is None}"
    os.makedirs(f"{folder}/comment_changes.parquet")
    pq.write_table(pq.read_table(f"{sf001}/wordpiece_vocab.parquet"), f"{folder}/wordpiece_vocab.parquet")
    pq.write_table(table.slice(0, 40), f"{folder}/comment_changes.parquet/part-0.parquet")
    root = run_folder(spark, "test_scores")
    first = {tuple(r) for r in stream_jobs.stream_scores(spark, lake_root, folder, root, encoder).collect()}

    monkeypatch.setattr(classifier, "train", lambda *_: pytest.fail("trained again"))
    pq.write_table(table.slice(30), f"{folder}/comment_changes.parquet/part-1.parquet")
    both = stream_jobs.stream_scores(spark, lake_root, folder, root, encoder).collect()
    inserts = ch.decode(ch.distinct_records(spark.read.parquet(f"{sf001}/comment_changes.parquet"))).where(F.col("change") == "insert").collect()
    assert first and first < {tuple(r) for r in both}
    assert sorted((r.topic, r.partition, r.offset, r.labels or -1) for r in both) == sorted((r.topic, r.partition, r.offset, r.labels or -1) for r in inserts)
    assert all(0 <= r.score <= 1 and r.prediction == (r.score > 0.45) for r in both)
    texts, scores = {(r.partition, r.offset): (r.comment_text or "").strip().lower() for r in inserts}, defaultdict(set)
    for r in both:
        scores[texts[r.partition, r.offset]].add(round(r.score, 5))
    assert all(len(values) == 1 for values in scores.values()) and len({v for values in scores.values() for v in values}) > 3


def test_live_rows_teach_the_classifier(spark, sf01, lake_root):
    scored = stream_jobs.stream_scores(spark, lake_root, sf01).where("labels IN (0, 1)").toPandas()
    positive, negative = (scored["score"][scored["labels"] == label].to_numpy() for label in (1, 0))
    better = (positive[:, None] > negative).mean() + (positive[:, None] == negative).mean() / 2
    assert better > 0.7


def test_a_model_needs_its_encoder(spark, tmp_folder):
    path = f"{tmp_folder}/model"
    rows = spark.createDataFrame([(1, [101, 7, 102], [1, 1, 1]), (0, [101, 8, 102], [1, 1, 1])], "labels bigint, input_ids array<int>, attention_mask array<int>")
    params = dict(stream_jobs.PARAMS, smoothing=1.0, doubt=0.1)
    learned = classifier.train(rows, params)
    classifier.save(spark, learned, path)
    loaded = classifier.load(spark, path)
    assert np.array_equal(loaded.model.weights, learned.model.weights) and loaded.model.bias == learned.model.bias
    scores = [r["score"] for r in classifier.with_score(rows, loaded).orderBy("labels").collect()]
    assert scores[0] < 0.5 < scores[1]
    with pytest.raises(ValueError, match="not trained on an encoder"):
        classifier.load(spark, path, SeededEncoder())
