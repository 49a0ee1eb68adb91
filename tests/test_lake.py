import json

import pytest
from pyspark.sql import functions as F

from commentflow.sources import lake


def _log(spark, commits, table="t"):
    """A made-up commit log: one list of actions per version."""
    rows = []
    for version, actions in enumerate(commits):
        key = f"lake/{table}/_delta_log/{version:020d}.json"
        for i, a in enumerate(actions, start=1):
            rows.append((key, i, json.dumps(a)))
    return spark.createDataFrame(rows, "object_key string, line_no int, action string")


def _rows(spark, files):
    """Made-up data files with numbered rows."""
    return spark.createDataFrame(
        [(f"lake/t/{f}", f"text {f} {i}", i % 2) for f, n in files for i in range(n)],
        "object_key string, comment_text string, labels bigint")


COMMITS = [
    [{"protocol": {"minReaderVersion": 1}}, {"metaData": {"schemaString": "s0"}},
     {"add": {"path": "A.parquet", "size": 10}},
     {"commitInfo": {"timestamp": 1000, "operation": "CREATE TABLE", "operationParameters": {"mode": "ErrorIfExists"}}}],
    [{"add": {"path": "B.parquet", "size": 20}}, {"remove": {"path": "A.parquet"}},
     {"commitInfo": {"timestamp": 2000, "operation": "WRITE", "operationParameters": {"mode": "Overwrite"}}}],
]


def test_snapshots_follow_adds_and_removes(spark):
    rows, log = _rows(spark, [("A.parquet", 3), ("B.parquet", 2)]), _log(spark, COMMITS)
    latest = lake.snapshot_rows(rows, log).collect()
    assert len(latest) == 2 and {r.version for r in latest} == {1}
    v0 = spark.createDataFrame([("t", 0)], "table_name string, version bigint")
    first = lake.snapshot_rows(rows, log, v0).collect()
    assert len(first) == 3 and all(r.comment_text.startswith("text A") for r in first)
    assert lake.glob_rows(rows).count() == 5


def test_orphans_history_and_detail(spark):
    rows, log = _rows(spark, [("A.parquet", 3), ("B.parquet", 2)]), _log(spark, COMMITS)
    orphan = lake.orphan_files(rows, log).collect()
    assert [(r.file_key, r.rows, r.removed_in) for r in orphan] == [("lake/t/A.parquet", 3, 1)]
    hist = sorted(lake.table_history(log).collect(), key=lambda r: r.version)
    assert [(r.operation, r.mode, r.files_added, r.files_removed) for r in hist] == [
        ("CREATE TABLE", "ErrorIfExists", 1, 0), ("WRITE", "Overwrite", 1, 1)]
    assert hist[1].committed_at.timestamp() == 2.0
    detail = lake.table_detail(log).collect()
    assert [(r.file_key, r.size, r.schema_string, r.min_reader_version) for r in detail] == [
        ("lake/t/B.parquet", 20, "s0", 1)]


def test_newer_reader_protocol_is_refused(spark):
    commits = [[{"protocol": {"minReaderVersion": 3}}, {"add": {"path": "A.parquet", "size": 1}}]]
    with pytest.raises(Exception, match="reader version"):
        lake.snapshot_rows(_rows(spark, [("A.parquet", 1)]), _log(spark, commits)).collect()


def test_discovery_counts_stale_files(spark):
    rows, log = _rows(spark, [("A.parquet", 3), ("B.parquet", 2)]), _log(spark, COMMITS)
    (r,) = lake.discover_tables(rows, log).collect()
    assert (r.table_name, r.data_files, r.log_files) == ("t", 2, 2)


def test_snapshot_diff_lists_rows_of_added_and_removed_files(spark):
    rows, log = _rows(spark, [("A.parquet", 3), ("B.parquet", 2)]), _log(spark, COMMITS)
    out = sorted((r.change, r.from_version, r.to_version, r.comment_text) for r in lake.snapshot_diff(rows, log).collect())
    assert [c for c, *_ in out] == ["added", "added", "removed", "removed", "removed"]
    assert all(r[1:3] == (0, 1) for r in out)


def test_publish_and_reconcile_keep_tables_with_empty_snapshots(spark, tmp_folder):
    from commentflow.plans import lake_jobs

    commits = [[{"protocol": {"minReaderVersion": 1}}, {"add": {"path": "A.parquet", "size": 1}}],
               [{"remove": {"path": "A.parquet"}}]]
    folder = f"{tmp_folder}/empty_lake"
    _rows(spark, [("A.parquet", 2)]).write.parquet(f"{folder}/lake_rows.parquet")
    _log(spark, commits).write.parquet(f"{folder}/lake_log.parquet")
    spark.createDataFrame([("t", None, 0, "{1}", "{1}")],
                          "table_name string, id string, labels bigint, input_ids string, attention_mask string") \
        .write.parquet(f"{folder}/staging_rows.parquet")
    (pub,) = lake_jobs.lake_publish(spark, folder, target=f"{folder}/published").collect()
    assert (pub.table_name, pub.source_rows, pub.target_rows, pub.ok) == ("t", 0, 0, True)
    (rec,) = lake_jobs.load_reconcile(spark, folder).collect()
    assert (rec.lake_count, rec.staging_count, rec.difference) == (0, 1, 1)


def test_published_tables_equal_the_latest_snapshots(spark, sf001, tmp_folder):
    from commentflow.plans import lake_jobs

    target = f"{tmp_folder}/published_sf001"
    status = lake_jobs.lake_publish(spark, sf001, target=target).collect()
    assert status and all(r.ok for r in status)
    snap = lake_jobs.snapshot_scan(spark, sf001).select("table_name", "comment_text", "labels")
    back = snap.limit(0)
    for row in status:
        own = spark.read.parquet(f"{target}/{row['table_name']}")
        back = back.union(own.select(F.lit(row["table_name"]), "comment_text", "labels"))
    assert back.exceptAll(snap).count() == 0 and snap.exceptAll(back).count() == 0
    again = lake_jobs.lake_publish(spark, sf001, target=target).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in status)


def test_missing_commits_and_unknown_versions_fail(spark):
    rows, log = _rows(spark, [("A.parquet", 3), ("B.parquet", 2)]), _log(spark, COMMITS)
    later = log.where(~F.col("object_key").contains(f"{0:020d}"))
    with pytest.raises(Exception, match="commits are missing"):
        lake.snapshot_rows(rows, later).collect()
    for name, version in (("t", 2), ("t", -1), ("other", 0)):
        asked = spark.createDataFrame([(name, version)], "table_name string, version bigint")
        with pytest.raises(Exception, match="no version"):
            lake.snapshot_rows(rows, log, asked).collect()


def test_tables_without_a_chosen_version_are_read_at_their_latest(spark):
    log = _log(spark, COMMITS).union(_log(spark, COMMITS, "u"))
    rows = _rows(spark, [("A.parquet", 3), ("B.parquet", 2)])
    rows = rows.union(rows.withColumn("object_key", F.replace("object_key", F.lit("/t/"), F.lit("/u/"))))
    asked = spark.createDataFrame([("t", 0)], "table_name string, version bigint")
    counts = lake.snapshot_rows(rows, log, asked).groupBy("table_name", "version").count().collect()
    assert {tuple(r) for r in counts} == {("t", 0, 3), ("u", 1, 2)}


def test_details_include_tables_that_need_a_newer_reader(spark):
    commits = [[{"protocol": {"minReaderVersion": 3}}, {"add": {"path": "A.parquet", "size": 1}}]]
    log = _log(spark, COMMITS).union(_log(spark, commits, "new"))
    assert {(r.table_name, r.min_reader_version) for r in lake.table_detail(log).collect()} == {("t", 1), ("new", 3)}


def test_snapshots_of_tables_stored_in_folders(spark, tmp_folder):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    root = f"{tmp_folder}/stored lake"
    os.makedirs(f"{root}/t/_delta_log")
    for name, texts in (("A", ["old"]), ("B", ["new", "newer"])):
        pq.write_table(pa.table({"comment_text": texts, "labels": [0] * len(texts)}), f"{root}/t/{name}.parquet")
    for version, actions in enumerate(COMMITS):
        with open(f"{root}/t/_delta_log/{version:020d}.json", "w") as out:
            out.write("".join(json.dumps(a) + "\n" for a in actions))
    rows, log = lake.read_lake(spark, root)
    assert {r.comment_text for r in lake.snapshot_rows(rows, log).collect()} == {"new", "newer"}
    (found,) = lake.discover_tables(rows, log).collect()
    assert (found.table_name, found.data_files, found.log_files) == ("t", 2, 2)


def test_production_rows_and_report_of_a_load(spark, sf001, tmp_folder):
    from commentflow.plans import lake_jobs

    root = f"{tmp_folder}/to_production"
    made = {r["table_name"]: r["count"] for r in
            lake_jobs.lake_to_production(spark, sf001, root).groupBy("table_name").count().collect()}
    snapshot = {r["table_name"]: r["count"] for r in
                lake_jobs.snapshot_scan(spark, sf001).groupBy("table_name").count().collect()}
    report = spark.read.parquet(f"{root}/report").collect()
    assert made == snapshot == {r["table_name"]: r["inserted"] for r in report if r["inserted"]}


def test_views_of_tables_with_similar_names_stay_apart():
    from commentflow.plans.catalog import _view_names

    assert _view_names("lake_", ["a_b", "a-b", "A_B", "tables"]) == {
        "A_B": "lake_A_B", "a-b": "lake_a_b_2", "a_b": "lake_a_b_3", "tables": "lake_tables_2"}
