"""Input that once broke a job or slipped through: long arrays, malformed
JSON, tables stored as folders, damaged logs.  All rows are made up."""

import pytest
from pyspark.sql import functions as F

from commentflow.functions import array_text, patterns
from commentflow.plans import lake_jobs, staging_jobs
from commentflow.sources import changes, lake
from commentflow.streaming import change_stream


def test_arrays_of_100000_ids_parse_and_pass_their_checks(spark):
    ids = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(100_000)), lambda x: x % 2), ", ")
    row = spark.range(1).select(F.concat(F.lit("["), ids, F.lit("]")).alias("json")).withColumn("db", F.translate("json", "[]", "{}"))
    found = row.select(
        F.size(array_text.parse_int_array(F.col("json"))),
        F.length(array_text.pg_text_to_json_text(F.col("db"))),
        *[F.col(c).rlike(patterns.to_java_regex(p)) for c, p in (
            ("json", patterns.JSON_IDS_PATTERN), ("json", patterns.JSON_MASK_PATTERN),
            ("db", patterns.DB_IDS_PATTERN), ("db", patterns.DB_MASK_PATTERN))],
    ).first()
    assert list(found) == [100_000, 300_000, True, True, True, True]


@pytest.mark.parametrize("text", ["[7]]", "[1]],[2", "7] x", '1},{"a":2', "[1] [2]", "", "[1"])
def test_text_that_is_not_one_json_value(spark, text):
    row = spark.createDataFrame([(text,)], "t string")
    found = row.select(array_text.json_kind(F.col("t")), array_text.json_length(F.col("t")), array_text.is_nonempty_json_array(F.col("t")))
    assert list(found.first()) == [None, None, False]


def test_text_after_a_change_envelope_fails(spark):
    value = '{"payload": {"before": null, "after": {"comment_text": "a", "labels": 1}, "source": {"lsn": 1, "ts_ms": 1}, "op": "c", "ts_ms": 1}}'
    kind = "topic string, partition int, offset long, value string"
    assert changes.decode(spark.createDataFrame([("t", 0, 0, value)], kind)).count() == 1
    with pytest.raises(Exception, match="text after the change envelope"):
        changes.decode(spark.createDataFrame([("t", 0, 0, value + " x")], kind)).collect()


def test_appended_table_named_like_a_date(spark, tmp_folder):
    rows = spark.createDataFrame([("2026-11-03", 1), ("17", 2)], "table_name string, n int")
    for before in (0, 1):
        report = staging_jobs.append_tables(rows, f"{tmp_folder}/dated", ["n"]).report.collect()
        assert {tuple(row) for row in report} == {(name, before, before + 1, 1) for name in ("2026-11-03", "17")}


def test_published_tables_read_back_from_their_folders(spark, sf001, tmp_folder):
    target = f"{tmp_folder}/published"
    spark.range(3).write.parquet(f"{target}/unrelated")
    report = lake_jobs.lake_publish(spark, sf001, target).collect()
    assert report and all(row["ok"] for row in report)
    for row in report:
        assert spark.read.parquet(f"{target}/{row['table_name']}").count() == row["source_rows"]
    assert spark.read.parquet(f"{target}/unrelated").count() == 3


def test_damaged_commit_line_fails(spark):
    line = ("lake/t/_delta_log/00000000000000000000.json", 1, '{"remove": {"path": "a.parq')
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        lake.parse_log(spark.createDataFrame([line], "object_key string, line_no int, action string")).collect()


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_folder):
    folder = f"{tmp_folder}/streamed"
    spark.range(50).repartition(3).write.parquet(f"{folder}/t.parquet")
    spark.range(50, 60).write.parquet(f"{folder}/t-2.parquet")
    spark.range(99).write.parquet(f"{folder}/other.parquet")
    stream = change_stream.file_source(spark, folder, "t")
    query = stream.writeStream.format("memory").queryName("folder_rows").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_rows").distinct().count() == 60
