import pytest

from commentflow.plans import alert_jobs, cdc_jobs, stream_jobs
from commentflow.session import run_folder
from commentflow.streaming import change_stream


def test_stream_mirror_equals_batch_and_survives_rerun(spark, sf001):
    root = run_folder(spark, "test_stream_tokenize")
    first = stream_jobs.stream_tokenize(spark, sf001, root)
    again = stream_jobs.stream_tokenize(spark, sf001, root)
    batch = cdc_jobs.keyed_upsert(spark, sf001)
    ids = sorted(r.id for r in first.collect())
    assert ids == sorted(r.id for r in again.collect()) == sorted(r.id for r in batch.collect())
    assert all(r.input_ids.startswith("[101") for r in first.collect())


def test_stream_source_keeps_each_record_once(spark, sf001):
    recs = stream_jobs.stream_source(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/comment_changes.parquet")
    assert recs.count() == raw.dropDuplicates(["topic", "partition", "offset"]).count()


def test_alert_stream_equals_the_batch_rules(spark, sf001):
    root = run_folder(spark, "test_alerts_stream")
    streamed = stream_jobs.alerts_stream(spark, sf001, root)
    batch = (alert_jobs.alert_memory(spark, sf001).unionByName(alert_jobs.alert_cpu(spark, sf001))
             .unionByName(alert_jobs.alert_disk(spark, sf001)))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert stream_jobs.alerts_stream(spark, sf001, root).count() == streamed.count()


def _arrivals(sf001, folder, order):
    """The change topic as one file for each list of rows that ``order`` gives."""
    import os

    import pyarrow.parquet as pq

    table = pq.read_table(f"{sf001}/comment_changes.parquet")
    os.makedirs(folder)
    for i, rows in enumerate(order(table)):
        path = f"{folder}/comment_changes-{i:04d}.parquet"
        pq.write_table(table.take(rows), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    pq.write_table(pq.read_table(f"{sf001}/wordpiece_vocab.parquet"), f"{folder}/wordpiece_vocab.parquet")


def _by_time_with_repeats(table):
    rows = sorted(range(table.num_rows), key=lambda i: table["timestamp"][i].as_py())
    chunk = -(-len(rows) // 5)
    return [rows[max(0, i * chunk - 20):(i + 1) * chunk] for i in range(5)]


def _by_partition(table):
    """Partitions one after the other, so most retractions come before their rows."""
    parts = table["partition"].to_pylist()
    return [[i for i, p in enumerate(parts) if p == part] for part in sorted(set(parts), reverse=True)]


@pytest.mark.parametrize("order, per_bucket", [(_by_time_with_repeats, 1_000_000), (_by_time_with_repeats, 40), (_by_partition, 40)])
def test_stored_table_equals_the_batch_whatever_arrives_when(spark, sf001, tmp_folder, monkeypatch, order, per_bucket):
    from commentflow.streaming import keyed_table

    monkeypatch.setattr(keyed_table, "ROWS_PER_BUCKET", per_bucket)
    folder = f"{tmp_folder}/changes-{order.__name__}-{per_bucket}"
    _arrivals(sf001, folder, order)
    # Partitions that follow each other are hours apart in source time.
    monkeypatch.setattr(keyed_table, "LATENESS", "1 day")
    streamed = stream_jobs.stream_tokenize(spark, folder, run_folder(spark, "test_arrivals"), max_files_per_trigger=1)
    whole = stream_jobs.stream_tokenize(spark, sf001)
    batch = cdc_jobs.keyed_upsert(spark, sf001)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, whole.collect()))
    assert sorted(r.id for r in streamed.collect()) == sorted(r.id for r in batch.collect())


def test_offset_ranges(spark):
    from commentflow.streaming import offsets

    points = [("t", 0, o) for o in [*range(0, 5000), *range(5002, 9000), 9001]] + [("t", 1, 3), ("t", 1, 3)]
    records = spark.createDataFrame(points, "topic string, partition int, offset bigint")
    earlier = spark.createDataFrame([("t", 0, 9002, 9010), ("t", 1, 0, 1)], offsets.RANGES)
    applied = offsets.joined_up(offsets.ranges_of(records).unionByName(earlier))
    assert sorted(map(tuple, applied.collect())) == [
        ("t", 0, 0, 4999), ("t", 0, 5002, 8999), ("t", 0, 9001, 9010), ("t", 1, 0, 1), ("t", 1, 3, 3)]
    new = spark.createDataFrame([("t", 0, o) for o in range(4990, 9015)] + [("t", 1, 2), ("u", 0, 1)], records.schema)
    left = sorted(map(tuple, offsets.unapplied(new, applied).collect()))
    assert left == [("t", 0, o) for o in (5000, 5001, 9000, 9011, 9012, 9013, 9014)] + [("t", 1, 2), ("u", 0, 1)]


def test_a_stream_runs_until_stopped(spark, sf001):
    root = run_folder(spark, "test_running")
    query = change_stream.start_source(change_stream.file_source(spark, sf001, "comment_changes"), root, {"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert query.isActive and change_stream.read_records(spark, root).count() > 0
    finally:
        query.stop()


def test_alert_stream_over_many_arrivals_equals_the_batch_rules(spark, sf001, tmp_folder):
    """Samples arrive file by file in stored order (late ones included), one
    file per micro-batch, so ticks are emitted as the watermark passes."""
    import os

    import pyarrow.parquet as pq

    table = pq.read_table(f"{sf001}/node_samples.parquet")
    folder = f"{tmp_folder}/arrivals"
    os.makedirs(folder)
    chunk = -(-table.num_rows // 12)
    for i in range(12):
        path = f"{folder}/node_samples-{i:04d}.parquet"
        pq.write_table(table.slice(i * chunk, chunk), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    root = run_folder(spark, "test_alert_arrivals")
    streamed = stream_jobs.alerts_stream(spark, folder, root, max_files_per_trigger=1)
    batch = (alert_jobs.alert_memory(spark, sf001).unionByName(alert_jobs.alert_cpu(spark, sf001))
             .unionByName(alert_jobs.alert_disk(spark, sf001)))
    outputs = [v for v in os.listdir(f"{root}/out") if v.startswith("version=")]
    assert len(outputs) > 2
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_alerts_go_on_where_an_earlier_run_stopped(spark, sf001, tmp_folder):
    """Half of the samples arrive after the first run has ended."""
    import os

    import pyarrow.parquet as pq

    from commentflow.streaming import alert_stream

    table = pq.read_table(f"{sf001}/node_samples.parquet")
    folder = f"{tmp_folder}/halves"
    os.makedirs(f"{folder}/node_samples.parquet")
    half = table.num_rows // 2
    root = run_folder(spark, "test_alert_halves")
    pq.write_table(table.slice(0, half), f"{folder}/node_samples.parquet/part-0.parquet")
    first = stream_jobs.alerts_stream(spark, folder, root, complete=False).collect()
    pq.write_table(table.slice(half), f"{folder}/node_samples.parquet/part-1.parquet")
    streamed = stream_jobs.alerts_stream(spark, folder, root)
    batch = (alert_jobs.alert_memory(spark, sf001).unionByName(alert_jobs.alert_cpu(spark, sf001))
             .unionByName(alert_jobs.alert_disk(spark, sf001)))
    assert 0 < len(first) < batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert alert_stream.late_samples(spark, root) == 0


def test_replayed_micro_batch_changes_nothing(spark, sf001):
    """A crash after the sink wrote but before the commit was recorded makes
    the stream run the same micro-batch again on restart."""
    import os

    root = run_folder(spark, "test_replay")
    first = sorted(tuple(r) for r in stream_jobs.stream_tokenize(spark, sf001, root).collect())
    commits = f"{root}/_checkpoint/commits"
    last = sorted(f for f in os.listdir(commits) if f.isdigit())[-1]
    for name in (last, f".{last}.crc"):  # as if the commit had never been written
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    again = sorted(tuple(r) for r in stream_jobs.stream_tokenize(spark, sf001, root).collect())
    assert first == again
