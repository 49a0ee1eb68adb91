import json
import uuid

import pytest
from pyspark.sql import functions as F

from commentflow.functions.ids import RECORD_NAMESPACE, record_id
from commentflow.plans.cdc_jobs import mirrored_rows
from commentflow.sources import changes as ch

_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"


def _env(op, before=None, after=None, lsn=0):
    # made-up change envelopes
    return json.dumps({"schema": {}, "payload": {"before": before, "after": after, "op": op,
                                                 "source": {"lsn": lsn, "ts_ms": 1000 + lsn}, "ts_ms": 5}})


def _records(spark, values):
    return spark.createDataFrame(
        [("tp", 0, i, None, None, v) for i, v in enumerate(values)], _SCHEMA)


def img(text, label):
    return {"comment_text": text, "labels": label}


def test_decode_emits_inserts_and_retractions(spark):
    recs = _records(spark, [_env("c", after=img("a", 0), lsn=1), _env("r", after=img("b", 1), lsn=2),
                            _env("u", before=img("a", 0), after=img("a2", 0), lsn=3),
                            _env("d", before=img("b", 1), lsn=4), None])
    out = sorted((r.offset, r.change, r.comment_text) for r in ch.decode(recs).collect())
    assert out == [(0, "insert", "a"), (1, "insert", "b"), (2, "insert", "a2"), (2, "retract", "a"),
                   (3, "retract", "b")]


@pytest.mark.parametrize("bad", ["{not json", json.dumps({"schema": {}}),
                                 _env("x", after=img("a", 0)), _env("u", after=img("a", 0)),
                                 _env("d")])
def test_malformed_envelopes_fail_the_job(spark, bad):
    with pytest.raises(Exception):
        ch.decode(_records(spark, [_env("c", after=img("a", 0)), bad])).collect()


def test_surrogate_ids_are_uuid5_of_the_record_position(spark):
    df = spark.createDataFrame([("wh.m2.streaming", 3, 17)], "topic string, p int, o bigint")
    (got,) = df.select(record_id(F.col("topic"), F.col("p"), F.col("o"))).first()
    assert got == str(uuid.uuid5(RECORD_NAMESPACE, "wh.m2.streaming/3/17"))


def _simulate(changes):
    """Sequential model of the semantics: apply changes in lsn order to a list."""
    live = []
    for c in sorted(changes, key=lambda c: (c["lsn"], c["seq"], c["offset"])):
        key = (c["comment_text"], c["labels"])
        if c["change"] == "insert":
            live.append((c["offset"], key))
        else:
            idx = next(i for i, (_, k) in enumerate(live) if k == key)
            live.pop(idx)
    return sorted(live, key=repr)


def test_mirror_matches_sequential_application(spark, sf01):
    recs = ch.distinct_records(spark.read.parquet(f"{sf01}/comment_changes.parquet"))
    changes = [r.asDict() for r in ch.decode(recs).collect()]
    want = _simulate(changes)
    got = sorted(((r.offset, (r.comment_text, r.labels)) for r in mirrored_rows(recs).collect()), key=repr)
    assert [k for _, k in got] == [k for _, k in want]
    assert sorted(o for o, _ in got) == sorted(o for o, _ in want)


def test_equal_comments_stay_separate_and_fifo(spark):
    recs = _records(spark, [_env("c", after=img("same", 0), lsn=1), _env("c", after=img("same", 0), lsn=2),
                            _env("c", after=img(None, None), lsn=3),
                            _env("d", before=img("same", 0), lsn=4)])
    got = sorted((r.offset, r.comment_text) for r in mirrored_rows(recs).collect())
    assert got == [(1, "same"), (2, None)]


def test_retraction_without_live_row_fails(spark):
    recs = _records(spark, [_env("d", before=img("ghost", 0), lsn=1)])
    with pytest.raises(Exception, match="matches no live row"):
        mirrored_rows(recs).collect()
