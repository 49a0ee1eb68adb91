"""Versions of comments against applying the changes one by one."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from commentflow.operators.history import chain_places, versions
from commentflow.plans import cdc_jobs
from commentflow.sources import changes as ch

SCHEMA = ("topic string, partition int, offset bigint, change string, op string, lsn bigint, "
          "source_ts timestamp, comment_text string, labels bigint, seq int")


def _one_by_one(changes):
    """Rows as ``versions`` gives them, keyed by the adding record."""
    rows, current, ended = {}, {}, {}
    for c in sorted(changes, key=lambda c: (c["lsn"], c["partition"], c["offset"], c["seq"])):
        record, image = (c["partition"], c["offset"]), (c["comment_text"], c["labels"])
        if c["change"] == "retract":
            if current.get(image):
                old = rows[current[image].pop(0)]
                old["valid_to"], old["ended_by"] = c["source_ts"], c["op"]
                ended[record] = old
        else:
            old = ended.get(record)
            rows[record] = {
                "partition": record[0], "offset": record[1], "version": old["version"] + 1 if old else 1,
                "first_partition": old["first_partition"] if old else record[0], "first_offset": old["first_offset"] if old else record[1],
                "comment_text": image[0], "labels": image[1], "valid_from": c["source_ts"], "valid_to": None, "ended_by": None}
            current.setdefault(image, []).append(record)
    return rows


def _check(found, changes):
    found = [r.asDict() for r in found.drop("topic", "first_topic").collect()]
    assert {(r["partition"], r["offset"]): r for r in found} == _one_by_one(changes)


def _changes(count, contents, seed):
    """Made-up changes in which many updates and deletes match no comment."""
    rng = random.Random(seed)
    rows, content = [], lambda: (rng.choice([*"abcdefgh"[:contents], None]), rng.choice([0, None]))
    for lsn in range(count):
        op, at = rng.choice("rccuuud"), (rng.randrange(3), lsn)
        if op in "ud":
            rows.append(("t", *at, "retract", op, lsn, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=lsn), *content(), 0))
        if op != "d":
            rows.append(("t", *at, "insert", op, lsn, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=lsn), *content(), 1))
    return rows


@pytest.mark.parametrize("count, contents", [(400, 1), (400, 8), (0, 1)])
def test_random_changes(spark, count, contents):
    changes = spark.createDataFrame(_changes(count, contents, count + contents), SCHEMA)
    _check(versions(changes), [r.asDict() for r in changes.collect()])


def test_stored_changes(spark, sf01):
    changes = ch.decode(ch.distinct_records(spark.read.parquet(f"{sf01}/comment_changes.parquet")))
    _check(versions(changes), [r.asDict() for r in changes.collect()])
    current = cdc_jobs.comment_history(spark, sf01).where(F.col("valid_to").isNull()).select("partition", "offset", "comment_text", "labels")
    live = cdc_jobs.keyed_upsert(spark, sf01).drop("id")
    assert current.exceptAll(live).count() == 0 and live.exceptAll(current).count() == 0


def test_long_chains(spark):
    ids = list(range(3000))
    random.Random(1).shuffle(ids)
    chains = [ids[:2500], ids[2500:2502], ids[2502:]]
    links = [(b, a) for chain in chains for a, b in zip(chain, chain[1:])]
    found = {r["node"]: (r["first"], r["steps"]) for r in chain_places(spark.createDataFrame(links, "node long, previous long")).collect()}
    assert found == {node: (chain[0], n) for chain in chains for n, node in enumerate(chain) if n}
