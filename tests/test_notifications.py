"""Messages about alerts against an event loop that runs second by second."""

import datetime as dt
import random

import pytest

from commentflow.operators.notifications import notifications
from commentflow.plans import alert_jobs

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _at(second):
    return START + dt.timedelta(seconds=second)


def _event_loop(episodes, end):
    """``episodes``: (alert, labels, fired, ended) in seconds, on a 15 s grid."""
    sent = {(*e[:3],): [None, None, 0] for e in episodes}
    closed, group = set(), None
    for now in range(end + 1):
        if group is None and any(e[2] == now for e in episodes):
            group = {"flush": now + 30, "first": True}
        if group is None or now != group["flush"]:
            continue
        latest = {}
        for e in sorted(episodes, key=lambda e: e[2]):
            if e[2] <= now:
                latest[e[:2]] = e
        taken = [e for e in latest.values() if e[:3] not in closed]
        firing = [e for e in taken if now < e[3] + 15]
        for e in taken:
            resolved = e not in firing
            if resolved:
                closed.add(e[:3])
            if firing or not group["first"]:
                row = sent[e[:3]]
                row[0], row[2] = now if row[0] is None else row[0], row[2] + 1
                row[1] = now if resolved else row[1]
        group = {"flush": now + 300, "first": False} if firing else None
    return sorted((*key[:2], *row) for key, row in ((k, [k[2], *v]) for k, v in sent.items()))


def _found(rows, start=START):
    second = lambda t: None if t is None else int((t.replace(tzinfo=dt.timezone.utc) - start).total_seconds())
    return sorted((r["alert"], r["labels"], second(r["fired_at"]), second(r["first_sent_at"]), second(r["resolved_sent_at"]), r["messages"]) for r in rows)


@pytest.mark.parametrize("series, seed", [(1, 1), (3, 2), (12, 3)])
def test_random_episodes(spark, series, seed):
    rng, episodes = random.Random(seed), []
    for i in range(series):
        tick = rng.randrange(60)
        while tick < 480:
            ended = tick + rng.choice([0, 1, 2, 3, 25])
            episodes.append(("a", f"host {i}", tick * 15, ended * 15))
            tick = ended + rng.choice([2, 3, 20, 120])
    rows = spark.createDataFrame([(a, l, _at(f), _at(e)) for a, l, f, e in episodes], "alert string, labels string, fired_at timestamp, ended_at timestamp")
    assert _found(notifications(rows, _at(7200), 15, "r").collect()) == _event_loop(episodes, 7200)
    alone = notifications(rows, _at(7200), 15, "r", group_by=("labels",)).collect()
    assert _found(alone) == sorted(row for i in range(series) for row in _event_loop([e for e in episodes if e[1] == f"host {i}"], 7200))
    assert notifications(rows.limit(0), _at(7200), 15, "r").count() == 0


def test_stored_samples(spark, sf01):
    grid = alert_jobs.DEFAULT_GRID
    second = lambda t: int((t.replace(tzinfo=dt.timezone.utc) - grid.start).total_seconds())
    episodes = [(r["alert"], r["labels"], second(r["fired_at"]), second(r["ended_at"])) for r in alert_jobs.alert_episodes(spark, sf01).collect()]
    found = alert_jobs.alert_notifications(spark, sf01).collect()
    assert episodes and {r["receiver"] for r in found} == {"discord"}
    assert _found(found, grid.start) == _event_loop(episodes, 1800)
