"""Calibrated probabilities on small made-up scores."""

import random
from fractions import Fraction

from commentflow.operators import calibration


def test_falling_outcomes_are_pooled(spark):
    rows = [("r", 1.0, 0), ("r", 2.0, 1), ("r", 3.0, 0), ("r", 4.0, 1), ("one", -0.0, 1), ("one", 0.0, None), ("one", None, 1)]
    found = calibration.calibrated(spark.createDataFrame(rows, "g string, logit double, labels int"), ["g"]).collect()
    assert sorted((r.g, r.logit, r.examples, r.positives, r.probability) for r in found) == [
        ("one", 0.0, 2, 1, 0.5), ("r", 1.0, 1, 0, 0.0), ("r", 2.0, 1, 1, 0.5), ("r", 3.0, 1, 0, 0.5), ("r", 4.0, 1, 1, 1.0)]


def test_pools_within_ranges_give_the_whole_solution(spark, monkeypatch):
    monkeypatch.setattr(calibration, "RANGES_AT_ONCE", 900)
    rng = random.Random(1)
    logits = [round(rng.uniform(-6, 6), 2) for _ in range(1500)]
    rows = [(1, z, int(rng.random() < 0.5 + z / 14)) for z in logits]
    found = calibration.calibrated(spark.createDataFrame(rows, "g int, logit double, labels int"), ["g"]).orderBy("logit").collect()
    entries = calibration.pools((r.examples, r.positives) for r in found)
    assert [r.probability for r in found] == [p / n for size, n, p in entries for _ in range(size)]
    shares = [Fraction(p, n) for _, n, p in entries]
    assert shares == sorted(set(shares)) and 3 < len(shares) < len(found)
    assert abs(sum(r.probability * r.examples for r in found) - sum(y for _, _, y in rows)) < 1e-9
