"""Equal documents against plain grouping in Python."""

import hashlib
import os
import random
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest

from commentflow.llm import exact_dedup, groups

FOLD = str.maketrans(ascii_uppercase, ascii_lowercase)


def _expected(rows):
    found = defaultdict(list)
    for i, text in rows:
        found[(text or "").translate(FOLD)].append(i)
    keep = {text: max((i for i in ids if i is not None), default=None) for text, ids in found.items()}
    return sorted(((i, keep[t := (text or "").translate(FOLD)], len(found[t])) for i, text in rows), key=repr)


def _rows():
    rng = random.Random(3)
    texts = ["", None, "Ä Straße İ", "ä straße İ", "Ä STRAße İ", "é" * 3, "e" * 6, "x" * 200_000, "X" * 200_000, "x" * 199_999 + "y"]
    texts += ["".join(rng.choice("aAbB ") for _ in range(rng.choice([1, 2, 3, 70]))) for _ in range(200)]
    texts += ["p" * 64 + rng.choice("aAbc") for _ in range(60)]
    return [(i, text) for i, text in enumerate(texts)] + [(None, "only null ids"), (None, "Only null ids"), (5, "é" * 3), (7, "new"), (None, "NEW")]


@pytest.mark.parametrize("most_broadcast", [1000, 3])
def test_equal_documents(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(groups, "MOST_BROADCAST", most_broadcast)
    rows = _rows()
    docs = spark.createDataFrame([(*row, "a", 1, 2) for row in rows], "doc_id long, text string, key string, slot int, kept int")
    found = exact_dedup.equal_documents(docs, carry=("slot",)).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in found), key=repr) == _expected(rows)
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len({(t or "").translate(FOLD) for _, t in rows})
    assert all(r["doc_id"] == r["keep_id"] for r in kept) and {r["slot"] for r in found} == {1}


def test_texts_in_shared_slots_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SLOTS", 2)
    rows = _rows()
    found = exact_dedup.equal_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in found), key=repr) == _expected(rows)


def test_no_documents(spark):
    found = exact_dedup.equal_documents(spark.createDataFrame([], "doc_id long, text string"))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept"] and found.count() == 0


def test_stored_documents(spark, sf001):
    stored = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    found = exact_dedup.document_copies(spark, sf001).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in found), key=repr) == _expected([tuple(r) for r in stored])
    digests = {r["doc_id"]: hashlib.sha256((r["text"] or "").translate(FOLD).encode()).hexdigest() for r in stored}
    assert {r["doc_id"]: r["text_sha256"] for r in found} == digests
