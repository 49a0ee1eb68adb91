"""Whitening and vector codes against plain arithmetic over all rows."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest

from commentflow.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, key string, codes string"
ODD = [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (903, [float("-inf")] * 8, None), (904, [], 1), (905, [0.5], 2)]


def _vectors(count=300, size=8, seed=5):
    rng = np.random.default_rng(seed)
    base = (rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) / 8).astype(np.float32)
    rows = [(int(i), v.tolist(), int(i) % 3 or None) for i, v in zip(rng.permutation(count), base)]
    return rows + [(1000 + i, rows[0][1], 1) for i in range(count // 2)]


def _table(spark, rows):
    return spark.createDataFrame([(*row, "a", "b") for row in rows], SCHEMA)


@pytest.mark.parametrize("counted", [True, False])
def test_whitening(spark, counted):
    rows = _vectors()
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v, _ in rows])
    fit = x if counted else np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    result = whitening.whiten(_table(spark, rows + ODD), components=5, counted=counted)
    found = {row["vec_id"]: row for row in result.rows.collect()}
    assert result.n == n and set(found) == {i for i, _, _ in rows}
    np.testing.assert_allclose(result.explained, variance[::-1][:5] / variance.sum(), rtol=1e-9)
    assert result.identity_error < 1e-9
    for (i, _, _), each in zip(rows, x):
        assert int(found[i]["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(each, total))
    values = np.array([found[i]["whitened"] for i, _, _ in rows])
    expected = (x - total / n) @ axes[:, ::-1][:, :5] / np.sqrt(variance[::-1][:5])
    signs = np.sign((values * expected).sum(axis=0))
    np.testing.assert_allclose(values, expected * signs, atol=1e-8)


def test_whitening_without_variance(spark):
    one = whitening.whiten(_table(spark, [(1, [0.5, 1.0], 1), (None, [0.5, 1.0], 1)]))
    assert [tuple(row) for row in one.rows.orderBy("vec_id").collect()] == [(None, 0, []), (1, 0, [])] and one.explained == []
    none = whitening.whiten(_table(spark, ODD[:5]))
    assert none.rows.count() == 0 and none.n == 0


def test_stored_embeddings_whitened(spark, sf001):
    stored = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).count()
    found = whitening.whitened_embeddings(spark, sf001).toPandas()
    assert len(found) == 8 * stored and set(found["n"]) == {stored} and found["identity_error"].max() < 1e-4
    by = found.pivot(index="vec_id", columns="component", values="whitened")
    np.testing.assert_allclose(np.cov(by.to_numpy().T, bias=True), np.eye(8), atol=1e-9)
    assert found.drop_duplicates("component")["explained"].is_monotonic_decreasing


def _codes(rows, parts, entries, rounds):
    """The same codes by plain loops over integers."""
    x = {i: [math.floor(1024 * c) for c in v] for i, v, _ in rows}
    width = len(rows[0][1]) // parts
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    books = [list(column) for column in zip(*[cut(x[i]) for i in sorted(x)[:entries]])]
    far = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    pick = lambda v: [min(range(len(book)), key=lambda e: (far(part, book[e]), e)) for part, book in zip(cut(v), books)]
    for _ in range(rounds):
        chosen = {i: pick(v) for i, v in x.items()}
        for p, book in enumerate(books):
            for e in range(len(book)):
                own = [cut(x[i])[p] for i, codes in chosen.items() if codes[p] == e]
                if own:
                    book[e] = [sum(column) // len(own) for column in zip(*own)]
    codes = {i: pick(v) for i, v in x.items()}
    return codes, {i: sum(far(part, book[e]) for part, book, e in zip(cut(x[i]), books, codes[i])) for i in x}, books


def test_codes_equal_plain_loops(spark):
    rows = _vectors(120)
    codes, error, books = _codes(rows, 4, 16, 3)
    coded, codebooks = vector_codes.compress(_table(spark, rows + ODD), entries=16, rounds=3)
    found = {row["vec_id"]: row for row in coded.collect()}
    assert [book.tolist() for book in codebooks] == books
    assert {i: row["codes"] for i, row in found.items()} == codes and {i: row["error"] for i, row in found.items()} == error


def test_distances_of_large_numbers():
    values, entries = np.array([[1 << 20, -5], [0, 7]]), np.array([[0, 0], [-(1 << 20), 5]])
    assert vector_codes.part_distances(values, entries).tolist() == [[(1 << 40) + 25, (1 << 42) + 100], [49, (1 << 40) + 4]]


def test_codes_of_few_or_no_vectors(spark):
    coded, codebooks = vector_codes.compress(_table(spark, [(2, [0.1, 0.2, 0.3], 1), (None, [0.4, 0.5, 0.6], 1)]))
    assert sorted(row["codes"] for row in coded.collect()) == [[0, 0, 0, 0], [1, 1, 1, 0]] and len(codebooks) == 4
    coded, codebooks = vector_codes.compress(_table(spark, ODD[:5]))
    assert coded.count() == 0 and sum(book.size for book in codebooks) == 0


def test_stored_embeddings_coded(spark, sf001):
    stored = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).collect()]
    found = vector_codes.embedding_codes(spark, sf001).collect()
    books = vector_codes.compress(spark.read.parquet(os.path.join(sf001, "embeddings.parquet")))[1]
    x = np.array([[math.floor(1024 * c) for c in v] for _, v, _ in stored])
    distance = [((part[:, None] - book) ** 2).sum(axis=2) for part, book in zip(np.split(x, 4, axis=1), books)]
    codes = {i: "".join(f"{d[k].argmin():02x}" for d in distance) for k, (i, _, _) in enumerate(stored)}
    errors = {i: int(sum(d[k].min() for d in distance)) for k, (i, _, _) in enumerate(stored)}
    labels = Counter()
    for i, _, label in stored:
        labels[label] += errors[i]
    text = ",".join(str(c) for book in books for entry in book.tolist() for c in entry)
    assert {(r["vec_id"], r["code"], r["error"], r["label_error"]) for r in found} == {(i, codes[i], errors[i], labels[label]) for i, _, label in stored}
    assert {r["codebooks_sha256"] for r in found} == {hashlib.sha256(text.encode()).hexdigest()}
