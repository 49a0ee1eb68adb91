"""Near duplicates and benchmark passages against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from commentflow.llm import decontaminate, embedding_dedup, simhash_dedup
from commentflow.llm.components import smallest_reachable


def _components(ids, links):
    component = {i: i for i in ids}
    while True:
        before = dict(component)
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
        if component == before:
            return component


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 50)] + [(7, 7), (1, 2)]
    found = {row["node"]: row["component"] for row in smallest_reachable(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == _components({x for link in links for x in link}, links)


def _fingerprint(text):
    words = text.lower().split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choice(["ab", "Cd", "ef", "gh", "ij"]) for _ in range(rng.choice([0, 2, 5, 200])))) for i in range(150)]
    for i in range(150, 300):
        words = rows[i - 150][1].split()
        rows.append((i, " ".join(words[:-1] if i % 2 else words)))
    rows += [(300, None), (301, " \n")]
    prints = {i: _fingerprint(text or "") for i, text in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, fingerprint int")
    found = simhash_dedup.near_duplicates(docs).collect()
    assert {row["doc_id"]: row["fingerprint"] % (1 << 64) for row in found} == prints
    assert {row["doc_id"]: row["component_id"] for row in found} == _components(prints, links)
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", range(8))
def test_every_near_pair_shares_a_posting_list(bits):
    sets = [set(places) for places in simhash_dedup.position_sets(bits)]
    assert all(any(places <= set(equal) for places in sets) for equal in combinations(range(8), 8 - bits))


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 16))
    near = np.concatenate([base, base[:40] + 0.08 * rng.normal(size=(40, 16)), base[:20] * 3])
    rows = [(i, v.tolist(), i % 60 % 2) for i, v in enumerate(near)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, rows[0][1], None), (203, rows[0][1], 0), (204, [float("nan")] * 16, 1), (205, [None, 1.0], 1), (206, [1.0], 1), (207, [2.0], 1), (208, [], 1)]
    rows += [(1000 + i, (base[1] + 0.01 * rng.normal(size=16)).tolist(), 1) for i in range(60)]
    good = {i: (v, k) for i, v, k in rows if v and k is not None and None not in v and np.isfinite(v).all() and any(v)}
    links = [
        (a, b) for a, b in combinations(good, 2)
        if good[a][1] == good[b][1] and len(good[a][0]) == len(good[b][0])
        and np.dot(good[a][0], good[b][0]) / np.linalg.norm(good[a][0]) / np.linalg.norm(good[b][0]) >= 0.93
    ]
    vectors = spark.createDataFrame([(*row, 5) for row in rows], "vec_id long, embedding array<double>, label int, n_links int")
    found = {row["vec_id"]: row for row in embedding_dedup.near_vectors(vectors).collect()}
    assert {i: row["component_id"] for i, row in found.items()} == _components([row[0] for row in rows], links)
    assert all(row["n_links"] == sum(i in link for link in links) for i, row in found.items())


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SPLIT_ROWS", 16)
    rng = np.random.default_rng(9)
    rows = [(i, (1 + 0.01 * rng.normal(size=8)).tolist(), 1) for i in range(90)]
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(row["n_links"], row["component_id"]) for row in found} == {(89, 0)}


def test_benchmark_passages(spark):
    rng = random.Random(10)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(400)]
    item = [words[i : i + 40] for i in (0, 100, 200)]
    changed = item[1][:39] + ["other"]
    rows = [
        (1, "Intro é, " + " ".join(item[0]).upper() + "! tail"), (2, " ".join(words[300:400])), (3, None), (4, ""),
        (5, " ".join(words[250:300] + changed + item[2])), (6, " ".join(item[0][:20])), (7, "x " * 50_000 + " ".join(item[2])), (1, "again"),
    ]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, passages int")
    items = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(item)] + [(8, None), (9, "a b"), (None, "")], "item_id long, text string")
    found = decontaminate.with_passages(docs, items).collect()
    assert [(row["doc_id"], [p["item_id"] for p in row["passages"]]) for row in found] == [(1, [0]), (2, []), (3, []), (4, []), (5, [1, 2]), (6, []), (7, [2]), (1, [])]
    span = found[0]["passages"][0]
    assert rows[0][1][span["start"] : span["end"]].lower() == " ".join(item[0]) and span["similarity"] == 1
    assert decontaminate.with_passages(docs, items.limit(0)).where("size(passages) > 0").count() == 0


def test_short_items_and_items_written_without_spaces(spark):
    chinese = "下列哪一项不是可再生能源？请选择最合适的答案，并说明理由。"
    thai = "ข้อใดต่อไปนี้ไม่ใช่พลังงานหมุนเวียน"
    items = spark.createDataFrame([(1, "Capital of France?"), (2, chinese), (3, thai), (4, "氷点下"), (5, "capital of france"), (6, "?!")], "item_id long, text string")
    rows = [
        (1, "Name the capital\nof France, please"), (2, "今天我们做练习。" + chinese.replace("，", " ") + "谢谢大家"), (3, "é " + thai + " ครับ"), (4, "昨日は氷点下だった"),
        (5, "the capital"), (6, "of France"), (7, "今天天气很好，我们去公园散步。"), (8, None), (9, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row["doc_id"]: row["passages"] for row in decontaminate.with_passages(docs, items).collect()}
    assert {i: sorted(p["item_id"] for p in passages) for i, passages in found.items() if passages} == {1: [1, 5], 2: [2], 3: [3], 4: [4]}
    assert (found[1][0]["start"], found[1][0]["end"]) == (9, 26) and (found[4][0]["start"], found[4][0]["end"]) == (3, 6)
    assert (found[3][0]["start"], found[3][0]["end"], found[3][0]["similarity"]) == (2, 2 + len(thai), 1.0)
