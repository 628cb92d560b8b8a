"""Periodic runs against a comparison of all periods."""

from __future__ import annotations

import random

import numpy as np

from burstscope.llm import periodic_runs


def plain_runs(t):
    runs = {}
    for q in range(1, len(t) // 4 + 1):
        i = 0
        while i + q < len(t):
            j = i
            while j + q < len(t) and t[j] == t[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                runs.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


def test_transform_is_its_own_way_back():
    x = np.random.default_rng(1).integers(0, periodic_runs.PRIME, (3, 64)).astype(np.uint64)
    assert (periodic_runs.backward(periodic_runs.forward(x)) == x).all()


def test_equals_comparison_of_all_periods():
    rng = random.Random(2)
    texts = []
    for _ in range(300):
        words, n = rng.choice([1, 2, 3, 5, 50]), rng.choice([0, 1, 3, 6, 10, 40, 90, 300])
        t = [rng.randrange(words) for _ in range(n)]
        if n and rng.random() < .6:
            a = rng.randrange(n)
            p = 1 + (n - a) // rng.randint(3, 10)
            t = t[:a] + [t[a + (i - a) % p] for i in range(a, n)]
        if n > 10 and rng.random() < .3:
            t[rng.randrange(n)] = 99
        texts.append(t)
    found = periodic_runs.find_runs([np.array(t, np.int64) for t in texts])
    assert found == [plain_runs(t) for t in texts]


def test_long_texts():
    verse = list(range(30_000))
    assert periodic_runs.find_runs([np.zeros(100_000, np.int64), np.array(verse * 5)]) == [
        [(0, 100_000, 1)], [(0, 150_000, 30_000)]]


def test_documents(spark, docs, corpus, no_docs):
    table = docs.select("doc_id", "source", "text").union(
        spark.createDataFrame([(900, "x", "say la la\nla la la la now"), (901, "x", "a b " * 4 + "a")], "a long, b string, c string"))
    rows = periodic_runs.find_periodic_runs(table, words_together=500).collect()
    assert len(rows) == len(corpus) + 2
    by_id = {r.doc_id: r for r in rows}
    assert [tuple(r) for r in by_id[900].runs] == [(1, 6, 1)] and by_id[900].collapsed == "say la now"
    assert [tuple(r) for r in by_id[901].runs] == [(0, 9, 2)] and by_id[901].collapsed == "a b"
    assert by_id[200].collapsed == by_id[202].collapsed == "" and by_id[200].runs == []
    assert by_id[102].collapsed == by_id[100].collapsed
    assert periodic_runs.find_periodic_runs(no_docs).isEmpty()
