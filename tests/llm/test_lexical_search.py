"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from burstscope.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(corpus, items, k=10):
    texts = [(i, terms(t)) for i, t, *_ in corpus]
    texts = [(i, t) for i, t in texts if t]
    n_docs, length = len(texts), sum(len(t) for _, t in texts)
    df = {}
    for _, t in texts:
        for term in set(t):
            df[term] = df.get(term, 0) + 1
    found = set()
    for item, passage in dict.fromkeys(items):
        scored = []
        for i, t in texts:
            m = 25 + 75 * len(t) * n_docs // length
            score = 0
            for term in terms(passage):
                if tf := t.count(term):
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                    score += w * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, i is None, i or 0))
        for rank, (score, none, i) in enumerate(sorted(scored)[:k], 1):
            found.add((item, rank, None if none else i, -score))
    return found


@pytest.mark.parametrize("sizes", [{}, {"block": 3, "trie_rows": 10}])
def test_equals_plain_scoring(spark, docs, corpus, sizes):
    texts = [t for _, t, _ in corpus if t]
    items = [(i, t[:200]) for i, t in enumerate(texts[:12])] + [
        (20, None), (21, ""), (22, "the same NOTICE stands"), (22, "the same NOTICE stands"), (23, "é ß İ 😀-ra RA"),
        (24, "not-one-known-Term")]
    table = spark.createDataFrame(items, "item_id int, text string")
    rows = lexical_search.search_documents(docs, table, **sizes).collect()
    assert len(rows) == len(set(rows))
    assert {tuple(r) for r in rows} == plain_search(corpus, items)


def test_no_documents_or_items(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "ra mi")], "item_id int, text string")
    assert lexical_search.search_documents(no_docs, items).isEmpty()
    assert lexical_search.search_documents(docs, items.limit(0)).isEmpty()


def test_trie_finds_the_best_of_many_vectors():
    rng = random.Random(1)
    texts = [sorted({min(int(rng.expovariate(.02)), 400) for _ in range(30)}) for _ in range(3000)]
    lengths, flat = np.array([len(t) for t in texts]), np.array([x for t in texts for x in t])
    trie = lexical_search.DocumentTrie(lengths, flat, np.ones(len(flat), int), np.full(len(texts), 100))
    weights = np.zeros(401, int)
    weights[texts[7]] = 1000
    scores = sorted((-int((weights[t] * (10**9 // 1800)).sum()), i) for i, t in enumerate(texts))
    assert trie.search(weights, 5) == scores[:5]
