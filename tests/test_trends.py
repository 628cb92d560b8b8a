"""Events, digests, rising words, period summaries and influence against plain Python."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from burstscope.functions.time import hour_index, hour_key_from_index
from burstscope.operators.components import connected_components
from burstscope.plans import accounts, posts, words
from burstscope.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_burst_comparisons import threshold

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def timed(spark, base):
    """``(hour, user, text)`` of the posts whose time parses."""
    rows = posts.timed_posts(read_table(spark, base, "tweets")).select(
        hour_index("created_ts").alias("h"), "user_id", "text")
    return [(r.h, r.user_id, r.text.replace("\n", " ")) for r in rows.collect()]


def keys(spark, hours):
    rows = spark.createDataFrame([(h,) for h in set(hours)], "h long").select("h", hour_key_from_index("h")).collect()
    return dict(map(tuple, rows))


def listed(spark, base, name):
    lines = [r.line for r in read_table(spark, base, "word_lists").where(f"list_name = '{name}'").collect()]
    return {w.lower() for line in lines for w in (line.split() if name == "stop" else [line])}


def commonest(counts, k=10):
    return [w for w, _ in sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:k]]


def mentions(tokens, names):
    i, width = 0, max(len(n.split(" ")) for n in names)
    while i < len(tokens):
        n = next((n for n in range(width, 0, -1) if " ".join(tokens[i:i + n]) in names and i + n <= len(tokens)), 0)
        if n:
            yield " ".join(tokens[i:i + n])
        i += n or 1


@FOLDERS
def test_emerging_words(spark, folder):
    base = data_dir(folder)
    users, active = defaultdict(set), defaultdict(set)
    for h, user, text in timed(spark, base):
        active[h].add(user)
        for w in set(text.lower().split(" ")) - {""}:
            users[h, w].add(user)
    name, want = keys(spark, active), {}
    scored = defaultdict(list)
    for (h, w), own in users.items():
        a, c = len(own), len(active[h])
        b, d = (sum(len(x.get(k, ())) for k in ks) for x, ks in (
            (users, [(i, w) for i in range(h - 24, h)]), (active, range(h - 24, h))))
        if d and a * d > b * c:
            cells = [(a, c * (a + b)), (b, d * (a + b)), (c - a, c * (c + d - a - b)), (d - b, d * (c + d - a - b))]
            scored[h].append((2 * sum(o * math.log(o * (c + d) / e) for o, e in cells if o), w, a, b))
    for h, rows in scored.items():
        for rank, (score, w, a, b) in enumerate(sorted(rows, key=lambda r: (-round(r[0], 9), r[1]))[:10], 1):
            want[name[h], rank] = (w, a, b, pytest.approx(score))
    got = {(r.hour_key, r["rank"]): (r.word, r.authors, r.before, r.score) for r in words.emerging_words_job(spark, base).collect()}
    assert got == want


@FOLDERS
def test_frequent_words_of_every_day(spark, folder):
    base = data_dir(folder)
    stop = listed(spark, base, "stop")
    counts = defaultdict(Counter)
    for h, _, text in timed(spark, base):
        tokens = text.rstrip(" ").split(" ") if text.strip(" ") or not text else []
        for i in range(h, h + 24):
            counts[i].update(t for t in tokens if t.lower() not in stop)
    name = keys(spark, counts)
    got = defaultdict(dict)
    for r in words.rolling_day_top_words_job(spark, base).collect():
        got[r.last_hour][r.word] = (r.est, r.total)
    assert got.keys() == {name[h] for h, c in counts.items() if c}
    for h, c in counts.items():
        total = sum(c.values())
        if total:
            found = got[name[h]]
            assert {t for _, t in found.values()} == {total}
            assert {w for w, n in c.items() if n >= .001 * total} <= found.keys()
            assert all(c[w] >= .0009 * total and 0 <= c[w] - est <= .0001 * total for w, (est, _) in found.items())


def test_summaries_are_short(spark):
    """Made-up posts: one word makes up half of them, all others occur once."""
    rows = [(i, "Sun Jun 03 10:10:00 +0000 2029", f"often w{i}", 1) for i in range(3000)]
    tweets = spark.createDataFrame(rows, "tweet_id long, created_at string, text string, user_id long")
    lists = spark.createDataFrame([], "list_name string, line_no long, line string")
    rows = words.summarise_hours(tweets, lists, error=.01).collect()
    assert {(r.word, r.n) for r in rows} == {("often", 3000), (None, 6000)}


@FOLDERS
def test_account_influence(spark, folder):
    base = data_dir(folder)
    wrote, reposts = Counter(), Counter()
    for r in read_table(spark, base, "tweet_lines").collect():
        try:
            line = json.loads(r.value.removeprefix("﻿").rstrip("\r"))
            text, author = line["text"], line["user"]["screen_name"]
        except (ValueError, TypeError, KeyError):
            continue
        if isinstance(text, str) and isinstance(author, str):
            wrote[author.lower()] += 1
            if m := re.match(r"RT @([^\s:]+):", text):
                reposts[author.lower(), m[1].lower()] += 1
    names = sorted({*wrote, *(b for _, b in reposts)})
    at = {n: i for i, n in enumerate(names)}
    passed = np.zeros((len(names), len(names)))
    for (a, b), n in reposts.items():
        if a != b:
            passed[at[b], at[a]] = n
    given = passed.sum(axis=0)
    passed = np.where(given > 0, passed / np.maximum(given, 1), 1 / len(names))
    influence = np.linalg.solve(np.eye(len(names)) - .85 * passed, np.full(len(names), .15 / len(names)))
    got = {r.account: (r.posts, r.reposts, r.influence) for r in accounts.account_influence_job(spark, base).collect()}
    assert got.keys() == set(names)
    for n in names:
        others = sum(c for (a, b), c in reposts.items() if b == n != a)
        assert got[n] == (wrote[n], others, pytest.approx(influence[at[n]], rel=1e-6))


def test_influence_of_accounts_that_repost_each_other(spark):
    reposts = spark.createDataFrame([("a", "b", 3), ("b", "a", 1), ("c", "a", 1), ("c", "b", 1)], "giver string, taker string, n long")
    everyone = spark.createDataFrame([(x,) for x in "abcd"], "account string")
    got = dict(map(tuple, accounts.repost_influence(reposts, everyone, precision=1e-2).collect()))
    assert sum(got.values()) == pytest.approx(1) and got["a"] == pytest.approx(got["b"], rel=.05) and got["c"] == pytest.approx(got["d"])
    assert got["a"] > got["c"]


def test_components_of_chains(spark):
    links = [(f"{i:02}", f"{i + 1:02}") for i in range(30)] + [("x", "p"), ("p", "q")]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a string, b string")).collect()))
    assert got == {**{f"{i:02}": "00" for i in range(31)}, "x": "p", "p": "p", "q": "p"}
