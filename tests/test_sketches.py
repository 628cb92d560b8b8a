"""Approximate queries stay within their error bounds of exact DuckDB answers."""

from __future__ import annotations

import math

import pytest

from burstscope.plans import posts as P
from burstscope.plans import series as R
from burstscope.plans.posts_sql import POSTS_CTE, TAGS_CTE, java_tokens
from burstscope.plans.series_sql import REPORT_HOURLY, zero_filled
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_authors(spark, folder):
    base = data_dir(folder)
    exact = dict(((s, h), (a, o)) for s, h, a, o in duck(base).execute(f"""
        WITH {TAGS_CTE}, {POSTS_CTE}, toks AS (
          SELECT user_id, ts, unnest(string_split(replace(text, chr(10), ' '), ' ')) AS token FROM posts)
        SELECT g.series, strftime(k.ts, '%Y%m%d%H'), count(DISTINCT k.user_id), count(*)
        FROM toks k JOIN tags g ON lower(k.token) = g.tag GROUP BY ALL""").fetchall())
    got = P.approx_distinct_authors_job(spark, base).collect()
    assert len(got) == len(exact)
    close = 0
    for r in got:
        a, o = exact[(r.series, r.hour_key)]
        assert r.occurrences == o and r.authors >= 1
        close += abs(r.authors - a) <= 0.1 * a
    assert close >= 0.95 * len(got)


def test_distinct_words_per_day(spark):
    base = data_dir("sf0.01")
    exact = dict((d, (w, t)) for d, w, t in duck(base).execute(f"""
        WITH {POSTS_CTE}, toks AS (SELECT CAST(ts AS DATE) AS d, unnest({java_tokens('text')}) AS token FROM posts)
        SELECT d, count(DISTINCT token), count(*) FROM toks GROUP BY 1""").fetchall())
    for r in P.approx_distinct_words_per_day_job(spark, base).collect():
        w, t = exact[r.day]
        assert r.tokens == t and abs(r.words - w) <= 0.05 * w


def test_count_quantiles(spark):
    base = data_dir("odd")
    values = {}
    for s, n in duck(base).execute(f"WITH {zero_filled(REPORT_HOURLY)} SELECT series, n FROM bins").fetchall():
        values.setdefault(s, []).append(n)
    for r in R.approx_hourly_count_quantiles_job(spark, base).collect():
        xs = sorted(values[r.series])
        assert r.bins == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - want) for k in ranks) <= 0.01 * len(xs) + 1
