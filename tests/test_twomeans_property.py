"""Least-cost splits of random small series against a brute-force search."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from burstscope.operators import twomeans


def brute(values):
    best = None
    for t in sorted(set(values)):
        low = [v for v in values if v < t]
        high = [v for v in values if v >= t]
        if not low:
            continue
        cost = sum((v - sum(low) / len(low)) ** 2 for v in low) + \
            sum((v - sum(high) / len(high)) ** 2 for v in high)
        key = (round(cost, 6), -t)
        if best is None or key < best[0]:
            best = (key, t, cost)
    return (None, 0.0) if best is None else (best[1], best[2])


@settings(max_examples=1, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=9),
                min_size=60, max_size=60))
def test_split_matches_brute_force(spark, series):
    rows = [(f"s{i}", b, n) for i, values in enumerate(series) for b, n in enumerate(values)]
    bins = spark.createDataFrame(rows, "series string, bin long, n long")
    got = {r.series: (r.threshold, r.cost) for r in twomeans.optimal_split(bins).collect()}
    for i, values in enumerate(series):
        t, cost = brute(values)
        assert got[f"s{i}"][0] == t, (values, got[f"s{i}"])
        assert abs(got[f"s{i}"][1] - cost) < 1e-6


def brute_silhouette(values):
    t, _ = brute(values)
    if t is None:
        return None
    groups = [[v for v in values if v < t], [v for v in values if v >= t]]
    total = 0.0
    for g, own in enumerate(groups):
        other = groups[1 - g]
        for idx, x in enumerate(own):
            rest = own[:idx] + own[idx + 1:]
            if not rest:
                continue
            a = sum(abs(x - y) for y in rest) / len(rest)
            b = sum(abs(x - y) for y in other) / len(other)
            total += 0.0 if a == b == 0 else (b - a) / max(a, b)
    return total / len(values)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=9),
                min_size=60, max_size=60))
def test_silhouette_matches_brute_force(spark, series):
    rows = [(f"s{i}", b, n) for i, values in enumerate(series) for b, n in enumerate(values)]
    bins = spark.createDataFrame(rows, "series string, bin long, n long")
    got = {r.series: r.silhouette for r in
           twomeans.split_silhouette(bins, twomeans.optimal_split(bins)).collect()}
    for i, values in enumerate(series):
        want = brute_silhouette(values)
        if want is None:
            assert got[f"s{i}"] is None
        else:
            assert abs(got[f"s{i}"] - want) < 1e-9


def test_high_counts_split_exactly(spark):
    from fractions import Fraction
    rng = random.Random(9)
    series = {f"s{i}": [10 ** 9 + rng.randint(0, 60) for _ in range(40)] for i in range(20)}
    bins = spark.createDataFrame([(k, v) for k, vs in series.items() for v in vs], "series string, n long")
    got = {r.series: r.threshold for r in twomeans.optimal_split(bins).collect()}

    def cost(part):
        return sum(Fraction(v) ** 2 for v in part) - Fraction(sum(part)) ** 2 / len(part)

    for name, values in series.items():
        splits = {t: cost([v for v in values if v < t]) + cost([v for v in values if v >= t])
                  for t in sorted(set(values))[1:]}
        assert splits[got[name]] == min(splits.values())
