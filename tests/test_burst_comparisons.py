"""Jobs that compare bursts, hashtags and listed files, against plain Python."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict

import pytest

from burstscope.functions.time import hour_index
from burstscope.plans import archive, posts, series
from burstscope.sources.libsvm import write_libsvm_series
from burstscope.sources.tables import read_table
from tests.conftest import data_dir

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def timed(spark, base):
    rows = posts.timed_posts(read_table(spark, base, "tweets")).select(hour_index("created_ts").alias("h"), "text")
    return [(r.h, r.text.replace("\n", " ").lower().split(" ")) for r in rows.collect()]


def tags_of(spark, base):
    found = defaultdict(set)
    for r in read_table(spark, base, "tracked_tags").collect():
        found[r.series].add(r.tag.lower())
    return found


def threshold(values):
    """The least-cost split of all values, the larger threshold on ties."""
    def cost(xs):
        return sum(x * x for x in xs) - sum(xs) ** 2 / len(xs)
    cuts = sorted(set(values))[1:]
    return min(cuts, key=lambda t: (round(cost([v for v in values if v < t]) + cost([v for v in values if v >= t]), 6), -t),
               default=None)


@FOLDERS
def test_related_hashtags(spark, folder):
    base = data_dir(folder)
    tags = tags_of(spark, base)
    tracked = set().union(*tags.values())
    total, shared = Counter(), Counter()
    for row in read_table(spark, base, "tweets").collect():
        tokens = set((row.text or "").replace("\n", " ").lower().split(" "))
        others = [t for t in tokens if t.startswith("#") and t not in tracked]
        total.update(others)
        shared.update((s, t) for s, own in tags.items() if tokens & own for t in others)
    got = posts.related_hashtags_job(spark, base).collect()
    assert {(r.series, r.hashtag): (r.shared, r.total) for r in got} == {k: (n, total[k[1]]) for k, n in shared.items()}
    assert len(got) == len(shared)


@FOLDERS
def test_listed_archive_lines(spark, folder):
    base = data_dir(folder)
    order = {r.file: (r.list_order, r.file) for r in read_table(spark, base, "archive_manifest").collect()}
    lines = [r for r in read_table(spark, base, "tweet_lines").collect() if r.file in order]
    lines.sort(key=lambda r: (order[r.file], r.line_no))
    got = sorted(archive.listed_archive_lines_job(spark, base).collect())
    assert got == [(i, r.file, r.line_no, r.value) for i, r in enumerate(lines, 1)]


def test_libsvm_series_and_single_files(spark):
    folder = tempfile.mkdtemp(prefix="libsvm-") + "/series"
    bins = spark.createDataFrame([("#a", i, n) for i, n in enumerate([2, 0, 3, 50, 60, 1])] + [("007", i, 4) for i in range(3)],
                                 "series string, bin long, n long")
    write_libsvm_series(bins, folder)
    got = {(r.series, r.label): (r["count"], r.cluster, r.center) for r in series.cluster_libsvm_series(spark, folder).collect()}
    assert len(got) == 9
    assert got["#a", 3.0] == (50.0, 1, 55.0) and got["#a", 1.0] == (0.0, 0, 1.5)
    one = series.cluster_libsvm_series(spark, f"{folder}/series=%23a").collect()
    assert sorted(r["count"] for r in one) == [0, 1, 2, 3, 50, 60]
