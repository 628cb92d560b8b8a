"""Two-means splits, MLlib k-means on LibSVM series, and per-k costs."""

from __future__ import annotations

import itertools
import tempfile

from pyspark.sql import functions as F

from burstscope.operators import kmeans, twomeans
from burstscope.operators.kmeans import _min_costs
from burstscope.plans import series as R
from burstscope.sources.libsvm import read_libsvm, write_libsvm_series
from tests.conftest import data_dir

SERIES = [0, 2, 0, 3, 50, 60, 1]


def brute_costs(values, k):
    xs = sorted(values)
    best = None
    for cuts in itertools.combinations(range(1, len(xs)), k - 1):
        parts = [xs[a:b] for a, b in zip((0,) + cuts, cuts + (len(xs),))]
        cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts)
        best = cost if best is None else min(best, cost)
    return best


def test_exact_costs_by_k():
    got = _min_costs(__import__("numpy").array(SERIES), 4)
    for k, c in enumerate(got, start=1):
        assert abs(c - brute_costs(SERIES, k)) < 1e-9


def test_split_is_two_means_fixed_point(spark):
    base = data_dir("odd")
    bins = R.report_bins(R._r(spark, base))
    split = twomeans.optimal_split(bins)
    labelled = twomeans.assign_clusters(bins, split).join(split, "series")
    bad = labelled.where(
        F.col("threshold").isNotNull()
        & (((F.col("cluster") == 0) & (F.abs(F.col("n") - F.col("low_mean")) > F.abs(F.col("n") - F.col("high_mean")) + 1e-9))
           | ((F.col("cluster") == 1) & (F.abs(F.col("n") - F.col("high_mean")) > F.abs(F.col("n") - F.col("low_mean")) + 1e-9))))
    assert bad.count() == 0
    assert split.where("threshold IS NOT NULL AND low_mean >= high_mean").count() == 0


def test_single_value_series(spark):
    bins = spark.createDataFrame([("s", i, 4) for i in range(5)] + [("t", 0, 7)],
                                 "series string, bin long, n long")
    split = {r.series: r for r in twomeans.optimal_split(bins).collect()}
    assert split["s"].threshold is None and split["s"].high_bins == 0 and split["s"].cost == 0.0
    assert split["t"].threshold is None
    clusters = twomeans.assign_clusters(bins, twomeans.optimal_split(bins))
    assert clusters.where("cluster <> 0").count() == 0


def test_mllib_kmeans_on_libsvm_series(spark):
    # The well-separated six-bin series: centres 1.5 and 55.0, cost 55.0.
    counts = [2, 0, 3, 50, 60, 1]
    bins = spark.createDataFrame([("demo", i, n) for i, n in enumerate(counts)],
                                 "series string, bin long, n long")
    folder = tempfile.mkdtemp(prefix="libsvm-") + "/series"
    write_libsvm_series(bins, folder)
    features = read_libsvm(spark, f"{folder}/series=demo").cache()
    assert sorted(r.label for r in features.collect()) == [float(i) for i in range(6)]
    model = kmeans.kmeans_fit(features, k=2, seed=1)
    centers = [r.center for r in kmeans.kmeans_centers(model, spark).orderBy("cluster").collect()]
    assert [round(c, 6) for c in centers] == [1.5, 55.0]
    assigned = {int(r.label): r.cluster for r in kmeans.kmeans_assign(model, features, spark).collect()}
    assert assigned == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1, 5: 0}
    assert abs(model.summary.trainingCost - 55.0) < 1e-9


def test_kmeans_cost_by_k_job(spark):
    costs = R.kmeans_cost_by_k_job(spark, data_dir("sf0.01")).orderBy("series", "k").collect()
    by_series = {}
    for r in costs:
        by_series.setdefault(r.series, []).append(r.cost)
    split = {r.series: r.cost for r in R.optimal_count_split_job(spark, data_dir("sf0.01")).collect()}
    for name, seq in by_series.items():
        assert all(a >= b - 1e-9 for a, b in zip(seq, seq[1:]))
        assert abs(seq[1] - split[name]) < 1e-6 * max(1.0, split[name])
