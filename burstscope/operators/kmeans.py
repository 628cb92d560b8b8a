"""k-means on count series: MLlib for one feature table, exact 1-D costs per series.

``kmeans_fit`` / ``kmeans_assign`` / ``kmeans_centers`` wrap MLlib's
``KMeans`` for a labelled feature table (the LibSVM form of a series), with
clusters renumbered by ascending centre so ids are stable.
``kmeans_cost_by_k`` gives, per series, the least k-means cost for each k:
series are grouped by key with ``applyInPandas`` and each group, one series'
distinct counts, is solved exactly by dynamic programming over its sorted values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.session import ship_package


def kmeans_fit(features: DataFrame, k: int = 2, seed: int = 1, max_iter: int = 20) -> KMeansModel:
    """Fit MLlib k-means on the ``features`` column (the label is not a feature)."""
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(features)


def _center_order(model: KMeansModel) -> list[int]:
    centers = [float(c[0]) for c in model.clusterCenters()]
    return sorted(range(len(centers)), key=lambda i: centers[i])


def kmeans_assign(model: KMeansModel, features: DataFrame, spark: SparkSession) -> DataFrame:
    """Add ``cluster``: the nearest centre's rank by ascending centre value."""
    order = _center_order(model)
    remap = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    out = model.transform(features)
    return out.withColumn("cluster", remap[F.col("prediction")].cast("int")).drop("prediction")


def kmeans_centers(model: KMeansModel, spark: SparkSession) -> DataFrame:
    """The k centres, numbered by ascending value: ``(cluster, center)``."""
    centers = [float(c[0]) for c in model.clusterCenters()]
    order = _center_order(model)
    return spark.createDataFrame([(new, centers[old]) for new, old in enumerate(order)],
                                 "cluster int, center double")


def _min_costs(values: np.ndarray, max_k: int, times: np.ndarray | None = None) -> list[float]:
    """Least within-cluster squared error for k = 1..max_k of values that occur once or so many ``times``."""
    order = np.argsort(values)
    times = np.ones(len(values)) if times is None else times
    x, c = values[order].astype(float), times[order].astype(float)
    x -= x[0]  # squares of high counts lose no digits
    m = len(x)
    s0, s1, s2 = (np.concatenate([[0.0], np.cumsum(c * x ** power)]) for power in range(3))

    def seg(i, j):  # cost of x[i:j], j > i, vectorised over i
        tot = s1[j] - s1[i]
        return (s2[j] - s2[i]) - tot * tot / (s0[j] - s0[i])

    best = np.full(m + 1, np.inf)
    best[1:] = [seg(0, j) for j in range(1, m + 1)]
    costs = [max(float(best[m]), 0.0)]
    for _ in range(2, max_k + 1):
        nxt = np.full(m + 1, np.inf)
        for j in range(1, m + 1):
            i = np.arange(1, j)
            if len(i):
                nxt[j] = np.min(best[i] + seg(i, j))
        best = nxt
        costs.append(max(float(best[m]), 0.0) if np.isfinite(best[m]) else 0.0)
    return costs


def kmeans_cost_by_k(bins: DataFrame, key: str = "series", value: str = "n",
                     max_k: int = 5) -> DataFrame:
    """Per series and k in 1..max_k: the least k-means cost of its bins.

    ``k`` larger than the number of distinct values gives cost 0.  Equal values
    are counted first, so a group holds the distinct counts of a series and not
    its hours.
    """
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        costs = _min_costs(pdf[value].to_numpy(), max_k, pdf["times"].to_numpy())
        return pd.DataFrame({key: pdf[key].iloc[0], "k": list(range(1, max_k + 1)),
                             "bins": pdf["times"].sum(), "cost": costs})

    schema = f"{key} string, k int, bins long, cost double"
    ship_package(bins.sparkSession)
    counted = bins.groupBy(key, value).agg(F.count(F.lit(1)).alias("times"))
    return counted.groupBy(key).applyInPandas(solve, schema)
