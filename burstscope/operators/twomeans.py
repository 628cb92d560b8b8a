"""Exact two-group splits of one-dimensional count series.

For values on a line, the least-cost two-means clustering is a threshold
split of the sorted values, and it is a fixed point of Lloyd's iteration
(every value is at least as near its own group's mean as the other's).  It
is found with window prefix sums over the distinct values of each series,
so series are processed in parallel and no pair of bins is ever formed.
Clusters are numbered by ascending centre: 0 low, 1 high.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _value_counts(bins: DataFrame, key: str, value: str) -> DataFrame:
    return bins.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))


def optimal_split(bins: DataFrame, key: str = "series", value: str = "n") -> DataFrame:
    """Per group, the least-cost split ``value >= threshold`` (ties: larger).

    Output: ``key, threshold, low_mean, high_mean, high_bins, low_bins,
    cost``.  A group with one distinct value has a null threshold, no high
    group and the cost of its single group (zero).
    """
    return split_counted(_value_counts(bins, key, value), key, value)


def split_counted(counts: DataFrame, key: str = "series", value: str = "n") -> DataFrame:
    """``optimal_split`` of values already counted: one row per group and value, ``_c`` times."""
    before = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    kind = "double" if counts.schema[value].dataType.typeName() == "double" else "long"
    # Counted from the least value, so squares of high counts lose no digits.
    vc = (counts
          .withColumn("_base", F.min(value).over(whole))
          .withColumn("_x", (F.col(value) - F.col("_base")).cast("double")).withColumn("_lc", F.coalesce(F.sum("_c").over(before), F.lit(0)))
          .withColumn("_ls", F.coalesce(F.sum(F.col("_c") * F.col("_x")).over(before), F.lit(0.0)))
          .withColumn("_tc", F.sum("_c").over(whole))
          .withColumn("_ts", F.sum(F.col("_c") * F.col("_x")).over(whole))
          .withColumn("_tq", F.sum(F.col("_c") * F.col("_x") * F.col("_x")).over(whole))
          .withColumn("_hc", F.col("_tc") - F.col("_lc"))
          .withColumn("_hs", F.col("_ts") - F.col("_ls")))
    cost = (F.col("_tq") - F.col("_ls") * F.col("_ls") / F.col("_lc")
            - F.col("_hs") * F.col("_hs") / F.col("_hc"))
    cand = vc.where(F.col("_lc") > 0).withColumn("cost", F.greatest(cost, F.lit(0.0)))
    pick = Window.partitionBy(key).orderBy(F.round("cost", 6).asc(), F.col(value).desc())
    best = (cand.withColumn("_r", F.row_number().over(pick)).where(F.col("_r") == 1)
            .select(key, F.col(value).cast(kind).alias("threshold"),
                    (F.col("_ls") / F.col("_lc") + F.col("_base")).alias("low_mean"),
                    (F.col("_hs") / F.col("_hc") + F.col("_base")).alias("high_mean"),
                    F.col("_hc").cast("long").alias("high_bins"),
                    F.col("_lc").cast("long").alias("low_bins"), "cost"))
    single = (vc.groupBy(key).agg(F.count(F.lit(1)).alias("_d"), F.first(F.col(value).cast("double")).alias("_x"),
                                  F.first("_tc").alias("_tc"))
              .where(F.col("_d") == 1)
              .select(key, F.lit(None).cast(kind).alias("threshold"),
                      F.col("_x").alias("low_mean"), F.lit(None).cast("double").alias("high_mean"),
                      F.lit(0).cast("long").alias("high_bins"), F.col("_tc").cast("long").alias("low_bins"),
                      F.lit(0.0).alias("cost")))
    return best.unionByName(single)


def assign_clusters(bins: DataFrame, split: DataFrame, key: str = "series",
                    value: str = "n", cluster: str = "cluster") -> DataFrame:
    """Add ``cluster`` (0 low, 1 high) from a split; no threshold means 0."""
    s = split.select(key, "threshold")
    return (bins.join(s, key, "left")
            .withColumn(cluster, F.when(F.col("threshold").isNotNull()
                                        & (F.col(value) >= F.col("threshold")), 1)
                        .otherwise(0).cast("int"))
            .drop("threshold"))


def cluster_centers(split: DataFrame, key: str = "series") -> DataFrame:
    """One row per group and non-empty cluster: centre, size, shared cost."""
    low = split.select(key, F.lit(0).alias("cluster"), F.col("low_mean").alias("center"),
                       F.col("low_bins").alias("size"), "cost")
    high = (split.where(F.col("threshold").isNotNull())
            .select(key, F.lit(1).alias("cluster"), F.col("high_mean").alias("center"),
                    F.col("high_bins").alias("size"), "cost"))
    return low.unionByName(high).withColumn("cluster", F.col("cluster").cast("int"))


def split_silhouette(bins: DataFrame, split: DataFrame, key: str = "series",
                     value: str = "n") -> DataFrame:
    """Mean silhouette of each group's split, with absolute differences.

    Sums of |x - y| over a group come from prefix sums over its sorted
    distinct values; the other group lies wholly on one side of the
    threshold, so its sum is linear in x.  Null for one distinct value.
    """
    labelled = assign_clusters(bins, split, key, value)
    vc = (labelled.groupBy(key, "cluster", value).agg(F.count(F.lit(1)).alias("_c"))
          .withColumn("_x", F.col(value).cast("double")))
    g = Window.partitionBy(key, "cluster")
    below = g.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    above = g.orderBy(value).rowsBetween(1, Window.unboundedFollowing)
    vc = (vc.withColumn("_bc", F.coalesce(F.sum("_c").over(below), F.lit(0)))
          .withColumn("_bs", F.coalesce(F.sum(F.col("_c") * F.col("_x")).over(below), F.lit(0.0)))
          .withColumn("_ac", F.coalesce(F.sum("_c").over(above), F.lit(0)))
          .withColumn("_as", F.coalesce(F.sum(F.col("_c") * F.col("_x")).over(above), F.lit(0.0)))
          .withColumn("_gc", F.sum("_c").over(g)))
    sizes = split.select(key, "threshold", "low_bins", "high_bins", "low_mean", "high_mean")
    vc = vc.join(sizes, key)
    own_sum = (F.col("_x") * F.col("_bc") - F.col("_bs") + F.col("_as") - F.col("_x") * F.col("_ac"))
    a = own_sum / (F.col("_gc") - 1)
    other_low = F.col("low_bins") * (F.col("_x") - F.col("low_mean"))
    other_high = F.col("high_bins") * (F.col("high_mean") - F.col("_x"))
    b = F.when(F.col("cluster") == 0, other_high / F.col("high_bins")) \
        .otherwise(other_low / F.col("low_bins"))
    s = (F.when(F.col("_gc") <= 1, F.lit(0.0))
         .when((a == 0) & (b == 0), F.lit(0.0))
         .otherwise((b - a) / F.greatest(a, b)))
    per_value = vc.withColumn("_s", s)
    out = per_value.groupBy(key).agg(
        (F.sum(F.col("_s") * F.col("_c")) / F.sum("_c")).alias("silhouette"),
        F.first("threshold").alias("_t"))
    return out.select(key, F.when(F.col("_t").isNotNull(), F.col("silhouette"))
                      .cast("double").alias("silhouette"))
