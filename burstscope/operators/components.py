"""Connected components of links, with tables and joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstscope.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all ends of ``links`` (``a``, ``b``).

    In each step a node takes the smallest component among its neighbours and
    then the component of that one, so long chains shorten by half or more.
    Steps are written to the shared folder; only one row comes back.
    """
    edges = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = cut_lineage(edges.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        seen = (edges.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("nearby")))
        nearer = labels.join(seen, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "nearby").alias("component"))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("further"))
        new = cut_lineage(nearer.join(roots, F.col("component") == F.col("root")).select(
            "node", "before", F.least("component", "further").alias("component")))
        labels = new.drop("before")
        if new.filter("component < before").isEmpty():
            return labels
