"""Hourly count series: partial counts to complete, zero-filled bins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstscope.functions.time import (
    hour_index_from_key, hour_key_from_index, hour_start_from_index)

BIN_SECONDS = 3600


def hourly_from_reports(reports: DataFrame) -> DataFrame:
    """Sum partial and repeated report rows: ``(series, hour_idx, n)``."""
    return (reports.withColumn("hour_idx", hour_index_from_key("hour_key"))
            .where(F.col("hour_idx").isNotNull())
            .groupBy("series", "hour_idx").agg(F.sum("n").cast("long").alias("n")))


def zero_fill(hourly: DataFrame) -> DataFrame:
    """Complete each series from its first to its last hour, n = 0 in gaps.

    Input ``(series, hour_idx, n)`` with one row per series and hour.
    Output adds ``bin`` (0-based) and ``hour_key``.  The grid is generated
    per series from its bounds, so its size is the number of hours spanned.
    """
    bounds = hourly.groupBy("series").agg(F.min("hour_idx").alias("_lo"),
                                          F.max("hour_idx").alias("_hi"))
    grid = bounds.select("series", "_lo", F.explode(F.sequence("_lo", "_hi")).alias("hour_idx"))
    filled = grid.join(hourly, ["series", "hour_idx"], "left")
    return filled.select(
        "series", (F.col("hour_idx") - F.col("_lo")).alias("bin"), "hour_idx",
        hour_key_from_index("hour_idx").alias("hour_key"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def rebin_reports(reports: DataFrame) -> DataFrame:
    """Zero-filled series from count reports, with hour start and width."""
    bins = zero_fill(hourly_from_reports(reports))
    return bins.select("series", "bin", "hour_key",
                       hour_start_from_index("hour_idx").alias("hour_start"),
                       F.lit(BIN_SECONDS).alias("bin_seconds"), "n")
