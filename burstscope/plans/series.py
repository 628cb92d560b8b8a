"""Jobs over reported hourly count series (``count_reports``).

Reports hold partial counts (one row per micro-batch that saw an hour),
sometimes printed twice; all rows add.  Series are rebinned into complete
hourly bins, zero-filled, and split into a low and a high cluster by the
exact one-dimensional two-means split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.operators import twomeans
from burstscope.operators.kmeans import kmeans_cost_by_k
from burstscope.operators.series import hourly_from_reports, rebin_reports, zero_fill
from burstscope.session import run_folder
from burstscope.sources.libsvm import read_libsvm_series, write_libsvm_series
from burstscope.sources.tables import read_table


def report_bins(reports: DataFrame) -> DataFrame:
    """``(series, bin, hour_idx, hour_key, n)`` from partial report rows."""
    return zero_fill(hourly_from_reports(reports))


def rebin_counts(reports: DataFrame, libsvm_dir: str | None = None) -> DataFrame:
    """Zero-filled bins; with ``libsvm_dir`` also written as one LibSVM folder per series."""
    bins = rebin_reports(reports)
    if libsvm_dir is not None:
        write_libsvm_series(bins, libsvm_dir)
    return bins


def cluster_count_series(reports: DataFrame) -> DataFrame:
    bins = report_bins(reports)
    split = twomeans.optimal_split(bins)
    return twomeans.assign_clusters(bins, split).select("series", "bin", "hour_key", "n", "cluster")


def cluster_libsvm_series(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the LibSVM files at ``path`` with its cluster of low or high counts.

    Each series is split by its feature alone: ``series``, ``label``,
    ``count``, ``cluster`` (0 low, 1 high) and ``center``.
    """
    rows = read_libsvm_series(spark, path)
    split = twomeans.optimal_split(rows, value="count")
    centers = twomeans.cluster_centers(split).select("series", "cluster", "center")
    return twomeans.assign_clusters(rows, split, value="count").join(centers, ["series", "cluster"]).select(
        "series", "label", "count", "cluster", "center")


def cluster_centers(reports: DataFrame) -> DataFrame:
    return twomeans.cluster_centers(twomeans.optimal_split(report_bins(reports)))


def flag_bursts(reports: DataFrame) -> DataFrame:
    return cluster_count_series(reports).select(
        "series", "bin", "hour_key", "n", (F.col("cluster") == 1).alias("burst"))


def preview_predictions(reports: DataFrame, rows: int = 20) -> DataFrame:
    """The first ``rows`` bins of each series with their cluster (a top-k report)."""
    return cluster_count_series(reports).where(F.col("bin") < rows).select(
        "series", F.col("bin").cast("double").alias("label"),
        F.col("n").cast("double").alias("count"), "cluster")


def optimal_count_split(reports: DataFrame) -> DataFrame:
    return twomeans.optimal_split(report_bins(reports)).select(
        "series", "threshold", "low_mean", "high_mean", "high_bins", "cost")


def split_silhouette(reports: DataFrame) -> DataFrame:
    bins = report_bins(reports)
    return twomeans.split_silhouette(bins, twomeans.optimal_split(bins))


def approx_hourly_count_quantiles(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    bins = report_bins(reports)
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return bins.groupBy("series").agg(F.count(F.lit(1)).alias("bins"), q.alias("_q")).select(
        "series", "bins", F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99"))


def kmeans_costs(reports: DataFrame, max_k: int = 5) -> DataFrame:
    return kmeans_cost_by_k(report_bins(reports), max_k=max_k)


# ---- jobs over a data folder -------------------------------------------------

def _r(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "count_reports")


def rebin_counts_job(spark, base):
    """Rebin, and write the LibSVM series below the shared folder."""
    return rebin_counts(_r(spark, base), libsvm_dir=run_folder(spark, "rebinned-libsvm"))


def cluster_count_series_job(spark, base):
    return cluster_count_series(_r(spark, base))


def cluster_centers_job(spark, base):
    return cluster_centers(_r(spark, base))


def flag_bursts_job(spark, base):
    return flag_bursts(_r(spark, base))


def preview_predictions_job(spark, base):
    return preview_predictions(_r(spark, base))


def optimal_count_split_job(spark, base):
    return optimal_count_split(_r(spark, base))


def split_silhouette_job(spark, base):
    return split_silhouette(_r(spark, base))


def approx_hourly_count_quantiles_job(spark, base):
    return approx_hourly_count_quantiles(_r(spark, base))


def kmeans_cost_by_k_job(spark, base):
    return kmeans_costs(_r(spark, base))
