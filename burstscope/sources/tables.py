"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer partitions than the session has task slots.

    A few large files (or one) scan as a few tasks; the per-row work that
    follows (JSON decoding, tokenising) then runs on a few cores only.  A
    round-robin repartition fixes that.  Input split into at least as many
    partitions as there are slots, the normal case on a cluster, is left
    as it is, so no shuffle is added there.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # sessions without a local SparkContext (Spark Connect): leave the scan as is
        return df
    return df if parts >= slots else df.repartition(slots)


def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw archive lines table, spread over the task slots."""
    return spread(read_table(spark, base_dir, "tweet_lines"))


def read_tweets(spark: SparkSession, base_dir: str, row_id: bool = False) -> DataFrame:
    """The landed posts table, with ``ingested_at`` as a timestamp.

    With ``row_id`` each row gets ``_row``, numbered at the scan itself:
    file splits and the row order inside them are fixed, so a recomputed
    task gives every row the same id again.  (After a shuffle the order
    of rows in a partition is not fixed, so ids are never taken there.)
    """
    df = read_table(spark, base_dir, "tweets")
    if row_id:
        df = df.withColumn("_row", F.monotonically_increasing_id())
    return spread(df).withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))
