"""Raw archive files: line-delimited text read with exact per-file line numbers.

Spark's text source gives lines without numbers, so they are rebuilt from
the scan itself: each row knows its file and the start offset of the split
it was read from (``_metadata``), and ``monotonically_increasing_id`` grows
by one per row inside a split.  Counting the rows of each split and summing
the counts of the earlier splits of the same file gives every line its
number, with only the tiny per-split table aggregated; the lines are never
shuffled.  Lines are split at LF only, so a trailing CR stays in the line.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def existing_paths(spark: SparkSession, paths: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split paths into present and missing ones (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    present, missing = [], []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        (present if hp.getFileSystem(conf).exists(hp) else missing).append(p)
    return present, missing


def read_archive_files(spark: SparkSession, paths: Sequence[str], base: str | None = None,
                       skip_missing: bool = True) -> DataFrame:
    """Lines of the given files as ``(file, line_no, value)``.

    ``file`` is the path relative to ``base`` when given.  Missing paths are
    logged and skipped (``skip_missing``), or raise.
    """
    present, missing = existing_paths(spark, list(paths))
    for p in missing:
        if not skip_missing:
            raise FileNotFoundError(p)
        log.warning("archive file %s is missing; skipped", p)
    if not present:
        return spark.createDataFrame([], "file string, line_no bigint, value string")
    raw = (spark.read.option("lineSep", "\n").text(present)
           .select(F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_id"), "value"))
    blocks = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    lines = raw.join(blocks.select("_path", "_block", "_first", "_before"), ["_path", "_block"])
    path = F.regexp_replace("_path", "^file:", "")
    if base:
        prefix = base.rstrip("/") + "/"
        path = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 20)).otherwise(path)
    return lines.select(path.alias("file"),
                        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
                        "value")


def read_listed_archive_files(spark: SparkSession, manifest: DataFrame, base: str) -> DataFrame:
    """Lines of the manifest's files (``file`` relative to ``base``), missing ones skipped."""
    names = [r.file for r in manifest.select("file", "list_order").orderBy("list_order").collect()]
    return read_archive_files(spark, [f"{base.rstrip('/')}/{n}" for n in names], base=base)
