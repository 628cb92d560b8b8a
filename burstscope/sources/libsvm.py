"""Count series as LibSVM files: label = bin index, one feature = count."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def series_features(bins: DataFrame, label: str = "bin", value: str = "n") -> DataFrame:
    """``(label double, features vector)`` plus the other columns of ``bins``."""
    df = bins.withColumn("label", F.col(label).cast("double")) \
             .withColumn("_value", F.col(value).cast("double"))
    return VectorAssembler(inputCols=["_value"], outputCol="features").transform(df).drop("_value")


def write_libsvm_series(bins: DataFrame, path: str, key: str = "series") -> None:
    """Write each series as its own LibSVM folder (``<path>/<key>=<name>``)."""
    (series_features(bins).select(key, "label", "features")
     .write.mode("overwrite").partitionBy(key).format("libsvm").save(path))


def read_libsvm(spark: SparkSession, path: str, num_features: int = 1) -> DataFrame:
    """Load labelled vectors; giving ``num_features`` skips the inference pass."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


def read_libsvm_series(spark: SparkSession, path: str) -> DataFrame:
    """``series``, ``label`` and ``count`` (the first feature) of LibSVM files.

    ``path`` is a file, a folder of files, or a folder that
    ``write_libsvm_series`` made.  Series are named by its subfolders, else by
    file.
    """
    rows = read_libsvm(spark, path)
    series = F.col("series").cast("string") if "series" in rows.columns else F.col("_metadata.file_name")
    return rows.select(series.alias("series"), "label", vector_to_array("features")[0].alias("count"))
