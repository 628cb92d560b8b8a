"""Shared steps of the corpus operators: row numbers, staged tables, running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstscope.session import run_folder
from burstscope.sources.tables import read_table

#: Row number given at the scan; it tells repeated rows apart and joins decisions back.
ROW = "__row"
#: The characters that separate words: space, tab, LF, VT, FF, CR.
SPACES = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number per row in ``ROW``, kept if it is there already.

    The numbers hold for one scan: another one may split the files otherwise
    and number the rows anew.  Use ``placed`` to read a table twice.
    """
    return docs if ROW in docs.columns else docs.withColumn(ROW, F.monotonically_increasing_id())


def placed(docs: DataFrame) -> DataFrame:
    """``docs`` with a number per row in ``ROW`` that every scan gives again.

    It is made of the row's file and its place in it, so it doesn't depend on
    how many tasks read the table.  Pass a Parquet table or chosen columns of
    one; anything else is first written to the shared folder.
    """
    if ROW in docs.columns:
        return docs
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        rows = docs.withColumn("__place", place)
    except AnalysisException:  # no files behind these rows
        docs = staged(docs, "documents")
        rows = docs.withColumn("__place", place)
    # one row per file
    files = staged(rows.select(F.col("__place.file").alias("__file")).distinct().withColumn(
        "__number", F.row_number().over(Window.orderBy("__file"))), "files")
    return rows.join(files, F.col("__place.file") == F.col("__file")).select(
        *docs.columns, (F.shiftleft(F.col("__number").cast("long"), 40) + F.col("__place.row")).alias(ROW))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Several steps then read one result, and a lost executor costs a reread,
    not the work behind it.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, groups: Sequence[str], block: Column, order: Sequence[str | Column],
                  size: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows before each row of its group.

    Groups are cut into blocks that rise with ``order``.  Block sums come from
    a partial aggregate and only rows of one block are sorted together, so a
    group holding most of the table is still spread over many tasks.  ``df``
    must give the same rows each time it is read (a scan or staged table);
    group columns must not be null.
    """
    keys = [*groups, "__block"]
    df = df.withColumn("__block", block).withColumn("__size", size)
    before = Window.unboundedPreceding, -1
    starts = df.groupBy(*keys).agg(F.sum("__size").alias("__sum")).withColumn(
        "__start", F.sum("__sum").over(
            Window.partitionBy(*groups).orderBy("__block").rowsBetween(*before))).drop("__sum")
    inside = F.sum("__size").over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(*before))
    return (df.withColumn("__inside", inside).join(starts, keys)
            .withColumn(name, F.coalesce("__start", F.lit(0)) + F.coalesce("__inside", F.lit(0)))
            .drop("__block", "__size", "__start", "__inside"))
