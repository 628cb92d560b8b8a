"""Removal of lines that many documents share (menus, notices, license lines)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.llm.common import ROW, SPACES, numbered, read_documents, staged

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_keys(text: Column) -> Column:
    """Per line of ``text``: outer white space off, A-Z in lower case."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.transform(F.split(lowered, "\n"), lambda line: F.btrim(line, F.lit(SPACES)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in one of them.

    Lines are compared by key (see ``line_keys``); keys shorter than
    ``min_chars`` code points always stay.  The document with the largest
    ``doc_id`` holding a key keeps its lines.  Returns ``ROW``, ``doc_id``,
    ``n_lines``, ``n_dropped`` and ``kept_text``, one row per document.

    Null and empty texts are one empty line.  Rows with the same ``doc_id``
    count as one document; rows without one count for no document, so their
    lines go when ``min_docs`` others hold them.  Other columns are ignored.
    """
    docs = numbered(docs).select(ROW, "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = (docs.select(ROW, "doc_id", F.posexplode(line_keys(F.col("text"))).alias("pos", "key"))
             .filter(F.char_length("key") >= min_chars)
             .select(ROW, "doc_id", "pos", F.xxhash64("key").alias("hash"),
                     F.crc32("key").alias("crc")))
    # Keyed by hash and document first, then by hash: a line that a third of all
    # documents hold is counted in many tasks.
    common = (lines.groupBy("hash", "crc")
              .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
              .filter(F.col("n") >= min_docs).drop("n"))
    # Read from a table, common lines are broadcast if few; else Spark can split the rows of a hot one.
    dropped = (lines.join(staged(common, "common-lines"), ["hash", "crc"])
               .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(ROW).agg(F.sort_array(F.collect_list("pos")).alias("drop")))
    # One '1' per dropped position and '0's between them, read next to the lines.
    previous = F.concat(F.array(F.lit(-1)), F.col("drop"))
    marks = F.split(F.array_join(F.zip_with(
        "drop", previous, lambda at, last: F.concat(F.repeat(F.lit("0"), at - last - 1), F.lit("1"))),
        ""), "")
    all_lines = F.split("text", "\n")
    kept = F.filter(F.zip_with(all_lines, marks, lambda line, mark: F.when(
        F.coalesce(mark, F.lit("")) != "1", line)), lambda line: line.isNotNull())
    return (docs.join(dropped, ROW, "left")
            .select(ROW, "doc_id", F.size(all_lines).cast("long").alias("n_lines"),
                    F.coalesce(F.size("drop"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("drop").isNull(), F.col("text"))
                    .otherwise(F.array_join(kept, "\n")).alias("kept_text")))


def line_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and the SHA-256 of the text that stays."""
    return drop_repeated_lines(read_documents(spark, base_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
