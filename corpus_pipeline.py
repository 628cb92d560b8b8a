"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, sf_dir)`` and returns a table, which is
written as Parquet and read back as the ``docs`` of the next one.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.llm.common import ROW, placed, read_documents, staged
from burstscope.llm.exact_dedup import find_copies
from burstscope.llm.mixing import mix_sources
from burstscope.llm.near_dedup import find_near_copies
from burstscope.llm.packing import pack_documents
from burstscope.llm.toxicity import find_toxic
from burstscope.sources.tables import read_table


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose numbers are in ``chosen``, without their numbers."""
    return docs.join(chosen.select(ROW), ROW, "left_semi").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject.

    Null, empty and wordless texts are scored like a text without known
    features, so they stay.  Repeated rows share one fate.
    """
    docs = placed(docs)
    found = find_toxic(docs, read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels"))
    return _only(docs, found.filter("not toxic"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts.

    Null, empty and blank texts are equal, so one of them all stays; of
    repeated rows one stays.
    """
    docs = placed(docs)
    return _only(docs, find_copies(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates.

    Null texts and texts without words are classes of their own and stay.
    """
    docs = placed(docs)
    return _only(docs, find_near_copies(docs).filter("kept"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; the last one of a source may be cut short.

    ``n_chars`` follows the text.  Documents without words are not in the mix.
    """
    columns, docs = docs.columns, placed(docs)
    taken, sizes = mix_sources(docs)
    taken = taken.join(sizes.select(ROW, "size"), ROW)
    # cut before the white space that follows a word, so the pieces join to the text again
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    first_words = F.array_join(F.slice(words, 1, F.col("__words").cast("int")), "")
    return (docs.join(taken.select(ROW, F.col("words").alias("__words"), F.col("size").alias("__size")), ROW)
            .withColumn("text", F.when(F.col("__words") == F.col("__size"), F.col("text")).otherwise(first_words))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of up to 4096 tokens: one row per piece with its sequence and place."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
