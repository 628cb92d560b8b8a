"""Word lists: stop words and noise tokens from raw list files.

A list file has one row per line (``list_name``, ``line_no``, ``line``).  A
``stop`` line holds one or more words separated by white space; a ``noise``
line is one literal token, so its empty line stands for the empty token.
Words are lower-cased with Spark's Unicode ``lower``; accents are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STOP = "stop"
NOISE = "noise"


def load_word_lists(word_lists: DataFrame) -> DataFrame:
    """``(list_name, word)``, distinct, for the stop and noise lists."""
    stop = (word_lists.where(F.col("list_name") == STOP)
            .select("list_name", F.explode(F.split(F.col("line"), r"[ \t\r\n]+")).alias("word"))
            .where(F.col("word") != ""))
    noise = word_lists.where(F.col("list_name") == NOISE).select("list_name", F.col("line").alias("word"))
    return (stop.unionByName(noise)
            .select("list_name", F.lower("word").alias("word")).distinct())


def stop_words(word_lists: DataFrame) -> DataFrame:
    """One column ``word``: the distinct lower-cased stop words."""
    return load_word_lists(word_lists).where(F.col("list_name") == STOP).select("word").distinct()


def noise_words(word_lists: DataFrame) -> DataFrame:
    return load_word_lists(word_lists).where(F.col("list_name") == NOISE).select("word").distinct()


def drop_words(word_lists: DataFrame) -> DataFrame:
    """Stop words plus noise tokens, lower-cased and distinct (the night list)."""
    return load_word_lists(word_lists).select("word").distinct()
