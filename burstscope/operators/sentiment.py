"""Sentence sentiment classes and the per-post mean.

A lexicon gives words a class from 0 (very negative) to 4 (very positive).
A sentence's class is the mean class of its listed words, rounded with halves
up, and 2 when none is listed.  A post's score is the mean class of its
sentences.  Words meet the lexicon in a join, so it may have any size; Spark
broadcasts a small one.  Counts are combined per sentence before the shuffle,
which therefore carries sentences, not words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE_ENDS = "[.!?…]"
WORDS = r"[\p{L}\p{M}]+"
NEUTRAL = 2

#: Takes sentences (keys, ``sentence``, ``body``) and returns the keys, ``sentence`` and ``class``.
Classifier = Callable[[DataFrame], DataFrame]


def clean_lexicon(words: DataFrame) -> DataFrame:
    """One row per distinct word (trimmed, lower case) with its smallest valid class."""
    word = F.lower(F.btrim("word", F.lit(" \t\r\n")))
    return (words.select(word.alias("word"), F.col("polarity").cast("int").alias("polarity"))
            .where((F.col("word") != "") & F.col("polarity").between(0, 4))
            .groupBy("word").agg(F.min("polarity").alias("polarity")))


def split_sentences(posts: DataFrame, key: Sequence[str], text: str = "text") -> DataFrame:
    """One row per sentence with a word: ``key``, ``sentence`` (its position) and ``body``."""
    return (posts.select(*key, F.posexplode(F.split(text, SENTENCE_ENDS, -1)).alias("sentence", "body"))
            .where(F.col("body").rlike(WORDS)))


def lexicon_classifier(lexicon: DataFrame) -> Classifier:
    """Classes of sentences from the words of ``lexicon`` (see ``clean_lexicon``)."""
    listed = lexicon.select(F.col("word").alias("_listed"), "polarity")

    def classify(sentences: DataFrame) -> DataFrame:
        key = [c for c in sentences.columns if c != "body"]
        words = sentences.select(*key, F.explode(F.regexp_extract_all("body", F.lit(WORDS), F.lit(0))).alias("_word"))
        found = words.join(listed, F.lower("_word") == F.col("_listed"), "left")
        sums = found.groupBy(*key).agg(F.sum("polarity").alias("_sum"), F.count("polarity").alias("_n"))
        # the mean rounded with halves up, in whole numbers
        return sums.select(*key, F.coalesce(F.expr("(2 * _sum + _n) div (2 * nullif(_n, 0))"), F.lit(NEUTRAL))
                           .cast("int").alias("class"))
    return classify


def sentence_scores(posts: DataFrame, key: Sequence[str], classify: Classifier,
                    text: str = "text") -> DataFrame:
    """``key``, ``sentences`` and ``score`` of every post that has a sentence.

    ``key`` must tell the rows of ``posts`` apart.  ``classify`` is
    ``lexicon_classifier(lexicon)`` or a caller's own, such as a trained model
    applied to ``body`` by a pandas UDF.
    """
    classes = classify(split_sentences(posts, key, text))
    return classes.groupBy(*key).agg(F.count("class").alias("sentences"), F.avg("class").alias("score"))
