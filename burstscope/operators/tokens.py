"""Tokens of posts and the two word-list lookups on them.

Stop-word removal is an anti join and tag tracking an inner join on the
lower-cased token.  The lists are small lookup tables, so Spark's size
check (static estimate, then AQE's measured size) turns both joins into
broadcast hash joins; a list too large for that falls back to a shuffle
join with no code change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstscope.functions.text import flatten_newlines, split_tokens


def explode_tokens(posts: DataFrame, keep: Sequence[str], text: str = "text",
                   pos: str = "pos", token: str = "token") -> DataFrame:
    """One row per token with its 0-based position; posts with null text vanish."""
    return posts.select(*keep, F.posexplode(split_tokens(flatten_newlines(F.col(text))))
                        .alias(pos, token))


def remove_words(tokens: DataFrame, words: DataFrame, token: str = "token") -> DataFrame:
    """Drop tokens whose lower case is in ``words`` (column ``word``)."""
    lookup = words.select(F.col("word").alias("_drop")).distinct()
    return tokens.join(lookup, F.lower(F.col(token)) == F.col("_drop"), "left_anti")


def tracked_tag_lookup(tracked_tags: DataFrame) -> DataFrame:
    """Distinct ``(series, _tag)`` with lower-cased tags; repeats do not add."""
    return tracked_tags.select("series", F.lower("tag").alias("_tag")).distinct()


def match_tracked_tags(tokens: DataFrame, tracked_tags: DataFrame,
                       token: str = "token") -> DataFrame:
    """Tokens equal to a tracked tag after lower-casing both, with ``series``.

    A tag listed under two series yields one row per series.
    """
    lookup = tracked_tag_lookup(tracked_tags)
    return tokens.join(lookup, F.lower(F.col(token)) == F.col("_tag"), "inner").drop("_tag")


def hashtags(tokens: DataFrame, token: str = "token") -> DataFrame:
    """Tokens that start with '#'."""
    return tokens.where(F.col(token).startswith("#"))
