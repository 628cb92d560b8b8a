"""Words that rise, and the most used words of any period from hourly summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstscope.functions.text import flatten_newlines
from burstscope.functions.time import hour_index, hour_key_from_index
from burstscope.operators.ranking import top_k
from burstscope.operators.tokens import explode_tokens, remove_words
from burstscope.plans.posts import timed_posts
from burstscope.session import cut_lineage, run_folder
from burstscope.sources.tables import read_table, read_tweets
from burstscope.sources.word_lists import stop_words

DAY_HOURS = 24
POSTS_PER_TASK = 100_000


def emerging_words(tweets: DataFrame, k: int = 10, hours_before: int = DAY_HOURS) -> DataFrame:
    """Per UTC hour, the words whose share of active authors rose most clearly over the hours before.

    An author counts once per hour and word, so one busy account can't lift a
    word.  ``score`` is the G statistic of the two shares: how unlikely the rise
    is if nothing has changed.
    """
    posts = timed_posts(tweets).select(hour_index("created_ts").alias("hour_idx"), "user_id", "text")
    before = Window.orderBy("hour_idx").rangeBetween(-hours_before, -1)
    # one row per hour
    active = (posts.select("hour_idx", "user_id").distinct().groupBy("hour_idx").agg(F.count("user_id").alias("c"))
              .withColumn("d", F.sum("c").over(before)))
    # An author's posts of an hour meet in one task, so their words needn't be shuffled to be told apart,
    # and no task holds the words of more than about POSTS_PER_TASK posts.
    tasks = max(posts.sparkSession.sparkContext.defaultParallelism, math.ceil(tweets.count() / POSTS_PER_TASK))
    words = F.array_distinct(F.split(F.lower(flatten_newlines("text")), " ", -1))
    used = (posts.repartition(tasks, "hour_idx", "user_id")
            .select("hour_idx", "user_id", F.explode(words).alias("word")).where("word <> ''").distinct()
            .groupBy("word", "hour_idx").agg(F.count("user_id").alias("a")))
    own = Window.partitionBy("word").orderBy("hour_idx").rangeBetween(-hours_before, -1)
    rows = (used.withColumn("b", F.coalesce(F.sum("a").over(own), F.lit(0)))
            .join(active, "hour_idx").where("d > 0 and a * d > b * c"))
    users, everyone = F.col("a") + F.col("b"), F.col("c") + F.col("d")

    def part(seen, active_then, share):
        expected = active_then * share / everyone
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    others = everyone - users
    score = 2 * (part(F.col("a"), F.col("c"), users) + part(F.col("b"), F.col("d"), users)
                 + part(F.col("c") - F.col("a"), F.col("c"), others) + part(F.col("d") - F.col("b"), F.col("d"), others))
    return top_k(rows.withColumn("score", score), ["hour_idx"], k, count="score").select(
        hour_key_from_index("hour_idx").alias("hour_key"), "rank", "word",
        F.col("a").alias("authors"), F.col("b").alias("before"), "score")


def summarise_hours(tweets: DataFrame, word_lists: DataFrame, error: float = 1e-4) -> DataFrame:
    """``hour_idx``, ``word`` and ``n``: a short summary of the non-stop words of each UTC hour.

    The row without a word has the number of all words.  Words with up to half
    of ``error`` of them are left out, so an hour has at most ``2 / error`` rows
    and the counts of any hours may be added: a word then lacks at most half of
    ``error`` of all their words.
    """
    posts = timed_posts(tweets).withColumn("hour_idx", hour_index("created_ts"))
    words = remove_words(explode_tokens(posts, ["hour_idx"]), stop_words(word_lists))
    counts = cut_lineage(words.groupBy("hour_idx", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("hour_idx").agg(F.sum("n").alias("_all"))
    kept = counts.join(totals, "hour_idx").where(F.col("n") > F.col("_all") * (error / 2)).select("hour_idx", "word", "n")
    return kept.union(totals.select("hour_idx", F.lit(None).cast("string"), "_all"))


def write_hour_summaries(tweets: DataFrame, word_lists: DataFrame, path: str, error: float = 1e-4) -> None:
    """Store one summary per hour below ``path``; hours written again replace the old ones."""
    (summarise_hours(tweets, word_lists, error).repartition("hour_idx").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("hour_idx").parquet(path))


def frequent_words(summaries: DataFrame, hours: int = DAY_HOURS, share: float = 1e-3, error: float = 1e-4) -> DataFrame:
    """Words with at least ``share`` of all words of a period, for every period of ``hours`` hours.

    Every word with that share is there and none below ``share - error``;
    ``est`` falls short of the true count by at most ``error`` of all words.
    Only summaries are read; filter them by ``hour_idx`` for one period.
    """
    periods = summaries.select(
        F.explode(F.sequence("hour_idx", F.col("hour_idx") + (hours - 1))).alias("last"), "word", "n")
    counts = periods.groupBy("last", "word").agg(F.sum("n").alias("n"))
    totals = counts.where("word is null").select("last", F.col("n").alias("total"))
    # a little below the lowest count that such a word may have
    least = F.col("total") * (share - 0.6 * error)
    return (counts.where("word is not null").join(totals, "last").where(F.col("n") >= least)
            .select(hour_key_from_index("last").alias("last_hour"), "word", F.col("n").alias("est"), "total"))


# ---- jobs over a data folder -------------------------------------------------

def emerging_words_job(spark, base):
    return emerging_words(read_tweets(spark, base))


def rolling_day_top_words_job(spark: SparkSession, base: str) -> DataFrame:
    """Frequent words of every 24 hours, from summaries stored below the shared folder."""
    path = run_folder(spark, "hour-summaries")
    write_hour_summaries(read_tweets(spark, base), read_table(spark, base, "word_lists"), path)
    return frequent_words(spark.read.schema("word string, n long, hour_idx long").parquet(path))
