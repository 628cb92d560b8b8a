"""Jobs over the landed posts table ``tweets``.

``tweets`` keeps the raw creation time string in ``created_at``; these jobs
parse it into ``created_ts`` and skip rows whose time does not parse when
the job is about time.  Text is used as stored, with LF read as a space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.functions.text import flatten_newlines, split_tokens
from burstscope.functions.time import (
    hour_index, hour_key, hour_key_from_index, in_hour_range, parse_wire_time, utc_date, utc_hour, utc_wall)
from burstscope.operators.ranking import top_k
from burstscope.operators.tokens import (
    explode_tokens, hashtags, match_tracked_tags, remove_words)
from burstscope.operators.topics import about_topics
from burstscope.sources.tables import read_table, read_tweets
from burstscope.sources.word_lists import drop_words, stop_words

BIN_SECONDS = 3600


def timed_posts(tweets: DataFrame, need_text: bool = True) -> DataFrame:
    """Rows whose creation time parses (and, by default, with text)."""
    df = tweets.withColumn("created_ts", parse_wire_time("created_at"))
    cond = F.col("created_ts").isNotNull()
    if need_text:
        cond = cond & F.col("text").isNotNull()
    return df.where(cond)


def parse_created_at(tweets: DataFrame) -> DataFrame:
    """Distinct (tweet_id, raw time) with the parsed UTC instant, hour key and hour."""
    df = tweets.select("tweet_id", F.col("created_at").alias("created_raw")).distinct()
    ts = parse_wire_time("created_raw")
    return df.select("tweet_id", "created_raw", ts.alias("created_at"),
                     hour_key(ts).alias("hour_key"), utc_hour(ts).alias("hour_of_day"))


def post_tokens(tweets: DataFrame) -> DataFrame:
    return explode_tokens(tweets, ["tweet_id", "ingested_at"])


def content_tokens(tweets: DataFrame, word_lists: DataFrame) -> DataFrame:
    return remove_words(post_tokens(tweets), stop_words(word_lists))


def night_posts(tweets: DataFrame, start_hour: int = 0, end_hour: int = 5) -> DataFrame:
    """Posts whose UTC hour h is in [start, end); the range wraps when start > end."""
    df = timed_posts(tweets, need_text=False)
    return df.where(in_hour_range(utc_hour("created_ts"), start_hour, end_hour)).select("tweet_id", F.col("created_ts").alias("created_at"),
                                   "user_id", "text")


def topic_posts(tweets: DataFrame, topics: DataFrame) -> DataFrame:
    return about_topics(tweets, topics).select("topic", "tweet_id", "ingested_at")


def related_hashtags(tweets: DataFrame, tracked_tags: DataFrame) -> DataFrame:
    """Untracked hashtags in the posts of each series, and their share in all posts that have them.

    Posts without a tracked tag are only counted per hashtag; the others carry
    their hashtags along, so no post is joined to itself.
    """
    posts = tweets if "_row" in tweets.columns else tweets.withColumn("_row", F.monotonically_increasing_id())
    tokens = F.array_distinct(F.split(F.lower(F.translate("text", "\n", " ")), " ", -1))
    posts = (posts.where(F.col("text").isNotNull()).select("_row", tokens.alias("_tokens"))
             .withColumn("_tags", F.filter("_tokens", lambda t: t.startswith("#"))))
    tracked = tracked_tags.select(F.lower("tag").alias("hashtag")).distinct()

    def counts(rows: DataFrame, group: list[str], name: str) -> DataFrame:
        found = rows.select(*group, F.explode("_tags").alias("hashtag"))
        return (found.groupBy(*group, "hashtag").agg(F.count(F.lit(1)).alias(name))
                .join(tracked, "hashtag", "left_anti"))

    members = match_tracked_tags(posts.select("_row", "_tags", F.explode("_tokens").alias("token")), tracked_tags)
    members = members.groupBy("_row", "series").agg(F.first("_tags").alias("_tags"))
    return counts(members, ["series"], "shared").join(counts(posts, [], "total"), "hashtag").select(
        "series", "hashtag", "shared", "total", (F.col("shared") / F.col("total")).alias("share"))


def tracked_tag_occurrences(tweets: DataFrame, tracked_tags: DataFrame) -> DataFrame:
    posts = timed_posts(tweets).withColumn("hour_key", hour_key("created_ts"))
    toks = explode_tokens(posts, ["tweet_id", "hour_key"])
    return match_tracked_tags(toks, tracked_tags).select("series", "tweet_id", "pos", "token", "hour_key")


def word_counts(tweets: DataFrame, word_lists: DataFrame, fold_case: bool = False) -> DataFrame:
    """Counts of non-stop tokens, exact by default; ``fold_case`` counts lower case."""
    toks = remove_words(explode_tokens(tweets, []), stop_words(word_lists))
    word = F.lower("token") if fold_case else F.col("token")
    return toks.groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))


def words_with_first_hour(tweets: DataFrame, word_lists: DataFrame) -> DataFrame:
    # The earliest hour is taken as a number: Spark would sort all tokens for the smallest string.
    posts = timed_posts(tweets).withColumn("hour_idx", hour_index("created_ts"))
    toks = remove_words(explode_tokens(posts, ["hour_idx"]), stop_words(word_lists))
    counts = toks.groupBy(F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("n"), F.min("hour_idx").alias("_first"))
    return counts.select("word", "n", hour_key_from_index("_first").alias("first_hour_key"))


def hourly_tag_counts_from_posts(tweets: DataFrame, tracked_tags: DataFrame) -> DataFrame:
    occ = tracked_tag_occurrences(tweets, tracked_tags)
    return occ.groupBy("series", "hour_key").agg(
        F.lit(BIN_SECONDS).alias("bin_seconds"), F.count(F.lit(1)).alias("n"))


def tag_counts_by_spelling(tweets: DataFrame, tracked_tags: DataFrame) -> DataFrame:
    occ = tracked_tag_occurrences(tweets, tracked_tags)
    return occ.groupBy("series", "hour_key", F.col("token").alias("spelling")).agg(
        F.count(F.lit(1)).alias("n"))


def top_words_by(tweets: DataFrame, word_lists: DataFrame, group_col: str, group_expr,
                 need_time: bool = True, k: int = 10, night: bool = False) -> DataFrame:
    """Top k non-stop words per group of posts."""
    posts = timed_posts(tweets) if need_time else tweets.where(F.col("text").isNotNull())
    if night:
        posts = posts.where(utc_hour("created_ts") < 5)
    posts = posts.withColumn(group_col, group_expr)
    words = drop_words(word_lists) if night else stop_words(word_lists)
    toks = remove_words(explode_tokens(posts, [group_col]), words)
    counts = toks.groupBy(group_col, F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [group_col], k).select(group_col, "rank", "word", "n")


def top_words_per_day(tweets: DataFrame, word_lists: DataFrame, k: int = 10) -> DataFrame:
    return top_words_by(tweets, word_lists, "day", utc_date("created_ts"), k=k)


def night_top_words_per_day(tweets: DataFrame, word_lists: DataFrame, k: int = 10) -> DataFrame:
    return top_words_by(tweets, word_lists, "day", utc_date("created_ts"), k=k, night=True)


def top_words_per_lang(tweets: DataFrame, word_lists: DataFrame, k: int = 10) -> DataFrame:
    return top_words_by(tweets, word_lists, "lang", F.col("lang"), need_time=False, k=k)


def event_time_top_words(tweets: DataFrame, word_lists: DataFrame, length: str = "3 hours",
                         slide: str = "2 hours", k: int = 10) -> DataFrame:
    """Top k words per sliding event-time window [s, s + length), s a multiple of slide."""
    posts = timed_posts(tweets).withColumn("_w", F.window("created_ts", length, slide))
    toks = remove_words(explode_tokens(posts, ["_w"]), stop_words(word_lists))
    counts = toks.groupBy(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                          F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, ["window_start"], k).select("window_start", "window_end", "rank", "word", "n")


def topic_top_words_overall(tweets: DataFrame, topics: DataFrame, word_lists: DataFrame,
                            k: int = 10) -> DataFrame:
    posts = about_topics(timed_posts(tweets), topics).withColumn("hour_idx", hour_index("created_ts"))
    toks = remove_words(explode_tokens(posts, ["topic", "hour_idx"]), stop_words(word_lists))
    # As in words_with_first_hour, a number keeps the tokens from being sorted.
    counts = toks.groupBy("topic", F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("n"), F.min("hour_idx").alias("_first"))
    return top_k(counts, ["topic"], k).select(
        "topic", "rank", "word", "n", hour_key_from_index("_first").alias("hour_key"))


def hourly_post_volume(tweets: DataFrame) -> DataFrame:
    posts = timed_posts(tweets)
    ntok = F.size(split_tokens(flatten_newlines("text")))
    return posts.groupBy(hour_key("created_ts").alias("hour_key")).agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("authors"),
        F.sum(ntok).cast("long").alias("tokens"))


def arrival_lateness(tweets: DataFrame, late_after_s: int = 3600) -> DataFrame:
    posts = timed_posts(tweets, need_text=False)
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("created_ts")
    delay_s = F.floor(delay_us / F.lit(1_000_000)).cast("long")
    return (posts.withColumn("_d", delay_s)
            .groupBy(hour_key("created_ts").alias("hour_key")).agg(
                F.count(F.lit(1)).alias("posts"),
                F.count(F.when(delay_us > F.lit(late_after_s * 1_000_000), 1)).alias("late_posts"),
                F.max("_d").alias("max_delay_s")))


def any_hashtag_counts(tweets: DataFrame, word_lists: DataFrame) -> DataFrame:
    posts = timed_posts(tweets).withColumn("hour_key", hour_key("created_ts"))
    tags = remove_words(hashtags(explode_tokens(posts, ["hour_key"])), stop_words(word_lists))
    return tags.groupBy("hour_key", F.col("token").alias("hashtag")).agg(F.count(F.lit(1)).alias("n"))


def distinct_posts(tweets: DataFrame) -> DataFrame:
    """One row per post id: the first delivery, with how often it was delivered.

    Exact copies and later redeliveries of a post collapse; the kept row is
    the earliest ``ingested_at`` (ties broken by the smallest text).
    """
    first = F.min_by(F.struct("text", "created_at", "user_id", "user_name", "lang"),
                     F.struct("ingested_at", "text"))
    return tweets.groupBy("tweet_id").agg(
        first.alias("_f"), F.min("ingested_at").alias("first_ingested_at"),
        F.count(F.lit(1)).alias("deliveries")).select(
        "tweet_id", F.col("_f.created_at").alias("created_at"), F.col("_f.text").alias("text"),
        F.col("_f.user_id").alias("user_id"), F.col("_f.user_name").alias("user_name"),
        F.col("_f.lang").alias("lang"), "first_ingested_at", "deliveries")


def hourly_top_author_share(tweets: DataFrame) -> DataFrame:
    """Per UTC hour, the most active author's share of the hour's posts.

    A single account writing much of an hour (a bot, a live feed) is the
    first thing to rule out before calling that hour a burst.
    """
    posts = timed_posts(tweets, need_text=False).where(F.col("user_id").isNotNull()) \
        .withColumn("hour_key", hour_key("created_ts"))
    per_author = posts.groupBy("hour_key", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_author.groupBy("hour_key").agg(
        F.sum("n").alias("posts"),
        F.max_by("user_id", F.struct("n", -F.col("user_id"))).alias("top_user_id"),
        F.max("n").alias("top_user_posts")).withColumn(
        "top_share", F.col("top_user_posts") / F.col("posts"))


def describe_posts(tweets: DataFrame) -> DataFrame:
    """'<author> says at <d MMM yyyy HH:mm:ss GMT> the following: <text>'."""
    posts = timed_posts(tweets).where(F.col("user_name").isNotNull())
    gmt = F.date_format(utc_wall("created_ts"), "d MMM yyyy HH:mm:ss 'GMT'")
    line = F.concat(F.col("user_name"), F.lit(" says at "), gmt, F.lit(" the following: "),
                    flatten_newlines("text"))
    return posts.select("tweet_id", "ingested_at", line.alias("line"))


def topic_hourly_post_counts(tweets: DataFrame, topics: DataFrame) -> DataFrame:
    posts = about_topics(timed_posts(tweets), topics)
    return posts.groupBy("topic", hour_key("created_ts").alias("hour_key")).agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("authors"))


def approx_distinct_authors(tweets: DataFrame, tracked_tags: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct authors per series and hour; occurrences exact."""
    posts = timed_posts(tweets).withColumn("hour_key", hour_key("created_ts"))
    occ = match_tracked_tags(explode_tokens(posts, ["hour_key", "user_id"]), tracked_tags)
    return occ.groupBy("series", "hour_key").agg(
        F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("long").alias("authors"),
        F.count(F.lit(1)).alias("occurrences"))


def approx_distinct_words_per_day(tweets: DataFrame, rsd: float = 0.01) -> DataFrame:
    posts = timed_posts(tweets).withColumn("day", utc_date("created_ts"))
    toks = explode_tokens(posts, ["day"])
    return toks.groupBy("day").agg(F.approx_count_distinct("token", rsd).cast("long").alias("words"),
                                   F.count(F.lit(1)).alias("tokens"))


def approx_top_words(tweets: DataFrame, word_lists: DataFrame, phi: float = 0.001) -> DataFrame:
    """Words holding at least a ``phi`` share of all surviving tokens.

    Counts are exact (partial aggregation makes them as cheap as a sketch
    here), so the estimate error is zero; the share threshold is a scalar
    subquery over the same counts.
    """
    counts = word_counts(tweets, word_lists)
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(phi) * total).select("word", F.col("n").alias("est"))


# ---- jobs over a data folder -------------------------------------------------

def _t(spark: SparkSession, base: str):
    return read_tweets(spark, base)


def parse_created_at_job(spark, base):
    return parse_created_at(_t(spark, base))


def post_tokens_job(spark, base):
    return post_tokens(_t(spark, base))


def content_tokens_job(spark, base):
    return content_tokens(_t(spark, base), read_table(spark, base, "word_lists"))


def night_posts_job(spark, base):
    return night_posts(_t(spark, base))


def related_hashtags_job(spark, base):
    return related_hashtags(read_tweets(spark, base, row_id=True), read_table(spark, base, "tracked_tags"))


def topic_posts_job(spark, base):
    return topic_posts(_t(spark, base), read_table(spark, base, "topics"))


def tracked_tag_occurrences_job(spark, base):
    return tracked_tag_occurrences(_t(spark, base), read_table(spark, base, "tracked_tags"))


def word_counts_job(spark, base):
    return word_counts(_t(spark, base), read_table(spark, base, "word_lists"))


def words_with_first_hour_job(spark, base):
    return words_with_first_hour(_t(spark, base), read_table(spark, base, "word_lists"))


def tweets_hourly_tag_counts_job(spark, base):
    return hourly_tag_counts_from_posts(_t(spark, base), read_table(spark, base, "tracked_tags"))


def tag_counts_by_spelling_job(spark, base):
    return tag_counts_by_spelling(_t(spark, base), read_table(spark, base, "tracked_tags"))


def top_words_per_day_job(spark, base):
    return top_words_per_day(_t(spark, base), read_table(spark, base, "word_lists"))


def night_top_words_per_day_job(spark, base):
    return night_top_words_per_day(_t(spark, base), read_table(spark, base, "word_lists"))


def top_words_per_lang_job(spark, base):
    return top_words_per_lang(_t(spark, base), read_table(spark, base, "word_lists"))


def event_time_top_words_job(spark, base):
    return event_time_top_words(_t(spark, base), read_table(spark, base, "word_lists"))


def topic_top_words_overall_job(spark, base):
    return topic_top_words_overall(_t(spark, base), read_table(spark, base, "topics"),
                                   read_table(spark, base, "word_lists"))


def hourly_post_volume_job(spark, base):
    return hourly_post_volume(_t(spark, base))


def arrival_lateness_job(spark, base):
    return arrival_lateness(_t(spark, base))


def any_hashtag_counts_job(spark, base):
    return any_hashtag_counts(_t(spark, base), read_table(spark, base, "word_lists"))


def distinct_posts_job(spark, base):
    return distinct_posts(_t(spark, base))


def hourly_top_author_share_job(spark, base):
    return hourly_top_author_share(_t(spark, base))


def describe_posts_job(spark, base):
    return describe_posts(_t(spark, base))


def topic_hourly_post_counts_job(spark, base):
    return topic_hourly_post_counts(_t(spark, base), read_table(spark, base, "topics"))


def approx_distinct_authors_job(spark, base):
    return approx_distinct_authors(_t(spark, base), read_table(spark, base, "tracked_tags"))


def approx_distinct_words_per_day_job(spark, base):
    return approx_distinct_words_per_day(_t(spark, base))


def approx_top_words_job(spark, base):
    return approx_top_words(_t(spark, base), read_table(spark, base, "word_lists"))
