"""Jobs over the raw archive: one row per JSON line (file, line_no, value).

Row-count batches follow the legacy replay of the archive: lines are
numbered 1, 2, ... by file name then line number, bad lines included, and
``batch_id = ordinal div size`` (so the first batch is one line short).
The night job's sliding window w >= 1 holds batches b with
``b div 2 + 1 <= w <= (b + 3) div 2``: three batches, sliding by two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.functions.text import flatten_newlines
from burstscope.functions.time import hour_index, hour_key, hour_key_from_index, in_hour_range, utc_hour
from burstscope.operators.entities import find_mentions
from burstscope.operators.ranking import top_k
from burstscope.operators.tokens import explode_tokens, match_tracked_tags, remove_words
from burstscope.operators.topics import about_topics
from burstscope.plans.formats import (
    count_series_line, mention_line, top_word_line, topic_word_line)
from burstscope.session import run_folder
from burstscope.sources.archive import (
    POST_COLUMNS, archive_posts, assign_batches, decode_lines, decode_strict, listed_files_report,
    log_missing_files, number_lines, read_listed_lines, reject_lines)
from burstscope.sources.tables import read_lines, read_table
from burstscope.sources.word_lists import drop_words, stop_words

NIGHT_BATCH = 300
TOPIC_BATCH = 1000
TAG_BATCH = 1000
BIN_SECONDS = 3600
LANDED_SCHEMA = ("file string, line_no bigint, post_id bigint, created_at timestamp, text string, user_id bigint, "
                 "user_name string, screen_name string, lang string, reason string, value string, rejected boolean")


def decode_posts(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed posts of the archive lines; non-posts are left out (or fail, if strict)."""
    return decode_strict(lines) if strict else archive_posts(lines, require_id=True)


def reject_bad_lines(lines: DataFrame) -> DataFrame:
    return reject_lines(lines)


def land_archive(lines: DataFrame, path: str, strict: bool = False) -> None:
    """Decode an archive once and write it as one table in two parts.

    ``landed_posts`` reads the typed posts and ``landed_rejects`` the quarantined
    lines; each reads its own part only.  With ``strict`` the job fails at the
    first line that is not a post.
    """
    if strict:
        decoded = decode_strict(lines).withColumns({"reason": F.lit(None).cast("string"),
                                                    "value": F.lit(None).cast("string")})
    else:
        decoded = decode_lines(lines)
    rejected = F.col("reason").isNotNull()
    (decoded.select(*POST_COLUMNS, "reason", F.when(rejected, F.col("value")).alias("value"),
                    rejected.alias("rejected"))
     .write.mode("overwrite").partitionBy("rejected").parquet(path))


def _landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def landed_posts(spark: SparkSession, path: str) -> DataFrame:
    return _landed(spark, path).where("not rejected").select(*POST_COLUMNS)


def landed_rejects(spark: SparkSession, path: str) -> DataFrame:
    return _landed(spark, path).where("rejected").select("file", "line_no", "reason", "value")


def assign_count_batches(lines: DataFrame, batch_size: int = TAG_BATCH) -> DataFrame:
    numbered = assign_batches(number_lines(lines.select("file", "line_no")), batch_size)
    return numbered.select("file", "line_no", "ordinal", "batch_id")


def read_listed_archives(manifest: DataFrame, lines: DataFrame, log_missing: bool = False) -> DataFrame:
    report = listed_files_report(manifest, lines)
    if log_missing:
        log_missing_files(report)
    return report


def listed_archive_lines(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of all listed files as one sequence in list order; missing files are logged.

    ``lines`` is the archive table, or raw text files read by
    ``sources.files.read_listed_archive_files``.
    """
    log_missing_files(listed_files_report(manifest, lines))
    return read_listed_lines(manifest, lines).select("ordinal", "file", "line_no", "value")


def batched_posts(lines: DataFrame, batch_size: int, drop_last: bool = False) -> DataFrame:
    """Posts (text and time required) with the batch of their line."""
    numbered = assign_batches(number_lines(lines), batch_size, drop_last=drop_last)
    return archive_posts(numbered, require_id=False)


def _tag_occurrences(posts: DataFrame, tracked_tags: DataFrame, keep: list[str]) -> DataFrame:
    posts = posts.withColumn("hour_key", hour_key("created_at"))
    toks = explode_tokens(posts, keep + ["hour_key"])
    return match_tracked_tags(toks, tracked_tags)


def hourly_tag_counts(lines: DataFrame, tracked_tags: DataFrame) -> DataFrame:
    """One total per series and UTC hour of tracked-tag occurrences."""
    posts = archive_posts(lines, require_id=False)
    occ = _tag_occurrences(posts, tracked_tags, [])
    return occ.groupBy("series", "hour_key").agg(
        F.lit(BIN_SECONDS).alias("bin_seconds"), F.count(F.lit(1)).alias("n"))


def per_batch_hour_counts(lines: DataFrame, tracked_tags: DataFrame,
                          batch_size: int = TAG_BATCH) -> DataFrame:
    """Partial counts per row-count batch, as a per-batch printer saw them."""
    occ = _tag_occurrences(batched_posts(lines, batch_size), tracked_tags, ["batch_id"])
    return occ.groupBy("batch_id", "series", "hour_key").agg(F.count(F.lit(1)).alias("n"))


def count_series_lines(lines: DataFrame, tracked_tags: DataFrame) -> DataFrame:
    return hourly_tag_counts(lines, tracked_tags).select(count_series_line().alias("line"))


def window_ids(batch: str = "batch_id") -> F.Column:
    """The sliding windows (three batches, slide two) a batch belongs to."""
    return F.explode(F.sequence(F.expr(f"{batch} div 2 + 1"), F.expr(f"({batch} + 3) div 2")))


def sliding_word_counts(lines: DataFrame, word_lists: DataFrame, batch_size: int = NIGHT_BATCH,
                        start_hour: int = 0, end_hour: int = 5, drop_last: bool = False,
                        fold_case: bool = False) -> DataFrame:
    """Per sliding window, counts of words of night posts, drop list removed.

    The hour range is ``[start_hour, end_hour)`` in UTC and wraps midnight
    when start > end (so ``(23, 5)`` adds the 23:xx posts).  ``drop_last``
    leaves out the final row batch, as the legacy replay never queued it;
    ``fold_case`` counts words lower-cased.
    """
    posts = batched_posts(lines, batch_size, drop_last=drop_last)
    posts = posts.where(in_hour_range(utc_hour("created_at"), start_hour, end_hour))
    toks = remove_words(explode_tokens(posts, ["batch_id"]), drop_words(word_lists))
    word = F.lower("token") if fold_case else F.col("token")
    per_window = toks.select(window_ids().alias("window_id"), word.alias("word"))
    return per_window.groupBy(F.col("window_id").cast("long").alias("window_id"), "word") \
        .agg(F.count(F.lit(1)).alias("n"))


def night_trending_words(lines: DataFrame, word_lists: DataFrame, k: int = 10,
                         batch_size: int = NIGHT_BATCH) -> DataFrame:
    counts = sliding_word_counts(lines, word_lists, batch_size)
    return top_k(counts, ["window_id"], k).select("window_id", "rank", "word", "n")


def top_words_lines(lines: DataFrame, word_lists: DataFrame) -> DataFrame:
    return night_trending_words(lines, word_lists).select("window_id", "rank",
                                                          top_word_line().alias("line"))


def topic_top_words(lines: DataFrame, topics: DataFrame, word_lists: DataFrame,
                    k: int = 10, batch_size: int = TOPIC_BATCH) -> DataFrame:
    """Per topic and batch, top k non-stop words with their earliest hour."""
    posts = about_topics(batched_posts(lines, batch_size), topics)
    # The earliest hour is taken as a number: Spark would sort all tokens for the smallest string.
    posts = posts.withColumn("hour_idx", hour_index("created_at"))
    toks = remove_words(explode_tokens(posts, ["topic", "batch_id", "hour_idx"]), stop_words(word_lists))
    counts = toks.groupBy("topic", "batch_id", F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("n"), hour_key_from_index(F.min("hour_idx")).alias("hour_key"))
    return top_k(counts, ["topic", "batch_id"], k).select(
        "topic", "batch_id", "rank", "word", "n", "hour_key")


def topic_words_lines(lines: DataFrame, topics: DataFrame, word_lists: DataFrame) -> DataFrame:
    return topic_top_words(lines, topics, word_lists).select(
        "topic", "batch_id", "rank", topic_word_line().alias("line"))


def topic_entities(lines: DataFrame, topics: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Gazetteer mentions in posts about each topic (filtered before matching)."""
    posts = about_topics(archive_posts(lines, require_id=True), topics)
    posts = posts.select("topic", "file", "line_no", "post_id", flatten_newlines("text").alias("text"))
    return find_mentions(posts, gazetteer, ["topic", "file", "line_no", "post_id"]).select(
        "topic", "file", "line_no", "post_id", "start", "entity", "entity_type", "score")


def mention_lines(lines: DataFrame, topics: DataFrame, gazetteer: DataFrame) -> DataFrame:
    return topic_entities(lines, topics, gazetteer).select(
        "topic", "file", "line_no", "start", "entity_type", mention_line().alias("line"))


# ---- jobs over a data folder -------------------------------------------------

def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_lines(spark, base)


def _land(spark: SparkSession, base: str) -> str:
    """Land the archive below the shared folder; returns where."""
    path = run_folder(spark, "landed-archive")
    land_archive(_lines(spark, base), path)
    return path


def decode_posts_job(spark, base):
    """Land the archive and return the posts table as written."""
    return landed_posts(spark, _land(spark, base))


def reject_bad_lines_job(spark, base):
    """Land the archive and return the quarantine table as written."""
    return landed_rejects(spark, _land(spark, base))


def assign_count_batches_job(spark, base):
    return assign_count_batches(_lines(spark, base))


def read_listed_archives_job(spark, base):
    return read_listed_archives(read_table(spark, base, "archive_manifest"), _lines(spark, base),
                                log_missing=True)


def listed_archive_lines_job(spark, base):
    return listed_archive_lines(read_table(spark, base, "archive_manifest"), _lines(spark, base))


def hourly_tag_counts_job(spark, base):
    return hourly_tag_counts(_lines(spark, base), read_table(spark, base, "tracked_tags"))


def per_batch_hour_counts_job(spark, base):
    return per_batch_hour_counts(_lines(spark, base), read_table(spark, base, "tracked_tags"))


def count_series_lines_job(spark, base):
    return count_series_lines(_lines(spark, base), read_table(spark, base, "tracked_tags"))


def sliding_word_counts_job(spark, base):
    return sliding_word_counts(_lines(spark, base), read_table(spark, base, "word_lists"))


def night_trending_words_job(spark, base):
    return night_trending_words(_lines(spark, base), read_table(spark, base, "word_lists"))


def top_words_lines_job(spark, base):
    return top_words_lines(_lines(spark, base), read_table(spark, base, "word_lists"))


def topic_top_words_job(spark, base):
    return topic_top_words(_lines(spark, base), read_table(spark, base, "topics"),
                           read_table(spark, base, "word_lists"))


def topic_words_lines_job(spark, base):
    return topic_words_lines(_lines(spark, base), read_table(spark, base, "topics"),
                             read_table(spark, base, "word_lists"))


def topic_entities_job(spark, base):
    return topic_entities(_lines(spark, base), read_table(spark, base, "topics"),
                          read_table(spark, base, "gazetteer"))


def mention_lines_job(spark, base):
    return mention_lines(_lines(spark, base), read_table(spark, base, "topics"),
                         read_table(spark, base, "gazetteer"))
