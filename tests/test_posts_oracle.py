"""Jobs over the landed posts compared with their reference SQL."""

from __future__ import annotations

import pytest

from burstscope.plans import lists as L
from burstscope.plans import posts as P
from burstscope.plans import posts_sql as S
from tests.compare import diff, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

CASES = {
    "word_counts": (P.word_counts_job, S.WORD_COUNTS_SQL),
    "words_with_first_hour": (P.words_with_first_hour_job, S.WORDS_WITH_FIRST_HOUR_SQL),
    "tweets_hourly_tag_counts": (P.tweets_hourly_tag_counts_job, S.TWEETS_HOURLY_TAG_COUNTS_SQL),
    "tag_counts_by_spelling": (P.tag_counts_by_spelling_job, S.TAG_COUNTS_BY_SPELLING_SQL),
    "top_words_per_day": (P.top_words_per_day_job, S.TOP_WORDS_PER_DAY_SQL),
    "night_top_words_per_day": (P.night_top_words_per_day_job, S.NIGHT_TOP_WORDS_PER_DAY_SQL),
    "top_words_per_lang": (P.top_words_per_lang_job, S.TOP_WORDS_PER_LANG_SQL),
    "event_time_top_words": (P.event_time_top_words_job, S.EVENT_TIME_TOP_WORDS_SQL),
    "hourly_post_volume": (P.hourly_post_volume_job, S.HOURLY_POST_VOLUME_SQL),
    "arrival_lateness": (P.arrival_lateness_job, S.ARRIVAL_LATENESS_SQL),
    "any_hashtag_counts": (P.any_hashtag_counts_job, S.ANY_HASHTAG_COUNTS_SQL),
    "parse_created_at": (P.parse_created_at_job, S.PARSE_CREATED_AT_SQL),
    "night_posts": (P.night_posts_job, S.NIGHT_POSTS_SQL),
    "post_tokens": (P.post_tokens_job, S.POST_TOKENS_SQL),
    "content_tokens": (P.content_tokens_job, S.CONTENT_TOKENS_SQL),
    "describe_posts": (P.describe_posts_job, S.DESCRIBE_POSTS_SQL),
    "tracked_tag_occurrences": (P.tracked_tag_occurrences_job, S.TRACKED_TAG_OCCURRENCES_SQL),
    "topic_posts": (P.topic_posts_job, S.TOPIC_POSTS_SQL),
    "topic_hourly_post_counts": (P.topic_hourly_post_counts_job, S.TOPIC_HOURLY_POST_COUNTS_SQL),
    "topic_top_words_overall": (P.topic_top_words_overall_job, S.TOPIC_TOP_WORDS_OVERALL_SQL),
    "approx_top_words": (P.approx_top_words_job, S.APPROX_TOP_WORDS_SQL),
    "load_word_lists": (L.load_word_lists_job, S.LOAD_WORD_LISTS_SQL),
    "night_drop_words": (L.night_drop_words_job, S.NIGHT_DROP_WORDS_SQL),
    "distinct_posts": (P.distinct_posts_job, S.DISTINCT_POSTS_SQL),
    "hourly_top_author_share": (P.hourly_top_author_share_job, S.HOURLY_TOP_AUTHOR_SHARE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    base = data_dir(folder)
    cols, got = rows_of_spark(job(spark, base))
    want = rows_of_duck(duck(base), sql, cols)
    extra, missing = diff(got, want)
    assert not extra and not missing, f"{name}: extra {extra} missing {missing}"
