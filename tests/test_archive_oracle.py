"""Jobs over the raw archive lines compared with their reference SQL."""

from __future__ import annotations

import pytest

from burstscope.plans import archive as A
from burstscope.plans import archive_sql as S
from tests.compare import diff, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

CASES = {
    "hourly_tag_counts": (A.hourly_tag_counts_job, S.HOURLY_TAG_COUNTS_SQL),
    "count_series_lines": (A.count_series_lines_job, S.COUNT_SERIES_LINES_SQL),
    "per_batch_hour_counts": (A.per_batch_hour_counts_job, S.PER_BATCH_HOUR_COUNTS_SQL),
    "assign_count_batches": (A.assign_count_batches_job, S.ASSIGN_COUNT_BATCHES_SQL),
    "sliding_word_counts": (A.sliding_word_counts_job, S.SLIDING_WORD_COUNTS_SQL),
    "night_trending_words": (A.night_trending_words_job, S.NIGHT_TRENDING_WORDS_SQL),
    "top_words_lines": (A.top_words_lines_job, S.TOP_WORDS_LINES_SQL),
    "topic_top_words": (A.topic_top_words_job, S.TOPIC_TOP_WORDS_SQL),
    "topic_words_lines": (A.topic_words_lines_job, S.TOPIC_WORDS_LINES_SQL),
    "decode_posts": (A.decode_posts_job, S.DECODE_POSTS_SQL),
    "reject_bad_lines": (A.reject_bad_lines_job, S.REJECT_BAD_LINES_SQL),
    "read_listed_archives": (A.read_listed_archives_job, S.READ_LISTED_ARCHIVES_SQL),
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
