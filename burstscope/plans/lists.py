"""Word-list jobs: the clean stop and noise lists and the night job's drop list."""

from __future__ import annotations

from burstscope.sources.tables import read_table
from burstscope.sources.word_lists import drop_words, load_word_lists


def load_word_lists_job(spark, base):
    return load_word_lists(read_table(spark, base, "word_lists"))


def night_drop_words_job(spark, base):
    return drop_words(read_table(spark, base, "word_lists"))
