"""The three counting jobs on a six-post archive worked out by hand.

All posts, names and word lists here are made up for the test.
"""

from __future__ import annotations

import json
from collections import Counter

import pytest

from burstscope.plans import archive as A

POSTS = [
    (1, "Mon Feb 03 00:10:00 +0000 2020", "VIA Le #Lantern à Velport #lantern"),
    (2, "Mon Feb 03 00:50:00 +0000 2020", "Orlina\n#LANTERNXII  orlina "),
    (3, "Mon Feb 03 04:59:59 +0000 2020", "Voilà le #Lantern! Orlina"),
    (4, "Mon Feb 03 05:00:00 +0000 2020", "#lanternlive ÊTRE Velport"),
    (5, "Sun Feb 02 23:30:00 +0000 2020", "Lan tern demain"),
    (6, "Mon Feb 03 00:30:00 +0100 2020", "#Lantern2020 !"),
]
BAD = ["{bad", "", '{"delete":{"status":{"id":1}}}']
TAGS = ["#Lantern", "#lanternlive", "#Lantern2020", "#LanternXII"]
NOISE = ["VIA", "Voilà", "~~", "!", ""]


@pytest.fixture()
def tables(spark):
    lines = [json.dumps({"id": i, "created_at": t, "text": x}, ensure_ascii=False) for i, t, x in POSTS] + BAD
    lines_df = spark.createDataFrame([("2020-02-03/c.json", n + 1, v) for n, v in enumerate(lines)],
                                     "file string, line_no long, value string")
    words = [("stop", 1, "le\r"), ("stop", 2, "à\r"), ("stop", 3, "être")] + \
        [("noise", i + 1, w) for i, w in enumerate(NOISE)]
    words_df = spark.createDataFrame(words, "list_name string, line_no long, line string")
    tags_df = spark.createDataFrame([("#lantern", t) for t in TAGS], "series string, tag string")
    topics_df = spark.createDataFrame([("lantern", "lantern")], "topic string, pattern string")
    return lines_df, words_df, tags_df, topics_df


def test_hourly_tags(tables):
    lines, _, tags, _ = tables
    got = {r.hour_key: r.n for r in A.hourly_tag_counts(lines, tags).collect()}
    assert got == {"2020020223": 1, "2020020300": 3, "2020020305": 1}


def test_night_words(tables):
    lines, words, _, _ = tables
    got = Counter({r.word: r.n for r in A.sliding_word_counts(lines, words, batch_size=300).collect()})
    assert got == Counter({"Orlina": 2, "#LANTERNXII": 1, "#Lantern": 1, "#Lantern!": 1,
                           "#lantern": 1, "Velport": 1, "orlina": 1})


def test_topic_words(tables):
    lines, words, _, topics = tables
    stop_only = words.where("list_name = 'stop'")
    got = {r.word: r.n for r in A.topic_top_words(lines, topics, stop_only, k=100).collect()}
    assert got == {"Velport": 2, "Orlina": 2, "": 1, "!": 1, "#LANTERNXII": 1, "#Lantern": 1,
                   "#Lantern!": 1, "#Lantern2020": 1, "#lantern": 1, "#lanternlive": 1,
                   "Voilà": 1, "VIA": 1, "orlina": 1}


def test_bad_lines_rejected(tables):
    lines = tables[0]
    got = sorted((r.line_no, r.reason) for r in A.reject_bad_lines(lines).collect())
    assert got == [(7, "malformed"), (8, "blank"), (9, "delete")]
