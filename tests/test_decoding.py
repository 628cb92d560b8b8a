"""Line decoding, tokens, times and word lists on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from burstscope.functions.text import split_tokens, strip_line, unescape_entities
from burstscope.functions.time import hour_key, parse_wire_time, utc_hour
from burstscope.plans.archive import land_archive, landed_posts, landed_rejects
from burstscope.sources.archive import decode_lines, decode_strict, number_lines
from burstscope.sources.word_lists import drop_words, load_word_lists

GOOD = '{"id": 7, "text": "a &amp;lt; b\\nc", "created_at": "Tue Jun 05 21:03:11 -0500 2029", "user": {"id": 3, "name": "N"}, "lang": "fr"}'
# Archive lines made up for the test, one per rejection reason.
LINES = [
    ("d/a", 1, "﻿" + GOOD + "\r\r"),
    ("d/a", 2, "   "),
    ("d/a", 3, '{"created_at": "Tue Jun 05 21:03:11 +0000 2029", "id": 1, "te'),
    ("d/a", 4, '{"delete": {"status": {"id": 1}}}'),
    ("d/a", 5, '{"id": "7", "text": "x", "created_at": "Tue Jun 05 21:03:11 +0000 2029"}'),
    ("d/a", 6, '{"id": 7, "text": 5, "created_at": "Tue Jun 05 21:03:11 +0000 2029"}'),
    ("d/a", 7, '{"id": 7, "text": "x", "created_at": "2029-06-05T21:03:11Z"}'),
    ("d/a", 8, '{"id": 7, "text": "x", "created_at": "Tue Jun 05 21:03"}'),
    ("d/a", 9, '[1, 2]'),
    ("d/a", 10, '{"id": 7, "text": "x", "created_at": "Tue Jun 05 21:03:11 +0000 2029"} tail'),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file string, line_no long, value string")


def test_reasons(lines):
    got = {r.line_no: r.reason for r in decode_lines(lines).collect()}
    assert got == {1: None, 2: "blank", 3: "malformed", 4: "delete", 5: "missing_field",
                   6: "missing_field", 7: "bad_time", 8: "bad_time", 9: "malformed", 10: "malformed"}


def test_good_line_fields(lines):
    row = decode_lines(lines).where("line_no = 1").first()
    assert row.post_id == 7 and row.user_id == 3 and row.user_name == "N" and row.lang == "fr"
    assert row.text == "a &lt; b\nc"
    assert row.created_at.replace(tzinfo=None) == dt.datetime(2029, 6, 6, 2, 3, 11)


def test_strict_mode_fails(lines):
    with pytest.raises(Exception):
        decode_strict(lines).collect()


def test_land_archive_writes_both_tables(spark, lines):
    root = tempfile.mkdtemp(prefix="land-")
    land_archive(lines, root)
    assert landed_posts(spark, root).count() == 1
    assert landed_rejects(spark, root).count() == 9
    land_archive(lines.limit(0), root)
    assert landed_posts(spark, root).isEmpty() and landed_rejects(spark, root).isEmpty()


def test_tokens_follow_java_split(spark):
    cases = {"a  b  ": ["a", "", "b"], " a": ["", "a"], "": [""], "  ": [], "a\t ": ["a\t"],
             "x\r\ny": ["x\r\ny"]}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.toks for r in df.select("t", split_tokens("t").alias("toks")).collect()}
    assert got == cases


def test_wire_time_and_hour_keys(spark):
    raw = ["Tue Jun 05 21:03:11 +0000 2029", "Tue Jun 05 23:30:00 -0500 2029", "tue jun 05 21:03:11 +0000 2029",
           "Tue Jun 31 21:03:11 +0000 2029", "", None, "Tue Jun 05 21:03:11 2029"]
    df = spark.createDataFrame([(r,) for r in raw], "s string").withColumn("ts", parse_wire_time("s"))
    got = [(r.k, r.h) for r in df.select(hour_key("ts").alias("k"), utc_hour("ts").alias("h")).collect()]
    assert got == [("2029060521", 21), ("2029060604", 4)] + [(None, None)] * 5


def test_line_cleanup(spark):
    df = spark.createDataFrame([("﻿﻿x\r\r",), ("&amp;amp;&lt;&gt;",)], "v string")
    got = [r[0] for r in df.select(strip_line("v")).collect()]
    assert got == ["﻿x", "&amp;amp;&lt;&gt;"]
    assert [r[0] for r in df.select(unescape_entities("v")).collect()][1] == "&amp;<>"


def test_word_lists(spark):
    # Word-list file lines made up for the test.
    rows = [("stop", 1, "Le  la\tÉté\r"), ("stop", 2, "\r"), ("stop", 3, "le"),
            ("noise", 1, "RT"), ("noise", 2, ""), ("other", 1, "zzz")]
    wl = spark.createDataFrame(rows, "list_name string, line_no long, line string")
    got = sorted(map(tuple, load_word_lists(wl).collect()))
    assert got == [("noise", ""), ("noise", "rt"), ("stop", "la"), ("stop", "le"), ("stop", "été")]
    assert sorted(r.word for r in drop_words(wl).collect()) == ["", "la", "le", "rt", "été"]


def test_ordinals_with_gaps(spark):
    rows = [("b", 5, "x"), ("a", 1, "x"), ("a", 2, "x"), ("b", 2, "x"), ("c", 1, "x")]
    df = spark.createDataFrame(rows, "file string, line_no long, value string")
    got = sorted((r.file, r.line_no, r.ordinal) for r in number_lines(df).collect())
    assert got == [("a", 1, 1), ("a", 2, 2), ("b", 2, 3), ("b", 5, 4), ("c", 1, 5)]


def test_switches(spark, lines):
    raw = decode_lines(lines, unescape=False).where("line_no = 1").first()
    assert raw.text == "a &amp;lt; b\nc"
    rows = [("f", i, "x") for i in range(1, 11)]
    df = spark.createDataFrame(rows, "file string, line_no long, value string")
    from burstscope.sources.archive import assign_batches
    kept = assign_batches(number_lines(df), 3, drop_last=True).select("batch_id").distinct().collect()
    assert sorted(r.batch_id for r in kept) == [0, 1, 2]
    from burstscope.functions.time import hour_key as hk
    ts = spark.createDataFrame([("Tue Jun 05 23:30:00 +0000 2029",)], "s string").select(parse_wire_time("s").alias("t"))
    assert ts.select(hk("t", "Europe/Paris")).first()[0] == "2029060601"


def test_night_range_wraps_and_fold_case(spark):
    from burstscope.plans.posts import night_posts, word_counts
    # Posts and word list made up for the test.
    rows = [(1, "Tue Jun 05 23:10:00 +0000 2029", "Alpha alpha", 5, "n", "fr"),
            (2, "Wed Jun 06 02:00:00 +0000 2029", "beta", 5, "n", "fr"),
            (3, "Wed Jun 06 05:00:00 +0000 2029", "gamma", 5, "n", "fr")]
    tweets = spark.createDataFrame(rows, "tweet_id long, created_at string, text string, user_id long, "
                                         "user_name string, lang string")
    assert sorted(r.tweet_id for r in night_posts(tweets).collect()) == [2]
    assert sorted(r.tweet_id for r in night_posts(tweets, 23, 5).collect()) == [1, 2]
    wl = spark.createDataFrame([("stop", 1, "zzz")], "list_name string, line_no long, line string")
    exact = {r.word: r.n for r in word_counts(tweets, wl).collect()}
    folded = {r.word: r.n for r in word_counts(tweets, wl, fold_case=True).collect()}
    assert exact["Alpha"] == 1 and exact["alpha"] == 1 and folded["alpha"] == 2


def test_only_one_strict_object_per_line(spark):
    # deliberately broken lines, made up for the test
    good = '{"id": 1, "created_at": "Tue Jun 05 21:03:11 +0000 2029", "text": "a"}'
    lines = [good, good + " " + good, good.replace('"', "'"), good.replace("1,", "NaN,", 1), good + "," + good]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file string, line_no long, value string")
    got = {r.line_no: r.reason for r in decode_lines(df).collect()}
    assert got == {0: None, 1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed"}


def test_files_that_arrive_later_are_numbered(spark, tmp_path):
    path = str(tmp_path / "lines")
    for n, file in enumerate(("a", "b"), 1):
        spark.createDataFrame([(file, i, "x") for i in range(1, 4)], "file string, line_no long, value string"
                              ).write.mode("append").parquet(path)
        got = number_lines(spark.read.parquet(path)).select("ordinal").collect()
        assert sorted(r.ordinal for r in got) == list(range(1, 3 * n + 1))


def test_utc_hours_when_local_clocks_go_back(spark):
    from pyspark.sql import functions as F
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        keys = spark.createDataFrame([(1888464600,), (1888468200,), (-1,)], "s long").select(
            hour_key(F.timestamp_seconds("s")).alias("k")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert int(keys[1].k) == int(keys[0].k) + 1 and keys[2].k == "1969123123"
