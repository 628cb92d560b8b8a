"""Streams equal their batch jobs, also across a stop and restart."""

from __future__ import annotations

import gzip
import json
import random
import tempfile
import time
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from burstscope.sources.compressed import lines_of, unpacked
from burstscope.sources.tables import read_table
from tests.conftest import data_dir


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def stage_files(spark, lines, landing, files):
    """Land each archive file as its own Parquet folder, in name order."""
    for i, name in enumerate(files):
        (lines.where(F.col("file") == name).coalesce(1)
         .write.mode("overwrite").parquet(f"{landing}/{i:05d}"))
        time.sleep(0.05)


@pytest.fixture(scope="module")
def archive(spark):
    base = data_dir("sf0.01")
    lines = read_table(spark, base, "tweet_lines")
    files = sorted(r.file for r in lines.select("file").distinct().collect())
    return base, lines, files


def test_lines_of_text_files():
    text = b"a\r\nb\rc\n\nd\r"
    packed = gzip.compress(text[:3]) + gzip.compress(text[3:])
    whole = [("a", None), ("b", None), ("c", None), ("", None), ("d", None)]
    assert list(lines_of(unpacked(packed, True))) == list(lines_of(unpacked(text, False))) == whole
    assert list(lines_of(bytes([c]) for c in text)) == whole
    assert list(lines_of(unpacked(b"", True))) == []
    cut = list(lines_of(unpacked(gzip.compress(b"line\n" * 100_000)[:-40], True)))
    assert cut[-1][0] is None and cut[-1][1] and set(cut[:-1]) == {("line", None)}
    assert [v for v, _ in lines_of(unpacked(packed[1:], True))] == [None]
