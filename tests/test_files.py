"""Raw archive files read back with exact line numbers, missing files skipped."""

from __future__ import annotations

import tempfile
from collections import Counter
from pathlib import Path

from burstscope.sources.files import read_archive_files, read_listed_archive_files
from burstscope.sources.tables import read_table
from tests.conftest import data_dir


def test_round_trip_of_archive_table(spark):
    base = data_dir("odd")
    table = read_table(spark, base, "tweet_lines").collect()
    root = Path(tempfile.mkdtemp(prefix="archive-files-"))
    by_file: dict[str, list] = {}
    for r in table:
        by_file.setdefault(r.file, []).append((r.line_no, r.value))
    for name, rows in by_file.items():
        rows.sort()
        assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
        target = root / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(("\n".join(v for _, v in rows) + "\n").encode("utf-8"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        got = read_archive_files(spark, [str(root / n) for n in by_file], base=str(root))
        got_rows = Counter(map(tuple, got.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got_rows == Counter((r.file, r.line_no, r.value) for r in table)

    manifest = read_table(spark, base, "archive_manifest")
    listed = read_listed_archive_files(spark, manifest, str(root))
    assert listed.count() == len(table)
