"""Gazetteer mention finding against a plain Python left-to-right scan."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from burstscope.plans import archive as A
from burstscope.plans.archive_sql import DECODED_CTE, TOPIC_MATCH
from tests.conftest import data_dir, duck


def scan(text: str, names: dict[tuple[str, ...], set[str]]) -> list[tuple[int, str, str]]:
    toks = text.replace("\n", " ").split(" ")
    width = max(map(len, names), default=0)
    out, i = [], 0
    while i < len(toks):
        for n in range(min(width, len(toks) - i), 0, -1):
            words = tuple(toks[i:i + n])
            if words in names:
                out += [(i, " ".join(words), t) for t in sorted(names[words])]
                i += n
                break
        else:
            i += 1
    return out


def name_index(rows) -> dict[tuple[str, ...], set[str]]:
    idx: dict[tuple[str, ...], set[str]] = {}
    for entity, etype in rows:
        idx.setdefault(tuple(entity.split(" ")), set()).add(etype)
    return idx


# Names and posts made up for the test.
GAZ = [("Port X", "LOCATION"), ("Port X Nord", "LOCATION"), ("A B", "PERSON"),
       ("B C", "PERSON"), ("Club", "ORGANIZATION"), ("Club", "LOCATION"),
       ("Club", "ORGANIZATION"), ("Zed", "PERSON")]
POSTS = [
    (1, "à Port X Nord et Port X"),
    (2, "A B C"),
    (3, "Port X, Club"),
    (4, "port x zed Zed\nClub"),
    (5, ""),
    (6, "Club  Club "),
    (6, "Club  Club "),
]


def test_topic_entities_whole_archive(spark):
    base = data_dir("sf0.01")
    con = duck(base)
    posts = con.execute(f"""WITH {DECODED_CTE}
        SELECT t.topic, p.file, p.line_no, p.post_id, p.text FROM posts p JOIN topics t ON {TOPIC_MATCH}
        WHERE p.post_id IS NOT NULL AND NOT p.is_delete""").fetchall()
    gaz = con.execute("SELECT entity, entity_type FROM gazetteer").fetchall()
    idx = name_index(gaz)
    want = Counter((topic, f, ln, pid, *m) for topic, f, ln, pid, text in posts for m in scan(text, idx))
    got = Counter(tuple(r) for r in A.topic_entities_job(spark, base)
                  .select("topic", "file", "line_no", "post_id", "start", "entity", "entity_type").collect())
    assert got == want and len(got) > 0
