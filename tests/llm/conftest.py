"""A small corpus with odd rows. All texts, names and credentials here are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, `__block` int"


def prose(rng: random.Random, n: int) -> str:
    syllables = "ra to mi ne lu sa ko vi de ba".split()
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def small_corpus() -> list[tuple[int | None, str | None, str | None]]:
    """``(doc_id, text, source)``: prose, copies, edited copies, shared lines, blanks and nulls."""
    rng = random.Random(5)
    rows: list[tuple[int | None, str | None, str | None]] = []
    notice = "\tThe Same Notice stands at the end of many pages \x0b"
    for i in range(60):
        text = prose(rng, rng.choice([3, 30, 120, 400]))
        if i % 4 == 0:
            text += "\n" + notice + "\nshort line\n" + (notice.upper() if i % 8 == 0 else "")
        rows.append((i, text, f"site{i % 5}"))
    base = prose(rng, 300)
    rows += [(100, base, "site0"), (101, base, "site1"), (102, " " + base.replace(" ", "\n", 3) + "  ", "site1")]
    words = base.split()
    for i in range(8):  # edited copies
        edited = list(words)
        edited[20 + 30 * i] = "edited"
        rows.append((110 + i, " ".join(edited), None))
    rows += [(200, None, "site0"), (201, "", None), (202, " \n\t ", "site2"), (203, "\n\n", "site2"),
             (204, "é́  \x85 ß 😀 İ\x1c", "Site"), (205, prose(rng, 6000), "site3"),
             (206, "ab" * 5000, "site3"), (None, prose(rng, 50), "site4"), (None, None, None)]
    return rows + [rows[3], rows[3], rows[60]]  # repeated rows


@pytest.fixture(scope="session")
def corpus():
    return small_corpus()


@pytest.fixture(scope="session")
def docs(spark, corpus, tmp_path_factory):
    """The corpus as a table with extra columns that have names the operators use."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    rows = [(i, t, "en", s, None, "big", "x", 1) for i, t, s in corpus]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
