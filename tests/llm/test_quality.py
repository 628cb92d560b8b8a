import re
from collections import Counter

from burstscope.llm.quality import judge_quality, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plainly(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_match_plain_python(corpus):
    repeated = "a b c d e f g h i j " * 3 + "x # y\n\nsame\nsame\n same"
    for text in [t for _, t, _ in corpus] + [repeated, "one two three four five six seven eight", "é\x85a\xa0b"]:
        assert measure(text) == plainly(text)


def test_host_verdict(spark):
    # made-up texts: one source publishes fragments only, but for one page
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good, f"fine{i % 9}") for i in range(180)] + [(200 + i, "too short", "bad") for i in range(30)] + [
        (300, good, "bad"), (301, None, None), (302, good, "new")]
    got = {r["doc_id"]: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i]["kept"] for i in range(180)) and got[302]["kept"]
    assert not got[300]["base_failed"] and not got[300]["kept"]
    assert got[301]["base_failed"] and not got[301]["kept"]


def test_odd_rows_and_empty_table(docs, no_docs, corpus):
    assert judge_quality(docs).count() == len(corpus)
    assert judge_quality(no_docs).collect() == []
