import hashlib
from collections import Counter, defaultdict

from burstscope.llm.common import SPACES
from burstscope.llm.line_dedup import drop_repeated_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(SPACES).translate(LOWER)


def brute_force(rows):
    held = defaultdict(set)
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20 and doc_id is not None:
                held[key(line)].add(doc_id)
    out = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held[key(x)]) < 3 or doc_id == max(held[key(x)])]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return Counter(out)


def test_matches_plain_python(docs, corpus):
    got = drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "kept_text").collect()
    assert Counter(map(tuple, got)) == brute_force(corpus)
    assert sum(r["n_dropped"] for r in got) > 15


def test_no_python_in_plan(docs):
    plan = drop_repeated_lines(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(no_docs):
    assert drop_repeated_lines(no_docs).collect() == []


def test_all_lines_of_a_text_dropped(spark):
    # made-up text
    rows = [(i, "one line that every page repeats") for i in range(4)]
    got = {r["doc_id"]: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i]["n_dropped"] for i in range(4)] == [1, 1, 1, 0]
    assert got[0]["kept_text"] == "" and hashlib.sha256(got[3]["kept_text"].encode()).digest()
