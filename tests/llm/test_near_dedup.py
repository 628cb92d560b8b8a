import random

import numpy as np

from pyspark.sql import functions as F

from burstscope.llm.common import ROW, staged
from burstscope.llm.near_dedup import aligned_similarity, find_near_copies, labelled_kmers, may_match, parity, signature


def test_copies_and_edited_copies_form_one_class(docs):
    got = {}
    for r in find_near_copies(docs).collect():
        got.setdefault(r["doc_id"], []).append(r)
    group = [100, 101, 102, *range(110, 118)]
    assert {r["class_id"] for i in group for r in got[i]} == {100}
    assert sum(r["kept"] for i in group for r in got[i]) == 1
    assert [r["kept"] for r in got[3]].count(True) == 1 and len(got[3]) == 3
    for alone in (200, 201, 202, 203, 205, 206, *range(4, 60)):
        if len(got[alone]) == 1:
            assert got[alone][0]["class_id"] == alone and got[alone][0]["kept"]


def test_form_letters_without_a_central_text(spark, tmp_path):
    """Letters that differ in ten filled-in fields have the classes that comparing all pairs gives."""
    rng = random.Random(11)
    form = [f"word{i}" for i in range(400)]  # made up for the test
    letters = []
    for _ in range(300):
        words = list(form)
        for field in range(10):
            words[20 + 38 * field] = f"value{rng.randrange(40)}"
        letters.append(" ".join(words))
    kmers = [labelled_kmers(t) for t in letters]
    classes = list(range(len(letters)))
    for j in range(len(letters)):
        for i in range(j):
            if classes[i] != classes[j] and aligned_similarity(kmers[i], kmers[j], 0.8):
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    path = str(tmp_path / "letters.parquet")
    spark.createDataFrame(list(enumerate(letters)), "doc_id long, text string").write.parquet(path)
    got = {r["doc_id"]: r["class_id"] for r in find_near_copies(spark.read.parquet(path)).collect()}
    assert got == dict(enumerate(classes))
    assert len(set(classes)) < 10


def longest_common(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
    return table[-1, -1]


def test_alignment_matches_full_table():
    rng = random.Random(3)
    seen = set()
    for _ in range(200):
        a = [rng.choice("abcdefgh") for _ in range(40)] * rng.randint(1, 2)
        b = list(a)
        for _ in range(rng.randint(0, 3)):
            b[rng.randrange(len(b)):][:1] = []
            b[rng.randrange(len(b))] = "new"
        if rng.random() < 0.2:
            b = b[20:] + b[:20]
        x, y = (labelled_kmers(" ".join(t)) for t in (a, b))
        matched = longest_common(x.tolist(), y.tolist())
        exact = matched / (len(x) + len(y) - matched)
        assert aligned_similarity(x, y, 0.8) == (exact if exact >= 0.8 else 0.0)
        seen.add(exact >= 0.8)
    assert seen == {True, False}


def test_empty_table(no_docs):
    assert find_near_copies(no_docs).collect() == []


def test_parities_never_differ_in_more_bits_than_kmers():
    rng = random.Random(14)
    exact = 0
    for size in (1, 5, 40, 300, 5000):
        a = [f"w{rng.randrange(size)}" for _ in range(size)]
        for edits in (0, 1, 3, size // 10, size):
            b = list(a)
            for at in rng.sample(range(size), min(edits, size)):
                b[at] = "new"
            x, y = labelled_kmers(" ".join(a)), labelled_kmers(" ".join(b))
            bits = int(np.bitwise_count(parity(x) ^ parity(y)).sum())
            alone = len(np.setxor1d(x, y))
            assert bits <= alone and (alone - bits) % 2 == 0
            exact += 0 < bits == alone
    assert exact > 3


def test_a_common_passage_makes_no_candidates(spark):
    """Texts that share half of their words are told apart by their signatures alone."""
    rng = random.Random(12)
    passage = " ".join(f"common{i}" for i in range(60))
    texts = [f"{passage} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(200)]
    texts += [texts[0].replace("common7 ", "other "), texts[1] + " more"]
    rows = [(i, (len(k), signature(k).view(np.int64).tolist(), None)) for i, k in enumerate(map(labelled_kmers, texts))]
    table = spark.createDataFrame(rows, "a long, s struct<n_kmers: long, signature: array<long>, parity: array<long>>")
    other = table.toDF("b", "t")
    pairs = table.join(other, F.col("a") < F.col("b")).filter(may_match(F.col("s"), F.col("t"), 0.8))
    found = {(r.a, r.b) for r in pairs.collect()}
    assert {(0, 200), (1, 201)} <= found and len(found) < 20


def test_classes_do_not_depend_on_the_number_of_tasks(spark, docs, monkeypatch):
    """Another split of the files between two scans changes nothing."""
    from burstscope.llm import near_dedup

    expected = sorted(map(tuple, find_near_copies(docs).drop(ROW).collect()), key=str)
    sketch = near_dedup.sketch_documents

    def then_more_slots(table):
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
        sketches = staged(sketch(table), "sketches")
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "64")
        return sketches

    monkeypatch.setattr(near_dedup, "sketch_documents", then_more_slots)
    try:
        assert sorted(map(tuple, find_near_copies(docs).drop(ROW).collect()), key=str) == expected
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_large_groups_of_edited_copies(spark, tmp_path):
    """Copies with up to six edits have the classes of all pairs, though only some are similar to the text itself."""
    rng = random.Random(13)
    base = [f"word{i}" for i in range(150)]  # made up for the test
    texts = []
    for _ in range(250):
        words = list(base)
        for at in rng.sample(range(5, 145), rng.randint(0, 6)):
            words[at] = f"new{rng.randrange(rng.choice([5, 10**6]))}"
        texts.append(" ".join(words))
    kmers = [labelled_kmers(t) for t in texts]
    classes = list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            if classes[i] != classes[j] and aligned_similarity(kmers[i], kmers[j], 0.8):
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    path = str(tmp_path / "copies.parquet")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(path)
    got = {r["doc_id"]: r["class_id"] for r in find_near_copies(spark.read.parquet(path)).collect()}
    assert got == dict(enumerate(classes))
    assert 10 < len(set(classes)) < 200
