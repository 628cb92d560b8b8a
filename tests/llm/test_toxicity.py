import random

import pytest

from burstscope.llm.toxicity import find_toxic, fit_chain

from tests.llm.conftest import prose

# Invented insults.
RUDE = ["grobnik", "grobnaks", "flurbish"]


def made_up_posts(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic, words = i % 5 == 0, prose(rng, rng.randint(20, 200)).split()
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        rows.append((i + 1000 * seed, " ".join(words), int(toxic), int(i % 7 > 0)))
    return rows


@pytest.mark.parametrize("seed", [1])
def test_held_out_accuracy(spark, seed):
    columns = "doc_id long, text string, toxic int, quality int"
    train, new = (spark.createDataFrame(made_up_posts(400, s), columns) for s in (seed, seed + 1))
    got = find_toxic(new.drop("toxic", "quality"), train.drop("toxic", "quality"), train.drop("text")).join(
        new.select("doc_id", new["toxic"].alias("truth")), "doc_id").collect()
    assert sum(r["toxic"] == bool(r["truth"]) for r in got) / len(got) > 0.97


def test_odd_rows_and_labels(spark, docs, no_docs, corpus):
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 1), (3, 1, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = find_toxic(docs, docs, labels)
    assert got.count() == len(corpus) and got.filter("toxic").isEmpty()
    assert find_toxic(no_docs, no_docs, labels.limit(0)).collect() == []
    assert [link.category for link in fit_chain(no_docs, labels, ["toxic"])] == ["toxic"]
