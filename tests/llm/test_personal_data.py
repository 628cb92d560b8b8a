"""Personal data against plain patterns, and the tagger on held-out texts. All data here is made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from burstscope.llm import personal_data, span_tagger
from tests.llm.conftest import prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    spans = [(kind, *m.span()) for kind, pattern in PLAIN.items()
             for m in re.finditer(pattern, text) if passes(kind, m[0])]
    return sorted(spans, key=lambda s: (s[1], list(PLAIN).index(s[0])))


def number(rng, form):
    return "".join(str(rng.randrange(10)) if c == "9" else c for c in form)


def card(rng, right=True):
    while True:
        found = number(rng, rng.choice(["9999999999999999", "9999 9999 9999 9999"]))
        if passes("card", found) == right:
            return found


def person(rng, right=True):
    return rng.choice([
        lambda: f"{prose(rng, 1)}.{number(rng, '99')}@{prose(rng, 1)}.example",
        lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        lambda: number(rng, "+99 (999) 999-9999"),
        lambda: card(rng, right)])()


def test_exact_spans_equal_plain_patterns():
    rng = random.Random(6)
    pieces = ["@", ".", "a", "b.c", "_", "-", " ", "+1", "(", ")", "255", "256", "0", "00012", "1.2.3.4", "x@y.z",
              "4111 1111 1111 1111", "4111111111111111", "é", "٣", "\n", "%"]
    for _ in range(30_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        assert personal_data.find_exact(text)[0] == plain_spans(text), text


def test_long_runs():
    text = "1" * 300_000 + " " + "a" * 300_000 + "@ " + "1." * 100_000 + "+1" + " " * 300_000 + "a@b.c"
    assert personal_data.find_exact(text)[0][-1] == ("email", len(text) - 5, len(text))
    assert personal_data.find_exact("0" * 5_000 + "1.1.1.1")[0] == [("ip", 0, 5_007)]
    assert personal_data.find_exact("9" * 5_000 + ".1.1.1")[0] == []


def test_gradients_equal_differences():
    tagger = span_tagger.SpanTagger(2, hidden=4)
    tagger.weights = {k: w.astype(float) for k, w in tagger.weights.items()}
    tagger.barred = tagger.barred * 0
    rng = np.random.default_rng(0)
    codes, labels = rng.integers(0, span_tagger.N_CHARS, (3, 7)), rng.integers(0, 5, (3, 7))

    def loss():
        scores, moves = tagger.scores(codes), tagger.weights["moves"]
        every = np.array(np.meshgrid(*[range(5)] * 7)).reshape(7, -1).T
        steps = moves[every[:, :-1], every[:, 1:]].sum(axis=1)
        totals = scores[:, np.arange(7), every].sum(axis=2) + steps
        own = scores[np.arange(3)[:, None], np.arange(7), labels].sum(axis=1) + moves[labels[:, :-1], labels[:, 1:]].sum(axis=1)
        return (np.log(np.exp(totals).sum(axis=1)) - own).mean()

    for name, gradient in tagger.gradients(codes, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value = tagger.weights[name][at]
        tagger.weights[name][at] = value + 1e-4
        more = loss()
        tagger.weights[name][at] = value - 1e-4
        assert gradient[at] == pytest.approx((more - loss()) / 2e-4, rel=1e-3)
        tagger.weights[name][at] = value


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(8)
    texts = [f"{prose(rng, 20)} {person(rng)} {prose(rng, 12)} {number(rng, rng.choice(['999', '29', '9.9', '99:99']))} "
             f"{prose(rng, 9)}" for _ in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return personal_data.fit_tagger(personal_data.label_by_patterns(table))


def test_held_out_spans(tagger):
    rng = random.Random(9)
    wanted, texts = [], []
    for _ in range(200):
        before, data = prose(rng, rng.randint(0, 60)), person(rng, right=False)
        wanted.append((len(before) + 1, len(before) + 1 + len(data)))
        texts.append(f"{before} {data} {prose(rng, 10)} {number(rng, '99:99')} {prose(rng, 5)}")
    found = personal_data.tag_texts(tagger, texts)
    right = sum((w in [s[1:] for s in f]) for w, f in zip(wanted, found))
    assert right >= 0.95 * 200
    assert sum(map(len, found)) <= 1.05 * 200


def test_digests(spark, tmp_path):
    rng = random.Random(3)
    texts = [f"{prose(rng, 5)} {person(rng)}, {person(rng)} é {person(rng)}" for _ in range(60)] + [None, "", "none"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    for row in personal_data.personal_data_job(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert [row[f"n_{kind}"] for kind in PLAIN] == [sum(s[0] == kind for s in spans) for kind in PLAIN]
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(written.split(",")) <= set(row.spans.split(",")) and (row.spans or not spans)


def test_documents(spark, docs, corpus, no_docs, tagger):
    # a card number with a wrong check digit is found by its form alone
    table = spark.createDataFrame([(1, "é ra ne 4111 1111 1111 1112 mi ra.ne@ko.example so"), (2, None), (3, "")],
                                  "doc_id long, text string")
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(table, tagger).collect()}
    assert rows == {1: [("card", 8, 27, True), ("email", 31, 47, False)], 2: [], 3: []}
    assert personal_data.find_personal_data(docs, None).count() == len(corpus)
    assert personal_data.find_personal_data(no_docs, tagger).isEmpty()
    assert personal_data.fit_tagger(personal_data.label_by_patterns(no_docs)) is None
