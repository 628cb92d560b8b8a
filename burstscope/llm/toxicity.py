"""Toxicity by a chain of linear classifiers trained on labelled documents."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.llm.common import ROW, numbered, read_documents, staged
from burstscope.session import ship_package
from burstscope.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are features beside whole words.
BEGINNINGS = (3, 4, 5, 6)
FOLDS = 3
REMEMBERED = 500_000


@dataclass(frozen=True)
class Link:
    """One classifier of the chain: weights of features and of the earlier probabilities."""

    category: str
    bias: float
    weights: dict[str, float]
    earlier: tuple[float, ...]
    threshold: float = 0.5


def word_features(word: str) -> list[str]:
    """A lower-case word and its beginnings, which carry the stem in most languages."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def text_features(text: str | None) -> set[str]:
    return {f for word in set(LETTERS.findall((text or "").lower())) for f in word_features(word)}


def telling_features(train: DataFrame, categories: Sequence[str], per_category: int) -> list[str]:
    """The features whose presence says most about each category, by the G-test.

    Documents with each feature are counted per category inside the tasks
    before the counts are added up; at most ``per_category`` features of each
    category come to the driver.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [batch[c].to_pylist() for c in categories]
            every, marked = Counter(), [Counter() for _ in categories]
            for i, text in enumerate(batch["text"]):
                found = text_features(text.as_py())
                every.update(found)
                for counts, mark in zip(marked, marks):
                    if mark[i]:
                        counts.update(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(every, pa.string()), pa.array(every.values(), pa.int64()),
                 *(pa.array([counts[f] for f in every], pa.int64()) for counts in marked)],
                ["feature", "n", *categories])

    fields = ", ".join(f"`{c}` long" for c in categories)
    counts = staged(train.select("text", *categories).mapInArrow(counted, f"feature string, n long, {fields}")
                    .groupBy("feature").agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in categories))
                    .filter("n > 2"), "features")
    totals = train.agg(F.count("*"), *(F.sum(c) for c in categories)).first()
    chosen: dict[str, None] = {}
    for category, positives in zip(categories, totals[1:]):
        share = (positives or 0) / max(1, totals[0])
        if not 0 < share < 1:
            continue
        hit, miss = F.col(category), F.col("n") - F.col(category)
        gain = (F.when(hit > 0, hit * F.ln(hit / (F.col("n") * share))).otherwise(0.0)
                + F.when(miss > 0, miss * F.ln(miss / (F.col("n") * (1 - share)))).otherwise(0.0))
        top = counts.orderBy(gain.desc(), "feature").select("feature").limit(per_category).collect()
        chosen.update(dict.fromkeys(r[0] for r in top))
    return list(chosen)


def best_threshold(predictions: Sequence[tuple[float, int]]) -> float:
    """The probability that parts both classes with the best F1 score.

    Of equally good places it takes the widest gap between the log odds of
    neighbouring predictions, and there the middle.
    """
    odds = sorted((math.log(max(p, 1e-12) / max(1 - p, 1e-12)), y) for p, y in predictions)
    positives = hits = sum(y for _, y in odds)
    best = (0.0, 0.0, 0.0)
    for i, ((low, y), (high, _)) in enumerate(zip(odds, odds[1:])):
        hits -= y
        f1 = 2 * hits / (len(odds) - i - 1 + positives)
        best = max(best, (round(f1, 9), high - low, (low + high) / 2))
    return 1 / (1 + math.exp(-best[2]))


def fit_linear(inputs: np.ndarray, marks: np.ndarray, penalty: float) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression, by Newton's method.

    ``penalty`` per row weighs the squared weights of standardised inputs.
    """
    scale = np.append(np.maximum(inputs.std(axis=0), 1e-3), 1.0)
    x = np.column_stack([inputs, np.ones(len(inputs))]) / scale
    ridge = np.append(np.full(inputs.shape[1], penalty * len(x)), 1e-6)

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, np.where(marks, -1, 1) * (x @ w)).sum() + ridge @ w ** 2 / 2

    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - marks) + ridge * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), gradient)
        before = loss(weights)
        while loss(weights - step) > before and np.abs(step).max() > 1e-8:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def predict(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(inputs @ weights[:-1] + weights[-1], -500, 500)))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_labelled: int = 6_000,
              per_category: int = 300, penalty: float = 1e-3) -> list[Link]:
    """Fit one linear classifier per category; each also sees the probabilities of those before it.

    Earlier probabilities of training rows are out of fold: they come from
    models that have not seen the row, as those of new documents do.
    ``labels`` has ``doc_id`` and a 0/1 column per category.  At most
    ``max_labelled`` fully labelled documents are used, drawn by a hash of
    ``doc_id``; their features, not their texts, are fitted on the driver.  A
    category with one class only gets that as its answer.
    """
    ship_package(docs.sparkSession)
    drawn = (labels.select("doc_id", *(F.col(c).cast("int").alias(c) for c in categories)).dropna()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # at most max_labelled rows of a few numbers
    train = staged(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "labelled")
    features = telling_features(train, categories, per_category)
    place = {f: i for i, f in enumerate(features)}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[place[f] for f in text_features(text.as_py()) if f in place] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in categories), pa.array(found, pa.list_(pa.int32()))],
                                             [*categories, "found"])

    kinds = ", ".join(f"`{c}` int" for c in categories)
    rows = train.orderBy("doc_id").mapInArrow(present, f"{kinds}, found array<int>").collect()
    inputs = np.zeros((len(rows), len(features)))
    for i, row in enumerate(rows):
        inputs[i, row["found"]] = 1
    folds = np.arange(len(rows)) % FOLDS

    chain: list[Link] = []
    for category in categories:
        marks = np.array([row[category] for row in rows], float)
        share = (marks.sum() + 1e-9) / (len(marks) + 2e-9)
        held_out = np.full(len(marks), share)
        if features and all(len(set(marks[folds != k])) == 2 for k in range(FOLDS)):
            for k in range(FOLDS):
                held_out[folds == k] = predict(
                    inputs[folds == k], fit_linear(inputs[folds != k], marks[folds != k], penalty))
            weights = fit_linear(inputs, marks, penalty).tolist()
        else:
            weights = [0.0] * inputs.shape[1] + [math.log(share / (1 - share))]
        chain.append(Link(category, weights[-1], dict(zip(features, weights)), tuple(weights[len(features):-1]),
                          best_threshold(list(zip(held_out, marks)))))
        inputs = np.column_stack([inputs, held_out])
    return chain


class ChainScorer(dict):
    """Probabilities of a text; remembers which weighted features a word has."""

    def __init__(self, chain: Sequence[Link]):
        self.chain = chain
        self.weighted = {f for link in chain for f in link.weights}

    def __missing__(self, word: str) -> tuple[str, ...]:
        found = tuple(f for f in word_features(word) if f in self.weighted)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= 40:
            self[word] = found
        return found

    def score(self, text: str | None) -> list[float]:
        found = set().union(*map(self.__getitem__, set(LETTERS.findall((text or "").lower()))))
        probabilities: list[float] = []
        for link in self.chain:
            total = (link.bias + math.fsum(link.weights.get(f, 0.0) for f in found)
                     + sum(w * p for w, p in zip(link.earlier, probabilities)))
            probabilities.append(1 / (1 + math.exp(-max(-500.0, min(500.0, total)))))
        return probabilities


def score_documents(docs: DataFrame, chain: Sequence[Link]) -> DataFrame:
    """``ROW``, ``doc_id`` and ``p_<category>`` for every whole text.

    Null, empty and wordless texts get the probabilities of a text without
    known features.  Repeated rows are scored each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    names = [f"p_{link.category}" for link in chain]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ChainScorer(chain)
        for batch in batches:
            rows = [scorer.score(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch[ROW], batch["doc_id"],
                 *(pa.array([row[i] for row in rows], pa.float64()) for i in range(len(names)))],
                [ROW, "doc_id", *names])

    docs = numbered(docs).select(ROW, "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scored, f"{ROW} long, doc_id {kind}, " + ", ".join(f"`{n}` double" for n in names))


def find_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``ROW``, ``doc_id``, ``toxic``, ``p_toxic`` and ``p_low_quality`` for ``docs``.

    The chain first predicts low quality and then toxicity.  It is trained on
    the documents ``labelled`` with the marks ``quality`` and ``toxic``, and a
    document is toxic above the threshold that served best out of fold.
    """
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = fit_chain(labelled, marks, ["low_quality", "toxic"])
    return score_documents(docs, chain).select(
        ROW, "doc_id", (F.col("p_toxic") > chain[-1].threshold).alias("toxic"), "p_toxic", "p_low_quality")


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the table ``labels``."""
    docs = read_documents(spark, base_dir)
    return find_toxic(docs, docs, read_table(spark, base_dir, "labels")).drop(ROW)
