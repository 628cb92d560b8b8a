"""Near duplicates by Order MinHash and banded alignment."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.llm.common import ROW, placed, read_documents, staged
from burstscope.llm.hashing import STEP, U, mix, window_hashes, word_hashes
from burstscope.operators.components import connected_components
from burstscope.session import ship_package

SKETCHES = 32
#: Bins of a signature, each with four bits of the smallest k-mer that falls in it.
BINS = 128
#: Bits of a parity, each telling whether an odd number of k-mers falls on it.
BITS = 1024
_ORDERS = mix(np.arange(1, SKETCHES + 1, dtype=U)) | U(1)
#: Sketches of texts with more k-mers are made one at a time, to bound memory.
LONG = 50_000


def labelled_kmers(text: str, k: int = 5) -> np.ndarray:
    """A hash per run of ``k`` words in text order; the second, third, ... of equal runs differ from the first."""
    kmers = window_hashes(word_hashes(text), k)
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(kmers) else np.zeros(0, bool)
    if not first.all():
        starts = np.flatnonzero(first)
        nth = np.arange(len(kmers)) - np.repeat(starts, np.diff(np.append(starts, len(kmers))))
        kmers[order] = np.where(first, ranked, mix(ranked + nth.astype(U) * STEP))
    return kmers


def order_sketches(kmers: np.ndarray, size: int = 4) -> np.ndarray:
    """``SKETCHES`` hashes of a text.

    Each sketch draws its own random order of the k-mers, takes the ``size``
    smallest and hashes them in text order.
    """
    if len(kmers) > LONG:
        hashes = np.concatenate([_sketches(kmers, _ORDERS[i:i + 1], size) for i in range(SKETCHES)])
    else:
        hashes = _sketches(kmers, _ORDERS, size)
    return mix(hashes + _ORDERS)


def _sketches(kmers: np.ndarray, orders: np.ndarray, size: int) -> np.ndarray:
    if len(kmers) > size:
        ranks = kmers[None, :] * orders[:, None]
        taken = kmers[np.sort(np.argpartition(ranks, size - 1, axis=1)[:, :size], axis=1)]
    else:
        taken = np.broadcast_to(kmers, (len(orders), len(kmers)))
    total = np.zeros(len(orders), U)
    for column in taken.T:
        total = mix(total + column)
    return total


def signature(kmers: np.ndarray) -> np.ndarray:
    """Four bits for each of ``BINS`` bins, packed in 64-bit numbers.

    The k-mers are dealt over the bins, and a bin keeps a mark from 1 to 15 of
    its smallest one, or 0 without any.
    """
    ranks = np.sort(mix(kmers))
    bins, first = np.unique(ranks % U(BINS), return_index=True)
    marks = np.zeros(BINS, U)
    marks[bins.astype(np.int64)] = ranks[first] // U(BINS) % U(15) + U(1)
    return np.bitwise_or.reduce(marks.reshape(-1, 16) << (U(4) * np.arange(16, dtype=U)), axis=1)


def parity(kmers: np.ndarray) -> np.ndarray:
    """``BITS`` bits, packed in 64-bit numbers; each k-mer turns one of them over.

    Two texts' parities differ in at most as many bits as there are k-mers
    that only one of them has.
    """
    odd = np.bincount((mix(kmers) % U(BITS)).astype(np.int64), minlength=BITS) % 2
    return np.packbits(odd.astype(np.uint8)).view(U)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """K-mers that an alignment of both texts matches, divided by all k-mers; 0 if under ``least``.

    To reach ``least``, an alignment may skip only so many k-mers, so matches
    further from the diagonal are left out.  Labelled k-mers occur once a
    text, which turns the longest common subsequence in that band into a
    longest increasing run of positions.
    """
    both = len(a) + len(b)
    needed = least * both / (1 + least)
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= both - 2 * needed + 1e-9
    positions = at_b[near][np.argsort(at_a[near])]
    matched = len(positions)
    if matched and matched >= needed - 1e-9 and (np.diff(positions) < 0).any():
        ends: list[int] = []
        for p in positions.tolist():
            place = bisect_left(ends, p)
            ends[place:place + 1] = [p]
        matched = len(ends)
    similarity = matched / (both - matched) if both > matched else 1.0
    return similarity if similarity >= least - 1e-9 else 0.0


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``ROW``, ``doc_id``, ``words`` (a digest, null without words), ``n_kmers``, ``signature``, ``parity``, ``sketches``."""
    ship_package(docs.sparkSession)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sizes, signatures, parities, sketches = [], [], [], [], []
            for text in batch["text"]:
                kmers = labelled_kmers(text.as_py() or "")
                sizes.append(len(kmers))
                if not len(kmers):
                    words.append(None), signatures.append(None), parities.append(None), sketches.append(None)
                    continue
                places = np.arange(1, len(kmers) + 1, dtype=U) * STEP
                words.append(b"".join(mix(kmers + places * U(odd)).sum(dtype=U).tobytes() for odd in (1, 3)))
                signatures.append(signature(kmers).view(np.int64))
                parities.append(parity(kmers).view(np.int64))
                sketches.append(order_sketches(kmers).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch[ROW], batch["doc_id"], pa.array(words, pa.binary()), pa.array(sizes, pa.int64()),
                 *(pa.array(x, pa.list_(pa.int64())) for x in (signatures, parities, sketches))],
                [ROW, "doc_id", "words", "n_kmers", "signature", "parity", "sketches"])

    docs = docs.select(ROW, "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketched, f"{ROW} long, doc_id {kind}, words binary, n_kmers long, "
                                     "signature array<long>, parity array<long>, sketches array<long>")


def may_match(one: Column, other: Column, least: float) -> Column:
    """Whether the traits of two texts (``n_kmers``, ``signature``, ``parity``) allow the similarity ``least``.

    Sizes and parities (where both have one) only rule out pairs that are
    surely less similar.  Of the bins that either text fills, texts of that
    similarity share the mark of so many on average; all but one pair in 100
    million share at least 5.6 standard deviations less.
    """
    def marked(x: Column) -> Column:
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        return x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111))

    parts = [(one["signature"][i], other["signature"][i]) for i in range(BINS // 16)]
    filled = sum((F.bit_count(marked(a.bitwiseOR(b))) for a, b in parts), F.lit(0))
    differ = sum((F.bit_count(marked(a.bitwiseXOR(b))) for a, b in parts), F.lit(0))
    spread = 5.6 * (least * (1 - least)) ** 0.5
    n, m = one["n_kmers"], other["n_kmers"]
    turned = sum((F.bit_count(one["parity"][i].bitwiseXOR(other["parity"][i])) for i in range(BITS // 64)), F.lit(0))
    return ((F.least(n, m) >= F.greatest(n, m) * least)
            & F.coalesce(turned * (1 + least) <= (n + m) * (1 - least) + 1e-6, F.lit(True))
            & (filled - differ >= filled * least - F.sqrt(filled) * spread))


@lru_cache(maxsize=32)
def _recent_kmers(text: str) -> np.ndarray:
    return labelled_kmers(text)


def verify(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` of rows ``a`` and ``b`` whose texts align with a similarity of ``least`` or more."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = [aligned_similarity(_recent_kmers(a.as_py()), _recent_kmers(b.as_py()), least) > 0
                       for a, b in zip(batch["text_a"], batch["text_b"])]
            yield batch.select(["a", "b", "class_a", "class_b"]).filter(pa.array(similar, pa.bool_()))

    return (pairs.join(texts.select(F.col(ROW).alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col(ROW).alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "class_a", "class_b", "text_a", "text_b")
            .mapInArrow(aligned, "a long, b long, class_a long, class_b long"))


def elect_leaders(members: DataFrame, slots: int) -> DataFrame:
    """``sketch`` and ``leaders`` of the buckets that hold more than one class.

    The rows of a bucket are dealt over ``slots``.  Each slot elects its most
    central row and one of its youngest class.  Classes are named by their
    smallest row, so that one is mostly small and not the class of the first.
    """
    row = F.struct(ROW, "class", "traits").alias("row")
    chance = F.xxhash64(F.lit(slots), ROW)
    elected = members.groupBy("sketch", F.pmod(F.xxhash64(ROW), F.lit(slots)).alias("slot")).agg(
        F.max_by(row, F.struct("shares", chance)).alias("central"),
        F.max_by(row, F.struct("class", chance)).alias("young"),
        F.min("class").alias("oldest"))
    return elected.groupBy("sketch").agg(
        F.flatten(F.collect_list(F.array_distinct(F.array("central", "young")))).alias("leaders"),
        F.min("oldest").alias("oldest"), F.max("young.class").alias("youngest")
    ).filter("oldest < youngest").select("sketch", "leaders")


def find_classes(docs: DataFrame, sketches: DataFrame, least: float, crowd: int = 50) -> DataFrame:
    """``node`` and ``component``: the class of each row of ``sketches`` that shares a sketch with another.

    Rows that share a sketch form a bucket.  Its leaders are compared with all
    its rows of other classes, links join the classes, and the leaders leave.
    The rest elects new leaders, more each time, until it is of one class.  So
    any two rows of a bucket end in one class or have been compared.  Edited
    copies of one text differ less from it than from each other, so a central
    leader connects most groups with a few comparisons per row; groups
    without a central text take more rounds.  In buckets of more than ``crowd``
    rows, parities rule out most pairs beforehand.
    """
    keys = sketches.select(ROW, F.explode(F.array_distinct("sketches")).alias("sketch"))
    shared = keys.groupBy("sketch").agg(F.count("*").alias("others")).filter("others > 1")
    members = staged(keys.join(shared, "sketch"), "members")
    central = staged(members.groupBy(ROW).agg(F.sum("others").alias("shares"), F.max("others").alias("most")), "central")
    # rows grow with the corpus, so they are never broadcast
    texts = staged(docs.select(ROW, "text").join(central.select(ROW).hint("merge"), ROW, "left_semi"), "texts")
    traits = F.struct("n_kmers", "signature", F.when(F.col("most") > crowd, F.col("parity")).alias("parity"))
    rows = staged(sketches.join(central, ROW).select(
        ROW, traits.alias("traits"), "shares", F.col(ROW).alias("class")), "rows")
    members = members.select("sketch", ROW)
    compared: DataFrame | None = None
    slots = 1
    while True:
        placed = members.join(rows, ROW)
        rivals = F.filter("leaders", lambda leader: (leader["class"] != F.col("class"))
                          & may_match(F.col("traits"), leader["traits"], least))
        led = staged(placed.join(elect_leaders(placed, slots), "sketch").select(
            "sketch", ROW, "class", F.transform(rivals, lambda r: F.struct(r[ROW], r["class"])).alias("rivals"),
            F.exists("leaders", lambda leader: leader[ROW] == F.col(ROW)).alias("leads")), "led")
        if led.isEmpty():
            return rows.select(F.col(ROW).alias("node"), F.col("class").alias("component"))
        ends = led.select(F.struct(ROW, "class").alias("x"), F.explode("rivals").alias("y")).select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        pairs = ends.select(F.col("a")[ROW].alias("a"), F.col("b")[ROW].alias("b"),
                            F.col("a.class").alias("class_a"), F.col("b.class").alias("class_b")).distinct()
        if compared:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = staged(pairs, "pairs")
        if not pairs.isEmpty():
            compared = pairs.select("a", "b").union(compared) if compared else pairs.select("a", "b")
            involved = pairs.select(F.col("a").alias(ROW)).union(pairs.select("b")).distinct()
            links = staged(verify(pairs, staged(texts.join(involved.hint("merge"), ROW, "left_semi"), "involved"), least),
                           "links")
            if not links.isEmpty():
                joined = connected_components(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
                rows = staged(rows.join(joined, F.col("class") == F.col("node"), "left").select(
                    ROW, "traits", "shares", F.coalesce("component", "class").alias("class")), "rows")
        members = led.filter(~F.col("leads")).select("sketch", ROW)
        slots *= 16


def find_near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Classes of near duplicates: ``ROW``, ``doc_id``, ``class_id``, ``class_size``, ``kept``.

    Two texts are near duplicates when an alignment matches at least ``least``
    of all their runs of five words.  Classes are connected by such links; the
    smallest ``doc_id`` of a class (rows without one come last) names it and
    its row stays.  Texts with the same words are one text from the start,
    however many copies there are.  Texts of under five words match only when
    equal; null texts and texts without words are classes of their own.
    """
    docs = placed(docs)
    sketches = staged(sketch_documents(docs), "sketches")
    texts = staged(sketches.filter("words is not null").groupBy("words").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)).alias("best"),
        F.count("*").alias("n")), "distinct_texts")
    distinct = sketches.join(texts.select(F.col("best")[ROW].alias(ROW)), ROW, "left_semi")
    classes = find_classes(docs, distinct, least)
    texts = texts.join(classes, F.col("best")[ROW] == F.col("node"), "left").withColumn(
        "class", F.coalesce("component", F.col("best")[ROW]))
    best = texts.groupBy("class").agg(F.min("best").alias("class_best"), F.sum("n").alias("class_size"))
    named = texts.join(best, "class").select("words", "class_best", "class_size")
    alone = F.col("class_size").isNull()
    return sketches.select(ROW, "doc_id", "words").join(named, "words", "left").select(
        ROW, "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_best.doc_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        (alone | (F.col(ROW) == F.col("class_best")[ROW])).alias("kept"))


def near_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and the document that stays of it."""
    return find_near_copies(read_documents(spark, base_dir)).drop(ROW)
