"""Personal data in texts: exact patterns, and a character tagger that learns from what they find."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.llm.common import read_documents
from burstscope.llm.span_tagger import PADDING, SpanTagger, encode, spans_of
from burstscope.session import ship_package

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches take whole runs of digits, so none begins inside one.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Every kind holds one of these, so text far from them isn't read by the tagger.
SIGNAL = re.compile(r"[0-9@]")

Span = tuple[str, int, int]
SPANS = "array<struct<kind: string, start: int, end: int, learned: boolean>>"
WINDOW, STRIDE = 64, 32
#: Characters read on both sides of a signal.
CONTEXT = 48


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_emails(text: str) -> Iterator[Span]:
    """Each at sign with a domain takes all address characters on its left that no earlier address holds."""
    free = seen = 0
    for match in AT_DOMAIN.finditer(text):
        at = match.start()
        before = text[max(free, text.rfind("@", seen, at) + 1, seen):at]
        seen = at + 1
        if length := len(before) - len(before.rstrip(LOCAL)):
            free = match.end()
            yield "email", at - length, free


def find_exact(text: str | None) -> tuple[list[Span], list[Span]]:
    """Spans ``(kind, start, end)`` in code points, by start and kind; and matches that failed their check."""
    if not text or not SIGNAL.search(text):
        return [], []
    good, failed = list(find_emails(text)) if "@" in text else [], []
    for match in IP.finditer(text):
        parts = [p.lstrip("0") for p in match[0].split(".")]
        fits = all(len(p) < 4 and int(p or 0) <= 255 for p in parts)
        (good if fits else failed).append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        (good if len(digits) <= 19 and passes_luhn(digits) else failed).append(("card", *match.span()))
    for match in PHONE.finditer(text):
        fits = 10 <= sum(map(str.isdigit, match[0])) <= 15
        (good if fits else failed).append(("phone", *match.span()))
    return sorted(good, key=_order), failed


def _order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def stretches(text: str) -> list[tuple[int, int]]:
    """Pieces of the text around digits and at signs; pieces that touch are one."""
    found: list[list[int]] = []
    for match in SIGNAL.finditer(text):
        start, end = max(0, match.start() - CONTEXT), min(len(text), match.end() + CONTEXT)
        if found and start <= found[-1][1]:
            found[-1][1] = end
        else:
            found.append([start, end])
    return [(start, end) for start, end in found]


def windows_of(text: str, start: int, end: int) -> np.ndarray:
    """Overlapping windows of encoded characters that cover a stretch; the last one is padded."""
    n = max(1, -(-(end - start - WINDOW) // STRIDE) + 1)
    codes = np.full(STRIDE * (n - 1) + WINDOW, PADDING)
    codes[:end - start] = encode(text[start:end])
    return np.lib.stride_tricks.sliding_window_view(codes, WINDOW)[::STRIDE]


def labelled_windows(labelled: DataFrame, max_windows: int) -> list[tuple[bytes, bytes]]:
    """At most ``max_windows`` windows of characters with their labels, drawn by a hash of both.

    ``labelled`` has ``text``, ``spans`` and ``unsure``; windows that touch an unsure span are left out.
    """
    ship_package(labelled.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, marks = [], []
            for row in batch.to_pylist():
                for start, end in stretches(row["text"] or ""):
                    labels = np.zeros(end - start + 2 * WINDOW, np.int8)
                    for span in row["spans"]:
                        a, b = (min(max(p - start, 0), end - start) for p in (span["start"], span["end"]))
                        if a < b:
                            labels[a:b] = 2 * KINDS.index(span["kind"]) + 2
                            labels[a] -= 1
                    for span in row["unsure"]:
                        labels[max(0, span["start"] - start):max(0, span["end"] - start)] = -1
                    for i, window in enumerate(windows_of(row["text"], start, end)):
                        own = labels[i * STRIDE:i * STRIDE + WINDOW].copy()
                        if own.min() >= 0:
                            own[0] -= own[0] > 0 and own[0] % 2 == 0  # the rest of a span begins the window
                            codes.append(window.astype(np.uint8).tobytes()), marks.append(own.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary()), pa.array(marks, pa.binary())],
                                             ["codes", "labels"])

    rows = labelled.select("text", "spans", "unsure").mapInArrow(cut, "codes binary, labels binary")
    drawn = rows.orderBy(F.xxhash64("codes", "labels"), "codes", "labels").limit(max_windows)
    return [(bytes(r[0]), bytes(r[1])) for r in drawn.collect()]


def fit_tagger(labelled: DataFrame, max_windows: int = 4_000, copies: int = 400, steps: int = 300) -> SpanTagger | None:
    """Train on the labelled spans of at most ``max_windows`` windows; None without any span.

    Each kind and the windows without spans are brought to ``copies`` windows.
    Copies get other letters and digits inside their spans, so the form of a
    kind is learnt, not its values.
    """
    rows = labelled_windows(labelled, max_windows)
    if not rows:
        return None
    codes, labels = (np.stack([np.frombuffer(r[i], np.uint8) for r in rows]).astype(np.int64) for i in (0, 1))
    if not labels.any():
        return None
    rng = np.random.default_rng(3)
    groups = [np.flatnonzero(((labels + 1) // 2 == kind).any(axis=1)) for kind in range(1, len(KINDS) + 1)]
    groups.append(np.flatnonzero(~labels.any(axis=1)))
    drawn = np.concatenate([rng.choice(g, copies) for g in groups if len(g)])
    codes, labels = codes[drawn], labels[drawn]
    for first, size in ((48, 10), (65, 26), (97, 26)):
        other = (codes >= first) & (codes < first + size) & (labels > 0) & (rng.random(codes.shape) < 0.7)
        codes[other] = first + rng.integers(0, size, other.sum())
    return SpanTagger(len(KINDS)).fit(codes, labels, steps)


def tag_texts(tagger: SpanTagger, texts: Sequence[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    Windows overlap.  A character's scores are averaged over its windows, with
    more weight the further it is from their edges, and each stretch of text is
    then decoded as a whole, so no span is cut or found twice.
    """
    pieces = [(i, start, end) for i, text in enumerate(texts) for start, end in stretches(text)]
    found: list[list[Span]] = [[] for _ in texts]
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None].astype(np.float32)

    def tag(some: list[tuple[int, int, int]], windows: list[np.ndarray]) -> None:
        scores, at = tagger.scores(np.concatenate(windows)) * weight, 0
        for (i, start, end), own in zip(some, windows):
            total = np.zeros((STRIDE * (len(own) - 1) + WINDOW, scores.shape[2]), np.float32)
            weights = np.zeros((len(total), 1), np.float32)
            for k in range(len(own)):
                total[k * STRIDE:k * STRIDE + WINDOW] += scores[at + k]
                weights[k * STRIDE:k * STRIDE + WINDOW] += weight
            at += len(own)
            labels = tagger.decode((total / weights)[:end - start])
            found[i] += [(KINDS[kind], start + a, start + b) for kind, a, b in spans_of(labels)]

    some, windows = [], []
    for piece in pieces:
        some.append(piece), windows.append(windows_of(texts[piece[0]], *piece[1:]))
        if sum(map(len, windows)) >= 1_000:
            tag(some, windows)
            some, windows = [], []
    if some:
        tag(some, windows)
    return found


def _with_spans(docs: DataFrame, find: Callable[[list[str | None]], list[tuple[list[dict], list[dict]]]]) -> DataFrame:
    """``doc_id``, ``text``, ``spans`` and ``unsure``, found in whole batches of texts."""
    ship_package(docs.sparkSession)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("learned", pa.bool_())]))
        for batch in batches:
            spans = find(batch["text"].to_pylist())
            columns = [pa.array([s[i] for s in spans], kind) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "spans", "unsure"])

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(searched, f"doc_id {kind}, text string, spans {SPANS}, unsure {SPANS}")


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether a span is no part of a longer run of letters and digits, such as a key."""
    return not (text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum())


def _listed(spans: list[Span], learned: bool = False) -> list[dict]:
    return [{"kind": kind, "start": start, "end": end, "learned": learned} for kind, start, end in spans]


def label_by_patterns(docs: DataFrame, max_documents: int = 4_000) -> DataFrame:
    """``text`` with its exact ``spans`` for at most ``max_documents`` texts, drawn by a hash of ``doc_id``.

    Only texts with a digit or an at sign are drawn.  Matches that fail their
    check, such as card numbers with a wrong check digit, are ``unsure``: their
    writing doesn't tell them from the others.
    """
    drawn = (docs.filter(F.col("text").rlike(SIGNAL.pattern)).select("doc_id").distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    # at most max_documents numbers
    some = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return _with_spans(some, lambda texts: [tuple(map(_listed, find_exact(text))) for text in texts])


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """``doc_id`` and ``spans`` of personal data in every whole text, in code points.

    All exact matches are listed, and what the ``tagger`` finds beside them is
    marked as ``learned``.  Null and empty texts hold none.  Repeated rows are
    searched each; other columns are ignored.
    """
    def find(texts: list[str | None]) -> list[tuple[list[dict], list[dict]]]:
        exact = [find_exact(text)[0] for text in texts]
        tagged = tag_texts(tagger, [text or "" for text in texts]) if tagger else [[] for _ in texts]
        spans = []
        for text, own, more in zip(texts, exact, tagged):
            new = [s for s in more if _stands_alone(text, *s[1:])
                   and not any(s[1] < end and start < s[2] for _, start, end in own)]
            both = _listed(own) + _listed(new, True)
            spans.append((sorted(both, key=lambda s: _order((s["kind"], s["start"], s["end"]))), []))
        return spans

    return _with_spans(docs, find).select("doc_id", "spans")


def personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of all documents: exact matches per kind, a digest of them, and all spans."""
    docs = read_documents(spark, base_dir)
    found = find_personal_data(docs, fit_tagger(label_by_patterns(docs)))
    exact = F.filter("spans", lambda s: ~s["learned"])

    def written(spans: Column | str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(written(exact), 256).alias("base_sha256"), written("spans").alias("spans"))
