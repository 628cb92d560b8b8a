"""Packing of tokenised documents into fixed-size training sequences."""

from __future__ import annotations

import bisect
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from burstscope.llm.common import ROW, numbered, read_documents, running_total, staged
from burstscope.llm.token_counts import byte_symbols
from burstscope.session import ship_package

BLOCKS = 1024
#: Ids of words and pieces up to this length are remembered, so many at most.
REMEMBERED_LENGTH, REMEMBERED = 40, 1_000_000
PLAN = ("length long, first_rank long, end_rank long, first_sequence long, per_sequence long, "
        "first_offset long")


#: Words of Latin letters and closing marks: one piece each for the vocabulary, in lower case.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


class WordEncoder(dict):
    """Little-endian 32-bit ids of a text, word by word; keeps those of short words.

    For vocabularies that ignore case and white space and give each run of
    letters its own tokens, so that a word has the same ids wherever it stands.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.symbols = byte_symbols()
        self.pieces: dict[str, bytes] = {}

    def piece(self, piece: str) -> bytes:
        """Ids of one piece, straight from the merge model."""
        if (ids := self.pieces.get(piece)) is None:
            symbols = "".join([self.symbols[b] for b in piece.encode()])
            ids = np.array([t.id for t in self.model.tokenize(symbols)], "<u4").tobytes()
            self.remember(self.pieces, piece, ids)
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if plain := PLAIN.fullmatch(text):
            ids = b"".join(self.piece(p) for p in (plain[1].lower(), plain[2]) if p)
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self.remember(self, word, ids)
        return ids

    @staticmethod
    def remember(known: dict, text: str | bytes, ids: bytes) -> None:
        if len(text) <= REMEMBERED_LENGTH:
            if len(known) >= REMEMBERED:
                known.clear()
            known[text] = ids

    def encode(self, text: str | None) -> bytes:
        words = (text or "").encode("utf-8", "replace").split()  # at ASCII white space alone
        return b"".join(map(self.__getitem__, words))


_ENCODERS: dict[int, WordEncoder] = {}


def cut_pieces(docs: DataFrame, vocabulary_file: str, capacity: int, end_id: int) -> DataFrame:
    """``ROW``, ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` per piece."""
    ship_package(docs.sparkSession)
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    key = hash(vocabulary.value)
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _ENCODERS:
            _ENCODERS[key] = WordEncoder(vocabulary.value)
        for batch in batches:
            at, rows = [], []
            for i, text in enumerate(batch["text"]):
                ids = _ENCODERS[key].encode(text.as_py()) + end
                for n, first in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[first:first + 4 * capacity]
                    at.append(i)
                    rows.append((n, first // 4, len(piece) // 4, zlib.crc32(piece)))
            n, start, length, crc = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch[ROW].take(pa.array(at, pa.int64())), batch["doc_id"].take(pa.array(at, pa.int64())),
                 pa.array(n, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc))],
                [ROW, "doc_id", "piece", "start", "length", "ids_crc32"])

    docs = numbered(docs).select(ROW, "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        pieces, f"{ROW} long, doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Best-fit decreasing over counts of lengths: rows of ``PLAN``.

    Sequences filled alike are handled as one run ``(first sequence, number)``.
    From the longest length down, its pieces go to the runs with the least
    room that still holds them, and to new sequences after that.  Work and
    plan depend on the number of distinct lengths, not of documents.
    """
    rooms: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []  # the keys of rooms, ascending
    plan, sequences = [], 0

    def put_back(room: int, run: tuple[int, int]) -> None:
        if room and run[1]:
            if room not in rooms:
                bisect.insort(sizes, room)
                rooms[room] = []
            rooms[room].append(run)

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                room = sizes[at]
                first, number = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], sizes[at]
            else:
                room, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = room // length
            full = min(number, left // each)
            if full:
                plan.append((length, rank, rank + full * each, first, each, capacity - room))
                put_back(room - each * length, (first, full))
                rank, left = rank + full * each, left - full * each
            if full < number and left:  # fewer pieces are left than one sequence takes
                plan.append((length, rank, rank + left, first + full, each, capacity - room))
                put_back(room - left * length, (first + full, 1))
                full, left = full + 1, 0
            put_back(room, (first + full, number - full))
    return plan


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; longer ones are cut every
    ``capacity`` ids, all others stay whole.  The lengths are counted, the
    best-fit plan is made for the counts (at most ``capacity`` of them), and
    each piece takes the slot planned for its rank among pieces of its length.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, one row per piece.  Null and empty texts
    are pieces of one id; repeated rows are packed each; other columns are
    ignored.
    """
    spark = docs.sparkSession
    pieces = staged(cut_pieces(docs, vocabulary_file, capacity, end_id), "pieces")
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = staged(spark.createDataFrame(plan_best_fit(histogram, capacity), PLAN), "plan")
    ranked = running_total(pieces, ["length"], F.pmod(F.xxhash64(ROW), F.lit(BLOCKS)), [ROW, "piece"],
                           F.lit(1), "rank")
    nth = F.col("rank") - F.col("first_rank")
    return (ranked.join(plan, "length")
            .filter((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset")))


def packing_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed; ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_documents(spark, base_dir), os.path.join(folder, "word_bpe_49k.json"))
