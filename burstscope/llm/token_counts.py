"""Token counts of whole texts under a byte-level BPE vocabulary, without making ids."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from burstscope.llm.common import read_documents
from burstscope.session import ship_package

#: How byte-level BPE cuts a text into pieces that merges never cross.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before a word always begins a piece.
WORDS = re.compile(r" (?=\S)")
#: Counts of words up to this many characters are remembered, so many at most.
REMEMBERED_CHARS, REMEMBERED = 40, 1_000_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the rest take the
    characters from code point 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenCounter(dict):
    """Counts tokens by merging; keeps the counts of short words, each with the space before it."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.symbols = byte_symbols()
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.pieces: dict[str, int] = {}
        self.split = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def merged(self, piece: str) -> int:
        """Symbols of ``piece`` minus merges: the lowest-rank pair merges first, the leftmost of ties."""
        symbols: list[str | None] = [self.symbols[b] for b in piece.encode("utf-8", "replace")]
        count = len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        ranks = self.ranks
        heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (rank := ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if right >= len(symbols) or (symbols[left], symbols[right]) != pair:
                continue  # one side has merged meanwhile
            symbols[left], symbols[right] = pair[0] + pair[1], None
            after[left] = following = after[right]
            count -= 1
            if following < len(symbols):
                before[following] = left
                pair = symbols[left], symbols[following]
                if (rank := ranks.get(pair)) is not None:
                    heapq.heappush(heap, (rank, left, pair))
            if (previous := before[left]) >= 0:
                pair = symbols[previous], symbols[left]
                if (rank := ranks.get(pair)) is not None:
                    heapq.heappush(heap, (rank, previous, pair))
        return count

    def __missing__(self, word: str) -> int:
        """The count of a new word; its pieces may be known from others."""
        count = 0
        for piece in PIECES.findall(" " + word):
            if (n := self.pieces.get(piece)) is None:
                n = self.merged(piece)
                self.remember(self.pieces, piece, n)
            count += n
        self.remember(self, word, count)
        return count

    @staticmethod
    def remember(known: dict[str, int], text: str, count: int) -> None:
        if len(text) <= REMEMBERED_CHARS:
            if len(known) >= REMEMBERED:
                known.clear()
            known[text] = count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.split.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            first, *words = WORDS.split(part)
            total += sum(map(self.merged, PIECES.findall(first))) + sum(map(self.__getitem__, words))
        return total


_COUNTERS: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 1024) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text, and whether they exceed ``limit``.

    ``vocabulary_file`` is a byte-level BPE vocabulary in the JSON form of the
    tokenizers library, read once here and sent to the workers.  Added tokens
    written out in a text count as one token each.  Returns ``doc_id``,
    ``n_bytes``, ``n_tokens`` and ``over_limit``, one row per row of ``docs``;
    null texts count as empty and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    key = hash(vocabulary.value)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _COUNTERS:
            _COUNTERS[key] = TokenCounter(vocabulary.value)
        counter = _COUNTERS[key]
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            tokens = [counter.count(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(t.encode("utf-8", "replace")) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        counted, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def token_counts_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_documents(spark, base_dir), os.path.join(folder, "byte_bpe_50k.json"))
