"""Credentials left in texts: keyword search, anchored patterns, embedded checksums."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from burstscope.llm.common import read_documents
from burstscope.session import ship_package

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "checked")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens of code hosts and package registries: 30 random characters, then their CRC-32 in base 62.
CHECKED = re.compile(r"(?:gh[opsur]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

#: Lower-case keywords, the kind each may begin and whether its letters count in either case.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
    "apikey": "assign", "api_key": "assign", "akia": "access",
    "gho_": "checked", "ghp_": "checked", "ghs_": "checked", "ghu_": "checked", "ghr_": "checked",
    "npm_": "checked",
}


def checksum62(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


@lru_cache(maxsize=1)
def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return checksum62(match[1]) == match[2]


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` in code points, by start and then kind.

    Patterns are tried only where a keyword begins; a match that is too short
    or fails its checksum still uses up its characters, as in one scan from
    left to right.  Long hexadecimal runs have no keyword and are searched for
    directly.
    """
    if not text:
        return []
    patterns = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}
    spans, free = [], dict.fromkeys(patterns, 0)
    # bytes.lower() changes A-Z alone, so positions and other letters stay as they are
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    for end, (kind, length) in keyword_automaton().iter(lowered):
        start = end - length + 1
        if start >= free[kind] and (match := patterns[kind].match(text, start)):
            free[kind] = match.end()
            if _valid(kind, match):
                spans.append((kind, start, match.end()))
    spans += [("hex", *match.span()) for match in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text: ``doc_id``, a count per kind, ``base_sha256`` and ``spans``.

    ``spans`` lists all findings as ``kind:start:end``; ``base_sha256`` is the
    SHA-256 of the same list without checksummed tokens.  Null and empty texts
    hold no secrets.  Repeated rows are scanned each; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    names = [f"n_{kind}" for kind in KINDS]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(text.as_py()) for text in batch["text"]]
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64())
                      for kind in KINDS]
            base = [written([s for s in spans if s[0] in BASE_KINDS]) for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *counts,
                 pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                 pa.array([written(spans) for spans in found], pa.string())],
                ["doc_id", *names, "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scanned, f"doc_id {kind}, {', '.join(n + ' long' for n in names)}, base_sha256 string, spans string")


def secret_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(read_documents(spark, base_dir))
