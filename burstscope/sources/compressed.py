"""Text archives as whole files: lines with exact numbers, and damaged files named instead of failing.

A compressed file can't be split, so one task reads it from start to end and
counts its lines on the way.  What can be read before a fault is kept.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame

from burstscope.session import ship_package

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
LINE_END = re.compile(rb"\r\n|\r|\n")
PIECE = 1 << 20
BATCH_LINES = 10_000


def unpacked(content: bytes, compressed: bool) -> Iterator[bytes]:
    """The text in pieces; raises at the first fault of a gzip file, which may have several members."""
    if not compressed:
        yield content
        return
    data = content
    while data:
        member = zlib.decompressobj(31)
        while not member.eof:
            piece = member.decompress(data, PIECE)
            data = member.unconsumed_tail
            yield piece
            if not (piece or data or member.eof):
                raise EOFError("the file breaks off")
        data = member.unused_data


def lines_of(pieces: Iterator[bytes]) -> Iterator[tuple[str | None, str | None]]:
    """``(line, None)`` per line, ending at LF, CR or CRLF; then ``(None, fault)`` if reading fails.

    A line that the fault cuts short is left out.
    """
    rest = b""
    try:
        for piece in pieces:
            found = rest + piece
            # a CR at the end may be half of a CRLF
            end = len(found) - found.endswith(b"\r")
            *whole, last = LINE_END.split(found[:end])
            rest = last + found[end:]
            for line in whole:
                yield line.decode("utf-8", "replace"), None
    except (EOFError, zlib.error) as fault:
        yield None, str(fault)
        return
    if rest:
        yield rest.removesuffix(b"\r").decode("utf-8", "replace"), None


def file_lines(files: DataFrame, folder: str) -> DataFrame:
    """``file``, ``line_no``, ``value`` and ``fault`` of the files in ``files`` (``path``, ``content``).

    ``file`` is the path below ``folder`` without ``.gz``.  A damaged file has
    one row more, with its ``fault`` and without a line.  A file's compressed
    content must fit into a task's memory; its lines are passed on in batches.
    """
    ship_package(files.sparkSession)
    below = urlsplit(folder).path.rstrip("/") + "/"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(name: str, numbers: list, values: list, faults: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([name] * len(values), pa.string()), pa.array(numbers, pa.int64()),
                 pa.array(values, pa.string()), pa.array(faults, pa.string())], ["file", "line_no", "value", "fault"])

        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = unquote(path.as_py()).rpartition(below)[2]
                numbers, values, faults = [], [], []
                lines = lines_of(unpacked(content.as_py(), name.endswith(".gz")))
                for number, (value, fault) in enumerate(lines, 1):
                    numbers.append(None if fault else number), values.append(value), faults.append(fault)
                    if len(values) == BATCH_LINES:
                        yield rows(name.removesuffix(".gz"), numbers, values, faults)
                        numbers, values, faults = [], [], []
                yield rows(name.removesuffix(".gz"), numbers, values, faults)

    return files.select("path", "content").mapInArrow(read, "file string, line_no long, value string, fault string")
