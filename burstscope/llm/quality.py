"""Quality rules per document, and a verdict on the host that it comes from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.llm.common import ROW, numbered, read_documents, staged
from burstscope.llm.hashing import window_hashes, word_hashes
from burstscope.session import ship_package

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(text: str | None, window: int = 8) -> tuple[int, ...]:
    """``MEASURES`` of one text.

    Words in a window of eight words that occurs twice or more in the text
    count once each in ``n_repeat_words``.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = word_hashes(text or "")
    # without white space and UTF-8 continuation bytes, one byte is left per code point
    code_points = len(data.translate(None, bytes(range(0x80, 0xC0)) + b" \t\n\x0b\x0c\r"))
    lines = [line for line in data.split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
    repeated = 0
    if len(words) > window:
        windows = window_hashes(words, window)
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        if len(counts) < len(windows):
            starts = np.flatnonzero(counts[which] > 1)
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, starts, 1)
            np.add.at(cover, starts + window, -1)
            repeated = int((np.cumsum(cover) > 0).sum())
    return (len(words), code_points, len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def measure_documents(docs: DataFrame) -> DataFrame:
    """``ROW``, ``doc_id``, ``source`` and the measures of every whole text."""
    ship_package(docs.sparkSession)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure(text.as_py()) for text in batch["text"]], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch[ROW], batch["doc_id"], batch["source"],
                 *(pa.array(column) for column in rows.reshape(-1, len(MEASURES)).T)],
                [ROW, "doc_id", "source", *MEASURES])

    docs = numbered(docs).select(ROW, "doc_id", "source", "text")
    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in (ROW, "doc_id", "source"))
    return docs.mapInArrow(measured, f"{kinds}, {', '.join(m + ' long' for m in MEASURES)}")


def host_failure_rates(documents: DataFrame) -> DataFrame:
    """Per source: its documents, failures and failure rate shrunk towards all sources.

    The beta prior comes from the sources themselves: its mean is their mean
    rate and its weight follows from how far their rates spread beyond what
    chance allows.  A source with few documents stays close to the mean.
    """
    hosts = documents.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"),
                      F.avg(1 / F.col("n_docs")).alias("inverse_docs"))
    # Spread of the rates = spread of the prior + sampling noise.
    noise = F.col("mean") * (1 - F.col("mean"))
    own = F.greatest(F.col("spread") - noise * F.col("inverse_docs"), noise / 1000)
    weight = F.when(noise > 0, F.greatest(noise / own - 1, F.lit(1.0))).otherwise(F.lit(1.0))
    prior = prior.select(F.struct("mean", weight.alias("weight"))).scalar()
    return hosts.withColumn("prior", prior).select(
        "source", "n_docs", "n_failed",
        ((F.col("n_failed") + F.col("prior.mean") * F.col("prior.weight"))
         / (F.col("n_docs") + F.col("prior.weight"))).alias("failure_rate"))


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeat_pct: int = 30,
                  max_failure_rate: float = 0.5) -> DataFrame:
    """Document measures, rule failures and the verdict with the source's failure rate.

    A document fails with fewer than ``min_words`` words or with more than
    ``max_repeat_pct`` percent of its words in repeated windows.  The others
    are kept unless most of what their source publishes fails
    (``host_failure_rates`` above ``max_failure_rate``).  Returns ``doc_id``,
    ``source``, the measures, ``base_failed``, ``failure_rate`` and ``kept``,
    one row per row of ``docs``.  Null texts have no words and fail; documents
    without a source are judged as one source.
    """
    measures = staged(measure_documents(docs).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))), "quality")
    hosts = host_failure_rates(measures).select(F.col("source").alias("host"), "failure_rate")
    return measures.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left").select(
        ROW, "doc_id", "source", *MEASURES, "base_failed", "failure_rate",
        (~F.col("base_failed") & (F.col("failure_rate") <= max_failure_rate)).alias("kept"))


def quality_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return judge_quality(read_documents(spark, base_dir)).drop(ROW, "source")
