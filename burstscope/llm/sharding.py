"""Weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.llm.common import ROW, numbered, read_documents, running_total, staged

BLOCKS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard with the highest score for ``key``.

    Shard i scores ``-weight / ln(u)`` with u in (0, 1) hashed from the key and
    i.  Only the key and the shard itself enter a score, so one more shard
    takes its share from all others and nothing moves between them.  Shards
    must keep their place in ``weights``.
    """
    def score(i: int, weight: float) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
        return F.struct((F.lit(float(weight)) / -F.ln(u)).alias("score"), F.lit(i).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * 8) -> DataFrame:
    """Shard and place of every document, and its shard if one more were added.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, ... in each shard) and ``grown_shard`` (with a
    further shard of mean weight).

    Null texts count as empty.  Rows with one ``doc_id`` share a shard; so do
    all rows without one.  Repeated rows each get a slot.
    """
    key = F.col("doc_id")
    grown = [*weights, sum(weights) / len(weights)]
    text = F.coalesce("text", F.lit(""))
    placed = staged(numbered(docs).select(
        ROW, "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"), rendezvous_shard(key, grown).alias("grown_shard")),
        "shards")
    # Blocks come from row numbers, so repeated keys do not meet in one of them.
    return running_total(placed, ["shard"], F.pmod(F.xxhash64(ROW), F.lit(BLOCKS)), [ROW],
                         F.lit(1), "slot").drop(ROW)


def sharding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight equal shards, by ``doc_id`` and the number of shards alone."""
    return assign_shards(read_documents(spark, base_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), "grown_shard")
