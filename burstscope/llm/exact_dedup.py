"""Exact duplicates across an archive of immutable snapshots and a new batch."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from burstscope.llm import fuse_filter
from burstscope.llm.common import ROW, numbered, read_documents, staged
from burstscope.session import ship_package

SPACE_BYTES = b" \t\n\x0b\x0c\r"
#: Columns that are equal for equal texts, and the one that may number the batches.
GROUP = ("digest", "n_bytes")
BATCH = "__batch"


def digest_documents(docs: DataFrame) -> DataFrame:
    """``ROW``, ``doc_id``, ``BATCH``, code points, and length and SHA-256 of the text without white space."""
    ship_package(docs.sparkSession)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            bare = [t.encode("utf-8", "surrogatepass").translate(None, SPACE_BYTES) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch[ROW], batch["doc_id"], batch[BATCH], pa.array(map(len, texts), pa.int64()),
                 pa.array(map(len, bare), pa.int64()),
                 pa.array([hashlib.sha256(b).digest() for b in bare], pa.binary())],
                [ROW, "doc_id", BATCH, "n_chars", "n_bytes", "digest"])

    docs = docs.select(ROW, "doc_id", BATCH, "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        digested, f"{ROW} long, doc_id {kind}, {BATCH} int, n_chars long, n_bytes long, digest binary")


def group_texts(digests: DataFrame) -> DataFrame:
    """One row per distinct text: ``GROUP``, its row that stays in ``best`` and its size ``n``.

    The longest original text stays, then the smallest ``doc_id`` (rows
    without one come last), then the first row.
    """
    best = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"),
                    "doc_id", ROW)
    return digests.groupBy(*GROUP).agg(F.min(best).alias("best"), F.count("*").alias("n"))


def _keys(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in rows["digest"].to_pylist()), "<u8")


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))


def build_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """A static filter per bucket of digests: ``bucket``, ``filter``."""
    def built(rows: pa.Table) -> pa.Table:
        return pa.table({"bucket": rows["bucket"][:1],
                         "filter": pa.array([fuse_filter.build(_keys(rows))], pa.binary())})

    return (_bucketed(groups.select("digest"), buckets).groupBy("bucket")
            .applyInArrow(built, "bucket long, filter binary"))


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """``groups`` with ``maybe_seen``: false for digests that no filter holds."""
    def screened(rows: pa.Table, found: pa.Table) -> pa.Table:
        seen = np.zeros(rows.num_rows, bool)
        if rows.num_rows and found.num_rows:
            seen = fuse_filter.contains(found["filter"][0].as_py(), _keys(rows))
        return rows.drop_columns(["bucket"]).append_column("maybe_seen", pa.array(seen, pa.bool_()))

    schema = StructType([*groups.schema.fields, StructField("maybe_seen", BooleanType())])
    return (_bucketed(groups, buckets).groupBy("bucket").cogroup(filters.groupBy("bucket"))
            .applyInArrow(screened, schema))


def find_copies(docs: DataFrame, n_batches: int = 2, keys_per_filter: int = 16_384) -> DataFrame:
    """Find equal texts by adding ``docs`` to an archive, batch by batch.

    Texts are equal when they match without white space.  Every batch becomes
    an immutable snapshot: the digests that it adds, with a static filter per
    bucket of them.  Copies inside a new batch are grouped first.  Its digests
    then pass the filters of the earlier snapshots, and only positives join
    their exact rows, where the length and all 32 digest bytes must match.

    Batches are numbered from 0 in the column ``BATCH``; without it, rows are
    dealt evenly over ``n_batches``.  The groups do not depend on the batches.
    Returns ``ROW``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row per row of ``docs``.  Null, empty and blank texts
    are equal; repeated rows are copies of each other and one of them stays.
    """
    docs = numbered(docs)
    if BATCH in docs.columns:
        batches = [r[0] for r in docs.select(BATCH).distinct().orderBy(BATCH).collect()]
    else:
        docs = docs.withColumn(BATCH, F.pmod(F.xxhash64(ROW), F.lit(n_batches)).cast("int"))
        batches = list(range(n_batches))
    digests = staged(digest_documents(docs), "digests")
    buckets = max(1, -(-digests.count() // keys_per_filter))

    snapshots: list[DataFrame] = []
    repeats: list[DataFrame] = []
    filters: list[DataFrame] = []
    for batch in batches:
        new = group_texts(digests.filter(F.col(BATCH) == batch))
        for snapshot, its_filters in zip(snapshots, filters):
            screened = staged(screen(new, its_filters, buckets), "screened")
            positives = screened.filter("maybe_seen").drop("maybe_seen")
            known = snapshot.select(*GROUP)
            repeats.append(positives.join(known, list(GROUP), "left_semi"))
            new = screened.filter("not maybe_seen").drop("maybe_seen").unionByName(
                positives.join(known, list(GROUP), "left_anti"))
        snapshots.append(staged(new, "snapshot"))
        if batch != batches[-1]:
            filters.append(staged(build_filters(snapshots[-1], buckets), "filters"))

    texts = reduce(DataFrame.unionByName, snapshots) if snapshots else group_texts(digests)
    if repeats:
        again = reduce(DataFrame.unionByName, repeats).groupBy(*GROUP).agg(
            F.min("best").alias("best_again"), F.sum("n").alias("n_again"))
        texts = texts.join(again, list(GROUP), "left").select(
            *GROUP, F.least("best", "best_again").alias("best"),
            (F.col("n") + F.coalesce("n_again", F.lit(0))).alias("n"))
    # Both sides of this join are then read from tables, so Spark can split a large group of copies.
    return digests.join(staged(texts, "texts"), list(GROUP)).select(
        ROW, "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col(ROW) == F.col("best")[ROW]).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the document that stays of it."""
    return find_copies(read_documents(spark, base_dir)).drop(ROW)
