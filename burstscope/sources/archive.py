"""Raw archive lines: decoding, quarantine, listed reads and line ordinals.

An archive is a set of daily files holding one JSON post per line.  The
table form has one row per line: ``file``, ``line_no`` (1-based within the
file) and ``value``.  Decoding is one ``from_json`` pass with a declared,
narrow schema; every field is read as ``variant`` so that a value of the
wrong JSON type is seen as such instead of being coerced to a string.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstscope.functions.text import strip_line, unescape_entities
from burstscope.functions.time import parse_wire_time
from burstscope.session import cut_lineage

log = logging.getLogger(__name__)

LINE_SCHEMA = ("array<struct<id: variant, text: variant, created_at: variant, `delete`: variant, "
               "user: variant, lang: variant>>")
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

POST_COLUMNS = ["file", "line_no", "post_id", "created_at", "text", "user_id",
                "user_name", "screen_name", "lang"]

# Reasons a line is not a post, in the order they are checked.
REJECT_REASONS = ("blank", "malformed", "delete", "missing_field", "bad_time")


def decode_lines(lines: DataFrame, value: str = "value", unescape: bool = True) -> DataFrame:
    """Decode every line; keep all input columns and add the decoded fields.

    Added columns: ``post_id``, ``created_raw``, ``created_at``, ``text``
    (entities unescaped, LF kept), ``user_id``, ``user_name``,
    ``screen_name``, ``lang``, ``reason`` (null for a post, else one of
    ``REJECT_REASONS``) and ``has_text_time``, true for an object with a
    string text and a parseable string created_at whatever its id is.
    """
    # The parsed struct comes out of a one-row generator: filters on the
    # derived columns then stop above it instead of being pushed below and
    # re-parsing the JSON once per reference.
    # The line is read as the only element of an array: a second object after
    # the first would otherwise go unnoticed.
    clean = strip_line(F.col(value))
    parsed = F.struct(clean.alias("_clean"), F.from_json(
        F.concat(F.lit("["), clean, F.lit("]")), LINE_SCHEMA, STRICT_JSON).alias("_all"))
    df = lines.select(*lines.columns, F.inline(F.array(parsed)))
    df = df.withColumn("_j", F.when(F.size("_all") == 1, F.get("_all", F.lit(0)))).drop("_all")

    def vtype(field: str):
        return F.expr(f"schema_of_variant(_j.`{field}`)")

    is_blank = F.col("_clean").rlike(r"^\s*$")
    is_object = F.col("_j").isNotNull() & F.col("_clean").rlike(r"(?s)^\s*\{.*\}\s*$")
    has_id = F.coalesce(vtype("id").isin(*INTEGER_TYPES), F.lit(False))
    has_text = F.coalesce(vtype("text") == "STRING", F.lit(False))
    has_time = F.coalesce(vtype("created_at") == "STRING", F.lit(False))
    created_raw = F.when(has_time, F.expr("variant_get(_j.created_at, '$', 'string')"))
    df = (df
          .withColumn("_obj", is_object)
          .withColumn("post_id", F.when(has_id, F.expr("variant_get(_j.id, '$', 'bigint')")))
          .withColumn("created_raw", F.when(F.col("_obj"), created_raw))
          .withColumn("created_at", parse_wire_time(F.col("created_raw")))
          .withColumn("text", F.when(F.col("_obj") & has_text, _maybe_unescape(
              F.expr("variant_get(_j.text, '$', 'string')"), unescape)))
          .withColumn("user_id", F.expr("try_variant_get(_j.user, '$.id', 'bigint')"))
          .withColumn("user_name", F.expr("try_variant_get(_j.user, '$.name', 'string')"))
          .withColumn("screen_name", F.expr("try_variant_get(_j.user, '$.screen_name', 'string')"))
          .withColumn("lang", F.expr("try_variant_get(_j.lang, '$', 'string')")))
    reason = (F.when(is_blank, F.lit("blank"))
              .when(~F.col("_obj"), F.lit("malformed"))
              .when(F.col("_j.delete").isNotNull(), F.lit("delete"))
              .when(~(has_id & has_text & has_time), F.lit("missing_field"))
              .when(F.col("created_at").isNull(), F.lit("bad_time")))
    df = (df.withColumn("reason", reason)
            .withColumn("has_text_time", ~is_blank & F.col("_obj") & has_text
                        & F.col("created_at").isNotNull()))
    return df.drop("_clean", "_j", "_obj")


def _maybe_unescape(text, unescape: bool):
    return unescape_entities(text) if unescape else text


def archive_posts(lines: DataFrame, require_id: bool = True) -> DataFrame:
    """Lines that decode to posts, as typed rows.

    With ``require_id`` (the landing rules) a post needs an integer id and
    is not a delete notice; without it, any object with a string text and a
    parseable created_at counts, which is what the counting jobs read.
    """
    df = decode_lines(lines)
    keep = F.col("reason").isNull() if require_id else F.col("has_text_time")
    extra = [c for c in lines.columns if c not in ("value",) and c not in POST_COLUMNS]
    return df.where(keep).select(*POST_COLUMNS, *extra)


def reject_lines(lines: DataFrame) -> DataFrame:
    """The quarantine table: lines that are not posts, with the reason."""
    return (decode_lines(lines).where(F.col("reason").isNotNull())
            .select("file", "line_no", "reason", "value"))


def decode_strict(lines: DataFrame) -> DataFrame:
    """Posts, failing the job at the first line that is not a post."""
    df = decode_lines(lines)
    checked = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit("line is not a post ("), F.col("reason"),
                               F.lit("): "), F.col("file"), F.lit(":"),
                               F.col("line_no").cast("string"))))
    # The check is a filter so that column pruning cannot drop it.
    return df.where(F.coalesce(checked, F.lit(True))).select(*POST_COLUMNS)


# Line numbers per block when files with gaps are numbered.
BLOCK = 100_000


def number_lines(lines: DataFrame, file_order: DataFrame | None = None,
                 order_col: str = "file") -> DataFrame:
    """Add ``ordinal``: 1, 2, ... over the lines of all files in read order.

    Files are read in ascending ``order_col`` (the file name by default, or
    a column of ``file_order``, which then also restricts the files read).
    Lines within a file follow ``line_no``.  The offsets come from a small
    per-file aggregate, so the lines themselves are never shuffled or
    sorted when line numbers are dense (1..n in every file).  With gaps,
    lines are ranked inside blocks of ``BLOCK`` line numbers, and counts of
    the earlier blocks are added, so a large file is spread over many tasks.
    """
    stats = lines.groupBy("file").agg(F.count(F.lit(1)).alias("_n"),
                                      F.min("line_no").alias("_lo"),
                                      F.max("line_no").alias("_hi"))
    if file_order is not None:
        keep = ["file"] if order_col == "file" else ["file", order_col]
        stats = stats.join(file_order.select(*keep).distinct(), "file")
    before = Window.orderBy(order_col, "file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, counted once for the check below and for the numbers.
    stats = cut_lineage(stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
                        .withColumn("_dense", (F.col("_lo") == 1) & (F.col("_hi") == F.col("_n")))
                        .select("file", "_offset", "_dense"))
    joined = lines.join(stats, "file")
    if stats.where(~F.col("_dense")).limit(1).count() == 0:
        out = joined.withColumn("ordinal", F.col("_offset") + F.col("line_no"))
    else:
        joined = joined.withColumn("_block", F.floor(F.col("line_no") / BLOCK))
        earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = (joined.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"))
                  .select("file", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier")))
        within = Window.partitionBy("file", "_block").orderBy("line_no")
        out = joined.join(blocks, ["file", "_block"]).withColumn(
            "ordinal", F.col("_offset") + F.col("_earlier") + F.row_number().over(within))
    return out.drop("_offset", "_dense", "_block", "_earlier")


def assign_batches(numbered: DataFrame, batch_size: int, drop_last: bool = False) -> DataFrame:
    """``batch_id = ordinal div batch_size``: the first batch is one short.

    With ``drop_last`` the lines of the highest batch are left out (the
    legacy replay never queued its final batch); the highest ordinal is
    a scalar subquery, not a global window.
    """
    out = numbered.withColumn("batch_id", F.expr(f"ordinal div {int(batch_size)}"))
    if drop_last:
        last = numbered.agg(F.max("ordinal")).scalar()
        out = out.where(F.col("batch_id") < F.floor(last / F.lit(int(batch_size))))
    return out


def listed_files_report(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per listed file: presence, line count, first ordinal.

    Files are taken in ascending ``list_order``; an absent file (no lines)
    is reported with ``present = false`` and skipped in the numbering.
    """
    counts = lines.join(manifest.select("file"), "file", "left_semi") \
        .groupBy("file").agg(F.count(F.lit(1)).alias("n_lines"))
    rep = manifest.select("file", "list_order").join(counts, "file", "left")
    rep = rep.withColumn("n_lines", F.coalesce(F.col("n_lines"), F.lit(0)).cast("long"))
    before = Window.orderBy("list_order", "file").rowsBetween(Window.unboundedPreceding, -1)
    rep = rep.withColumn("_before", F.coalesce(F.sum("n_lines").over(before), F.lit(0)))
    return rep.select(
        "file", "list_order", (F.col("n_lines") > 0).alias("present"), "n_lines",
        F.when(F.col("n_lines") > 0, F.col("_before") + 1).cast("long").alias("first_ordinal"))


def log_missing_files(report: DataFrame) -> list[str]:
    """Log each listed file that has no lines and return their names."""
    missing = [r.file for r in report.where(~F.col("present"))
               .select("file").orderBy("file").collect()]
    for name in missing:
        log.warning("archive file %s is listed but missing; skipped", name)
    return missing


def read_listed_lines(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the listed, present files, numbered across files in list order."""
    listed = lines.join(manifest.select("file"), "file", "left_semi")
    return number_lines(listed, manifest, order_col="list_order")
