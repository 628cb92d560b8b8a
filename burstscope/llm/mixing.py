"""Mixing of sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstscope.llm.common import ROW, numbered, read_documents, running_total, staged

#: Rows that one task sorts at most, about.
BLOCK_ROWS = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_passes: int) -> DataFrame:
    """Words to take per source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source.  Sources by code point, null last, get
    ``weights`` in turn and share ``budget`` times all words.  No target
    exceeds ``max_passes`` times the source; what is over goes to the others by
    weight.  With sources by the level at which they run out, that is one
    running sum: the first source which lasts sets the level for all after it.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          (F.row_number().over(in_order) - 1) % len(weights) + 1)
    every = Window.partitionBy()
    by_level = Window.orderBy("runs_out", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    table = (sizes.withColumn("weight", weight)
             .withColumn("most", F.col("source_size") * float(max_passes))
             .withColumn("runs_out", F.col("most") / F.col("weight"))
             .withColumn("total", F.sum("source_size").over(every) * float(budget))
             .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                         / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
             .withColumn("lasts", F.col("runs_out") > F.col("level"))
             .withColumn("level", F.min(F.when(F.col("lasts"), F.struct("runs_out", "level"))).over(every)["level"]))
    return table.select("source", "source_size", F.coalesce(
        F.least("most", F.col("level") * F.col("weight")), "most").alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0), budget: float = 1.5,
                max_passes: int = 2, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The mix and the sizes that it was made from.

    Documents queue up in their source, shuffled anew in each pass.  The
    virtual finish time of one is the running total of its source's words
    divided by the source's target, so all sources reach their targets at time
    1 however unequal they are.  Queued documents are sorted by that time over
    all sources and the mix ends at the total budget; the document that a
    source is just serving then is cut there.

    Returns ``(mix, sizes)``.  ``mix`` has ``ROW``, ``pass``, ``words`` (taken
    from the start of the text) and ``position`` (words of the mix before it).
    ``sizes`` has ``ROW``, ``doc_id``, ``source``, ``size`` in words,
    ``source_size`` and ``target``, one row per row of ``docs``.  Null, empty
    and blank texts have no words and are not in the mix; documents without a
    source form one source.  Reruns over one table agree.
    """
    if max_passes < budget:
        raise ValueError("the budget needs more passes")
    sized = staged(numbered(docs).select(
        ROW, "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")),
        "sizes")
    targets = staged(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, budget, max_passes), "targets")
    blocks = max(1024, sized.count() // BLOCK_ROWS)
    sizes = sized.join(targets.withColumnRenamed("source", "its_source"),
                       F.col("source").eqNullSafe(F.col("its_source")), "left").drop("its_source")

    # A null source gets a queue that no name can have.
    queue = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("queue")
    queued = (sizes.filter("size > 0").select(ROW, queue, "size", "source_size", "target",
                                              F.explode(F.array(*map(F.lit, range(max_passes)))).alias("pass"))
              .withColumn("draw", F.shiftrightunsigned(F.xxhash64(ROW, "pass", F.lit(seed)), 1)))
    queued = running_total(queued, ["queue", "pass"], F.floor(F.col("draw") / (2 ** 63 // blocks)),
                           ["draw", ROW], F.col("size"), "served")
    start = F.col("pass") * F.col("source_size") + F.col("served")
    served = staged(queued.withColumn("start", start)
                    .withColumn("words", F.least("size", F.round("target").cast("long") - F.col("start")))
                    .filter("words > 0")
                    .select(ROW, "pass", "words",
                            ((F.col("start") + F.col("words")) / F.col("target")).alias("finish")), "served")
    total = targets.agg(F.sum(F.round("target").cast("long"))).scalar()
    mix = running_total(served.withColumn("all", F.lit(0)), ["all"],
                        F.floor(F.col("finish") * blocks), ["finish", ROW, "pass"], F.col("words"), "position")
    mix = mix.withColumn("total", total).filter("position < total").select(
        ROW, "pass", F.least("words", F.col("total") - F.col("position")).alias("words"), "position")
    return mix, sizes


def mixing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the words that the mix takes from it over all passes."""
    mix, sizes = mix_sources(read_documents(spark, base_dir))
    taken = mix.groupBy(ROW).agg(F.sum("words").alias("taken"))
    return sizes.join(taken, ROW, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
