import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from burstscope.llm.common import ROW, placed, staged


def test_row_numbers_do_not_depend_on_the_number_of_tasks(spark, docs):
    found = []
    for slots in ("1", "64"):
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", slots)
        found.append(sorted(map(str, placed(docs).select(ROW, "doc_id", F.md5("text")).collect())))
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert found[0] == found[1] and len({r.split(",")[0] for r in found[0]}) == docs.count()


def test_stages_keep_their_rows_when_slots_are_added(spark, docs, monkeypatch, tmp_path):
    """The documents are read again with other splits after the decisions are made."""
    def decided(find):
        def found(*args):
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
            decisions = staged(find(*args), "decisions")
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", "64")
            return decisions
        return found

    for name in ("drop_exact_copies", "drop_near_copies"):
        stage = getattr(corpus_pipeline, name)
        expected = sorted(map(str, stage(spark, docs, "").collect()))
        with monkeypatch.context() as m:
            for find in ("find_copies", "find_near_copies"):
                m.setattr(corpus_pipeline, find, decided(getattr(corpus_pipeline, find)))
            assert sorted(map(str, stage(spark, docs, "").collect())) == expected
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


@pytest.mark.parametrize("name", [n for n, _ in corpus_pipeline.STAGES])
def test_stages_on_no_documents(spark, docs, no_docs, tmp_path, name):
    folder = str(tmp_path)
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i == 5)) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    assert dict(corpus_pipeline.STAGES)[name](spark, no_docs, folder).isEmpty()


def test_every_stage_on_odd_rows(spark, docs, tmp_path):
    folder = str(tmp_path)
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    # made-up marks
    spark.createDataFrame([(i, 1, int(i == 5)) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    table = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        before = table
        stage(spark, before, folder).write.parquet(os.path.join(folder, name))
        table = spark.read.parquet(os.path.join(folder, name))
        counts.append(table.count())
        if name != "packing":
            assert table.dtypes == before.dtypes
        if name in ("toxicity", "exact dedup", "near dedup"):
            assert table.exceptAll(before).isEmpty()
    assert counts[0] >= counts[1] > counts[2] > 50
    assert table.columns[:5] == ["doc_id", "piece", "start", "length", "ids_crc32"]
