"""Stages that keep some of the documents, on made-up texts."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from shardfit.llm.queries import keep_one_of_each_class


def _documents(spark):
    text = lambda i: " ".join(f"w{i * 31 + k}" for k in range(40))
    rows = [(i, text(i % 30)) for i in range(40)] + [(None, text(1)), (None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_one_of_each_class_stays_and_texts_are_not_shuffled(spark, capsys):
    kept = keep_one_of_each_class(spark, _documents(spark), "")
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == list(range(30))
    assert kept.where("doc_id is null").count() == 2
    capsys.readouterr()
    kept.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_repeated_ids_keep_one_row(spark):
    docs = _documents(spark)
    again = docs.where("doc_id < 3").withColumn("text", F.concat("text", F.lit(" again")))
    kept = keep_one_of_each_class(spark, docs.unionByName(again), "")
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == list(range(30))


def sizes(batches):
    for b in batches:
        yield pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"])


def test_stages_get_texts_in_small_batches(spark, out_dir, monkeypatch):
    spark.range(400).select(F.repeat(F.lit("word "), 10_000).alias("text")).coalesce(1).write.parquet(out_dir + "/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, _: docs.mapInArrow(sizes, "size long"))])
    found = [r.size for r in corpus_pipeline.run(spark, out_dir).collect()]
    assert sum(found) >= 400 * 50_000 and max(found) < 2 * corpus_pipeline.BATCH_BYTES
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING, None) is None


def test_a_stage_on_its_own_gets_texts_in_small_batches(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 10_000).alias("text"), F.lit("web").alias("source")).coalesce(1)
    try:
        mixed = dict(corpus_pipeline.STAGES)["mixing"](spark, docs, "")
        assert max(r.size for r in mixed.select("text").mapInArrow(sizes, "size long").collect()) < 2 * corpus_pipeline.BATCH_BYTES
    finally:
        spark.conf.unset(corpus_pipeline.BATCH_SETTING)
