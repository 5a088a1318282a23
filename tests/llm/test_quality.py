"""Quality classifier: held-out accuracy and odd rows."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shardfit.llm.quality import co_train, score_quality, text_features, train_quality


def test_accuracy_on_labels_it_has_not_seen(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    model = train_quality(docs, labels.where("doc_id % 2 = 0"))
    got = score_quality(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert got.kept[got.quality == 1].mean() > 0.98 and got.kept[got.quality == 0].mean() < 0.2
    kept = score_quality(docs, model, keep_columns=True)
    assert kept.columns == docs.columns and kept.count() == score_quality(docs, model).where("kept").count()


def test_odd_rows(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = train_quality(docs, spark.read.parquet(os.path.join(sf001, "labels.parquet")))
    rows = [(None, None, None, None, None), (1, "", "x", "en", 0), (1, "", "x", "en", 0), (2, "word " * 300_000, None, "??", -5)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    got = score_quality(odd, model).collect()
    assert len(got) == 4 and all(np.isfinite(r.probability) for r in got)
    assert score_quality(odd.limit(0), model).count() == 0


def test_one_sided_labels_raise(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    with pytest.raises(ValueError, match="good and bad"):
        train_quality(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))


def test_wrong_labels_hardly_move_the_threshold():
    # Features and labels are made up; a twentieth of the bad rows is labelled good on purpose.
    rng = np.random.default_rng(3)
    truth = (rng.random(4000) < 0.85).astype(float)
    text = rng.normal(size=(4000, 10)) + 3 * truth[:, None] * (np.arange(10) < 3)
    labels = np.where((truth == 0) & (rng.random(4000) < 0.05), 1.0, truth)
    model = co_train(text, ["x"] * 4000, ["en"] * 4000, [100] * 4000, labels)
    about = np.column_stack([np.full(4000, model.rates["source"]["x"]), np.full(4000, model.rates["lang"]["en"]),
                             np.full(4000, np.log1p(100)), np.full(4000, np.log1p(100) ** 2), np.zeros(4000)])
    kept = model.probability(text, about) >= model.threshold
    assert kept[truth == 1].mean() > 0.98 and kept[truth == 0].mean() < 0.1


def test_labels_are_learned_from_however_many_documents_have_none(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    without_id = docs.withColumn("doc_id", F.lit(None).cast("long"))
    model = train_quality(docs.unionByName(without_id), labels, sample=10)
    got = score_quality(docs, model).join(labels, "doc_id").toPandas()
    assert got.kept[got.quality == 1].mean() > 0.98 and got.kept[got.quality == 0].mean() < 0.2


def test_empty_tables_and_clashing_names(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).withColumns({"quality": F.lit("x"), "x": F.lit(1)})
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    none = docs.limit(0)
    assert score_quality(none, train_quality(none, labels), keep_columns=True).count() == 0
    kept = score_quality(docs, train_quality(docs, labels), keep_columns=True)
    assert kept.columns == docs.columns and 700 < kept.count() < docs.count()


def test_words_alone_can_tell_quality():
    # Texts and labels are made up: equal figures, other words.
    rng = np.random.default_rng(6)
    good = (rng.random(1500) < 0.7).astype(float)
    vocabulary = [[a + b for a in "bdfg" for b in c] for c in ("aeio", "uyaw")]
    texts = [" ".join(rng.choice(vocabulary[int(g)], 60)) for g in good]
    x = text_features(pa.array(texts))
    learn = np.where(np.arange(1500) < 1000, good, np.nan)
    model = co_train(x, ["s"] * 1500, ["en"] * 1500, [180] * 1500, learn)
    p = x[1000:] @ model.text[:-1] + model.text[-1]
    assert ((p > 0) == (good[1000:] == 1)).mean() > 0.97
