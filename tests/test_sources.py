"""Parsers, validation and table laws, on made-up lines and on the odd copy of the tables."""

import os

import numpy as np
import pytest

from shardfit.plans import exports
from shardfit.session import table
from shardfit.sources import text_formats as tf

DS_SCHEMA = "dataset_id bigint, name string, layout string, n_features int"


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([(1, "a", "dense", 3), (2, "b", "sparse", 5)], DS_SCHEMA)


def test_csv_lines(spark, registry):
    # Made-up export lines covering the accepted and rejected forms.
    lines = [
        (1, 1, "exports/a/train-00000.csv", 1, "label,x1,x2,x3"),
        (2, 1, "exports/a/train-00000.csv", 2, "1,0.5,0,-1.25\r"),
        (3, 1, "exports/a/train-00000.csv", 3, "0.0, 2e-3 ,1.,.5"),
        (4, 1, "exports/a/test-00000.csv", 1, "2,1,2,3"),
        (5, 1, "exports/a/test-00000.csv", 2, "1,1,,3"),
        (6, 1, "exports/a/test-00000.csv", 3, "1,1,NaN,3"),
        (7, 1, "exports/a/test-00000.csv", 4, "1,1,2"),
        (8, 1, "exports/a/test-00000.csv", 5, ""),
        (9, 1, "exports/a/test-00000.csv", 6, "1,1,inf,3"),
        (10, 1, "exports/a/test-00000.csv", 7, "1,0.5,0,-1.25"),
        (11, 9, "exports/z/test-00000.csv", 1, "1,1,2,3"),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, dataset_id bigint, file_name string, line_no bigint, line string")
    good = {r.line_id: r for r in tf.read_labeled_csv(df, registry).collect()}
    bad = {r.line_id: r.reason for r in tf.csv_quarantine(df, registry).collect()}
    assert set(good) == {2, 3, 10}
    assert good[2].features == [0.5, 0.0, -1.25] and good[2].split == "train" and good[2].label == 1.0
    assert good[3].features == [0.002, 1.0, 0.5] and good[3].label == 0.0
    assert bad == {4: "label", 5: "bad_value", 6: "bad_value", 7: "width", 9: "bad_value", 11: "unknown_dataset"}


def test_libsvm_lines(spark, registry):
    # Made-up LIBSVM lines covering separators, comments and every rejection rule.
    lines = [
        (1, 2, "svm/b/train-00000.svm", 1, "1 1:0.5 3:-1.25"),
        (2, 2, "svm/b/train-00000.svm", 2, "+1\t2:2.0  5:1e-2 # note"),
        (3, 2, "svm/b/train-00000.svm", 3, "0 "),
        (4, 2, "svm/b/test-00000.svm", 1, "-1 1:1"),
        (5, 2, "svm/b/test-00000.svm", 2, "1 3:1 2:1"),
        (6, 2, "svm/b/test-00000.svm", 3, "1 2:1 2:1"),
        (7, 2, "svm/b/test-00000.svm", 4, "1 0:1"),
        (8, 2, "svm/b/test-00000.svm", 5, "1 6:1"),
        (9, 2, "svm/b/test-00000.svm", 6, "1 1:nan"),
        (10, 2, "svm/b/test-00000.svm", 7, "# only a comment"),
        (11, 2, "svm/b/test-00000.svm", 8, "1 1:0"),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, dataset_id bigint, file_name string, line_no bigint, line string")
    good = {r.line_id: r for r in tf.read_libsvm(df, registry).collect()}
    bad = {r.line_id: r.reason for r in tf.libsvm_quarantine(df, registry).collect()}
    assert set(good) == {1, 2, 3, 11}
    assert good[2].indices == [2, 5] and good[2].values == [2.0, 0.01] and good[2].label == 1.0
    assert good[3].indices == [] and good[11].values == [0.0]
    assert bad == {4: "label", 5: "order", 6: "order", 7: "index", 8: "index", 9: "value"}


def test_dedupe_is_idempotent(spark, sf0001):
    from shardfit.sources.observations import dedupe_observations
    once = dedupe_observations(table(spark, sf0001, "observations"))
    twice = dedupe_observations(once)
    assert once.count() == twice.count() == once.select("obs_id").distinct().count()


def test_contiguous_shard_sizes(spark):
    from shardfit.operators.ranking import shard_contiguous
    rows = spark.createDataFrame([(1, i) for i in range(10)] + [(2, i) for i in range(2)], "k int, id long")
    r = shard_contiguous(rows, ["k"], "id", 3).toPandas()
    assert sorted(r[r.k == 1].groupby("shard").size().tolist()) == [3, 3, 4]
    assert list(r[r.k == 1].sort_values("id").shard) == [0, 0, 0, 1, 1, 1, 2, 2, 2, 2]
    assert (r.k == 2).sum() == 0


def test_libsvm_shape_uses_declared_width(spark, sf001):
    s = exports.libsvm_shape(spark, sf001).toPandas()
    assert (s.max_index <= s.declared_width).all() and (s.n_train + s.n_test == s.n_rows).all()


def test_keyed_draws_below_a_share(spark):
    from shardfit.functions.columns import keyed_below, keyed_uniform

    ids = spark.range(3000)
    for share in (0.0, 0.1, 0.25, 1.0):
        assert ids.where(keyed_below(7, "id", share) != (keyed_uniform(7, "id") < share)).count() == 0
