"""ROC area, scoring and thresholding on small made-up rows, checked by brute force."""

import numpy as np
import pandas as pd
import pytest

from shardfit.functions.columns import logistic_loss, predicted_class, sigmoid, soft_threshold
from shardfit.operators.evaluate import roc_auc, roc_auc_binned


def _pairwise_auc(s, y):
    pos, neg = s[y == 1], s[y == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    gt = (pos[:, None] > neg[None, :]).sum()
    eq = (pos[:, None] == neg[None, :]).sum()
    return (gt + 0.5 * eq) / (len(pos) * len(neg))


def _frame(spark, keys, scores, labels):
    return spark.createDataFrame(pd.DataFrame({"k": keys, "score": scores, "label": labels}))


def test_exact_auc_matches_pairwise_count_with_ties(spark):
    rng = np.random.default_rng(3)
    n = 3000
    keys = rng.integers(0, 3, n)
    scores = np.round(rng.normal(size=n), 1)          # many ties
    labels = (rng.random(n) < 1 / (1 + np.exp(-scores))).astype(float)
    got = roc_auc(_frame(spark, keys, scores, labels), ["k"]).toPandas().set_index("k")
    for k in range(3):
        sel = keys == k
        assert got.loc[k, "auc"] == pytest.approx(_pairwise_auc(scores[sel], labels[sel]), abs=1e-12)
        assert got.loc[k, "n_test"] == sel.sum() and got.loc[k, "n_pos"] == labels[sel].sum()


def test_auc_all_tied_is_half_and_single_class_is_null(spark):
    df = _frame(spark, [0] * 4 + [1] * 3, [2.0] * 4 + [0.3, 0.1, 0.2], [1.0, 0.0, 1.0, 0.0, 1.0, 1.0, 1.0])
    got = roc_auc(df, ["k"]).toPandas().set_index("k")
    assert got.loc[0, "auc"] == 0.5
    assert pd.isna(got.loc[1, "auc"])


def test_binned_auc_is_exact_when_small_and_within_bound_when_large(spark):
    rng = np.random.default_rng(5)
    small = rng.normal(size=600)
    ys = (rng.random(600) < 0.4).astype(float)
    big = rng.normal(size=20000)
    yb = (rng.random(20000) < 1 / (1 + np.exp(-2 * big))).astype(float)
    df = _frame(spark, [0] * 600 + [1] * 20000, np.concatenate([small, big]), np.concatenate([ys, yb]))
    got = roc_auc_binned(df, ["k"]).toPandas().set_index("k")
    assert got.loc[0, "auc"] == pytest.approx(_pairwise_auc(small, ys), abs=1e-12)
    exact = _pairwise_auc(big, yb)
    bound = 20000 / (1000 * min(yb.sum(), 20000 - yb.sum())) + 1e-9
    assert abs(got.loc[1, "auc"] - exact) <= bound


def test_margin_rules_and_extreme_margins(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1000.0, 0.0), (-1000.0, 1.0), (1e-300, 0.0)], "m double, y double")
    from pyspark.sql import functions as F
    r = df.select(predicted_class(F.col("m")).alias("c"), sigmoid(F.col("m")).alias("p"),
                  logistic_loss(F.col("m"), F.col("y")).alias("l")).toPandas()
    assert list(r.c) == [0.0, 1.0, 0.0, 1.0]
    assert np.all(np.isfinite(r.l)) and np.all((r.p >= 0) & (r.p <= 1))
    assert r.l[1] == pytest.approx(1000.0) and r.l[2] == pytest.approx(1000.0)


def test_soft_threshold_gives_exact_positive_zero(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(0.2,), (-0.2,), (-0.1,), (0.5,), (-0.7,)], "v double")
    r = df.select(soft_threshold(F.col("v"), 0.2).alias("s")).toPandas().s.to_numpy()
    assert np.allclose(r, [0.0, 0.0, 0.0, 0.3, -0.5])
    assert not np.signbit(r[:3]).any()
