"""Jobs over the model registry: validation, scoring, evaluation, loss derivatives."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.functions.columns import dot, logistic_loss, sigmoid, soft_threshold_array
from shardfit.operators import evaluate as ev
from shardfit.operators import kernels
from shardfit.operators.moments import logistic_moments
from shardfit.plans.common import load_clean, load_current_models
from shardfit.session import JobScope, table, work_dir
from shardfit.sources.models import check_models, valid_models
from shardfit.sources.sinks import publish, read_published


def model_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model with ``valid``, the first failing ``reason``, and ``is_current``."""
    return check_models(table(spark, data_dir, "models"), table(spark, data_dir, "datasets")).select(
        "model_id", "dataset_id", "valid", "reason", "is_current")


def soft_threshold(spark: SparkSession, data_dir: str, t: float = 0.2) -> DataFrame:
    """Every registered weight shrunk towards zero by ``t`` (exact zeros for ``|v| <= t``)."""
    m = table(spark, data_dir, "models")
    return m.select("model_id", soft_threshold_array(F.col("coefs"), t).alias("coefs"))


def average_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of the valid registered vectors per dataset and method (every model one vote)."""
    v = valid_models(table(spark, data_dir, "models"), table(spark, data_dir, "datasets"))
    long = v.select("dataset_id", "method", "model_id", F.posexplode("coefs").alias("pos", "c"))
    return (long.groupBy("dataset_id", "method", (F.col("pos") + 1).cast("int").alias("feature"))
            .agg((F.avg("c") + F.lit(0.0)).alias("coef"), F.countDistinct("model_id").alias("n_models")))


def _scored(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    rows = load_clean(spark, data_dir) if rows is None else rows
    cur = load_current_models(spark, data_dir)
    return ev.score(rows, cur, ["dataset_id"], intercept="intercept", out="margin")


def score_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("obs_id", "model_id", "margin")


def score_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("obs_id", "model_id", sigmoid(F.col("margin")).alias("probability"))


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ev.add_probability_and_class(_scored(spark, data_dir))
    return s.select("obs_id", "model_id", "predicted")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean test rows each current model classifies correctly."""
    s = _scored(spark, data_dir, load_clean(spark, data_dir, "test"))
    return ev.accuracy(s, ["dataset_id", "model_id"], score_col="margin").select(
        "dataset_id", "model_id", "n_test", "n_correct", "accuracy")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of each current model on its clean test rows (ties count one half)."""
    s = _scored(spark, data_dir, load_clean(spark, data_dir, "test"))
    return ev.roc_auc(s, ["dataset_id", "model_id"], score_col="margin")


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area from at most 1000 bins of consecutive scores, for very large test sets."""
    s = _scored(spark, data_dir, load_clean(spark, data_dir, "test"))
    return ev.roc_auc_binned(s, ["dataset_id", "model_id"], score_col="margin")


def score_with_active_models(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Score every clean row with its dataset's current model and publish the table by dataset.

    Rows of datasets without a current model are left out.  The table is
    written as a new published version partitioned by ``dataset_id``, so a
    rerun after a stop replaces it.
    """
    root = output_root or f"{work_dir(spark)}/tables"
    s = ev.add_probability_and_class(_scored(spark, data_dir))
    out = s.select("obs_id", "dataset_id", "model_id", "split", "label", "margin", "probability", "predicted")
    publish(out, root, "scored_observations", partition_by=["dataset_id"])
    back = read_published(spark, root, "scored_observations")
    return back.select("obs_id", F.col("dataset_id").cast("bigint").alias("dataset_id"), "model_id", "split",
                       "label", "margin", "probability", "predicted")


def model_registry_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and exact ROC area of every valid model, active or retired, on its dataset's test rows."""
    with JobScope(spark) as job:
        models = valid_models(table(spark, data_dir, "models"), table(spark, data_dir, "datasets"))
        test = load_clean(spark, data_dir, "test")
        s = ev.score(test, models.select("dataset_id", "model_id", "method", "status", "intercept", "coefs"),
                     ["dataset_id"], intercept="intercept", out="margin")
        keys = ["model_id", "dataset_id", "method", "status"]
        return job.finish(ev.ranking_metrics(s, keys, score_col="margin").select(*keys, "n_test", "accuracy", "auc"))


# ---------------------------------------------------------------------------
# Derivatives of the loss at each dataset's current model.
# ---------------------------------------------------------------------------


def _train_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    train = load_clean(spark, data_dir, "train")
    cur = load_current_models(spark, data_dir)
    return train.join(cur, "dataset_id")


def logistic_gradient(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """``sum (s(m) - y) x_j + lam b_j`` per dataset and feature at the current model (``m = x.b + c``).

    NumPy adds up the rows of each partition, so the shuffle carries O(p) numbers per partition.  Datasets
    with a current model but no training rows get ``lam * b_j``.
    """
    cur, ids, rows = _numbered_models(spark, data_dir)
    params = {i: (np.asarray(r.coefs, dtype=np.float64), float(r.intercept)) for i, r in enumerate(cur)}
    sums = logistic_moments(rows, params, hessian=False)
    out = [(r.dataset_id, r.model_id, j, float(g + lam * b)) for i, r in enumerate(cur)
           for j, (b, g) in enumerate(zip(params[i][0], sums[i].grad if i in sums else np.zeros(len(r.coefs))), start=1)]
    return spark.createDataFrame(out, "dataset_id bigint, model_id bigint, feature int, gradient double")


def _numbered_models(spark: SparkSession, data_dir: str):
    """The current models (a fixed-size table), their numbers, and the training rows with them."""
    cur = load_current_models(spark, data_dir).collect()
    ids = spark.createDataFrame([(r.dataset_id, i, r.model_id) for i, r in enumerate(cur)],
                                "dataset_id bigint, gid int, model_id bigint")
    return cur, ids, load_clean(spark, data_dir, "train").join(F.broadcast(ids), "dataset_id")


def logistic_hessian(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """Upper triangle of ``sum w x x' + lam I`` (``w = s(m)(1 - s(m))``) at each current model.

    Partial sums come from a NumPy kernel per partition (``mapInArrow``), so
    the shuffle carries O(p^2) numbers per partition whatever the row count.
    """
    cur, ids, train = _numbered_models(spark, data_dir)
    params = {i: (np.asarray(r.coefs, dtype=np.float64), float(r.intercept)) for i, r in enumerate(cur)}
    part = train.select("gid", "label", "features").mapInArrow(kernels.logistic_partials(params, True),
                                                               kernels.PARTIAL_SCHEMA)
    sums = part.groupBy("gid", "slot").agg(F.sum("value").alias("value"))
    # Slot numbers of the upper triangle of every model's Hessian (small: O(p^2) per model).
    cells = []
    for i, r in enumerate(cur):
        p = len(r.coefs)
        iu, ju = np.triu_indices(p)
        for k, (a, b) in enumerate(zip(iu, ju)):
            cells.append((i, int(2 + p + k), int(a) + 1, int(b) + 1))
    grid = spark.createDataFrame(cells, "gid int, slot int, i int, j int")
    out = grid.join(sums, ["gid", "slot"], "left").join(F.broadcast(ids), "gid")
    value = F.coalesce("value", F.lit(0.0)) + F.when(F.col("i") == F.col("j"), F.lit(lam)).otherwise(F.lit(0.0))
    return out.select("dataset_id", "model_id", "i", "j", value.alias("value"))


def penalized_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-loss, ridge and lasso objectives of each current model at its own ``lam`` (intercept unpenalised)."""
    rows = _train_with_model(spark, data_dir)
    m = dot("features", "coefs") + F.col("intercept")
    agg = rows.groupBy("dataset_id").agg(F.count("*").alias("n_rows"),
                                         F.sum(logistic_loss(m, F.col("label"))).alias("loss"))
    cur = load_current_models(spark, data_dir)
    sq = F.aggregate("coefs", F.lit(0.0), lambda a, v: a + v * v)
    l1 = F.aggregate("coefs", F.lit(0.0), lambda a, v: a + F.abs(v))
    out = cur.join(agg, "dataset_id", "left")
    loss = F.coalesce("loss", F.lit(0.0))
    return out.select("dataset_id", "model_id", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                      loss.alias("loss"), (loss + F.col("lam") / 2 * sq).alias("ridge_objective"),
                      (loss + F.col("lam") * l1).alias("lasso_objective"))
