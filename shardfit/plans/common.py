"""Building blocks shared by the jobs: loading, sharded and global fits, evaluation."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.operators.evaluate import ranking_metrics, score
from shardfit.operators.fitting import (CellModel, GroupedRows, Problem, Tolerance, coefficient_frame, coefficient_rows,
                                        fit_cell_models, fit_groups, group_rows)
from shardfit.operators.ranking import shard_shuffled
from shardfit.session import table
from shardfit.sources.models import current_models
from shardfit.sources.observations import clean_observations


def load_clean(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Clean observation rows (optionally of one split), validated before deduplication."""
    return clean_observations(table(spark, data_dir, "observations"), table(spark, data_dir, "datasets"), split)


def load_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_models(table(spark, data_dir, "models"), table(spark, data_dir, "datasets"))


def as_arrays(coefs: DataFrame, keys: list[str], name: str = "coefs") -> DataFrame:
    """Long ``(keys, feature, coef)`` to one ``(keys, coefs array)`` row per model, in feature order."""
    packed = F.array_sort(F.collect_list(F.struct("feature", "coef")))
    return coefs.groupBy(*keys).agg(F.transform(packed, lambda s: s["coef"]).alias(name))


def average_coefficients(coefs: DataFrame, keys: list[str]) -> DataFrame:
    """Unweighted element-wise mean over the rows of each (keys, feature); zeros included."""
    return coefs.groupBy(*keys, "feature").agg((F.avg("coef") + F.lit(0.0)).alias("coef"))


def _penalty(spec, key_values: dict) -> float:
    if callable(spec):
        return float(spec(key_values))
    if isinstance(spec, str):
        return float(key_values[spec])
    return float(spec)


def fit_keyed(rows: DataFrame, keys: list[str], key_types: str, l2=0.0, l1=0.0, mean_loss: bool = False,
              centers: dict | None = None, extra: bool = False, max_iter: int = 100, tol: Tolerance = 1e-10) -> DataFrame:
    """Fit one model per key group; returns ``(keys, feature, coef)``.

    ``l2`` and ``l1`` are numbers, names of key columns holding the penalty,
    or functions of the group's key values.
    ``centers`` maps a key tuple to the vector the ridge term shrinks towards.
    """
    spark = rows.sparkSession
    gr = group_rows(rows, keys)
    try:
        probs = {}
        for g, key in enumerate(gr.groups):
            kv = dict(zip(keys, key))
            pen2 = _penalty(l2, kv)
            pen1 = _penalty(l1, kv)
            c = None if centers is None else centers.get(key if len(key) > 1 else key[0])
            if centers is not None and c is None:
                continue
            probs[g] = Problem(p=gr.widths[g], n=gr.sizes[g], l2=pen2, l1=pen1, mean_loss=mean_loss,
                               center=None if c is None else np.asarray(c, dtype=np.float64))
        fits = fit_groups(gr.rows, probs, max_iter=max_iter, tol=tol, partitions=gr.partitions)
        return coefficient_frame(spark, gr, fits, key_types, extra=extra)
    finally:
        gr.unpersist()


def fit_shared(rows: DataFrame, keys: list[str], models: Callable[[GroupedRows], list[CellModel]], key_types: str,
               extra: bool = False) -> DataFrame:
    """Fits models that share rows: ``(model key, feature, coef)``.

    ``keys`` cut the rows into cells, and ``models`` says which cells each model learns from.  Each row is cached once.
    """
    gr = group_rows(rows, keys)
    try:
        wanted = models(gr)
        return coefficient_rows(rows.sparkSession, list(zip([m.key for m in wanted], fit_cell_models(gr, wanted))), key_types, extra)
    finally:
        gr.unpersist()


def fit_sharded(train: DataFrame, k: int, l2: float = 0.0, l1: float = 0.0, id_col: str = "obs_id",
                keys: list[str] | None = None, key_types: str = "dataset_id bigint") -> DataFrame:
    """Per-shard fits on ``k`` seeded shuffled shards per key: ``(keys, shard, feature, coef)``."""
    keys = keys or ["dataset_id"]
    sh = shard_shuffled(train, keys, id_col, k)
    return fit_keyed(sh.select(*keys, "shard", "label", "features"), keys + ["shard"],
                     f"{key_types}, shard int", l2=l2, l1=l1)


def evaluate_models(test: DataFrame, coefs: DataFrame, keys: list[str], model_keys: list[str] | None = None,
                    with_accuracy: bool = True, bias: bool = False) -> DataFrame:
    """Scores ``test`` rows with long-form coefficients and reports ``n_test, [accuracy,] auc`` per model.

    ``keys`` join rows to models (e.g. ``dataset_id``); ``model_keys`` are
    extra model columns (e.g. ``model``) that fan each row out to several
    models.  With ``bias`` the last weight is an intercept on a constant 1.0.
    """
    model_keys = model_keys or []
    arr = as_arrays(coefs, keys + model_keys)
    if bias:
        arr = arr.select(*keys, *model_keys, F.slice("coefs", 1, F.size("coefs") - 1).alias("coefs"),
                         F.element_at("coefs", -1).alias("intercept"))
    scored = score(test, arr, keys, intercept="intercept" if bias else None)
    metrics = ranking_metrics(scored, keys + model_keys)
    return metrics if with_accuracy else metrics.drop("accuracy")
