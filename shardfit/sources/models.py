"""The registry of coefficient vectors: validation and the current model.

The registry is a fixed-size table (a few rows per dataset that do not grow
with the data), so every join against it is a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardfit.sources.observations import dense_datasets


def check_models(models: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per model with ``valid``, ``reason`` and ``is_current``.

    ``reason`` is the first failing check: ``unknown_dataset``, ``width``
    (a stored trailing bias is not guessed) or ``bad_value``.  The current
    model of a dataset is its latest valid active model (ties to the larger id).
    """
    dense = dense_datasets(datasets).withColumnRenamed("dataset_id", "_ds")
    m = models.join(dense, models.dataset_id == dense._ds, "left")
    bad = F.exists("coefs", lambda v: v.isNull() | F.isnan(v)) | (
        F.col("intercept").isNotNull() & F.isnan("intercept"))
    reason = (F.when(F.col("_ds").isNull(), "unknown_dataset")
              .when(F.size("coefs") != F.col("n_features"), "width")
              .when(bad, "bad_value"))
    m = m.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    eligible = F.col("valid") & (F.col("status") == "active")
    w = Window.partitionBy("dataset_id").orderBy(eligible.desc(), F.col("trained_at").desc(), F.col("model_id").desc())
    m = m.withColumn("is_current", eligible & (F.row_number().over(w) == 1))
    return m.select("model_id", "dataset_id", "valid", "reason", "is_current", "method", "status", "lam",
                    "shards", "intercept", "coefs", "trained_at", "n_features")


def valid_models(models: DataFrame, datasets: DataFrame) -> DataFrame:
    """Valid models with ``intercept`` defaulted to 0."""
    return (check_models(models, datasets).filter("valid")
            .select("model_id", "dataset_id", "method", "status", "lam", "shards",
                    F.coalesce("intercept", F.lit(0.0)).alias("intercept"), "coefs", "is_current"))


def current_models(models: DataFrame, datasets: DataFrame) -> DataFrame:
    """``(dataset_id, model_id, lam, intercept, coefs)`` of each dataset's current model."""
    return F.broadcast(valid_models(models, datasets).filter("is_current")
                       .select("dataset_id", "model_id", "lam", "intercept", "coefs"))
