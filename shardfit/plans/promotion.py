"""Retraining models and promoting those that beat the current ones in the registry."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.plans.common import as_arrays, average_coefficients, evaluate_models, load_clean
from shardfit.plans.fits import shard_fits
from shardfit.operators.evaluate import roc_auc, score
from shardfit.session import JobScope, run_id, table, work_dir
from shardfit.sources.models import current_models
from shardfit.sources.observations import test_rows, training_rows
from shardfit.sources.sinks import publish_next, published_versions, read_published

REGISTRY = "models"
LEAST_GAIN = 1e-4


def retrain_and_promote(spark: SparkSession, data_dir: str, registry_root: str | None = None, k: int = 10,
                        lam: float = 1.0) -> DataFrame:
    """Retrains each dataset's sharded ridge model and promotes it where it ranks held-out rows better.

    The registry is the published table ``models`` below ``registry_root``; before its first version, and by
    default, it is the input table ``models``, which is never changed.  A new model is promoted if its dataset has
    no current model, or if its exact ROC area on the clean test rows is higher by more than ``LEAST_GAIN``.  It becomes active under
    an unused id, and the other models of its dataset retire.

    The next version of the registry is published only if no other run has published one meanwhile.  A run that
    stops before that changes nothing.  One repeated after it finds its own models as current ones, which
    the same models don't beat, so nothing is promoted twice.
    Output: ``dataset_id, current_model_id, n_test, auc_current, auc_new, promoted``.
    """
    root = registry_root or f"{work_dir(spark)}/registry-{run_id()}"
    version = len(published_versions(spark, root, REGISTRY))
    models = read_published(spark, root, REGISTRY) if version else table(spark, data_dir, "models")
    with JobScope(spark) as job:
        clean = job.keep(load_clean(spark, data_dir))
        new = average_coefficients(shard_fits(training_rows(clean), k, lam, ("ridge",)), ["dataset_id"])
        current = current_models(models, table(spark, data_dir, "datasets"))
        auc_new = evaluate_models(test_rows(clean), new, ["dataset_id"], with_accuracy=False)
        auc_current = roc_auc(score(test_rows(clean), current, ["dataset_id"], intercept="intercept"), ["dataset_id"])
        better = F.col("current_model_id").isNull() | (F.col("auc_new") > F.col("auc_current") + LEAST_GAIN)
        result = job.finish(
            auc_new.withColumnRenamed("auc", "auc_new")
            .join(current.select("dataset_id", F.col("model_id").alias("current_model_id")), "dataset_id", "left")
            .join(auc_current.select("dataset_id", F.col("auc").alias("auc_current")), "dataset_id", "left")
            .select("dataset_id", "current_model_id", "n_test", "auc_current", "auc_new",
                    F.coalesce(better, F.lit(False)).alias("promoted")))

    promoted = [r.dataset_id for r in result.where("promoted").orderBy("dataset_id").collect()]  # one a dataset at most
    if promoted or not version:
        unused = (models.agg(F.max("model_id")).first()[0] or 0) + 1
        ids = spark.createDataFrame([(unused + i, d) for i, d in enumerate(promoted)], "model_id long, dataset_id long")
        added = (as_arrays(new, ["dataset_id"]).join(F.broadcast(ids), "dataset_id")
                 .select("model_id", "dataset_id", F.lit("ridge_sharded").alias("method"), F.lit(lam).alias("lam"), F.lit(k).alias("shards"),
                         F.lit(None).cast("double").alias("intercept"), "coefs", F.lit("active").alias("status"),
                         F.lit(datetime.now(timezone.utc)).alias("trained_at")))
        kept = models.withColumn("status", F.when(F.col("dataset_id").isin(promoted), "retired").otherwise(F.col("status")))
        publish_next(kept.unionByName(added, allowMissingColumns=True), root, REGISTRY, version)
    return result
