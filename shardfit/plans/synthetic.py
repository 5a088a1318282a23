"""Stand-in tables keyed by real ids, and fits over a single table of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.operators.fitting import coefficient_frame, descend_groups, group_rows
from shardfit.operators.mixture import MixtureData, fit_mixtures
from shardfit.operators.ranking import shard_contiguous as _contiguous
from shardfit.plans.common import average_coefficients, fit_keyed
from shardfit.session import table
from shardfit.sources import synthetic as syn
from shardfit.sources.measurements import dedupe_readings


def synth_normal_features(spark: SparkSession, data_dir: str, p: int = 5) -> DataFrame:
    """``p`` keyed standard normal features per distinct observation id."""
    return syn.normal_features(table(spark, data_dir, "observations"), "obs_id", p)


def synth_noise(spark: SparkSession, data_dir: str, p: int = 5) -> DataFrame:
    """Keyed uniform features and an independent fair-coin label per distinct observation id."""
    return syn.noise_rows(table(spark, data_dir, "observations"), "obs_id", p)


def synth_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyed draw from the three-component mixture per distinct reading id."""
    return syn.mixture_sample(dedupe_readings(table(spark, data_dir, "measurements")), "reading_id")


def sharded_fit_contiguous(rows: DataFrame, k: int, lam: float, penalty: str = "l2", id_col: str = "obs_id"
                           ) -> DataFrame:
    """One table cut in id order into ``k`` contiguous shards, a fit per shard, the unweighted mean.

    ``rows`` has ``id_col``, ``label`` and ``features``.  Output: ``feature, coef``.
    """
    keyed = rows.withColumn("_all", F.lit(0))
    sh = _contiguous(keyed, ["_all"], id_col, k)
    per_shard = fit_keyed(sh.select("_all", "shard", "label", "features"), ["_all", "shard"], "_all int, shard int",
                          l2=lam if penalty == "l2" else 0.0, l1=lam if penalty == "l1" else 0.0)
    return average_coefficients(per_shard, ["_all"]).select("feature", "coef")


def descend_table(rows: DataFrame, **kw) -> DataFrame:
    """Decaying-step gradient descent over one table: ``feature, coef, iterations, converged``."""
    spark = rows.sparkSession
    gr = group_rows(rows.withColumn("_all", F.lit(0)), ["_all"], keep=("obs_id",))
    try:
        fits = descend_groups(gr, **kw)
        return coefficient_frame(spark, gr, fits, "_all int", extra=True).drop("_all")
    finally:
        gr.unpersist()


def mixture_table(values: DataFrame, value: str = "value") -> DataFrame:
    """Three-component EM over one column treated as one series: ``component, weight, mean, stddev, iterations, status``."""
    spark = values.sparkSession
    data = MixtureData(values.select(F.lit(0).alias("_all"), F.col(value).alias("value")), ["_all"])
    try:
        fits = fit_mixtures(data)
    finally:
        data.unpersist()
    rows = []
    for f in fits.values():
        for i in range(3):
            ok = f.weights is not None
            rows.append((i + 1, float(f.weights[i]) if ok else None, float(f.means[i]) if ok else None,
                         float(f.stddevs[i]) if ok else None, int(f.iterations), f.status))
    return spark.createDataFrame(rows, "component int, weight double, mean double, stddev double, iterations int, "
                                       "status string")
