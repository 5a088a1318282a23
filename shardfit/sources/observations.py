"""Labelled dense rows: deduplication, validation and the clean table.

Every fit and scoring job reads the clean table built here, so validity is
decided in exactly one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.functions.columns import keyed_uniform, trim_ws

OBS_COLUMNS = ["obs_id", "dataset_id", "split", "label", "features", "observed_at", "loaded_at"]

# Reasons a delivered row is rejected, in the order they are checked.
REJECT_REASONS = ["unknown_dataset", "label", "features_null", "width", "bad_value", "split"]


def dense_datasets(datasets: DataFrame) -> DataFrame:
    """``(dataset_id, n_features)`` of dense datasets.

    The dataset registry is a fixed-size table (one row per dataset, it does
    not grow with the data), so joining it by broadcast is always safe.
    """
    return F.broadcast(datasets.filter(F.col("layout") == "dense").select("dataset_id", "n_features"))


def sparse_datasets(datasets: DataFrame) -> DataFrame:
    return F.broadcast(datasets.filter(F.col("layout") == "sparse").select("dataset_id", "n_features"))


def dedupe_observations(observations: DataFrame) -> DataFrame:
    """One row per ``obs_id``; repeated deliveries are identical copies.

    Planned as an aggregate on ``obs_id`` with a map-side partial step, so a
    row delivered many times collapses inside each task before the shuffle.
    """
    return observations.dropDuplicates(["obs_id"]).select(*OBS_COLUMNS)


def with_validation(observations: DataFrame, datasets: DataFrame) -> DataFrame:
    """Deduplicated rows with ``reason`` (NULL when valid) and normalised ``split``."""
    rows = dedupe_observations(observations)
    dense = dense_datasets(datasets).withColumnRenamed("dataset_id", "_ds")
    rows = rows.join(dense, rows.dataset_id == dense._ds, "left")
    norm_split = F.lower(trim_ws(F.col("split")))
    bad_element = F.exists("features", lambda v: v.isNull() | F.isnan(v))
    reason = (
        F.when(F.col("_ds").isNull(), "unknown_dataset")
        .when(F.col("label").isNull() | ~F.col("label").isin(0.0, 1.0), "label")
        .when(F.col("features").isNull(), "features_null")
        .when(F.size("features") != F.col("n_features"), "width")
        .when(bad_element, "bad_value")
        .when(norm_split.isNull() | ~norm_split.isin("train", "test"), "split")
    )
    return rows.select(
        "obs_id", "dataset_id", norm_split.alias("norm_split"), "split", "label", "features",
        "observed_at", "loaded_at", "n_features", reason.alias("reason"),
    )


def clean_observations(observations: DataFrame, datasets: DataFrame, split: str | None = None) -> DataFrame:
    """Valid rows, ``split`` normalised to ``train``/``test``, features untouched.

    Every rule depends only on the row and its dataset, and repeated
    deliveries are identical, so rows are validated (and, with ``split``,
    restricted to one split) *before* deduplication: the deduplicating
    shuffle then carries only the rows the job keeps.
    """
    dense = dense_datasets(datasets)
    rows = observations.join(dense, "dataset_id")
    norm_split = F.lower(trim_ws(F.col("split")))
    bad_element = F.exists("features", lambda v: v.isNull() | F.isnan(v))
    valid = (F.col("label").isin(0.0, 1.0) & F.col("features").isNotNull()
             & (F.size("features") == F.col("n_features")) & ~bad_element & norm_split.isin("train", "test"))
    if split is not None:
        valid = valid & (norm_split == split)
    kept = rows.filter(F.coalesce(valid, F.lit(False))).withColumn("split", norm_split)
    return dedupe_observations(kept)


def observation_rejects(observations: DataFrame, datasets: DataFrame) -> DataFrame:
    """Invalid rows with the first rule they break."""
    v = with_validation(observations, datasets).filter(F.col("reason").isNotNull())
    return v.select("obs_id", "dataset_id", "reason")


def training_rows(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("split") == "train")


def test_rows(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("split") == "test")


def random_split(clean: DataFrame, seed: int = 11, train_share: float = 0.6, key: str = "obs_id") -> DataFrame:
    """Adds ``part``: ``train`` when the keyed uniform of the row is below ``train_share``."""
    return clean.withColumn(
        "part", F.when(keyed_uniform(seed, key) < F.lit(train_share), "train").otherwise("test"))


def fit_scaler(train: DataFrame) -> DataFrame:
    """``(dataset_id, means, stddevs)``: each feature's mean and population deviation over the given rows.

    A feature whose values are all equal has deviation 0 exactly.
    """
    moments = (train.select("dataset_id", F.posexplode("features").alias("pos", "x")).groupBy("dataset_id", "pos")
               .agg(F.avg("x").alias("mean"), F.when(F.min("x") == F.max("x"), 0.0).otherwise(F.stddev_pop("x")).alias("stddev")))
    packed = F.array_sort(F.collect_list(F.struct("pos", "mean", "stddev")))
    return moments.groupBy("dataset_id").agg(packed.alias("_m")).select(
        "dataset_id", F.transform("_m", lambda m: m["mean"]).alias("means"), F.transform("_m", lambda m: m["stddev"]).alias("stddevs"))


def standardize(rows: DataFrame, scaler: DataFrame) -> DataFrame:
    """``features`` centred and scaled by a scaler; a feature without deviation becomes 0.0.

    The scaler has one row a dataset, so it is broadcast.  Rows of datasets that it doesn't know are left out.
    """
    centred = F.zip_with("features", "means", lambda x, m: x - m)
    scaled = F.zip_with(centred, "stddevs", lambda x, s: F.when(s > 0, x / s).otherwise(0.0))
    return rows.join(F.broadcast(scaler), "dataset_id").withColumn("features", scaled).drop("means", "stddevs")


def append_bias(df: DataFrame, features: str = "features") -> DataFrame:
    """Adds a trailing 1.0 to the feature array (a penalised bias weight)."""
    return df.withColumn(features, F.array_append(F.col(features), F.lit(1.0)))


def majority_sign_label(df: DataFrame, features: str = "features") -> DataFrame:
    """``positives`` (features > 0) and ``rule_label`` (1.0 when positives > p div 2)."""
    positives = F.size(F.filter(features, lambda v: v > 0)).cast("int")
    return (df.withColumn("positives", positives)
              .withColumn("rule_label", F.when(F.col("positives") > F.floor(F.size(features) / 2), 1.0)
                          .otherwise(0.0)))
