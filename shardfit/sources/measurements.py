"""Gauge readings: deduplication, clean values, rounding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.functions.columns import round_half_away


def dedupe_readings(measurements: DataFrame) -> DataFrame:
    """One row per ``reading_id`` (repeated deliveries are identical)."""
    return measurements.dropDuplicates(["reading_id"])


def clean_readings(measurements: DataFrame) -> DataFrame:
    """Deduplicated readings whose value is neither NULL nor NaN.

    Copies are identical, so the value filter runs before the deduplicating
    shuffle (and reaches the parquet scan).
    """
    return dedupe_readings(measurements.filter(F.col("value").isNotNull() & ~F.isnan("value")))


def quantize_readings(measurements: DataFrame, digits: int = 4) -> DataFrame:
    r = dedupe_readings(measurements)
    return r.select("reading_id", "series", round_half_away(F.col("value"), digits).alias("value"))


def series_moments(readings: DataFrame, value: str = "value", keys=("series",)) -> DataFrame:
    """Count, mean and population deviation per key; exactly 0.0 for a constant key."""
    return (readings.groupBy(*keys)
            .agg(F.count("*").alias("n"), F.avg(value).alias("mean"),
                 F.when(F.min(value) == F.max(value), F.lit(0.0))
                  .otherwise(F.stddev_pop(value)).alias("stddev")))
