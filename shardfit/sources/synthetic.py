"""Stand-in tables drawn with keyed uniforms over the ids of real tables.

Every value is a function of ``(seed, id)`` only, so a stand-in grows with
the table it is keyed on and is identical however the data is partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.functions.columns import keyed_uniform, round_half_away, standard_normal

# Seeds of the keyed uniforms: normal feature j uses (1000 + j, 2000 + j); the
# noise label 3000 and uniform feature j 3000 + j; the mixture draw 4000 (component)
# and 4001, 4002 (the normal).
NORMAL_RADIUS_SEED = 1000
NORMAL_ANGLE_SEED = 2000
NOISE_SEED = 3000
MIXTURE_COMPONENT_SEED = 4000
MIXTURE_RADIUS_SEED = 4001
MIXTURE_ANGLE_SEED = 4002

# Default mixture: weights, means and deviations of components 1, 2, 3.
MIXTURE_WEIGHTS = (0.1, 0.5, 0.4)
MIXTURE_MEANS = (10.0, 0.0, 22.0)
MIXTURE_STDDEVS = (2.0, 1.0, math.sqrt(5.0))


def normal_features(ids: DataFrame, key: str, p: int = 5) -> DataFrame:
    """``(key, features)``: ``p`` independent N(0, 1) values per distinct id."""
    d = ids.select(key).distinct()
    feats = F.array(*[standard_normal(NORMAL_RADIUS_SEED + j, NORMAL_ANGLE_SEED + j, key) for j in range(1, p + 1)])
    return d.select(key, feats.alias("features"))


def noise_rows(ids: DataFrame, key: str, p: int = 5) -> DataFrame:
    """``(key, label, features)``: U(0,1) features and an independent fair-coin label."""
    d = ids.select(key).distinct()
    label = F.when(keyed_uniform(NOISE_SEED, key) > 0.5, 1.0).otherwise(0.0)
    feats = F.array(*[keyed_uniform(NOISE_SEED + j, key) for j in range(1, p + 1)])
    return d.select(key, label.alias("label"), feats.alias("features"))


def mixture_sample(ids: DataFrame, key: str, weights=MIXTURE_WEIGHTS, means=MIXTURE_MEANS,
                   stddevs=MIXTURE_STDDEVS, digits: int = 4) -> DataFrame:
    """``(key, component, value)`` drawn from a univariate normal mixture.

    One uniform picks the component against the cumulative weights; the
    value is ``mean + stddev * z`` rounded to ``digits`` decimals.
    """
    d = ids.select(key).distinct()
    v = keyed_uniform(MIXTURE_COMPONENT_SEED, key)
    comp = None
    cum = 0.0
    for k, w in enumerate(weights[:-1], start=1):
        cum += w
        comp = F.when(v < cum, F.lit(k)) if comp is None else comp.when(v < cum, F.lit(k))
    comp = comp.otherwise(F.lit(len(weights))) if comp is not None else F.lit(1)
    z = standard_normal(MIXTURE_RADIUS_SEED, MIXTURE_ANGLE_SEED, key)
    mean = F.element_at(F.array(*[F.lit(float(m)) for m in means]), F.col("component"))
    sd = F.element_at(F.array(*[F.lit(float(s)) for s in stddevs]), F.col("component"))
    return (d.withColumn("component", comp.cast("int"))
             .withColumn("value", round_half_away(mean + sd * z, digits))
             .select(key, "component", "value"))
