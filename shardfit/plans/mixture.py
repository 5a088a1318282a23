"""Gauge-reading jobs: moments, rounding, and three-component normal mixtures per series."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardfit.functions.columns import keyed_uniform

from shardfit.operators.mixture import MixtureData, assign_components, fit_mixtures, responsibilities
from shardfit.session import ensure_checkpoint_dir, join_small, table, work_dir
from shardfit.sources import measurements as meas
from shardfit.sources.sinks import publish

K = 3
_W = [f"w{i}" for i in range(1, K + 1)]
_M = [f"m{i}" for i in range(1, K + 1)]
_S = [f"s{i}" for i in range(1, K + 1)]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return meas.clean_readings(table(spark, data_dir, "measurements"))


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population deviation per series (0.0 exactly for a stuck gauge)."""
    return meas.series_moments(_readings(spark, data_dir))


def quantize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings (repeats dropped) rounded half away from zero to four decimals."""
    return meas.quantize_readings(table(spark, data_dir, "measurements"))


def _start_frame(readings: DataFrame) -> DataFrame:
    """Per non-constant series: ``n`` and the start parameters ``w1..w3, m1..m3, s1..s3``."""
    mo = meas.series_moments(readings).filter(F.col("stddev") > 0)
    return mo.select("series", "n", F.lit(0.3).alias("w1"), F.lit(0.3).alias("w2"), F.lit(0.4).alias("w3"),
                     F.col("mean").alias("m1"), (F.col("mean") - 1).alias("m2"), (F.col("mean") + 1).alias("m3"),
                     F.col("stddev").alias("s1"), F.col("stddev").alias("s2"), F.col("stddev").alias("s3"))


def _with_gammas(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    r = _readings(spark, data_dir)
    start = _start_frame(r).checkpoint()  # one row a series; few series, so that a frequent one is no hot key
    j = join_small(r, start, "series", small_rows=start.count())
    gam = responsibilities(j, "value", _W, _M, _S)
    return j.select("reading_id", "series", "value", "n", *_M, *_S,
                    *[g.alias(f"g{i}") for i, g in enumerate(gam, start=1)])


def mixture_responsibilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior probability of each of three components per clean reading at the start parameters."""
    j = _with_gammas(spark, data_dir)
    comp = F.explode(F.array(*[F.struct(F.lit(i).alias("component"), F.col(f"g{i}").alias("gamma"))
                               for i in range(1, K + 1)]))
    return j.select("reading_id", "series", comp.alias("c")).select("reading_id", "series", "c.component", "c.gamma")


def mixture_sufficient_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responsibility-weighted count, sum and sum of squares per series and component."""
    j = _with_gammas(spark, data_dir)
    aggs = []
    for i in range(1, K + 1):
        g = F.col(f"g{i}")
        aggs += [F.sum(g).alias(f"a{i}"), F.sum(g * F.col("value")).alias(f"b{i}"),
                 F.sum(g * F.col("value") * F.col("value")).alias(f"c{i}")]
    s = j.groupBy("series").agg(*aggs)
    comp = F.explode(F.array(*[F.struct(F.lit(i).alias("component"), F.col(f"a{i}").alias("s0"),
                                        F.col(f"b{i}").alias("s1"), F.col(f"c{i}").alias("s2"))
                               for i in range(1, K + 1)]))
    return s.select("series", comp.alias("c")).select("series", "c.component", "c.s0", "c.s1", "c.s2")


def mixture_em_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One EM update per series from the start parameters, with the size of the change.

    Sums are taken about the start means, so the new deviations do not
    suffer from cancellation.
    """
    j = _with_gammas(spark, data_dir)
    aggs = [F.first("n").alias("n")]
    for i in range(1, K + 1):
        g, d = F.col(f"g{i}"), F.col("value") - F.col(f"m{i}")
        aggs += [F.sum(g).alias(f"a{i}"), F.sum(g * d).alias(f"b{i}"), F.sum(g * d * d).alias(f"c{i}"),
                 F.first(f"m{i}").alias(f"m{i}"), F.first(f"s{i}").alias(f"s{i}")]
    s = j.groupBy("series").agg(*aggs)
    rows = []
    change = None
    for i in range(1, K + 1):
        shift = F.col(f"b{i}") / F.col(f"a{i}")
        mean = F.col(f"m{i}") + shift
        sd = F.sqrt(F.greatest(F.col(f"c{i}") / F.col(f"a{i}") - shift * shift, F.lit(0.0)))
        s = s.withColumn(f"nm{i}", mean).withColumn(f"ns{i}", sd)
        term = F.abs(F.col(f"nm{i}") - F.col(f"m{i}")) + F.abs(F.col(f"ns{i}") - F.col(f"s{i}"))
        change = term if change is None else change + term
        rows.append(F.struct(F.lit(i).alias("component"), (F.col(f"a{i}") / F.col("n")).alias("weight"),
                             F.col(f"nm{i}").alias("mean"), F.col(f"ns{i}").alias("stddev")))
    s = s.withColumn("change", change)
    return (s.select("series", "change", F.explode(F.array(*rows)).alias("c"))
            .select("series", "c.component", "c.weight", "c.mean", "c.stddev", "change"))


def fit_series_mixtures(readings: DataFrame, keys: list[str], record_history: bool = False, **kw):
    data = MixtureData(readings, keys)
    try:
        return data, fit_mixtures(data, record_history=record_history, **kw)
    finally:
        data.unpersist()


def _fit_rows(fits: dict, key_len: int):
    out = []
    for g, f in sorted(fits.items()):
        for i in range(K):
            ok = f.weights is not None
            out.append((*f.key, i + 1, float(f.weights[i]) if ok else None, float(f.means[i]) if ok else None,
                        float(f.stddevs[i]) if ok else None, int(f.iterations), f.status))
    return out


def fit_mixture_em(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Three-component mixture per series by EM from moment-based starts; publishes the parameters."""
    _, fits = fit_series_mixtures(_readings(spark, data_dir), ["series"])
    df = spark.createDataFrame(_fit_rows(fits, 1), "series string, component int, weight double, mean double, "
                                                   "stddev double, iterations int, status string")
    publish(df, output_root or f"{work_dir(spark)}/tables", "mixture_parameters")
    return df


def mixture_em_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters and log-likelihood after every EM update per series (iteration 0 = start)."""
    _, fits = fit_series_mixtures(_readings(spark, data_dir), ["series"], record_history=True)
    rows = []
    for g, f in sorted(fits.items()):
        for it, w, mu, sd, ll in f.history:
            for i in range(K):
                rows.append((f.key[0], int(it), i + 1, float(w[i]), float(mu[i]), float(sd[i]), float(ll)))
    return spark.createDataFrame(rows, "series string, iteration int, component int, weight double, mean double, "
                                       "stddev double, loglik double")


def mixture_assign_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable fitted component per clean reading of each series whose fit did not fail."""
    readings = _readings(spark, data_dir)
    params, n = _fitted_parameters(spark, readings)
    a = assign_components(readings, F.broadcast(params) if n < 100_000 else params, ["series"], K)
    return a.select("reading_id", "series", "component", "gamma")


def _fitted_parameters(spark: SparkSession, readings: DataFrame) -> tuple[DataFrame, int]:
    """One row of parameters for each series whose fit did not fail, and how many rows."""
    _, fits = fit_series_mixtures(readings, ["series"])
    rows = [(f.key[0], *map(float, f.weights), *map(float, f.means), *map(float, f.stddevs))
            for f in fits.values() if f.status in ("converged", "not_converged")]
    return spark.createDataFrame(rows, "series string, " + ", ".join(f"{c} double" for c in _W + _M + _S)), len(rows)


def mixture_outlier_readings(spark: SparkSession, data_dir: str, limit: float = 3.0) -> DataFrame:
    """Clean readings more than ``limit`` deviations from every component of their series' fitted mixture.

    Output: ``reading_id, series, value, measured_at, nearest, distance``; ``nearest`` is the component (from 1) with the
    smallest distance in its own deviations.
    """
    readings = _readings(spark, data_dir)
    params, n = _fitted_parameters(spark, readings)
    away = [F.struct((F.abs(F.col("value") - F.col(m)) / F.col(s)).alias("distance"), F.lit(k).alias("nearest"))
            for k, (m, s) in enumerate(zip(_M, _S), start=1)]
    return (join_small(readings, params, "series", small_rows=n).withColumn("_d", F.least(*away)).where(F.col("_d.distance") > limit)
            .select("reading_id", "series", "value", "measured_at", "_d.nearest", "_d.distance"))


COMPONENT_COUNTS = (1, 2, 3, 4, 5)
HOLDOUT_SEED = 29
HOLDOUT_SHARE = 0.2


def _spread_starts(data: MixtureData) -> dict:
    """Starts for a ``(series, components)`` key: equal weights, means spread over mean ± one deviation."""
    starts = {}
    for g, key in enumerate(data.groups):
        k, sd = int(key[1]), data.sd[g]
        if sd > 0.0:
            offsets = np.linspace(-1.0, 1.0, k) if k > 1 else np.zeros(1)
            starts[g] = (np.full(k, 1.0 / k), data.mean[g] + sd * offsets, np.full(k, sd))
    return starts


def mixture_component_count(spark: SparkSession, data_dir: str, counts=COMPONENT_COUNTS) -> DataFrame:
    """Choose the number of normal components per series by held-out log-likelihood.

    Clean readings are split by a keyed uniform of ``reading_id`` (a fifth held
    out).  Every count in ``counts`` is fitted by EM on the training readings of
    each series -- all (series, count) pairs advance together in the same passes.
    The held-out readings are then scored under each fit with a log-sum-exp over
    its components, on the JVM.  ``chosen`` marks, per series, the count with
    the largest mean held-out log-likelihood (ties to fewer components); fits
    that failed (``degenerate``, ``constant``) are never chosen.
    Output: ``series, components, status, iterations, n_train, n_test,
    heldout_loglik, chosen``.
    """
    readings = _readings(spark, data_dir).withColumn(
        "_test", keyed_uniform(HOLDOUT_SEED, F.col("reading_id")) < HOLDOUT_SHARE)
    train = readings.filter(~F.col("_test")).select(
        "series", F.explode(F.array(*[F.lit(int(k)) for k in counts])).alias("components"), "value")
    data = MixtureData(train, ["series", "components"])
    try:
        fits = fit_mixtures(data, start=_spread_starts(data))
    finally:
        data.unpersist()
    rows = []
    for f in fits.values():
        ok = f.weights is not None
        rows.append((f.key[0], int(f.key[1]), f.status, int(f.iterations), int(f.n),
                     [float(v) for v in f.weights] if ok else None, [float(v) for v in f.means] if ok else None,
                     [float(v) for v in f.stddevs] if ok else None))
    params = spark.createDataFrame(rows, "series string, components int, status string, iterations int, "
                                         "n_train bigint, w array<double>, mu array<double>, sd array<double>")
    test = readings.filter(F.col("_test")).select("series", "value")
    fitted = params.filter(F.col("w").isNotNull()).select("series", "components", "w", "mu", "sd")
    scored = test.join(F.broadcast(fitted) if len(rows) < 100_000 else fitted, "series")
    terms = F.transform(F.arrays_zip("w", "mu", "sd"), lambda c: (
        F.log(c["w"]) - F.log(c["sd"]) - 0.5 * ((F.col("value") - c["mu"]) / c["sd"]) ** 2
        - 0.5 * float(np.log(2.0 * np.pi))))
    top = F.array_max("_t")
    ll = scored.withColumn("_t", terms).select(
        "series", "components",
        (top + F.log(F.aggregate("_t", F.lit(0.0), lambda acc, v: acc + F.exp(v - top)))).alias("ll"))
    held = ll.groupBy("series", "components").agg(F.avg("ll").alias("heldout_loglik"))
    n_test = test.groupBy("series").agg(F.count("*").alias("n_test"))
    out = (params.join(held, ["series", "components"], "left").join(n_test, "series", "left")
           .withColumn("n_test", F.coalesce("n_test", F.lit(0)).cast("bigint")))
    best = Window.partitionBy("series").orderBy(F.col("heldout_loglik").desc_nulls_last(), "components")
    return (out.withColumn("chosen", (F.row_number().over(best) == 1) & F.col("heldout_loglik").isNotNull())
            .select("series", "components", "status", "iterations", "n_train", "n_test", "heldout_loglik", "chosen"))
