"""Mixture EM: laws of the fit and agreement of its in-task and distributed paths."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shardfit.operators.mixture import MixtureData, assign_components, fit_mixtures
from shardfit.plans import mixture


def test_history_loglik_never_decreases(spark, sf001):
    h = mixture.mixture_em_history(spark, sf001).toPandas()
    for _, g in h.groupby("series"):
        ll = g.drop_duplicates("iteration").sort_values("iteration").loglik.to_numpy()
        assert np.all(np.diff(ll) >= -1e-9 * np.abs(ll[1:]))
        assert g.iteration.min() == 0


def test_statuses_and_constant_gauge(spark, sf001, out_dir):
    f = mixture.fit_mixture_em(spark, sf001, output_root=out_dir).toPandas()
    assert set(f.status) <= {"converged", "not_converged", "degenerate", "constant"}
    const = f[f.status == "constant"]
    assert len(const) == 3 and const.weight.isna().all() and (const.iterations == 0).all()
    ok = f[f.status.isin(["converged", "not_converged"])]
    assert np.allclose(ok.groupby("series").weight.sum(), 1.0)


def test_in_task_and_distributed_paths_agree(spark):
    rng = np.random.default_rng(0)
    vals = np.round(np.concatenate([rng.normal(0, 1, 900), rng.normal(6, 2, 600)]), 3)
    df = spark.createDataFrame(pd.DataFrame({"series": ["a"] * 1500, "value": vals}))
    data = MixtureData(df, ["series"])
    a = fit_mixtures(data, record_history=True)[0]
    b = fit_mixtures(data, record_history=True, in_task_rows=0)[0]
    data.unpersist()
    assert a.status == b.status and a.iterations == b.iterations
    assert np.allclose(a.means, b.means, rtol=1e-10) and np.allclose(a.stddevs, b.stddevs, rtol=1e-10)
    assert len(a.history) == len(b.history)


def test_far_values_keep_normalised_responsibilities(spark):
    params = spark.createDataFrame([("s", 0.3, 0.3, 0.4, 0.0, -1.0, 1.0, 1.0, 1.0, 1.0)],
                                   "series string, w1 double, w2 double, w3 double, m1 double, m2 double, m3 double, "
                                   "s1 double, s2 double, s3 double")
    rows = spark.createDataFrame([("s", 1, 1e6), ("s", 2, -1e6), ("s", 3, 0.5)], "series string, reading_id int, value double")
    a = assign_components(rows, params, ["series"], 3).toPandas().set_index("reading_id")
    assert a.loc[1, "component"] == 3 and a.loc[2, "component"] == 2
    assert (a.gamma >= 1 / 3).all() and a.gamma.notna().all()


def test_responsibilities_sum_to_one(spark, sf001):
    r = mixture.mixture_responsibilities(spark, sf001)
    s = r.groupBy("reading_id").agg(F.sum("gamma").alias("s")).toPandas()
    assert np.allclose(s.s, 1.0)


def test_component_count_one_component_matches_numpy(spark, sf001):
    import hashlib

    from shardfit.plans.mixture import HOLDOUT_SEED, HOLDOUT_SHARE, mixture_component_count
    from shardfit.sources.measurements import clean_readings

    got = mixture_component_count(spark, sf001).toPandas()
    rd = clean_readings(spark.read.parquet(f"{sf001}/measurements.parquet")).toPandas()
    u = rd.reading_id.map(lambda r: (int(hashlib.md5(f"{HOLDOUT_SEED}:{r}".encode()).hexdigest()[:13], 16) + 0.5)
                          / 2.0 ** 52)
    rd["test"] = u < HOLDOUT_SHARE
    one = got[got.components == 1].set_index("series")
    checked = 0
    for s, g in rd.groupby("series"):
        tr, te = g[~g.test].value.to_numpy(), g[g.test].value.to_numpy()
        r = one.loc[s]
        assert r.n_train == len(tr) and r.n_test == len(te)
        if tr.min() == tr.max():
            assert r.status == "constant"
            continue
        mu, sd = tr.mean(), tr.std()
        want = np.mean(-np.log(sd) - 0.5 * ((te - mu) / sd) ** 2 - 0.5 * np.log(2 * np.pi)) if len(te) else np.nan
        assert np.isclose(r.heldout_loglik, want, atol=1e-6, equal_nan=True)
        checked += 1
    assert checked > 0
    for s, g in got.groupby("series"):
        fitted = g[g.heldout_loglik.notna()]
        assert g.chosen.sum() == (1 if len(fitted) else 0)
        if len(fitted):
            best = fitted.sort_values(["heldout_loglik", "components"], ascending=[False, True]).iloc[0]
            assert g[g.chosen].components.iloc[0] == best.components
        assert (g[g.status.isin(["degenerate", "constant"])].heldout_loglik.isna()).all()


def test_values_are_counted_in_more_tasks_than_the_histogram_has_partitions(spark, capsys):
    df = spark.createDataFrame([("a", i / 7) for i in range(100)], "series string, value double")
    data = MixtureData(df, ["series"])
    try:
        assert data.hist.rdd.getNumPartitions() == data.partitions == 1
        capsys.readouterr()
        data.hist.explain()
        assert "Coalesce" not in capsys.readouterr().out
    finally:
        data.unpersist()
