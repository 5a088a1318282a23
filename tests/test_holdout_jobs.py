"""Jobs that fit and judge several models, against NumPy fits on the given tables."""

import hashlib

import numpy as np
import pytest

from shardfit.operators.fitting import CellModel, fit_cell_models, group_rows
from shardfit.plans import fits, holdout, mixture, registry
from shardfit.plans.common import load_clean
from shardfit.session import table
from tests.test_model_jobs import _auc, _ridge, _sig


def _u(seed, ids):
    return np.array([(int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:13], 16) + 0.5) / 2**52 for i in ids])


def _shards(g, k):
    order = np.lexsort((g.obs_id, _u(7, g.obs_id)))
    n, x, y = len(g), np.vstack(g.features)[order], g.label.to_numpy()[order]
    cut = np.minimum(np.arange(n) // (n // k), k - 1)
    return [(x[cut == s], y[cut == s]) for s in range(k)]


@pytest.fixture(scope="module")
def train_test(spark, sf001):
    rows = load_clean(spark, sf001).toPandas()
    return {d: (g[g.split == "train"], g[g.split == "test"]) for d, g in rows.groupby("dataset_id")}


def _arrays(g):
    return np.vstack(g.features), g.label.to_numpy()


def _lasso_is_best(x, y, b, lam=1.0, scale=1.0):
    g = scale * x.T @ (_sig(x @ b) - y)
    return np.abs(g[b == 0]).max(initial=0) <= lam + 1e-4 and np.allclose(g[b != 0], -lam * np.sign(b[b != 0]), atol=1e-4)


def test_sharded_ridge_is_the_mean_of_its_shards(spark, sf001, out_dir, train_test):
    got = fits.fit_sharded_ridge(spark, sf001, output_root=out_dir).toPandas()
    both = fits.fit_sharded_ridge_lasso(spark, sf001).toPandas()
    for d, (train, _) in train_test.items():
        if len(train) >= 10:
            want = np.mean([_ridge(x, y) for x, y in _shards(train, 10)], axis=0)
            assert np.allclose(got[got.dataset_id == d].sort_values("feature").coef, want, atol=1e-7)
            assert np.allclose(both[(both.dataset_id == d) & (both.model == "ridge")].sort_values("feature").coef, want, atol=1e-7)


def test_three_models_compared(spark, sf001, out_dir, train_test):
    got = holdout.compare_models(spark, sf001, output_root=out_dir).toPandas().set_index(["dataset_id", "model"])
    sharded = fits.fit_sharded_ridge_lasso(spark, sf001).toPandas()
    for d, (train, test) in train_test.items():
        if len(train) < 10:  # too few for ten shards
            assert d not in got.index
            continue
        (x, y), (xt, yt) = _arrays(train), _arrays(test)
        for m in ("ridge", "lasso"):
            s = xt @ sharded[(sharded.dataset_id == d) & (sharded.model == m)].sort_values("feature").coef.to_numpy()
            assert [*got.loc[(d, m)]] == pytest.approx([len(yt), np.mean((s > 0) == (yt == 1)), _auc(s, yt)], abs=1e-6)
        b = _ridge(np.column_stack([x, np.ones(len(x))]), y, lam=len(y))
        r = got.loc[(d, "global")]
        assert np.isnan(r.accuracy) and r.auc == pytest.approx(_auc(xt @ b[:-1] + b[-1], yt), abs=1e-6)


def test_cross_validated_penalties(spark, sf001, train_test):
    got = holdout.ridge_lambda_cv(spark, sf001).toPandas().set_index(["dataset_id", "lam"])
    for d in [*train_test][:4]:
        train = train_test[d][0]
        x, y = _arrays(train)
        fold = 1 + np.floor(5 * _u(13, train.obs_id)).astype(int)
        areas = {}
        for lam in holdout.RIDGE_GRID:
            found = [_auc(x[fold == f] @ _ridge(x[fold != f], y[fold != f], lam), y[fold == f]) for f in range(1, 6)]
            areas[lam] = np.mean([a for a in found if a is not None])
            assert got.loc[(d, lam)].mean_auc == pytest.approx(areas[lam], abs=1e-6)
        chosen = got.loc[d].query("chosen").index
        assert len(chosen) == 1 and areas[chosen[0]] == pytest.approx(max(areas.values()), abs=1e-6)


def test_paths_and_shard_counts(spark, sf001, train_test):
    path = holdout.lasso_lambda_path(spark, sf001).toPandas()
    shards = holdout.shard_count_sensitivity(spark, sf001).toPandas().set_index(["dataset_id", "shards"])
    for d, (train, test) in train_test.items():
        p = path[path.dataset_id == d].sort_values("lam")
        assert (np.diff(p.l1_norm) <= 1e-6).all() and len(p) == 5
        if len(train) >= 20:
            models = {k: np.mean([_ridge(x, y) for x, y in _shards(train, k)], axis=0) for k in (1, 4, 20)}
            xt, yt = _arrays(test)
            for k, b in models.items():
                assert [*shards.loc[(d, k)][["auc", "max_gap"]]] == pytest.approx([_auc(xt @ b, yt), np.abs(b - models[1]).max()], abs=1e-6)


def test_holdout_evaluation(spark, sf001):
    got = holdout.holdout_evaluation(spark, sf001).toPandas().set_index("dataset_id")
    for d, g in load_clean(spark, sf001).toPandas().groupby("dataset_id"):
        learn = _u(11, g.obs_id) < 0.6
        assert (got.loc[d].n_train, got.loc[d].n_test) == (learn.sum(), (~learn).sum())
        x, y = _arrays(g)
        x = np.column_stack([x, np.ones(len(x))])
        b, step = np.zeros(x.shape[1]), 4 * learn.sum() / np.linalg.eigvalsh(x[learn].T @ x[learn]).max()
        if x.shape[1] > 60:
            continue
        for _ in range(20_000):  # proximal gradient
            v = b - step * (x[learn].T @ (_sig(x[learn] @ b) - y[learn]) / learn.sum())
            new = np.sign(v) * np.maximum(np.abs(v) - 0.1 * step, 0)
            b, moved = new, np.abs(new - b).max()
            if moved < 1e-12:
                break
        assert _lasso_is_best(x[learn], y[learn], b, 0.1, 1 / learn.sum())
        assert got.loc[d].n_nonzero == np.count_nonzero(b[:-1]) and got.loc[d].auc == pytest.approx(_auc(x[~learn] @ b, y[~learn]), abs=1e-4)


def test_shared_rows_fit_alike_in_tasks_and_in_passes(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 4))
    y = (rng.random(600) < _sig(x @ [1, -1, 0, 2])).astype(float)
    cell = rng.integers(0, 3, 600)
    rows = spark.createDataFrame([(int(c), float(b), [float(v) for v in a]) for c, b, a in zip(cell, y, x)], "cell int, label double, features array<double>")
    gr = group_rows(rows.repartition(3), ["cell"])
    models = [CellModel((0,), [0], l2=1.0), CellModel((1,), [0, 1], l2=3.0), CellModel((2,), [0, 1, 2], l1=2.0), CellModel((3,), [2], l2=1.0)]
    found = [fit_cell_models(gr, models, in_task_values=limit) for limit in (10**9, 1000, 0)]
    gr.unpersist()
    for i, m in enumerate(models):
        use = np.isin(cell, m.cells)
        for fit in (f[i] for f in found):
            assert fit.converged
            assert _lasso_is_best(x[use], y[use], fit.coef, m.l1) if m.l1 else np.allclose(fit.coef, _ridge(x[use], y[use], m.l2), atol=1e-8)


def test_hessians_of_current_models(spark, sf001, train_test):
    got = registry.logistic_hessian(spark, sf001).toPandas()
    current = {r.dataset_id: r for r in registry.load_current_models(spark, sf001).collect()}
    for d, rows in got.groupby("dataset_id"):
        x, _ = _arrays(train_test[d][0])
        p = _sig(x @ np.array(current[d].coefs) + current[d].intercept)
        want = (x * (p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
        assert np.allclose(rows.value, want[rows.i - 1, rows.j - 1], rtol=1e-9)


def test_rounded_and_outlying_readings(spark, sf001):
    raw = table(spark, sf001, "measurements").toPandas().drop_duplicates("reading_id").set_index("reading_id")
    rounded = mixture.quantize_readings(spark, sf001).toPandas().set_index("reading_id")
    assert len(rounded) == len(raw) and np.allclose(rounded.value, raw.value.loc[rounded.index].round(4), equal_nan=True)
    fitted = mixture.fit_mixture_em(spark, sf001).where("status in ('converged', 'not_converged')").toPandas()
    got = mixture.mixture_outlier_readings(spark, sf001).toPandas().set_index("reading_id")
    want = 0
    for series, f in fitted.sort_values("component").groupby("series"):
        r = raw[(raw.series == series) & raw.value.notna()]
        away = np.abs(r.value.to_numpy()[:, None] - f["mean"].to_numpy()) / f["stddev"].to_numpy()
        out = away.min(axis=1) > 3
        want += out.sum()
        assert np.allclose(got.loc[r.index[out]].distance, away.min(axis=1)[out]) and (got.loc[r.index[out]].nearest == away.argmin(axis=1)[out] + 1).all()
    assert len(got) == want > 0
