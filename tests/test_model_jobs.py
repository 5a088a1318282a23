"""Backtests, promotion, inference and calibration against plain NumPy on the given tables."""

import numpy as np
import pandas as pd
import pytest

from shardfit.plans import backtest, fits, inference, promotion, registry
from shardfit.plans.common import load_clean
from shardfit.session import table
from shardfit.sources.models import check_models, current_models, valid_models
from shardfit.sources.sinks import publish_next, read_published


def _sig(m):
    return np.exp(-np.logaddexp(0, -m))


def _ridge(x, y, lam=1.0):
    b = np.zeros(x.shape[1])
    for _ in range(60):
        p = _sig(x @ b)
        b -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + lam * np.eye(len(b)), x.T @ (p - y) + lam * b)
    return b


def _auc(s, y):
    pos, neg = s[y == 1], s[y == 0]
    return ((pos[:, None] > neg).mean() + 0.5 * (pos[:, None] == neg).mean()) if len(pos) and len(neg) else None


@pytest.fixture(scope="module")
def clean(spark, sf001):
    rows = load_clean(spark, sf001).toPandas()
    return {d: g for d, g in rows.groupby("dataset_id")}


def test_backtest_uses_only_what_was_known(spark, sf001, out_dir, clean):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")  # months are cut in UTC all the same
    try:
        frame = backtest.monthly_backtest(spark, sf001, output_root=out_dir)
        got = {(r.dataset_id, r.start): r for r in frame.selectExpr("*", "unix_seconds(month_start) AS start").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    expected = 0
    for d, g in clean.items():
        for month in pd.date_range("2026-01-01", "2026-04-01", freq="MS"):
            test = g[(g.observed_at >= month) & (g.observed_at < month + pd.offsets.MonthBegin())]
            train = g[(g.observed_at < month) & (g.loaded_at < month)]
            if len(test) and len(train):
                expected += 1
                r = got[d, int(month.timestamp())]
                s = np.vstack(test.features) @ _ridge(np.vstack(train.features), train.label.to_numpy())
                y = test.label.to_numpy()
                assert (r.n_train, r.n_test) == (len(train), len(test))
                assert r.accuracy == pytest.approx(np.mean((s > 0) == (y == 1)), abs=1e-9)
                assert r.auc == pytest.approx(_auc(s, y), abs=1e-9)
    assert len(got) == expected > 10


def test_promotion_changes_the_registry_once(spark, sf001, out_dir, clean):
    models = table(spark, sf001, "models")
    first = promotion.retrain_and_promote(spark, sf001, registry_root=out_dir).toPandas()
    new = fits.fit_sharded_ridge(spark, sf001, output_root=out_dir).toPandas()
    current = {r.dataset_id: r for r in current_models(models, table(spark, sf001, "datasets")).collect()}
    for r in first.itertuples():
        test = clean[r.dataset_id].query("split == 'test'")
        x, y = np.vstack(test.features), test.label.to_numpy()
        b = new[new.dataset_id == r.dataset_id].sort_values("feature").coef.to_numpy()
        assert r.n_test == len(y) and r.auc_new == pytest.approx(_auc(x @ b, y), abs=1e-9)
        c = current.get(r.dataset_id)
        assert (c is None) == pd.isna(r.current_model_id) == pd.isna(r.auc_current)
        assert r.promoted == (c is None or r.auc_new > _auc(x @ np.array(c.coefs) + c.intercept, y) + 1e-4)
    assert first.promoted.any() and not first.promoted.all()

    written = read_published(spark, out_dir, "models").toPandas()
    before = models.toPandas()
    assert written.model_id.is_unique and len(written) == len(before) + first.promoted.sum()
    won = set(first[first.promoted].dataset_id)
    added = written[~written.model_id.isin(before.model_id)]
    assert set(added.dataset_id) == won and set(added.status) == {"active"}
    kept = written[written.model_id.isin(before.model_id)].set_index("model_id").status
    assert all(kept[m.model_id] == ("retired" if m.dataset_id in won else m.status) for m in before.itertuples())

    again = promotion.retrain_and_promote(spark, sf001, registry_root=out_dir).toPandas()
    assert not again.promoted.any() and len(read_published(spark, out_dir, "models").toPandas()) == len(written)
    # An update that started from the version before the last one must not replace it.
    with pytest.raises(Exception, match="(?i)exist"):
        publish_next(models, out_dir, "models", 0)


def test_auc_differences_match_all_pairs(spark, sf001, clean):
    got = inference.auc_difference_test(spark, sf001).toPandas().set_index("model_id")
    models = valid_models(table(spark, sf001, "models"), table(spark, sf001, "datasets")).toPandas()
    current = models[models.is_current].set_index("dataset_id")
    others = models[~models.is_current & models.dataset_id.isin(current.index)]
    assert set(got.index) == set(others.model_id)
    for m in others.itertuples():
        test = clean[m.dataset_id].query("split == 'test'")
        x, y, c = np.vstack(test.features), test.label.to_numpy(), current.loc[m.dataset_id]
        place = []
        for w in (m, c):
            s = x @ np.array(w.coefs) + w.intercept
            wins = (s[y == 1][:, None] > s[y == 0]) + 0.5 * (s[y == 1][:, None] == s[y == 0])
            place.append((wins.mean(axis=1), wins.mean(axis=0)))
        d1, d0 = (a - b for a, b in zip(*place))
        error = np.sqrt(d1.var(ddof=1) / len(d1) + d0.var(ddof=1) / len(d0))
        r = got.loc[m.model_id]
        assert r.current_model_id == c.model_id
        assert [r.auc_diff, r.std_error, r.z] == pytest.approx([d1.mean(), error, d1.mean() / error], abs=1e-9)


def test_weights_have_errors_from_the_hessian(spark, sf001, clean):
    got = inference.coefficient_inference(spark, sf001).toPandas()
    for d, g in clean.items():
        train = g[g.split == "train"]
        x = np.vstack(train.features)
        b = _ridge(x, train.label.to_numpy())
        p = _sig(x @ b)
        e = np.sqrt(np.diag(np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(b)))))
        r = got[got.dataset_id == d].sort_values("feature")
        assert np.allclose(r[["coef", "std_error", "lower", "upper"]], np.column_stack([b, e, b - 1.96 * e, b + 1.96 * e]), atol=1e-6)


def test_fits_report_how_they_ended(spark, sf001, clean):
    r = inference.fit_convergence_report(spark, sf001).toPandas()
    assert r.converged.all() and (r.iterations >= 1).all() and len(r) == 2 * len(clean)
    assert (r.objective <= r.n_rows * np.log(2) + 1e-9).all()
    for d, g in clean.items():
        train = g[g.split == "train"]
        x, y = np.vstack(train.features), train.label.to_numpy()
        b = _ridge(x, y)
        best = np.sum(np.logaddexp(0, x @ b) - y * (x @ b)) + b @ b / 2
        assert r[(r.dataset_id == d) & (r.model == "ridge")].objective.iloc[0] == pytest.approx(best, rel=1e-8)
    capped = inference.fit_convergence_report(spark, sf001, max_iter={"ridge": 1, "lasso": 1}).toPandas()
    assert not capped.converged.any() and (capped.iterations == 1).all()


def test_calibration_bands(spark, sf001):
    got = inference.probability_calibration(spark, sf001).toPandas()
    p = registry.score_probability(spark, sf001).join(load_clean(spark, sf001, "test").select("obs_id", "dataset_id", "label"), "obs_id").toPandas()
    p["band"] = np.minimum(np.floor(10 * p.probability), 9).astype(int)
    want = p.groupby(["dataset_id", "band"]).agg(n=("label", "size"), mean=("probability", "mean"), rate=("label", "mean")).reset_index()
    got = got.sort_values(["dataset_id", "band"])
    assert np.allclose(got[["dataset_id", "band", "n_rows", "mean_probability", "observed_rate"]], want)


def test_unknown_models_stay_out(spark, sf001):
    checked = check_models(table(spark, sf001, "models"), table(spark, sf001, "datasets")).toPandas()
    tested = inference.auc_difference_test(spark, sf001).toPandas()
    assert not set(tested.model_id) & set(checked[~checked.valid].model_id)
