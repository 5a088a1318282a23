"""Fits checked by their optimality conditions and against independent NumPy runs."""

import hashlib

import numpy as np
import pytest

from shardfit.operators.fitting import Problem, coefficient_frame, descend_groups, fit_groups, group_rows
from shardfit.operators.solvers import SingularProblem
from shardfit.plans import fits
from shardfit.plans.common import load_clean


def _train_arrays(spark, data_dir):
    tr = load_clean(spark, data_dir).filter("split = 'train'").toPandas()
    return {ds: (np.vstack(g.features.values), g.label.values.astype(float), g.obs_id.values)
            for ds, g in tr.groupby("dataset_id")}


def _coefs(pdf, ds, col="coef"):
    return pdf[pdf.dataset_id == ds].sort_values("feature")[col].to_numpy()


def _sig(m):
    return 1.0 / (1.0 + np.exp(-m))


@pytest.fixture(scope="module")
def train(spark, sf001):
    return _train_arrays(spark, sf001)


def test_ridge_global_gradient_vanishes(spark, sf001, out_dir, train):
    r = fits.fit_ridge_global(spark, sf001, output_root=out_dir).toPandas()
    assert set(r.dataset_id) == set(train)
    for ds, (x, y, _) in train.items():
        b = _coefs(r, ds)
        g = x.T @ (_sig(x @ b) - y) + b
        assert np.abs(g).max() < 1e-6


def test_lasso_global_optimality_and_exact_zeros(spark, sf001, out_dir, train):
    r = fits.fit_lasso_global(spark, sf001, output_root=out_dir).toPandas()
    for ds, (x, y, _) in train.items():
        b = _coefs(r, ds)
        g = x.T @ (_sig(x @ b) - y)
        nz = b != 0
        assert np.all(np.abs(g[~nz]) <= 1.0 + 1e-4)
        assert np.all(np.abs(g[nz] + np.sign(b[nz])) <= 1e-4)
    assert (r.coef == 0).any()


def test_ridge_centered_optimality(spark, sf001, train):
    from shardfit.plans.common import load_current_models
    cur = {m.dataset_id: np.array(m.coefs) for m in load_current_models(spark, sf001).collect()}
    r = fits.fit_ridge_centered(spark, sf001).toPandas()
    assert set(r.dataset_id) == set(cur) & set(train)
    for ds in set(r.dataset_id):
        x, y, _ = train[ds]
        b = _coefs(r, ds)
        assert np.abs(x.T @ (_sig(x @ b) - y) + (b - cur[ds])).max() < 1e-6


def test_bias_penalised_fits(spark, sf001, train):
    l2 = fits.fit_lbfgs_l2(spark, sf001).toPandas()
    l1 = fits.fit_lbfgs_l1(spark, sf001).toPandas()
    for ds, (x, y, _) in train.items():
        xb = np.hstack([x, np.ones((len(x), 1))])
        w = _coefs(l2, ds)
        assert len(w) == x.shape[1] + 1
        assert np.abs(xb.T @ (_sig(xb @ w) - y) / len(y) + w).max() < 1e-7
        w1 = _coefs(l1, ds)
        g = xb.T @ (_sig(xb @ w1) - y) / len(y)
        nz = w1 != 0
        assert np.all(np.abs(g[~nz]) <= 0.1 + 1e-6)
        assert np.all(np.abs(g[nz] + 0.1 * np.sign(w1[nz])) <= 1e-6)
    # Labels are unbalanced, so the penalised bias is not zero.
    biases = [g.sort_values("feature").coef.iloc[-1] for _, g in l2.groupby("dataset_id")]
    assert max(abs(v) for v in biases) > 1e-3


def test_shards_average_to_sharded_fits(spark, sf001):
    per = fits.shard_coefficients(spark, sf001).toPandas()
    both = fits.fit_sharded_ridge_lasso(spark, sf001).toPandas()
    mean = per.groupby(["dataset_id", "model", "feature"]).coef.mean().rename("m").reset_index()
    j = both.merge(mean, on=["dataset_id", "model", "feature"])
    assert len(j) == len(both)
    assert np.allclose(j.coef, j.m, atol=1e-12)
    assert (per.groupby(["dataset_id", "model", "feature"]).shard.nunique() == 10).all()


def _numpy_descent(x, y, ids=None, share=None, step=0.1, reg=1.0, max_iter=1000, tol=1e-3):
    b = np.zeros(x.shape[1])
    hist = []
    for t in range(1, max_iter + 1):
        if share is None:
            xs, ys = x, y
        else:
            u = np.array([(int(hashlib.md5(f"{10000 + t}:{i}".encode()).hexdigest()[:13], 16) + 0.5) / 2 ** 52
                          for i in ids])
            xs, ys = x[u < share], y[u < share]
        if len(ys):
            m = xs @ b
            hist.append(np.mean(np.logaddexp(0, m) - ys * m) + 0.5 * reg * b @ b)
            new = (1 - step / np.sqrt(t) * reg) * b - step / np.sqrt(t) * xs.T @ (_sig(m) - ys) / len(ys)
        else:
            new = b
        ch = np.linalg.norm(new - b)
        b = new
        if t >= 2 and ch < tol * max(np.linalg.norm(b), 1.0):
            return b, t, True, hist
    return b, max_iter, False, hist


def test_gradient_descent_matches_numpy(spark, sf001, train):
    r = fits.fit_gradient_descent(spark, sf001).toPandas()
    h = fits.loss_history(spark, sf001).toPandas()
    for ds, (x, y, _) in train.items():
        b, t, conv, hist = _numpy_descent(x, y)
        assert np.allclose(_coefs(r, ds), b, rtol=1e-7, atol=1e-9)
        sub = r[r.dataset_id == ds]
        assert (sub.iterations == t).all() and (sub.converged == conv).all()
        hh = h[h.dataset_id == ds].sort_values("iteration").loss.to_numpy()
        assert np.allclose(hh, hist, rtol=1e-9)
        assert abs(hh[0] - np.log(2)) < 1e-12


def test_minibatch_descent_matches_numpy(spark, sf001, train):
    r = fits.fit_minibatch_gradient_descent(spark, sf001).toPandas()
    for ds, (x, y, ids) in list(train.items())[:4]:
        b, t, conv, _ = _numpy_descent(x, y, ids, 0.1)
        assert np.allclose(_coefs(r, ds), b, rtol=1e-7, atol=1e-9)
        assert (r[r.dataset_id == ds].iterations == t).all()


def test_one_shard_equals_global(spark, sf001):
    from shardfit.plans.holdout import shard_count_sensitivity
    s = shard_count_sensitivity(spark, sf001).toPandas()
    assert (s[s.shards == 1].max_gap == 0).all()
    assert set(s.shards) == {1, 2, 4, 10, 20}


def test_duplicate_columns_without_ridge_raise(spark):
    # Made-up rows: the two features are identical, so with no penalty the Hessian is singular.
    rows = spark.createDataFrame([(0, float(i % 2), [float(i), float(i)]) for i in range(6)],
                                 "g int, label double, features array<double>")
    gr = group_rows(rows, ["g"])
    with pytest.raises(SingularProblem):
        fit_groups(gr.rows, {0: Problem(p=2, n=6)}, in_task_values=0)
    with pytest.raises(Exception, match="singular"):
        fit_groups(gr.rows, {0: Problem(p=2, n=6)})
    gr.unpersist()


def test_single_class_group_stays_finite(spark):
    # Made-up rows with only positive labels: ridge keeps the weights finite.
    rows = spark.createDataFrame([(0, 1.0, [float(i) / 3, 1.0]) for i in range(8)],
                                 "g int, label double, features array<double>")
    gr = group_rows(rows, ["g"])
    f = fit_groups(gr.rows, {0: Problem(p=2, n=8, l2=1.0)})
    assert np.all(np.isfinite(f[0].coef))
    gr.unpersist()


@pytest.mark.parametrize("in_task", [0, 10**9])
def test_fit_does_not_depend_on_partitioning_or_path(spark, sf001, in_task):
    rows = load_clean(spark, sf001).filter("split = 'train'").select("dataset_id", "label", "features")
    out = []
    for parts in (1, 7):
        gr = group_rows(rows.repartition(parts), ["dataset_id"])
        f = fit_groups(gr.rows, {g: Problem(p=gr.widths[g], n=gr.sizes[g], l2=1.0, l1=0.5)
                                 for g in range(len(gr.groups))}, in_task_values=in_task)
        out.append(coefficient_frame(spark, gr, f, "dataset_id bigint").toPandas().sort_values(["dataset_id", "feature"]))
        gr.unpersist()
    assert np.allclose(out[0].coef.to_numpy(), out[1].coef.to_numpy(), rtol=1e-10, atol=1e-12)
    PATHS.append(out[0].coef.to_numpy())
    if len(PATHS) == 2:
        assert np.allclose(PATHS[0], PATHS[1], rtol=1e-9, atol=1e-12)


PATHS = []


def test_admm_traces_agree_in_tasks_and_in_passes(spark):
    from shardfit.operators.admm import admm_traces
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 3))
    y = (rng.random(300) < _sig(x @ [1.0, 0.0, -2.0])).astype(float)
    rows = spark.createDataFrame([(i % 2, float(b), [float(v) for v in a]) for i, (a, b) in enumerate(zip(x, y))], "k int, label double, features array<double>")
    gr = group_rows(rows.repartition(3), ["k"])
    one, many = (admm_traces(gr, 1.0, 40, in_task_values=limit).toPandas().sort_values(["gid", "iteration"]) for limit in (10**9, 0))
    gr.unpersist()
    assert len(one) == len(many) and (one.converged.to_numpy() == many.converged.to_numpy()).all()
    for c in ("r_primal", "r_dual", "rho", "objective"):
        assert np.allclose(one[c].astype(float), many[c].astype(float), atol=1e-8, equal_nan=True)


def test_admm_trace_reaches_the_lasso_optimum(spark, sf001):
    tr = fits.admm_trace(spark, sf001).toPandas()
    per = fits.shard_coefficients(spark, sf001).toPandas()
    las = per[per.model == "lasso"]
    last = tr.sort_values("iteration").groupby(["dataset_id", "shard"]).tail(1)
    assert last.converged.mean() > 0.9
    for r in last[last.converged].itertuples():
        ref = las[(las.dataset_id == r.dataset_id) & (las.shard == r.shard)].sort_values("feature").coef.to_numpy()
        assert np.abs(np.array(r.coefs) - ref).max() < 1e-3
    assert tr.objective.notna().any() and (tr[tr.iteration % 10 != 0].objective.isna()).all()


def test_lasso_consensus_gap_matches_its_parts(spark, sf001):
    from shardfit.plans.holdout import sharded_lasso_consensus_gap
    gap = sharded_lasso_consensus_gap(spark, sf001).toPandas().set_index("dataset_id")
    sh = fits.fit_sharded_lasso(spark, sf001).toPandas()
    gl = fits.fit_lasso_global(spark, sf001).toPandas()
    test = load_clean(spark, sf001).filter("split = 'test'").toPandas()
    assert len(gap) > 0
    for ds, r in gap.iterrows():
        s, g = _coefs(sh, ds), _coefs(gl, ds)
        assert np.isclose(r.max_gap, np.abs(s - g).max(), atol=1e-9)
        assert np.isclose(r.l2_gap, np.linalg.norm(s - g), atol=1e-9)
        assert (r.support_global, r.support_sharded, r.support_both) == (
            np.count_nonzero(g), np.count_nonzero(s), np.count_nonzero((s != 0) & (g != 0)))
        t = test[test.dataset_id == ds]
        x, y = np.vstack(t.features.values), t.label.to_numpy()
        for b, got in ((g, r.auc_global), (s, r.auc_sharded)):
            m = x @ b
            pos, neg = m[y == 1], m[y == 0]
            if len(pos) == 0 or len(neg) == 0:
                assert got is None or np.isnan(got)
                continue
            want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (
                len(pos) * len(neg))
            assert np.isclose(got, want, atol=1e-9)


def test_warm_ridge_path_reaches_each_optimum(spark, sf001, train):
    r = fits.ridge_path_warm_start(spark, sf001).toPandas()
    assert set(r.lam) == set(fits.RIDGE_PATH) and r.converged.all()
    assert (r.groupby("dataset_id").lam.nunique() == len(fits.RIDGE_PATH)).all()
    for row in r.itertuples():
        x, y, _ = train[row.dataset_id]
        b = np.asarray(row.coefs)
        g = x.T @ (_sig(x @ b) - y) + row.lam * b
        assert np.abs(g).max() < 1e-6
        assert row.iterations >= 1 and row.cold_iterations >= 1


def test_lasso_gives_a_feature_without_values_no_weight(spark):
    from shardfit.plans.common import fit_keyed
    rng = np.random.default_rng(1)
    rows = []
    for i in range(200):
        x = rng.normal(size=3)
        rows.append((i % 2, float(x[0] > 0), [float(x[0]), 0.0, float(x[2]) if i % 2 else 0.0]))
    frame = spark.createDataFrame(rows, "shard int, label double, features array<double>")
    got = {(r.shard, r.feature): r.coef for r in fit_keyed(frame, ["shard"], "shard int", l1=1.0).collect()}
    assert got[0, 2] == got[1, 2] == got[0, 3] == 0.0 and got[0, 1] > 0.5


def test_blocks_of_rows_give_the_same_derivatives():
    """Packed rows stand for the rows themselves in every pass."""
    import pyarrow as pa
    from shardfit.operators import kernels

    rng = np.random.default_rng(4)
    gid = rng.integers(0, 2, 50)
    rows = pa.RecordBatch.from_arrays(
        [pa.array(gid, pa.int32()), pa.array(rng.integers(0, 2, 50).astype(float)), pa.array([list(rng.normal(size=2 + g)) for g in gid])],
        ["gid", "label", "features"])
    run = kernels.logistic_partials({0: (np.ones(2), 0.0), 1: (np.ones(3), 0.5)}, hessian=True)
    (plain,), (packed,) = run([rows]), run(kernels.row_blocks([rows]))
    assert plain["gid"] == packed["gid"] and plain["slot"] == packed["slot"]
    assert np.allclose(plain["value"], packed["value"], rtol=1e-13)


@pytest.mark.parametrize("share", [None, 0.5])
def test_descent_agrees_in_tasks_and_in_passes(spark, share):
    rng = np.random.default_rng(5)
    rows = [(i, i % 2, float(rng.random() < 0.5), [float(v) for v in rng.normal(size=2 + i % 2)]) for i in range(200)]
    gr = group_rows(spark.createDataFrame(rows, "obs_id long, dataset_id long, label double, features array<double>"), ["dataset_id"], keep=("obs_id",))
    one, other = (descend_groups(gr, max_iter=12, batch_share=share, in_task_values=n) for n in (10**6, 0))
    gr.unpersist()
    for g in (0, 1):
        assert np.allclose(one[g].coef, other[g].coef, atol=1e-12) and np.allclose(one[g].history, other[g].history, atol=1e-12)


def test_rows_of_a_task_become_a_matrix_without_objects():
    import pyarrow as pa
    from shardfit.operators.newton import columns_of

    part = pa.table({"label": [0.0, 1.0], "features": [[1.0, 2.0], [3.0, 4.0]]})
    x, y = columns_of(pa.concat_tables([part, part.slice(1)]))
    assert x.tolist() == [[1, 2], [3, 4], [3, 4]] and y.tolist() == [0, 1, 1]


def test_fit_in_a_task_takes_little_memory_beside_the_rows():
    import tracemalloc

    import pyarrow as pa
    from shardfit.operators.newton import newton_in_task

    rng = np.random.default_rng(8)
    features = pa.ListArray.from_arrays(np.arange(0, 1_000_001, 10, dtype=np.int32), rng.normal(size=1_000_000))
    rows = pa.table({"gid": np.zeros(100_000, np.int32), "label": np.round(rng.random(100_000)), "features": features})
    fit = newton_in_task({0: dict(l2=1.0, l1=0.0, mean_loss=False, center=None, start=None)}, 100, 1e-10)
    whole = fit(rows)
    tracemalloc.start()
    try:
        cut = fit(pa.Table.from_batches(rows.to_batches(max_chunksize=5_000)))
        assert tracemalloc.get_traced_memory()[1] < rows.nbytes / 4
    finally:
        tracemalloc.stop()
    assert np.allclose(cut["coef"][0].as_py(), whole["coef"][0].as_py(), rtol=1e-9)
