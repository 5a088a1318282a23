"""Per-task kernels run by ``mapInArrow``.

This module only imports NumPy and PyArrow and is pickled by value, so the
workers need nothing but those two libraries.  Each kernel folds the Arrow
batches of one partition into partial sums per group and emits them in long
form ``(gid, slot, value)``; Spark then adds the partials of all partitions
with an ordinary ``groupBy(gid, slot).sum``.  Nothing leaves a task except
O(p^2) numbers per group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PARTIAL_SCHEMA = "gid int, slot int, value double"


def _sigmoid(m):
    return np.exp(-np.logaddexp(0.0, -m))


def _group_slices(gids):
    """Row positions of each distinct gid in a batch."""
    order = np.argsort(gids, kind="stable")
    sg = gids[order]
    cuts = np.flatnonzero(np.diff(sg)) + 1
    starts = np.concatenate(([0], cuts))
    ends = np.concatenate((cuts, [len(sg)]))
    for s, e in zip(starts, ends):
        yield int(sg[s]), order[s:e]


def _matrix(feats, idx, p):
    rows = feats.take(pa.array(idx))
    flat = rows.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(idx), p)


BLOCK_SCHEMA = "gid int, label binary, features binary"


def row_blocks(batches):
    """Kernel packing the rows of each group in a batch into one row: their labels, and their features row by row, as doubles."""
    for b in batches:
        if b.num_rows == 0:
            continue
        y, feats = b.column("label").to_numpy(zero_copy_only=False).astype(np.float64), b.column("features")
        blocks = [(g, y[idx].tobytes(), feats.take(pa.array(idx)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).tobytes())
                  for g, idx in _group_slices(b.column("gid").to_numpy(zero_copy_only=False))]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in blocks], t) for k, t in enumerate((pa.int32(), pa.binary(), pa.binary()))],
                                         names=["gid", "label", "features"])


def _grouped(b, labels, features):
    """Each group of a batch of rows or of blocks, with functions that give its features as a matrix and its labels."""
    gids = b.column("gid").to_numpy(zero_copy_only=False)
    if pa.types.is_binary(features.type):
        for i, g in enumerate(gids):
            yield (int(g), lambda p: np.frombuffer(features[i].as_buffer(), np.float64).reshape(-1, p),
                   lambda: np.frombuffer(labels[i].as_buffer(), np.float64))
        return
    y = labels.to_numpy(zero_copy_only=False).astype(np.float64)
    for g, idx in _group_slices(gids):
        yield g, lambda p: _matrix(features, idx, p), lambda: y[idx]


def logistic_partials(params: dict, hessian: bool, members: dict | None = None):
    """Kernel computing, per model, row count, summed log-loss, gradient and Hessian.

    ``params[model] = (beta, offset)``.  ``members[gid]`` lists the models that learn from a group's rows; without it
    each group is a model of its own.  Groups without a model in ``params`` are skipped.
    Slots: 0 = rows, 1 = sum of ``log(1+e^m) - y m``, 2..p+1 = ``sum (s(m)-y) x``,
    then the upper triangle (row-major) of ``sum s(m)(1-s(m)) x x'``.
    """

    def run(batches):
        acc = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            for g, matrix, labels in _grouped(b, b.column("label"), b.column("features")):
                models = [k for k in ((g,) if members is None else members.get(g, ())) if k in params]
                if not models:
                    continue
                p = params[models[0]][0].shape[0]
                x, y = matrix(p), labels()
                for k in models:
                    beta, off = params[k]
                    m = x @ beta + off
                    s = _sigmoid(m)
                    a = acc.get(k)
                    if a is None:
                        a = acc[k] = [0.0, 0.0, np.zeros(p), np.zeros((p, p)) if hessian else None]
                    a[0] += len(y)
                    a[1] += float(np.sum(np.logaddexp(0.0, m) - y * m))
                    a[2] += x.T @ (s - y)
                    if hessian:
                        w = s * (1.0 - s)
                        a[3] += x.T @ (x * w[:, None])
        gid_parts, slot_parts, val_parts = [], [], []
        for g, (n, loss, grad, h) in acc.items():
            vals = [np.array([n, loss]), grad]
            if hessian:
                vals.append(h[np.triu_indices(h.shape[0])])
            v = np.concatenate(vals)
            gid_parts.append(np.full(len(v), g, dtype=np.int32))
            slot_parts.append(np.arange(len(v), dtype=np.int32))
            val_parts.append(v)
        if gid_parts:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(gid_parts)), pa.array(np.concatenate(slot_parts)),
                 pa.array(np.concatenate(val_parts))], names=["gid", "slot", "value"])

    return run


MIXTURE_SLOTS = 5  # per component: s0, s1 and s2 about the current mean, raw s1, raw s2


def mixture_partials(params: dict, gid_col: str = "gid", value_col: str = "value", count_col: str = "cnt"):
    """Kernel for one EM pass of a univariate normal mixture per group.

    ``params[gid] = (weights, means, stddevs)``.  Rows carry a value and the
    number of readings with that value.  Per component k the slots are
    ``sum g_k``, ``sum g_k (x - mu_k)``, ``sum g_k (x - mu_k)^2``, ``sum g_k x``,
    ``sum g_k x^2``; the last slot is the log-likelihood ``sum ln sum_k w_k N(x)``.
    Responsibilities are computed in log space, so they sum to one even for
    values far from every component.
    """

    def run(batches):
        acc = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            gids = b.column(gid_col).to_numpy(zero_copy_only=False)
            x_all = b.column(value_col).to_numpy(zero_copy_only=False).astype(np.float64)
            c_all = b.column(count_col).to_numpy(zero_copy_only=False).astype(np.float64)
            for g, idx in _group_slices(gids):
                prm = params.get(g)
                if prm is None:
                    continue
                v = mixture_sums(x_all[idx], c_all[idx], *prm)
                a = acc.get(g)
                acc[g] = v if a is None else a + v
        gid_parts, slot_parts, val_parts = [], [], []
        for g, v in acc.items():
            gid_parts.append(np.full(len(v), g, dtype=np.int32))
            slot_parts.append(np.arange(len(v), dtype=np.int32))
            val_parts.append(v)
        if gid_parts:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(gid_parts)), pa.array(np.concatenate(slot_parts)),
                 pa.array(np.concatenate(val_parts))], names=["gid", "slot", "value"])

    return run


def mixture_sums(x, c, w, mu, sd):
    """EM sums of one group's (value, count) rows at parameters ``(w, mu, sd)`` (see ``mixture_partials``)."""
    w, mu, sd = (np.asarray(a, dtype=np.float64) for a in (w, mu, sd))
    x = np.asarray(x, dtype=np.float64)[:, None]
    c = np.asarray(c, dtype=np.float64)
    z = (x - mu[None, :]) / sd[None, :]
    lw = np.log(w)[None, :] - np.log(sd)[None, :] - 0.5 * z * z
    top = lw.max(axis=1, keepdims=True)
    e = np.exp(lw - top)
    tot = e.sum(axis=1, keepdims=True)
    gam = e / tot
    ll = float(np.sum(c * (top[:, 0] + np.log(tot[:, 0]) - 0.5 * np.log(2.0 * np.pi))))
    cg = gam * c[:, None]
    dx = x - mu[None, :]
    k = len(mu)
    v = np.empty(k * MIXTURE_SLOTS + 1)
    v[0:k] = cg.sum(axis=0)
    v[k:2 * k] = (cg * dx).sum(axis=0)
    v[2 * k:3 * k] = (cg * dx * dx).sum(axis=0)
    v[3 * k:4 * k] = (cg * x).sum(axis=0)
    v[4 * k:5 * k] = (cg * x * x).sum(axis=0)
    v[5 * k] = ll
    return v


def em_update(stats, n, key_sd, w, mu, sd, sd_floor, count_floor):
    """One M-step from the sums of a pass.

    Returns ``(new parameters or None when degenerate, change, loglik at the
    old parameters)``.  The change is the summed absolute change of means and
    deviations; the weights take no part in it.
    """
    k = len(w)
    s0 = stats[0:k]
    with np.errstate(divide="ignore", invalid="ignore"):
        shift = stats[k:2 * k] / s0
        nmu = mu + shift
        nsd = np.sqrt(np.maximum(stats[2 * k:3 * k] / s0 - shift * shift, 0.0))
        nw = s0 / n
    ll = float(stats[k * MIXTURE_SLOTS])
    vals = np.concatenate([nw, nmu, nsd])
    if not np.all(np.isfinite(vals)) or np.any(nsd < sd_floor * key_sd) or np.any(s0 < count_floor * n):
        return None, float("nan"), ll
    change = float(np.sum(np.abs(nmu - mu)) + np.sum(np.abs(nsd - sd)))
    return (nw, nmu, nsd), change, ll


EM_RESULT_SCHEMA = ("gid int, final boolean, iteration int, w array<double>, mu array<double>, "
                    "sd array<double>, loglik double, status string")


def em_in_task(starts: dict, meta: dict, max_iter: int, tol: float, sd_floor: float, count_floor: float,
               record_history: bool):
    """``applyInPandas`` function running a whole EM fit for one group held in the task.

    Used only for groups whose size was checked to be small; it applies the
    same update (``mixture_sums``, ``em_update``) as the distributed loop.
    """
    import pandas as pd

    def run(pdf):
        g = int(pdf["gid"].iloc[0])
        x = pdf["value"].to_numpy(dtype=np.float64)
        c = pdf["cnt"].to_numpy(dtype=np.float64)
        n, key_sd = meta[g]
        w, mu, sd = (np.asarray(a, dtype=np.float64) for a in starts[g])
        rows = []
        status, it = "not_converged", 0
        final = (w, mu, sd)
        while it < max_iter:
            stats = mixture_sums(x, c, w, mu, sd)
            new, change, ll = em_update(stats, n, key_sd, w, mu, sd, sd_floor, count_floor)
            if record_history:
                rows.append((g, False, it, list(w), list(mu), list(sd), ll, None))
            it += 1
            if new is None:
                status, final = "degenerate", None
                break
            w, mu, sd = new
            final = new
            if change <= tol:
                status = "converged"
                break
        if record_history and final is not None:
            ll = float(mixture_sums(x, c, *final)[len(final[0]) * MIXTURE_SLOTS])
            rows.append((g, False, it, list(final[0]), list(final[1]), list(final[2]), ll, None))
        if final is None:
            rows.append((g, True, it, None, None, None, None, status))
        else:
            rows.append((g, True, it, list(final[0]), list(final[1]), list(final[2]), None, status))
        return pd.DataFrame(rows, columns=["gid", "final", "iteration", "w", "mu", "sd", "loglik", "status"])

    return run


GD_RESULT_SCHEMA = "gid int, final boolean, iteration int, coef array<double>, loss double, converged boolean"


def _md5_uniform(seed, ids):
    import hashlib
    out = np.empty(len(ids))
    for i, v in enumerate(ids):
        h = int(hashlib.md5(f"{seed}:{int(v)}".encode()).hexdigest()[:13], 16)
        out[i] = (h + 0.5) / float(2 ** 52)
    return out


def gd_in_task(widths: dict, step: float, reg: float, max_iter: int, tol: float, batch_share, batch_seed: int,
               id_col: str = "obs_id"):
    """``applyInPandas`` function running a whole decaying-step descent for one small group.

    Same rule as the distributed loop: ``h = step/sqrt(t)``,
    ``b <- (1 - h reg) b - h g``; mini-batches use the same keyed uniform
    ``u(batch_seed + t, id) < batch_share``.
    """
    import pandas as pd

    def run(pdf):
        g = int(pdf["gid"].iloc[0])
        p = widths[g]
        x = np.vstack(pdf["features"].to_numpy()).reshape(len(pdf), p) if len(pdf) else np.zeros((0, p))
        y = pdf["label"].to_numpy(dtype=np.float64)
        ids = pdf[id_col].to_numpy() if batch_share is not None else None
        b = np.zeros(p)
        rows = []
        converged = False
        t = 0
        while t < max_iter:
            t += 1
            if batch_share is None:
                xs, ys = x, y
            else:
                keep = _md5_uniform(batch_seed + t, ids) < batch_share
                xs, ys = x[keep], y[keep]
            if len(ys) == 0:
                rows.append((g, False, t, None, float("nan"), None))
                new = b
            else:
                m = xs @ b
                loss = float(np.sum(np.logaddexp(0.0, m) - ys * m)) / len(ys) + 0.5 * reg * float(b @ b)
                rows.append((g, False, t, None, loss, None))
                grad = xs.T @ (_sigmoid(m) - ys) / len(ys)
                h = step / np.sqrt(t)
                new = (1.0 - h * reg) * b - h * grad
            change = float(np.linalg.norm(new - b))
            b = new
            if t >= 2 and change < tol * max(float(np.linalg.norm(new)), 1.0):
                converged = True
                break
        rows.append((g, True, t, list(b), None, converged))
        return pd.DataFrame(rows, columns=["gid", "final", "iteration", "coef", "loss", "converged"])

    return run


def sparse_logistic_partials(params: dict, gid_col: str = "gid", label_col: str = "label",
                             indices_col: str = "indices", values_col: str = "values"):
    """Kernel: per group, rows, summed log-loss and dense gradient for sparse rows.

    ``params[gid] = (w, bias)``: ``w`` has one weight per 1-based index, the
    margin is ``sum values * w[index - 1] + bias``.  Slots: 0 = rows,
    1 = loss, 2 = bias gradient, 3.. = feature gradient.
    """

    def run(batches):
        acc = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            gids = b.column(gid_col).to_numpy(zero_copy_only=False)
            y_all = b.column(label_col).to_numpy(zero_copy_only=False).astype(np.float64)
            idx_col = b.column(indices_col)
            val_col = b.column(values_col)
            for g, rows in _group_slices(gids):
                prm = params.get(g)
                if prm is None:
                    continue
                w, bias = prm
                ii = idx_col.take(pa.array(rows))
                vv = val_col.take(pa.array(rows))
                flat_i = ii.flatten().to_numpy(zero_copy_only=False).astype(np.int64) - 1
                flat_v = vv.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                lengths = np.diff(ii.offsets.to_numpy())
                owner = np.repeat(np.arange(len(rows)), lengths)
                m = np.bincount(owner, weights=flat_v * w[flat_i], minlength=len(rows)) + bias
                y = y_all[rows]
                r = _sigmoid(m) - y
                loss = float(np.sum(np.logaddexp(0.0, m) - y * m))
                grad = np.bincount(flat_i, weights=flat_v * r[owner], minlength=len(w))
                a = acc.get(g)
                if a is None:
                    a = acc[g] = [0.0, 0.0, 0.0, np.zeros(len(w))]
                a[0] += len(rows)
                a[1] += loss
                a[2] += float(r.sum())
                a[3] += grad
        gid_parts, slot_parts, val_parts = [], [], []
        for g, (n, loss, gb, grad) in acc.items():
            v = np.concatenate([[n, loss, gb], grad])
            nz = np.flatnonzero(v)
            nz = np.union1d(nz, [0, 1, 2])
            gid_parts.append(np.full(len(nz), g, dtype=np.int32))
            slot_parts.append(nz.astype(np.int32))
            val_parts.append(v[nz])
        if gid_parts:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(gid_parts)), pa.array(np.concatenate(slot_parts)),
                 pa.array(np.concatenate(val_parts))], names=["gid", "slot", "value"])

    return run
