"""One group's (proximal) Newton iteration as a pure state machine.

The same ``advance`` drives a group whether its loss derivatives come from a
distributed pass or from rows held in one task, so both paths give the same
iterates.  Only NumPy is imported: the module travels to workers by value.
"""

from __future__ import annotations

import numpy as np

from shardfit.operators.solvers import lasso_quadratic, newton_step


def new_state(p: int, start=None) -> dict:
    cand = np.zeros(p) if start is None else np.asarray(start, dtype=np.float64).copy()
    return dict(cand=cand, acc=None, f_acc=None, direction=None, t=1.0, it=0, hist=[], done=False,
                converged=False, result=None)


def objective(spec: dict, beta: np.ndarray, n: float, loss: float) -> float:
    s = 1.0 / n if spec["mean_loss"] else 1.0
    v = spec["center"] if spec["center"] is not None else 0.0
    return s * loss + 0.5 * spec["l2"] * float(np.sum((beta - v) ** 2)) + spec["l1"] * float(np.sum(np.abs(beta)))


def settled(step: np.ndarray, at: np.ndarray, tol: float | tuple[float, float]) -> bool:
    """Whether a step is below the absolute tolerance a coordinate, or below the relative one of the vector."""
    eps_abs, eps_rel = tol if isinstance(tol, tuple) else (tol, tol)
    size = float(np.linalg.norm(step))
    return size <= eps_abs * np.sqrt(len(step)) or size <= eps_rel * float(np.linalg.norm(at))


def advance(st: dict, spec: dict, n: float, loss: float, grad: np.ndarray, hess: np.ndarray,
            tol: float | tuple[float, float], record_history: bool = False) -> None:
    """Consume the derivatives at ``st['cand']`` and set the next candidate (or finish).

    Full steps are accepted while the objective does not rise; otherwise the
    step is halved.  With ``l1 > 0`` the step minimises the quadratic model
    plus the L1 term by coordinate descent (exact zeros).  A search that
    finds no better point has converged only where the quadratic model
    promised no gain beyond rounding.
    """
    st["it"] += 1
    cand = st["cand"]
    f_c = objective(spec, cand, n, loss)
    if record_history:
        st["hist"].append(f_c)
    if st["acc"] is not None and not (f_c <= st["f_acc"] + 1e-12 * abs(st["f_acc"])):
        st["t"] *= 0.5
        if st["t"] < 1e-12:
            st.update(done=True, converged=st["gain"] <= 1e-9 * max(1.0, abs(st["f_acc"])), result=st["acc"])
            return
        st["cand"] = st["acc"] + st["t"] * st["direction"]
        return
    st["acc"], st["f_acc"], st["t"] = cand, f_c, 1.0
    p = len(cand)
    s = 1.0 / n if spec["mean_loss"] else 1.0
    v = spec["center"] if spec["center"] is not None else 0.0
    g = s * grad + spec["l2"] * (cand - v)
    h = s * hess + spec["l2"] * np.eye(p)
    if spec["l1"] > 0:
        z = lasso_quadratic(h, h @ cand - g, spec["l1"], cand)
        d = z - cand
    else:
        d = -newton_step(h, g)
        z = cand + d
    st["gain"] = 0.5 * float(d @ h @ d)
    if settled(d, z, tol):
        st.update(done=True, converged=True, result=z)
        return
    st["direction"], st["cand"] = d, z


def finish_unconverged(st: dict) -> None:
    st.update(done=True, converged=False, result=st["acc"] if st["acc"] is not None else st["cand"])


def local_derivatives(parts: list[tuple[np.ndarray, np.ndarray]], beta: np.ndarray):
    """Loss, gradient and Hessian over rows given in parts, so that only one part's intermediate results are held."""
    loss, grad, hess = 0.0, 0.0, 0.0
    for x, y in parts:
        m = x @ beta
        s = np.exp(-np.logaddexp(0.0, -m))
        loss += float(np.sum(np.logaddexp(0.0, m) - y * m))
        w = s * (1.0 - s)
        grad = grad + x.T @ (s - y)
        hess = hess + x.T @ (x * w[:, None])
    return loss, grad, hess


def fit_local(parts: list[tuple[np.ndarray, np.ndarray]], spec: dict, max_iter: int, tol: float, start=None) -> dict:
    """The whole fit of one group whose rows are in memory, as features and labels of each part."""
    st = new_state(parts[0][0].shape[1], start)
    n = sum(len(y) for _, y in parts)
    while not st["done"] and st["it"] < max_iter:
        loss, grad, hess = local_derivatives(parts, st["cand"])
        advance(st, spec, n, loss, grad, hess, tol)
    if not st["done"]:
        finish_unconverged(st)
    return st


NEWTON_RESULT_SCHEMA = "gid int, coef array<double>, iterations int, converged boolean"


def columns_of(table) -> tuple[np.ndarray, np.ndarray]:
    """The features of an Arrow table as a matrix, and its labels, without an object for each row."""
    flat = [c.flatten().to_numpy(zero_copy_only=False) for c in table["features"].chunks]
    x = (flat[0] if len(flat) == 1 else np.concatenate(flat)).astype(np.float64, copy=False)
    return x.reshape(len(table), -1), table["label"].to_numpy().astype(np.float64, copy=False)


def _parts(table) -> list:
    """The batches of an Arrow table that have rows, as tables.  Their columns can be read without a copy."""
    return [part for b in table.to_batches() if len(part := table.from_batches([b]))]


def _result_table(fits: list[tuple[int, dict]]):
    import pyarrow as pa

    return pa.table({"gid": pa.array([g for g, _ in fits], pa.int32()),
                     "coef": pa.array([[float(v) for v in st["result"]] for _, st in fits], pa.list_(pa.float64())),
                     "iterations": pa.array([int(st["it"]) for _, st in fits], pa.int32()),
                     "converged": pa.array([bool(st["converged"]) for _, st in fits], pa.bool_())})


def models_in_task(cells: dict, specs: dict, max_iter: int, tol: float | tuple[float, float]):
    """``applyInArrow`` function fitting all models of one small block of cells; ``cells[block]`` lists ``(model, gids)``."""
    def run(table):
        parts = [(*columns_of(part), part["gid"].to_numpy()) for part in _parts(table)]
        fits = []
        for model, gids in cells[table["block"][0].as_py()]:
            mine = [(x, y, np.isin(gid, gids)) for x, y, gid in parts]
            rows = [(x, y) if of.all() else (x[of], y[of]) for x, y, of in mine if of.any()]
            fits.append((model, fit_local(rows, specs[model], max_iter, tol, specs[model]["start"])))
        return _result_table(fits)

    return run


def newton_in_task(specs: dict, max_iter: int, tol: float):
    """``applyInArrow`` function fitting one small group entirely inside its task."""
    def run(table):
        g = table["gid"][0].as_py()
        return _result_table([(g, fit_local([*map(columns_of, _parts(table))], specs[g], max_iter, tol, specs[g].get("start")))])

    return run
