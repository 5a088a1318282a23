"""Lasso logistic regression by ADMM, with the history of every group's iterations.

The method is that of Boyd et al. (2011): scaled dual variable (sec. 3.1.1), residual tolerances (3.3.1),
residual balancing (3.4.1), over-relaxation (3.4.3) and an inexact first step (3.4.4), which is here one Newton step.  An
iteration thus needs the loss derivatives once.  Small groups find them within one task, large ones in one pass over
the rows for all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.operators.fitting import GroupedRows
from shardfit.operators.moments import logistic_moments
from shardfit.session import spread_groups

IN_TASK_VALUES = 4_000_000
RELAXATION = 1.5
TOLERANCE = 1e-6
BALANCED_UNTIL = 200  # the penalty must come to rest for the iterations to converge
TRACE = ("gid int, iteration int, r_primal double, r_dual double, eps_primal double, eps_dual double, rho double, "
         "objective double, converged boolean, coefs array<double>")


@dataclass
class Split:
    """Iterates of one group: ``smooth`` follows the loss, ``sparse`` the penalty, ``price`` their disagreement."""

    smooth: np.ndarray
    sparse: np.ndarray
    price: np.ndarray
    rho: float = 1.0
    done: bool = False
    history: list[tuple] = field(default_factory=list)

    @classmethod
    def start(cls, width: int) -> Split:
        return cls(np.zeros(width), np.zeros(width), np.zeros(width))

    def iterate(self, gradient: np.ndarray, hessian: np.ndarray, lam: float) -> None:
        """One iteration from the derivatives of the summed log-loss at ``smooth``."""
        width, rho, old = len(self.smooth), self.rho, self.sparse
        pull = gradient + rho * (self.smooth - old + self.price)
        self.smooth = self.smooth - np.linalg.solve(hessian + rho * np.eye(width), pull)
        mixed = RELAXATION * self.smooth + (1 - RELAXATION) * old
        wanted = mixed + self.price
        self.sparse = wanted - np.clip(wanted, -lam / rho, lam / rho)
        self.price = wanted - self.sparse
        size = np.linalg.norm
        residuals = size(self.smooth - self.sparse), rho * size(self.sparse - old)
        scales = max(size(self.smooth), size(self.sparse)), rho * size(self.price)
        limits = tuple(TOLERANCE * (np.sqrt(width) + s) for s in scales)
        self.done = residuals[0] <= limits[0] and residuals[1] <= limits[1]
        self.history.append((len(self.history), *map(float, residuals + limits), rho))
        if len(self.history) < BALANCED_UNTIL:
            ratio = residuals[0] / max(residuals[1], 1e-300)
            factor = 2.0 if ratio > 10 else 0.5 if ratio < 0.1 else 1.0
            self.rho, self.price = rho * factor, self.price / factor

    def row(self, gid: int, objective: float | None) -> tuple:
        step, *figures = self.history[-1]
        return gid, int(step), *map(float, figures), objective, bool(self.done), [float(v) + 0.0 for v in self.sparse]


def _in_one_task(widths: dict[int, int], lam: float, max_iter: int, every: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        gid = int(rows["gid"].iloc[0])
        x = np.vstack(rows["features"].to_numpy()).reshape(len(rows), widths[gid])
        y = rows["label"].to_numpy(dtype=np.float64)
        state, trace = Split.start(widths[gid]), []
        while not state.done and len(trace) < max_iter:
            p = 0.5 * (1 + np.tanh(0.5 * (x @ state.smooth)))
            state.iterate(x.T @ (p - y), (x * (p * (1 - p))[:, None]).T @ x, lam)
            objective = None
            if len(trace) % every == 0:
                m = x @ state.sparse
                objective = float((np.logaddexp(0.0, m) - y * m).sum() + lam * np.abs(state.sparse).sum())
            trace.append(state.row(gid, objective))
        return pd.DataFrame(trace, columns=[c.split()[0] for c in TRACE.split(", ")])

    return run


def _over_all_tasks(gr: GroupedRows, groups: list[int], lam: float, max_iter: int, every: int) -> DataFrame:
    states, trace = {g: Split.start(gr.widths[g]) for g in groups}, []
    for step in range(max_iter):
        going = {g: s for g, s in states.items() if not s.done}
        if not going:
            break
        at = logistic_moments(gr.rows, {g: (s.smooth, 0.0) for g, s in going.items()}, hessian=True, partitions=gr.partitions)
        for g, s in going.items():
            s.iterate(at[g].grad, at[g].hess, lam)
        losses = {} if step % every else logistic_moments(
            gr.rows, {g: (s.sparse, 0.0) for g, s in going.items()}, hessian=False, partitions=gr.partitions)
        trace += [s.row(g, float(losses[g].loss + lam * np.abs(s.sparse).sum()) if losses else None) for g, s in going.items()]
    return gr.rows.sparkSession.createDataFrame(trace, TRACE)


def admm_traces(gr: GroupedRows, lam: float = 1.0, max_iter: int = 1000, every: int = 10,
                in_task_values: int = IN_TASK_VALUES) -> DataFrame:
    """One row per group and iteration, as in ``TRACE``; ``objective`` is filled every ``every`` iterations."""
    small = [g for g in range(len(gr.groups)) if gr.sizes[g] * gr.widths[g] <= in_task_values]
    large = sorted(set(range(len(gr.groups))) - set(small))
    traces = []
    if small:
        rows = gr.rows.filter(F.col("gid").isin(small)).select("gid", "label", "features")
        run = _in_one_task({g: gr.widths[g] for g in small}, lam, max_iter, every)
        traces.append(spread_groups(rows, "gid", len(small)).groupBy("gid").applyInPandas(run, TRACE))
    if large:
        traces.append(_over_all_tasks(gr, large, lam, max_iter, every))
    return traces[0] if len(traces) == 1 else traces[0].unionByName(traces[1])
