"""Grouped logistic regression fits driven by distributed passes.

A *group* is any set of rows fitted as one model: a dataset, a shard of a
dataset, a (dataset, penalty) pair of a path, a (dataset, penalty, fold)
triple of cross-validation.  All groups advance together, so each iteration
is ONE Spark job over the cached rows, whatever the number of groups.

Objective of group g (``s`` = 1 for a summed loss, 1/n for a mean loss)::

    F(b) = s * sum_rows [log(1 + e^(x.b)) - y x.b] + l2/2 ||b - v||^2 + l1 ||b||_1

* ``l1 == 0``: damped Newton (full step, halved while the objective rises).
* ``l1 > 0``: proximal Newton -- each pass gives the gradient and Hessian,
  the driver minimises the quadratic model plus the L1 term by coordinate
  descent (exact zeros), and the step is halved while the objective rises.

Both converge quadratically, so a fit takes a handful of passes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from shardfit.operators import kernels, newton
from shardfit.operators.moments import logistic_moments
from shardfit.session import join_small, persist, spread_groups


@dataclass
class Problem:
    p: int
    n: int
    l2: float = 0.0
    l1: float = 0.0
    mean_loss: bool = False
    center: np.ndarray | None = None
    start: np.ndarray | None = None


@dataclass
class Fit:
    coef: np.ndarray
    iterations: int
    converged: bool
    objective: float = float("nan")
    history: list = field(default_factory=list)


def _spec(pr: Problem) -> dict:
    return dict(l2=pr.l2, l1=pr.l1, mean_loss=pr.mean_loss, center=pr.center,
                start=pr.start if pr.start is not None else (pr.center if pr.center is not None and pr.l1 == 0 else None))


# Groups with at most this many feature values (rows x width) are fitted
# entirely inside one task; larger ones advance by distributed passes.
IN_TASK_VALUES = 4_000_000


Tolerance = float | tuple[float, float]  # of the step: absolute and relative, or both in one


def fit_groups(rows: DataFrame, problems: dict[int, Problem], max_iter: int = 100, tol: Tolerance = 1e-10,
               record_history: bool = False, partitions: int | None = None,
               in_task_values: int = IN_TASK_VALUES) -> dict[int, Fit]:
    """Minimise each group's objective; ``rows`` has ``gid``, ``label``, ``features``.

    Groups whose size (``n * p``, known from ``problems``) is at most
    ``in_task_values`` run their whole fit in one ``applyInArrow`` task;
    the others advance together, one distributed pass per iteration.  Both
    apply ``newton.advance``, so the choice does not change the result.
    """
    results: dict[int, Fit] = {}
    small = [g for g, pr in problems.items() if pr.n * pr.p <= in_task_values and not record_history]
    if small:
        fn = newton.newton_in_task({g: _spec(problems[g]) for g in small}, max_iter, tol)
        sel = spread_groups(rows.filter(F.col("gid").isin(small)).select("gid", "label", "features"), "gid", len(small))
        out = sel.groupBy("gid").applyInArrow(fn, newton.NEWTON_RESULT_SCHEMA).toPandas()
        for r in out.itertuples():
            results[int(r.gid)] = Fit(np.asarray(r.coef, dtype=np.float64), int(r.iterations), bool(r.converged))
    large = {g: pr for g, pr in problems.items() if g not in set(small)}
    return results | _fit_by_passes(rows, large, max_iter, tol, record_history, partitions)


def _fit_by_passes(rows: DataFrame, problems: dict[int, Problem], max_iter: int, tol: Tolerance,
                   record_history: bool = False, partitions: int | None = None,
                   members: dict[int, list[int]] | None = None) -> dict[int, Fit]:
    """All models advance together, one distributed pass over the rows per iteration."""
    results: dict[int, Fit] = {}
    state = {g: newton.new_state(pr.p, _spec(pr)["start"]) for g, pr in problems.items()}
    specs = {g: _spec(problems[g]) for g in state}
    active = set(state)
    for _ in range(max_iter):
        if not active:
            break
        mom = logistic_moments(rows, {g: (state[g]["cand"], 0.0) for g in active}, hessian=True,
                               partitions=partitions, members=members)
        for g in list(active):
            m = mom.get(g)
            if m is None:
                active.discard(g)
                continue
            st = state[g]
            newton.advance(st, specs[g], m.n, m.loss, m.grad, m.hess, tol, record_history)
            if st["done"]:
                results[g] = Fit(st["result"], st["it"], st["converged"], st["f_acc"], st["hist"])
                active.discard(g)
    for g in active:
        st = state[g]
        newton.finish_unconverged(st)
        results[g] = Fit(st["result"], st["it"], False, st["f_acc"] if st["f_acc"] is not None else float("nan"),
                         st["hist"])
    return results


def gradient_descent_groups(rows_for_step, problems: dict[int, Problem], step: float = 0.1, reg: float = 1.0,
                            max_iter: int = 1000, tol: float = 1e-3, partitions: int | None = None,
                            ) -> dict[int, Fit]:
    """Decaying-step gradient descent on the mean loss plus ``reg/2 ||b||^2``.

    ``rows_for_step(t, groups)`` returns the rows of step ``t`` of the groups
    still going (all rows for full batches, a keyed subset for mini-batches).  For ``t = 1, 2, ...``:
    ``h = step / sqrt(t)``, ``b <- (1 - h reg) b - h g`` with ``g`` the mean
    gradient over the step's rows; from ``t = 2`` the run stops once the
    change is below ``tol * max(||b||, 1)``.  An empty batch leaves ``b``
    unchanged.  ``history`` holds the objective before each update.
    """
    beta = {g: np.zeros(pr.p) for g, pr in problems.items()}
    hist = {g: [] for g in problems}
    iters = {g: 0 for g in problems}
    done: dict[int, Fit] = {}
    active = set(problems)
    t = 0
    while active and t < max_iter:
        t += 1
        mom = logistic_moments(rows_for_step(t, sorted(active)), {g: (beta[g], 0.0) for g in active}, hessian=False,
                               partitions=partitions)
        h = step / np.sqrt(t)
        for g in list(active):
            m = mom.get(g)
            b = beta[g]
            iters[g] = t
            if m is None or m.n == 0:
                hist[g].append(float("nan"))
                new = b
            else:
                hist[g].append(m.loss / m.n + 0.5 * reg * float(b @ b))
                new = (1.0 - h * reg) * b - h * (m.grad / m.n)
            change = np.linalg.norm(new - b)
            beta[g] = new
            if t >= 2 and change < tol * max(np.linalg.norm(new), 1.0):
                done[g] = Fit(new, t, True, history=hist[g])
                active.discard(g)
    for g in active:
        done[g] = Fit(beta[g], iters[g], False, history=hist[g])
    return done


# ---------------------------------------------------------------------------
# Keyed groups: map key columns to dense integer ids, fit, and turn results
# back into DataFrames.
# ---------------------------------------------------------------------------


# Bytes of cached rows per partition for the iterative passes.
PARTITION_BYTES = 32 * 1024 * 1024


@dataclass
class GroupedRows:
    rows: DataFrame            # gid, label, features (+ extra columns), cached
    keys: list[str]
    groups: list[tuple]        # key tuple of each gid
    sizes: dict[int, int]      # rows per gid
    widths: dict[int, int]     # feature width per gid
    partitions: int = 1        # upper bound on the partitions of ``rows``

    def unpersist(self):
        self.rows.unpersist()


def group_rows(rows: DataFrame, keys: list[str], keep: tuple[str, ...] = ()) -> GroupedRows:
    """Number the groups of ``rows`` and cache ``(gid, label, features)``.

    One small aggregate gives each group's size and width; its result has one
    row per group (bounded by the registry and the job's parameters), so the
    key-to-id table is broadcast.
    """
    spark = rows.sparkSession
    stats = (rows.groupBy(*keys).agg(F.count("*").alias("n"), F.max(F.size("features")).alias("p"))
             .orderBy(*keys).collect())
    groups = [tuple(r[k] for k in keys) for r in stats]
    ids = spark.createDataFrame([(*grp, i) for i, grp in enumerate(groups)],
                                rows.select(*keys).schema.add("gid", IntegerType()))
    tagged = join_small(rows, ids, keys, small_rows=len(groups)).select("gid", "label", "features", *keep)
    # Size the cached input from its measured volume (rows x width x 8 bytes):
    # a pass costs one Python task per partition, so tiny inputs collapse to
    # one task while large inputs keep their scan parallelism.
    volume = sum(r["n"] * (r["p"] + 2) * 8 for r in stats)
    target = max(1, -(-volume // PARTITION_BYTES))
    cached = persist(tagged.coalesce(target))
    return GroupedRows(cached, keys, groups, {i: r["n"] for i, r in enumerate(stats)},
                       {i: r["p"] for i, r in enumerate(stats)}, partitions=target)


@dataclass
class CellModel:
    """A model that learns from the rows of some groups (cells) of a ``GroupedRows``."""
    key: tuple
    cells: list[int]
    l2: float = 0.0
    l1: float = 0.0


def _blocks(models: list[CellModel]) -> dict[int, int]:
    """A number for each cell, shared by cells that some model combines."""
    root: dict[int, int] = {}

    def find(c: int) -> int:
        while root.setdefault(c, c) != c:
            root[c] = c = root[root[c]]
        return c

    for m in models:
        for c in m.cells:
            root[find(c)] = find(m.cells[0])
    return {c: find(c) for c in root}


def fit_cell_models(gr: GroupedRows, models: list[CellModel], max_iter: int = 100, tol: Tolerance = 1e-10,
                    in_task_values: int = IN_TASK_VALUES) -> list[Fit]:
    """Fits models that share rows, without a copy of the rows for each model.

    Rows lie in cells, cached once.  In a distributed pass a task computes the derivatives of all models that
    learn from a cell while it has the cell's rows at hand.  Cells that models combine, and that are small together, go to one task.
    """
    problems = {i: Problem(p=gr.widths[m.cells[0]], n=sum(gr.sizes[c] for c in m.cells), l2=m.l2, l1=m.l1)
                for i, m in enumerate(models)}
    block = _blocks(models)
    values: dict[int, int] = {}
    for c, b in block.items():
        values[b] = values.get(b, 0) + gr.sizes[c] * gr.widths[c]
    small = {b for b, v in values.items() if v <= in_task_values}
    of_block: dict[int, list] = {}
    members: dict[int, list[int]] = {}
    for i, m in enumerate(models):
        if (b := block[m.cells[0]]) in small:
            of_block.setdefault(b, []).append((i, m.cells))
        else:
            for c in m.cells:
                members.setdefault(c, []).append(i)
    fits: dict[int, Fit] = {}
    if of_block:
        run = newton.models_in_task(of_block, {i: _spec(pr) for i, pr in problems.items()}, max_iter, tol)
        cells = [(c, b) for c, b in block.items() if b in small]
        ids = gr.rows.sparkSession.createDataFrame(cells, "gid int, block int")
        rows = join_small(gr.rows.select("gid", "label", "features"), ids, "gid", small_rows=len(cells))
        for r in spread_groups(rows, "block", len(of_block)).groupBy("block").applyInArrow(run, newton.NEWTON_RESULT_SCHEMA).toPandas().itertuples():
            fits[int(r.gid)] = Fit(np.asarray(r.coef, dtype=np.float64), int(r.iterations), bool(r.converged))
    large = {i: problems[i] for i, m in enumerate(models) if block[m.cells[0]] not in small}
    fits |= _fit_by_passes(gr.rows, large, max_iter, tol, partitions=gr.partitions, members=members)
    return [fits[i] for i in range(len(models))]


def coefficient_frame(spark: SparkSession, gr: GroupedRows, fits: dict[int, Fit], key_types: str,
                      extra: bool = False) -> DataFrame:
    """Long table ``(keys..., feature, coef[, iterations, converged])``; features are 1-based."""
    return coefficient_rows(spark, [(gr.groups[g], fit) for g, fit in sorted(fits.items())], key_types, extra)


def coefficient_rows(spark: SparkSession, fits: list[tuple[tuple, Fit]], key_types: str, extra: bool = False) -> DataFrame:
    """As ``coefficient_frame``, from fits with their keys."""
    recs = []
    for key, fit in fits:
        for j, c in enumerate(fit.coef, start=1):
            base = (*key, j, float(c) + 0.0)
            recs.append(base + ((int(fit.iterations), bool(fit.converged)) if extra else ()))
    schema = f"{key_types}, feature int, coef double" + (", iterations int, converged boolean" if extra else "")
    return spark.createDataFrame(recs, schema)


def descend_groups(gr: GroupedRows, step: float = 0.1, reg: float = 1.0, max_iter: int = 1000, tol: float = 1e-3,
                   batch_share: float | None = None, batch_seed: int = 10000, id_col: str = "obs_id",
                   in_task_values: int = IN_TASK_VALUES) -> dict[int, Fit]:
    """Decaying-step descent for every group of ``gr`` (see ``gradient_descent_groups``).

    Groups whose size is checked to be small run entirely in one
    ``applyInPandas`` task; the others iterate with distributed passes.
    Both apply the same rule, so the split does not change results.
    """
    from shardfit.functions.columns import keyed_below

    small = [g for g in range(len(gr.groups)) if gr.sizes[g] * gr.widths[g] <= in_task_values]
    large = {g: Problem(p=gr.widths[g], n=gr.sizes[g]) for g in range(len(gr.groups)) if g not in set(small)}
    fits: dict[int, Fit] = {}
    if small:
        fn = kernels.gd_in_task({g: gr.widths[g] for g in small}, step, reg, max_iter, tol, batch_share,
                                batch_seed, id_col)
        cols = ["gid", "label", "features"] + ([id_col] if batch_share is not None else [])
        sel = spread_groups(gr.rows.filter(F.col("gid").isin(small)).select(*cols), "gid", len(small))
        out = sel.groupBy("gid").applyInPandas(fn, kernels.GD_RESULT_SCHEMA).toPandas()
        for g, grp in out.groupby("gid"):
            fin = grp[grp["final"]].iloc[0]
            hist = grp[~grp["final"]].sort_values("iteration")["loss"].astype(float).tolist()
            fits[int(g)] = Fit(np.asarray(fin["coef"], dtype=np.float64), int(fin["iteration"]),
                               bool(fin["converged"]), history=hist)
    if large:
        if batch_share is None:
            # The same rows serve every step, so they are turned into blocks of numbers once.
            blocks = persist(gr.rows.filter(F.col("gid").isin(list(large))).select("gid", "label", "features")
                             .mapInArrow(kernels.row_blocks, kernels.BLOCK_SCHEMA))

            def rows_for(t, groups):
                return blocks.filter(F.col("gid").isin(groups))
        else:
            blocks = None

            def rows_for(t, groups):
                return gr.rows.filter(F.col("gid").isin(groups)).filter(keyed_below(batch_seed + t, id_col, batch_share))
        try:
            fits.update(gradient_descent_groups(rows_for, large, step=step, reg=reg, max_iter=max_iter, tol=tol,
                                                partitions=gr.partitions))
        finally:
            if blocks is not None:
                blocks.unpersist()
    return fits
