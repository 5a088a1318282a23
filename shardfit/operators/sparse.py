"""Logistic fits on wide sparse rows with Spark ML's L-BFGS / OWL-QN.

For very wide inputs (tens of thousands of features) a Hessian does not fit,
so the quasi-Newton solver of Spark ML is used; its aggregation sends O(p)
numbers per partition.  Two details make it solve the intended problem:

* A bias is a trailing constant feature penalised like the others.  Spark ML
  gives any constant column a zero weight, so about half the rows (chosen by
  a keyed uniform) are replaced by ``(-x, 1 - y)``: the log-loss of every row
  is unchanged, and the bias column is no longer constant.
* Rows are handed to Spark's own LIBSVM reader as canonical text lines in the
  shared work folder (a new folder per run), which builds sparse vectors
  inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.functions.columns import keyed_uniform
from shardfit.session import run_id, work_dir

FLIP_SEED = 9000


@dataclass
class SparseFit:
    weights: np.ndarray          # p feature weights followed by the bias weight
    objective_history: list
    iterations: int


def _canonical_lines(rows: DataFrame, p: int, id_col: str) -> DataFrame:
    flip = keyed_uniform(FLIP_SEED, id_col) < F.lit(0.5)
    sign = F.when(flip, F.lit(-1.0)).otherwise(F.lit(1.0))
    label = F.when(flip, F.lit(1.0) - F.col("label")).otherwise(F.col("label"))
    pairs = F.transform(F.arrays_zip("indices", "values"),
                        lambda s: F.concat(s["indices"].cast("string"), F.lit(":"), (s["values"] * sign).cast("string")))
    bias = F.concat(F.lit(f"{p + 1}:"), sign.cast("string"))
    body = F.concat_ws(" ", F.array_append(pairs, bias))
    return rows.select(F.concat_ws(" ", F.when(label == 1.0, "1").otherwise("0"), body).alias("value"))


def fit_sparse_logistic(rows: DataFrame, p: int, reg: float, l1: bool, max_iter: int = 500, tol: float = 1e-10,
                        id_col: str = "line_id", folder: str | None = None) -> SparseFit:
    """Minimise ``mean log-loss + reg * (||w||_1 or ||w||^2 / 2)`` over ``p`` features and a bias.

    ``rows`` has ``label``, ``indices`` (1-based, ascending), ``values`` and
    ``id_col``.  Returns the ``p + 1`` weights (bias last).
    """
    spark = rows.sparkSession
    path = folder or f"{work_dir(spark)}/sparse-fits/{run_id()}"
    _canonical_lines(rows, p, id_col).write.mode("errorifexists").text(path)
    data = spark.read.format("libsvm").option("numFeatures", p + 1).load(path)
    lr = LogisticRegression(maxIter=max_iter, tol=tol, regParam=reg, elasticNetParam=1.0 if l1 else 0.0,
                            fitIntercept=False, standardization=False, family="binomial")
    model = lr.fit(data)
    w = model.coefficients.toArray().astype(np.float64)
    hist = list(model.summary.objectiveHistory)
    return SparseFit(w, hist, model.summary.totalIterations)


def sparse_margin(coefs: str = "w") -> F.Column:
    """``x.w[1..p] + w[p+1]`` for sparse rows (``indices``, ``values``) joined to a weight array."""
    return F.aggregate(F.arrays_zip("indices", "values"), F.element_at(coefs, -1),
                       lambda acc, s: acc + s["values"] * F.element_at(coefs, s["indices"]))


# ---------------------------------------------------------------------------
# L-BFGS on the unscaled L2 problem, every group advanced in the same passes.
# ---------------------------------------------------------------------------


def sparse_loss_grad(rows: DataFrame, params: dict[int, tuple[np.ndarray, float]], widths: dict[int, int]) -> dict:
    """One pass: ``{gid: (n, loss_sum, grad over p features then the bias)}`` for sparse rows."""
    from shardfit.operators import kernels

    if not params:
        return {}
    part = rows.select("gid", "label", "indices", "values").mapInArrow(
        kernels.sparse_logistic_partials(params), kernels.PARTIAL_SCHEMA)
    pdf = part.groupBy("gid", "slot").agg(F.sum("value").alias("value")).toPandas()
    out = {}
    for g, grp in pdf.groupby("gid"):
        g = int(g)
        v = np.bincount(grp["slot"].to_numpy(), weights=grp["value"].to_numpy(), minlength=3 + widths[g])
        out[g] = (v[0], v[1], np.concatenate([v[3:], [v[2]]]))
    return out


def lbfgs_l2_groups(rows: DataFrame, widths: dict[int, int], reg: float, max_iter: int = 100, tol: float = 1e-10,
                    corrections: int = 10) -> dict[int, SparseFit]:
    """Minimise ``mean log-loss + reg/2 ||w||^2`` (bias weight included) per group by L-BFGS.

    The objective is strongly convex with curvature at least ``reg``, so
    unscaled L-BFGS converges in few passes.  The step is found by
    backtracking (Armijo), each trial costing one pass for all groups at once.
    A group stops after ``max_iter`` iterations or when the relative decrease
    of the objective or the gradient norm falls below ``tol``.
    """
    state = {}
    for g, p in widths.items():
        state[g] = dict(x=np.zeros(p + 1), f=None, g=None, s=[], y=[], d=None, t=1.0, it=0, hist=[])
    active = set(widths)
    trials = {g: state[g]["x"] for g in active}
    done: dict[int, SparseFit] = {}
    while active:
        res = sparse_loss_grad(rows, {g: (trials[g][:-1], float(trials[g][-1])) for g in active}, widths)
        for g in list(active):
            st = state[g]
            n, loss, grad = res[g]
            xt = trials[g]
            f = loss / n + 0.5 * reg * float(xt @ xt)
            gr = grad / n + reg * xt
            if st["f"] is None:
                st.update(x=xt, f=f, g=gr)
                st["hist"].append(f)
            elif f <= st["f"] + 1e-4 * st["t"] * float(st["g"] @ st["d"]) or st["t"] < 1e-10:
                s_vec, y_vec = xt - st["x"], gr - st["g"]
                if float(s_vec @ y_vec) > 1e-12:
                    st["s"].append(s_vec)
                    st["y"].append(y_vec)
                    st["s"], st["y"] = st["s"][-corrections:], st["y"][-corrections:]
                f_old = st["f"]
                st.update(x=xt, f=f, g=gr, t=1.0)
                st["it"] += 1
                st["hist"].append(f)
                if (st["it"] >= max_iter or abs(f_old - f) <= tol * max(abs(f), 1.0)
                        or np.linalg.norm(gr) <= tol * max(abs(f), 1.0)):
                    done[g] = SparseFit(st["x"], st["hist"], st["it"])
                    active.discard(g)
                    continue
            else:
                st["t"] *= 0.5
                trials[g] = st["x"] + st["t"] * st["d"]
                continue
            if np.linalg.norm(st["g"]) == 0.0:
                done[g] = SparseFit(st["x"], st["hist"], st["it"])
                active.discard(g)
                continue
            st["d"] = -_two_loop(st["g"], st["s"], st["y"])
            trials[g] = st["x"] + st["d"]
    return done


def _two_loop(grad, s_list, y_list):
    q = grad.copy()
    alphas = []
    for s, y in zip(reversed(s_list), reversed(y_list)):
        a = float(s @ q) / float(y @ s)
        alphas.append(a)
        q -= a * y
    if s_list:
        q *= float(s_list[-1] @ y_list[-1]) / float(y_list[-1] @ y_list[-1])
    for (s, y), a in zip(zip(s_list, y_list), reversed(alphas)):
        b = float(y @ q) / float(y @ s)
        q += (a - b) * s
    return q
