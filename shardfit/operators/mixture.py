"""Univariate normal mixtures by expectation-maximisation, one fit per key.

The readings are first collapsed to an exact histogram ``(key, value,
count)`` -- the E- and M-steps depend on the data only through it, and
repeated values (gauges report a few decimals) make it far smaller than the
raw table.  Each EM iteration is then ONE pass over the cached histogram,
advancing every key at once; the driver holds only the parameters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from shardfit.operators import kernels
from shardfit.operators.moments import DRIVER_COMBINE_LIMIT
from shardfit.session import join_small, persist, spread_groups

START_WEIGHTS = (0.3, 0.3, 0.4)
START_OFFSETS = (0.0, -1.0, 1.0)    # start means are mean + offset * 1.0
TOLERANCE = 1e-3
MAX_ITER = 1000
SD_FLOOR = 1e-6                      # a deviation below SD_FLOOR * (key's deviation) is degenerate
COUNT_FLOOR = 1e-9                   # a component weight below this is degenerate
PARTITION_ROWS = 2_000_000           # readings per cached partition of the histogram


@dataclass
class MixtureFit:
    key: tuple
    n: int
    status: str
    iterations: int
    weights: np.ndarray | None
    means: np.ndarray | None
    stddevs: np.ndarray | None
    history: list = field(default_factory=list)   # (iteration, weights, means, stddevs, loglik)


def start_parameters(mean: float, sd: float, weights=START_WEIGHTS, offsets=START_OFFSETS):
    return (np.array(weights, dtype=np.float64), np.array([mean + o for o in offsets], dtype=np.float64),
            np.full(len(weights), float(sd)))


def log_density_terms(x: F.Column, w: F.Column, mu: F.Column, sd: F.Column) -> F.Column:
    """``ln w - ln s - ((x - mu)/s)^2 / 2``: the log of a component's unnormalised responsibility."""
    z = (x - mu) / sd
    return F.log(w) - F.log(sd) - F.lit(0.5) * z * z


def responsibilities(df: DataFrame, x: str, weights: list[str], means: list[str], sds: list[str]) -> list[F.Column]:
    """Column expressions of the K responsibilities, normalised in log space (never NaN)."""
    lw = [log_density_terms(F.col(x), F.col(w), F.col(m), F.col(s)) for w, m, s in zip(weights, means, sds)]
    top = F.greatest(*lw)
    e = [F.exp(v - top) for v in lw]
    tot = e[0]
    for v in e[1:]:
        tot = tot + v
    return [v / tot for v in e]


class MixtureData:
    """Cached histogram of one value column per key, with each key's size and moments."""

    def __init__(self, readings: DataFrame, keys: list[str], value: str = "value"):
        spark = readings.sparkSession
        self.keys = keys
        stats = (readings.groupBy(*keys)
                 .agg(F.count("*").alias("n"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("sd"),
                      F.min(value).alias("lo"), F.max(value).alias("hi"))
                 .orderBy(*keys).collect())
        self.groups = [tuple(r[k] for k in keys) for r in stats]
        self.n = {i: int(r["n"]) for i, r in enumerate(stats)}
        self.mean = {i: float(r["mean"]) for i, r in enumerate(stats)}
        self.sd = {i: (0.0 if r["lo"] == r["hi"] else float(r["sd"])) for i, r in enumerate(stats)}
        ids = spark.createDataFrame([(*g, i) for i, g in enumerate(self.groups)],
                                    readings.select(*keys).schema.add("gid", IntegerType()))
        hist = readings.groupBy(*keys, F.col(value).alias("value")).agg(F.count("*").alias("cnt"))
        hist = join_small(hist, ids, keys, small_rows=len(self.groups)).select("gid", "value", "cnt")
        # Few partitions keep passes cheap.  They are made after the counting, which would else run in as few tasks.
        self.partitions = max(1, -(-sum(self.n.values()) // PARTITION_ROWS))
        self.hist = persist(hist.repartition(self.partitions, "gid", "value"))

    def unpersist(self):
        self.hist.unpersist()

    def em_pass(self, params: dict[int, tuple]) -> dict[int, np.ndarray]:
        if not params:
            return {}
        k = len(next(iter(params.values()))[0])
        part = self.hist.mapInArrow(kernels.mixture_partials(params), kernels.PARTIAL_SCHEMA)
        width = k * kernels.MIXTURE_SLOTS + 1
        if self.partitions * len(params) * width <= DRIVER_COMBINE_LIMIT:
            tb = part.toArrow()
            gids, slots, vals = (tb.column(c).to_numpy() for c in ("gid", "slot", "value"))
        else:
            pdf = part.groupBy("gid", "slot").agg(F.sum("value").alias("value")).toPandas()
            gids, slots, vals = (pdf[c].to_numpy() for c in ("gid", "slot", "value"))
        out = {}
        for g in np.unique(gids):
            sel = gids == g
            out[int(g)] = np.bincount(slots[sel], weights=vals[sel], minlength=width)
        return out


# Keys with at most this many readings are fitted entirely inside one task
# (their size is checked first); larger keys iterate with one distributed pass
# per EM update.  Both paths apply the same update code.
IN_TASK_ROWS = 1_000_000


def fit_mixtures(data: MixtureData, max_iter: int = MAX_ITER, tol: float = TOLERANCE, record_history: bool = False,
                 start: dict | None = None, in_task_rows: int = IN_TASK_ROWS) -> dict[int, MixtureFit]:
    """EM per key from moment-based starts until the change in means plus deviations is at most ``tol``.

    Status per key: ``converged``, ``not_converged`` (``max_iter`` updates),
    ``degenerate`` (an update with a non-finite value, a deviation below
    ``1e-6`` of the key's deviation or a weight below ``1e-9``; parameters
    NULL) or ``constant`` (all values equal; no updates).
    """
    fits: dict[int, MixtureFit] = {}
    params = {}
    for g in range(len(data.groups)):
        if data.sd[g] == 0.0:
            fits[g] = MixtureFit(data.groups[g], data.n[g], "constant", 0, None, None, None)
            continue
        params[g] = start[g] if start and g in start else start_parameters(data.mean[g], data.sd[g])
    small = {g: params.pop(g) for g in list(params) if data.n[g] <= in_task_rows}
    if small:
        fits.update(_fit_in_task(data, small, max_iter, tol, record_history))
    hist = {g: [] for g in params}
    iters = {g: 0 for g in params}
    pending_ll = {}
    for _ in range(max_iter):
        if not params:
            break
        stats = data.em_pass(params)
        for g in list(params):
            w, mu, sd = params[g]
            new, change, ll = kernels.em_update(stats[g], data.n[g], data.sd[g], w, mu, sd, SD_FLOOR, COUNT_FLOOR)
            if record_history:
                hist[g].append((iters[g], w, mu, sd, ll))
            iters[g] += 1
            if new is None:
                fits[g] = MixtureFit(data.groups[g], data.n[g], "degenerate", iters[g], None, None, None, hist[g])
                del params[g]
                continue
            params[g] = new
            if change <= tol:
                fits[g] = MixtureFit(data.groups[g], data.n[g], "converged", iters[g], *new, hist[g])
                pending_ll[g] = params.pop(g)
    for g, (w, mu, sd) in params.items():
        fits[g] = MixtureFit(data.groups[g], data.n[g], "not_converged", iters[g], w, mu, sd, hist[g])
        pending_ll[g] = (w, mu, sd)
    if record_history and pending_ll:
        stats = data.em_pass(pending_ll)
        for g, (w, mu, sd) in pending_ll.items():
            ll = float(stats[g][len(w) * kernels.MIXTURE_SLOTS])
            fits[g].history.append((fits[g].iterations, w, mu, sd, ll))
    return fits


def _fit_in_task(data: MixtureData, starts: dict, max_iter: int, tol: float, record_history: bool):
    meta = {g: (data.n[g], data.sd[g]) for g in starts}
    fn = kernels.em_in_task(starts, meta, max_iter, tol, SD_FLOOR, COUNT_FLOOR, record_history)
    sel = spread_groups(data.hist.filter(F.col("gid").isin(list(starts))), "gid", len(starts))
    out = sel.groupBy("gid").applyInPandas(fn, kernels.EM_RESULT_SCHEMA).toPandas()
    fits = {}
    for g, grp in out.groupby("gid"):
        g = int(g)
        fin = grp[grp["final"]].iloc[0]
        hist = [(int(r.iteration), np.asarray(r.w), np.asarray(r.mu), np.asarray(r.sd), float(r.loglik))
                for r in grp[~grp["final"]].sort_values("iteration").itertuples()]
        arrays = (None, None, None) if fin["w"] is None else tuple(np.asarray(fin[c]) for c in ("w", "mu", "sd"))
        fits[g] = MixtureFit(data.groups[g], data.n[g], fin["status"], int(fin["iteration"]), *arrays, hist)
    return fits


def assign_components(readings: DataFrame, params: DataFrame, keys: list[str], k: int, value: str = "value"
                      ) -> DataFrame:
    """Most probable component (ties to the smaller index) and its responsibility per reading.

    ``params`` has ``keys, w1..wk, m1..mk, s1..sk``: one row per key, which is
    broadcast only when its size is known to be small (see ``join_small``).
    """
    j = readings.join(params, keys)
    gam = responsibilities(j, value, [f"w{i}" for i in range(1, k + 1)], [f"m{i}" for i in range(1, k + 1)],
                           [f"s{i}" for i in range(1, k + 1)])
    best = F.greatest(*gam)
    comp = None
    for i, g in enumerate(gam, start=1):
        comp = F.when(g == best, F.lit(i)) if comp is None else comp.when(g == best, F.lit(i))
    return j.withColumn("component", comp.cast("int")).withColumn("gamma", best)
