"""One distributed pass: per-group loss, gradient and Hessian of the logistic loss.

The rows are ``(gid int, label double, features array<double>)``.  A pass
runs ``mapInArrow`` (NumPy partial sums per partition, see ``kernels``) and
adds the partials with ``groupBy(gid, slot).sum`` -- partial aggregation on
the map side, a shuffle of O(partitions * p^2) numbers, never of rows.  The
driver receives O(groups * p^2) numbers, the size of the parameters it must
update, independent of the row count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfit.operators import kernels


@dataclass
class Moments:
    n: float
    loss: float
    grad: np.ndarray
    hess: np.ndarray | None


# Partial sums (partitions x values per partition) up to which the driver adds
# the partials itself, saving a shuffle stage per pass; beyond it Spark adds
# them with a distributed aggregate first.
DRIVER_COMBINE_LIMIT = 2_000_000


def _slots(p: int, hessian: bool) -> int:
    return 2 + p + (p * (p + 1) // 2 if hessian else 0)


def logistic_moments(rows: DataFrame, params: dict[int, tuple[np.ndarray, float]], hessian: bool = True,
                     partitions: int | None = None, members: dict[int, list[int]] | None = None) -> dict[int, Moments]:
    """Sum over rows of each group in ``params`` at its ``(beta, offset)``.

    With ``members``, ``params`` has models, and a group's rows count for all models in ``members[gid]``.
    ``partitions`` is an upper bound on the partitions of ``rows``; when the
    partial sums it implies are few, they are added on the driver.
    """
    if not params:
        return {}
    clean = {int(g): (np.asarray(b, dtype=np.float64), float(o)) for g, (b, o) in params.items()}
    part = rows.select("gid", "label", "features").mapInArrow(  # rows, or blocks of them as ``kernels.row_blocks`` makes
        kernels.logistic_partials(clean, hessian, members=members), kernels.PARTIAL_SCHEMA)
    per_partition = sum(_slots(b.shape[0], hessian) for b, _ in clean.values())
    if partitions is not None and partitions * per_partition <= DRIVER_COMBINE_LIMIT:
        tb = part.toArrow()
        gids = tb.column("gid").to_numpy()
        slots = tb.column("slot").to_numpy()
        vals = tb.column("value").to_numpy()
    else:
        pdf = part.groupBy("gid", "slot").agg(F.sum("value").alias("value")).toPandas()
        gids = pdf["gid"].to_numpy()
        slots = pdf["slot"].to_numpy()
        vals = pdf["value"].to_numpy()
    order = np.lexsort((slots, gids))
    gids, slots, vals = gids[order], slots[order], vals[order]
    cuts = np.flatnonzero(np.diff(gids)) + 1
    out: dict[int, Moments] = {}
    for s, e in zip(np.concatenate(([0], cuts)), np.concatenate((cuts, [len(gids)]))):
        if e <= s:
            continue
        g = int(gids[s])
        p = clean[g][0].shape[0]
        v = np.bincount(slots[s:e], weights=vals[s:e], minlength=_slots(p, hessian))
        h = None
        if hessian:
            h = np.zeros((p, p))
            h[np.triu_indices(p)] = v[2 + p:]
            h = h + np.triu(h, 1).T
        out[g] = Moments(n=v[0], loss=v[1], grad=v[2:2 + p].copy(), hess=h)
    return out
