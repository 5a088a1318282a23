"""Driver-side steps on aggregated statistics (O(p^2) numbers per group).

Nothing here touches rows; these are the small dense solves that turn one
distributed pass into the next iterate.
"""

from __future__ import annotations

import numpy as np


class SingularProblem(ValueError):
    """The penalised Hessian is not positive definite (e.g. duplicate features with no ridge)."""


def newton_step(a: np.ndarray, g: np.ndarray) -> np.ndarray:
    """Solve ``a d = g`` for a symmetric positive definite ``a``."""
    try:
        c = np.linalg.cholesky(a)
    except np.linalg.LinAlgError as e:
        raise SingularProblem("the penalised Hessian is singular; add a ridge penalty") from e
    z = np.linalg.solve(c, g)
    return np.linalg.solve(c.T, z)


def soft(v, t):
    """Soft threshold with exact zeros for ``|v| <= t``."""
    out = np.sign(v) * np.maximum(np.abs(v) - t, 0.0)
    return np.where(np.abs(v) <= t, 0.0, out)


def _cd_sweep(a, d, r, z, lam, coords):
    biggest = 0.0
    for j in coords:
        zj = z[j]
        rho = r[j] + d[j] * zj
        if rho > lam:
            new = (rho - lam) / d[j]
        elif rho < -lam:
            new = (rho + lam) / d[j]
        else:
            new = 0.0
        if new != zj:
            delta = new - zj
            r -= delta * a[:, j]
            z[j] = new
            biggest = max(biggest, abs(delta) * d[j])
    return biggest


def lasso_quadratic(a: np.ndarray, b: np.ndarray, lam: float, z0: np.ndarray, tol: float = 1e-14,
                    max_sweeps: int = 100_000) -> np.ndarray:
    """Coordinate descent for ``min 0.5 z'Az - b'z + lam * ||z||_1`` (A positive semi-definite, positive diagonal).

    Sweeps alternate between the non-zero coordinates (until they settle)
    and a full pass that may add coordinates; it stops when a full pass
    changes nothing beyond ``tol``.  Zero coordinates are exactly 0.0.
    """
    z = z0.astype(np.float64).copy()
    d = np.diag(a).copy()
    empty = d <= 0  # a feature that is zero in every row has no say in the loss, so its weight is 0
    d[empty], z[empty] = 1.0, 0.0
    r = b - a @ z
    p = len(z)
    scale = max(1.0, float(np.max(np.abs(b))) if p else 1.0)
    every = range(p)
    sweeps = 0
    while sweeps < max_sweeps:
        sweeps += 1
        if _cd_sweep(a, d, r, z, lam, every) <= tol * scale:
            break
        active = np.flatnonzero(z)
        while sweeps < max_sweeps:
            sweeps += 1
            if _cd_sweep(a, d, r, z, lam, active) <= tol * scale:
                break
    return z
