"""Column expressions shared by every job.

Everything here builds a Catalyst expression, so it runs inside the JVM and
inside whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**52: the keyed uniform maps 13 hex digits (52 bits) into (0, 1).
_TWO_POW_52 = float(2**52)

# A plain decimal or scientific number, optionally signed: "1", "-0.5", ".5",
# "1.", "2.5e-3".  Used to reject text Spark's cast would still accept
# ("1d", "inf", "NaN", hex literals).
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def keyed_uniform(seed: int | Column, key: str | Column) -> Column:
    """Reproducible U(0,1) draw from ``(seed, key)``.

    ``h`` is the integer value of the first 13 hex digits of
    ``md5("<seed>:<key>")``, and the draw is ``(h + 0.5) / 2**52``.  It depends
    only on the seed and the key, never on partitioning or row order, so
    splits, shards and batches are identical on every run and every cluster.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(seed_col.cast("string"), F.lit(":"), key_col.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(_TWO_POW_52)


def keyed_below(seed: int, key: str, share: float) -> Column:
    """``keyed_uniform(seed, key) < share``, decided by the digits of the hash alone, for draws made in every step of a loop."""
    limit = math.ceil(share * _TWO_POW_52 - 0.5)
    if limit >= 1 << 52:
        return F.lit(True)
    digits = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), 1, 13)
    return digits < F.lit(f"{max(limit, 0):013x}")


def standard_normal(seed_radius: int, seed_angle: int, key: str | Column) -> Column:
    """Box-Muller normal draw from two keyed uniforms."""
    u1 = keyed_uniform(seed_radius, key)
    u2 = keyed_uniform(seed_angle, key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def dot(features: str | Column, weights: str | Column) -> Column:
    """Inner product of two equally long double arrays."""
    x = F.col(features) if isinstance(features, str) else features
    w = F.col(weights) if isinstance(weights, str) else weights
    return F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def softplus(m: Column) -> Column:
    """``log(1 + exp(m))`` without overflow: ``max(m, 0) + log1p(exp(-|m|))``."""
    return F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m)))


def logistic_loss(margin: Column, label: Column) -> Column:
    """Per-row negative log-likelihood ``log(1 + e^m) - y m``; finite for any margin."""
    return softplus(margin) - label * margin


def sigmoid(m: Column) -> Column:
    """``1 / (1 + exp(-m))`` evaluated on the side that cannot overflow."""
    e = F.exp(-F.abs(m))
    return F.when(m >= 0, F.lit(1.0) / (F.lit(1.0) + e)).otherwise(e / (F.lit(1.0) + e))


def predicted_class(margin: Column) -> Column:
    """Class 1.0 when the margin is strictly positive, else 0.0 (a zero margin is class 0)."""
    return F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def soft_threshold(v: Column, t: float | Column) -> Column:
    """``sign(v) * max(|v| - t, 0)``; ``|v| <= t`` gives exactly 0.0, never -0.0."""
    tc = t if isinstance(t, Column) else F.lit(float(t))
    return F.when(F.abs(v) <= tc, F.lit(0.0)).otherwise(v - F.signum(v) * tc)


def soft_threshold_array(arr: Column, t: float) -> Column:
    return F.transform(arr, lambda v: soft_threshold(v, t))


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Strictly parsed finite double, or NULL when the text is not a plain number."""
    d = text.try_cast("double")
    return F.when(is_number(text) & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def trim_ws(text: Column) -> Column:
    """Trim any white space (spaces, tabs, carriage returns) from both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def split_part_of_file(file_name: Column) -> Column:
    """``train`` or ``test`` from ``.../<train|test>-<chunk>.<ext>``."""
    base = F.element_at(F.split(file_name, "/"), -1)
    return F.substring_index(base, "-", 1)


def round_half_away(v: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero, as ``%.{digits}f`` prints.

    Spark's ``round`` uses HALF_UP on the shortest decimal form of the double,
    which is exactly what formatted printing does; NULL and NaN pass through.
    """
    return F.round(v, digits)


def vector_key(indices: Column, values: Column) -> Column:
    """A digest that two feature vectors share when they are equal as numbers, dense or sparse.

    ``indices`` count from 1.  Zeros of either sign are left out, so a feature not written equals one written as 0.
    """
    pairs = F.zip_with(indices, values, lambda i, v: F.when(v != 0, F.concat_ws(":", i.cast("string"), v.cast("string"))))
    return F.md5(F.array_join(pairs, " "))
