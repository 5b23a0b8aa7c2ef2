"""Deterministic pseudo-random draws keyed by row content.

A draw depends only on the key columns, a seed and a tag, never on how the
data is partitioned, so every cluster size gives the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, tag: str, *keys: Column) -> Column:
    """A draw in (0, 1) from the 64-bit hash of (seed, tag, keys)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *keys)
    return (F.pmod(h, F.lit(2**53)).cast("double") + 0.5) / _TWO_53


def normal(seed: int, tag: str, *keys: Column, mean: float = 0.0, sd: float = 1.0) -> Column:
    """A normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, tag + ":u1", *keys)
    u2 = uniform(seed, tag + ":u2", *keys)
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
    return F.lit(mean) + F.lit(sd) * z


def categorical(u: Column, levels, probabilities=None) -> Column:
    """Pick a level by comparing a uniform draw with cumulative probabilities."""
    levels = list(levels)
    if probabilities is None:
        probabilities = [1.0 / len(levels)] * len(levels)
    expr = None
    cumulative = 0.0
    for level, p in zip(levels[:-1], probabilities[:-1]):
        cumulative += p
        expr = F.when(u < cumulative, F.lit(level)) if expr is None else expr.when(u < cumulative, F.lit(level))
    last = F.lit(levels[-1])
    return last if expr is None else expr.otherwise(last)


def poisson(u: Column, lam: float, upper: int) -> Column:
    """Poisson(lam) by inverse CDF, clipped to ``upper``."""
    expr = None
    term = math.exp(-lam)
    cdf = 0.0
    for k in range(upper):
        cdf += term
        term *= lam / (k + 1)
        expr = F.when(u < cdf, F.lit(k)) if expr is None else expr.when(u < cdf, F.lit(k))
    return expr.otherwise(F.lit(upper)) if expr is not None else F.lit(upper)


def clip(col: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col, F.lit(lo)), F.lit(hi))


def sigmoid(col: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-col))
