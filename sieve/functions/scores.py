"""Habitability scoring and binning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Atmosphere score per composition; anything else, or missing, scores DEFAULT_ATMOSPHERE_SCORE.
ATMOSPHERE_SCORES = {"O2-N2": 1.0, "CO2": 0.6, "H2-He": 0.2, "Unknown": 0.1}
DEFAULT_ATMOSPHERE_SCORE = 0.01

# Weighted sum of the component scores (they add up to 1.2; nothing is normalised).
HABITABILITY_WEIGHTS = {"temp_score": 0.4, "water_score": 0.4, "atmosphere_score": 0.3, "gravity_score": 0.1}

# Screening floors, each strict.
SCREEN_FLOORS = {"temp_score": 0.001, "gravity_score": 0.7, "water_score": 0.5, "atmosphere_score": 0.6}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def proximity_score(c, target: float = 288.0, k: float = 0.05) -> Column:
    """1 / (1 + exp(k * |x - target|)): 0.5 at the target, falling away on both sides."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(k) * F.abs(_col(c) - F.lit(target))))


def logistic_score(c, mid: float = 1.0, k: float = 0.5) -> Column:
    """1 / (1 + exp(k * (mid - x))): rising through 0.5 at ``mid``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(k) * (F.lit(mid) - _col(c))))


def lookup(c, mapping: dict, default) -> Column:
    """Exact-text lookup in a literal map; unknown or missing keys give ``default``."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, _col(c)), F.lit(default))


def weighted_sum(weights: dict) -> Column:
    """Sum of weight * column in the given order; a missing component makes the sum missing."""
    expr = None
    for name, w in weights.items():
        term = F.lit(w) * F.col(name)
        expr = term if expr is None else expr + term
    return expr


def bin_label(c, edges: list[float], labels: list[str]) -> Column:
    """Right-closed bins (edges[i], edges[i+1]] -> labels[i]; values outside get NULL."""
    c = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi)) if hi != float("inf") else (c > F.lit(lo))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
