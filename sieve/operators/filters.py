"""Row filters whose missing-value behaviour is stated, not left to three-valued logic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filter_range(df: DataFrame, col, lo, hi) -> DataFrame:
    """Rows with lo < value < hi (open interval; ``between`` would include the bounds)."""
    c = _col(col)
    return df.where((c > F.lit(lo)) & (c < F.lit(hi)))


def filter_in(df: DataFrame, col, values, negate: bool = False) -> DataFrame:
    """Rows whose value is in ``values``; with ``negate`` the others, missing values included."""
    member = F.coalesce(_col(col).isin(*values), F.lit(False))
    return df.where(~member if negate else member)


def filter_missing(df: DataFrame, cols, how: str = "any", missing: bool = True) -> DataFrame:
    """Rows where any/all of ``cols`` are missing (or, with ``missing=False``, present)."""
    tests = [_col(c).isNull() if missing else _col(c).isNotNull() for c in cols]
    cond = tests[0]
    for t in tests[1:]:
        cond = (cond | t) if how == "any" else (cond & t)
    return df.where(cond)


def differs(a, b) -> Column:
    """True when two values differ or either is missing."""
    return F.coalesce(_col(a) != _col(b), F.lit(True))


def null_outside(col, lo, hi) -> Column:
    """The value when lo < value < hi, else NULL (the row is kept)."""
    c = _col(col)
    return F.when((c > F.lit(lo)) & (c < F.lit(hi)), c)


def all_above(floors: dict) -> Column:
    """True when every column is strictly above its floor; a missing value fails."""
    cond = F.lit(True)
    for name, floor in floors.items():
        cond = cond & (F.col(name) > F.lit(floor))
    return F.coalesce(cond, F.lit(False))
