"""Joins shaped for skewed fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_facts(dims: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Every ``dims`` row with each matching ``facts`` row; a dim without facts appears once with NULLs.

    Same rows as ``dims.join(facts, key, "left")``, planned as an inner join
    plus the dims that have no fact. In a left outer join the dims side is
    preserved, so it can be neither broadcast nor, when one key holds a large
    share of the facts, have that key's partition split; the inner join can
    do both at run time, and the anti join only sees distinct fact keys.
    """
    matched = dims.join(facts, key, "inner")
    keys = facts.select(key).where(F.col(key).isNotNull()).distinct()
    lonely = dims.join(keys, key, "left_anti")
    fact_cols = [c for c in facts.columns if c != key]
    kinds = dict(facts.dtypes)
    padded = lonely.select(*dims.columns, *[F.lit(None).cast(kinds[c]).alias(c) for c in fact_cols])
    return matched.select(*dims.columns, *fact_cols).unionByName(padded)
