"""Consecutive pairs within ordered groups, without holding a group in one task.

``lag``/``lead`` over ``PARTITION BY key`` puts every row of a key in one
task, so a key with a third of the rows becomes one huge task. Here rows are
numbered in the global order (key, order...) by a range-partitioned sort,
which splits a large key over many tasks, and each row is joined to the row
numbered one higher on that (unique, evenly spread) number; pairs whose keys
differ are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.operators.ids import consecutive_ids


def consecutive_pairs(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """One row per pair of consecutive rows of the same key: ``prev_<c>`` and ``next_<c>`` for ``carry``."""
    sort = [F.col(c).asc_nulls_first() for c in keys + order]
    cols = list(dict.fromkeys(keys + order + carry))
    numbered = consecutive_ids(df.select(*cols), sort, name="_pos", start=0)
    prev = numbered.select("_pos", *[F.col(k).alias(f"_k_{k}") for k in keys], *[F.col(c).alias(f"prev_{c}") for c in carry])
    nxt = numbered.select(
        (F.col("_pos") - 1).alias("_pos"), *[F.col(k).alias(f"_n_{k}") for k in keys], *[F.col(c).alias(f"next_{c}") for c in carry]
    )
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"_k_{k}").eqNullSafe(F.col(f"_n_{k}"))
    pairs = prev.join(nxt, "_pos").where(same)
    return pairs.select(*[F.col(f"_k_{k}").alias(k) for k in keys], *[f"prev_{c}" for c in carry], *[f"next_{c}" for c in carry])
