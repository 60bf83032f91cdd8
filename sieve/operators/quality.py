"""Rule-based data quality: flags per row, quarantine and counts per rule.

Rules are named boolean expressions evaluated in one projection: each row
gets the list of rules it breaks (a rule whose test is NULL does not fire).
Rules that need other rows (repeated keys) are precomputed by
``flag_repeated`` as aggregates joined back, not as windows, so a key held
by a large share of rows is counted with partial aggregation and its join
is split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_rules(df: DataFrame, rules: list[tuple[str, Column]], out: str = "flags") -> DataFrame:
    """Adds ``out``: the names of the rules the row breaks, in rule order."""
    return df.withColumn(out, F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])))


def quarantine(flagged: DataFrame, flags: str = "flags") -> DataFrame:
    """Rows that break at least one rule."""
    return flagged.where(F.size(flags) > 0)


def violation_counts(flagged: DataFrame, names: list[str], flags: str = "flags") -> DataFrame:
    """Rows per rule, every rule present (zero included), from one global aggregation."""
    one = flagged.agg(
        *[F.sum(F.array_contains(F.col(flags), n).cast("long")).alias(f"r{i}") for i, n in enumerate(names)]
    )
    parts = [
        F.struct(F.lit(n).alias("rule"), F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("long").alias("rows"))
        for i, n in enumerate(names)
    ]
    return one.select(F.explode(F.array(*parts)).alias("r")).select("r.*")


def flag_repeated(df: DataFrame, keys: list, out: str, null_safe: bool = True, counted: DataFrame | None = None) -> DataFrame:
    """Adds boolean ``out``: the row's key combination occurs in more than one row.

    ``keys`` are column names or (name, Column) pairs. Missing keys equal
    each other when ``null_safe``. ``counted`` (default ``df``) is the frame
    whose rows are counted; passing the unjoined base lets several flags
    share one scan instead of stacking joins.
    """
    named = [(k, F.col(k)) if isinstance(k, str) else k for k in keys]
    tmp = [f"_rk{i}" for i in range(len(named))]
    keyed = df.withColumns({t: c for t, (_, c) in zip(tmp, named)})
    source = (counted if counted is not None else df).select(*[c.alias(t) for t, (_, c) in zip(tmp, named)])
    repeated = (
        source.groupBy(*tmp)
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") > 1)
        .select(*[F.col(t).alias(t + "_r") for t in tmp], F.lit(True).alias(out))
    )
    eq = [(F.col(t).eqNullSafe(F.col(t + "_r")) if null_safe else F.col(t) == F.col(t + "_r")) for t in tmp]
    joined = keyed.join(repeated, eq, "left").drop(*tmp, *[t + "_r" for t in tmp])
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(False)))
