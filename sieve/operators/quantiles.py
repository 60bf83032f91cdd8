"""Exact quantiles with linear interpolation and bounded per-task memory.

Spark's exact ``percentile`` keeps one counter per distinct value of a group in
a single aggregation buffer. Here the values are counted per distinct value,
range-partitioned and sorted across many tasks, and each value's position in
its group is computed from per-partition offsets; only the few rows holding
the wanted positions are gathered per group.

Quantile q of n values is the interpolation between the values at 0-based
positions floor(q (n - 1)) and ceil(q (n - 1)) in ascending order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.session import work_root


def _cond(keys: list[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def stacked(df: DataFrame, cols: dict[str, Column] | list[str], by: list[str] = ()) -> DataFrame:
    """(by..., column_name, value) pairs of the non-NULL, non-NaN values of ``cols``."""
    named = cols if isinstance(cols, dict) else {c: F.col(c) for c in cols}
    parts = [F.struct(F.lit(n).alias("column_name"), c.cast("double").alias("value")) for n, c in named.items()]
    out = df.select(*by, F.explode(F.array(*parts)).alias("_p")).select(*by, "_p.column_name", "_p.value")
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def exact_quantiles(df: DataFrame, cols, qs: list[float], by: list[str] = ()) -> DataFrame:
    """Exact interpolated quantiles of each column in ``cols`` per group of ``by``.

    Returns (by..., column_name, q) for groups with at least one value.
    """
    return quantiles_of_pairs(stacked(df, cols, list(by)), [*by, "column_name"], qs)


def quantiles_of_pairs(pairs: DataFrame, keys: list[str], qs: list[float]) -> DataFrame:
    """One row per group of ``keys`` that has values: ``keys`` and ``q``, the array of quantiles."""
    work_root(pairs.sparkSession)
    counts = pairs.groupBy(*keys, "value").agg(F.count("*").alias("_n"))
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("value").asc()]
    ranged = counts.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_pid", F.spark_partition_id())

    per_part = tagged.groupBy("_pid", *keys).agg(F.sum("_n").alias("_pn"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_off", F.coalesce(F.sum("_pn").over(earlier), F.lit(0))).withColumn(
        "_total", F.sum("_pn").over(Window.partitionBy(*keys))
    )
    running = Window.partitionBy("_pid", *keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_end", F.sum("_n").over(running))
    pos = local.alias("l").join(per_part.alias("p"), _cond(["_pid", *keys], "l", "p"))
    pos = pos.select(
        *[F.col(f"l.{k}").alias(k) for k in keys],
        F.col("l.value").alias("value"),
        (F.col("l._end") + F.col("p._off") - F.col("l._n")).alias("_s"),
        (F.col("l._end") + F.col("p._off")).alias("_e"),
        F.col("p._total").alias("_total"),
    )
    points = [F.lit(float(q)) * (F.col("_total") - 1) for q in qs]
    targets = F.array(*[f(p).cast("long") for p in points for f in (F.floor, F.ceil)])
    hits = pos.where(F.exists(targets, lambda t: (t >= F.col("_s")) & (t < F.col("_e"))))
    grouped = hits.groupBy(*keys).agg(
        F.collect_list(F.struct(F.col("_s").alias("s"), F.col("_e").alias("e"), F.col("value").alias("v"))).alias("_hits"),
        F.first("_total").alias("_total"),
    )

    def value_at(t: Column) -> Column:
        return F.element_at(F.filter("_hits", lambda x: (x["s"] <= t) & (t < x["e"])), 1)["v"]

    out = []
    for q in qs:
        p = F.lit(float(q)) * (F.col("_total") - 1)
        lo, hi = F.floor(p).cast("long"), F.ceil(p).cast("long")
        out.append(value_at(lo) + (p - lo) * (value_at(hi) - value_at(lo)))
    return grouped.select(*keys, F.array(*out).alias("q"))
