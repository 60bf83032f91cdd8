"""Sorts, top-k and ranked listings with explicit tie-breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.operators.ids import global_position


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``position`` column first.

    Plans as a distributed top-k (each task keeps its best k, one task merges
    them), so only k rows per task travel; the numbering then runs over k rows.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(position, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int, position: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; Spark plans a group limit before the shuffle."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("int")).where(F.col(position) <= k)


def top_fraction(df: DataFrame, order: list[Column], fraction: float, value: str, position: str = "rank") -> DataFrame:
    """The first ceil(fraction * m) rows in ``order``, m counting rows with non-null ``value``.

    Positions come from ``global_position`` (no single-partition window);
    the row count is a one-row aggregate joined as a broadcast.
    """
    kept = df.where(F.col(value).isNotNull())
    m = kept.agg(F.count("*").alias("_m"))
    ranked = global_position(kept, order, name=position).crossJoin(F.broadcast(m))
    return ranked.where(F.col(position) <= F.ceil(F.col("_m") * F.lit(fraction))).select(position, *df.columns)
