"""Grouped aggregates, shares, z-scores and resampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.functions import round_half_even, week_ending_sunday


def drop_null_keys(df: DataFrame, keys) -> DataFrame:
    """Rows with a missing group key form no group."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def share_of_group(counts: DataFrame, by: list[str], count_col: str, digits: int | None = None) -> DataFrame:
    """Adds ``total`` (sum of counts in the group) and ``rate`` = count / total.

    Works on already aggregated counts (one row per category), so the window
    sees one row per category, not per record.
    """
    total = F.sum(count_col).over(Window.partitionBy(*by))
    rate = F.col(count_col) / F.col("total")
    out = counts.withColumn("total", total)
    return out.withColumn("rate", round_half_even(rate, digits) if digits is not None else rate)


def zscores_of_group_means(means: DataFrame, value: str, digits: int = 4) -> DataFrame:
    """Z-score of each group's mean against the unweighted mean and sample deviation of the means.

    ``means`` holds one row per group; its one-row summary is joined back as a
    broadcast (a single row is a proven size bound).
    """
    summary = means.agg(F.avg(value).alias("_a"), F.stddev_samp(value).alias("_s"))
    z = F.when(F.col("_s") != 0, (F.col(value) - F.col("_a")) / F.col("_s"))
    return means.crossJoin(F.broadcast(summary)).withColumn("z_score", round_half_even(z, digits)).drop("_a", "_s")


def weekly_means(df: DataFrame, time: str, value: str) -> DataFrame:
    """Mean per Monday-to-Sunday week labelled by its Sunday; weeks without values appear with NULL.

    The calendar of weeks is generated from the one-row min/max summary and
    is as long as the span of the data in weeks.
    """
    rows = df.where(F.col(time).isNotNull()).select(week_ending_sunday(F.col(time)).alias("week_end"), F.col(value))
    means = rows.groupBy("week_end").agg(F.avg(value).alias(f"mean_{value}"))
    span = rows.agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
    weeks = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    return weeks.join(means, "week_end", "left")


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
