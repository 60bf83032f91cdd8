"""Summary statistics, exact quantiles and least-squares fits as aggregations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.operators.quantiles import exact_quantiles

SUMMARY_FIELDS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
QUARTILES = [0.25, 0.5, 0.75]


def describe_columns(df: DataFrame, named: dict[str, Column], with_missing: bool = False) -> DataFrame:
    """One row per labelled column: [missing,] count, mean, std, min, q25, q50, q75, max.

    Counts, means, deviations and extremes of every column come from one
    global aggregation (partial per task, so rows are never shuffled); the
    exact interpolated quartiles come from ``exact_quantiles`` and are joined
    on the label (both sides hold one row per column).
    """
    keys = {label: f"c{i}" for i, label in enumerate(named)}
    aggs = []
    for label, c in named.items():
        k, v = keys[label], c.cast("double")
        aggs += [
            F.count(v).alias(f"{k}__count"),
            F.avg(v).alias(f"{k}__mean"),
            F.stddev_samp(v).alias(f"{k}__std"),
            F.min(v).alias(f"{k}__min"),
            F.max(v).alias(f"{k}__max"),
            (F.count("*") - F.count(v)).alias(f"{k}__missing"),
        ]
    one = df.agg(*aggs)
    fields = ["count", "mean", "std", "min", "max", "missing"]
    parts = [
        F.struct(F.lit(label).alias("column_name"), *[F.col(f"{keys[label]}__{f}").alias(f) for f in fields])
        for label in named
    ]
    rows = one.select(F.explode(F.array(*parts)).alias("r")).select("r.*")
    q = exact_quantiles(df, named, QUARTILES)
    out = rows.join(q, "column_name", "left")
    lead = ["missing"] if with_missing else []
    return out.select(
        "column_name", *lead, "count", "mean", "std", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max",
    )


def describe(df: DataFrame, cols: list[str], name: str = "column_name") -> DataFrame:
    """One row per column: count, mean, std, min, q25, q50, q75, max (exact, interpolated)."""
    out = describe_columns(df, {c: F.col(c) for c in cols})
    return out.withColumnRenamed("column_name", name) if name != "column_name" else out


def least_squares(df: DataFrame, target: str, features: list[str]) -> tuple[float, np.ndarray] | None:
    """Ordinary least squares with intercept over rows where target and all features are present.

    Means and the covariance matrix come from one aggregation (Spark's
    co-moment aggregates are numerically stable); only that small matrix is
    brought to the driver and solved. Returns (intercept, coefficients), or
    None when there are too few rows or the features are collinear.
    """
    cols = [*features, target]
    rows = df.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False))
    aggs = [F.count("*").alias("n")] + [F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(a, cols[j]).alias(f"c_{i}_{j}"))
    r = rows.agg(*aggs).first()
    k = len(features)
    if r is None or r["n"] is None or r["n"] < k + 1:
        return None
    cov = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            cov[i, j] = cov[j, i] = r[f"c_{i}_{j}"]
    sxx, sxy = cov[:k, :k], cov[:k, k]
    if np.linalg.matrix_rank(sxx) < k:
        return None
    beta = np.linalg.solve(sxx, sxy)
    means = np.array([r[f"m_{i}"] for i in range(k + 1)])
    intercept = float(means[k] - beta @ means[:k])
    return intercept, beta


def linear_prediction(intercept: float, coefficients, features: list[str]) -> Column:
    """intercept + sum(coefficient * feature); NULL when any feature is NULL."""
    expr = F.lit(float(intercept))
    for b, f in zip(coefficients, features):
        expr = expr + F.lit(float(b)) * F.col(f)
    return expr
