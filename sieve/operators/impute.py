"""Missing-value imputation.

Column statistics are computed in one global aggregation (partial per
task, one row at the end) and joined back as a one-row broadcast, which is
a proven size bound. Text modes are computed as counts per value followed by
a distributed top-1, so no task holds all distinct values at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from sieve.functions import nan_to_null
from sieve.operators.quantiles import exact_quantiles


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _fill_from(df: DataFrame, stats: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NULL (and NaN) in ``cols`` with the one-row ``stats`` value ``_fill_<col>``."""
    out = df.crossJoin(F.broadcast(stats))
    out = out.withColumns({c: F.coalesce(nan_to_null(c), F.col(f"_fill_{c}")) for c in cols})
    return out.drop(*[f"_fill_{c}" for c in cols])


def column_means(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: the mean of each column over its non-NULL, non-NaN values."""
    return df.agg(*[F.avg(nan_to_null(c)).alias(f"_fill_{c}") for c in cols])


def impute_mean(df: DataFrame, cols: list[str] | None = None, stats_from: DataFrame | None = None) -> DataFrame:
    """Fill each numeric column with its own mean (integers widen to double).

    ``stats_from`` computes the means over another frame (for example the
    table before rows were dropped).
    """
    cols = cols or numeric_columns(df)
    return _fill_from(df, column_means(stats_from if stats_from is not None else df, cols), cols)


def impute_median(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Fill each numeric column with its exact median (mean of the middle two for even counts).

    Medians come from ``exact_quantiles``, which bounds per-task memory for
    columns with very many distinct values.
    """
    cols = cols or numeric_columns(df)
    q = exact_quantiles(df, cols, [0.5])
    stats = q.agg(*[F.max(F.when(F.col("column_name") == c, F.col("q")[0])).alias(f"_fill_{c}") for c in cols])
    return _fill_from(df, stats, cols)


def ranked_value(df: DataFrame, col: str, rarest: bool = False) -> DataFrame:
    """One row, one column ``_fill_<col>``: the commonest (or rarest) non-NULL value, NULL if there is none.

    Ties go to the smallest value in binary order.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_n"))
    by_count = F.col("_n").asc() if rarest else F.col("_n").desc()
    return counts.orderBy(by_count, F.col(col).asc()).limit(1).agg(F.max(col).alias(f"_fill_{col}"))


def impute_most_frequent(df: DataFrame, col: str, stats_from: DataFrame | None = None, rarest: bool = False) -> DataFrame:
    """Fill a text column with its commonest value (or its rarest with ``rarest=True``)."""
    source = stats_from if stats_from is not None else df
    best = ranked_value(source, col, rarest)
    out = df.crossJoin(F.broadcast(best)).withColumn(col, F.coalesce(F.col(col), F.col(f"_fill_{col}")))
    return out.drop(f"_fill_{col}")


def impute_least_frequent(df: DataFrame, col: str, stats_from: DataFrame | None = None) -> DataFrame:
    """Fill a text column with its rarest non-NULL value."""
    return impute_most_frequent(df, col, stats_from, rarest=True)


def impute_group_mean(df: DataFrame, col: str, by: list[str], out: str) -> DataFrame:
    """New column ``out``: ``col`` where present, else the mean of ``col`` in the row's group.

    Group means are aggregated first and joined to the rows that lack a value
    alone; all others pass without a shuffle.
    """
    keys = {k: f"_key{i}" for i, k in enumerate(by)}
    means = df.groupBy(*by).agg(F.avg(nan_to_null(col)).alias("_group_mean"))
    means = means.select(*[F.col(k).alias(a) for k, a in keys.items()], "_group_mean")
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in keys.items()]
    value = nan_to_null(col)
    filled = df.where(value.isNull()).join(means, cond, "left").drop(*keys.values())
    filled = filled.withColumn(out, F.col("_group_mean")).drop("_group_mean")
    return df.where(value.isNotNull()).withColumn(out, value).unionByName(filled)


def null_counts(df: DataFrame, cols: list[str] | None = None, nan_is_missing: bool = True) -> DataFrame:
    """Missing values per column as rows (column_name, missing); NaN counts for floating columns."""
    cols = cols or df.columns
    kinds = dict(df.dtypes)
    aggs = []
    for c in cols:
        missing: Column = F.col(c).isNull()
        if nan_is_missing and kinds[c] in ("double", "float"):
            missing = missing | F.isnan(c)
        aggs.append(F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias(c))
    one = df.agg(*aggs)
    parts = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing")) for c in cols]
    return one.select(F.explode(F.array(*parts)).alias("r")).select("r.*")
