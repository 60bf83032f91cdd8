"""What the raw tables lack, over all of them at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.sources import read_table

#: The raw inputs, as the jobs receive them.
RAW_TABLES = [
    "climate_obs", "ocean_readings", "ocean_readings_b", "esg_scores", "esg_score_history", "carbon_emissions", "planets_a",
    "planets_b", "places", "captives", "forecast_messages", "user_feed_one", "user_feed_two",
]


def missing_values(df: DataFrame) -> DataFrame:
    """Each column with missing values (null, or NaN in a column of doubles): their number, all rows and the share.

    One pass with one count per column; a nested value is missing only if it
    is null itself. Columns without missing values are left out.
    """
    absent = {c: F.col(f"`{c}`").isNull() | (F.isnan(f"`{c}`") if kind == "double" else F.lit(False)) for c, kind in df.dtypes}
    counts = df.agg(F.count("*").alias("rows"), F.array(*[F.count_if(a) for a in absent.values()]).alias("missing"))
    names = F.array(*map(F.lit, absent))
    cells = counts.select("rows", F.explode(F.arrays_zip(names.alias("column_name"), F.col("missing"))).alias("_cell"))
    cells = cells.select("_cell.column_name", "_cell.missing", "rows").where("missing > 0")
    return cells.withColumn("share", F.col("missing") / F.col("rows"))


def missing_values_by_table(spark: SparkSession, root: str, tables: list[str] = RAW_TABLES) -> DataFrame:
    """Columns with missing values in all raw tables, to decide what needs cleaning."""
    found = [missing_values(read_table(spark, root, t)).select(F.lit(t).alias("table_name"), "*") for t in tables]
    return reduce(DataFrame.unionByName, found)
