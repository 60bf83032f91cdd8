"""Sea-temperature feeds: thresholds per sea area, weekly series and the published marts.

Feed A carries naive timestamps; feed B carries epoch milliseconds. About
40% of feed B repeats a feed A reading exactly, so merging removes
whole-row repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import from_epoch_ms, nan_to_null
from sieve.operators.aggregate import weekly_means
from sieve.operators.ranking import top_k
from sieve.session import fresh_dir
from sieve.sources import read_table, write_parquet
from sieve.sources.schemas import OCEAN_A, OCEAN_B

READING = ["time", "location", "depth", "temperature"]

# Published mart rows; ``mart`` is also the folder each mart is written to.
MARTS = "location string, depth int, value double, mart string"


def feed_a(spark: SparkSession, root: str) -> DataFrame:
    """Feed A readings (naive time, location, depth, temperature; NaN as NULL)."""
    return read_table(spark, root, "ocean_readings", schema=OCEAN_A).select(
        F.col("time").cast("timestamp_ntz").alias("time"),
        "location",
        F.col("depth").cast("int").alias("depth"),
        nan_to_null("temperature").alias("temperature"),
    )


def feed_b(spark: SparkSession, root: str) -> DataFrame:
    """Feed B readings with epoch milliseconds turned into naive UTC time."""
    return read_table(spark, root, "ocean_readings_b", schema=OCEAN_B).select(
        from_epoch_ms("time_ms").alias("time"),
        "location",
        F.col("depth").cast("int").alias("depth"),
        nan_to_null("temperature").alias("temperature"),
    )


def merge_feeds(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack two feeds by column name and drop whole-row repeats (NULLs compare equal)."""
    return a.select(*READING).unionByName(b.select(*READING)).distinct()


LOCATION_MEAN_ABOVE_SQL = """
SELECT location, avg(temperature) AS mean_temperature, avg(depth) AS mean_depth
FROM ocean_readings
WHERE location IS NOT NULL
GROUP BY location
HAVING avg(temperature) > 15
"""


def location_mean_above(spark: SparkSession, root: str, threshold: float = 15.0) -> DataFrame:
    """Sea areas whose mean temperature is above ``threshold``, with mean depth."""
    df = feed_a(spark, root).where(F.col("location").isNotNull())
    out = df.groupBy("location").agg(
        F.avg("temperature").alias("mean_temperature"), F.avg("depth").alias("mean_depth")
    )
    return out.where(F.col("mean_temperature") > threshold)


STABLE_LOCATIONS_SQL = """
SELECT location, stddev_samp(temperature) AS temperature_std
FROM ocean_readings
WHERE location IS NOT NULL
GROUP BY location
HAVING count(temperature) >= 2 AND stddev_samp(temperature) < 8
"""


def stable_locations(spark: SparkSession, root: str, threshold: float = 8.0) -> DataFrame:
    """Sea areas whose sample standard deviation of temperature is below ``threshold``."""
    df = feed_a(spark, root).where(F.col("location").isNotNull())
    out = df.groupBy("location").agg(F.stddev_samp("temperature").alias("temperature_std"))
    return out.where(F.col("temperature_std") < threshold)


LOCATION_DEPTH_MEANS_SQL = """
SELECT location, CAST(depth AS INTEGER) AS depth, avg(temperature) AS mean_temperature
FROM ocean_readings
WHERE location IS NOT NULL AND depth IS NOT NULL
GROUP BY location, depth
HAVING avg(temperature) < 13
"""


def location_depth_means(spark: SparkSession, root: str, threshold: float = 13.0) -> DataFrame:
    """Location and depth cells whose mean temperature is below ``threshold``."""
    df = feed_a(spark, root).where(F.col("location").isNotNull() & F.col("depth").isNotNull())
    out = df.groupBy("location", "depth").agg(F.avg("temperature").alias("mean_temperature"))
    return out.where(F.col("mean_temperature") < threshold)


WARM_READINGS_FIRST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY time ASC NULLS LAST, location ASC NULLS LAST, depth ASC NULLS LAST,
                                temperature ASC NULLS LAST) AS INTEGER) AS pos,
       time, location, depth, temperature
FROM (SELECT make_timestamp(time_ms * 1000) AS time, location, CAST(depth AS INTEGER) AS depth, temperature
      FROM ocean_readings_b WHERE temperature > 10)
ORDER BY pos
LIMIT 5
"""


def warm_readings_first(spark: SparkSession, root: str, threshold: float = 10.0, n: int = 5) -> DataFrame:
    """The first ``n`` readings of feed B warmer than ``threshold``, by time."""
    df = feed_b(spark, root).where(F.col("temperature") > threshold)
    order = [F.col(c).asc_nulls_last() for c in READING]
    return top_k(df, order, n, position="pos")


LOCATION_READINGS_SORTED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY temperature DESC NULLS LAST, time ASC NULLS LAST, depth ASC NULLS LAST)
            AS INTEGER) AS pos,
       time, location, depth, temperature
FROM (SELECT make_timestamp(time_ms * 1000) AS time, location, CAST(depth AS INTEGER) AS depth, temperature
      FROM ocean_readings_b WHERE location = 'Varn Sea')
ORDER BY pos
LIMIT 5
"""


def location_readings_sorted(spark: SparkSession, root: str, location: str = "Varn Sea", n: int = 5) -> DataFrame:
    """The ``n`` warmest readings of one sea area in feed B (exact name match)."""
    df = feed_b(spark, root).where(F.col("location") == location)
    order = [F.col("temperature").desc_nulls_last(), F.col("time").asc_nulls_last(), F.col("depth").asc_nulls_last()]
    return top_k(df, order, n, position="pos")


WEEKLY_TEMPERATURE_SQL = """
WITH r AS (
  SELECT CAST(time AS DATE) + CAST((7 - isodow(time)) AS INTEGER) AS week_end, temperature
  FROM ocean_readings WHERE time IS NOT NULL
), weeks AS (
  SELECT CAST(w AS DATE) AS week_end
  FROM (SELECT min(week_end) AS lo, max(week_end) AS hi FROM r),
       LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS w)
)
SELECT weeks.week_end, m.mean_temperature
FROM weeks LEFT JOIN (SELECT week_end, avg(temperature) AS mean_temperature FROM r GROUP BY week_end) m
  ON weeks.week_end = m.week_end
"""


def weekly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean temperature over all sea areas, weeks Monday to Sunday labelled by the Sunday."""
    df = feed_a(spark, root).select("time", "temperature")
    return weekly_means(df, "time", "temperature")


OCEAN_FEEDS_UNION_SQL = """
SELECT DISTINCT * FROM (
  SELECT time, location, CAST(depth AS INTEGER) AS depth, temperature FROM ocean_readings
  UNION ALL
  SELECT make_timestamp(time_ms * 1000), location, CAST(depth AS INTEGER), temperature FROM ocean_readings_b
)
"""


def ocean_feeds_union(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds as one set of distinct readings."""
    return merge_feeds(feed_a(spark, root), feed_b(spark, root))


TEMPERATURE_MARTS_SQL = """
WITH m AS (
  SELECT DISTINCT * FROM (
    SELECT time, location, CAST(depth AS INTEGER) AS depth, temperature FROM ocean_readings
    UNION ALL
    SELECT make_timestamp(time_ms * 1000), location, CAST(depth AS INTEGER), temperature FROM ocean_readings_b)
)
SELECT 'warm_locations' AS mart, location, CAST(NULL AS INTEGER) AS depth, avg(temperature) AS value
FROM m WHERE location IS NOT NULL GROUP BY location HAVING avg(temperature) > 15
UNION ALL
SELECT 'stable_locations', location, CAST(NULL AS INTEGER), stddev_samp(temperature)
FROM m WHERE location IS NOT NULL GROUP BY location
HAVING count(temperature) >= 2 AND stddev_samp(temperature) < 8
UNION ALL
SELECT 'warm_cells', location, depth, avg(temperature)
FROM m WHERE location IS NOT NULL AND depth IS NOT NULL GROUP BY location, depth HAVING avg(temperature) > 15
"""


def temperature_marts(
    spark: SparkSession,
    root: str,
    warm_above: float = 15.0,
    stable_below: float = 8.0,
    cell_warm_above: float = 15.0,
    out_root: str | None = None,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Merge both feeds once and publish three marts: warm areas, stable areas and warm cells.

    The feeds are stacked and de-duplicated once, and every statistic of the
    three marts comes from one grouping-sets aggregation over that result
    (per (location, depth) and per location), so the merge is shared
    without being stored. The marts are written in one job, each to its own
    folder ``out_root/marts/mart=<mart>`` replacing the last copy, and
    appended to their own warehouse tables ``warehouse_root/mart=<mart>``.
    Returns the three marts, read back from where they were published.
    """
    out_root = out_root or fresh_dir(spark, "temperature_marts")
    warehouse_root = warehouse_root or f"{out_root}/warehouse"
    merged = merge_feeds(feed_a(spark, root), feed_b(spark, root)).where(F.col("location").isNotNull())

    stats = merged.rollup("location", "depth").agg(
        F.avg("temperature").alias("mean"),
        F.stddev_samp("temperature").alias("std"),
        F.grouping_id().alias("level"),
    )
    by_location = stats.where(F.col("level") == 1)
    by_cell = stats.where((F.col("level") == 0) & F.col("depth").isNotNull())
    marts = {
        "warm_locations": by_location.where(F.col("mean") > warm_above).select(
            "location", F.lit(None).cast("int").alias("depth"), F.col("mean").alias("value")
        ),
        "stable_locations": by_location.where(F.col("std") < stable_below).select(
            "location", F.lit(None).cast("int").alias("depth"), F.col("std").alias("value")
        ),
        "warm_cells": by_cell.where(F.col("mean") > cell_warm_above).select(
            "location", F.col("depth").cast("int").alias("depth"), F.col("mean").alias("value")
        ),
    }
    all_marts = None
    for name, mart in marts.items():
        mart = mart.select(F.lit(name).alias("mart"), "location", "depth", "value")
        all_marts = mart if all_marts is None else all_marts.unionByName(mart)
    marts_path = write_parquet(all_marts, f"{out_root}/marts", partition_by=["mart"])
    published = spark.read.schema(MARTS).parquet(marts_path)
    published.write.mode("append").partitionBy("mart").parquet(warehouse_root)
    return published.select("mart", "location", "depth", "value")
