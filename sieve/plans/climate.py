"""Hourly weather observations: missing values, cleaning, time re-keying and reports.

``climate_obs`` arrives as CSV-like rows: ``time`` is text (some empty,
``n/a`` or impossible dates), measures may be NULL or NaN, ~2% of rows are
exact repeats and one location holds about a tenth of all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.functions import nan_to_null, parse_timestamp, round_half_even
from sieve.functions.dates import CLIMATE_TIME_FORMAT
from sieve.operators.ids import global_position
from sieve.operators.impute import impute_mean, impute_median, impute_most_frequent, null_counts as count_missing
from sieve.session import fresh_dir
from sieve.sources import read_table, stage_and_load, write_parquet
from sieve.sources.schemas import CLEAN_OBSERVATIONS, CLIMATE, TIME_SERIES

MEASURES = ["temperature", "humidity", "wind_speed"]
COLUMNS = ["time", "location", *MEASURES]


def observations(spark: SparkSession, root: str) -> DataFrame:
    """Raw observations with their declared columns, time still text."""
    return read_table(spark, root, "climate_obs", COLUMNS, schema=CLIMATE)


def parsed(spark: SparkSession, root: str, since: Column | None = None) -> DataFrame:
    """Observations with ``time`` parsed (NULL when unparsable) and NaN measures as NULL.

    With ``since``, an instant, only those from then on: readable times sort as
    text, so the bound is a filter on the raw column that reaches the scan.
    """
    df = observations(spark, root)
    if since is not None:
        df = df.where(F.col("time") >= F.date_format(since, CLIMATE_TIME_FORMAT))
    return df.select(
        parse_timestamp("time", CLIMATE_TIME_FORMAT).alias("time"),
        "location",
        *[nan_to_null(m).alias(m) for m in MEASURES],
    )


_NN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

NULL_COUNTS_SQL = """
SELECT 'time' AS column_name, count(*) - count(time) AS missing FROM climate_obs
UNION ALL SELECT 'location', count(*) - count(location) FROM climate_obs
UNION ALL SELECT 'temperature', sum(CASE WHEN temperature IS NULL OR isnan(temperature) THEN 1 ELSE 0 END) FROM climate_obs
UNION ALL SELECT 'humidity', sum(CASE WHEN humidity IS NULL OR isnan(humidity) THEN 1 ELSE 0 END) FROM climate_obs
UNION ALL SELECT 'wind_speed', sum(CASE WHEN wind_speed IS NULL OR isnan(wind_speed) THEN 1 ELSE 0 END) FROM climate_obs
"""


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per raw column; NaN counts as missing, unparsable time text does not."""
    return count_missing(observations(spark, root), COLUMNS)


IMPUTE_MEAN_NUMERIC_SQL = f"""
WITH m AS (SELECT avg({_NN.format(c="temperature")}) AS t, avg({_NN.format(c="humidity")}) AS h,
                  avg({_NN.format(c="wind_speed")}) AS w FROM climate_obs)
SELECT time, location, coalesce({_NN.format(c="temperature")}, m.t) AS temperature,
       coalesce({_NN.format(c="humidity")}, m.h) AS humidity, coalesce({_NN.format(c="wind_speed")}, m.w) AS wind_speed
FROM climate_obs, m
"""


def impute_mean_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Every row, with NULL or NaN measures replaced by their column mean."""
    return impute_mean(observations(spark, root), MEASURES).select(*COLUMNS)


IMPUTE_MEDIAN_NUMERIC_SQL = f"""
WITH m AS (SELECT median({_NN.format(c="temperature")}) AS t, median({_NN.format(c="humidity")}) AS h,
                  median({_NN.format(c="wind_speed")}) AS w FROM climate_obs)
SELECT time, location, coalesce({_NN.format(c="temperature")}, m.t) AS temperature,
       coalesce({_NN.format(c="humidity")}, m.h) AS humidity, coalesce({_NN.format(c="wind_speed")}, m.w) AS wind_speed
FROM climate_obs, m
"""


def impute_median_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Every row, with NULL or NaN measures replaced by their exact column median."""
    return impute_median(observations(spark, root), MEASURES).select(*COLUMNS)


IMPUTE_MOST_FREQUENT_TEXT_SQL = """
WITH c AS (SELECT location, count(*) AS n FROM climate_obs WHERE location IS NOT NULL GROUP BY location),
     best AS (SELECT location FROM c ORDER BY n DESC, location LIMIT 1)
SELECT time, coalesce(climate_obs.location, best.location) AS location, temperature, humidity, wind_speed
FROM climate_obs, best
"""


def impute_most_frequent_text(spark: SparkSession, root: str) -> DataFrame:
    """Every row, with a NULL location replaced by the commonest location; the rest unchanged."""
    return impute_most_frequent(observations(spark, root), "location").select(*COLUMNS)


IMPUTE_LEAST_FREQUENT_TEXT_SQL = f"""
WITH c AS (SELECT location, count(*) AS n FROM climate_obs WHERE location IS NOT NULL GROUP BY location),
     rare AS (SELECT location FROM c ORDER BY n, location LIMIT 1),
     m AS (SELECT avg({_NN.format(c="temperature")}) AS t, avg({_NN.format(c="humidity")}) AS h,
                  avg({_NN.format(c="wind_speed")}) AS w FROM climate_obs)
SELECT time, coalesce(climate_obs.location, rare.location) AS location,
       coalesce({_NN.format(c="temperature")}, m.t) AS temperature,
       coalesce({_NN.format(c="humidity")}, m.h) AS humidity, coalesce({_NN.format(c="wind_speed")}, m.w) AS wind_speed
FROM climate_obs, rare, m WHERE time IS NOT NULL
"""


def impute_least_frequent_text(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a time text; NULL location -> rarest location, NULL/NaN measures -> means.

    Both statistics are taken over the whole table before rows are dropped.
    """
    df = observations(spark, root)
    kept = df.where(F.col("time").isNotNull())
    out = impute_mean(kept, MEASURES, stats_from=df)
    return impute_most_frequent(out, "location", stats_from=df, rarest=True).select(*COLUMNS)


CLEAN_OBSERVATIONS_SQL = f"""
WITH k AS (
  SELECT try_strptime(time, '%Y-%m-%d %H:%M:%S') AS time, location,
         {_NN.format(c="temperature")} AS temperature, {_NN.format(c="humidity")} AS humidity,
         {_NN.format(c="wind_speed")} AS wind_speed
  FROM climate_obs WHERE try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), c AS (SELECT location, count(*) AS n FROM k WHERE location IS NOT NULL GROUP BY location),
   best AS (SELECT location FROM c ORDER BY n DESC, location LIMIT 1),
   m AS (SELECT avg(temperature) AS t, avg(humidity) AS h, avg(wind_speed) AS w FROM k)
SELECT time, coalesce(k.location, best.location) AS location, coalesce(temperature, m.t) AS temperature,
       coalesce(humidity, m.h) AS humidity, coalesce(wind_speed, m.w) AS wind_speed
FROM k, best, m
"""


def cleaning_stats(kept: DataFrame) -> DataFrame:
    """One row with every fill value, from one pass over the kept rows.

    Rows are reduced per location to counts and sums (partial aggregation,
    so a location with a large share of rows costs nothing extra), then the
    per-location rows give both the measure means and the commonest location
    (most rows; ties to the smallest name in binary order).
    """
    per_location = kept.groupBy("location").agg(
        F.count("*").alias("_n"),
        *[F.sum(m).alias(f"_s_{m}") for m in MEASURES],
        *[F.count(m).alias(f"_c_{m}") for m in MEASURES],
    )
    order = F.when(F.col("location").isNotNull(), F.struct((-F.col("_n")).alias("n"), F.col("location").alias("l")))
    return per_location.agg(
        *[F.try_divide(F.sum(f"_s_{m}"), F.sum(f"_c_{m}")).alias(f"_fill_{m}") for m in MEASURES],
        F.min_by("location", order).alias("_fill_location"),
    )


def clean(df: DataFrame) -> DataFrame:
    """Drop rows without a valid time first, then fill measures with means and locations with the mode."""
    kept = df.where(F.col("time").isNotNull())
    stats = cleaning_stats(kept)
    fills = {c: F.coalesce(F.col(c), F.col(f"_fill_{c}")) for c in ["location", *MEASURES]}
    return kept.crossJoin(F.broadcast(stats)).withColumns(fills).select(*COLUMNS)


def clean_observations(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    warehouse_table: str | None = None,
) -> DataFrame:
    """Clean observations, record missing counts before and after, write CSV and load it.

    The cleaned table replaces the last CSV copy under ``out_root/clean``,
    which is read back with the table's schema and appended to the warehouse
    observations table. Missing counts of the raw and the cleaned table go to
    ``out_root/missing_counts``. Returns the cleaned rows as loaded.
    """
    out_root = out_root or fresh_dir(spark, "clean_observations")
    warehouse_table = warehouse_table or f"{out_root}/warehouse/observations"
    cleaned = stage_and_load(clean(parsed(spark, root)), f"{out_root}/clean", warehouse_table, CLEAN_OBSERVATIONS)
    before = count_missing(observations(spark, root), COLUMNS).withColumn("stage", F.lit("before"))
    after = count_missing(cleaned, COLUMNS).withColumn("stage", F.lit("after"))
    write_parquet(before.unionByName(after), f"{out_root}/missing_counts")
    return cleaned


LOAD_TIME_SERIES_SQL = f"""
SELECT try_strptime(time, '%Y-%m-%d %H:%M:%S') AS datetime, {_NN.format(c="temperature")} AS temperature,
       {_NN.format(c="humidity")} AS humidity, {_NN.format(c="wind_speed")} AS wind_speed
FROM climate_obs
"""


def time_series(df: DataFrame) -> DataFrame:
    """Re-key by time: parsed ``datetime`` leads, then the measures; location is not carried."""
    return df.select(F.col("time").alias("datetime"), *MEASURES)


def load_time_series(
    spark: SparkSession,
    root: str,
    stage_root: str | None = None,
    warehouse_table: str | None = None,
) -> DataFrame:
    """Stage the re-keyed observations as CSV with a header, then bulk-append them to the warehouse.

    Returns the rows of this load; the warehouse table keeps those of earlier ones too.
    """
    stage_root = stage_root or fresh_dir(spark, "load_time_series")
    warehouse_table = warehouse_table or f"{stage_root}/warehouse/time_series"
    series = time_series(parsed(spark, root))
    return stage_and_load(series, f"{stage_root}/stage", warehouse_table, TIME_SERIES)


HUMID_LOCATIONS_RANKED_SQL = """
WITH a AS (
  SELECT location, round_even(avg(humidity) * 1000, 0) / 1000 AS average_humidity
  FROM climate_obs WHERE location IS NOT NULL AND NOT isnan(coalesce(humidity, 0)) GROUP BY location
)
SELECT location, average_humidity, CAST(row_number() OVER (ORDER BY average_humidity, location) AS INTEGER) AS rank
FROM a WHERE average_humidity > 54.5
"""


def humid_locations_ranked(spark: SparkSession, root: str, threshold: float = 54.5, digits: int = 3) -> DataFrame:
    """Locations by mean humidity (rounded first, then kept above ``threshold``), ascending.

    Positions are assigned without a single-partition window (``global_position``).
    """
    df = parsed(spark, root).where(F.col("location").isNotNull())
    means = df.groupBy("location").agg(round_half_even(F.avg("humidity"), digits).alias("average_humidity"))
    kept = means.where(F.col("average_humidity") > threshold)
    ranked = global_position(kept, [F.col("average_humidity").asc(), F.col("location").asc()], name="rank")
    return ranked.select("location", "average_humidity", "rank")


RECENT_CLIMATE_SQL = f"""
SELECT time, location, temperature, humidity, wind_speed, CAST(day(time) AS INTEGER) AS day FROM (
  SELECT try_strptime(time, '%Y-%m-%d %H:%M:%S') AS time, location, {_NN.format(c="temperature")} AS temperature,
         {_NN.format(c="humidity")} AS humidity, {_NN.format(c="wind_speed")} AS wind_speed FROM climate_obs)
WHERE time > TIMESTAMP '2024-12-29 00:00:00' - INTERVAL 3 DAY
"""


def _wall_clock(t: dt.datetime) -> F.Column:
    """A naive instant as a timestamp literal read in the session zone, like the parsed times."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def recent_climate(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 12, 29), days: int = 3) -> DataFrame:
    """Observations strictly after ``as_of`` minus ``days`` (no upper bound), with the day of month."""
    lower = _wall_clock(as_of - dt.timedelta(days=days))
    df = parsed(spark, root, since=lower).where(F.col("time") > lower)
    return df.withColumn("day", F.dayofmonth("time"))


RECENT_MONTHS_CLIMATE_SQL = f"""
SELECT * FROM (
  SELECT try_strptime(time, '%Y-%m-%d %H:%M:%S') AS time, location, {_NN.format(c="temperature")} AS temperature,
         {_NN.format(c="humidity")} AS humidity, {_NN.format(c="wind_speed")} AS wind_speed FROM climate_obs)
WHERE time >= TIMESTAMP '2024-12-31 00:00:00' - INTERVAL 3 MONTH AND time < TIMESTAMP '2024-12-31 00:00:00'
"""


def recent_months_climate(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 12, 31), months: int = 3) -> DataFrame:
    """Observations from ``as_of`` minus ``months`` calendar months (inclusive) up to ``as_of`` (exclusive)."""
    end = _wall_clock(as_of)
    start = end - F.make_ym_interval(F.lit(0), F.lit(months))
    df = parsed(spark, root, since=start)
    return df.where((F.col("time") >= start) & (F.col("time") < end))


MONTHLY_TEMPERATURE_PIVOT_SQL = """
SELECT location, """ + ",\n       ".join(
    f"avg(CASE WHEN month(t) = {k} THEN temperature END) AS month_{k}" for k in range(1, 13)
) + """
FROM (SELECT try_strptime(time, '%Y-%m-%d %H:%M:%S') AS t, location,
             CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature FROM climate_obs)
WHERE location IS NOT NULL AND t IS NOT NULL
GROUP BY location
"""


def monthly_temperature_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature by location and calendar month (years pooled); empty cells stay NULL.

    The twelve months are fixed, so the pivot is one aggregation with a
    conditional mean per month and no extra pass to discover pivot values.
    """
    df = parsed(spark, root).where(F.col("location").isNotNull() & F.col("time").isNotNull())
    month = F.month("time")
    return df.groupBy("location").agg(
        *[F.avg(F.when(month == k, F.col("temperature"))).alias(f"month_{k}") for k in range(1, 13)]
    )


def approx_location_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of temperature per location (rank error about n / ``accuracy``).

    Mergeable quantile sketches are built per task and merged per location,
    so a location with a large share of the history costs no more memory
    than any other.
    """
    df = parsed(spark, root).where(F.col("location").isNotNull())
    q = F.percentile_approx("temperature", [0.25, 0.5, 0.75], accuracy)
    out = df.groupBy("location").agg(q.alias("q"))
    return out.select("location", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])])


def publish_climate_messages(spark: SparkSession, root: str, sink: str | None = None, fmt: str = "parquet", options=None) -> DataFrame:
    """Serialize each observation as a JSON message keyed by location and publish it.

    ``value`` holds the row's non-null fields under their own names (time as
    its text, measures as numbers, NaN left out); rows without any field are
    skipped. With ``fmt="kafka"`` and ``options`` naming the servers and the
    topic, messages go to the topic; otherwise to a file sink with ``key`` and
    ``value`` columns. Returns the published messages.
    """
    from sieve.streaming.publish import to_messages, write_messages

    df = observations(spark, root).select("time", "location", *[nan_to_null(m).alias(m) for m in MEASURES])
    any_field = F.lit(False)
    for c in COLUMNS:
        any_field = any_field | F.col(c).isNotNull()
    messages = to_messages(df.where(any_field), key="location")
    if fmt == "kafka":
        write_messages(messages, fmt, None, options or {})
        return messages
    sink = sink or fresh_dir(spark, "climate_messages")
    write_messages(messages, fmt, sink, options or {})
    return spark.read.format(fmt).load(sink)


HEAT_WAVES_SQL = """
WITH o AS (SELECT DISTINCT * FROM climate_obs),
r AS (SELECT location, CAST(try_strptime(time, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, temperature FROM o
      WHERE location IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
d AS (SELECT location, day, avg(temperature) AS t FROM r WHERE day IS NOT NULL GROUP BY ALL),
k AS (SELECT *, count(*) OVER (PARTITION BY location ORDER BY t DESC RANGE UNBOUNDED PRECEDING) AS warmer,
             count(*) OVER (PARTITION BY location) AS days FROM d),
h AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY location ORDER BY day) AS INTEGER) AS run FROM k WHERE 10 * warmer <= days)
SELECT location, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days, max(t) AS peak_temperature
FROM h GROUP BY location, run HAVING count(*) >= 3
"""


def daily_temperatures(df: DataFrame) -> DataFrame:
    """Mean temperature per location and date; rows that are equal in every column count once."""
    read = df.distinct().select(parse_timestamp("time", CLIMATE_TIME_FORMAT).cast("date").alias("day"), "location", nan_to_null("temperature").alias("t"))
    return read.dropna().groupBy("location", "day").agg(F.avg("t").alias("temperature"))


def heat_waves(spark: SparkSession, root: str, warmest: int = 10, least_days: int = 3) -> DataFrame:
    """Runs of at least ``least_days`` dates that are among the warmest ``warmest`` percent of their location's days.

    Equally warm days rank alike, below all of them. A date without readings
    ends a run. A location's readings are first reduced to one row per date,
    so the windows grow with the calendar and not with the readings.
    """
    days = daily_temperatures(observations(spark, root))
    place = Window.partitionBy("location")
    as_warm = F.count("*").over(place.orderBy(F.desc("temperature")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    hot = days.withColumns({"_rank": as_warm, "_days": F.count("*").over(place)}).where(F.col("_rank") * 100 <= F.col("_days") * warmest)
    # within a run, dates and their numbers rise together
    run = F.date_sub("day", F.row_number().over(place.orderBy("day")))
    waves = hot.withColumn("_run", run).groupBy("location", "_run").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"),
        F.count("*").cast("int").alias("days"), F.max("temperature").alias("peak_temperature"),
    )
    return waves.where(F.col("days") >= least_days).drop("_run")


def daily_climate_series(spark: SparkSession, root: str) -> DataFrame:
    """A series without gaps per location: one row per date from its first to its last, with the mean of each measure.

    Dates without a value get one from the straight line between their nearest
    neighbours that have one, and none at the ends. Readings are reduced to one
    row per date first; the lines are drawn over those.
    """
    read = observations(spark, root).distinct().select(
        parse_timestamp("time", CLIMATE_TIME_FORMAT).cast("date").alias("date"), "location", *[nan_to_null(m).alias(m) for m in MEASURES]
    )
    known = read.where(F.col("date").isNotNull() & F.col("location").isNotNull())
    days = known.groupBy("location", "date").agg(F.count("*").alias("readings"), *[F.avg(m).alias(m) for m in MEASURES])
    calendar = days.groupBy("location").agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))
    series = calendar.join(days, ["location", "date"], "left")
    points = {m: F.when(F.col(m).isNotNull(), F.struct("date", F.col(m).alias("value"))) for m in MEASURES}
    place = Window.partitionBy("location")
    for side, order in (("before", F.asc("date")), ("after", F.desc("date"))):
        nearest = place.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        series = series.withColumns({f"_{m}_{side}": F.last(p, ignorenulls=True).over(nearest) for m, p in points.items()})

    def filled(m: str) -> Column:
        a, b = F.col(f"_{m}_before"), F.col(f"_{m}_after")
        way = F.datediff("date", a["date"]) / F.datediff(b["date"], a["date"])
        return F.when(F.col(m).isNotNull(), F.col(m)).otherwise(a["value"] + (b["value"] - a["value"]) * way).alias(m)

    return series.select("location", "date", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), *map(filled, MEASURES))
