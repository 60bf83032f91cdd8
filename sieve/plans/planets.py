"""Planet catalogues: merging, validation, summaries, habitability and imputation checks.

Catalogue A (14 columns, one row per planet) and catalogue B (the first
eight columns of A plus a signal strength) overlap in names but not in
values; rows that share only a name are different planets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import round_half_even
from sieve.functions.scores import (
    ATMOSPHERE_SCORES,
    DEFAULT_ATMOSPHERE_SCORE,
    HABITABILITY_WEIGHTS,
    SCREEN_FLOORS,
    bin_label,
    logistic_score,
    lookup,
    proximity_score,
    weighted_sum,
)
from sieve.operators.filters import all_above
from sieve.operators.impute import impute_group_mean
from sieve.operators.ranking import top_k
from sieve.operators.quantiles import exact_quantiles
from sieve.operators.stats import describe, describe_columns, least_squares, linear_prediction
from sieve.session import fresh_dir
from sieve.sources import read_csv, read_json_array, read_json_lines, read_table
from sieve.sources.schemas import PLANETS_A, PLANETS_B

A_COLUMNS = [f.name for f in PLANETS_A.fields]
UNION_COLUMNS = A_COLUMNS + ["extra_column_signal_strength"]
NUMERIC_A = [f.name for f in PLANETS_A.fields if f.dataType.typeName() in ("integer", "double")]

# Host-star classes: right-closed temperature bins (K) and their labels, in order.
STAR_CLASS_EDGES = [0.0, 4000.0, 6000.0, float("inf")]
STAR_CLASS_LABELS = ["Cool", "Sun-like", "Hot Stars"]

# Discovery eras: the first year of each era and its label, in order.
DISCOVERY_ERAS = [(1990, "Early Discoveries"), (2000, "Kepler Era"), (2010, "Modern Discoveries"), (2020, "Next-Gen Telescopes")]

# Surface gravity constants: gravitational constant (m^3 kg^-1 s^-2), Jupiter mass (kg),
# Earth radius (m) and Earth's surface gravity (m/s^2).
G = 6.674e-11
JUPITER_MASS_KG = 1.898e27
EARTH_RADIUS_M = 6.371e6
EARTH_GRAVITY = 9.81


def catalogue_a(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue A with its declared 14 columns."""
    return read_table(spark, root, "planets_a", schema=PLANETS_A).select(*A_COLUMNS)


def catalogue_b(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue B with its declared 9 columns."""
    return read_table(spark, root, "planets_b", schema=PLANETS_B).select(*[f.name for f in PLANETS_B.fields])


def read_catalogue_a_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue A as published: CSV with a header, read with its declared schema."""
    return read_csv(spark, path, PLANETS_A)


def read_catalogue_b_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Catalogue B as published in JSON, read with its declared schema.

    By default each line holds one object or one array of objects (JSON
    lines; files split across tasks). ``multi_line`` reads files that each
    hold one pretty-printed array (one task per file).
    """
    if multi_line:
        return read_json_array(spark, path, PLANETS_B)
    return read_json_lines(spark, path, PLANETS_B)


def union_catalogues(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack by column name (absent columns NULL) and remove whole-row repeats."""
    return a.unionByName(b, allowMissingColumns=True).select(*UNION_COLUMNS).distinct()


def reject_invalid(df: DataFrame) -> DataFrame:
    """Drop rows with a missing or implausible star temperature (< 500 K) or radius (<= 0)."""
    bad = (
        F.col("host_star_temperature_K").isNull()
        | (F.col("host_star_temperature_K") < 500)
        | F.col("planet_radius_earth_units").isNull()
        | (F.col("planet_radius_earth_units") <= 0)
    )
    return df.where(~bad)


_UNION_SQL = """
SELECT DISTINCT * FROM (
  SELECT *, CAST(NULL AS DOUBLE) AS extra_column_signal_strength FROM planets_a
  UNION ALL
  SELECT exoplanet_name, discovery_year, orbital_period_days, planet_radius_earth_units, planet_mass_jupiter_units,
         host_star_temperature_K, distance_light_years, detection_method, NULL, NULL, NULL, NULL, NULL, NULL,
         extra_column_signal_strength FROM planets_b)
"""

PLANET_CATALOGUE_UNION_SQL = f"""
SELECT * FROM ({_UNION_SQL})
WHERE host_star_temperature_K IS NOT NULL AND host_star_temperature_K >= 500
  AND planet_radius_earth_units IS NOT NULL AND planet_radius_earth_units > 0
"""


def planet_catalogue_union(spark: SparkSession, root: str) -> DataFrame:
    """Both catalogues as one 15-column table of distinct, physically valid rows."""
    return reject_invalid(union_catalogues(catalogue_a(spark, root), catalogue_b(spark, root)))


CATALOGUE_SUMMARY_SQL = f"""
WITH v AS ({PLANET_CATALOGUE_UNION_SQL}),
c AS (
  SELECT CASE WHEN host_star_temperature_K > 0 AND host_star_temperature_K <= 4000 THEN 'Cool'
              WHEN host_star_temperature_K > 4000 AND host_star_temperature_K <= 6000 THEN 'Sun-like'
              WHEN host_star_temperature_K > 6000 THEN 'Hot Stars' END AS star_class, *
  FROM v
), labels AS (SELECT * FROM (VALUES ('Cool', 1), ('Sun-like', 2), ('Hot Stars', 3)) t(star_class, class_order))
SELECT labels.star_class, CAST(labels.class_order AS INTEGER) AS class_order,
       round_even(avg(planet_radius_earth_units) * 100, 0) / 100 AS mean_radius,
       round_even(median(orbital_period_days) * 100, 0) / 100 AS median_period,
       round_even(max(water_presence_probability) * 100, 0) / 100 AS max_water
FROM labels LEFT JOIN c ON labels.star_class = c.star_class
GROUP BY labels.star_class, labels.class_order
"""


def summarize_by_star_class(df: DataFrame) -> DataFrame:
    """Per star class: mean radius, exact median period and max water probability (2 places).

    All three classes appear, empty ones with NULLs: the aggregate is
    right-joined to the three-row label table.
    """
    classed = df.withColumn("star_class", bin_label("host_star_temperature_K", STAR_CLASS_EDGES, STAR_CLASS_LABELS))
    classed = classed.where(F.col("star_class").isNotNull())
    stats = classed.groupBy("star_class").agg(
        round_half_even(F.avg("planet_radius_earth_units"), 2).alias("mean_radius"),
        round_half_even(F.max("water_presence_probability"), 2).alias("max_water"),
    )
    medians = exact_quantiles(classed, ["orbital_period_days"], [0.5], by=["star_class"]).select(
        "star_class", round_half_even(F.col("q")[0], 2).alias("median_period")
    )
    stats = stats.join(medians, "star_class", "left")
    spark = df.sparkSession
    labels = spark.createDataFrame(
        [(label, i + 1) for i, label in enumerate(STAR_CLASS_LABELS)], "star_class string, class_order int"
    )
    return labels.join(stats, "star_class", "left").select(
        "star_class", "class_order", "mean_radius", "median_period", "max_water"
    )


def catalogue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Merge, validate and summarize both catalogues by host-star class."""
    return summarize_by_star_class(planet_catalogue_union(spark, root))


def catalogue_summary_from_files(spark: SparkSession, a_csv: str, b_json: str, b_multi_line: bool = False) -> DataFrame:
    """The same summary over the published files: catalogue A as CSV, catalogue B as JSON."""
    merged = union_catalogues(read_catalogue_a_csv(spark, a_csv), read_catalogue_b_json(spark, b_json, b_multi_line))
    return summarize_by_star_class(reject_invalid(merged))


def with_scores(df: DataFrame) -> DataFrame:
    """Adds the four component scores and the weighted habitability score."""
    out = df.withColumns(
        {
            "temp_score": proximity_score("surface_temperature_K", 288.0, 0.05),
            "water_score": F.col("water_presence_probability"),
            "atmosphere_score": lookup("atmospheric_composition", ATMOSPHERE_SCORES, DEFAULT_ATMOSPHERE_SCORE),
            "gravity_score": logistic_score("gravitational_force_EarthG", 1.0, 0.5),
        }
    )
    return out.withColumn("habitability_score", weighted_sum(HABITABILITY_WEIGHTS))


def passes_screen() -> F.Column:
    """True when all four component scores clear their floors."""
    return all_above(SCREEN_FLOORS)


_SCORES_SQL = """
SELECT exoplanet_name,
       1.0 / (1.0 + exp(0.05 * abs(surface_temperature_K - 288))) AS temp_score,
       water_presence_probability AS water_score,
       CASE atmospheric_composition WHEN 'O2-N2' THEN 1.0 WHEN 'CO2' THEN 0.6 WHEN 'H2-He' THEN 0.2
            WHEN 'Unknown' THEN 0.1 ELSE 0.01 END AS atmosphere_score,
       1.0 / (1.0 + exp(0.5 * (1 - gravitational_force_EarthG))) AS gravity_score
FROM planets_a
"""

_HAB_SQL = f"""
SELECT *, 0.4 * temp_score + 0.4 * water_score + 0.3 * atmosphere_score + 0.1 * gravity_score AS habitability_score
FROM ({_SCORES_SQL})
"""

HABITABILITY_SCORES_SQL = f"""
SELECT exoplanet_name, temp_score, water_score, atmosphere_score, gravity_score, habitability_score,
       coalesce(temp_score > 0.001 AND gravity_score > 0.7 AND water_score > 0.5 AND atmosphere_score > 0.6, false)
         AS passes_screen,
       coalesce(habitability_score > 0.75, false) AS candidate
FROM ({_HAB_SQL})
"""


def habitability_scores(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Component and weighted habitability scores per planet, with screen and candidate flags.

    The screened planets and the candidate planets are also written as two
    separate Parquet outputs under ``out_root`` (a fresh folder by default).
    """
    scored = with_scores(catalogue_a(spark, root)).select(
        "exoplanet_name",
        "temp_score",
        "water_score",
        "atmosphere_score",
        "gravity_score",
        "habitability_score",
        passes_screen().alias("passes_screen"),
        F.coalesce(F.col("habitability_score") > 0.75, F.lit(False)).alias("candidate"),
    )
    out_root = out_root or fresh_dir(spark, "habitability")
    scored.where("passes_screen").write.mode("overwrite").parquet(f"{out_root}/screened")
    scored.where("candidate").write.mode("overwrite").parquet(f"{out_root}/candidates")
    return scored


HABITABILITY_SCREEN_SQL = f"""
SELECT * FROM ({_SCORES_SQL})
WHERE temp_score > 0.001 AND gravity_score > 0.7 AND water_score > 0.5 AND atmosphere_score > 0.6
"""


def habitability_screen(spark: SparkSession, root: str) -> DataFrame:
    """Planets whose four component scores all clear their floors (strict; NULL fails)."""
    scored = with_scores(catalogue_a(spark, root))
    return scored.where(passes_screen()).select(
        "exoplanet_name", "temp_score", "water_score", "atmosphere_score", "gravity_score"
    )


HABITABLE_CANDIDATES_SQL = f"""
SELECT exoplanet_name, habitability_score FROM ({_HAB_SQL}) WHERE habitability_score > 0.75
"""


def habitable_candidates(spark: SparkSession, root: str, threshold: float = 0.75) -> DataFrame:
    """Planets whose weighted habitability score is above ``threshold``."""
    scored = with_scores(catalogue_a(spark, root))
    return scored.where(F.col("habitability_score") > threshold).select("exoplanet_name", "habitability_score")


NORMALIZED_HABITABILITY_SQL = f"""
WITH h AS ({_HAB_SQL}), b AS (SELECT min(habitability_score) AS lo, max(habitability_score) AS hi FROM h)
SELECT exoplanet_name, habitability_score,
       CASE WHEN hi > lo THEN (habitability_score - lo) / (hi - lo) END AS normalized_score
FROM h, b
"""


def min_max_scale(df: DataFrame, col: str, out: str) -> DataFrame:
    """(x - min) / (max - min) over the column; NULL when x is NULL or max = min."""
    bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    scaled = F.when(F.col("_hi") > F.col("_lo"), (F.col(col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return df.crossJoin(F.broadcast(bounds)).withColumn(out, scaled).drop("_lo", "_hi")


def normalized_habitability(spark: SparkSession, root: str) -> DataFrame:
    """Habitability score rescaled to [0, 1] by min-max scaling over all planets."""
    scored = with_scores(catalogue_a(spark, root)).select("exoplanet_name", "habitability_score")
    return min_max_scale(scored, "habitability_score", "normalized_score")


IQR_OUTLIER_REMOVAL_SQL = """
WITH q AS (SELECT quantile_cont(orbital_period_days, 0.25) AS q1, quantile_cont(orbital_period_days, 0.75) AS q3
           FROM planets_a)
SELECT planets_a.* FROM planets_a, q
WHERE orbital_period_days IS NULL
   OR (orbital_period_days >= q1 - 1.5 * (q3 - q1) AND orbital_period_days <= q3 + 1.5 * (q3 - q1))
"""


def drop_iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Drop rows whose value lies more than ``k`` IQRs outside the quartiles; NULLs stay."""
    q = exact_quantiles(df, [col], [0.25, 0.75]).agg(
        F.max(F.col("q")[0]).alias("_q1"), F.max(F.col("q")[1]).alias("_q3")
    )
    iqr = F.col("_q3") - F.col("_q1")
    keep = F.col(col).isNull() | (
        (F.col(col) >= F.col("_q1") - F.lit(k) * iqr) & (F.col(col) <= F.col("_q3") + F.lit(k) * iqr)
    )
    return df.crossJoin(F.broadcast(q)).where(keep).drop("_q1", "_q3")


def iqr_outlier_removal(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Catalogue A without orbital-period IQR outliers."""
    return drop_iqr_outliers(catalogue_a(spark, root), "orbital_period_days", k)


DISCOVERY_ERA_CROSSTAB_SQL = """
SELECT CASE WHEN discovery_year >= 2020 THEN 'Next-Gen Telescopes' WHEN discovery_year >= 2010 THEN 'Modern Discoveries'
            WHEN discovery_year >= 2000 THEN 'Kepler Era' ELSE 'Early Discoveries' END AS discovery_era,
       detection_method, count(*) AS planets
FROM planets_a WHERE discovery_year >= 1990 GROUP BY 1, 2
"""


def discovery_era(year) -> F.Column:
    """Era label of a discovery year; years before the first era have none."""
    y = F.col(year) if isinstance(year, str) else year
    expr = None
    for start, label in reversed(DISCOVERY_ERAS):
        expr = F.when(y >= start, F.lit(label)) if expr is None else expr.when(y >= start, F.lit(label))
    return expr


def discovery_era_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Planets per discovery era and detection method (observed pairs only)."""
    df = catalogue_a(spark, root).withColumn("discovery_era", discovery_era("discovery_year"))
    return (
        df.where(F.col("discovery_era").isNotNull())
        .groupBy("discovery_era", "detection_method")
        .agg(F.count("*").alias("planets"))
    )


SURFACE_GRAVITY_TOP_SQL = """
WITH g AS (
  SELECT exoplanet_name,
         CASE WHEN planet_radius_earth_units <> 0 THEN
           6.674e-11 * (planet_mass_jupiter_units * 1.898e27) / pow(planet_radius_earth_units * 6.371e6, 2) END AS surface_gravity_m_s2
  FROM planets_a
)
SELECT CAST(row_number() OVER (ORDER BY surface_gravity_m_s2 DESC, exoplanet_name) AS INTEGER) AS rank,
       exoplanet_name, surface_gravity_m_s2, surface_gravity_m_s2 > 9.81 AS is_higher_gravity_than_earth
FROM g WHERE surface_gravity_m_s2 IS NOT NULL ORDER BY rank LIMIT 10
"""


def surface_gravity(mass, radius) -> F.Column:
    """G M / R^2 in m/s^2 from Jupiter masses and Earth radii; NULL for a zero or missing radius."""
    m = F.col(mass) * F.lit(JUPITER_MASS_KG)
    r = F.col(radius) * F.lit(EARTH_RADIUS_M)
    return F.when(F.col(radius) != 0, F.lit(G) * m / (r * r))


def surface_gravity_top(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` planets with the strongest estimated surface gravity, compared with Earth's."""
    df = catalogue_a(spark, root).select(
        "exoplanet_name", surface_gravity("planet_mass_jupiter_units", "planet_radius_earth_units").alias("surface_gravity_m_s2")
    )
    df = df.where(F.col("surface_gravity_m_s2").isNotNull()).withColumn(
        "is_higher_gravity_than_earth", F.col("surface_gravity_m_s2") > EARTH_GRAVITY
    )
    return top_k(df, [F.col("surface_gravity_m_s2").desc(), F.col("exoplanet_name").asc()], k)


DESCRIBE_PLANETS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM planets_a"""
    for c in NUMERIC_A
)


def describe_planets(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of every numeric column of catalogue A."""
    return describe(catalogue_a(spark, root), NUMERIC_A)


IMPUTE_GROUP_MEAN_STAR_TEMP_SQL = """
SELECT exoplanet_name, detection_method, host_star_temperature_K,
       coalesce(host_star_temperature_K, avg(host_star_temperature_K) OVER (PARTITION BY detection_method))
         AS host_star_temperature_K_imputed
FROM planets_a
"""


def fill_star_temperature(df: DataFrame) -> DataFrame:
    """Adds the star temperature filled by detection-method mean."""
    return impute_group_mean(df, "host_star_temperature_K", ["detection_method"], "host_star_temperature_K_imputed")


def impute_group_mean_star_temp(spark: SparkSession, root: str) -> DataFrame:
    """Star temperature with gaps filled by the mean of the planet's detection method."""
    df = catalogue_a(spark, root).select("exoplanet_name", "detection_method", "host_star_temperature_K")
    return fill_star_temperature(df)


MASS_FEATURES = ["orbital_period_days", "planet_radius_earth_units", "host_star_temperature_K"]


def fill_mass(df: DataFrame, features=MASS_FEATURES, target: str = "planet_mass_jupiter_units") -> DataFrame:
    """Adds ``<target>_filled`` (known, else least-squares prediction) and ``imputed``.

    The model is fitted on rows where the target and every feature are
    present; rows lacking a feature stay NULL.
    """
    fit = least_squares(df, target, list(features))
    pred = linear_prediction(fit[0], fit[1], list(features)) if fit else F.lit(None).cast("double")
    predicted = F.col(target).isNull() & pred.isNotNull()
    return df.withColumns(
        {f"{target}_filled": F.coalesce(F.col(target), pred), "imputed": F.coalesce(predicted, F.lit(False))}
    )


def impute_mass_regression(spark: SparkSession, root: str) -> DataFrame:
    """Missing masses predicted from period, radius and star temperature by least squares."""
    df = fill_mass(catalogue_a(spark, root))
    return df.select("exoplanet_name", "planet_mass_jupiter_units_filled", "imputed")


def hide_values(df: DataFrame, col: str, n: int, seed: int, key: str, flag: str) -> DataFrame:
    """Set ``n`` known values of ``col`` to NULL, chosen reproducibly by ``seed``; ``flag`` marks them.

    Rows are ordered by a hash of (seed, column, key), so the choice depends
    only on the data, not on partitioning or row order. The chosen keys (n
    rows) are joined back as a broadcast.
    """
    h = F.xxhash64(F.lit(seed), F.lit(col), F.col(key))
    chosen = df.where(F.col(col).isNotNull()).orderBy(h, F.col(key)).limit(n).select(F.col(key).alias("_k"), F.lit(True).alias(flag))
    out = df.join(F.broadcast(chosen), df[key] == chosen["_k"], "left").drop("_k")
    out = out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out.withColumn(col, F.when(~F.col(flag), F.col(col)))


def mask(df: DataFrame, seed: int = 42, star_temps: int = 3, masses: int = 2) -> DataFrame:
    """Hide star temperatures and masses reproducibly (see ``hide_values``)."""
    df = hide_values(df, "host_star_temperature_K", star_temps, seed, "exoplanet_name", "hidden_star_temp")
    return hide_values(df, "planet_mass_jupiter_units", masses, seed, "exoplanet_name", "hidden_mass")


def holdout_mask(spark: SparkSession, root: str, seed: int = 42, star_temps: int = 3, masses: int = 2) -> DataFrame:
    """Catalogue A with a reproducible handful of known star temperatures and masses hidden."""
    return mask(catalogue_a(spark, root), seed, star_temps, masses).select(*A_COLUMNS, "hidden_star_temp", "hidden_mass")


def _report(df: DataFrame, measures: dict[tuple[str, str], str]) -> DataFrame:
    """One row per (stage, measure): missing and the summary statistics of its column."""
    named = {f"{stage}|{measure}": F.col(c) for (stage, measure), c in measures.items()}
    out = describe_columns(df, named, with_missing=True)
    label = F.split(F.col("column_name"), r"\|")
    return out.select(label[0].alias("stage"), label[1].alias("measure"), *[c for c in out.columns if c != "column_name"])


def imputed(df: DataFrame, mass_features=MASS_FEATURES) -> DataFrame:
    """Adds the filled star temperature and the filled mass."""
    return fill_mass(fill_star_temperature(df), mass_features)


def imputation_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing counts and statistics of star temperature and mass, as read and after imputation."""
    df = imputed(catalogue_a(spark, root))
    return _report(
        df,
        {
            ("raw", "star_temperature"): "host_star_temperature_K",
            ("raw", "mass"): "planet_mass_jupiter_units",
            ("imputed", "star_temperature"): "host_star_temperature_K_imputed",
            ("imputed", "mass"): "planet_mass_jupiter_units_filled",
        },
    )


def assess_imputation(spark: SparkSession, root: str, seed: int = 42, star_temps: int = 3, masses: int = 2) -> DataFrame:
    """Hide known values, impute them and compare with the truth and with the raw statistics.

    Star temperatures are refilled by detection-method mean and masses by
    least squares on period, radius and the refilled star temperature. One
    row per measure: how many values were hidden, their mean and largest
    absolute error, and missing count and mean of the masked and the imputed
    column.
    """
    a = catalogue_a(spark, root)
    truth = a.select(
        "exoplanet_name",
        F.col("host_star_temperature_K").alias("true_star_temp"),
        F.col("planet_mass_jupiter_units").alias("true_mass"),
    )
    masked = mask(a, seed, star_temps, masses)
    filled = fill_star_temperature(masked)
    filled = fill_mass(
        filled, ["orbital_period_days", "planet_radius_earth_units", "host_star_temperature_K_imputed"]
    ).join(truth, "exoplanet_name")
    parts = []
    for measure, hidden, col, est, true in [
        ("star_temperature", "hidden_star_temp", "host_star_temperature_K", "host_star_temperature_K_imputed", "true_star_temp"),
        ("mass", "hidden_mass", "planet_mass_jupiter_units", "planet_mass_jupiter_units_filled", "true_mass"),
    ]:
        err = F.when(F.col(hidden), F.abs(F.col(est) - F.col(true)))
        parts.append(
            filled.agg(
                F.lit(measure).alias("measure"),
                F.sum(F.col(hidden).cast("long")).alias("hidden"),
                F.avg(err).alias("mean_abs_error"),
                F.max(err).alias("max_abs_error"),
                (F.count("*") - F.count(col)).alias("masked_missing"),
                (F.count("*") - F.count(est)).alias("imputed_missing"),
                F.avg(col).alias("masked_mean"),
                F.avg(est).alias("imputed_mean"),
            )
        )
    return parts[0].unionByName(parts[1])
