"""Both planet catalogues against each other: where they disagree, and one best row per planet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.plans.planets import UNION_COLUMNS, catalogue_a, catalogue_b

#: Figures that both catalogues give.
SHARED = [
    "discovery_year", "orbital_period_days", "planet_radius_earth_units", "planet_mass_jupiter_units",
    "host_star_temperature_K", "distance_light_years",
]


PLANET_CATALOGUE_CONFLICTS_SQL = f"""
WITH a AS (SELECT exoplanet_name, unnest({SHARED}) AS measure, unnest([{", ".join(f"CAST({c} AS DOUBLE)" for c in SHARED)}]) AS v FROM planets_a),
b AS (SELECT DISTINCT exoplanet_name, unnest({SHARED}) AS measure, unnest([{", ".join(f"CAST({c} AS DOUBLE)" for c in SHARED)}]) AS v FROM planets_b)
SELECT DISTINCT a.exoplanet_name, a.measure, a.v AS value_a, b.v AS value_b
FROM a JOIN b ON a.exoplanet_name = b.exoplanet_name AND a.measure = b.measure
WHERE a.v <> b.v AND NOT isnan(a.v) AND NOT isnan(b.v)
"""


def _figures(catalogue: DataFrame, value: str) -> DataFrame:
    """One row per planet, measure and different value."""
    cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias(value)) for c in SHARED])
    out = catalogue.select("exoplanet_name", F.explode(cells).alias("c")).select("exoplanet_name", "c.*")
    return out.where(F.col(value).isNotNull() & ~F.isnan(value)).distinct()


def planet_catalogue_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Figures on which the catalogues disagree, implausible ones included, as these are what needs correcting."""
    a, b = _figures(catalogue_a(spark, root), "value_a"), _figures(catalogue_b(spark, root), "value_b")
    return a.join(b, ["exoplanet_name", "measure"]).where("value_a <> value_b")


def _valid(column: str, kind: str) -> Column:
    """The value, or null if it can't be true."""
    value = F.col(column)
    good = {
        "planet_radius_earth_units": value > 0, "distance_light_years": value > 0,
        "host_star_temperature_K": value >= 500, "detection_method": value != "Unknown",
    }.get(column, F.lit(True))
    return F.when(good & ~F.isnan(value) if kind == "double" else good, value)


def _per_planet(catalogue: DataFrame, side: str) -> DataFrame:
    """One row per name with each column's valid value, null where valid values differ."""
    values = {c: _valid(c, kind) for c, kind in catalogue.dtypes if c != "exoplanet_name"}
    agreed = [F.when(F.min(v) == F.max(v), F.max(v)).alias(f"{side}_{c}") for c, v in values.items()]
    return catalogue.groupBy("exoplanet_name").agg(*agreed)


def planet_master_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """One row per planet: catalogue A's figures, and B's where A has no valid one and B's valid ones agree.

    ``from_b`` names the columns that were taken from catalogue B.
    """
    a, b = _per_planet(catalogue_a(spark, root), "a"), _per_planet(catalogue_b(spark, root), "b")
    both = a.join(b, "exoplanet_name", "full")
    chosen, taken = [], []
    for c in UNION_COLUMNS[1:]:
        sides = [F.col(f"{side}_{c}") for side in "ab" if f"{side}_{c}" in both.columns]
        chosen.append(F.coalesce(*sides).alias(c))
        if f"b_{c}" in both.columns:
            missing = F.col(f"a_{c}").isNull() if len(sides) > 1 else F.lit(True)
            taken.append(F.when(missing & sides[-1].isNotNull(), F.lit(c)))
    return both.select("exoplanet_name", *chosen, F.array_sort(F.array_compact(F.array(*taken))).alias("from_b"))
