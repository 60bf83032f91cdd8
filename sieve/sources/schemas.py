"""Declared schemas of the raw inputs, as the jobs receive them."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Naive wall-clock timestamps are TIMESTAMP_NTZ.
OCEAN_A = _s(("time", TimestampNTZType()), ("location", StringType()), ("depth", IntegerType()), ("temperature", DoubleType()))

OCEAN_B = _s(("time_ms", LongType()), ("location", StringType()), ("depth", IntegerType()), ("temperature", DoubleType()))

CLIMATE = _s(
    ("time", StringType()),
    ("location", StringType()),
    ("temperature", DoubleType()),
    ("humidity", DoubleType()),
    ("wind_speed", DoubleType()),
)

# The warehouse observations table: cleaned climate observations with parsed time.
CLEAN_OBSERVATIONS = _s(
    ("time", TimestampType()),
    ("location", StringType()),
    ("temperature", DoubleType()),
    ("humidity", DoubleType()),
    ("wind_speed", DoubleType()),
)

# The warehouse time-series table: observations re-keyed by time.
TIME_SERIES = _s(
    ("datetime", TimestampType()),
    ("temperature", DoubleType()),
    ("humidity", DoubleType()),
    ("wind_speed", DoubleType()),
)

PLANETS_A = _s(
    ("exoplanet_name", StringType()),
    ("discovery_year", IntegerType()),
    ("orbital_period_days", DoubleType()),
    ("planet_radius_earth_units", DoubleType()),
    ("planet_mass_jupiter_units", DoubleType()),
    ("host_star_temperature_K", DoubleType()),
    ("distance_light_years", DoubleType()),
    ("detection_method", StringType()),
    ("stellar_metallicity_FeH", DoubleType()),
    ("surface_temperature_K", DoubleType()),
    ("atmospheric_composition", StringType()),
    ("water_presence_probability", DoubleType()),
    ("gravitational_force_EarthG", DoubleType()),
    ("stellar_flux_EarthFlux", DoubleType()),
)

PLANETS_B = _s(*[(f.name, f.dataType) for f in PLANETS_A.fields[:8]], ("extra_column_signal_strength", DoubleType()))

# Every register column arrives as text typed by clerks.
REGISTER_COLUMNS = (
    "id", "volume", "name", "sex", "date_of_birth", "place_of_birth", "place_of_residence", "residence",
    "arrest_site", "height", "build", "dentition", "special_peculiarities", "religion", "childhood_status",
    "marital_status", "number_of_children", "occupation", "occupation_2", "occupation_3", "military_service",
    "literacy", "education", "criminal_history", "crime", "sentence_begins", "sentence_expires",
    "prison_term_day", "ransome", "associates", "degree_of_crime", "degree_of_punishment", "notes",
    "username", "record_session", "created_at",
)
REGISTER = _s(*[(c, StringType()) for c in REGISTER_COLUMNS])

# Forecast message as published on the topic. Elevation is declared double so
# that a value written ``80.0`` is not silently nulled.
FORECAST = _s(
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("generationtime_ms", DoubleType()),
    ("utc_offset_seconds", IntegerType()),
    ("timezone", StringType()),
    ("timezone_abbreviation", StringType()),
    ("elevation", DoubleType()),
    ("hourly_units", _s(("time", StringType()), ("cloud_cover", StringType()), ("wind_speed_10m", StringType()))),
    (
        "hourly",
        _s(
            ("time", ArrayType(StringType())),
            ("cloud_cover", ArrayType(IntegerType())),
            ("wind_speed_10m", ArrayType(DoubleType())),
        ),
    ),
)

MESSAGES = _s(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampNTZType()),
    ("timestampType", IntegerType()),
)

USER_OBJECT = _s(("id", LongType()), ("name", StringType()), ("email", StringType()), ("created_at", StringType()))
