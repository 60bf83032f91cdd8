import pytest
from pyspark.sql import functions as F

from sieve.plans import climate
from tests.oracle import assert_same, spark_rows

NAMES = [
    "null_counts", "impute_mean_numeric", "impute_median_numeric", "impute_most_frequent_text",
    "impute_least_frequent_text", "clean_observations", "load_time_series", "humid_locations_ranked",
    "recent_climate", "recent_months_climate", "monthly_temperature_pivot",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(climate, name)(spark, sf001), sf001, getattr(climate, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["impute_least_frequent_text", "clean_observations", "null_counts"])
def test_odd_tables(spark, data_dir, name):
    root = data_dir + "/odd"
    assert_same(getattr(climate, name)(spark, root), root, getattr(climate, name.upper() + "_SQL"))


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {r.location: r for r in climate.approx_location_quantiles(spark, sf001).collect()}
    df = climate.parsed(spark, sf001).where(F.col("location").isNotNull() & F.col("temperature").isNotNull())
    values = {}
    for r in df.select("location", "temperature").collect():
        values.setdefault(r.location, []).append(r.temperature)
    import math

    for loc, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = getattr(got[loc], name)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_messages_round_trip(spark, sf001):
    import json

    out = spark_rows(climate.publish_climate_messages(spark, sf001))
    raw = climate.observations(spark, sf001)
    nonempty = raw.where(F.coalesce(*[F.col(c).isNotNull() for c in raw.columns]) | F.lit(False))
    assert len(out) == raw.dropna(how="all").count()
    for key, value in out.head(200).itertuples(index=False):
        obj = json.loads(value)
        assert obj.get("location") == key
        assert all(v is not None for v in obj.values())


def test_clean_laws(spark, sf001):
    out = climate.clean(climate.parsed(spark, sf001))
    assert out.where(F.greatest(*[F.col(c).isNull() for c in out.columns])).count() == 0
    assert out.count() == climate.parsed(spark, sf001).where(F.col("time").isNotNull()).count()
