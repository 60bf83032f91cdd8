import pytest
from pyspark.sql import functions as F

from sieve.plans import ocean
from tests.oracle import assert_same

CASES = [
    (ocean.location_mean_above, ocean.LOCATION_MEAN_ABOVE_SQL),
    (ocean.stable_locations, ocean.STABLE_LOCATIONS_SQL),
    (ocean.location_depth_means, ocean.LOCATION_DEPTH_MEANS_SQL),
    (ocean.warm_readings_first, ocean.WARM_READINGS_FIRST_SQL),
    (ocean.location_readings_sorted, ocean.LOCATION_READINGS_SORTED_SQL),
    (ocean.weekly_temperature, ocean.WEEKLY_TEMPERATURE_SQL),
    (ocean.ocean_feeds_union, ocean.OCEAN_FEEDS_UNION_SQL),
    (ocean.temperature_marts, ocean.TEMPERATURE_MARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_week_label_sunday_late_evening(spark):
    from sieve.operators.aggregate import weekly_means

    df = spark.createDataFrame(
        [("2022-01-01 00:00:00", 1.0), ("2022-01-02 23:00:00", 3.0), ("2022-01-03 00:00:00", 5.0), ("2022-01-20 00:00:00", None)],
        "t string, v double",
    ).select(F.to_timestamp("t").alias("t"), "v")
    got = {str(r.week_end): r.mean_v for r in weekly_means(df, "t", "v").collect()}
    assert got == {"2022-01-02": 2.0, "2022-01-09": 5.0, "2022-01-16": None, "2022-01-23": None}


def test_marts_are_published_per_mart(spark, sf001, scratch):
    out = ocean.temperature_marts(spark, sf001, out_root=scratch + "/m", warehouse_root=scratch + "/w")
    marts = {r.mart for r in out.select("mart").distinct().collect()}
    for m in marts:
        assert spark.read.parquet(f"{scratch}/w/mart={m}").count() == out.where(F.col("mart") == m).count()
