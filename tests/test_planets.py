import numpy as np
import pytest
from pyspark.sql import functions as F

from sieve.plans import planets
from tests.oracle import assert_same, spark_rows

NAMES = [
    "planet_catalogue_union", "catalogue_summary", "habitability_scores", "habitability_screen",
    "habitable_candidates", "normalized_habitability", "iqr_outlier_removal", "discovery_era_crosstab",
    "surface_gravity_top", "describe_planets", "impute_group_mean_star_temp",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(planets, name)(spark, sf001), sf001, getattr(planets, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["planet_catalogue_union", "catalogue_summary"])
def test_odd_tables(spark, data_dir, name):
    root = data_dir + "/odd"
    assert_same(getattr(planets, name)(spark, root), root, getattr(planets, name.upper() + "_SQL"))


def test_regression_matches_numpy(spark, sf001):
    a = spark_rows(planets.catalogue_a(spark, sf001))
    cols = planets.MASS_FEATURES + ["planet_mass_jupiter_units"]
    full = a.dropna(subset=cols)
    x = np.column_stack([np.ones(len(full))] + [full[c].to_numpy(float) for c in planets.MASS_FEATURES])
    beta, *_ = np.linalg.lstsq(x, full["planet_mass_jupiter_units"].to_numpy(float), rcond=None)
    got = {r.exoplanet_name: r for r in planets.impute_mass_regression(spark, sf001).collect()}
    assert any(r.imputed for r in got.values())
    for row in a.itertuples(index=False):
        g = got[row.exoplanet_name]
        if not np.isnan(row.planet_mass_jupiter_units):
            assert g.planet_mass_jupiter_units_filled == row.planet_mass_jupiter_units and not g.imputed
        elif all(not np.isnan(getattr(row, c)) for c in planets.MASS_FEATURES):
            want = beta[0] + sum(b * getattr(row, c) for b, c in zip(beta[1:], planets.MASS_FEATURES))
            assert g.imputed and abs(g.planet_mass_jupiter_units_filled - want) <= 1e-6 * max(1, abs(want))
        else:
            assert g.planet_mass_jupiter_units_filled is None and not g.imputed


def test_holdout_is_reproducible_and_exact(spark, sf001):
    a = planets.holdout_mask(spark, sf001)
    b = planets.holdout_mask(spark.createDataFrame([], "x int").sparkSession, sf001)
    assert a.where("hidden_star_temp").count() == 3 and a.where("hidden_mass").count() == 2
    assert a.where("hidden_star_temp AND host_star_temperature_K IS NOT NULL").count() == 0
    pick = lambda d: sorted(r.exoplanet_name for r in d.where("hidden_star_temp OR hidden_mass").collect())
    assert pick(a) == pick(b)
    shuffled = planets.mask(planets.catalogue_a(spark, sf001).repartition(7, "discovery_year"))
    assert pick(shuffled) == pick(a)
    assert a.count() == planets.catalogue_a(spark, sf001).count()


def test_imputation_report_shape(spark, sf001):
    rows = {(r.stage, r.measure): r for r in planets.imputation_report(spark, sf001).collect()}
    assert set(rows) == {(s, m) for s in ["raw", "imputed"] for m in ["star_temperature", "mass"]}
    n = planets.catalogue_a(spark, sf001).count()
    for r in rows.values():
        assert r.missing + r["count"] == n
    assert rows[("imputed", "star_temperature")].missing <= rows[("raw", "star_temperature")].missing


def test_assess_imputation(spark, sf001):
    rows = {r.measure: r for r in planets.assess_imputation(spark, sf001).collect()}
    assert rows["star_temperature"].hidden == 3 and rows["mass"].hidden == 2
    assert rows["star_temperature"].mean_abs_error is not None


def test_star_class_bins_right_closed(spark):
    from sieve.functions.scores import bin_label

    df = spark.createDataFrame([(0.0,), (4000.0,), (4001.0,), (6000.0,), (6001.0,)], "t double")
    got = [r.c for r in df.select(bin_label("t", planets.STAR_CLASS_EDGES, planets.STAR_CLASS_LABELS).alias("c")).collect()]
    assert got == [None, "Cool", "Sun-like", "Sun-like", "Hot Stars"]


def test_weighted_score_example(spark):
    df = spark.createDataFrame(
        [("p", 288.0, 1.0, "O2-N2", 1.0)],
        "exoplanet_name string, surface_temperature_K double, water_presence_probability double, "
        "atmospheric_composition string, gravitational_force_EarthG double",
    )
    assert abs(planets.with_scores(df).first().habitability_score - 0.95) < 1e-12


def test_catalogue_files_round_trip(spark, sf001, scratch):
    a = planets.catalogue_a(spark, sf001)
    b = planets.catalogue_b(spark, sf001)
    a.write.option("header", True).csv(scratch + "/a")
    b.coalesce(1).select(F.to_json(F.collect_list(F.struct(*b.columns)))).write.text(scratch + "/b")
    got = planets.catalogue_summary_from_files(spark, scratch + "/a", scratch + "/b")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, planets.catalogue_summary(spark, sf001).collect()))
