"""Jobs without a DuckDB statement, checked against straightforward pandas/numpy versions."""

import json
import math

import numpy as np
import pandas as pd

from sieve.plans import climate, esg, planets, register
from tests.oracle import spark_rows


def test_published_messages_round_trip(spark, sf001):
    out = spark_rows(climate.publish_climate_messages(spark, sf001))
    raw = spark_rows(climate.observations(spark, sf001))
    expected = []
    for r in raw.itertuples(index=False):
        obj = {}
        for k, v in zip(raw.columns, r):
            if v is None or (isinstance(v, float) and math.isnan(v)):
                continue
            obj[k] = v
        if obj:
            expected.append((obj.get("location"), json.dumps(obj, sort_keys=True)))
    got = [(k, json.dumps(json.loads(v), sort_keys=True)) for k, v in out.itertuples(index=False)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def _quantiles(values):
    v = np.array(sorted(values), dtype=float)
    return [float(np.quantile(v, q, method="linear")) for q in (0.25, 0.5, 0.75)] if len(v) else [None] * 3


def test_imputation_report_matches_numpy(spark, sf001):
    df = spark_rows(planets.imputed(planets.catalogue_a(spark, sf001)))
    got = {(r.stage, r.measure): r for r in planets.imputation_report(spark, sf001).collect()}
    cols = {
        ("raw", "star_temperature"): "host_star_temperature_K",
        ("raw", "mass"): "planet_mass_jupiter_units",
        ("imputed", "star_temperature"): "host_star_temperature_K_imputed",
        ("imputed", "mass"): "planet_mass_jupiter_units_filled",
    }
    for key, col in cols.items():
        v = df[col].dropna().to_numpy(float)
        r = got[key]
        assert r.missing == len(df) - len(v) and r["count"] == len(v)
        assert math.isclose(r.mean, v.mean(), rel_tol=1e-9)
        assert math.isclose(r.std, v.std(ddof=1), rel_tol=1e-9)
        assert (r["min"], r["max"]) == (v.min(), v.max())
        for a, b in zip([r.q25, r.q50, r.q75], _quantiles(v)):
            assert math.isclose(a, b, rel_tol=1e-9)


def test_severity_classes_brute_force(spark, sf001):
    raw = spark_rows(register.register(spark, sf001))
    got = spark_rows(register.crime_severity_classes(spark, sf001)).set_index("record_session")
    flags = spark_rows(register.repeat_offender_flags(spark, sf001)).set_index("record_session")
    classes = {c: label for label, crimes in register.CRIME_CLASSES.items() for c in crimes}
    for r in raw.itertuples(index=False):
        g = got.loc[r.record_session]
        cls = classes.get(r.crime)
        assert g.crime_severity == cls
        term = r.prison_term_day.strip() if r.prison_term_day else None
        term = int(term) if term and term.lstrip("+-").isdigit() else None
        tp = 0 if term is None else 1 if term <= 90 else 2 if term <= 365 else 3
        repeat = 1 if flags.loc[r.record_session].repeat_offender_flag else 0
        want = register.CRIME_CLASS_POINTS.get(cls, 0) + register.PUNISHMENT_POINTS.get(r.degree_of_punishment, 0) + tp + repeat
        assert g.severity_score == want
        social = register.CHILDHOOD_POINTS.get(r.childhood_status, 0) + register.OCCUPATION_POINTS.get(r.occupation, 0)
        assert g.social_status_score == social
        assert g.social_status == ("low" if social <= 1 else "middle" if social <= 3 else "high")


def test_composite_rank_brute_force(spark, sf001):
    s = spark_rows(esg.scores(spark, sf001))
    e = spark_rows(esg.emissions(spark, sf001))
    e = e.assign(has=e.total_emissions_tons.notna())
    e = e.sort_values(["company_id", "year", "has", "total_emissions_tons", "renewable_energy_usage_pct", "sustainability_budget_million"],
                      ascending=True, na_position="first")
    latest = e.groupby("company_id").tail(1).set_index("company_id")
    d = s.set_index("company_id").join(latest[["total_emissions_tons", "renewable_energy_usage_pct", "sustainability_budget_million"]])
    factors = {
        "environment_factor": d.environment_score.astype(float),
        "emissions_factor": d.total_emissions_tons,
        "renewable_factor": d.renewable_energy_usage_pct.astype(float),
        "budget_factor": d.sustainability_budget_million,
    }
    scaled = {}
    for k, v in factors.items():
        lo, hi = v.min(), v.max()
        x = (v - lo) / (hi - lo)
        scaled[k] = 1 - x if k == "emissions_factor" else x
    sc = pd.DataFrame(scaled)
    index = sc.mean(axis=1, skipna=True)
    got = spark_rows(esg.esg_composite_rank(spark, sf001)).set_index("company_id")
    for cid, v in index.items():
        g = got.loc[cid].sustainability_index
        assert (pd.isna(v) and g is None) or math.isclose(g, v, rel_tol=1e-9, abs_tol=1e-12)
    order = got.sort_values("rank")
    assert list(order.index) == list(
        pd.DataFrame({"i": index}).assign(k=index.index).sort_values(["i", "k"], ascending=[False, True], na_position="last").k
    )
