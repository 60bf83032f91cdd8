"""Reports over several inputs: agreement with SQL on generated tables, and hand-made rows for the rules behind them."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from sieve.plans import climate, esg, esg_checks, inventory, planet_merge, register, sentences
from sieve.sources.schemas import REGISTER_COLUMNS
from tests.oracle import assert_same


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def save_register(spark, folder, rows):
    """Records given by a few columns, every other one null."""
    save(spark, folder, "captives", [tuple(r.get(c) for c in REGISTER_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in REGISTER_COLUMNS))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_score_revisions_are_no_jumps(spark, tmp_path):
    day = lambda d: dt.datetime(2024, 1, d)
    # 30 companies move by 0 or 1 a year; one falls by 50, and one was published wrongly before it was revised
    rows = [(i, y, 50 + (i + y) % 2, None, None, day(1)) for i in range(30) for y in (2020, 2021, 2022)]
    rows += [(40, 2019, 90, None, None, None), (40, 2022, 40, None, None, day(1)), (40, 2022, 39, None, None, day(1)), (40, 2022, 99, None, None, None)]
    rows += [(41, 2020, 50, None, None, day(1)), (41, 2021, 99, None, None, day(2)), (41, 2021, 50, None, None, day(3)), (41, 2021, None, None, None, day(4))]
    save(spark, tmp_path, "esg_score_history", rows, "company_id long, year int, environment_score int, social_score int, governance_score int, published_at timestamp")
    save(spark, tmp_path, "esg_scores", [(1, "one")], "company_id long, company_name string")
    found = rows_of(esg_checks.esg_score_jumps(spark, str(tmp_path)))
    assert [r[:8] for r in found] == [(40, None, "environment_score", 2022, 40, 2019, 90, -50)] and found[0][8] < -3


def test_repeated_reports_do_not_conflict(spark, tmp_path):
    rows = [(1, 2020, 5.0, 1), (1, 2020, 5.0, 1), (1, 2020, None, 2), (1, 2021, 6.0, 1), (2, 2020, float("nan"), 1), (2, 2020, 7.0, 1)]
    rows = [(i, y, t, r, None, 3.5, None) for i, y, t, r in rows]
    save(spark, tmp_path, "carbon_emissions", rows, "company_id long, year int, total_emissions_tons double, renewable_energy_usage_pct int, waste_reduction_initiatives int, sustainability_budget_million double, net_zero_target_year int")
    save(spark, tmp_path, "esg_scores", [(1, "one")], "company_id long, company_name string")
    assert rows_of(esg_checks.conflicting_emission_reports(spark, str(tmp_path))) == [(1, "one", 2020, "renewable_energy_usage_pct", 2, 1.0, 2.0)]


def test_heat_waves_end_at_missing_days(spark, tmp_path):
    first = dt.date(2024, 1, 1)
    warm = {10: 31.0, 11: 33.0, 12: 32.0, 20: 30.5, 21: 30.5, 23: 30.5}
    days = {d: warm.get(d, 10.0 - d % 7 / 10) for d in range(70) if d != 22}
    rows = [(f"{first + dt.timedelta(d)} 0{h}:00:00", "hill", t + h, None, None) for d, t in days.items() for h in (0, 2)]
    rows += [rows[20]] * 5 + [("2024-13-45 00:00:00", "hill", 99.0, None, None), (None, "hill", 99.0, None, None), ("2024-03-01 00:00:00", None, 99.0, None, None), ("2024-01-23 00:00:00", "hill", float("nan"), None, None)]
    save(spark, tmp_path, "climate_obs", rows, "time string, location string, temperature double, humidity double, wind_speed double")
    assert rows_of(climate.heat_waves(spark, str(tmp_path))) == [("hill", dt.date(2024, 1, 11), dt.date(2024, 1, 13), 3, 34.0)]


def test_disparity_allows_for_the_crime(spark, tmp_path):
    record = lambda crime, days, religion, served=None: {"crime": crime, "prison_term_day": days, "religion": religion, "military_service": served}
    rows = [record("theft", " 10 ", "R.K."), record("theft", "30", " rk", "1914"), record("arson", "100", "rk"), record("arson", "300", "ev."), record("arson", "n.a", "ev"), record(None, "9", "ev"), record("theft", "20", "n.a.")]
    save_register(spark, tmp_path, rows)
    found = {r[:2]: r[2:] for r in rows_of(sentences.sentencing_disparity(spark, str(tmp_path)))}
    assert found.pop(("military_service", "served")) == (1, 30.0, 20.0, 1.5)
    assert found.pop(("military_service", "none")) == (4, 107.5, 110.0, 107.5 / 110)
    assert found == {("religion", "rk"): (3, 140 / 3, 80.0, 140 / 3 / 80), ("religion", "ev"): (1, 300.0, 200.0, 1.5)}


def test_vanished_crime_falls_to_zero(spark, tmp_path):
    rows = [("1930-01-02", "theft"), ("02.01.1930", "arson"), ("1933-05-05", "theft"), ("1933", "arson"), ("1931-01-01", None)]
    save_register(spark, tmp_path, [{"sentence_begins": d, "crime": c} for d, c in rows])
    assert rows_of(sentences.crime_mix_by_year(spark, str(tmp_path))) == [
        (1930, "arson", 1, 0.5, None, None), (1930, "theft", 1, 0.5, None, None), (1933, "arson", 0, 0.0, 0.5, -0.5), (1933, "theft", 1, 1.0, 0.5, 0.5),
    ]


def test_record_counts_once_in_each_occupation_group(spark, tmp_path):
    person = {"name": "a", "date_of_birth": "1900-01-01", "place_of_birth": "x", "crime": "theft"}
    rows = [
        person | {"occupation": " Smith", "occupation_2": "farmer", "occupation_3": "SMITH "}, person | {"occupation": "none"},
        person | {"name": "b", "occupation": "cooper", "occupation_2": "smith"}, person | {"name": "n.a", "occupation": "smith"},
    ]
    save_register(spark, tmp_path, rows)
    save(spark, tmp_path, "occupation_groups", [("smith ", "trades"), ("Smith", "zoo"), ("Cooper", "trades"), ("farmer", "farm work")], "occupation string, occupation_group string")
    assert rows_of(sentences.recidivism_by_occupation_group(spark, str(tmp_path))) == [("farm work", 1, 1, 1.0), ("trades", 2, 1, 0.5), ("unclassified", 1, 1, 1.0)]


def test_literacy_counts_copies_of_a_record_once_each(spark, tmp_path):
    person = {"name": "a", "date_of_birth": "1900-01-01", "place_of_birth": "x", "literacy": "yes", "record_session": "s"}
    save_register(spark, tmp_path, [person, person, {"name": "b", "literacy": "yes", "record_session": "t"}])
    assert rows_of(register.recidivism_by_literacy(spark, str(tmp_path))) == [("yes", 3, 2, 2 / 3)]


def test_missing_values(spark, tmp_path):
    save(spark, tmp_path, "one", [(1, float("nan"), "", (None,)), (None, None, "n.a", None), (3, 1.0, "x", (1,))], "a int, `b.c` double, d string, e struct<f: int>")
    save(spark, tmp_path, "two", [("x",)], "a string")
    found = rows_of(inventory.missing_values_by_table(spark, str(tmp_path), ["one", "two"]))
    assert found == [("one", "a", 1, 3, 1 / 3), ("one", "b.c", 2, 3, 2 / 3), ("one", "e", 1, 3, 1 / 3)]


def test_all_raw_tables_are_profiled(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    found = {(r.table_name, r.column_name): r.missing for r in inventory.missing_values_by_table(spark, root).collect()}
    for column, missing in climate.null_counts(spark, root).collect():
        assert found.get(("climate_obs", column), 0) == missing


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_regions_are_those_of_the_exported_documents(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    found = sentences.regional_crime_profile(spark, root).collect()
    documents = register.register_documents(spark, root).collect()
    points = [(d.place_of_residence_geo_point, d.crime) for d in documents]
    used = [(int(p.lat // 1), int(p.lon // 1), c) for p, c in points if c is not None and (p.lat, p.lon) != (0, 0)]
    assert {r[:3] for r in found} == set(used) and sum(r.records for r in found) == len(used)
    for r in found:
        in_region = sum(u[:2] == r[:2] for u in used)
        overall = sum(u[2] == r.crime for u in used) / len(used)
        assert r.records == used.count(tuple(r[:3])) and r.region_share == pytest.approx(r.records / in_region)
        assert r.overall_share == pytest.approx(overall) and r.ratio == pytest.approx(r.region_share / overall)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_compliance_report_restates_its_parts_in_one_pass(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    report = esg.compliance_report(spark, root)
    rows = {r.industry: r for r in report.collect()}
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2
    parts = {
        esg.firms_per_industry: ("companies", "companies"), esg.noncompliance_rate_by_industry: ("no_rate", "no_rate"),
        esg.industry_env_means: ("mean_environment_score", "mean_environment_score"), esg.industry_governance_zscores: ("z_score", "governance_z_score"),
    }
    for job, (own, name) in parts.items():
        assert {r.industry: pytest.approx(r[own]) for r in job(spark, root).collect()} == {i: r[name] for i, r in rows.items()}
    assert {r.industry for r in esg.worst_half_industries(spark, root).collect()} == {i for i, r in rows.items() if r.worst_half}


def test_failed_checks_are_those_with_findings(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    years = {name: defaultdict(set) for name in esg_checks.CHECKS}
    for name, job in esg_checks.CHECKS.items():
        for r in job(spark, root).collect():
            years[name][r.company_id].add(r.year)
    rows = esg_checks.audit_companies(spark, root).collect()
    assert {r.company_id for r in rows} == set().union(*years.values())
    for r in rows:
        assert [r[name] for name in years] == [len(found[r.company_id]) for found in years.values()]
        assert r.failed_checks == sum(r[name] > 0 for name in years)


def plain_return_shares(rows, years=(1, 2, 5)):
    """Releases and returns one by one; rows are (person, crime, begin, expiry)."""
    end, seen = max(r[2] for r in rows if r[2]), defaultdict(list)
    for k, (person, crime, begin, expiry) in enumerate(rows):
        if person and crime and begin and expiry and begin <= expiry <= end:
            later = [r[2] for j, r in enumerate(rows) if j != k and r[0] == person and r[2] and r[2] >= expiry]
            seen[crime].append(((min(later, default=end) - expiry).days, bool(later)))
    out = {}
    for crime, found in seen.items():
        for y in years:
            stay = 1.0
            for t in {t for t, back in found if back and t <= 365 * y}:
                stay *= 1 - found.count((t, True)) / sum(u >= t for u, _ in found)
            out[crime, y] = (len(found), sum(back and t <= 365 * y for t, back in found), pytest.approx(1 - stay))
    return out


def test_returns_are_found_backwards_in_time(spark, tmp_path):
    # made-up records: several sentences of a person, some of a single day, some on the day of another's end
    rows, day = [], lambda n: dt.date(1930, 1, 1) + dt.timedelta(n)
    for k in range(240):
        begin = k * k * 7 % 2600
        rows.append((f"p{k % 40}" if k % 17 else None, ["theft", "arson", None][k % 5 // 2], day(begin), day(begin + [0, 0, 90, 400][k % 4])))
    rows += [("p1", "theft", rows[1][3], rows[1][3]), ("q", "theft", day(5), day(5)), ("r", "theft", day(6), day(6)), ("r", "theft", day(6), day(6))]
    fields = lambda p, c, b, e: {"name": p, "date_of_birth": "1900-01-01", "place_of_birth": "x", "crime": c, "sentence_begins": str(b), "sentence_expires": str(e)}
    save_register(spark, tmp_path, [fields(*r) for r in rows])
    found = {(r.crime, r.years): (r.releases, r.returns, r.return_share) for r in sentences.reoffence_timing(spark, str(tmp_path)).collect()}
    assert found == plain_return_shares(rows)


def test_gaps_of_a_daily_series_lie_on_a_line(spark, tmp_path):
    rows = [("2024-01-01 05:00:00", "a", 1.0, None, 2.0), ("2024-01-01 06:00:00", "a", 3.0, None, 2.0), ("2024-01-05 00:00:00", "a", 10.0, 5.0, None)]
    rows += [rows[0], ("2024-01-03 00:00:00", "a", float("nan"), 1.0, None), ("x", "a", 9.0, 9.0, 9.0), ("2024-01-09 00:00:00", "b", None, None, None)]
    save(spark, tmp_path, "climate_obs", rows, "time string, location string, temperature double, humidity double, wind_speed double")
    found = [(r.location, r.date.day, *r[2:]) for r in climate.daily_climate_series(spark, str(tmp_path)).sort("location", "date").collect()]
    assert found == [
        ("a", 1, 2, 2.0, None, 2.0), ("a", 2, 0, 4.0, None, None), ("a", 3, 1, 6.0, 1.0, None), ("a", 4, 0, 8.0, 3.0, None),
        ("a", 5, 1, 10.0, 5.0, None), ("b", 9, 1, None, None, None),
    ]


def test_master_catalogue_takes_agreeing_values_only(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    a = {r.exoplanet_name: r for r in planet_merge.catalogue_a(spark, root).collect()}
    b = defaultdict(list)
    for r in planet_merge.catalogue_b(spark, root).collect():
        b[r.exoplanet_name].append(r)
    least = {"planet_radius_earth_units": 1e-300, "distance_light_years": 1e-300, "host_star_temperature_K": 500}
    valid = lambda c, v: v is not None and v == v and (c != "detection_method" or v != "Unknown") and (c not in least or v >= least[c])
    rows = planet_merge.planet_master_catalogue(spark, root).collect()
    assert Counter(r.exoplanet_name for r in rows) == Counter({*a, *b})
    for r in rows:
        name, taken = r.exoplanet_name, []
        for c in planet_merge.UNION_COLUMNS[1:]:
            want = a[name][c] if name in a and c in a[name] and valid(c, a[name][c]) else None
            others = {o[c] for o in b[name] if c in o and valid(c, o[c])}
            if want is None and len(others) == 1:
                want = others.pop()
                taken.append(c)
            assert r[c] == want
        assert r.from_b == sorted(taken)
