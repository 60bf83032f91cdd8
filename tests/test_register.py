import pytest
from pyspark.sql import functions as F

from sieve.plans import register
from tests.oracle import assert_same, spark_rows

NAMES = [
    "audit_register", "register_violation_flags", "place_coordinates", "top_crimes_per_cohort",
    "cohort_completeness", "mean_term_by_crime_sex", "person_record_counts", "repeaters_by_occupation",
    "valid_ages_by_crime_sex", "category_normalization", "yearly_arrest_trend", "crime_segment_report",
    "crime_frequency_extremes", "education_term_means", "crime_transitions", "register_median_outliers",
    "register_profile", "sentence_duration_features", "repeat_offender_flags", "register_quarantine",
    "register_documents", "recidivism_by_literacy",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(register, name)(spark, sf001), sf001, getattr(register, name.upper() + "_SQL"))


@pytest.mark.parametrize(
    "name",
    [
        "audit_register", "crime_transitions", "place_coordinates", "register_profile", "sentence_duration_features",
        "repeat_offender_flags", "register_quarantine", "top_crimes_per_cohort", "education_term_means",
        "register_documents",
    ],
)
def test_odd_tables(spark, data_dir, name):
    root = data_dir + "/odd"
    assert_same(getattr(register, name)(spark, root), root, getattr(register, name.upper() + "_SQL"))


def test_quarantine_agrees_with_counts(spark, sf001):
    q = register.register_quarantine(spark, sf001)
    counts = {r.rule: r.rows for r in register.audit_register(spark, sf001).collect()}
    got = {n: 0 for n in register.RULES}
    for r in q.select("flags").collect():
        for f in r.flags:
            got[f] += 1
    assert got == counts
    assert q.where(F.size("flags") == 0).count() == 0


def test_every_rule_fires(spark, sf001):
    counts = {r.rule: r.rows for r in register.audit_register(spark, sf001).collect()}
    assert len(counts) == 17
    fired = [n for n, v in counts.items() if v > 0]
    assert len(fired) >= 12


def test_documents(spark, sf001):
    docs = register.register_documents(spark, sf001)
    assert docs.columns == register.DOCUMENT_COLUMNS
    assert docs.count() == register.register(spark, sf001).count()
    bad = docs.where(F.col("place_of_birth_geo_point").isNull() | F.col("ransom").isNull())
    assert bad.count() == 0
    unmatched = docs.where(~F.col("birth_matched")).select("place_of_birth_geo_point.*").distinct().collect()
    assert all(r.lat == 0.0 and r.lon == 0.0 for r in unmatched)
    assert docs.where(F.col("date_of_birth").isNotNull() & ~F.col("date_of_birth").rlike(r"^\d{4}-\d{2}-\d{2}$")).count() == 0


def test_duration_features_and_flags(spark, sf001):
    f = spark_rows(register.sentence_duration_features(spark, sf001))
    assert len(f) == register.register(spark, sf001).count()
    bands = set(f.age_band.dropna())
    assert bands <= {"under 18", "18-30", "31-45", "46-60", "over 60"}
    r = register.repeat_offender_flags(spark, sf001)
    assert r.count() == register.register(spark, sf001).count()
    assert r.where("repeat_offender_flag").count() > 0


def test_crime_severity_and_study(spark, sf001):
    c = register.crime_severity_classes(spark, sf001)
    assert c.count() == register.register(spark, sf001).count()
    assert {r.crime_severity for r in c.select("crime_severity").distinct().collect()} <= {None, "minor", "moderate", "severe"}
    assert c.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    s = register.register_study(spark, sf001)
    sections = {r.section for r in s.select("section").distinct().collect()}
    assert {"cohort_records", "top_crimes", "mean_term", "valid_ages"} <= sections
    assert sections <= {"cohort_records", "top_crimes", "mean_term", "repeaters", "valid_ages"}


def test_approx_median_by_crime(spark, sf001):
    import math

    got = {r.crime: r for r in register.approx_ransom_median_by_crime(spark, sf001).collect()}
    df = register.register(spark, sf001, ["crime", "ransome"]).where(F.col("crime").isNotNull())
    vals = {}
    for r in df.select("crime", register.parse_decimal_comma("ransome").alias("v")).collect():
        vals.setdefault(r.crime, [])
        if r.v is not None:
            vals[r.crime].append(r.v)
    for crime, vs in vals.items():
        assert got[crime].records == len(vs)
        if vs:
            vs.sort()
            n = len(vs)
            ranks = [i + 1 for i, x in enumerate(vs) if x == got[crime].median_ransom]
            assert ranks and min(abs(k - math.ceil(0.5 * n)) for k in ranks) <= max(1, 0.01 * n)


def test_lenient_dates(spark):
    from sieve.functions import parse_date_lenient

    df = spark.createDataFrame([(" 1913-01-08 ",), ("08.01.1913",), ("8.1.1913",), ("1913.01.08",), ("2023-02-30",), ("1913",), ("n.a",), (None,)], "s string")
    got = [r.d for r in df.select(parse_date_lenient("s").cast("string").alias("d")).collect()]
    assert got == ["1913-01-08"] * 4 + [None] * 4


def test_decimal_comma(spark):
    from sieve.functions import parse_decimal_comma

    df = spark.createDataFrame([("1.234,5",), ("12.5",), ("n.a",), ("-3,25",)], "s string")
    assert [r.v for r in df.select(parse_decimal_comma("s").alias("v")).collect()] == [1234.5, 125.0, None, -3.25]


def test_documents_round_trip(spark, sf001, scratch):
    from sieve.sources.documents import read_documents

    docs = register.register_documents(spark, sf001, out_path=scratch)
    back = read_documents(spark, scratch + "/documents")
    assert set(back.columns) == set(register.DOCUMENT_COLUMNS)
    assert back.count() + spark.read.parquet(scratch + "/rejected").count() == docs.count()
    raw = spark.read.json(scratch + "/documents")
    n = raw.count()
    assert raw.select("_id").distinct().count() == n
    register.register_documents(spark, sf001, out_path=scratch)
    assert spark.read.json(scratch + "/documents").count() == n
