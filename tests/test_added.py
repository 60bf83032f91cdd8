from sieve.plans import esg, register
from tests.oracle import assert_same, spark_rows


def test_crime_hotspots(spark, sf001, data_dir):
    for root in [sf001, data_dir + "/odd"]:
        assert_same(register.crime_hotspots(spark, root), root, register.CRIME_HOTSPOTS_SQL)


def test_compliance_trend(spark, sf001, data_dir):
    for root in [sf001, data_dir + "/odd"]:
        assert_same(esg.compliance_trend_by_industry(spark, root), root, esg.COMPLIANCE_TREND_BY_INDUSTRY_SQL)


def test_recidivism_by_literacy_brute_force(spark, sf001):
    got = spark_rows(register.recidivism_by_literacy(spark, sf001))
    flags = spark_rows(register.repeat_offender_flags(spark, sf001))
    raw = spark_rows(register.register(spark, sf001, ["record_session", "literacy"]))
    both = raw.merge(flags, on="record_session")
    both["literacy"] = both["literacy"].fillna("<null>")
    want = both.groupby("literacy").agg(records=("record_session", "size"), repeat_records=("repeat_offender_flag", "sum"))
    got["literacy"] = got["literacy"].fillna("<null>")
    got = got.set_index("literacy").sort_index()
    want = want.sort_index()
    assert list(got.index) == list(want.index)
    assert (got["records"].to_numpy() == want["records"].to_numpy()).all()
    assert (got["repeat_records"].to_numpy() == want["repeat_records"].to_numpy()).all()
    assert ((got["repeat_share"] - want["repeat_records"] / want["records"]).abs() < 1e-12).all()


def test_education_crime_mix(spark, sf001, data_dir):
    for root in [sf001, data_dir + "/odd"]:
        assert_same(register.education_crime_mix(spark, root), root, register.EDUCATION_CRIME_MIX_SQL)
