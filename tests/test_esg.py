import pytest
from pyspark.sql import functions as F

from sieve.plans import esg
from tests.oracle import assert_same

NAMES = [
    "esg_emissions_join", "budget_reports_by_country", "budget_total_by_country", "industry_governance_zscores",
    "esg_score_stats", "renewable_change", "emission_trend_by_industry", "net_zero_emission_means",
    "emission_peer_outliers", "budget_residual_outliers", "score_compliance_correlation", "firms_per_industry",
    "top_environment_scores", "a_rated_energy_firms", "noncompliant_firms_in_year", "latest_emissions_per_company",
    "noncompliance_rate_by_industry", "worst_half_industries", "compliance_crosstab", "rating_share_by_industry",
    "industry_env_means",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    job = getattr(esg, name)
    assert_same(job(spark, sf001), sf001, getattr(esg, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["esg_emissions_join", "compliance_crosstab", "latest_emissions_per_company"])
def test_odd_tables(spark, data_dir, name):
    root = data_dir + "/odd"
    assert_same(getattr(esg, name)(spark, root), root, getattr(esg, name.upper() + "_SQL"))


def test_composite_rank_is_a_permutation(spark, sf001):
    out = esg.esg_composite_rank(spark, sf001)
    n = esg.scores(spark, sf001).count()
    ranks = sorted(r["rank"] for r in out.select("rank").collect())
    assert ranks == list(range(1, n + 1))
    rows = out.orderBy("rank").collect()
    idx = [r.sustainability_index for r in rows if r.sustainability_index is not None]
    assert idx == sorted(idx, reverse=True)
    assert all(0.0 <= v <= 1.0 for v in idx)
    risky = out.where("high_risk").count()
    assert 0 < risky <= 0.12 * n + 1


def test_compliance_report_one_row_per_industry(spark, sf001):
    out = esg.compliance_report(spark, sf001)
    assert out.count() == out.select("industry").distinct().count() == esg.firms_per_industry(spark, sf001).count()
    assert out.where(F.col("worst_half")).count() == esg.worst_half_industries(spark, sf001).count()


def test_report_tables_written(spark, sf001, scratch):
    tables = esg.compliance_report_tables(spark, sf001, out_root=scratch)
    for name, df in tables.items():
        assert spark.read.parquet(f"{scratch}/{name}").count() == df.count()
