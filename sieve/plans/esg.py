"""Company sustainability reporting: scores joined to yearly emissions reports.

``esg_scores`` holds one row per company; ``carbon_emissions`` holds yearly
reports, with repeats, conflicting resubmissions and reports of unknown
companies. Reports are joined to scores with a left join on ``company_id``.

Where a result is grouped by a company attribute (country, industry), the
reports are first aggregated per company (or company and year), so the join
and the final grouping see one row per company instead of one per report;
partial aggregation also absorbs a company with a very large share of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.functions import round_half_even
from sieve.operators.aggregate import count_if, share_of_group, zscores_of_group_means
from sieve.operators.ids import global_position
from sieve.operators.joins import left_join_facts
from sieve.operators.ranking import top_fraction, top_k
from sieve.session import fresh_dir
from sieve.sources import read_table

SCORES = ["environment_score", "social_score", "governance_score"]


def scores(spark: SparkSession, root: str) -> DataFrame:
    """Company scores, one row per company."""
    return read_table(spark, root, "esg_scores")


def emissions(spark: SparkSession, root: str) -> DataFrame:
    """Yearly emissions reports, repeats included."""
    return read_table(spark, root, "carbon_emissions")


def joined(spark: SparkSession, root: str) -> DataFrame:
    """Every company with each of its reports; companies without reports appear once with NULLs.

    Planned as an inner join plus the companies without reports, so a
    company holding a large share of the reports does not become one task.
    """
    return left_join_facts(scores(spark, root), emissions(spark, root), "company_id")


ESG_EMISSIONS_JOIN_SQL = """
SELECT s.company_id, s.company_name, s.industry, s.country, s.environment_score, s.social_score,
       s.governance_score, s.esg_rating, e.year, e.total_emissions_tons, e.renewable_energy_usage_pct,
       e.waste_reduction_initiatives, e.sustainability_budget_million, e.net_zero_target_year,
       e.reporting_compliance
FROM esg_scores s LEFT JOIN carbon_emissions e ON s.company_id = e.company_id
"""


def esg_emissions_join(spark: SparkSession, root: str) -> DataFrame:
    """Scores joined to every emissions report of the company; unknown companies' reports dropped."""
    return joined(spark, root)


BUDGET_REPORTS_BY_COUNTRY_SQL = """
SELECT s.country, count(e.sustainability_budget_million) AS budgets
FROM esg_scores s LEFT JOIN carbon_emissions e ON s.company_id = e.company_id
GROUP BY s.country
"""


def _per_company(spark: SparkSession, root: str, *aggs) -> DataFrame:
    return emissions(spark, root).groupBy("company_id").agg(*aggs)


def budget_reports_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Number of reported sustainability budgets per country (a count of reports)."""
    per_company = _per_company(spark, root, F.count("sustainability_budget_million").alias("n"))
    df = scores(spark, root).select("company_id", "country").join(per_company, "company_id", "left")
    return df.groupBy("country").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("budgets"))


BUDGET_TOTAL_BY_COUNTRY_SQL = """
SELECT s.country, sum(e.sustainability_budget_million) AS total_budget_million
FROM esg_scores s LEFT JOIN carbon_emissions e ON s.company_id = e.company_id
GROUP BY s.country
"""


def budget_total_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Total sustainability budget per country over all reports; NULL when none is reported."""
    per_company = _per_company(spark, root, F.sum("sustainability_budget_million").alias("b"))
    df = scores(spark, root).select("company_id", "country").join(per_company, "company_id", "left")
    return df.groupBy("country").agg(F.sum("b").alias("total_budget_million"))


INDUSTRY_GOVERNANCE_ZSCORES_SQL = """
WITH m AS (
  SELECT industry, avg(governance_score) AS mean_governance_score
  FROM esg_scores WHERE industry IS NOT NULL GROUP BY industry
), s AS (SELECT avg(mean_governance_score) AS a, stddev_samp(mean_governance_score) AS sd FROM m)
SELECT industry, mean_governance_score,
       CASE WHEN sd IS NULL OR sd = 0 THEN NULL
            ELSE round_even((mean_governance_score - a) / sd * 10000, 0) / 10000 END AS z_score
FROM m, s
"""


def industry_governance_zscores(spark: SparkSession, root: str) -> DataFrame:
    """Z-score of each industry's mean governance score among industry means (4 places)."""
    means = (
        scores(spark, root)
        .where(F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(F.avg("governance_score").alias("mean_governance_score"))
    )
    return zscores_of_group_means(means, "mean_governance_score", 4)


ESG_SCORE_STATS_SQL = """
SELECT 'environment_score' AS score_name, avg(environment_score) AS mean, stddev_samp(environment_score) AS std FROM esg_scores
UNION ALL SELECT 'social_score', avg(social_score), stddev_samp(social_score) FROM esg_scores
UNION ALL SELECT 'governance_score', avg(governance_score), stddev_samp(governance_score) FROM esg_scores
"""


def esg_score_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample standard deviation of each score, in one pass over the companies."""
    aggs = []
    for s in SCORES:
        aggs += [F.avg(s).alias(f"{s}__mean"), F.stddev_samp(s).alias(f"{s}__std")]
    one = scores(spark, root).agg(*aggs)
    pairs = ", ".join(f"'{s}', `{s}__mean`, `{s}__std`" for s in SCORES)
    return one.selectExpr(f"stack({len(SCORES)}, {pairs}) AS (score_name, mean, std)")


RENEWABLE_CHANGE_SQL = """
WITH y AS (
  SELECT company_id, year, avg(renewable_energy_usage_pct) AS renewable_pct
  FROM carbon_emissions GROUP BY company_id, year
), l AS (
  SELECT company_id, year,
         lag(year) OVER (PARTITION BY company_id ORDER BY year) AS prev_year,
         renewable_pct,
         lag(renewable_pct) OVER (PARTITION BY company_id ORDER BY year) AS prev_renewable_pct
  FROM y
)
SELECT company_id, year, prev_year, renewable_pct, prev_renewable_pct,
       renewable_pct - prev_renewable_pct AS change
FROM l WHERE prev_year IS NOT NULL
"""


def renewable_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of each company's renewable share from its previous reported year.

    Reports are first reduced to one row per company and year, so the window
    per company holds at most one row per year.
    """
    from pyspark.sql import Window

    per_year = (
        emissions(spark, root)
        .groupBy("company_id", "year")
        .agg(F.avg("renewable_energy_usage_pct").alias("renewable_pct"))
    )
    w = Window.partitionBy("company_id").orderBy("year")
    out = per_year.select(
        "company_id",
        "year",
        F.lag("year").over(w).alias("prev_year"),
        "renewable_pct",
        F.lag("renewable_pct").over(w).alias("prev_renewable_pct"),
    ).where(F.col("prev_year").isNotNull())
    return out.withColumn("change", F.col("renewable_pct") - F.col("prev_renewable_pct"))


EMISSION_TREND_BY_INDUSTRY_SQL = """
SELECT s.industry,
       CASE WHEN count(*) >= 2 AND var_pop(e.year) > 0 THEN regr_slope(e.total_emissions_tons, e.year) END AS slope,
       count(*) AS n
FROM esg_scores s JOIN carbon_emissions e ON s.company_id = e.company_id
WHERE s.industry IS NOT NULL AND e.year IS NOT NULL AND e.total_emissions_tons IS NOT NULL
GROUP BY s.industry
"""


def emission_trend_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares slope of emissions on year per industry (tons per year).

    Each company contributes its sums (n, x, y, xx, xy) computed before the
    join; years are centred on 2000 to keep the sums well conditioned.
    """
    e = emissions(spark, root).where(F.col("year").isNotNull() & F.col("total_emissions_tons").isNotNull())
    x = (F.col("year") - F.lit(2000)).cast("double")
    y = F.col("total_emissions_tons")
    per_company = e.groupBy("company_id").agg(
        F.count("*").alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
    )
    df = scores(spark, root).where(F.col("industry").isNotNull()).select("company_id", "industry")
    g = df.join(per_company, "company_id").groupBy("industry").agg(
        *[F.sum(c).alias(c) for c in ["n", "sx", "sy", "sxx", "sxy"]]
    )
    n = F.col("n").cast("double")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((F.col("n") >= 2) & (den > 1e-9 * n * n), (n * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    return g.select("industry", slope.alias("slope"), F.col("n").cast("long").alias("n"))


NET_ZERO_EMISSION_MEANS_SQL = """
SELECT CAST(net_zero_target_year AS INTEGER) AS net_zero_target_year, avg(total_emissions_tons) AS mean_emissions,
       count(*) AS reports
FROM carbon_emissions WHERE net_zero_target_year IS NOT NULL GROUP BY net_zero_target_year
"""


def net_zero_emission_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean emissions and number of reports per net-zero target year."""
    return (
        emissions(spark, root)
        .where(F.col("net_zero_target_year").isNotNull())
        .groupBy("net_zero_target_year")
        .agg(F.avg("total_emissions_tons").alias("mean_emissions"), F.count("*").alias("reports"))
    )


EMISSION_PEER_OUTLIERS_SQL = """
WITH j AS (
  SELECT s.company_id, s.industry, e.year, e.total_emissions_tons
  FROM esg_scores s LEFT JOIN carbon_emissions e ON s.company_id = e.company_id
  WHERE s.industry IS NOT NULL
), st AS (
  SELECT industry, avg(total_emissions_tons) AS industry_mean, stddev_samp(total_emissions_tons) AS industry_std
  FROM j GROUP BY industry
)
SELECT j.company_id, j.industry, j.year, j.total_emissions_tons, st.industry_mean, st.industry_std,
       (j.total_emissions_tons - st.industry_mean) / st.industry_std AS z_score
FROM j JOIN st ON j.industry = st.industry
WHERE st.industry_std > 0 AND (j.total_emissions_tons - st.industry_mean) / st.industry_std > 2
"""


def emission_peer_outliers(spark: SparkSession, root: str, z: float = 2.0) -> DataFrame:
    """Reports whose emissions are more than ``z`` industry deviations above the industry mean."""
    firms = scores(spark, root).where(F.col("industry").isNotNull()).select("company_id", "industry")
    reports = emissions(spark, root).select("company_id", "year", "total_emissions_tons")
    stats = firms.join(reports, "company_id").groupBy("industry").agg(
        F.avg("total_emissions_tons").alias("industry_mean"),
        F.stddev_samp("total_emissions_tons").alias("industry_std"),
    )
    # The industry figures go to the companies, so that reports are joined on the company only.
    out = firms.join(stats.where("industry_std > 0"), "industry").join(reports, "company_id")
    out = out.withColumn("z_score", (F.col("total_emissions_tons") - F.col("industry_mean")) / F.col("industry_std"))
    return out.where(F.col("z_score") > z).select(
        "company_id", "industry", "year", "total_emissions_tons", "industry_mean", "industry_std", "z_score"
    )


BUDGET_RESIDUAL_OUTLIERS_SQL = """
WITH r AS (
  SELECT * FROM carbon_emissions
  WHERE total_emissions_tons IS NOT NULL AND sustainability_budget_million IS NOT NULL
), f AS (
  SELECT regr_slope(sustainability_budget_million, total_emissions_tons) AS b,
         regr_intercept(sustainability_budget_million, total_emissions_tons) AS a FROM r
), res AS (
  SELECT r.company_id, CAST(r.year AS INTEGER) AS year, r.total_emissions_tons, r.sustainability_budget_million,
         f.a + f.b * r.total_emissions_tons AS predicted_budget,
         r.sustainability_budget_million - (f.a + f.b * r.total_emissions_tons) AS residual
  FROM r, f
)
SELECT * FROM res WHERE residual < -2 * (SELECT stddev_samp(residual) FROM res)
"""


def budget_residual_outliers(spark: SparkSession, root: str, z: float = 2.0) -> DataFrame:
    """Reports whose budget lies more than ``z`` residual deviations below the fitted line.

    The deviation is measured on the residuals themselves in a second pass;
    deriving it from the correlation loses all precision on a close fit.
    """
    y, x = "sustainability_budget_million", "total_emissions_tons"
    r = emissions(spark, root).where(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = r.agg(
        F.regr_slope(y, x).alias("_b"),
        F.regr_intercept(y, x).alias("_a"),
    )
    pred = F.col("_a") + F.col("_b") * F.col(x)
    fitted = (
        r.crossJoin(F.broadcast(fit))
        .withColumn("predicted_budget", pred)
        .withColumn("residual", F.col(y) - F.col("predicted_budget"))
    )
    spread = fitted.agg(F.stddev_samp("residual").alias("_s"))
    out = fitted.crossJoin(F.broadcast(spread)).where(F.col("residual") < -z * F.col("_s"))
    return out.select("company_id", "year", x, y, "predicted_budget", "residual")


SCORE_COMPLIANCE_CORRELATION_SQL = """
WITH j AS (
  SELECT s.*, CASE WHEN e.reporting_compliance = 'No' THEN 1.0 ELSE 0.0 END AS failing
  FROM esg_scores s JOIN carbon_emissions e ON s.company_id = e.company_id
  WHERE e.reporting_compliance IN ('Yes', 'No')
)
SELECT 'environment_score' AS score_name,
       CASE WHEN var_pop(environment_score) > 0 AND var_pop(failing) > 0 THEN corr(environment_score, failing) END AS corr,
       count(environment_score) AS n FROM j
UNION ALL
SELECT 'social_score',
       CASE WHEN var_pop(social_score) > 0 AND var_pop(failing) > 0 THEN corr(social_score, failing) END,
       count(social_score) FROM j
UNION ALL
SELECT 'governance_score',
       CASE WHEN var_pop(governance_score) > 0 AND var_pop(failing) > 0 THEN corr(governance_score, failing) END,
       count(governance_score) FROM j
"""


def score_compliance_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each score with failing to report (No = 1, Yes = 0).

    Reports are reduced per company to (reports, failures) before the join;
    each company then contributes its score weighted by those counts.
    """
    e = emissions(spark, root).where(F.col("reporting_compliance").isin("Yes", "No"))
    per_company = e.groupBy("company_id").agg(
        F.count("*").cast("double").alias("m"), count_if(F.col("reporting_compliance") == "No").cast("double").alias("k")
    )
    df = scores(spark, root).join(per_company, "company_id")
    aggs = []
    for s in SCORES:
        v = F.col(s).cast("double")
        present = F.col(s).isNotNull()
        m = F.when(present, F.col("m"))
        k = F.when(present, F.col("k"))
        aggs += [
            F.sum(m).alias(f"{s}__n"),
            F.sum(v * F.col("m")).alias(f"{s}__sx"),
            F.sum(v * v * F.col("m")).alias(f"{s}__sxx"),
            F.sum(k).alias(f"{s}__sy"),
            F.sum(v * F.col("k")).alias(f"{s}__sxy"),
        ]
    one = df.agg(*aggs)
    parts = []
    for s in SCORES:
        n, sx, sxx, sy, sxy = (F.col(f"{s}__{p}") for p in ["n", "sx", "sxx", "sy", "sxy"])
        vx = n * sxx - sx * sx
        vy = n * sy - sy * sy  # failing is 0/1, so its sum of squares equals its sum
        corr = F.when((vx > 1e-9 * n * n) & (vy > 1e-9 * n * n), (n * sxy - sx * sy) / F.sqrt(vx * vy))
        parts.append(F.struct(F.lit(s).alias("score_name"), corr.alias("corr"), F.coalesce(n, F.lit(0.0)).cast("long").alias("n")))
    return one.select(F.explode(F.array(*parts)).alias("r")).select("r.*")


FIRMS_PER_INDUSTRY_SQL = """
SELECT industry, count(*) AS companies FROM esg_scores WHERE industry IS NOT NULL GROUP BY industry
"""


def firms_per_industry(spark: SparkSession, root: str) -> DataFrame:
    """Companies per industry (exact text)."""
    return (
        scores(spark, root).where(F.col("industry").isNotNull()).groupBy("industry").agg(F.count("*").alias("companies"))
    )


TOP_ENVIRONMENT_SCORES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY environment_score DESC NULLS LAST, company_id) AS INTEGER) AS rank,
       company_id, company_name, industry, environment_score
FROM esg_scores ORDER BY rank LIMIT 10
"""


def top_environment_scores(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` companies with the highest environment scores, ties by company id."""
    df = scores(spark, root).select("company_id", "company_name", "industry", "environment_score")
    return top_k(df, [F.col("environment_score").desc_nulls_last(), F.col("company_id").asc()], k)


A_RATED_ENERGY_FIRMS_SQL = """
SELECT company_id, company_name, country, environment_score, social_score, governance_score
FROM esg_scores WHERE esg_rating = 'A' AND industry = 'Energy'
"""


def a_rated_energy_firms(spark: SparkSession, root: str, rating: str = "A", industry: str = "Energy") -> DataFrame:
    """Companies with one rating in one industry (exact, case-sensitive)."""
    return (
        scores(spark, root)
        .where((F.col("esg_rating") == rating) & (F.col("industry") == industry))
        .select("company_id", "company_name", "country", *SCORES)
    )


NONCOMPLIANT_FIRMS_IN_YEAR_SQL = """
SELECT s.company_id, s.company_name, e.total_emissions_tons, s.esg_rating, e.year
FROM esg_scores s JOIN carbon_emissions e ON s.company_id = e.company_id
WHERE e.reporting_compliance = 'No' AND e.year = 2023
"""


def noncompliant_firms_in_year(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Non-compliant reports of one year with the company's rating (the filter reaches the scan)."""
    e = emissions(spark, root).where((F.col("reporting_compliance") == "No") & (F.col("year") == year))
    return scores(spark, root).join(e, "company_id").select(
        "company_id", "company_name", "total_emissions_tons", "esg_rating", "year"
    )


LATEST_EMISSIONS_PER_COMPANY_SQL = """
WITH r AS (
  SELECT company_id, year, total_emissions_tons, reporting_compliance,
         row_number() OVER (PARTITION BY company_id ORDER BY year DESC, total_emissions_tons DESC NULLS LAST,
                                                         reporting_compliance DESC NULLS LAST) AS rn
  FROM carbon_emissions
)
SELECT s.company_id, s.company_name, s.esg_rating, CAST(r.year AS INTEGER) AS latest_year,
       r.total_emissions_tons, r.reporting_compliance
FROM esg_scores s JOIN r ON s.company_id = r.company_id AND r.rn = 1
"""


def latest_emissions_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Each company's report for its latest year; among several, the largest emissions (NULLs last).

    A single ``max`` over a struct ordered (year, has emissions, emissions,
    compliance) picks the row, with partial aggregation per task.
    """
    best = emissions(spark, root).groupBy("company_id").agg(
        F.max(
            F.struct(
                F.col("year").alias("y"),
                F.col("total_emissions_tons").isNotNull().alias("has"),
                F.col("total_emissions_tons").alias("t"),
                F.col("reporting_compliance").alias("c"),
            )
        ).alias("b")
    )
    return scores(spark, root).join(best, "company_id").select(
        "company_id",
        "company_name",
        "esg_rating",
        F.col("b.y").alias("latest_year"),
        F.col("b.t").alias("total_emissions_tons"),
        F.col("b.c").alias("reporting_compliance"),
    )


NONCOMPLIANCE_RATE_BY_INDUSTRY_SQL = """
SELECT s.industry,
       CASE WHEN count(e.reporting_compliance) = 0 THEN NULL
            ELSE sum(CASE WHEN e.reporting_compliance = 'No' THEN 1 ELSE 0 END) / count(e.reporting_compliance) END AS no_rate
FROM esg_scores s LEFT JOIN carbon_emissions e ON s.company_id = e.company_id
WHERE s.industry IS NOT NULL GROUP BY s.industry
"""


def noncompliance_rate_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """Share of ``No`` among non-null compliance flags per industry."""
    per_company = _per_company(
        spark,
        root,
        count_if(F.col("reporting_compliance") == "No").alias("no"),
        F.count("reporting_compliance").alias("flags"),
    )
    df = scores(spark, root).where(F.col("industry").isNotNull()).select("company_id", "industry")
    g = df.join(per_company, "company_id", "left").groupBy("industry").agg(
        F.sum("no").alias("no"), F.sum("flags").alias("flags")
    )
    return g.select("industry", F.when(F.col("flags") > 0, F.col("no") / F.col("flags")).alias("no_rate"))


WORST_HALF_INDUSTRIES_SQL = """
WITH r AS (
  SELECT s.industry,
         CASE WHEN count(e.reporting_compliance) = 0 THEN NULL
              ELSE sum(CASE WHEN e.reporting_compliance = 'No' THEN 1 ELSE 0 END) / count(e.reporting_compliance) END AS no_rate
  FROM esg_scores s LEFT JOIN carbon_emissions e ON s.company_id = e.company_id
  WHERE s.industry IS NOT NULL GROUP BY s.industry
), k AS (SELECT *, row_number() OVER (ORDER BY no_rate DESC, industry) AS rk FROM r WHERE no_rate IS NOT NULL)
SELECT CAST(rk AS INTEGER) AS rank, industry, no_rate FROM k WHERE rk <= ceil((SELECT count(*) FROM k) / 2.0)
"""


def worst_half_industries(spark: SparkSession, root: str, fraction: float = 0.5) -> DataFrame:
    """The worst ``fraction`` of industries by non-compliance rate, rounded up."""
    rates = noncompliance_rate_by_industry(spark, root)
    return top_fraction(rates, [F.col("no_rate").desc(), F.col("industry").asc()], fraction, "no_rate")


COMPLIANCE_CROSSTAB_SQL = """
SELECT s.industry, CAST(e.year AS INTEGER) AS year,
       sum(CASE WHEN e.reporting_compliance = 'No' THEN 1 ELSE 0 END) AS no_count,
       count(*) AS total,
       round_even(sum(CASE WHEN e.reporting_compliance = 'No' THEN 1 ELSE 0 END) / count(*) * 100, 0) / 100 AS rate
FROM esg_scores s JOIN carbon_emissions e ON s.company_id = e.company_id
WHERE s.industry IS NOT NULL AND e.year IS NOT NULL
GROUP BY s.industry, e.year
"""


def compliance_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Per industry and year: non-compliant reports, all reports and their rate (2 places)."""
    per_company_year = (
        emissions(spark, root)
        .groupBy("company_id", "year")
        .agg(count_if(F.col("reporting_compliance") == "No").alias("no"), F.count("*").alias("n"))
    )
    df = scores(spark, root).where(F.col("industry").isNotNull()).select("company_id", "industry")
    g = df.join(per_company_year, "company_id").groupBy("industry", "year").agg(
        F.sum("no").cast("long").alias("no_count"), F.sum("n").cast("long").alias("total")
    )
    return g.withColumn("rate", round_half_even(F.col("no_count") / F.col("total"), 2))


RATING_SHARE_BY_INDUSTRY_SQL = """
WITH c AS (
  SELECT industry, esg_rating, count(*) AS count FROM esg_scores
  WHERE industry IS NOT NULL AND esg_rating IS NOT NULL GROUP BY industry, esg_rating
)
SELECT industry, esg_rating, count, CAST(sum(count) OVER (PARTITION BY industry) AS BIGINT) AS total,
       round_even(count / sum(count) OVER (PARTITION BY industry) * 1000, 0) / 1000 AS rate
FROM c
"""


def rating_share_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """Each rating's count and share (3 places) among rated companies of its industry."""
    counts = (
        scores(spark, root)
        .where(F.col("industry").isNotNull() & F.col("esg_rating").isNotNull())
        .groupBy("industry", "esg_rating")
        .agg(F.count("*").alias("count"))
    )
    out = share_of_group(counts, ["industry"], "count", digits=3)
    return out.select("industry", "esg_rating", "count", F.col("total").cast("long"), "rate")


INDUSTRY_ENV_MEANS_SQL = """
SELECT industry, round_even(avg(environment_score) * 1000, 0) / 1000 AS mean_environment_score
FROM esg_scores WHERE industry IS NOT NULL GROUP BY industry
"""


def industry_env_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean environment score per industry, rounded half to even to 3 places."""
    return (
        scores(spark, root)
        .where(F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(round_half_even(F.avg("environment_score"), 3).alias("mean_environment_score"))
    )


def esg_composite_rank(
    spark: SparkSession,
    root: str,
    weights=(0.25, 0.25, 0.25, 0.25),
    high_risk_below: float | None = None,
    high_risk_share: float = 0.1,
) -> DataFrame:
    """Rank companies by a sustainability index and flag high-risk ones.

    Each company's latest report (as in ``latest_emissions_per_company``,
    with its renewable share and budget) is combined with its environment
    score. The four factors are min-max scaled over all companies to [0, 1],
    emissions reversed (lower is better): environment score, 1 - emissions,
    renewable share and budget. ``sustainability_index`` is their weighted
    sum divided by the weights of the factors present; a company missing
    every factor has no index. ``rank`` is the position by index descending
    (ties by company id; companies without index last), computed without a
    single-partition window. ``high_risk`` marks an index below
    ``high_risk_below`` or, by default, in the lowest ``high_risk_share`` of
    all indexes (below their approximate quantile at that share).
    """
    best = emissions(spark, root).groupBy("company_id").agg(
        F.max(
            F.struct(
                F.col("year").alias("y"),
                F.col("total_emissions_tons").isNotNull().alias("has"),
                F.col("total_emissions_tons").alias("t"),
                F.col("renewable_energy_usage_pct").alias("r"),
                F.col("sustainability_budget_million").alias("b"),
            )
        ).alias("l")
    )
    df = scores(spark, root).join(best, "company_id", "left").select(
        "company_id",
        "company_name",
        "industry",
        F.col("environment_score").cast("double").alias("f_env"),
        F.col("l.y").alias("latest_year"),
        F.col("l.t").alias("f_emis"),
        F.col("l.r").cast("double").alias("f_renew"),
        F.col("l.b").alias("f_budget"),
    )
    factors = ["f_env", "f_emis", "f_renew", "f_budget"]
    bounds = df.agg(*[F.min(f).alias(f"{f}_lo") for f in factors], *[F.max(f).alias(f"{f}_hi") for f in factors])
    df = df.crossJoin(F.broadcast(bounds))
    num = F.lit(0.0)
    den = F.lit(0.0)
    for f, w in zip(factors, weights):
        span = F.col(f"{f}_hi") - F.col(f"{f}_lo")
        scaled = F.when(span > 0, (F.col(f) - F.col(f"{f}_lo")) / span).when(F.col(f).isNotNull(), F.lit(0.5))
        if f == "f_emis":
            scaled = F.lit(1.0) - scaled
        df = df.withColumn(f"{f}_scaled", scaled)
        num = num + F.coalesce(F.col(f"{f}_scaled") * F.lit(w), F.lit(0.0))
        den = den + F.when(F.col(f"{f}_scaled").isNotNull(), F.lit(w)).otherwise(F.lit(0.0))
    df = df.withColumn("sustainability_index", F.when(den > 0, num / den))
    if high_risk_below is None:
        cut = df.agg(F.percentile_approx("sustainability_index", high_risk_share, 10000).alias("_cut"))
    else:
        cut = df.sparkSession.range(1).select(F.lit(float(high_risk_below)).alias("_cut"))
    df = df.crossJoin(F.broadcast(cut))
    out = df.select(
        "company_id",
        "company_name",
        "industry",
        "latest_year",
        F.col("f_env_scaled").alias("environment_factor"),
        F.col("f_emis_scaled").alias("emissions_factor"),
        F.col("f_renew_scaled").alias("renewable_factor"),
        F.col("f_budget_scaled").alias("budget_factor"),
        "sustainability_index",
        F.coalesce(F.col("sustainability_index") < F.col("_cut"), F.lit(False)).alias("high_risk"),
    )
    ranked = global_position(out, [F.col("sustainability_index").desc_nulls_last(), F.col("company_id").asc()])
    return ranked.select("rank", *out.columns)


def compliance_report(spark: SparkSession, root: str, worst: float = 0.5) -> DataFrame:
    """The overview, compliance and benchmarking report, one row per industry.

    Combines per industry: companies (overview), share of non-compliant
    reports and whether the industry is among the ``worst`` share of them
    (compliance), mean environment score, mean governance score and its z-score
    among industries and total sustainability budget (benchmarking).

    Reports are summed once per company and companies once per industry, so
    each table is read once. Ranks and z-scores compare industries, of which
    there is one row each.
    """
    per_company = _per_company(
        spark, root, F.sum("sustainability_budget_million").alias("budget"), F.count("*").alias("reports"),
        count_if(F.col("reporting_compliance") == "No").alias("no"), F.count("reporting_compliance").alias("flags"),
    )
    firms = scores(spark, root).where(F.col("industry").isNotNull())
    industries = firms.join(per_company, "company_id", "left").groupBy("industry").agg(
        F.count("*").alias("companies"),
        F.coalesce(F.sum("reports"), F.lit(0)).cast("long").alias("reports"),
        (F.sum("no") / F.nullif(F.sum("flags"), F.lit(0))).alias("no_rate"),
        round_half_even(F.avg("environment_score"), 3).alias("mean_environment_score"),
        F.avg("governance_score").alias("mean_governance_score"),
        F.sum("budget").alias("total_budget_million"),
    )
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.col("no_rate").desc_nulls_last(), "industry"))
    spread = F.stddev_samp("mean_governance_score").over(everything)
    z_score = (F.col("mean_governance_score") - F.avg("mean_governance_score").over(everything)) / F.nullif(spread, F.lit(0.0))
    return industries.select(
        "industry", "companies", "reports", "no_rate",
        (F.col("no_rate").isNotNull() & (place <= F.ceil(F.count("no_rate").over(everything) * F.lit(worst)))).alias("worst_half"),
        "mean_environment_score", "mean_governance_score", round_half_even(z_score, 4).alias("governance_z_score"), "total_budget_million",
    )


COMPLIANCE_TREND_BY_INDUSTRY_SQL = """
WITH c AS (
  SELECT s.industry, e.year,
         sum(CASE WHEN e.reporting_compliance = 'No' THEN 1 ELSE 0 END) / count(*) AS rate
  FROM esg_scores s JOIN carbon_emissions e ON s.company_id = e.company_id
  WHERE s.industry IS NOT NULL AND e.year IS NOT NULL GROUP BY 1, 2
)
SELECT industry, CASE WHEN count(*) >= 2 THEN regr_slope(rate, year) END AS slope, count(*) AS years,
       CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year
FROM c GROUP BY industry
"""


def compliance_trend_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """Whether non-compliance rises or falls: least-squares slope of the yearly rate per industry.

    The yearly rate is the unrounded share of ``No`` among all reports of
    the industry and year (as in ``compliance_crosstab``); ``slope`` is in
    rate per year, NULL with fewer than two years.
    """
    per_year = compliance_crosstab(spark, root).withColumn("r", F.col("no_count") / F.col("total"))
    return per_year.groupBy("industry").agg(
        F.when(F.count("*") >= 2, F.regr_slope("r", "year")).alias("slope"),
        F.count("*").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def compliance_report_tables(spark: SparkSession, root: str, year: int = 2023, out_root: str | None = None) -> dict[str, DataFrame]:
    """Every table of the sustainability report by section, optionally written under ``out_root``.

    Overview: companies per industry, the ten best environment scores,
    A-rated energy companies. Compliance: non-compliant reports of ``year``,
    each company's latest report, non-compliance rate per industry, the worst
    half of industries, the industry-by-year crosstab and the score
    correlations. Benchmarking: environment means, budgets per country,
    governance z-scores and rating shares. Each written table replaces its
    last copy under ``out_root/<name>``.
    """
    tables = {
        "firms_per_industry": firms_per_industry(spark, root),
        "top_environment_scores": top_environment_scores(spark, root),
        "a_rated_energy_firms": a_rated_energy_firms(spark, root),
        "noncompliant_firms_in_year": noncompliant_firms_in_year(spark, root, year),
        "latest_emissions_per_company": latest_emissions_per_company(spark, root),
        "noncompliance_rate_by_industry": noncompliance_rate_by_industry(spark, root),
        "worst_half_industries": worst_half_industries(spark, root),
        "compliance_crosstab": compliance_crosstab(spark, root),
        "score_compliance_correlation": score_compliance_correlation(spark, root),
        "industry_env_means": industry_env_means(spark, root),
        "budget_total_by_country": budget_total_by_country(spark, root),
        "industry_governance_zscores": industry_governance_zscores(spark, root),
        "rating_share_by_industry": rating_share_by_industry(spark, root),
    }
    if out_root:
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{out_root}/{name}")
    return tables


# The report's sections: for each restated job, the columns that name its subject and its value.
REPORT_SECTIONS = {
    "overview": [
        (firms_per_industry, "industry", "companies"),
        (top_environment_scores, "company_name", "environment_score"),
        (a_rated_energy_firms, "company_name", "environment_score"),
    ],
    "compliance": [
        (noncompliant_firms_in_year, "company_name", "total_emissions_tons"),
        (noncompliance_rate_by_industry, "industry", "no_rate"),
        (worst_half_industries, "industry", "no_rate"),
        (compliance_crosstab, "industry", "rate"),
        (rating_share_by_industry, "industry", "rate"),
    ],
    "benchmarking": [
        (industry_env_means, "industry", "mean_environment_score"),
        (budget_reports_by_country, "country", "budgets"),
        (industry_governance_zscores, "industry", "z_score"),
    ],
}


def esg_report_sections(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The sustainability report as three tables: leadership overview, compliance and risk, benchmarking.

    Each section is written to its own folder under ``out_root``, replacing its
    last copy. Returns the rows of all three: which job a row restates, its
    subject and value, and its rating and year where that job has them.
    """
    out_root = out_root or fresh_dir(spark, "esg_report_sections")
    written = []
    for section, jobs in REPORT_SECTIONS.items():
        parts = []
        for job, subject, value in jobs:
            df = job(spark, root)
            optional = {"esg_rating": "string", "year": "int"}
            parts.append(
                df.select(
                    F.lit(section).alias("section"),
                    F.lit(job.__name__).alias("report"),
                    F.col(subject).alias("subject"),
                    *((F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in optional.items()),
                    F.col(value).cast("double").alias("value"),
                )
            )
        rows = reduce(DataFrame.unionByName, parts)
        rows.write.mode("overwrite").parquet(f"{out_root}/{section}")
        written.append(spark.read.schema(rows.schema).parquet(f"{out_root}/{section}"))
    return reduce(DataFrame.unionByName, written)
