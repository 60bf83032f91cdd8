"""Consistency checks for auditors: drastic score changes and contradicting yearly reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.plans.esg import SCORES, budget_residual_outliers, emission_peer_outliers, emissions, scores
from sieve.sources import read_table

#: Figures of a yearly report that are compared between its versions.
REPORTED = [
    "total_emissions_tons", "renewable_energy_usage_pct", "waste_reduction_initiatives", "sustainability_budget_million",
    "net_zero_target_year",
]


def _long(df: DataFrame, keys: list[str | Column], columns: list[str], name: str, value: str, kind: str) -> DataFrame:
    """One row per non-missing value of ``columns``: the keys, its column's name and the value."""
    cells = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(kind).alias(value)) for c in columns])
    out = df.select(*keys, F.explode(cells).alias("_cell")).select("*", "_cell.*").drop("_cell")
    missing = F.col(value).isNull() | F.isnan(F.col(value).cast("double"))
    return out.where(~missing)


def with_company_name(rows: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Add ``company_name``, null for companies that the score table lacks."""
    return rows.join(scores(spark, root).select("company_id", "company_name"), "company_id", "left")


def published_scores(history: DataFrame) -> DataFrame:
    """Each company's current value of each score and year: the last one published, of equal dates the larger.

    Values without a publishing date are older than any with one.
    """
    cells = _long(history, ["company_id", "year", "published_at"], SCORES, "score_name", "score", "int")
    last = cells.groupBy("company_id", "score_name", "year").agg(F.max(F.struct("published_at", "score")).alias("last"))
    return last.select("company_id", "score_name", "year", F.col("last.score").alias("score"))


ESG_SCORE_JUMPS_SQL = """
WITH cells AS (
  SELECT company_id, year, published_at, unnest(['environment_score', 'social_score', 'governance_score']) AS score_name,
         unnest([environment_score, social_score, governance_score]) AS score
  FROM esg_score_history
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_id, score_name, year ORDER BY published_at DESC NULLS LAST, score DESC) AS k
  FROM cells WHERE score IS NOT NULL
), steps AS (
  SELECT company_id, score_name, year, score, lag(year) OVER w AS prev_year, lag(score) OVER w AS prev_score
  FROM ranked WHERE k = 1 WINDOW w AS (PARTITION BY company_id, score_name ORDER BY year)
), changes AS (
  SELECT *, score - prev_score AS change, avg(score - prev_score) OVER (PARTITION BY score_name) AS m,
         stddev_samp(score - prev_score) OVER (PARTITION BY score_name) AS s
  FROM steps WHERE prev_year IS NOT NULL
)
SELECT c.company_id, e.company_name, score_name, year, score, prev_year, prev_score, change, (change - m) / s AS z_score
FROM changes c LEFT JOIN esg_scores e USING (company_id)
WHERE s > 0 AND abs((change - m) / s) > 3
"""


def esg_score_jumps(spark: SparkSession, root: str, z: float = 3.0) -> DataFrame:
    """Score changes more than ``z`` standard deviations from the mean change of all companies.

    A change goes from the nearest earlier year that has the score. Revised
    scores replace earlier ones first, so that a correction doesn't look like
    a jump. The window sees one row per year of a company.
    """
    current = published_scores(read_table(spark, root, "esg_score_history"))
    years = Window.partitionBy("company_id", "score_name").orderBy("year")
    steps = current.withColumns({"prev_year": F.lag("year").over(years), "prev_score": F.lag("score").over(years)})
    changes = steps.where(F.col("prev_year").isNotNull()).withColumn("change", F.col("score") - F.col("prev_score"))
    usual = changes.groupBy("score_name").agg(F.avg("change").alias("_mean"), F.stddev_samp("change").alias("_spread"))
    # one row per score, three in all
    judged = changes.join(F.broadcast(usual.where("_spread > 0")), "score_name")
    judged = judged.withColumn("z_score", (F.col("change") - F.col("_mean")) / F.col("_spread")).where(F.abs("z_score") > z)
    return with_company_name(judged, spark, root).select(
        "company_id", "company_name", "score_name", "year", "score", "prev_year", "prev_score", "change", "z_score"
    )


CONFLICTING_EMISSION_REPORTS_SQL = f"""
WITH cells AS (
  SELECT company_id, year, unnest({REPORTED}) AS measure, unnest([{", ".join(f"CAST({c} AS DOUBLE)" for c in REPORTED)}]) AS value
  FROM carbon_emissions
)
SELECT c.company_id, any_value(e.company_name) AS company_name, year, measure, count(DISTINCT value) AS versions,
       min(value) AS lowest, max(value) AS highest
FROM cells c LEFT JOIN esg_scores e USING (company_id)
WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY c.company_id, year, measure HAVING count(DISTINCT value) > 1
"""


def conflicting_emission_reports(spark: SparkSession, root: str) -> DataFrame:
    """Figures for which the reports of one company and year give different values.

    A missing figure contradicts nothing, and a repeated report adds no
    version. Equal values are merged before they are counted, so that a
    report repeated very often costs one row.
    """
    cells = _long(emissions(spark, root), ["company_id", "year"], REPORTED, "measure", "value", "double")
    key = ["company_id", "year", "measure"]
    versions = cells.groupBy(*key, "value").agg(F.lit(1).alias("_one")).groupBy(*key).agg(
        F.count("value").alias("versions"), F.min("value").alias("lowest"), F.max("value").alias("highest")
    )
    named = with_company_name(versions.where("versions > 1"), spark, root)
    return named.select("company_id", "company_name", "year", "measure", "versions", "lowest", "highest")


#: The checks of ``audit_companies`` by the name of the column that counts their years.
CHECKS = {
    "high_emission_years": emission_peer_outliers,
    "low_budget_years": budget_residual_outliers,
    "score_jump_years": esg_score_jumps,
    "conflict_years": conflicting_emission_reports,
}


def audit_companies(spark: SparkSession, root: str) -> DataFrame:
    """Every company that fails a check, with the number of years for which each of the four has a finding."""
    found = [job(spark, root).select("company_id", F.col("year").cast("int").alias("year"), F.lit(name).alias("check")) for name, job in CHECKS.items()]
    years = reduce(DataFrame.union, found).distinct()
    counts = years.groupBy("company_id").agg(*[F.count_if(F.col("check") == name).alias(name) for name in CHECKS])
    failed = sum(((F.col(name) > 0).cast("int") for name in CHECKS), F.lit(0))
    return with_company_name(counts, spark, root).select("company_id", "company_name", *CHECKS, failed.alias("failed_checks"))


NET_ZERO_OUTLOOK_SQL = """
WITH v AS (SELECT DISTINCT company_id, year, total_emissions_tons AS t FROM carbon_emissions
           WHERE total_emissions_tons IS NOT NULL AND NOT isnan(total_emissions_tons)),
y AS (SELECT company_id, year, avg(t) AS t FROM v GROUP BY ALL),
f AS (SELECT company_id, count(*) AS years, regr_slope(t, year) AS slope, avg(t) AS mt, avg(year) AS my FROM y GROUP BY 1 HAVING count(*) > 1),
g AS (SELECT company_id, net_zero_target_year AS target_year,
             row_number() OVER (PARTITION BY company_id ORDER BY year DESC, net_zero_target_year DESC) AS k
      FROM carbon_emissions WHERE net_zero_target_year IS NOT NULL)
SELECT f.company_id, e.company_name, years, slope, target_year, mt + slope * (target_year - my) AS projected_emissions,
       mt + slope * (target_year - my) <= 0 AS on_track
FROM f JOIN g ON f.company_id = g.company_id AND k = 1 LEFT JOIN esg_scores e ON f.company_id = e.company_id
"""


def net_zero_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Emissions that each company's trend gives for the net-zero year it last announced.

    The trend is the least-squares line through its yearly emissions; of
    several figures for a year, the mean of the different ones counts.
    """
    reports = emissions(spark, root)
    tons = F.col("total_emissions_tons")
    yearly = (
        reports.where(tons.isNotNull() & ~F.isnan(tons)).select("company_id", "year", "total_emissions_tons").distinct()
        .groupBy("company_id", "year").agg(F.avg(tons).alias("tons"))
    )
    trend = yearly.groupBy("company_id").agg(
        F.count("*").alias("years"), F.regr_slope("tons", "year").alias("slope"), F.avg("tons").alias("_tons"), F.avg("year").alias("_year")
    )
    aim = reports.where(F.col("net_zero_target_year").isNotNull()).groupBy("company_id").agg(
        F.max(F.struct("year", "net_zero_target_year"))["net_zero_target_year"].alias("target_year")
    )
    out = trend.where("years > 1").join(aim, "company_id")
    out = out.withColumn("projected_emissions", F.col("_tons") + F.col("slope") * (F.col("target_year") - F.col("_year")))
    return with_company_name(out, spark, root).select(
        "company_id", "company_name", "years", "slope", "target_year", "projected_emissions", (F.col("projected_emissions") <= 0).alias("on_track")
    )
