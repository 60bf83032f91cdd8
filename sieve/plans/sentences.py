"""Studies over the prison register: regions, social groups, years and occupations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.functions import days_between, parse_date_lenient, strip, whole_number
from sieve.functions.text import MISSING_TOKENS
from sieve.plans.register import (
    REPEAT_OFFENDER_FLAGS_SQL, _DATE_SQL, _TERM_SQL, age_band, register, register_documents, typed_columns, with_identity, with_repeat_flags,
)
from sieve.session import fresh_dir
from sieve.sources import read_table
from sieve.sources.documents import read_documents

#: What the regional profile reads of each exported document.
PROFILED = "crime string, place_of_residence_geo_point struct<lat: double, lon: double>"


def region_profile(documents: DataFrame) -> DataFrame:
    """Records per crime and region of one by one degree, with the crime's share there and overall.

    Documents without a crime or with the point (0, 0), which stands for an
    unknown place, are left out. Counting comes first: shares are taken over
    one row per region and crime.
    """
    point = F.col("place_of_residence_geo_point")
    cell = lambda name: F.floor(point[name]).cast("int")
    used = documents.where(F.col("crime").isNotNull() & ((point["lat"] != 0) | (point["lon"] != 0)))
    counts = used.groupBy(cell("lat").alias("region_lat"), cell("lon").alias("region_lon"), "crime").agg(F.count("*").alias("records"))
    of_region = F.sum("records").over(Window.partitionBy("region_lat", "region_lon"))
    of_crime = F.sum("records").over(Window.partitionBy("crime"))
    total = counts.agg(F.sum("records").alias("_all"))
    shares = counts.withColumn("region_share", F.col("records") / of_region).withColumn("_crime", of_crime)
    return (
        shares.crossJoin(F.broadcast(total))  # one row
        .withColumn("overall_share", F.col("_crime") / F.col("_all"))
        .withColumn("ratio", F.col("region_share") / F.col("overall_share"))
        .drop("_crime", "_all")
    )


def regional_crime_profile(spark: SparkSession, root: str, export: str | None = None) -> DataFrame:
    """Which crimes each region is more prone to than the register as a whole (``ratio`` above 1).

    Reads the search documents that ``register_documents`` exported to
    ``export``, all of them; without a folder the register is exported first.
    """
    if export is None:
        export = fresh_dir(spark, "regional_crime_profile")
        register_documents(spark, root, out_path=export)
    return region_profile(read_documents(spark, f"{export}/documents", source=PROFILED))


#: Register columns by which sentences are compared; military service counts as served or none.
SOCIAL = ["sex", "occupation", "religion", "literacy", "education", "childhood_status", "marital_status", "military_service"]

SENTENCING_DISPARITY_SQL = f"""
WITH used AS (SELECT *, {_TERM_SQL} AS term FROM captives WHERE crime IS NOT NULL AND {_TERM_SQL} IS NOT NULL),
usual AS (SELECT *, avg(term) OVER (PARTITION BY crime) AS expected FROM used),
cells AS (
  SELECT term, expected, unnest({SOCIAL}) AS dimension,
         unnest([{", ".join(f"trim(replace(lower({c}), '.', ''))" for c in SOCIAL[:-1])},
                 CASE WHEN military_service IS NULL THEN 'none' ELSE 'served' END]) AS group_value
  FROM usual
)
SELECT dimension, group_value, count(*) AS records, avg(term) AS mean_term, avg(expected) AS expected_term,
       CASE WHEN avg(expected) <> 0 THEN avg(term) / avg(expected) END AS ratio
FROM cells WHERE group_value IS NOT NULL AND group_value NOT IN ('', 'na') GROUP BY 1, 2
"""


def sentencing_disparity(spark: SparkSession, root: str) -> DataFrame:
    """Mean prison term of social groups beside the one to expect from their crimes.

    The expected term is the mean, over a group's records, of the usual term
    for the record's crime; ``ratio`` above 1 means longer terms than usual.
    Groups differing by case, dots or surrounding spaces are one; missing
    values form none. Records are first summed per group and crime, so the
    usual terms meet a few rows per group and not every record.
    """
    df = register(spark, root, ["crime", "prison_term_day", *SOCIAL]).withColumn("term", whole_number("prison_term_day"))
    used = df.where(F.col("crime").isNotNull() & F.col("term").isNotNull())
    plain = lambda c: strip(F.replace(F.lower(c), F.lit("."), F.lit("")))
    values = {c: plain(F.col(c)) for c in SOCIAL[:-1]}
    values["military_service"] = F.when(F.col("military_service").isNull(), "none").otherwise("served")
    cells = F.array(*[F.struct(F.lit(c).alias("dimension"), v.alias("group_value")) for c, v in values.items()])
    per_crime = (
        used.select("crime", "term", F.explode(cells).alias("_cell")).select("crime", "term", "_cell.*")
        .where(F.col("group_value").isNotNull() & ~F.col("group_value").isin("", "na"))
        .groupBy("dimension", "group_value", "crime").agg(F.count("*").alias("_n"), F.sum("term").alias("_days"))
    )
    usual = used.groupBy("crime").agg(F.avg("term").alias("_usual"))
    sums = per_crime.join(usual, "crime").groupBy("dimension", "group_value").agg(
        F.sum("_n").alias("records"), F.sum("_days").alias("_days"), F.sum(F.col("_n") * F.col("_usual")).alias("_expected")
    )
    out = sums.withColumns({"mean_term": F.col("_days") / F.col("records"), "expected_term": F.col("_expected") / F.col("records")})
    ratio = F.when(F.col("expected_term") != 0, F.col("mean_term") / F.col("expected_term"))
    return out.select("dimension", "group_value", "records", "mean_term", "expected_term", ratio.alias("ratio"))


CRIME_MIX_BY_YEAR_SQL = f"""
WITH r AS (SELECT CAST(year(b) AS INTEGER) AS year, crime FROM (
             SELECT crime, {_DATE_SQL.format(c="sentence_begins")} AS b FROM captives) WHERE b IS NOT NULL AND crime IS NOT NULL),
y AS (SELECT year, count(*) AS total FROM r GROUP BY year),
g AS (SELECT year, crime, total FROM y, (SELECT DISTINCT crime FROM r)),
n AS (SELECT year, crime, count(*) AS records FROM r GROUP BY ALL),
s AS (SELECT g.year, g.crime, coalesce(records, 0) AS records, coalesce(records, 0) / total AS share
      FROM g LEFT JOIN n ON g.year = n.year AND g.crime = n.crime)
SELECT *, lag(share) OVER (PARTITION BY crime ORDER BY year) AS prev_share,
       share - lag(share) OVER (PARTITION BY crime ORDER BY year) AS change
FROM s
"""


def crime_mix_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of each crime among a year's sentences, and its change from the nearest earlier year with any.

    Crimes have a row in every year, so that one that disappears shows a fall
    to 0. The years and their totals travel as one row: their number is that
    of calendar years and doesn't grow with the register.
    """
    df = register(spark, root, ["sentence_begins", "crime"])
    df = df.select(F.year(parse_date_lenient("sentence_begins")).alias("year"), "crime")
    counts = df.where(F.col("year").isNotNull() & F.col("crime").isNotNull()).groupBy("year", "crime").agg(F.count("*").alias("records"))
    totals = counts.groupBy("year").agg(F.sum("records").alias("total"))
    calendar = totals.agg(F.collect_list(F.struct("year", "total")).alias("_years"))
    grid = counts.select("crime").distinct().crossJoin(F.broadcast(calendar)).select("crime", F.explode("_years").alias("_y")).select("crime", "_y.*")
    shares = grid.join(counts, ["year", "crime"], "left").withColumn("records", F.coalesce("records", F.lit(0)).cast("long"))
    shares = shares.withColumn("share", F.col("records") / F.col("total"))
    before = F.lag("share").over(Window.partitionBy("crime").orderBy("year"))
    shares = shares.withColumn("prev_share", before)
    return shares.select("year", "crime", "records", "share", "prev_share", (F.col("share") - F.col("prev_share")).alias("change"))


RECIDIVISM_BY_OCCUPATION_GROUP_SQL = f"""
WITH f AS (SELECT record_session, any_value(repeat_offender_flag) AS flag FROM ({REPEAT_OFFENDER_FLAGS_SQL})
           WHERE distinct_crimes IS NOT NULL GROUP BY 1),
b AS (SELECT lower(trim(occupation)) AS o, min(occupation_group) AS g FROM occupation_groups GROUP BY 1),
r AS (SELECT row_number() OVER () AS i, lower(trim(occupation)) AS a, lower(trim(occupation_2)) AS b,
             lower(trim(occupation_3)) AS c, flag
      FROM captives JOIN f USING (record_session)),
p AS (SELECT DISTINCT i, flag, g FROM (SELECT i, flag, unnest([a, b, c]) AS o FROM r) JOIN b USING (o)
      UNION ALL SELECT i, flag, 'unclassified' FROM r
      WHERE i NOT IN (SELECT i FROM (SELECT i, unnest([a, b, c]) AS o FROM r) JOIN b USING (o)))
SELECT g AS occupation_group, count(*) AS records, count(*) FILTER (WHERE flag) AS returning_records,
       count(*) FILTER (WHERE flag) / count(*) AS share
FROM p GROUP BY g
"""

OCCUPATIONS = ["occupation", "occupation_2", "occupation_3"]


def recidivism_by_occupation_group(spark: SparkSession, root: str) -> DataFrame:
    """Share of records that belong to returning offenders, per occupation group of the codebook.

    A record counts once in every group that one of its three occupations
    belongs to, and as unclassified if none does. Case and surrounding
    spaces don't matter. Records are summed per combination of occupations
    first; only combinations are looked up.
    """
    plain = lambda c: F.lower(strip(c))
    book = read_table(spark, root, "occupation_groups").groupBy(plain("occupation").alias("_occupation"))
    book = book.agg(F.min("occupation_group").alias("_group"))
    columns = ["name", "date_of_birth", "place_of_birth", "crime", *OCCUPATIONS]
    known = with_repeat_flags(register(spark, root, columns)).where("has_identity")
    combinations = known.groupBy(*[plain(c).alias(c) for c in OCCUPATIONS]).agg(
        F.count("*").alias("_n"), F.count_if("repeat_offender_flag").alias("_returning")
    )
    looked_up = combinations.withColumn("_occupation", F.explode(F.array_distinct(F.array(*OCCUPATIONS)))).join(book, "_occupation", "left")
    grouped = looked_up.groupBy(*OCCUPATIONS, "_n", "_returning").agg(F.collect_set("_group").alias("_groups"))  # three at most
    groups = F.when(F.size("_groups") > 0, F.col("_groups")).otherwise(F.array(F.lit("unclassified")))
    out = grouped.select("_n", "_returning", F.explode(groups).alias("occupation_group")).groupBy("occupation_group").agg(
        F.sum("_n").alias("records"), F.sum("_returning").alias("returning_records")
    )
    return out.withColumn("share", F.col("returning_records") / F.col("records"))


PAROLE_RATES_SQL = f"""
WITH r AS (
  SELECT crime, sex, {_DATE_SQL.format(c="date_of_birth")} AS b, {_DATE_SQL.format(c="sentence_begins")} AS s,
         {_DATE_SQL.format(c="sentence_expires")} AS e, {_TERM_SQL} AS term FROM captives
), a AS (SELECT *, CAST(floor(date_diff('day', b, s) / 365) AS INTEGER) AS age, term - date_diff('day', s, e) AS early
         FROM r WHERE term IS NOT NULL AND date_diff('day', s, e) >= 0),
c AS (SELECT early, unnest(['crime', 'sex', 'age_band']) AS dimension,
             unnest([crime, sex, CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN 'under 18' WHEN age < 31 THEN '18-30'
                                      WHEN age < 46 THEN '31-45' WHEN age < 61 THEN '46-60' ELSE 'over 60' END]) AS group_value FROM a)
SELECT dimension, group_value, count(*) AS records, count(*) FILTER (WHERE early > 0) AS early_records,
       count(*) FILTER (WHERE early > 0) / count(*) AS share, avg(early) FILTER (WHERE early > 0) AS mean_days_early
FROM c WHERE group_value IS NOT NULL AND group_value NOT IN ('n.a', 'n.a.') GROUP BY 1, 2
"""


def parole_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of sentences that ended before their full term, per crime, sex and age band, and by how many days."""
    df = register(spark, root, ["crime", "sex", "date_of_birth", "sentence_begins", "sentence_expires", "prison_term_day"])
    df = df.withColumns({k: v for k, v in typed_columns().items() if k != "_ransom"})
    served = days_between(F.col("_begin"), F.col("_expiry"))
    age = F.floor(days_between(F.col("_birth"), F.col("_begin")) / F.lit(365)).cast("int")
    values = {"crime": F.col("crime"), "sex": F.col("sex"), "age_band": age_band(age)}
    cells = F.array(*[F.struct(F.lit(c).alias("dimension"), v.alias("group_value")) for c, v in values.items()])
    used = df.where((served >= 0) & F.col("_term").isNotNull()).select((F.col("_term") - served).alias("early"), F.explode(cells).alias("c"))
    used = used.select("early", "c.*").where(F.col("group_value").isNotNull() & ~F.col("group_value").isin(*MISSING_TOKENS))
    early = F.col("early") > 0
    out = used.groupBy("dimension", "group_value").agg(
        F.count("*").alias("records"), F.count_if(early).alias("early_records"), F.avg(F.when(early, F.col("early"))).alias("mean_days_early")
    )
    share = (F.col("early_records") / F.col("records")).alias("share")
    return out.select("dimension", "group_value", "records", "early_records", share, "mean_days_early")


def releases(df: DataFrame) -> DataFrame:
    """Releases of identified persons: ``crime``, days ``t`` until the person's next sentence, ``returned``, and their number ``n``.

    Without a later sentence, ``t`` runs to the last sentence of the register.
    Sentences and releases of a person are read backwards in time, so that a
    release sees the sentence that follows it. Both are first counted per
    date, which bounds what any person adds.
    """
    person = ["_name", "_birth", "_place"]
    dated = df.withColumns({"begin": parse_date_lenient("sentence_begins"), "expiry": parse_date_lenient("sentence_expires")})
    end = dated.agg(F.max("begin").alias("end"))
    known = with_identity(dated).where("has_identity")
    starts = known.where(F.col("begin").isNotNull()).groupBy(*person, F.col("begin").alias("date")).agg(F.count("*").alias("sentences"))
    later = F.lead("date").over(Window.partitionBy(*person).orderBy("date"))
    starts = starts.withColumn("start", F.struct("date", "sentences", later.alias("later")))
    freed = known.crossJoin(F.broadcast(end)).where("crime is not null and begin <= expiry and expiry <= end")  # one row
    freed = freed.groupBy(*person, F.col("expiry").alias("date"), "crime", (F.col("begin") == F.col("expiry")).alias("same_day"), "end").agg(F.count("*").alias("n"))
    events = starts.drop("sentences").unionByName(freed, allowMissingColumns=True)
    backwards = Window.partitionBy(*person).orderBy(F.desc("date"), F.col("n").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = events.withColumn("next", F.last("start", ignorenulls=True).over(backwards)).where(F.col("n").isNotNull())
    # a sentence that ended on its first day doesn't follow itself
    itself = F.col("same_day") & (F.col("next.date") == F.col("date")) & (F.col("next.sentences") == 1)
    back = F.when(itself, F.col("next.later")).otherwise(F.col("next.date"))
    return seen.select("crime", F.datediff(F.coalesce(back, "end"), "date").alias("t"), back.isNotNull().alias("returned"), "n")


def reoffence_timing(spark: SparkSession, root: str, years: tuple[int, ...] = (1, 2, 5)) -> DataFrame:
    """Share of released offenders who return within some years, per crime.

    Releases near the end of the register can't show a late return; the
    share is the product-limit estimate, in which each release counts only for as
    long as it was observed.
    """
    df = register(spark, root, ["name", "date_of_birth", "place_of_birth", "crime", "sentence_begins", "sentence_expires"])
    per_day = releases(df).groupBy("crime", "t").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("returned"), F.col("n")).otherwise(0)).alias("d"))
    observed = F.sum("n").over(Window.partitionBy("crime").orderBy(F.desc("t")))
    staying = per_day.withColumn("stay", 1 - F.col("d") / observed)
    spans = staying.withColumn("years", F.explode(F.array(*map(F.lit, years)))).withColumn("within", F.col("t") <= 365 * F.col("years"))
    return spans.groupBy("crime", "years").agg(
        F.sum("n").alias("releases"),
        F.sum(F.when(F.col("within"), F.col("d")).otherwise(0)).alias("returns"),
        (1 - F.product(F.when(F.col("within"), F.col("stay")).otherwise(1.0))).alias("return_share"),
    )
