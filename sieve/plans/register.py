"""Historical prison register: typing, quality audit, geo-enrichment and the register study.

Every register column arrives as text typed by clerks: dates in several
layouts, ``n.a`` placeholders, amounts with a decimal comma, padded place
names and spelling variants. ``record_session`` identifies a record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import (
    age_in_years,
    days_between,
    format_date,
    is_digits,
    is_sentinel,
    parse_date_lenient,
    parse_decimal_comma,
    round_half_even,
    strip,
    whole_number,
    year_prefix_difference,
)
from sieve.functions.scores import bin_label, lookup
from sieve.operators.aggregate import share_of_group
from sieve.operators.filters import differs, filter_in, filter_range, null_outside
from sieve.operators.ids import consecutive_ids
from sieve.operators.quality import flag_repeated, flag_rules, violation_counts
from sieve.operators.quantiles import exact_quantiles
from sieve.operators.ranking import top_k, top_k_per_group
from sieve.operators.sequence import consecutive_pairs
from sieve.session import fresh_dir
from sieve.sources import read_table, write_csv, write_parquet
from sieve.sources.documents import as_documents, write_documents
from sieve.sources.jdbc import read_jdbc, write_jdbc
from sieve.sources.schemas import REGISTER, REGISTER_COLUMNS

AUDIT_COLUMNS = ["username", "record_session", "created_at"]

# Age cohorts used by the study: right-closed bins of the age in years, and their labels.
COHORT_EDGES = [0, 20, 40, 60, 80, 100]
COHORT_LABELS = ["I", "II", "III", "IV", "V"]

# The seventeen quality rules, in reporting order.
RULES = [
    "negative_age", "unrealistic_age", "missing_crime", "sentence_order_issue", "prison_term_mismatch",
    "future_birthdates", "future_sentences", "missing_places", "missing_occupation", "child_number_invalid",
    "military_service_female", "missing_education", "negative_ransome", "duplicate_ids", "duplicate_records",
    "underage_criminals", "early_release",
]

AUDIT_AS_OF = dt.date(1946, 1, 1)

# DuckDB expressions mirroring the register parsing, used by the DuckDB statements below.
_AGE_SQL = """coalesce(CAST(round_even(TRY_CAST(substr(id, 1, 4) AS DOUBLE) - TRY_CAST(substr(date_of_birth, 1, 4) AS DOUBLE), 0) AS INTEGER), 0)"""
_TERM_SQL = "CASE WHEN regexp_full_match(trim(prison_term_day), '[+-]?[0-9]{1,18}') THEN TRY_CAST(trim(prison_term_day) AS BIGINT) END"
_BIRTH_SQL = """coalesce(try_strptime(trim(date_of_birth), '%Y-%m-%d'), try_strptime(trim(date_of_birth), '%Y.%m.%d'),
             try_strptime(trim(date_of_birth), '%d.%m.%Y'))"""
_DATE_SQL = """coalesce(try_strptime(trim({c}), '%Y-%m-%d'), try_strptime(trim({c}), '%Y.%m.%d'),
             try_strptime(trim({c}), '%d.%m.%Y'))"""


def register(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """The register with every column read as text."""
    return read_table(spark, root, "captives", columns, schema=REGISTER)


def typed_columns() -> dict[str, Column]:
    """Parsed views of the raw text used by several jobs."""
    return {
        "_birth": parse_date_lenient("date_of_birth"),
        "_begin": parse_date_lenient("sentence_begins"),
        "_expiry": parse_date_lenient("sentence_expires"),
        "_term": whole_number("prison_term_day"),
        "_ransom": parse_decimal_comma("ransome"),
    }


def study_age() -> Column:
    """Sentence year (id prefix) minus birth year (date prefix); 0 when unreadable."""
    return year_prefix_difference("id", "date_of_birth")


# ---------------------------------------------------------------- quality audit


def flag_register(df: DataFrame, as_of: dt.date = AUDIT_AS_OF) -> DataFrame:
    """Adds ``flags``: the quality rules each record breaks as of ``as_of``."""
    df = df.withColumns(typed_columns())
    as_of_col = F.lit(as_of).cast("date")
    age = age_in_years(F.col("_birth"), as_of_col)
    base = df.withColumn("_age", age)
    df = flag_repeated(base, ["id"], "_dup_id", null_safe=True, counted=base)
    df = flag_repeated(df, ["name", "_birth", "crime"], "_dup_record", null_safe=True, counted=base)
    term_days = days_between(F.col("_begin"), F.col("_expiry"))
    rules = [
        ("negative_age", F.col("_age") < 0),
        ("unrealistic_age", F.col("_age") > 120),
        ("missing_crime", F.col("crime").isNull() & F.col("_begin").isNotNull()),
        ("sentence_order_issue", F.col("_begin") > F.col("_expiry")),
        ("prison_term_mismatch", differs(F.col("_term"), term_days)),
        ("future_birthdates", F.col("_birth") > as_of_col),
        ("future_sentences", F.col("_begin") > as_of_col),
        ("missing_places", F.col("place_of_birth").isNull() | F.col("place_of_residence").isNull()),
        (
            "missing_occupation",
            F.col("occupation").isNull() & F.col("occupation_2").isNull() & F.col("occupation_3").isNull(),
        ),
        ("child_number_invalid", ~is_digits("number_of_children")),
        ("military_service_female", (F.col("sex") == "n") & F.col("military_service").isNotNull()),
        ("missing_education", F.col("education").isNull()),
        ("negative_ransome", F.col("_ransom") < 0),
        ("duplicate_ids", F.col("_dup_id")),
        ("duplicate_records", F.col("_dup_record")),
        ("underage_criminals", (F.col("_age") < 18) & F.col("crime").isNotNull()),
        ("early_release", F.col("_expiry") < F.col("_begin")),
    ]
    assert [n for n, _ in rules] == RULES
    out = flag_rules(df, rules)
    return out.drop(*typed_columns().keys(), "_age", "_dup_id", "_dup_record")


_AUDIT_BASE_SQL = f"""
WITH r AS (
  SELECT *, {_DATE_SQL.format(c="date_of_birth")} AS b, {_DATE_SQL.format(c="sentence_begins")} AS s,
         {_DATE_SQL.format(c="sentence_expires")} AS e, {_TERM_SQL} AS term,
         TRY_CAST(replace(replace(trim(ransome), '.', ''), ',', '.') AS DOUBLE) AS ransom
  FROM captives
), a AS (
  SELECT *, CAST(floor(date_diff('day', b, TIMESTAMP '1946-01-01') / 365) AS INTEGER) AS age,
         count(*) OVER (PARTITION BY id) AS nid, count(*) OVER (PARTITION BY name, b, crime) AS nrec
  FROM r
)
"""

# One boolean test per rule, in rule order, over the parsed view ``a`` above.
_AUDIT_RULE_SQL = [
    ("negative_age", "age < 0"),
    ("unrealistic_age", "age > 120"),
    ("missing_crime", "crime IS NULL AND s IS NOT NULL"),
    ("sentence_order_issue", "s > e"),
    ("prison_term_mismatch", "coalesce(term <> date_diff('day', s, e), true)"),
    ("future_birthdates", "b > TIMESTAMP '1946-01-01'"),
    ("future_sentences", "s > TIMESTAMP '1946-01-01'"),
    ("missing_places", "place_of_birth IS NULL OR place_of_residence IS NULL"),
    ("missing_occupation", "occupation IS NULL AND occupation_2 IS NULL AND occupation_3 IS NULL"),
    ("child_number_invalid", "NOT coalesce(regexp_full_match(number_of_children, '\\p{N}+'), false)"),
    ("military_service_female", "sex = 'n' AND military_service IS NOT NULL"),
    ("missing_education", "education IS NULL"),
    ("negative_ransome", "ransom < 0"),
    ("duplicate_ids", "nid > 1"),
    ("duplicate_records", "nrec > 1"),
    ("underage_criminals", "age < 18 AND crime IS NOT NULL"),
    ("early_release", "e < s"),
]

AUDIT_REGISTER_SQL = _AUDIT_BASE_SQL + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE coalesce({cond}, false)) AS rows FROM a"
    for name, cond in _AUDIT_RULE_SQL
)

REGISTER_VIOLATION_FLAGS_SQL = _AUDIT_BASE_SQL + (
    "SELECT record_session, id, list_filter(["
    + ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in _AUDIT_RULE_SQL)
    + "], lambda x: x IS NOT NULL) AS flags FROM a"
)


def register_violation_flags(spark: SparkSession, root: str, as_of: dt.date = AUDIT_AS_OF) -> DataFrame:
    """Every record with the list of quality rules it breaks, in rule order."""
    return flag_register(register(spark, root), as_of).select("record_session", "id", "flags")


QUARANTINE_COLUMNS = [
    "record_session", "id", "name", "sex", "date_of_birth", "place_of_birth", "place_of_residence", "crime",
    "sentence_begins", "sentence_expires", "prison_term_day", "ransome", "number_of_children", "occupation",
    "occupation_2", "occupation_3", "military_service", "education",
]


REGISTER_QUARANTINE_SQL = _AUDIT_BASE_SQL + (
    "SELECT DISTINCT ON (record_session) " + ", ".join(QUARANTINE_COLUMNS) + ", flags FROM (SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in _AUDIT_RULE_SQL)
    + "], lambda x: x IS NOT NULL) AS flags FROM a) WHERE len(flags) > 0"
)


def register_quarantine(spark: SparkSession, root: str, as_of: dt.date = AUDIT_AS_OF, out_path: str | None = None) -> DataFrame:
    """Distinct records breaking at least one rule, with their rules, also written as CSV.

    Records with equal ``record_session`` are copies, so distinct records are
    taken on that column alone. The CSV (replacing the last copy) holds the
    rule names joined by ``;``.
    """
    flagged = flag_register(register(spark, root), as_of)
    bad = flagged.where(F.size("flags") > 0).dropDuplicates(["record_session"]).select(*QUARANTINE_COLUMNS, "flags")
    out_path = out_path or fresh_dir(spark, "register_quarantine")
    path = write_parquet(bad, f"{out_path}/records")
    kept = spark.read.parquet(path)
    write_csv(kept.withColumn("flags", F.concat_ws(";", "flags")), f"{out_path}/csv")
    return kept


def audit_register(spark: SparkSession, root: str, as_of: dt.date = AUDIT_AS_OF, out_path: str | None = None) -> DataFrame:
    """Rows per quality rule (all 17), with the quarantine CSV and the counts written out.

    Flags are evaluated once and written; quarantine and counts both read
    that written table.
    """
    out_path = out_path or fresh_dir(spark, "audit_register")
    flagged_path = write_parquet(flag_register(register(spark, root), as_of), f"{out_path}/_flagged")
    flagged = spark.read.parquet(flagged_path)
    bad = flagged.where(F.size("flags") > 0).dropDuplicates(["record_session"])
    write_csv(bad.withColumn("flags", F.concat_ws(";", "flags")), f"{out_path}/quarantine")
    counts_path = write_parquet(violation_counts(flagged, RULES), f"{out_path}/rule_counts")
    return spark.read.parquet(counts_path)


# ---------------------------------------------------------------- typing, places, documents


def gazetteer(spark: SparkSession, root: str) -> DataFrame:
    """One row per trimmed place name with its coordinates and whether it has any.

    Names differing only by surrounding spaces are one place; a version with
    coordinates wins.
    """
    places = read_table(spark, root, "places", ["location_name", "longitude", "latitude"])
    has = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    best = places.groupBy(strip("location_name").alias("place")).agg(
        F.max(F.struct(has.alias("has"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))).alias("g")
    )
    return best.select("place", F.col("g.lat").alias("latitude"), F.col("g.lon").alias("longitude"), F.col("g.has").alias("matched"))


PLACE_COORDINATES_SQL = """
WITH p AS (
  SELECT DISTINCT trim(v) AS place FROM (
    SELECT place_of_birth AS v FROM captives UNION ALL SELECT place_of_residence FROM captives)
  WHERE v IS NOT NULL AND trim(v) <> ''
), g AS (
  SELECT trim(location_name) AS place,
         arg_max(latitude, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 1 ELSE 0 END) AS latitude,
         arg_max(longitude, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 1 ELSE 0 END) AS longitude,
         max(latitude IS NOT NULL AND longitude IS NOT NULL) AS matched
  FROM places GROUP BY 1
)
SELECT p.place, CASE WHEN coalesce(g.matched, false) THEN g.longitude ELSE 0.0 END AS longitude,
       CASE WHEN coalesce(g.matched, false) THEN g.latitude ELSE 0.0 END AS latitude,
       coalesce(g.matched, false) AS matched
FROM p LEFT JOIN g ON p.place = g.place
"""


def place_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct birth or residence place with coordinates; (0, 0) and unmatched when unknown.

    Places are made distinct before the lookup, so the join sees each place
    once however many records name it.
    """
    df = register(spark, root, ["place_of_birth", "place_of_residence"])
    places = (
        df.select(F.explode(F.array(strip("place_of_birth"), strip("place_of_residence"))).alias("place"))
        .where(F.col("place").isNotNull() & (F.col("place") != ""))
        .distinct()
    )
    g = gazetteer(spark, root)
    out = places.join(g, "place", "left")
    matched = F.coalesce(F.col("matched"), F.lit(False))
    return out.select(
        "place",
        F.when(matched, F.col("longitude")).otherwise(F.lit(0.0)).alias("longitude"),
        F.when(matched, F.col("latitude")).otherwise(F.lit(0.0)).alias("latitude"),
        matched.alias("matched"),
    )


DOCUMENT_TEXT_COLUMNS = [c for c in REGISTER_COLUMNS if c not in AUDIT_COLUMNS]
DATE_COLUMNS = ["date_of_birth", "sentence_begins", "sentence_expires"]
WHOLE_COLUMNS = ["height", "number_of_children", "prison_term_day"]


def typed_register(df: DataFrame, keep=()) -> DataFrame:
    """Trimmed text with placeholders as NULL, dates as ISO text, whole numbers and the amount.

    ``age`` is the trimmed id's year minus the year prefix of the trimmed birth text
    (0 when unreadable); ``ransom`` reads ``ransome`` with a decimal comma,
    0 when missing. Columns named in ``keep`` are carried unchanged.
    """
    cleaned = {c: F.when(~is_sentinel(c), strip(c)) for c in DOCUMENT_TEXT_COLUMNS}
    out = df.select(
        *[cleaned[c].alias(c) for c in DOCUMENT_TEXT_COLUMNS],
        year_prefix_difference(strip("id"), strip("date_of_birth")).alias("age"),
        F.coalesce(parse_decimal_comma("ransome"), F.lit(0.0)).alias("ransom"),
        "record_session",
        *keep,
    )
    out = out.withColumns({c: format_date(parse_date_lenient(c)) for c in DATE_COLUMNS})
    out = out.withColumns({c: whole_number(c).try_cast("int") for c in WHOLE_COLUMNS})
    return out.withColumn("volume", whole_number("volume").try_cast("int"))


def with_geo(df: DataFrame, g: DataFrame, col: str, prefix: str) -> DataFrame:
    """Adds ``<col>_geo_point`` (lat, lon; (0, 0) when unknown) and ``<prefix>_matched``."""
    gg = g.select(
        F.col("place").alias(f"_p_{prefix}"),
        F.col("latitude").alias(f"_lat_{prefix}"),
        F.col("longitude").alias(f"_lon_{prefix}"),
        F.col("matched").alias(f"_m_{prefix}"),
    )
    out = df.join(gg, F.col(col) == F.col(f"_p_{prefix}"), "left")
    matched = F.coalesce(F.col(f"_m_{prefix}"), F.lit(False))
    point = F.struct(
        F.when(matched, F.col(f"_lat_{prefix}")).otherwise(F.lit(0.0)).alias("lat"),
        F.when(matched, F.col(f"_lon_{prefix}")).otherwise(F.lit(0.0)).alias("lon"),
    )
    out = out.withColumns({f"{col}_geo_point": point, f"{prefix}_matched": matched})
    return out.drop(f"_p_{prefix}", f"_lat_{prefix}", f"_lon_{prefix}", f"_m_{prefix}")


DOCUMENT_COLUMNS = [
    "id", "volume", "name", "sex", "age", "date_of_birth", "place_of_birth", "place_of_birth_geo_point",
    "birth_matched", "place_of_residence", "place_of_residence_geo_point", "residence_matched", "residence",
    "arrest_site", "height", "build", "dentition", "special_peculiarities", "religion", "childhood_status",
    "marital_status", "number_of_children", "occupation", "occupation_2", "occupation_3", "military_service",
    "literacy", "education", "criminal_history", "crime", "sentence_begins", "sentence_expires", "prison_term_day",
    "ransom", "associates", "degree_of_crime", "degree_of_punishment", "notes",
]


def _clean_sql(c: str) -> str:
    return f"CASE WHEN trim({c}) IN ('n.a', 'n.a.') THEN NULL ELSE trim({c}) END"


def _whole_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]{{1,18}}') THEN TRY_CAST(trim({c}) AS INTEGER) END"


_DOCUMENT_EXPR_SQL = {
    **{c: _clean_sql(c) for c in DOCUMENT_TEXT_COLUMNS},
    **{c: f"strftime({_DATE_SQL.format(c=_clean_sql(c))}, '%Y-%m-%d')" for c in DATE_COLUMNS},
    **{c: _whole_sql(_clean_sql(c)) for c in WHOLE_COLUMNS + ["volume"]},
    "age": "coalesce(CAST(round_even(TRY_CAST(substr(trim(id), 1, 4) AS DOUBLE) "
    "- TRY_CAST(substr(trim(date_of_birth), 1, 4) AS DOUBLE), 0) AS INTEGER), 0)",
    "ransom": "coalesce(TRY_CAST(replace(replace(trim(ransome), '.', ''), ',', '.') AS DOUBLE), 0.0)",
}

REGISTER_DOCUMENTS_SQL = (
    """
WITH g AS (
  SELECT trim(location_name) AS place,
         arg_max(latitude, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 1 ELSE 0 END) AS lat,
         arg_max(longitude, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 1 ELSE 0 END) AS lon,
         max(latitude IS NOT NULL AND longitude IS NOT NULL) AS matched
  FROM places GROUP BY 1
), t AS (
  SELECT """
    + ",\n         ".join(f"{expr} AS {c}" for c, expr in _DOCUMENT_EXPR_SQL.items())
    + """
  FROM captives
)
SELECT """
    + ", ".join(
        {
            "place_of_birth_geo_point": "struct_pack(lat := CASE WHEN coalesce(b.matched, false) THEN b.lat ELSE 0.0 END, "
            "lon := CASE WHEN coalesce(b.matched, false) THEN b.lon ELSE 0.0 END) AS place_of_birth_geo_point",
            "birth_matched": "coalesce(b.matched, false) AS birth_matched",
            "place_of_residence_geo_point": "struct_pack(lat := CASE WHEN coalesce(r.matched, false) THEN r.lat ELSE 0.0 END, "
            "lon := CASE WHEN coalesce(r.matched, false) THEN r.lon ELSE 0.0 END) AS place_of_residence_geo_point",
            "residence_matched": "coalesce(r.matched, false) AS residence_matched",
        }.get(c, f"t.{c}")
        for c in DOCUMENT_COLUMNS
    )
    + """
FROM t LEFT JOIN g b ON t.place_of_birth = b.place LEFT JOIN g r ON t.place_of_residence = r.place
"""
)


def register_documents(spark: SparkSession, root: str, index: str = "register", out_path: str | None = None) -> DataFrame:
    """Typed, cleaned and geo-enriched register records, exported as one search document each.

    Documents are written as JSON lines ``{_index, _id, _source}`` with
    explicit nulls; ``_id`` is a hash of the record's session id, so a
    re-run replaces documents instead of duplicating them. Records the
    loader would reject (no id, or a volume that is not a whole number) go
    to ``rejected``. Returns the document sources.
    """
    g = gazetteer(spark, root)
    typed = typed_register(register(spark, root))
    docs = with_geo(with_geo(typed, g, "place_of_birth", "birth"), g, "place_of_residence", "residence")
    out_path = out_path or fresh_dir(spark, "register_documents")
    staged = spark.read.parquet(write_parquet(docs, f"{out_path}/_typed"))
    ok = F.col("id").isNotNull() & F.col("volume").isNotNull()
    envelope = as_documents(staged.where(ok), index, F.sha2(F.col("record_session"), 256), DOCUMENT_COLUMNS)
    write_documents(envelope, f"{out_path}/documents")
    write_parquet(staged.where(~ok), f"{out_path}/rejected")
    return staged.select(*DOCUMENT_COLUMNS)


# ---------------------------------------------------------------- study


def studied(df: DataFrame, lo: int = 6, hi: int = 100) -> DataFrame:
    """Records with sex ``f`` or ``n`` and a study age strictly between ``lo`` and ``hi``."""
    return filter_range(filter_in(df.withColumn("age", study_age()), "sex", ["f", "n"]), "age", lo, hi)



TOP_CRIMES_PER_COHORT_SQL = f"""
WITH a AS (SELECT *, {_AGE_SQL} AS age FROM captives),
k AS (
  SELECT CASE WHEN age > 0 AND age <= 20 THEN 'I' WHEN age > 20 AND age <= 40 THEN 'II'
              WHEN age > 40 AND age <= 60 THEN 'III' WHEN age > 60 AND age <= 80 THEN 'IV'
              WHEN age > 80 AND age <= 100 THEN 'V' END AS cohort, sex, crime
  FROM a WHERE sex IN ('f', 'n') AND age > 6 AND age < 100 AND crime IS NOT NULL
), c AS (SELECT cohort, sex, crime, count(*) AS count FROM k GROUP BY ALL)
SELECT cohort, sex, CAST(rk AS INTEGER) AS rank, crime, count FROM (
  SELECT *, row_number() OVER (PARTITION BY cohort, sex ORDER BY count DESC, crime) AS rk FROM c)
WHERE rk <= 3
"""


def top_crimes_per_cohort(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` commonest crimes per age cohort and sex (observed combinations only).

    Counting first reduces each (cohort, sex, crime) to one row, so the
    ranking window only sees counts.
    """
    df = studied(register(spark, root, ["id", "date_of_birth", "sex", "crime"]))
    df = df.withColumn("cohort", bin_label("age", COHORT_EDGES, COHORT_LABELS)).where(F.col("crime").isNotNull())
    counts = df.groupBy("cohort", "sex", "crime").agg(F.count("*").alias("count"))
    ranked = top_k_per_group(counts, ["cohort", "sex"], [F.col("count").desc(), F.col("crime").asc()], k)
    return ranked.select("cohort", "sex", "rank", "crime", "count")


COHORT_COMPLETENESS_SQL = f"""
SELECT sex, count(occupation_2) AS occupation_2, count(crime) AS crime, count(age) AS age
FROM (SELECT *, {_AGE_SQL} AS age FROM captives)
WHERE sex IN ('f', 'n') AND age > 6 AND age < 100 GROUP BY sex
"""


def cohort_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per sex, filled occupation, crime and age among studied records."""
    df = studied(register(spark, root, ["id", "date_of_birth", "sex", "crime", "occupation_2"]))
    return df.groupBy("sex").agg(
        F.count("occupation_2").alias("occupation_2"), F.count("crime").alias("crime"), F.count("age").alias("age")
    )



MEAN_TERM_BY_CRIME_SEX_SQL = f"""
SELECT crime, sex, CAST(trunc(avg(term)) AS BIGINT) AS mean_term, count(*) AS records
FROM (SELECT crime, sex, {_TERM_SQL} AS term FROM captives)
WHERE term IS NOT NULL AND crime IS NOT NULL AND sex IS NOT NULL GROUP BY crime, sex
"""


def mean_term_by_crime_sex(spark: SparkSession, root: str) -> DataFrame:
    """Mean prison term per crime and sex, truncated to whole days, over readable terms."""
    df = register(spark, root, ["crime", "sex", "prison_term_day"]).withColumn("term", whole_number("prison_term_day"))
    df = df.where(F.col("term").isNotNull() & F.col("crime").isNotNull() & F.col("sex").isNotNull())
    return df.groupBy("crime", "sex").agg(
        F.avg("term").cast("long").alias("mean_term"), F.count("*").alias("records")
    )



PERSON_RECORD_COUNTS_SQL = f"""
SELECT name, sex, strftime(b, '%Y-%m-%d') AS date_of_birth, occupation_2, count(*) AS crime_count
FROM (SELECT *, {_BIRTH_SQL} AS b FROM captives)
WHERE name <> 'n.a' AND name IS NOT NULL AND sex IS NOT NULL AND b IS NOT NULL AND occupation_2 IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def persons(df: DataFrame) -> DataFrame:
    """Records per person (name, sex, parsed birth date, second occupation); incomplete identities left out."""
    df = df.where(F.col("name") != "n.a").withColumn("date_of_birth", format_date(parse_date_lenient("date_of_birth")))
    keys = ["name", "sex", "date_of_birth", "occupation_2"]
    df = df.where(F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False))
    return df.groupBy(*keys).agg(F.count("*").alias("crime_count"))


def person_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per identified person, to find returning offenders."""
    return persons(register(spark, root, ["name", "sex", "date_of_birth", "occupation_2"]))


REPEATERS_BY_OCCUPATION_SQL = f"""
SELECT occupation_2, count(*) AS repeaters FROM ({PERSON_RECORD_COUNTS_SQL}) WHERE crime_count > 1 GROUP BY 1
"""


def repeaters_by_occupation(spark: SparkSession, root: str) -> DataFrame:
    """Returning offenders (more than one record) per second occupation."""
    p = person_record_counts(spark, root).where(F.col("crime_count") > 1)
    return p.groupBy("occupation_2").agg(F.count("*").alias("repeaters"))


VALID_AGES_BY_CRIME_SEX_SQL = f"""
SELECT crime, sex, count(CASE WHEN age > 10 AND age < 100 THEN age END) AS valid_ages
FROM (SELECT *, {_AGE_SQL} AS age FROM captives)
WHERE crime IS NOT NULL AND sex IS NOT NULL GROUP BY crime, sex
"""


def valid_ages_by_crime_sex(spark: SparkSession, root: str, lo: int = 10, hi: int = 100) -> DataFrame:
    """Records with a plausible study age (strictly between ``lo`` and ``hi``) per crime and sex."""
    df = register(spark, root, ["id", "date_of_birth", "crime", "sex"])
    df = df.withColumn("age", null_outside(study_age(), lo, hi))
    df = df.where(F.col("crime").isNotNull() & F.col("sex").isNotNull())
    return df.groupBy("crime", "sex").agg(F.count("age").alias("valid_ages"))


CATEGORY_COLUMNS = ["sex", "religion", "marital_status"]

CATEGORY_NORMALIZATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS raw_value, replace(lower(trim({c})), '.', '') AS normalized_value,
       count(*) AS records FROM captives WHERE {c} IS NOT NULL GROUP BY {c}"""
    for c in CATEGORY_COLUMNS
)


def normalize_category(c) -> Column:
    """Trimmed, lower-cased, dots removed: ``rk``, ``r.k.`` and ``R.K.`` all become ``rk``."""
    return F.replace(F.lower(strip(c)), F.lit("."), F.lit(""))


def category_normalization(spark: SparkSession, root: str, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Records per raw spelling of each category column, with its normalized form.

    The columns are stacked into (column_name, raw_value) pairs and counted
    in one aggregation.
    """
    df = register(spark, root, list(columns))
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])).alias("p")
    ).select("p.*")
    counts = pairs.where(F.col("raw_value").isNotNull()).groupBy("column_name", "raw_value").agg(F.count("*").alias("records"))
    return counts.select("column_name", "raw_value", normalize_category("raw_value").alias("normalized_value"), "records")



AGE_BANDS = [(18, "under 18"), (31, "18-30"), (46, "31-45"), (61, "46-60")]
OLDEST_BAND = "over 60"


def age_band(age) -> Column:
    """Band of an age in years: under 18, 18-30, 31-45, 46-60, over 60."""
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    for upper, label in AGE_BANDS:
        expr = F.when(a < upper, F.lit(label)) if expr is None else expr.when(a < upper, F.lit(label))
    return F.when(a.isNotNull(), expr.otherwise(F.lit(OLDEST_BAND)))


SENTENCE_DURATION_FEATURES_SQL = f"""
WITH r AS (
  SELECT record_session, {_DATE_SQL.format(c="date_of_birth")} AS b, {_DATE_SQL.format(c="sentence_begins")} AS s,
         {_DATE_SQL.format(c="sentence_expires")} AS e, {_TERM_SQL} AS term
  FROM captives
), a AS (SELECT *, CAST(floor(date_diff('day', b, s) / 365) AS INTEGER) AS age FROM r)
SELECT record_session, age AS age_at_arrest,
       CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN 'under 18' WHEN age < 31 THEN '18-30'
            WHEN age < 46 THEN '31-45' WHEN age < 61 THEN '46-60' ELSE 'over 60' END AS age_band,
       CAST(term AS INTEGER) AS sentence_length_days,
       round_even(CAST(term AS DOUBLE) / 30 * 100, 0) / 100 AS sentence_length_months,
       round_even(CAST(term AS DOUBLE) / 365 * 100, 0) / 100 AS sentence_length_years,
       coalesce(term <> date_diff('day', s, e), true) AS term_mismatch,
       coalesce(e < s, false) AS early_end
FROM a
"""


def sentence_duration_features(spark: SparkSession, root: str) -> DataFrame:
    """Per record: age at arrest and its band, term in days, months and years, mismatch and early-end flags."""
    df = register(spark, root, ["record_session", "date_of_birth", "sentence_begins", "sentence_expires", "prison_term_day"])
    df = df.withColumns({k: v for k, v in typed_columns().items() if k != "_ransom"})
    age = F.floor(days_between(F.col("_birth"), F.col("_begin")) / F.lit(365)).cast("int")
    days = F.col("_term").try_cast("int")
    return df.select(
        "record_session",
        age.alias("age_at_arrest"),
        age_band(age).alias("age_band"),
        days.alias("sentence_length_days"),
        round_half_even(days / F.lit(30.0), 2).alias("sentence_length_months"),
        round_half_even(days / F.lit(365.0), 2).alias("sentence_length_years"),
        F.coalesce(days != days_between(F.col("_begin"), F.col("_expiry")), F.lit(True)).alias("term_mismatch"),
        F.coalesce(F.col("_expiry") < F.col("_begin"), F.lit(False)).alias("early_end"),
    )


def identity_columns() -> dict[str, Column]:
    """Person identity: exact name, parsed birth date and trimmed birthplace; NULL parts mean no identity."""
    name_ok = F.col("name").isNotNull() & (F.col("name") != "n.a")
    return {
        "_name": F.when(name_ok, F.col("name")),
        "_birth": parse_date_lenient("date_of_birth"),
        "_place": strip("place_of_birth"),
    }


def _has_identity() -> Column:
    return F.col("_name").isNotNull() & F.col("_birth").isNotNull() & F.col("_place").isNotNull()


REPEAT_OFFENDER_FLAGS_SQL = f"""
WITH r AS (
  SELECT record_session, crime, CASE WHEN name <> 'n.a' THEN name END AS n,
         {_DATE_SQL.format(c="date_of_birth")} AS b, trim(place_of_birth) AS p
  FROM captives
), g AS (
  SELECT n, b, p, count(*) AS c, count(DISTINCT crime) AS d FROM r
  WHERE n IS NOT NULL AND b IS NOT NULL AND p IS NOT NULL GROUP BY ALL
)
SELECT r.record_session, coalesce(g.c > 1, false) AS repeat_offender_flag, g.d AS distinct_crimes
FROM r LEFT JOIN g ON r.n = g.n AND r.b = g.b AND r.p = g.p
"""


def with_identity(df: DataFrame) -> DataFrame:
    """Add the parts of the person's identity, and ``has_identity``: whether none of them is missing."""
    return df.withColumns(identity_columns()).withColumn("has_identity", _has_identity())


def with_repeat_flags(df: DataFrame) -> DataFrame:
    """Add ``has_identity``, ``repeat_offender_flag`` and ``distinct_crimes`` to register records.

    A record is a returning offender's when its person has more than one.
    Persons are aggregated first (record count and distinct crimes, with
    partial aggregation), then joined back to the records.
    """
    keys = ["_name", "_birth", "_place"]
    df = with_identity(df)
    people = df.where("has_identity").groupBy(*keys).agg(F.count("*").alias("_n"), F.count_distinct("crime").alias("distinct_crimes"))
    out = df.join(people, keys, "left").withColumn("repeat_offender_flag", F.coalesce(F.col("_n") > 1, F.lit(False)))
    return out.drop(*keys, "_n")


def repeat_offender_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per record: whether its person appears in more than one record, and the person's distinct crimes."""
    df = register(spark, root, ["record_session", "name", "date_of_birth", "place_of_birth", "crime"])
    return with_repeat_flags(df).select("record_session", "repeat_offender_flag", F.col("distinct_crimes").cast("long").alias("distinct_crimes"))


YEARLY_ARREST_TREND_SQL = f"""
SELECT CAST(year(b) AS INTEGER) AS year, count(*) AS arrests, avg(term) AS mean_term_days
FROM (SELECT {_DATE_SQL.format(c="sentence_begins")} AS b, {_TERM_SQL} AS term FROM captives)
WHERE b IS NOT NULL GROUP BY 1
"""


def yearly_arrest_trend(spark: SparkSession, root: str) -> DataFrame:
    """Records and mean readable term per calendar year of the sentence start."""
    df = register(spark, root, ["sentence_begins", "prison_term_day"])
    df = df.select(F.year(parse_date_lenient("sentence_begins")).alias("year"), whole_number("prison_term_day").alias("term"))
    return df.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count("*").alias("arrests"), F.avg("term").alias("mean_term_days")
    )


CRIME_SEGMENT_REPORT_SQL = f"""
SELECT CASE grouping(crime, sex) WHEN 0 THEN 'crime_sex' WHEN 1 THEN 'crime' WHEN 2 THEN 'sex' ELSE 'all' END AS level,
       crime, sex, count(*) AS records, avg(term) AS mean_term
FROM (SELECT crime, sex, {_TERM_SQL} AS term FROM captives)
GROUP BY CUBE (crime, sex)
"""


def crime_segment_report(spark: SparkSession, root: str) -> DataFrame:
    """Records and mean term by crime, by sex, by both and overall, in one cube aggregation."""
    df = register(spark, root, ["crime", "sex", "prison_term_day"]).withColumn("term", whole_number("prison_term_day"))
    cube = df.cube("crime", "sex").agg(
        F.count("*").alias("records"), F.avg("term").alias("mean_term"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "crime_sex").when(F.col("_g") == 1, "crime").when(F.col("_g") == 2, "sex").otherwise("all")
    return cube.select(level.alias("level"), "crime", "sex", "records", "mean_term")


CRIME_FREQUENCY_EXTREMES_SQL = """
WITH c AS (SELECT crime, count(*) AS records FROM captives WHERE crime IS NOT NULL GROUP BY crime)
SELECT CAST(row_number() OVER (ORDER BY records DESC, crime) AS INTEGER) AS rank, crime, records,
       records / (SELECT sum(records) FROM c) AS share
FROM c ORDER BY rank LIMIT 5
"""


def crime_frequency_extremes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` commonest crimes with their share of records that name a crime."""
    df = register(spark, root, ["crime"]).where(F.col("crime").isNotNull())
    counts = df.groupBy("crime").agg(F.count("*").alias("records"))
    total = counts.agg(F.sum("records").alias("_total"))
    top = top_k(counts, [F.col("records").desc(), F.col("crime").asc()], k)
    return top.crossJoin(F.broadcast(total)).select("rank", "crime", "records", (F.col("records") / F.col("_total")).alias("share"))


EDUCATION_TERM_MEANS_SQL = f"""
SELECT education, count(*) AS records, avg(term) AS mean_term, median(term) AS median_term
FROM (SELECT education, {_TERM_SQL} AS term FROM captives) GROUP BY education
"""


def education_term_means(spark: SparkSession, root: str) -> DataFrame:
    """Records, mean and exact median term per education level (NULL is its own level)."""
    df = register(spark, root, ["education", "prison_term_day"]).withColumn("term", whole_number("prison_term_day"))
    stats = df.groupBy("education").agg(F.count("*").alias("records"), F.avg("term").alias("mean_term"))
    medians = exact_quantiles(df, ["term"], [0.5], by=["education"]).select(
        F.col("education").alias("_e"), F.col("q")[0].alias("median_term")
    )
    out = stats.join(medians, stats["education"].eqNullSafe(medians["_e"]), "left")
    return out.select("education", "records", "mean_term", "median_term")


def crime_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of (previous crime, next crime) over each person's records in sentence order.

    Consecutive records are paired without a per-person window (see
    ``consecutive_pairs``), so a person with very many records does not
    become one task.
    """
    df = register(spark, root, ["name", "date_of_birth", "place_of_birth", "sentence_begins", "id", "record_session", "crime"])
    df = df.withColumns(identity_columns()).withColumn("_start", parse_date_lenient("sentence_begins"))
    df = df.where(_has_identity() & F.col("_start").isNotNull())
    pairs = consecutive_pairs(df, ["_name", "_birth", "_place"], ["_start", "id", "record_session"], ["crime"])
    pairs = pairs.where(F.col("prev_crime").isNotNull() & F.col("next_crime").isNotNull())
    return pairs.groupBy(F.col("prev_crime").alias("from_crime"), F.col("next_crime").alias("to_crime")).agg(
        F.count("*").alias("transitions")
    )


CRIME_TRANSITIONS_SQL = f"""
WITH r AS (
  SELECT CASE WHEN name <> 'n.a' THEN name END AS n, {_DATE_SQL.format(c="date_of_birth")} AS b,
         trim(place_of_birth) AS p, {_DATE_SQL.format(c="sentence_begins")} AS s, id, record_session, crime
  FROM captives
), q AS (
  SELECT crime, lead(crime) OVER (PARTITION BY n, b, p ORDER BY s, id NULLS FIRST, record_session NULLS FIRST) AS nxt,
         row_number() OVER (PARTITION BY n, b, p ORDER BY s, id NULLS FIRST, record_session NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY n, b, p) AS cnt
  FROM r WHERE n IS NOT NULL AND b IS NOT NULL AND p IS NOT NULL AND s IS NOT NULL
)
SELECT crime AS from_crime, nxt AS to_crime, count(*) AS transitions
FROM q WHERE rn < cnt AND crime IS NOT NULL AND nxt IS NOT NULL GROUP BY 1, 2
"""

REGISTER_MEDIAN_OUTLIERS_SQL = f"""
WITH r AS (
  SELECT record_session,
         CASE WHEN regexp_full_match(trim(height), '[+-]?[0-9]{{1,18}}') THEN TRY_CAST(trim(height) AS BIGINT) END AS h,
         {_TERM_SQL} AS term,
         TRY_CAST(replace(replace(trim(ransome), '.', ''), ',', '.') AS DOUBLE) AS ransom
  FROM captives
), m AS (SELECT median(ransom) AS m FROM r),
   d AS (SELECT median(abs(ransom - m)) AS mad FROM r, m)
SELECT record_session, coalesce(h <= 0, false) AS bad_height, coalesce(term > 18250, false) AS long_term,
       coalesce(abs(ransom - m) > 5 * mad, false) AS ransom_outlier
FROM r, m, d
WHERE coalesce(h <= 0, false) OR coalesce(term > 18250, false) OR coalesce(abs(ransom - m) > 5 * mad, false)
"""


def register_median_outliers(spark: SparkSession, root: str, k: float = 5.0, max_term_days: int = 18250) -> DataFrame:
    """Records with an impossible height, a term over fifty years, or a ransom far from the median.

    The median and the median absolute deviation are exact
    (``exact_quantiles``), each joined back as a one-row broadcast.
    """
    df = register(spark, root, ["record_session", "height", "prison_term_day", "ransome"]).select(
        "record_session",
        whole_number("height").alias("h"),
        whole_number("prison_term_day").alias("term"),
        parse_decimal_comma("ransome").alias("ransom"),
    )
    m = exact_quantiles(df, ["ransom"], [0.5]).agg(F.max(F.col("q")[0]).alias("_m"))
    with_m = df.crossJoin(F.broadcast(m))
    dev = {"deviation": F.abs(F.col("ransom") - F.col("_m"))}
    mad = exact_quantiles(with_m, dev, [0.5]).agg(F.max(F.col("q")[0]).alias("_mad"))
    out = with_m.crossJoin(F.broadcast(mad)).select(
        "record_session",
        F.coalesce(F.col("h") <= 0, F.lit(False)).alias("bad_height"),
        F.coalesce(F.col("term") > max_term_days, F.lit(False)).alias("long_term"),
        F.coalesce(F.abs(F.col("ransom") - F.col("_m")) > F.lit(k) * F.col("_mad"), F.lit(False)).alias("ransom_outlier"),
    )
    return out.where(F.col("bad_height") | F.col("long_term") | F.col("ransom_outlier"))


def approx_ransom_median_by_crime(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median ransom per crime (rank error about n / ``accuracy``) and the exact count."""
    df = register(spark, root, ["crime", "ransome"]).where(F.col("crime").isNotNull())
    df = df.withColumn("ransom", parse_decimal_comma("ransome"))
    return df.groupBy("crime").agg(
        F.percentile_approx("ransom", 0.5, accuracy).alias("median_ransom"), F.count("ransom").alias("records")
    )


REGISTER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, 'string' AS data_type, count({c}) AS non_null, count(*) - count({c}) AS nulls,
       count(CASE WHEN trim({c}) IN ('n.a', 'n.a.') THEN 1 END) AS sentinels, count(DISTINCT {c}) AS distinct_values
FROM captives"""
    for c in REGISTER_COLUMNS
)


def profile(df: DataFrame) -> DataFrame:
    """Per column: stored type, filled, missing and placeholder counts, and distinct values.

    Columns are stacked into (column, value) pairs and reduced to one row per
    distinct pair first, then per column, so no column's distinct values are
    held in one buffer.
    """
    kinds = dict(df.dtypes)
    cols = df.columns
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])).alias("p")
    ).select("p.*")
    per_value = pairs.groupBy("c", "v").agg(F.count("*").alias("n"))
    per_column = per_value.groupBy("c").agg(
        F.sum(F.when(F.col("v").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("non_null"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(is_sentinel("v"), F.col("n")).otherwise(0)).cast("long").alias("sentinels"),
        F.count("v").alias("distinct_values"),
    )
    types = df.sparkSession.createDataFrame([(c, kinds[c]) for c in cols], "c string, data_type string")
    out = types.join(per_column, "c", "left")
    counts = ["non_null", "nulls", "sentinels", "distinct_values"]
    return out.select(
        F.col("c").alias("column_name"), "data_type", *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in counts]
    )


def register_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every register column."""
    return profile(register(spark, root))


# Crime classes by offence, ordered minor, moderate, severe (our grouping of the register's offences).
CRIME_CLASSES = {
    "minor": ["theft", "pickpocketing", "vagrancy", "begging", "trespass", "poaching"],
    "moderate": [
        "burglary", "fraud", "forgery", "embezzlement", "smuggling", "receiving stolen goods", "tax evasion",
        "cattle theft", "perjury", "counterfeiting", "desertion",
    ],
    "severe": ["murder", "manslaughter", "robbery", "assault", "bodily harm", "arson", "extortion", "rioting"],
}
CRIME_CLASS_POINTS = {"minor": 1, "moderate": 2, "severe": 3}

# Punishment degree points, lightest to heaviest.
PUNISHMENT_POINTS = {"fine": 1, "simple prison": 2, "strict prison": 3, "hard labour": 4}

# Social standing points: childhood status and occupation group.
CHILDHOOD_POINTS = {"legitimate": 2, "illegitimate": 1, "orphan": 0, "foundling": 0}
OCCUPATION_POINTS = {
    "teacher": 2, "clerk": 2, "civil servant": 2, "merchant": 2, "innkeeper": 2,
    "butcher": 1, "locksmith": 1, "baker": 1, "shoemaker": 1, "mason": 1, "glazier": 1, "carpenter": 1,
    "painter": 1, "weaver": 1, "tailor": 1, "smith": 1, "cooper": 1, "cook": 1, "seamstress": 1,
}


def crime_severity_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classify each record's crime and score severity, social status and risk.

    ``crime_severity`` is minor, moderate or severe by offence (NULL for an
    unknown offence). ``severity_score`` adds points for the crime class
    (1-3), the punishment degree (1-4), the term (1 up to 90 days, 2 up to a
    year, 3 above) and 1 for a returning offender (same name, birth date and
    birthplace in several records). ``social_status_score`` adds childhood
    status (0-2) and occupation group (0-2); ``social_status`` is low (0-1),
    middle (2-3) or high (4). ``risk_score`` is half the severity score's share of
    its maximum plus half of p / (p + 1), with p the person's earlier records by
    start of sentence (unknown starts last): it rises with every one and stays
    below 1.
    """
    cols = [
        "record_session", "crime", "degree_of_punishment", "prison_term_day", "childhood_status", "occupation",
        "name", "date_of_birth", "place_of_birth", "sentence_begins", "id",
    ]
    df = register(spark, root, cols).withColumns(identity_columns())
    keys = ["_name", "_birth", "_place"]
    df = df.withColumn("_began", parse_date_lenient("sentence_begins"))
    order = [*keys, F.col("_began").asc_nulls_last(), "id", "record_session"]
    placed = consecutive_ids(df.where(_has_identity()), [F.col(c) if isinstance(c, str) else c for c in order], name="_at")
    people = placed.groupBy(*keys).agg(F.count("*").alias("_records"), F.min("_at").alias("_first"))
    known = placed.join(people, keys).withColumn("_earlier", F.col("_at") - F.col("_first")).drop("_at", "_first")
    unknown = df.where(~F.coalesce(_has_identity(), F.lit(False)))
    df = known.unionByName(unknown.withColumn("_records", F.lit(1)).withColumn("_earlier", F.lit(0)))
    crime_class = None
    for label, crimes in CRIME_CLASSES.items():
        cond = F.col("crime").isin(*crimes)
        crime_class = F.when(cond, F.lit(label)) if crime_class is None else crime_class.when(cond, F.lit(label))
    df = df.withColumn("crime_severity", crime_class)
    term = whole_number("prison_term_day")
    term_points = F.when(term.isNull(), 0).when(term <= 90, 1).when(term <= 365, 2).otherwise(3)
    severity = (
        F.coalesce(lookup("crime_severity", CRIME_CLASS_POINTS, 0), F.lit(0))
        + lookup("degree_of_punishment", PUNISHMENT_POINTS, 0)
        + term_points
        + F.when(F.col("_records") > 1, 1).otherwise(0)
    )
    social = lookup("childhood_status", CHILDHOOD_POINTS, 0) + lookup("occupation", OCCUPATION_POINTS, 0)
    max_severity = 3 + 4 + 3 + 1
    repeated = F.col("_earlier") / (F.col("_earlier") + 1)
    return df.select(
        "record_session",
        "crime",
        "crime_severity",
        severity.cast("int").alias("severity_score"),
        social.cast("int").alias("social_status_score"),
        F.when(social <= 1, "low").when(social <= 3, "middle").otherwise("high").alias("social_status"),
        ((severity / F.lit(float(max_severity)) + repeated) / 2).alias("risk_score"),
    )


def register_study(spark: SparkSession, root: str) -> DataFrame:
    """The register study as one long table: section, group, item and value.

    Sections: ``cohort_records`` (studied records per cohort and sex),
    ``top_crimes`` (three commonest crimes per cohort and sex),
    ``mean_term`` (per crime and sex), ``repeaters`` (per second occupation)
    and ``valid_ages`` (per crime and sex).
    """
    base = studied(register(spark, root, ["id", "date_of_birth", "sex", "crime"]))
    cohorts = (
        base.withColumn("cohort", bin_label("age", COHORT_EDGES, COHORT_LABELS))
        .groupBy("cohort", "sex")
        .agg(F.count("*").alias("v"))
        .select(F.lit("cohort_records").alias("section"), F.col("cohort").alias("group"), F.col("sex").alias("item"), F.col("v").cast("double").alias("value"))
    )
    top = top_crimes_per_cohort(spark, root).select(
        F.lit("top_crimes").alias("section"),
        F.concat_ws("/", "cohort", "sex").alias("group"),
        F.concat(F.col("rank").cast("string"), F.lit(":"), F.col("crime")).alias("item"),
        F.col("count").cast("double").alias("value"),
    )
    term = mean_term_by_crime_sex(spark, root).select(
        F.lit("mean_term").alias("section"), F.col("crime").alias("group"), F.col("sex").alias("item"), F.col("mean_term").cast("double").alias("value")
    )
    rep = repeaters_by_occupation(spark, root).select(
        F.lit("repeaters").alias("section"), F.col("occupation_2").alias("group"), F.lit(None).cast("string").alias("item"), F.col("repeaters").cast("double").alias("value")
    )
    ages = valid_ages_by_crime_sex(spark, root).select(
        F.lit("valid_ages").alias("section"), F.col("crime").alias("group"), F.col("sex").alias("item"), F.col("valid_ages").cast("double").alias("value")
    )
    return cohorts.unionByName(top).unionByName(term).unionByName(rep).unionByName(ages)


# ---------------------------------------------------------------- loading


INGEST_REGISTER_VOLUMES_SQL = "SELECT " + ", ".join(REGISTER_COLUMNS) + " FROM captives"


def ingest_register_volumes(spark: SparkSession, root: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load register volume files as they arrive and export them as Parquet, each record exactly once.

    Files are picked up by a file stream with every column read as text;
    the Parquet file sink records committed files in its own log, and the
    checkpoint records which input files were loaded, so a restart skips
    them and a failed batch leaves no visible output.
    """
    from sieve.sources.tables import table_pattern
    from sieve.streaming.sinks import run_to_end
    from sieve.streaming.sources import read_arriving_files

    work = work or fresh_dir(spark, "register_volumes")
    stream = read_arriving_files(spark, table_pattern(root, "captives"), REGISTER, "parquet", max_files_per_trigger)
    query = (
        stream.writeStream.queryName("ingest_register_volumes").format("parquet").option("path", f"{work}/export")
        .option("checkpointLocation", f"{work}/checkpoints/ingest_register_volumes")
    )
    run_to_end(query)
    return spark.read.parquet(f"{work}/export").select(*REGISTER_COLUMNS)


def clean_register_table(
    spark: SparkSession,
    root: str,
    as_of: dt.date = AUDIT_AS_OF,
    jdbc_url: str | None = None,
    source_table: str = "captives",
    clean_table: str = "captives_clean",
    quarantine_table: str = "captives_quarantine",
    properties: dict | None = None,
    predicates: list[str] | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Extract the register, clean it, and load clean and quarantined records into two tables.

    With ``jdbc_url`` the register is read from ``source_table`` with one
    parallel read per entry of ``predicates`` (disjoint WHERE conditions, for
    example ``abs(hashtext(record_session)) % 16 = i`` on PostgreSQL; one
    read when omitted) and both results are written back with JDBC,
    replacing the tables of the previous run; otherwise the Parquet
    register under ``root`` is read and both tables are written as Parquet
    under ``out_root``. Clean records are the typed documents of records that
    break no quality rule; quarantined records are the raw rows with their
    rules. Returns every record typed, with ``flags`` and ``quarantined``.
    """
    if jdbc_url:
        raw = read_jdbc(spark, jdbc_url, source_table, properties, predicates)
    else:
        raw = register(spark, root)
    out_root = out_root or fresh_dir(spark, "clean_register_table")
    flagged = spark.read.parquet(write_parquet(flag_register(raw, as_of), f"{out_root}/_flagged"))
    typed = typed_register(flagged, keep=["flags"]).withColumn("quarantined", F.size("flags") > 0)
    clean = typed.where(~F.col("quarantined")).drop("flags", "quarantined", "record_session")
    held = flagged.where(F.size("flags") > 0).withColumn("flags", F.concat_ws(";", "flags"))
    if jdbc_url:
        write_jdbc(clean, jdbc_url, clean_table, "overwrite", properties)
        write_jdbc(held, jdbc_url, quarantine_table, "overwrite", properties)
    else:
        write_parquet(clean, f"{out_root}/{clean_table}")
        write_parquet(held, f"{out_root}/{quarantine_table}")
    return typed


# ---------------------------------------------------------------- further reports


def crime_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Records per place of residence with its commonest crime, to see where offences concentrate.

    One row per trimmed, non-empty place of residence: ``records`` (all its
    records), ``crimes`` (distinct non-null crimes), ``top_crime`` (most
    records; ties to the smallest name) and ``top_crime_records``. Counting
    per (place, crime) first keeps every later step at one row per pair.
    """
    df = register(spark, root, ["place_of_residence", "crime"]).select(strip("place_of_residence").alias("place"), "crime")
    df = df.where(F.col("place").isNotNull() & (F.col("place") != ""))
    pairs = df.groupBy("place", "crime").agg(F.count("*").alias("n"))
    order = F.when(F.col("crime").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("crime").alias("c")))
    return pairs.groupBy("place").agg(
        F.sum("n").cast("long").alias("records"),
        F.count("crime").alias("crimes"),
        F.min_by("crime", order).alias("top_crime"),
        F.min_by("n", order).cast("long").alias("top_crime_records"),
    )


CRIME_HOTSPOTS_SQL = """
WITH r AS (SELECT trim(place_of_residence) AS place, crime FROM captives
           WHERE place_of_residence IS NOT NULL AND trim(place_of_residence) <> ''),
p AS (SELECT place, crime, count(*) AS n FROM r GROUP BY ALL),
t AS (SELECT place, crime, n, row_number() OVER (PARTITION BY place ORDER BY n DESC, crime) AS rk
      FROM p WHERE crime IS NOT NULL)
SELECT p.place, sum(p.n) AS records, count(p.crime) AS crimes, any_value(t.crime) AS top_crime,
       any_value(t.n) AS top_crime_records
FROM p LEFT JOIN t ON p.place = t.place AND t.rk = 1
GROUP BY p.place
"""


RECIDIVISM_BY_LITERACY_SQL = f"""
WITH r AS (
  SELECT literacy, CASE WHEN name <> 'n.a' THEN name END AS n, {_DATE_SQL.format(c="date_of_birth")} AS b, trim(place_of_birth) AS p
  FROM captives
), f AS (
  SELECT literacy, n IS NOT NULL AND b IS NOT NULL AND p IS NOT NULL AND count(*) OVER (PARTITION BY n, b, p) > 1 AS again FROM r
)
SELECT literacy, count(*) AS records, count(*) FILTER (WHERE again) AS repeat_records,
       count(*) FILTER (WHERE again) / count(*) AS repeat_share
FROM f GROUP BY literacy
"""


def recidivism_by_literacy(spark: SparkSession, root: str) -> DataFrame:
    """Share of records belonging to returning offenders, per literacy level.

    Persons are identified by exact name, parsed birth date and trimmed
    birthplace (as in ``repeat_offender_flags``); a record counts as a
    returning offender's when its person has more than one record. One row
    per literacy value (exact text, NULL its own group): ``records``,
    ``repeat_records`` and ``repeat_share``.
    """
    df = with_repeat_flags(register(spark, root, ["name", "date_of_birth", "place_of_birth", "crime", "literacy"]))
    out = df.groupBy("literacy").agg(
        F.count("*").alias("records"), F.sum(F.col("repeat_offender_flag").cast("long")).alias("repeat_records")
    )
    return out.withColumn("repeat_share", F.col("repeat_records") / F.col("records"))


EDUCATION_CRIME_MIX_SQL = """
WITH c AS (SELECT education, crime, count(*) AS records FROM captives WHERE crime IS NOT NULL GROUP BY ALL)
SELECT education, crime, records, CAST(sum(records) OVER (PARTITION BY education) AS BIGINT) AS education_records,
       records / sum(records) OVER (PARTITION BY education) AS share
FROM c
"""


def education_crime_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each crime among the records of each education level, to compare offences across schooling.

    One row per (education, crime) with a non-null crime; education is exact
    text and NULL is its own level. ``share`` = records / records of the
    level that name a crime. Counting first leaves one row per pair for the
    share window.
    """
    df = register(spark, root, ["education", "crime"]).where(F.col("crime").isNotNull())
    counts = df.groupBy("education", "crime").agg(F.count("*").alias("records"))
    out = share_of_group(counts, ["education"], "records")
    return out.select("education", "crime", "records", F.col("total").cast("long").alias("education_records"), F.col("rate").alias("share"))
