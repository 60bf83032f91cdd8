"""Staged user feeds: landing, flattening and the merged user table.

Feed one arrives as staged files, each a JSON array of user objects (some
files truncated). Feed two is a typed table loaded by field name. The two
are merged by full name into a new snapshot of the user table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from sieve.operators.ids import consecutive_ids
from sieve.functions.text import is_json
from sieve.session import fresh_dir
from sieve.sources import create_table_as, read_table, write_parquet

# The merged user table, as the target is created from feed one (columns bind by position; status starts NULL).
USERS = StructType(
    [
        StructField("id", LongType()),
        StructField("full_name", StringType()),
        StructField("email", StringType()),
        StructField("created_at", TimestampType()),
        StructField("status", StringType()),
    ]
)

USER_FIELDS = {"id": "bigint", "name": "string", "email": "string", "created_at": "string"}
SOURCE_FIELDS = {"id": "bigint", "full_name": "string", "created_at": "string", "status": "string"}


def staged_files(spark: SparkSession, root: str) -> DataFrame:
    """Staged feed-one files: file name and raw JSON text."""
    return read_table(spark, root, "user_feed_one", ["file_name", "payload"])


def instant(c) -> F.Column:
    """ISO-8601 text with a zone (``Z`` is UTC) read as a timestamp; NULL when unreadable."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(col)


LAND_RAW_USER_FEED_SQL = """
SELECT file_name, payload AS raw, json_valid(payload) AS valid,
       CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY' THEN CAST(json_array_length(payload) AS INTEGER) END
         AS records
FROM user_feed_one
"""


def land_raw(files: DataFrame) -> DataFrame:
    """One raw row per staged file: the text unchanged, whether it parses, and its record count."""
    return files.select(
        "file_name",
        F.col("payload").alias("raw"),
        is_json("payload").alias("valid"),
        F.when(is_json("payload"), F.json_array_length("payload")).alias("records"),
    )


def land_raw_user_feed(spark: SparkSession, root: str) -> DataFrame:
    """Each staged user file as one raw row with its validity and record count."""
    return land_raw(staged_files(spark, root))


FLATTEN_USER_FEED_SQL = """
WITH v AS (SELECT file_name, payload FROM user_feed_one WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'),
e AS (SELECT file_name, i, json_extract(payload, '$[' || i || ']') AS o
      FROM (SELECT file_name, payload, unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS i FROM v))
SELECT file_name, CAST(i AS INTEGER) AS position, CAST(json_extract(o, '$.id') AS BIGINT) AS id,
       json_extract_string(o, '$.name') AS name, json_extract_string(o, '$.email') AS email,
       timezone('UTC', CAST(json_extract_string(o, '$.created_at') AS TIMESTAMPTZ)) AS created_at
FROM e
"""


def flatten(files: DataFrame) -> DataFrame:
    """One typed row per object of every file holding a valid JSON array; other files are skipped.

    Each array is expanded into the texts of its items with their 0-based
    position, and fields are read by path (absent fields are NULL).
    """
    arrays = files.where(is_json("payload") & F.json_array_length("payload").isNotNull())
    exploded = arrays.select("file_name", F.posexplode(F.from_json("payload", "array<string>")).alias("position", "o"))
    fields = {name: F.get_json_object("o", f"$.{name}").try_cast(kind) for name, kind in USER_FIELDS.items()}
    return exploded.select(
        "file_name",
        F.col("position").cast("int").alias("position"),
        fields["id"].alias("id"),
        fields["name"].alias("name"),
        fields["email"].alias("email"),
        instant(fields["created_at"]).alias("created_at"),
    )


def flatten_user_feed(spark: SparkSession, root: str) -> DataFrame:
    """Staged user files flattened into one typed row per user object."""
    return flatten(staged_files(spark, root))


def load_by_name(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Select ``fields`` matching the input's column names case-insensitively, cast to their types.

    A field the input lacks becomes NULL.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for name, kind in fields.items():
        src = by_lower.get(name.lower())
        cols.append((F.col(f"`{src}`") if src else F.lit(None)).cast(kind).alias(name))
    return df.select(*cols)


CONSOLIDATE_USERS_SQL = """
WITH t AS (
  SELECT id, name AS full_name, email, created_at, CAST(NULL AS VARCHAR) AS status FROM (""" + FLATTEN_USER_FEED_SQL + """)
), s0 AS (
  SELECT id, full_name, timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) AS created_at, status FROM user_feed_two
), s AS (
  SELECT * FROM s0 WHERE full_name IN (SELECT full_name FROM s0 GROUP BY full_name HAVING count(*) = 1)
), u AS (
  SELECT CASE WHEN in_t = 1 AND in_s = 1 THEN 'matched' WHEN in_t = 1 THEN 'target' ELSE 'source' END AS kind,
         t.id AS tid, s.id AS sid, coalesce(t.full_name, s.full_name) AS full_name,
         CASE WHEN in_t = 1 THEN t.email ELSE 'unknown' END AS email,
         CASE WHEN in_s = 1 THEN s.status ELSE t.status END AS status,
         CASE WHEN in_t = 1 THEN t.created_at ELSE s.created_at END AS created_at
  FROM (SELECT *, 1 AS in_t FROM t) t FULL OUTER JOIN (SELECT *, 1 AS in_s FROM s) s ON t.full_name = s.full_name
), n AS (
  SELECT *, (SELECT coalesce(max(id), 0) FROM t)
            + row_number() OVER (ORDER BY full_name, tid NULLS FIRST, sid) AS new_id
  FROM u WHERE kind <> 'target'
)
SELECT new_id AS id, full_name, email, coalesce(status, 'tbd') AS status, created_at FROM n
UNION ALL
SELECT tid, full_name, email, coalesce(status, 'tbd'), created_at FROM u WHERE kind = 'target'
"""


def merge_users(target: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert ``source`` into ``target`` by exact ``full_name``; returns (merged, rejected source rows).

    Source rows whose name occurs more than once in the source are rejected
    (they would update one target row several times), as are source rows
    without a name, which cannot be merged by name. Matched target rows
    take the source status and a new id; unmatched source rows are inserted
    with email ``unknown`` and a new id; other target rows are unchanged.
    New ids continue after the largest target id in (full_name, old target
    id, source id) order. A missing status becomes ``tbd``. A presence
    marker tells matched rows apart, since a NULL key cannot.
    """
    counts = source.where(F.col("full_name").isNotNull()).groupBy("full_name").agg(F.count("*").alias("_n"))
    checked = source.join(counts, "full_name", "left").select(*source.columns, "_n")
    reason = F.when(F.col("full_name").isNull(), F.lit("full_name missing")).when(
        F.col("_n") > 1, F.lit("full_name occurs more than once in the source")
    )
    rejected = checked.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_n")
    accepted = checked.where(F.col("_n") == 1).drop("_n")

    t = target.select(
        F.col("id").alias("t_id"), F.col("full_name").alias("t_name"), "email",
        F.col("created_at").alias("t_created"), F.col("status").alias("t_status"),
    )
    s = accepted.select(
        F.col("id").alias("s_id"), F.col("full_name").alias("s_name"),
        F.col("created_at").alias("s_created"), F.col("status").alias("s_status"), F.lit(True).alias("in_s"),
    )
    # The full outer join is planned as target LEFT JOIN source (each source name occurs once, so a
    # name repeated across many target rows can be split by adaptive execution) plus the source rows
    # whose name no target row has (anti join against the distinct target names).
    kept = t.join(s, F.col("t_name") == F.col("s_name"), "left")
    in_s = F.coalesce(F.col("in_s"), F.lit(False))
    from_target = kept.select(
        in_s.alias("in_s"),
        "t_id",
        "s_id",
        F.col("t_name").alias("full_name"),
        "email",
        F.when(in_s, F.col("s_status")).otherwise(F.col("t_status")).alias("status"),
        F.col("t_created").alias("created_at"),
    )
    names = target.select(F.col("full_name").alias("_name")).where(F.col("_name").isNotNull()).distinct()
    inserted = s.join(names, F.col("s_name") == F.col("_name"), "left_anti").select(
        F.lit(True).alias("in_s"),
        F.lit(None).cast("long").alias("t_id"),
        "s_id",
        F.col("s_name").alias("full_name"),
        F.lit("unknown").alias("email"),
        F.col("s_status").alias("status"),
        F.col("s_created").alias("created_at"),
    )
    rows = from_target.unionByName(inserted)
    unchanged = rows.where(~F.col("in_s")).select(F.col("t_id").alias("id"), "full_name", "email", "status", "created_at")
    renumber = rows.where(F.col("in_s"))
    start = target.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("start"))
    order = [F.col("full_name").asc(), F.col("t_id").asc_nulls_first(), F.col("s_id").asc()]
    renumbered = consecutive_ids(renumber, order, name="id", start=start).select("id", "full_name", "email", "status", "created_at")
    merged = unchanged.unionByName(renumbered)
    return merged.withColumn("status", F.coalesce(F.col("status"), F.lit("tbd"))), rejected


def consolidate_users(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Flatten feed one, load feed two by name, merge by full name and write a new user snapshot.

    The merged table is written to a fresh snapshot folder (never over a
    table being read) and rejected source rows, with their reason, beside
    it. Returns the snapshot.
    """
    target = create_table_as(flatten(staged_files(spark, root)).select("id", "name", "email", "created_at"), USERS)
    source = load_by_name(read_table(spark, root, "user_feed_two"), SOURCE_FIELDS).withColumn(
        "created_at", instant("created_at")
    )
    merged, rejected = merge_users(target, source)
    out_root = out_root or fresh_dir(spark, "users")
    write_parquet(rejected, f"{out_root}/rejected")
    snapshot = write_parquet(merged, f"{out_root}/snapshot")
    return spark.read.parquet(snapshot).select("id", "full_name", "email", "status", "created_at")
