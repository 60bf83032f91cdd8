"""File readers and writers with declared schemas.

Reads take an explicit ``StructType`` (inference is a full extra pass over
the data and guesses differently per file). Writes replace or append and
never write over a path that the same plan reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Stands for a missing value in staged files, where an empty text must stay one.
STAGED_NULL = "\u2400"

#: Most rows in a staged file. One task reads a whole file where texts may hold line breaks.
STAGED_ROWS = 500_000


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """UTF-8 CSV with a header; an empty field is missing, and quoted text may hold line breaks."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """One JSON object per line."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_array(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Files holding one top-level JSON array; one row per element (one task per file)."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", null: str = "") -> str:
    """CSV with a header, replacing the last copy by default.

    Text keeps its surrounding spaces, and quotes are doubled as ``read_csv`` expects.
    ``null`` is written for missing values. No file has more than ``STAGED_ROWS`` rows.
    """
    writer = df.write.mode(mode).option("header", True).option("escape", '"').option("nullValue", null)
    writer = writer.option("maxRecordsPerFile", STAGED_ROWS)
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def write_json(df: DataFrame, path: str, mode: str = "overwrite", keep_nulls: bool = False) -> str:
    """JSON lines; ``keep_nulls`` writes missing fields as explicit nulls."""
    df.write.mode(mode).option("ignoreNullFields", not keep_nulls).json(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> str:
    """Parquet, replacing the last copy by default, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Append rows to a warehouse table stored at ``path``.

    A bulk load: every task writes its own files in parallel; readers of the
    table see the new files once the job commits.
    """
    df.write.mode("append").format(fmt).save(path)
    return path


def stage_and_load(df: DataFrame, stage_path: str, table_path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Stage rows as CSV with a header, read the stage back with the target schema and append it to a table.

    The stage is the hand-off a warehouse bulk load reads; reading it back
    with the declared schema checks that every staged value fits the target
    types before anything is appended. Missing values are staged as a mark of
    their own, so that an empty text stays one. Returns the staged rows as loaded.
    """
    write_csv(df, stage_path, null=STAGED_NULL)
    reader = df.sparkSession.read.option("header", True).option("escape", '"').option("multiLine", True).option("nullValue", STAGED_NULL)
    staged = reader.option("mode", "FAILFAST").schema(schema).csv(stage_path)
    append_table(staged, table_path, fmt)
    return staged


def create_table_as(df: DataFrame, schema: StructType, name: str | None = None, path: str | None = None) -> DataFrame:
    """A typed table from a query: columns bind by position and are cast to ``schema``.

    Extra target columns the query lacks start NULL. With ``path`` the
    table is written there (replacing it); with ``name`` it is also
    registered as a temporary view. Returns the typed rows.
    """
    cols = []
    for i, field in enumerate(schema.fields):
        src = F.col(f"`{df.columns[i]}`") if i < len(df.columns) else F.lit(None)
        cols.append(src.cast(field.dataType).alias(field.name))
    typed = df.select(*cols)
    if path:
        typed.write.mode("overwrite").parquet(path)
        typed = df.sparkSession.read.parquet(path)
    if name:
        typed.createOrReplaceTempView(name)
    return typed
