"""Named Parquet tables under a root folder: ``{root}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """The Parquet path of one named table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_pattern(root: str, name: str) -> str:
    """A glob naming exactly one table, whether it is one file or a folder of parts.

    Spark's file stream source lists a folder or a pattern, not a lone file,
    so streaming jobs read a table through this pattern.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str, columns=None, schema=None) -> DataFrame:
    """Read one table; ``columns`` prunes the scan to what the job needs.

    ``schema`` declares the table's columns and types instead of taking
    them from the files.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
