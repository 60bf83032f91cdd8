"""Search documents: shaping rows as index documents and reading exported ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def as_documents(df: DataFrame, index: str, id_col: Column, fields: list[str] | None = None) -> DataFrame:
    """Rows as (_index, _id, _source) documents; a deterministic ``_id`` makes re-loads replace."""
    fields = fields or df.columns
    return df.select(F.lit(index).alias("_index"), id_col.cast("string").alias("_id"), F.struct(*fields).alias("_source"))


def write_documents(docs: DataFrame, path: str | None = None, fmt: str = "json", options: dict | None = None) -> None:
    """Write documents with explicit nulls: JSON lines to ``path``, or a search connector ``fmt``."""
    writer = docs.write.mode("overwrite").format(fmt).option("ignoreNullFields", False).options(**(options or {}))
    writer.save(path) if path else writer.save()


def read_documents(
    spark: SparkSession, path: str | None = None, fmt: str = "json", options: dict | None = None, source: str | None = None
) -> DataFrame:
    """Every document of an index export (or connector), unwrapped from ``_source``; no cap on the count.

    ``source`` declares the fields to read, as in ``"id string, age int"``;
    without it a first pass over all documents finds them.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if source:
        reader = reader.schema(StructType().add("_source", StructType.fromDDL(source)))
    df = reader.load(path) if path else reader.load()
    return df.select("_source.*") if "_source" in df.columns else df
