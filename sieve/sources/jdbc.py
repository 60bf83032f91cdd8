"""Relational tables through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None, predicates: list[str] | None = None) -> DataFrame:
    """Read a table, one parallel read per disjoint predicate (one read when none are given)."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None, batch_size: int = 10000) -> None:
    """Append (or replace) rows in a table; each task writes its rows in batches."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode(mode).jdbc(url, table, properties=props)
