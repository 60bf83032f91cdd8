"""Dense, consecutive numbering in a global order without a single-partition window.

A window ``row_number() OVER (ORDER BY ...)`` without ``PARTITION BY`` moves
every row into one task. Instead the rows are range-partitioned and sorted
(one shuffle), frozen with a reliable checkpoint so partition contents are
stable, counted per partition (one row per partition), and numbered as
partition offset + position within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.session import work_root


def consecutive_ids(df: DataFrame, order: list[Column], name: str = "id", start=1) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order``, which must be a total order.

    ``start`` is an int or a one-row, one-column DataFrame holding it (for
    example "largest existing id + 1"), joined as a broadcast.
    """
    spark = df.sparkSession
    work_root(spark)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    tagged = ranged.withColumn("_pid", pid).withColumn("_local", local)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_pid")
        .agg(F.count("*").alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_pid", "_offset")
    )
    out = tagged.join(F.broadcast(offsets), "_pid")
    if isinstance(start, DataFrame):
        first = start.select(F.col(start.columns[0]).cast("long").alias("_start"))
        out = out.crossJoin(F.broadcast(first))
        base = F.col("_start")
    else:
        base = F.lit(int(start))
    out = out.withColumn(name, (base + F.col("_offset") + F.col("_local")).cast("long"))
    return out.drop("_pid", "_local", "_offset", "_start")


def global_position(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position of each row in ``order`` (ties must be broken by ``order``)."""
    return consecutive_ids(df, order, name=name, start=1).withColumn(name, F.col(name).cast("int"))
