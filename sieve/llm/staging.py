"""Intermediate tables in the session's shared folder.

Jobs that use a result more than once write it as Parquet under
``spark.checkpoint.dir`` and read it back: every executor can reach it, and
the loss of one costs only the tasks that it was running.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.session import work_root


class Staging:
    """Writes intermediate tables of one job, and can delete those that it wrote."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
        self.count = 0
        self.paths: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new folder and return it as read from there."""
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(out)] = path
        return out

    def drop(self, kept: DataFrame) -> None:
        """Delete a table that ``keep`` returned, once nothing reads it any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(kept)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def key_filter(keys: DataFrame, bits: int = 26) -> np.ndarray:
    """A bitmap of 2 ** ``bits`` slots with the slot of every key set.

    ``keys`` has one column of long hashes. The bitmap has the same size for
    any number of keys, so it may be sent to every task. A key that is absent
    may find its slot taken: callers check what passes with a join.
    """
    slot = F.col(keys.columns[0]).bitwiseAND(F.lit((1 << bits) - 1))
    words = (
        keys.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("set"))
        .toArrow()
    )
    out = np.zeros(1 << (bits - 6), np.int64)
    out[words["word"].to_numpy()] = words["set"].to_numpy()
    return out.view(np.uint64)


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``keys`` have their slot in the bitmap of ``key_filter`` set."""
    slot = keys & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def with_marked(df: DataFrame, column: str, keys: DataFrame, bits: int = 22) -> DataFrame:
    """The rows of ``df`` whose long ``column`` may be among ``keys``, with DataFrame functions only.

    The same idea as ``key_filter``: a bitmap of 2 ** ``bits`` slots, here an
    array in a one-row table that is joined to every row. Its size doesn't
    depend on the number of keys.
    """
    slot = lambda c: F.xxhash64(c).bitwiseAND(F.lit((1 << bits) - 1))
    word = lambda c: F.shiftright(slot(c), 6)
    bit = lambda c: slot(c).bitwiseAND(F.lit(63)).cast("int")
    key = keys.columns[0]
    set_ = keys.groupBy(word(key).alias("id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(key))).alias("set"))
    words = df.sparkSession.range(1 << (bits - 6)).join(set_, "id", "left")
    words = words.select(F.struct("id", F.coalesce("set", F.lit(0).cast("long")).alias("set")).alias("word"))
    bitmap = words.agg(F.array_sort(F.collect_list("word"))["set"].alias("_bitmap"))
    taken = F.call_function("shiftrightunsigned", F.col("_bitmap")[word(column).cast("int")], bit(column))
    return df.join(F.broadcast(bitmap), taken.bitwiseAND(F.lit(1)) == 1).drop("_bitmap")
