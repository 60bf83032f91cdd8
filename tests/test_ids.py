from pyspark.sql import functions as F

from sieve.operators.ids import consecutive_ids
from sieve.operators.sequence import consecutive_pairs


def test_ids_dense_and_ordered_with_a_hot_key(spark):
    # A third of the rows share one key; ties are broken by the second column.
    df = spark.range(0, 30000, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("k"),
        F.col("id").alias("t"),
    )
    out = consecutive_ids(df, [F.col("k").asc(), F.col("t").asc()], name="n", start=5).collect()
    rows = sorted(out, key=lambda r: r.n)
    assert [r.n for r in rows] == list(range(5, 5 + 30000))
    keys = [(r.k, r.t) for r in rows]
    assert keys == sorted(keys)


def test_pairs_follow_order_within_key(spark):
    df = spark.range(0, 5000, numPartitions=8).select(
        F.when(F.col("id") % 2 == 0, F.lit("a")).otherwise(F.lit("b")).alias("k"), F.col("id").alias("t"), (F.col("id") % 5).alias("v")
    )
    pairs = consecutive_pairs(df, ["k"], ["t"], ["t", "v"]).collect()
    assert len(pairs) == 5000 - 2
    assert all(p.next_t == p.prev_t + 2 for p in pairs)
