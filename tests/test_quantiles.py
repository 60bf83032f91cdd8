import numpy as np
import pytest
from pyspark.sql import functions as F

from sieve.operators.quantiles import exact_quantiles

QS = [0.0, 0.25, 0.5, 0.75, 1.0]


def _numpy(values):
    return [float(np.quantile(np.array(values, dtype=float), q, method="linear")) for q in QS]


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 57), (None, 10)]:
        for x in rng.integers(0, 20, size=n):
            rows.append((g, float(x), float(x) * 1.5 if x % 3 else None))
    rows.append(("c", float("nan"), None))
    df = spark.createDataFrame(rows, "g string, x double, y double").repartition(5)
    got = {(r.g, r.column_name): r.q for r in exact_quantiles(df, ["x", "y"], QS, by=["g"]).collect()}
    for (g, col), q in got.items():
        vals = [r[1 if col == "x" else 2] for r in rows if r[0] == g and r[1 if col == "x" else 2] is not None]
        vals = [v for v in vals if v == v]
        assert q == pytest.approx(_numpy(vals))
    expected_groups = {(g, "x") for g, _, _ in rows} | {(g, "y") for g, _, y in rows if y is not None}
    assert set(got) == expected_groups


def test_hot_value_and_single_group(spark):
    # One value holds most rows; every position must still be placed.
    df = spark.range(0, 5000).select((F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(F.lit(3))).cast("double").alias("x"))
    vals = [r.x for r in df.collect()]
    got = exact_quantiles(df, ["x"], QS).first().q
    assert got == pytest.approx(_numpy(vals))


def test_many_partitions(spark):
    df = spark.range(0, 200000, numPartitions=16).select(
        (F.col("id") % 3).cast("string").alias("g"), ((F.col("id") * 7919) % 10007).cast("double").alias("x")
    )
    a = {(r.g, r.column_name): r.q for r in exact_quantiles(df, ["x"], QS, by=["g"]).collect()}
    values = {}
    for r in df.collect():
        values.setdefault((r.g, "x"), []).append(r.x)
    assert a.keys() == values.keys()
    for k in a:
        assert a[k] == pytest.approx(_numpy(values[k]))
