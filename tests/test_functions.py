import pytest
from pyspark.sql import functions as F

from sieve.functions import parse_timestamp, round_half_even, whole_number, year_prefix_difference


@pytest.mark.parametrize(
    "fmt,values",
    [
        ("yyyy-MM-dd HH:mm:ss", ["2024-01-01 10:00:00", "2023-02-30 10:00:00", "2024/01/01 10:00", "", "n/a", "2024-02-29 23:59:59",
                                 "2023-01-01 24:00:00", " 2024-01-01 10:00:00", "2024-01-01T10:00:00", "2024-01-01 10:00"]),
        ("yyyy-MM-dd'T'HH:mm", ["2024-01-01T00:00", "2024-01-01T24:00", "2024-01-01 00:00", "2024-01-01T00:00:00", "2024-1-01T00:00"]),
    ],
)
def test_fast_parse_equals_formatter(spark, fmt, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "s string")
    rows = df.select(parse_timestamp("s", fmt).alias("a"), F.try_to_timestamp("s", F.lit(fmt)).alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.5,), (-0.125,)], "x double")
    got = [r.r for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [0.12, 1.01, 2.5, -0.12]


def test_whole_number_and_prefixes(spark):
    df = spark.createDataFrame([(" 12 ", "1937/1", "1900-01-01"), ("2.0", "1937/2", "n.a"), ("-1", "x", "1900"), ("n.a", "1937", " 1912.5.1")], "t string, id string, b string")
    got = df.select(whole_number("t").alias("w"), year_prefix_difference("id", "b").alias("a")).collect()
    assert [r.w for r in got] == [12, None, -1, None]
    assert [r.a for r in got] == [37, 0, 0, 1746]


def test_lenient_dates_equal_formatter_on_register(spark, data_dir):
    from sieve.functions.dates import parse_date_lenient, parse_date_with_formatter

    for sf in ["sf0.01", "odd"]:
        df = spark.read.parquet(f"{data_dir}/{sf}/captives.parquet")
        texts = df.select(F.explode(F.array("date_of_birth", "sentence_begins", "sentence_expires")).alias("s"))
        # Made-up edge cases for the test.
        extra = spark.createDataFrame(
            [("29.2.1900",), ("29.02.1904",), ("1.13.1900",), ("00.01.1900",), ("1900-02-29",), ("1904.02.29",), ("123.1.1900",), ("1.1.19000",)], "s string"
        )
        texts = texts.unionByName(extra)
        diff = texts.where(~parse_date_lenient("s").eqNullSafe(parse_date_with_formatter("s")))
        assert diff.count() == 0, diff.limit(5).collect()


def test_filters_state_missing_behaviour(spark):
    from sieve.operators.filters import filter_in, filter_missing, filter_range, null_outside

    df = spark.createDataFrame([(1, "a"), (6, None), (10, "b"), (None, "c")], "x int, s string")
    assert [r.x for r in filter_range(df, "x", 1, 10).collect()] == [6]
    assert sorted(r.s or "-" for r in filter_in(df, "s", ["a"], negate=True).collect()) == ["-", "b", "c"]
    assert filter_missing(df, ["x", "s"], "any").count() == 2
    assert filter_missing(df, ["x", "s"], "all").count() == 0
    assert [r.v for r in df.select(null_outside("x", 1, 10).alias("v")).collect()] == [None, 6, None, None]


def test_stage_and_create_table(spark, scratch):
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

    from sieve.sources import create_table_as, stage_and_load

    schema = StructType([StructField("a", LongType()), StructField("b", StringType()), StructField("c", DoubleType())])
    df = spark.createDataFrame([(1, "x"), (2, None)], "p int, q string")
    t = create_table_as(df, schema, name="made_up_table")
    assert t.columns == ["a", "b", "c"] and t.where("c IS NULL").count() == 2
    loaded = stage_and_load(t, scratch + "/stage", scratch + "/table", schema)
    assert sorted(tuple(r) for r in loaded.collect()) == [(1, "x", None), (2, None, None)]
    assert spark.read.parquet(scratch + "/table").count() == 2


def test_text_edges(spark):
    from sieve.functions import is_digits, null_sentinels, strip

    # Made-up values for the test: tabs and newlines around text, unicode digits, placeholders.
    df = spark.createDataFrame([("\t x \n",), ("٣",), ("12",), (" n.a. ",), ("n.a",), ("N.A",), ("",), (None,)], "s string")
    rows = df.select(strip("s").alias("t"), is_digits("s").alias("d"), null_sentinels("s").alias("n")).collect()
    assert [r.t for r in rows] == ["x", "٣", "12", "n.a.", "n.a", "N.A", "", None]
    assert [r.d for r in rows] == [False, True, True, False, False, False, False, False]
    assert [r.n for r in rows] == ["\t x \n", "٣", "12", None, None, "N.A", "", None]
