from sieve.plans import register
from tests.oracle import rows, spark_rows


def _same(a, b):
    assert rows(spark_rows(a)) == rows(spark_rows(b))


def test_register_volumes_exactly_once(spark, sf001, scratch):
    got = register.ingest_register_volumes(spark, sf001, work=scratch)
    src = register.register(spark, sf001)
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0
    again = register.ingest_register_volumes(spark, sf001, work=scratch)
    assert again.count() == src.count()


def test_clean_register_table(spark, sf001, scratch):
    out = register.clean_register_table(spark, sf001, out_root=scratch)
    n = register.register(spark, sf001).count()
    assert out.count() == n
    clean = spark.read.parquet(scratch + "/captives_clean").count()
    held = spark.read.parquet(scratch + "/captives_quarantine").count()
    assert clean + held == n


def test_register_volumes_arriving_files_and_restart(spark, sf001, scratch):
    src = register.register(spark, sf001)
    first, second = src.randomSplit([0.5, 0.5], seed=3)
    table = scratch + "/root/captives.parquet"
    first.write.parquet(table)
    got = register.ingest_register_volumes(spark, scratch + "/root", work=scratch + "/w")
    assert got.count() == first.count()
    second.write.mode("append").parquet(table)  # a new volume arrives
    got = register.ingest_register_volumes(spark, scratch + "/root", work=scratch + "/w")
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0
