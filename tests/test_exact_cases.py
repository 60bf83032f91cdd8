"""Small made-up inputs whose results are worked out by hand."""

from pyspark.sql import functions as F

from sieve.functions.text import is_json
from sieve.plans import climate, esg, register, users


def test_user_files_are_read_whole_or_not_at_all(spark):
    # Made-up user files.
    rows = [
        ("a", '[{"id": 7, "name": "N", "name": "N", "created_at": "2024-01-02T03:04:05Z"}, {"id": 8}]'),
        ("b", '[{"id": 1}] junk'), ("c", '{"id": 2}'), ("d", None), ("e", "[]"),
    ]
    files = spark.createDataFrame(rows, "file_name string, payload string")
    assert sorted((r.file_name, r.position, r.id, r.name) for r in users.flatten(files).collect()) == [
        ("a", 0, 7, "N"), ("a", 1, 8, None),
    ]
    raw = {r.file_name: (r.valid, r.records) for r in users.land_raw(files).collect()}
    assert raw == {"a": (True, 2), "b": (False, None), "c": (True, None), "d": (False, None), "e": (True, 0)}


def test_later_offences_weigh_more(spark, sf001, scratch):
    one = register.register(spark, sf001).where("name <> 'n.a' and date_of_birth like '____-__-__'").limit(1)
    starts = [f"1900-01-{day:02}" for day in range(1, 10)]
    days = spark.createDataFrame([(s,) for s in starts], "s string")
    many = one.crossJoin(days).withColumn("sentence_begins", F.col("s")).withColumn("record_session", F.col("s")).drop("s")
    many.withColumn("place_of_birth", F.lit("X")).write.parquet(f"{scratch}/captives.parquet")
    risk = {r.record_session: r.risk_score for r in register.crime_severity_classes(spark, scratch).collect()}
    ordered = [risk[s] for s in starts]
    assert ordered == sorted(ordered) and len(set(ordered)) == 9 and max(ordered) < 1


def test_second_load_returns_its_own_rows(spark, sf001, scratch):
    first = climate.load_time_series(spark, sf001, stage_root=scratch).count()
    assert climate.load_time_series(spark, sf001, stage_root=scratch).count() == first
    assert spark.read.parquet(f"{scratch}/warehouse/time_series").count() == 2 * first


def test_report_sections_restate_their_jobs(spark, sf001, scratch):
    rows = esg.esg_report_sections(spark, sf001, out_root=scratch)
    counts = {(r.section, r.report): r["count"] for r in rows.groupBy("section", "report").count().collect()}
    for section, jobs in esg.REPORT_SECTIONS.items():
        for job, _, _ in jobs:
            assert counts.get((section, job.__name__), 0) == job(spark, sf001).count()
    assert spark.read.parquet(f"{scratch}/compliance").where("section <> 'compliance'").isEmpty()


def test_json_is_judged_strictly(spark):
    # made-up texts, some of them deliberately malformed
    good = ['{"a": 1, "a": 2}', "[]", '[{"id": 5}]', '"x"', " 7 ", '"a\\nb"', "null"]
    bad = ["{'a': 1}", "[{'id': 5}]", '"a\nb"', '[{"a": 1', '{"a": 1} x', "1,2", "", "]["]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_json("t").alias("ok")).collect()
    assert {r.t for r in rows if r.ok} == set(good)


def test_staged_and_written_csv_keep_every_text(spark, scratch):
    from sieve.sources import read_csv, stage_and_load, write_csv

    texts = ["", None, "l1\nl2", " x ", 'a "b", c', "\\N", "null"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    loaded = stage_and_load(table, f"{scratch}/stage", f"{scratch}/table", table.schema)
    assert [r.text for r in loaded.sort("id").collect()] == texts
    back = read_csv(spark, write_csv(table, f"{scratch}/csv"), table.schema).sort("id").collect()
    assert [r.text for r in back] == [t or None for t in texts]


def test_no_task_reads_a_large_staged_file(spark, scratch, monkeypatch):
    from sieve.sources import files

    monkeypatch.setattr(files, "STAGED_ROWS", 100)
    table = spark.range(1000).selectExpr("id", "concat('line', char(10), id) as text").coalesce(1)
    loaded = files.stage_and_load(table, f"{scratch}/split", f"{scratch}/split_table", table.schema)
    assert len(loaded.inputFiles()) == 10
    assert sorted(map(tuple, loaded.collect())) == [(k, f"line\n{k}") for k in range(1000)]
