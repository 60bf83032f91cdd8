import pytest

from sieve.plans import users
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["land_raw_user_feed", "flatten_user_feed", "consolidate_users"])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, sf):
    root = f"{data_dir}/{sf}"
    assert_same(getattr(users, name)(spark, root), root, getattr(users, name.upper() + "_SQL"))


def test_merge_small_case(spark):
    # Made-up users for the test.
    target = spark.createDataFrame(
        [(1, "Ann", "a@x", None), (2, "Bob", "b@x", None), (5, None, "n@x", None), (3, "Cy", "c@x", None)],
        "id bigint, full_name string, email string, status string",
    ).selectExpr("*", "TIMESTAMP'2024-01-01 00:00:00' AS created_at")
    source = spark.createDataFrame(
        [(10, "Bob", "active"), (11, "Dee", None), (12, "Eve", "pending"), (13, "Eve", "active"), (14, "Ann", "inactive")],
        "id bigint, full_name string, status string",
    ).selectExpr("*", "TIMESTAMP'2024-02-01 00:00:00' AS created_at")
    merged, rejected = users.merge_users(target, source)
    got = sorted((r.id, r.full_name, r.email, r.status) for r in merged.collect())
    assert got == [
        (3, "Cy", "c@x", "tbd"),
        (5, None, "n@x", "tbd"),
        (6, "Ann", "a@x", "inactive"),
        (7, "Bob", "b@x", "active"),
        (8, "Dee", "unknown", "tbd"),
    ]
    assert sorted(r.id for r in rejected.collect()) == [12, 13]


def test_load_by_name_ignores_case(spark):
    df = spark.createDataFrame([(1, "X")], "ID bigint, Full_Name string")
    out = users.load_by_name(df, users.SOURCE_FIELDS)
    assert out.columns == list(users.SOURCE_FIELDS)
    r = out.first()
    assert (r.id, r.full_name, r.status) == (1, "X", None)
