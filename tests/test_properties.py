"""Property tests on small generated frames."""

import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from sieve.operators.aggregate import share_of_group
from sieve.operators.impute import impute_mean
from sieve.plans.users import merge_users

SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.explicit, Phase.reuse, Phase.generate]
)

# Made-up names for the test, with case and space variants and a missing one.
names = st.sampled_from(["Ann", "Bob", "Cy", "Dee", "ann", " Bob", None])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=12))
def test_mean_fill_keeps_present_values(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r.i: r.x for r in impute_mean(df, ["x"]).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is not None:
            assert got[i] == v
        elif present:
            assert math.isclose(got[i], sum(present) / len(present), rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert got[i] is None


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 50)), min_size=1, max_size=10, unique_by=lambda t: t))
def test_shares_sum_to_one(spark, counts):
    df = spark.createDataFrame(counts, "g string, n long").groupBy("g", "n").count().drop("count")
    out = share_of_group(df, ["g"], "n").groupBy("g").sum("rate").collect()
    assert all(math.isclose(r["sum(rate)"], 1.0, rel_tol=1e-9) for r in out)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(1, 50), names), min_size=0, max_size=8, unique_by=lambda t: t[0]),
    st.lists(st.tuples(st.integers(100, 150), names, st.sampled_from(["active", "inactive", None])), min_size=0, max_size=8),
)
def test_upsert_keeps_every_key(spark, target, source):
    t = spark.createDataFrame([(i, n, "e", None) for i, n in target], "id bigint, full_name string, email string, status string")
    t = t.selectExpr("*", "TIMESTAMP'2024-01-01 00:00:00' AS created_at")
    s = spark.createDataFrame(source, "id bigint, full_name string, status string").selectExpr("*", "TIMESTAMP'2024-02-01 00:00:00' AS created_at")
    merged, rejected = merge_users(t, s)
    rows = merged.collect()
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))
    src_counts = {}
    for _, n, _ in source:
        src_counts[n] = src_counts.get(n, 0) + 1
    accepted = {n for n, c in src_counts.items() if c == 1 and n is not None}
    target_names = [n for _, n in target]
    inserted = {n for n in accepted if n not in target_names}
    assert len(rows) == len(target) + len(inserted)
    assert rejected.count() == sum(c for n, c in src_counts.items() if c > 1 or n is None)
    assert all(r.status is not None for r in rows)
    if target:
        top = max(i for i, _ in target)
        renumbered = [r.id for r in rows if r.full_name in accepted]
        assert sorted(renumbered) == list(range(top + 1, top + 1 + len(renumbered)))
