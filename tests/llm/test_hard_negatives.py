"""Mined negatives against a plain search over all pairs, with odd rows, ties and several blocks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sieve.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, id string, block int"


def plain_search(rows, every=10, positives=5, negatives=10):
    vectors = {i: (label, [int(np.floor(256 * float(np.float32(v)))) for v in x]) for i, x, label in rows}
    score = lambda a, b: sum(x * y for x, y in zip(vectors[a][1], vectors[b][1]))
    out = []
    for a in sorted(vectors):
        if a % every:
            continue
        order = sorted((i for i in vectors if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in order if vectors[i][0] == vectors[a][0]][:positives]:
            near = [i for i in order if vectors[i][0] != vectors[a][0] and 30 * score(a, p) <= 100 * score(a, i) <= 90 * score(a, p)]
            out += [(a, p, k + 1, i, score(a, p), score(a, i)) for k, i in enumerate(near[:negatives])]
    return out


@pytest.mark.parametrize("block", [40, 4096])
def test_negatives_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK", block)
    monkeypatch.setattr(mining, "PART", 7)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.6).tolist(), i % 5) for i in range(260)]
    rows += [(300 + i, rows[0][1], i % 2) for i in range(30)]  # copies: ties
    rows += [(340, [50.0] * 8, 1), (350, [0.0] * 8, 2), (360, rows[3][1][:5], 3)]  # long, zero and short vectors
    # made up for the test: rows that take no part, and repeated ones
    odd = [(400, None, 1), (410, [1.0] * 8, None), (None, [1.0] * 8, 1), (420, [float("nan")] * 8, 1), (430, [float("inf")] * 8, 1), (440, [None] * 8, 1), (450, [], 1), (460, [1e30] * 8, 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd + rows[:20]], SCHEMA)
    got = mining.hard_negatives(table, anchor=F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(plain_search(rows))


def test_empty_table_and_no_anchor(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1, "x", 1)], SCHEMA)
    assert mining.hard_negatives(table, anchor=F.col("vec_id") == 7).count() == 0
    assert mining.hard_negatives(table.limit(0), anchor=F.lit(True)).count() == 0


def test_ranges_leave_out_vectors_but_no_match():
    rng = np.random.default_rng(7)
    x = (rng.normal(size=(2000, 4)) * 100).astype(np.int64)
    bucket = mining.Bucket(np.arange(2000), np.zeros(2000), x)
    for anchor in x[:50]:
        scores = x @ anchor
        least = float(np.sort(scores)[-20])
        rows = bucket.candidates(anchor, least)
        assert set(np.flatnonzero(scores >= least)) <= set(rows)
        assert least <= 0 or len(rows) < 1500
