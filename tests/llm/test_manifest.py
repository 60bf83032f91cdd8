"""Manifests against a tree built level by level, for trees of many shapes and with odd rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sieve.llm import manifest as merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def level_by_level(nodes):
    """Root, and for each node its siblings with their side."""
    beside, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for own in pair:
                other = [(">" if k > own else "<") + nodes[k] for k in pair if k != own]
                for node in below[own]:
                    beside[node] += other or [""]
        nodes, below = [digest("".join(nodes[k] for k in pair)) for pair in pairs], [sum((below[k] for k in pair), []) for pair in pairs]
    return nodes[0], beside


@pytest.mark.parametrize("count", [1, 2, 3, 5, 8, 13, 16, 31])
def test_appended_nodes_give_the_tree(count):
    tree = merkle.Appended()
    nodes = [digest(str(i)) for i in range(count)]
    for node in nodes:
        tree.append(node)
    assert (tree.root(), tree.witnesses) == level_by_level(nodes)


def test_manifest_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 2)
    texts = [(i, ["en", "de", None, "é", ""][i * i % 5], None if i % 9 == 0 else f"té{i}" * (i % 4), "r", "w") for i in range(90)]
    texts += [(None, "en", "no id", "r", "w"), (200, "zz", "alone", "r", "w"), (7, "de", "same id", "r", "w"), texts[5], (300, "en", "long " * 100_000, "r", "w")]
    table = spark.createDataFrame(texts, "doc_id long, lang string, text string, root string, witness string").repartition(5)
    leaves = table.select("doc_id", "lang", "root", merkle.leaf("doc_id", "lang", "text").alias("leaf"), F.lit(1).alias("tree"))
    got = merkle.manifest(leaves).withColumn("folded", merkle.folded("leaf", "witness")).withColumn("beside", merkle.siblings("witness"))
    groups = {}
    for i, lang, text, *_ in texts:
        groups.setdefault(lang, []).append((i is not None, i or 0, leaf(i, lang, text)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [level_by_level([row[2] for row in sorted(groups[g])]) for g in order]
    root, above = level_by_level([t[0] for t in trees])
    want = []
    for g, (subroot, beside), more in zip(order, trees, above):
        want += [(row[2], [*own, *more], subroot) for row, own in zip(sorted(groups[g]), beside)]
    rows = got.collect()
    assert sorted((r.leaf, r.witness, r.subroot) for r in rows) == sorted(want)
    assert all(r.root == r.folded == root for r in rows)
    assert all(r.beside == "".join(w[1:] for w in r.witness) for r in rows)
    assert got.columns == ["doc_id", "lang", "leaf", "tree", "witness", "subroot", "root", "folded", "beside"]
    assert merkle.manifest(leaves.limit(0)).count() == 0


def test_altered_row_is_found(spark):
    leaves = spark.createDataFrame([(i, "en", digest(str(i))) for i in range(9)], "doc_id long, lang string, leaf string")
    other = merkle.manifest(leaves).withColumn("leaf", F.when(F.col("doc_id") == 4, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    assert [r.doc_id for r in other.where(merkle.folded("leaf", "witness") != F.col("root")).collect()] == [4]
