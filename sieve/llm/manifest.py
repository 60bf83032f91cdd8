"""Merkle manifest of a dataset: one root hash for all rows, and for each row a witness that it is among them.

Rows of a group form a binary hash tree in their order, and the roots of the
groups form another. A row's witness lists the hashes that stand beside its
path to the root. Trees grow by appending: a subtree that waits for its
sibling holds the witnesses of its rows as far as they are known, and each
sibling that is completed extends them by one hash.

Appending runs in aligned blocks of ``2 ** LEVELS`` nodes, each in a task. The
roots of the blocks are the next nodes to append, again in blocks, so that no
task or group ever holds more than one block.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from sieve.llm.staging import Staging
from sieve.operators.ids import consecutive_ids

#: Levels of the tree in a block.
LEVELS = 12

#: In a witness, the side on which a hash stands comes before it; nothing stands beside the last node of an odd level.
LEFT, RIGHT, ALONE = "<", ">", ""


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class Appended:
    """A hash tree to which nodes are appended one by one; ``witnesses`` has a growing list for each."""

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        self.waiting: list[tuple[str, int] | None] = []  # by level: a complete subtree without sibling, and its first node

    def _joined(self, left: tuple[str, int], right: tuple[str, int]) -> tuple[str, int]:
        for witness in self.witnesses[left[1] : right[1]]:
            witness.append(RIGHT + right[0])
        for witness in self.witnesses[right[1] :]:
            witness.append(LEFT + left[0])
        return digest(left[0] + right[0]), left[1]

    def append(self, node: str) -> None:
        self.witnesses.append([])
        tree, level = (node, len(self.witnesses) - 1), 0
        while level < len(self.waiting) and (left := self.waiting[level]):
            tree, self.waiting[level] = self._joined(left, tree), None
            level += 1
        self.waiting += [None] * (level + 1 - len(self.waiting))
        self.waiting[level] = tree

    def root(self, levels: int | None = None) -> str:
        """Complete the last nodes and return the root, ``levels`` above the nodes if given; then nothing more can be appended."""
        height = (len(self.witnesses) - 1).bit_length() if levels is None else levels
        last = None
        for waiting in (self.waiting + [None] * height)[:height]:
            if last and waiting:
                last = self._joined(waiting, last)
            elif last or waiting:
                hash_, first = last or waiting
                for witness in self.witnesses[first:]:
                    witness.append(ALONE)
                last = digest(hash_), first
        return (last or self.waiting[height])[0]


def _grow(table: pa.Table) -> pa.Table:
    """Append the nodes of one block; only the first block of a tree may be its last and end below its full height."""
    table = table.sort_by("place")
    tree = Appended()
    for node in table["node"].to_pylist():
        tree.append(node)
    root = tree.root(LEVELS if table["block"][0].as_py() else None)
    columns = [table[c] for c in ("tree", "block", "place", "row")]
    return pa.table(
        [*columns, pa.array(tree.witnesses, pa.list_(pa.string())), pa.array([root] * table.num_rows)],
        names=["tree", "block", "place", "row", "witness", "root"],
    )


def witnessed(nodes: DataFrame, staging: Staging) -> DataFrame:
    """Witness and root for the nodes of many trees: ``nodes`` has tree, place (from 0), node (its hash) and row (kept)."""
    schema = StructType().add("tree", "string").add("block", "long").add("place", "long").add("row", nodes.schema["row"].dataType)
    schema = schema.add("witness", ArrayType(StringType())).add("root", "string")
    # dealt by both, as the rows of a large tree may come dealt by tree alone
    blocks = nodes.withColumn("block", F.shiftright("place", LEVELS)).repartition("tree", "block").groupBy("tree", "block")
    grown = staging.keep(blocks.applyInArrow(_grow, schema))
    if grown.where("block > 0").isEmpty():
        return grown.drop("block")
    first = F.col("place") == F.shiftleft("block", LEVELS)
    above = witnessed(grown.where(first).select("tree", F.col("block").alias("place"), F.col("root").alias("node"), F.lit(None).cast("int").alias("row")), staging)
    above = above.select("tree", F.col("place").alias("block"), F.col("witness").alias("more"), F.col("root").alias("top"))
    return grown.join(above, ["tree", "block"]).select("tree", "place", "row", F.concat("witness", "more").alias("witness"), F.col("top").alias("root"))


def leaf(*values: str | Column) -> Column:
    """Hash of a row's values: each as its size in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf and its witness lead to; another one than the manifest's if the row was altered."""

    def step(below: Column, beside: Column) -> Column:
        hash_ = F.substring(beside, 2, 64)
        return F.sha2(F.when(F.startswith(beside, F.lit(LEFT)), F.concat(hash_, below)).otherwise(F.concat(below, hash_)), 256)

    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf, step)


def siblings(witness: Column | str) -> Column:
    """The hashes of a witness without their sides, joined from the leaf's level to the root's."""
    return F.array_join(F.transform(witness, lambda beside: F.substring(beside, 2, 64)), "")


def manifest(leaves: DataFrame, group: str = "lang", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Add ``witness``, ``subroot`` (of the row's group) and ``root`` (of all rows) to a table of leaves.

    Rows of a group follow ``order``, groups their text's bytes, nulls first in
    both. Rows that are equal in ``order`` follow their leaf; repeated rows are leaves
    of their own. A tree of one leaf is that leaf. An empty table gives an
    empty one. Columns that already have one of the three names are replaced.

    Only what ``leaves`` holds is moved: select the columns to keep, with the
    hash in place of long texts.
    """
    staging = Staging(leaves.sparkSession, "manifest")
    kept = [c for c in leaves.columns if c not in ("witness", "subroot", "root")]
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("order"), F.col(leaf).alias("node"),
        F.monotonically_increasing_id().alias("given"), F.struct(*kept).alias("row"),
    )
    numbered = consecutive_ids(rows, [F.col("tree"), F.col("order"), F.col("node"), F.col("given")], "number", start=0)
    firsts = numbered.groupBy("tree").agg(F.min("number").alias("first"))
    placed = numbered.join(firsts, "tree").select("tree", (F.col("number") - F.col("first")).alias("place"), "node", "row")
    low = witnessed(placed, staging)
    groups = low.where("place = 0").select(F.col("tree").alias("row"), F.col("root").alias("node"))
    groups = consecutive_ids(groups, [F.col("row")], "place", start=0).select(F.lit("").alias("tree"), "place", "node", "row")
    high = witnessed(groups, staging).select(F.col("row").alias("tree"), F.col("witness").alias("more"), F.col("root").alias("top"))
    return low.join(high, "tree").select(
        *(F.col("row")[c].alias(c) for c in kept), F.concat("witness", "more").alias("witness"), F.col("root").alias("subroot"), F.col("top").alias("root")
    )
