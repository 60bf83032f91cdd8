"""Similarity join of documents on the Jaccard index of their word n-grams.

1. MinHash signatures are cut into bands. Band and row counts follow from the
   wanted recall at the threshold. Each document is linked with the first one in
   its band buckets, so a bucket gives as many rows as it has members.
2. Connected buckets form neighbourhoods that hold every pair worth checking.
   In them, documents with equal n-gram sets form a class; one speaks for all.
3. A neighbourhood's classes are cut into blocks of bounded size, and each pair
   of blocks is one piece of work that compares full n-gram sets.

Pairs are counted where they are compared and never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.bytetext import U, lists, mix, ngrams, signed, text_runs, words_of
from sieve.llm.components import components
from sieve.llm.staging import Staging, key_filter, passes

#: N-grams and classes that one block of a neighbourhood holds, about.
BLOCK_GRAMS, BLOCK_CLASSES = 200_000, 500


def bands_for(threshold: float, recall: float, rows: int = 5) -> int:
    """Bands of ``rows`` hashes so that a pair at the threshold shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def _gram_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of documents: first row, the hashes of their n-grams, and where each document's start.

    A text with fewer than n words, but some, has one n-gram: all its words.
    """
    for texts in text_runs(column):
        words = words_of(texts)
        counts = np.diff(words.first)
        last = np.repeat(words.first[1:], counts) - n
        grams = np.zeros(len(words.hash), U)
        whole = ngrams(words.hash, n)
        grams[: len(whole)] = whole
        keep = np.arange(len(grams)) <= last
        for row in np.flatnonzero((counts > 0) & (counts < n)):
            first = words.first[row]
            keep[first] = True
            grams[first] = ngrams(words.hash[first : words.first[row + 1]], int(counts[row]))[0]
        yield texts.first, grams[keep], np.concatenate([[0], np.cumsum(keep)])[words.first]


def _signatures(n: int, bands: int, rows: int):
    factors = mix(np.arange(1, bands * rows + 1, dtype=U)) | U(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, grams, ends in _gram_sets(batch.column("text"), n):
                count = len(ends) - 1
                sizes = np.zeros(count, np.int64)
                marks = np.zeros((2, count), U)
                for row in np.flatnonzero(np.diff(ends)):
                    own = np.unique(grams[ends[row] : ends[row + 1]])
                    sizes[row] = len(own)
                    marks[:, row] = own.sum(dtype=U), mix(own).sum(dtype=U)
                full = np.flatnonzero(sizes)
                keys = np.zeros((len(full), bands), U)
                if len(full):
                    for k, factor in enumerate(factors):
                        least = np.minimum.reduceat(grams * factor, ends[full])
                        keys[:, k // rows] = mix(keys[:, k // rows] + (least >> U(8)) + U(k))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(first, count) for c in ("id", "key")),
                        pa.array(sizes),
                        pa.array(signed(marks[0])),
                        pa.array(signed(marks[1])),
                        lists(signed(keys.ravel()), (sizes > 0) * bands, pa.int64()),
                    ],
                    ["id", "key", "grams", "mark_a", "mark_b", "bands"],
                )

    return run


def _with_keys(bitmap: Broadcast):
    """Leave out the rows whose key is surely not among those of the bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(bitmap.value, batch.column("key").to_numpy().view(U))))

    return run


def _shared_grams(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set shares with each of the others, by products of 0/1 matrices."""
    values = np.concatenate([*sets, *others])
    owner = np.repeat(np.arange(len(sets) + len(others)), [len(x) for x in [*sets, *others]])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    group = np.concatenate([[0], np.cumsum(values[1:] != values[:-1])])
    common = np.bincount(group) > 1
    keep = common[group]
    column, owner = (np.cumsum(common) - 1)[group[keep]], owner[keep]
    out = np.zeros((len(sets), len(others)), np.float32)
    width = 2048
    for low in range(0, int(common.sum()), width):
        at = slice(*np.searchsorted(column, [low, low + width]))
        table = np.zeros((len(sets) + len(others), width), np.float32)
        table[owner[at], column[at] - low] = 1
        out += table[: len(sets)] @ table[len(sets) :].T
    return out


def _compare_blocks(n: int, threshold: float):
    """Link counts of the classes of two blocks, and a star of links for each connected part."""

    def run(table: pa.Table) -> pa.Table:
        rows, where = np.unique(table["row"].to_numpy(), return_index=True)
        table = table.take(where)
        block, copies = table["block"].to_numpy(), table["copies"].to_numpy()
        column = table["text"].combine_chunks()
        sets = [np.unique(g[e[i] : e[i + 1]]) for _, g, e in _gram_sets(column, n) for i in range(len(e) - 1)]
        left = np.flatnonzero(block == table["low"][0].as_py())
        right = np.flatnonzero(block == table["high"][0].as_py())
        links = np.zeros(len(rows), np.int64)
        root = np.arange(len(rows))
        if len(left) and len(right):
            shared = _shared_grams([sets[i] for i in left], [sets[i] for i in right])
            sizes = np.array([len(x) for x in sets], np.float32)
            near = shared >= threshold * (sizes[left][:, None] + sizes[right][None, :] - shared) - 1e-3
            near &= left[:, None] != right[None, :]
            links[left] += near @ copies[right]
            if table["low"][0].as_py() != table["high"][0].as_py():
                links[right] += near.T @ copies[left]
            while True:  # each takes the least root among its neighbours until nothing changes
                best = root.copy()
                far = len(rows)
                best[left] = np.minimum(best[left], np.where(near, root[right][None, :], far).min(axis=1))
                best[right] = np.minimum(best[right], np.where(near, root[left][:, None], far).min(axis=0))
                best = np.minimum(best, best[best])
                if (best == root).all():
                    break
                root = best
        own = links > 0
        return pa.table({"row": rows[own], "links": links[own], "root": rows[root[own]]})

    return run


def ngram_links(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9995,
) -> DataFrame:
    """One row per document: its class, its number of links and its connected component.

    Two documents are linked if the Jaccard index of their sets of ``n``-word
    shingles is at least ``threshold``; one at the threshold is found with
    probability ``recall``, a closer one with a higher. Words are runs of ASCII
    letters, digits and all characters outside ASCII, with A-Z lower-cased. A
    text of fewer than ``n`` words has one shingle. Null texts and texts
    without words link with nothing. Repeated rows count as documents of their
    own; null ids stay null; other columns are ignored.

    Returns ``id``, ``key`` (hash of id and text), ``row`` (a number per input
    row), ``class_row`` (first row with the same set), ``n_links`` and
    ``component_row`` (first row reachable over links, itself included).
    """
    staging = Staging(documents.sparkSession, "ngram-links")
    rows = 5
    bands = bands_for(threshold, recall, rows)
    kind = documents.schema[doc_id].dataType.simpleString()
    source = documents.select(
        F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("key"), F.col(text).alias("text")
    )
    signed_rows = staging.keep(
        source.mapInArrow(
            _signatures(n, bands, rows),
            f"id {kind}, key long, grams long, mark_a long, mark_b long, bands array<long>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    buckets = signed_rows.select("row", F.posexplode("bands").alias("band", "bucket"))
    hubs = buckets.groupBy("band", "bucket").agg(F.min("row").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = components(buckets.join(hubs, ["band", "bucket"]).select("row", "hub"), staging)
    same_set = ["component", "grams", "mark_a", "mark_b"]
    members = staging.keep(
        near.withColumnRenamed("id", "row").join(signed_rows.select("row", "key", *same_set[1:]), "row")
    )
    classes = members.groupBy(*same_set).agg(
        F.count("*").alias("copies"), F.min("row").alias("class_row"), F.min_by("key", "row").alias("key")
    )
    classes = staging.keep(classes)
    blocks = F.ceil(F.greatest(F.sum("grams") / BLOCK_GRAMS, F.count("*") / BLOCK_CLASSES)).cast("int")
    sizes = classes.groupBy("component").agg(blocks.alias("blocks"), F.count("*").alias("n")).where("n > 1")
    compared = classes.join(sizes, "component").select(
        F.col("class_row").alias("row"), "key", "copies", "component", "blocks",
        F.pmod(F.xxhash64("class_row"), "blocks").cast("int").alias("block"),
    )
    bitmap = documents.sparkSession.sparkContext.broadcast(key_filter(compared.select("key")))
    texts = source.select("key", "text").mapInArrow(_with_keys(bitmap), "key long, text string")
    work = (
        compared.join(texts, "key")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("component", "low", "high", "row", "copies", "block", "text")
    )
    found = staging.keep(
        work.groupBy("component", "low", "high").applyInArrow(
            _compare_blocks(n, threshold), "row long, links long, root long"
        )
    )
    links = found.groupBy(F.col("row").alias("class_row")).agg(F.sum("links").alias("links"))
    parts = components(found.select("row", "root"), staging).toDF("class_row", "part")
    by_row = (
        members.join(classes.drop("key"), same_set)
        .join(links, "class_row", "left")
        .join(parts, "class_row", "left")
        .select(
            "row",
            "class_row",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("part", "class_row").alias("component_row"),
        )
    )
    return signed_rows.select("id", "key", "row").join(by_row, "row", "left").select(
        "id",
        "key",
        "row",
        F.coalesce("class_row", "row").alias("class_row"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_row", "row").alias("component_row"),
    )


def one_per_group(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that repeat an earlier one of their connected group.

    All columns stay. Rows that agree in id and text count as copies.
    """
    own = "_" * max(map(len, documents.columns)) + "key"  # a name that no column of the documents has
    first = ngram_links(documents, doc_id, text).groupBy("key").agg(F.max(F.col("row") == F.col("component_row")).alias("stays"))
    gone = first.where("not stays").select(F.col("key").alias(own))
    return documents.withColumn(own, F.xxhash64(doc_id, text)).join(gone, own, "left_anti").dropDuplicates([own]).select(*documents.columns)


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of equal n-gram sets, its links and its near-duplicate group, by least ids."""
    linked = Staging(spark, "linked").keep(ngram_links(spark.read.parquet(f"{root}/documents.parquet")))
    groups = linked.groupBy("component_row").agg(F.min("id").alias("group_id"), F.count("*").alias("group_size"))
    classes = linked.groupBy("class_row").agg(F.min("id").alias("class_id"))
    return linked.join(classes, "class_row").join(groups, "component_row").select(
        F.col("id").alias("doc_id"), "class_id", "n_links", F.col("group_id").alias("component_id"), "group_size"
    )
