"""Find benchmark passages in training text by winnowed fingerprints.

An item matches where ``window`` consecutive words of it stand in a document.
Of the ``gram``-word hashes inside a window, the least one is its fingerprint,
so two texts that share a window share the fingerprint too: no shared span of
``window`` words is missed. Documents keep only windows whose fingerprint the
benchmark may have (a bitmap of fixed size tells), those are joined with the
benchmark's windows on fingerprint and whole-window hash, and overlapping hits
merge into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.llm.bytetext import Texts, Words, lists, mix, ngrams, signed, sliding_min, text_runs, words_of
from sieve.llm.staging import Staging, key_filter, passes

_FOUND = pa.struct([("start", pa.int64()), ("size", pa.int32()), ("mark", pa.int64()), ("hash", pa.int64())])


def _windows(words: Words, size: int, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and hash of every ``size``-word window that lies in one document."""
    if not len(words.hash):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    whole = mix(ngrams(words.hash, size) + np.uint64(size))
    mark = sliding_min(ngrams(words.hash, gram), window - gram + 1) if size == window else whole
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hash))
    start = np.flatnonzero(left[: len(whole)] >= size)
    return start, mark[start], whole[start]


def _item_windows(window: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column("text")):
                words = words_of(texts)
                counts = np.diff(words.first)
                owner = np.repeat(np.arange(len(counts)), counts)
                for size in np.unique(np.minimum(counts[counts > 0], window)):
                    start, mark, whole = _windows(words, int(size), window, gram)
                    own = (counts[owner[start]] == size) | (size == window)
                    start, mark, whole = start[own], mark[own], whole[own]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("item").take(pa.array(texts.first + owner[start])),
                            pa.array(np.full(len(start), size, np.int32)),
                            pa.array(signed(mark)),
                            pa.array(signed(whole)),
                        ],
                        ["item", "size", "mark", "hash"],
                    )

    return run


def _document_windows(bitmap: np.ndarray, sizes: list[int], window: int, gram: int):
    def found(texts: Texts) -> tuple[np.ndarray, pa.ListArray]:
        words = words_of(texts)
        parts = []
        for size in sizes:
            start, mark, whole = _windows(words, size, window, gram)
            hit = passes(bitmap, mark)
            parts.append((start[hit], np.full(hit.sum(), size, np.int32), mark[hit], whole[hit]))
        start, size, mark, whole = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(start, kind="stable")
        owner = np.searchsorted(words.first, start[order], side="right") - 1
        counts = np.bincount(owner, minlength=len(texts.offsets) - 1)
        columns = [start[order] - words.first[owner], size[order], signed(mark[order]), signed(whole[order])]
        rows = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND)], fields=list(_FOUND))
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return np.diff(words.first), pa.ListArray.from_arrays(pa.array(ends), rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column("text")):
                n_words, windows = found(texts)
                same = [batch.column(c).slice(texts.first, len(n_words)) for c in ("id", "key")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(n_words), windows], ["id", "key", "n_words", "found"])

    return run


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window: int = 10,
    gram: int = 5,
) -> DataFrame:
    """One row per document: which of its words stand in benchmark windows, and of which items.

    Words are runs of ASCII letters, digits and all other characters outside
    ASCII, with A-Z lower-cased. An item of fewer words than ``window`` is one
    window as a whole; items and documents without words match nothing. Null
    texts have no words. Repeated documents each get their row, null ids stay,
    and other columns are ignored. An empty benchmark hits nothing.

    Returns ``id``, ``key`` (hash of id and text), ``n_words``, ``n_hit`` and
    ``items`` (distinct ids as strings, in order).
    """
    spark = documents.sparkSession
    staging = Staging(spark, "benchmark-hits")
    kind = benchmark.schema[item_id].dataType.simpleString()
    windows = staging.keep(
        benchmark.select(F.col(item_id).alias("item"), F.col(text).alias("text"))
        .mapInArrow(_item_windows(window, gram), f"item {kind}, size int, mark long, hash long")
        .distinct()
    )
    sizes = sorted(r.size for r in windows.select("size").distinct().collect()) or [window]
    bitmap = spark.sparkContext.broadcast(key_filter(windows.select("mark")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _document_windows(bitmap.value, sizes, window, gram)(batches)

    kind = documents.schema[doc_id].dataType.simpleString()
    scanned = staging.keep(
        documents.select(
            F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("key"), F.col(text).alias("text")
        )
        .mapInArrow(
            scan,
            f"id {kind}, key long, n_words long, "
            "found array<struct<start: long, size: int, mark: long, hash: long>>",
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    hits = scanned.select("row", F.inline("found")).join(
        windows.select("size", "mark", "hash").distinct(), ["size", "mark", "hash"]
    )
    before = Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    covered = (
        hits.withColumn("done", F.coalesce(F.max(end).over(before), F.lit(0)))
        .groupBy("row")
        .agg(F.sum(F.greatest(end - F.greatest("start", "done"), F.lit(0))).alias("n_hit"))
    )
    items = (
        hits.select("row", "size", "hash")
        .distinct()
        .join(windows.select("size", "hash", F.col("item").cast("string").alias("item")).distinct(), ["size", "hash"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    return (
        scanned.select("row", "id", "key", "n_words")
        .join(covered.join(items, "row"), "row", "left")
        .select(
            "id",
            "key",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no window of any benchmark item, with all their columns."""
    hit = benchmark_hits(documents, benchmark, doc_id=doc_id, text=text).where("n_hit > 0")
    key = F.xxhash64(doc_id, text)
    return documents.join(hit.select(F.col("key").alias("_hit")).distinct(), key == F.col("_hit"), "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in the benchmark, and a digest of the items it matches."""
    hits = benchmark_hits(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return hits.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
