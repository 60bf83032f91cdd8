"""Remove byte spans that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes around it also starts somewhere
else. Sorting all suffixes down to that depth would put equal strings next to
each other; this module does so one digit at a time, most significant first,
and only groups with more than one member reach the next digit.

1. Every string contains an anchor: the position of the least hash among its
   first ``window`` grams. Equal strings have their anchor at the same place.
   The first digit of an anchor is the bytes that any string with that anchor
   must hold, so anchors with a unique digit, nearly all, are done.
2. The second digit is the whole span that the strings of one anchor cover.
   Where it repeats, all of them do.
3. Elsewhere a repeat begins or ends. There the strings of an anchor split into
   quarters by their distance from it; a quarter's digit is what its strings
   have in common, most of their length.
4. Only quarters that repeat are taken apart into strings, whose full hashes
   are the last digit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.bytetext import Texts, U, mix, rolling, signed, sliding_min, span_hash, text_runs
from sieve.llm.staging import Staging, key_filter, passes

#: Bytes of a gram, whose hash picks the anchors, and parts that an anchor's strings split into.
GRAM, PARTS = 16, 4

_ANCHOR = "key long, low int, high int, anchor int, digit long, span long, " + ", ".join(
    f"part{k} long" for k in range(PARTS)
)


class _Anchors(NamedTuple):
    """Anchors of a run of texts, as positions in it, with the strings (``low`` to ``high``) they stand for."""

    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray
    at: np.ndarray
    digit: np.ndarray
    sums: np.ndarray


def _anchors_of(texts: Texts, length: int, window: int) -> _Anchors | None:
    sizes = np.diff(texts.offsets)
    strings = np.maximum(sizes - length + 1, 0)
    if not strings.any():
        return None
    sums = rolling(texts.data)
    at = np.arange(len(texts.data) - GRAM + 1)
    order = (mix(span_hash(sums, at, at + GRAM)) & ~U(0xFFFFFFFF)) | at.astype(U)
    least = (sliding_min(order, window) & U(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), strings)
    start = np.arange(len(owner)) + (texts.offsets[:-1] - np.cumsum(strings) + strings)[owner]
    anchor = least[start]
    edge = np.flatnonzero((anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])) + 1
    first, last = np.concatenate([[0], edge]), np.concatenate([edge, [len(start)]]) - 1
    at = anchor[first]
    digit = mix(span_hash(sums, at, at + length - window + 1))
    return _Anchors(owner[first], start[first], start[last], at, digit, sums)


def _first_digits(length: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column("text")):
                if found := _anchors_of(texts, length, window):
                    yield pa.RecordBatch.from_arrays([pa.array(signed(found.digit))], ["digit"])

    return run


def _shared_anchors(bitmap: Broadcast, length: int, window: int):
    """Anchors whose first digit may repeat, with their further digits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = window // PARTS
        for batch in batches:
            for texts in text_runs(batch.column("text")):
                if not (found := _anchors_of(texts, length, window)):
                    continue
                keep = passes(bitmap.value, found.digit)
                owner, low, high, at, digit = (x[keep] for x in found[:5])
                parts = []
                for k in range(PARTS):
                    inside = (at - low >= k * width) & (at - high < (k + 1) * width)
                    start = np.where(inside, at - k * width, 0)
                    end = np.where(inside, at - (k + 1) * width + 1 + length, 0)
                    parts.append(pa.array(signed(mix(span_hash(found.sums, start, end))), mask=~inside))
                places = [pa.array((x - texts.offsets[owner]).astype(np.int32)) for x in (low, high, at)]
                digits = [pa.array(signed(x)) for x in (digit, mix(span_hash(found.sums, low, high + length)))]
                keys = batch.column("key").take(pa.array(texts.first + owner))
                names = ["key", "low", "high", "anchor", "digit", "span", *(f"part{k}" for k in range(PARTS))]
                yield pa.RecordBatch.from_arrays([keys, *places, *digits, *parts], names)

    return run


def _strings(length: int):
    """The hash of each string that starts in the given ranges of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, ranges = batch.column("text"), batch.column("ranges").to_pylist()
            for row, texts in ((t.first, t) for t in text_runs(column, 1)):
                sums = rolling(texts.data)
                start = np.concatenate([np.arange(r["low"], r["high"] + 1) for r in ranges[row]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(start), batch.column("key")[row].as_py())),
                        pa.array(start.astype(np.int32)),
                        pa.array(signed(mix(span_hash(sums, start, start + length)))),
                    ],
                    ["key", "start", "string"],
                )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spans of each text, and hash the bytes outside them."""
    for batch in batches:
        texts, spans = batch.column("text"), batch.column("spans").to_pylist()
        out = []
        for text, own in zip(texts, spans):
            data, done, kept, merged = (text.as_py() or "").encode(), 0, [], []
            for low, high in sorted((s["low"], s["high"]) for s in own or []):
                if merged and low <= done:
                    merged[-1]["end"] = done = max(done, high)
                else:
                    kept.append(data[done:low])
                    merged.append({"start": low, "end": high})
                    done = high
            kept.append(data[done:])
            out.append((len(data), merged, hashlib.sha256(b"".join(kept)).hexdigest()))
        sizes, merged, digests = zip(*out) if out else ((), (), ())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(merged, kind), pa.array(digests, pa.string())],
            ["id", "n_bytes", "spans", "kept_sha256"],
        )


def repeated_spans(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 400
) -> DataFrame:
    """One row per document: the spans that repeat elsewhere, and a digest of the rest.

    Texts are UTF-8 bytes and strings never cross documents. All repeats count,
    the first occurrence and overlapping ones included, judged on the input.
    Repeated rows repeat each other. Null texts are empty; texts shorter than
    ``length`` have no repeats; null ids stay; other columns are ignored.

    Returns ``id``, ``n_bytes``, ``spans`` (start and end of each maximal run of
    removed bytes, end exclusive) and ``kept_sha256``.
    """
    staging = Staging(documents.sparkSession, "repeated-spans")
    window = length // 2
    source = documents.select(
        F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("key"), F.col(text).alias("text")
    )
    digits = source.select("text").mapInArrow(_first_digits(length, window), "digit long")
    again = digits.groupBy("digit").agg(F.count("*").alias("n")).where("n > 1").select("digit")
    bitmap = documents.sparkSession.sparkContext.broadcast(key_filter(again, bits=28))
    shared = staging.keep(source.select("key", "text").mapInArrow(_shared_anchors(bitmap, length, window), _ANCHOR))
    parts = [f"part{k}" for k in range(PARTS)]
    kinds = staging.keep(
        shared.groupBy("digit", "span").agg(
            F.count("*").alias("n"), F.min(F.struct("key", "low", "high", "anchor", *parts)).alias("first")
        )
    )
    whole = shared.join(kinds.where("n > 1").select("digit", "span"), ["digit", "span"], "left_semi")
    whole = staging.keep(whole.select("key", "low", (F.col("high") + length).alias("high")))
    staging.drop(shared)  # here and below: tables that nothing reads any more would take the most disk
    mixed = kinds.groupBy("digit").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
    width = window // PARTS
    quarter = F.inline(
        F.array(
            *(
                F.struct(
                    F.greatest("first.low", F.col("first.anchor") - (k + 1) * width + 1).alias("low"),
                    F.least("first.high", F.col("first.anchor") - k * width).alias("high"),
                    F.col(f"first.part{k}").alias("part"),
                )
                for k in range(PARTS)
            )
        )
    )
    quarters = staging.keep(
        kinds.join(mixed.where("kinds > 1 and least = 1").select("digit"), "digit", "left_semi")
        .select("first.key", "n", quarter)
        .where("part is not null")
    )
    staging.drop(kinds)
    open_parts = quarters.groupBy("part").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
    ranges = (
        quarters.join(open_parts.where("kinds > 1 and least = 1").select("part"), "part", "left_semi")
        .groupBy("key")
        .agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    )
    strings = staging.keep(
        source.select("key", "text")
        .join(ranges, "key")
        .mapInArrow(_strings(length), "key long, start int, string long")
    )
    staging.drop(quarters)
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    partly = staging.keep(strings.join(twice, "string", "left_semi").select("key", "start"))
    staging.drop(strings)
    spans = (
        whole.union(partly.select("key", "start", F.col("start") + length))
        .groupBy("key")
        .agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    )
    return source.join(spans, "key", "left").select("id", "text", "spans").mapInArrow(
        _cut,
        f"id {documents.schema[doc_id].dataType.simpleString()}, n_bytes long, "
        "spans array<struct<start: long, end: long>>, kept_sha256 string",
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document repeat elsewhere, in how many spans, and a digest of the rest."""
    found = repeated_spans(spark.read.parquet(f"{root}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        "kept_sha256",
    )
