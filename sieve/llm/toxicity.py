"""Toxic passages by maximum-scoring segments over word log-odds.

Training compares how many toxic and how many clean documents hold a word, or a
word beginning with the same letters, as log-odds with a Dirichlet prior taken
from both classes. Only clearly toxic units keep a score; any other word costs
a little. In a document, one scan finds every maximal segment (Ruzzo and
Tompa). How often a clean text of the same length has a segment that good
follows an extreme-value law; evidence is measured against it, and a logistic
curve fitted to the labels turns evidence into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.bytetext import U, WORD_BYTES, Texts, mix, rolling, signed, span_hash, text_runs, words_of
from sieve.llm.labelled import labelled_sample
from sieve.llm.staging import Staging, passes

#: Lengths in bytes of the word beginnings that have log-odds of their own.
BEGINNINGS = (4, 5, 6, 7, 8, 10)
#: Weight of the prior against the sample, least log-odds and z-score of a toxic unit, and score of any other word.
PRIOR, LEAST_ODDS, LEAST_Z, OTHER = 0.025, 3.0, 3.0, -0.15


class ToxicWords(NamedTuple):
    """Sorted unit hashes with their log-odds, a bitmap of them, the scale of the extreme-value law, and what
    maps the evidence under that law to a probability: slope and intercept of a logistic curve."""

    units: np.ndarray
    odds: np.ndarray
    bitmap: np.ndarray
    scale: float = 1.0
    curve: tuple[float, float] = (1.0, -5.0)


def _units(texts: Texts) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Where each document's words start, and per kind of unit the word numbers and hashes."""
    words = words_of(texts)
    sums = rolling(WORD_BYTES[texts.data])
    size = words.end - words.start
    units = [(np.arange(len(size)), words.hash)]
    for length in BEGINNINGS:
        at = np.flatnonzero(size >= length)
        start = words.start[at]
        units.append((at, mix(span_hash(sums, start, start + length) + U(length))))
    return words.first, units


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per run of documents: each unit with the number of toxic and of clean documents that hold it."""
    for batch in batches:
        label = batch.column("label").to_numpy(zero_copy_only=False)
        for texts in text_runs(batch.column("text")):
            first, units = _units(texts)
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            found = np.concatenate([h for _, h in units])
            holder = np.concatenate([owner[at] for at, _ in units])
            order = np.lexsort((holder, found))
            found, holder = found[order], holder[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (holder[1:] != holder[:-1])
            unit, where = np.unique(found[new], return_inverse=True)
            toxic = np.bincount(where, label[texts.first + holder[new]] == 1, len(unit)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(unit)), pa.array(toxic), pa.array(np.bincount(where, minlength=len(unit)) - toxic)],
                ["unit", "toxic", "clean"],
            )


def maximal_segments(positions: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence of words, as (first word, end, score), in linear time.

    ``positions`` and ``scores`` list the words with a positive score; each
    word between them scores ``other``, which is negative.
    """
    kept: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum at its end, earlier one to try
    total, last = 0.0, 0
    for at, score in zip(positions, scores):
        total += (at - last) * other
        start, low, high = at, total, total + score
        total, last = high, at + 1
        while True:
            k = len(kept) - 1
            while k >= 0 and kept[k][2] >= low:
                k = kept[k][4]
            if k < 0 or kept[k][3] >= high:
                kept.append((start, at + 1, low, high, k))
                break
            start, low = kept[k][0], kept[k][2]
            del kept[k:]
    return [(start, end, high - low) for start, end, low, high, _ in kept]


def _segments(texts: Texts, model: ToxicWords) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """For each document its number of words and its maximal segments."""
    first, units = _units(texts)
    odds = np.zeros(first[-1])
    for at, unit in units:
        maybe = np.flatnonzero(passes(model.bitmap, unit))
        if len(maybe) and len(model.units):
            place = np.minimum(np.searchsorted(model.units, unit[maybe]), len(model.units) - 1)
            same = model.units[place] == unit[maybe]
            np.maximum.at(odds, at[maybe[same]], model.odds[place[same]])
    toxic = np.flatnonzero(odds)
    ends = np.searchsorted(toxic, first)
    for row in range(len(first) - 1):
        own = toxic[ends[row] : ends[row + 1]]
        found = maximal_segments((own - first[row]).tolist(), odds[own].tolist(), OTHER) if len(own) else []
        yield int(first[row + 1] - first[row]), found


def _evidence(model: ToxicWords, words: int, score: float) -> float:
    """Minus the logarithm of how many segments this good a clean text of so many words has by chance."""
    return score - math.log(model.scale * words)


def _judged(model: ToxicWords, texts: Texts) -> Iterator[tuple[float, list[tuple[int, int, float]]]]:
    """Evidence of each document, 0 for none, with its significant segments."""
    for words, found in _segments(texts, model):
        toxic = [s for s in found if _evidence(model, words, s[2]) > 0]
        yield _evidence(model, words, sum(s[2] for s in toxic)) if toxic else 0.0, toxic


def _logistic(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that fit the labels best, by Newton's method with softened labels."""
    n = toxic.sum(), len(toxic) - toxic.sum()
    goal = np.where(toxic, (n[0] + 1) / (n[0] + 2), 1 / (n[1] + 2))
    x, w = np.stack([evidence, np.ones(len(evidence))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(w @ x)))
        slope = x @ (goal - p) - 1e-3 * w
        w = w + np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), slope).clip(-2, 2)
    return float(w[0]), float(w[1])


def _scored(model: ToxicWords):
    slope, intercept = model.curve

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            scores, passages = [], []
            for texts in text_runs(batch.column("text")):
                for evidence, toxic in _judged(model, texts):
                    scores.append(1 / (1 + math.exp(-slope * evidence - intercept)))
                    passages.append([{"start": a, "end": b, "score": s} for a, b, s in toxic])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array(scores, pa.float64()), pa.array(passages, kind)],
                ["id", "key", "score", "passages"],
            )

    return run


def learn_toxic_words(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text", rows: int = 20_000
) -> ToxicWords:
    """Log-odds of words from at most ``rows`` labelled documents, drawn by a hash of their id.

    Rows without id or label are left out. Without toxic examples no word is toxic.
    """
    staging = Staging(documents.sparkSession, "toxic-words")
    sample = labelled_sample(documents, labels, label, doc_id, text, rows).dropDuplicates()  # copies are no evidence
    sample = staging.keep(sample)
    size = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        return ToxicWords(np.zeros(0, U), np.zeros(0), np.zeros(1 << 14, U))
    own, rest = F.col("toxic"), F.col("clean")
    prior = PRIOR * (own + rest)
    ratio = lambda n, of: F.log((n + prior) / (of + PRIOR * (toxic + clean) - n - prior))
    odds = ratio(own, toxic) - ratio(rest, clean)
    counts = sample.mapInArrow(_document_counts, "unit long, toxic long, clean long").groupBy("unit")
    found = (
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic > 2")
        .select("unit", odds.alias("odds"), (odds / F.sqrt(1 / (own + prior) + 1 / (rest + prior))).alias("z"))
        .where((F.col("odds") > LEAST_ODDS) & (F.col("z") > LEAST_Z))
        .toArrow()
    )
    units = found["unit"].to_numpy().view(U)
    order = np.argsort(units)
    units, odds = units[order], found["odds"].to_numpy()[order]
    bitmap = np.zeros(1 << 14, U)
    np.bitwise_or.at(bitmap, (units >> U(6)) & U(len(bitmap) - 1), U(1) << (units & U(63)))
    model = ToxicWords(units, odds, bitmap)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column("text")):
                pairs = [(n, max((s[2] for s in found), default=0.0)) for n, found in _segments(texts, model)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*pairs)], ["words", "best"])

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column("text")):
                found = pa.array([e for e, _ in _judged(model, texts)], pa.float64())
                own = batch.column("label").slice(texts.first, len(found))
                yield pa.RecordBatch.from_arrays([own, found], ["label", "evidence"])

    least = float(odds.min()) if len(odds) else 1.0
    chance = sample.where("label = 0").mapInArrow(best, "words long, best double")
    seen = chance.agg(F.sum(F.when(F.col("best") >= least, 1).otherwise(0)), F.sum("words")).first()
    model = model._replace(scale=((seen[0] or 0) + 0.5) / max(1, seen[1] or 0) * math.exp(least))
    judged = sample.mapInArrow(evidence, "label int, evidence double").toArrow()
    return model._replace(curve=_logistic(judged["evidence"].to_numpy(), judged["label"].to_numpy() == 1))


def toxic_passages(documents: DataFrame, model: ToxicWords, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``score`` (0 to 1) and ``passages`` (first word, end and score) of every document.

    Null and empty texts score as texts without toxic words. Every input row gives one row, null ids and
    repeated rows too; other columns are ignored. ``key`` is a hash of id and text.
    """
    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(
        F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("key"), F.col(text).alias("text")
    ).mapInArrow(
        _scored(model),
        f"id {kind}, key long, score double, passages array<struct<start: long, end: long, score: double>>",
    )


def without_toxic(
    documents: DataFrame, model: ToxicWords, limit: float = 0.3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    toxic = toxic_passages(documents, model, doc_id, text).where(F.col("score") >= limit)
    toxic = toxic.select(F.col("key").alias("_toxic")).distinct()
    return documents.join(toxic, F.xxhash64(doc_id, text) == F.col("_toxic"), "left_anti")


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document's labels are kept from training: its id's checksum falls into ``part``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def scored_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with a fourth of the labels held out for evaluation."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out("doc_id", 4, 2))
    scored = toxic_passages(documents, learn_toxic_words(documents, labels))
    return scored.select(
        F.col("id").alias("doc_id"),
        held_out("id", 4, 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )
