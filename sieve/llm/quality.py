"""Text quality by histogram gradient-boosted trees over document statistics.

The statistics come from one vectorised pass over the bytes and words of each
text. Trees are grown on a bounded labelled sample from histograms of binned
statistics, all to the same depth, and kept as flat arrays, so that scoring
walks every tree for a whole batch of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.bytetext import Texts, text_runs, words_of
from sieve.llm.labelled import labelled_sample
from sieve.llm.toxicity import held_out


def _kinds() -> np.ndarray:
    """Kind of each byte: small and capital letters, digits, blanks, line ends, stops, commas, bars, signs, others."""
    kinds = np.full(256, 8, np.int64)
    kinds[0x61:0x7B], kinds[0x41:0x5B], kinds[0x30:0x3A], kinds[0x80:] = 0, 1, 2, 9
    for k, chars in ((3, b" \t"), (4, b"\n\r"), (5, b".!?"), (6, b",;:'\"()-"), (7, b"|")):
        kinds[list(chars)] = k
    return kinds


_KINDS = _kinds()


def statistics(texts: Texts) -> np.ndarray:
    """One row of statistics per document: sizes, shares of byte kinds, and how much words repeat."""
    rows = len(texts.offsets) - 1
    sizes = np.diff(texts.offsets)
    owner = np.repeat(np.arange(rows) * 10, sizes)
    kinds = np.bincount(owner + _KINDS[texts.data], minlength=rows * 10).reshape(rows, 10)
    words = words_of(texts)
    counts = np.diff(words.first)
    holder = np.repeat(np.arange(rows), counts)
    length = words.end - words.start
    order = np.lexsort((words.hash, holder))
    hashes, of = words.hash[order], holder[order]
    new = np.ones(len(of), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    start = np.flatnonzero(new)
    most = np.zeros(rows)
    np.maximum.at(most, of[start], np.diff(np.append(start, len(of))))
    same = np.zeros(len(holder), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (holder[1:] == holder[:-1])
    some, lines = np.maximum(counts, 1), kinds[:, 4] + 1
    mean = np.bincount(holder, length, rows) / some
    spread = np.sqrt(np.maximum(np.bincount(holder, length.astype(float) ** 2, rows) / some - mean**2, 0))
    columns = [
        np.log1p(sizes),
        np.log1p(counts),
        *(kinds / np.maximum(sizes, 1)[:, None]).T,
        mean,
        spread,
        np.bincount(of[start], minlength=rows) / some,
        most / some,
        np.bincount(holder, same, rows) / some,
        np.log1p(counts / lines),
        np.log1p(lines),
        counts / np.maximum(kinds[:, 5], 1),
    ]
    return np.stack(columns, axis=1)


class Trees(NamedTuple):
    """Complete binary trees of one depth, level by level: the statistic and bound of each node, and leaf values."""

    statistic: np.ndarray
    bound: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        depth = int(np.log2(self.leaf.shape[1]))
        row, tree = np.arange(len(x))[:, None], np.arange(len(self.leaf))[None, :]
        node = np.zeros((len(x), len(self.leaf)), np.int64)
        for _ in range(depth):
            node = 2 * node + 1 + (x[row, self.statistic[tree, node]] > self.bound[tree, node])
        total = self.base + self.leaf[tree, node - self.leaf.shape[1] + 1].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, bins: int = 64, rate: float = 0.1) -> Trees:
    """Boost trees for the logistic loss; each level adds up gradients per node, statistic and bin."""
    n, width = x.shape
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0) if n else np.zeros((bins - 1, width))
    binned = np.stack([np.searchsorted(edges[:, j], x[:, j], side="left") for j in range(width)], axis=1)
    share = (y.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    statistic, bound = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, total = np.zeros((trees, leaves)), np.full(n, base)
    columns = np.arange(width) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width * bins + columns + binned).ravel()
            size = count * width * bins
            g, h = (
                np.bincount(cell, np.repeat(v, width), size).reshape(count, width, bins) for v in (gradient, curvature)
            )
            left, right = (np.cumsum(v, axis=2)[:, :, :-1] for v in (g, h))
            all_g, all_h = g.sum(axis=2, keepdims=True), h.sum(axis=2, keepdims=True)
            gain = left**2 / (right + 1) + (all_g - left) ** 2 / (all_h - right + 1) - all_g**2 / (all_h + 1)
            gain[(right < 1) | (all_h - right < 1)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            useful = gain.reshape(count, -1)[np.arange(count), best] > 1e-6
            chosen, cut = best // (bins - 1), best % (bins - 1)
            statistic[t, first : first + count] = chosen
            bound[t, first : first + count] = np.where(useful, edges[cut, chosen], np.inf)
            own = node - first
            node = 2 * node + 1 + (x[np.arange(n), chosen[own]] > bound[t, node])
        own = node - inner
        g, h = np.bincount(own, gradient, leaves), np.bincount(own, curvature, leaves)
        leaf[t] = rate * g / (h + 1)
        total += leaf[t, own]
    return Trees(statistic, bound, leaf, base)


def learn_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text", rows: int = 20_000
) -> Trees:
    """Fit trees to the statistics of at most ``rows`` labelled documents, drawn by a hash of their id.

    Rows without id or label are left out. Without any, every text scores 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column("text")):
                table = statistics(texts)
                own = batch.column("label").slice(texts.first, len(table))
                rows = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), table.shape[1])
                yield pa.RecordBatch.from_arrays([own, rows.cast(pa.list_(pa.float64()))], ["label", "row"])

    sample = labelled_sample(documents, labels, label, doc_id, text, rows)
    table = sample.mapInArrow(run, "label int, row array<double>").toArrow()
    y = table["label"].to_numpy()
    x = table["row"].combine_chunks().flatten().to_numpy().reshape(len(y), -1) if len(y) else np.zeros((0, 1))
    order = np.lexsort((*x.T, y))  # the same trees in whatever order the rows arrive
    return grow(x[order], y[order] == 1)


def score_quality(documents: DataFrame, model: Trees, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``score``, the probability of good quality, for every row, null ids and repeated rows too.

    Null texts score as empty ones; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(statistics(texts)) for texts in text_runs(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.concatenate([np.zeros(0), *scores]))], ["id", "score"]
            )

    kind = documents.schema[doc_id].dataType.simpleString()
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(run, f"id {kind}, score double")


def scored_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with a third of the labels held out for evaluation."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out("doc_id", 3, 1))
    return score_quality(documents, learn_quality(documents, labels)).select(
        F.col("id").alias("doc_id"),
        held_out("id", 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
