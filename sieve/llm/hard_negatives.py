"""Hard negatives for contrastive training: exact search with length buckets and sorted coordinate lists.

An anchor's positives are the vectors of its label with the highest inner
products; a hard negative of another label comes near such a score but stays
clearly below it. Vectors of similar length share a bucket, in which every
coordinate has a sorted list of its values. The inner product that a result
must reach bounds the values that a match can have on the anchor's largest
coordinates; only vectors within all of these ranges are scored.

Buckets are cut into blocks of bounded size and anchors into parts, and each
block meets each part in a task of its own, so that no task grows with the
table. Every anchor is compared with all vectors: the work is the number of
anchors times the number of vectors, less what the ranges leave out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.llm.staging import Staging

#: Vectors in a block, anchors in a part, coordinates whose ranges are intersected, and vectors that set a first bar.
BLOCK, PART, FOCUS, FIRST = 2048, 1024, 6, 64
#: Allowance for rounding where ranges are computed; scores themselves are exact.
ROUNDING = 1e-9
#: No inner product exceeds it, as squared lengths stay below it.
LARGEST = 2**62

Found = tuple[np.ndarray, np.ndarray]


class Bucket:
    """A block of vectors of about one length, with a sorted list per coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.longest = float(length.max(initial=0))
        exact = self.longest**2 < 2**53  # then all sums of products are whole doubles
        self.vectors = vectors.astype(np.float64) if exact else vectors.astype(np.int64)
        unit = (vectors / np.maximum(length, 1)[:, None]).T
        self.order = np.argsort(unit, axis=1, kind="stable")
        self.values = np.take_along_axis(unit, self.order, axis=1)

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        whole = self.vectors.dtype == np.int64 or float(np.abs(anchor).max(initial=0)) * self.longest * len(anchor) >= 2**53
        return (self.vectors[rows].astype(np.int64) @ anchor) if whole else (self.vectors[rows] @ anchor.astype(np.float64)).astype(np.int64)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Rows whose coordinates allow an inner product of ``least`` or more with the anchor."""
        length = float(np.sqrt((anchor.astype(np.float64) ** 2).sum()))
        everything = np.arange(len(self.ids))
        if least <= 0:
            return everything
        if least > length * self.longest * (1 + ROUNDING):
            return everything[:0]
        angle, unit = min(1.0, least / (length * self.longest)), anchor / length
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        unit = unit[focus]
        room = np.sqrt((1 - angle**2) * (1 - unit**2).clip(0)) + ROUNDING
        low = np.where(-unit >= angle, -1 - ROUNDING, unit * angle - room)
        high = np.where(unit >= angle, 1 + ROUNDING, unit * angle + room)
        within, lists = np.zeros(len(self.ids), np.int64), 0
        for f, a, b in zip(focus, low, high):
            start, stop = np.searchsorted(self.values[f], a), np.searchsorted(self.values[f], b, side="right")
            if stop - start < len(self.ids):
                within[self.order[f, start:stop]] += 1
                lists += 1
        return np.flatnonzero(within == lists)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, bands: list[tuple[int, int]], count: int) -> list[Found]:
        """For each band of scores, the ``count`` best allowed rows in it, ties by smaller id, and their scores.

        The rows at the promising end of the anchor's largest coordinate set a
        bar for the rest.
        """
        top = int(np.abs(anchor).argmax())
        first = self.order[top, -FIRST:] if anchor[top] > 0 else self.order[top, :FIRST]
        first = first[allowed[first]]
        score = self.scores(first, anchor)
        bars = []
        for low, high in bands:
            inside = score[(score >= low) & (score <= high)]
            bars.append(max(low, int(np.partition(inside, -count)[-count])) if len(inside) >= count else low)
        rows = self.candidates(anchor, float(min(bars)))
        rows = rows[allowed[rows]]
        score = self.scores(rows, anchor)
        near = score >= min(bars)
        rows, score = rows[near], score[near]
        order = np.lexsort((self.ids[rows], -score))
        rows, score = rows[order], score[order]
        out = []
        for low, high in bands:
            start, stop = np.searchsorted(-score, [-high, -low + 1])
            out.append((rows[start : min(stop, start + count)], score[start : min(stop, start + count)]))
        return out


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0)
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _searched(same: bool, count: int, low: int, high: int):
    """The best matches of a part of the anchors in one block: of their own label, or for each positive of another."""

    def run(probes: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if probes.num_rows and anchors.num_rows:
            width = max(int(np.diff(c.offsets.to_numpy()).max()) for v in (probes["vector"], anchors["anchor"]) for c in v.chunks if len(c))
            bucket = Bucket(probes["id"].to_numpy(), probes["label"].to_numpy(), _matrix(probes["vector"], width))
            queries = zip(anchors["anchor_id"].to_pylist(), anchors["own"].to_pylist(), _matrix(anchors["anchor"], width), anchors["positives"].to_pylist())
            for own, label, anchor, positives in queries:
                if same:
                    allowed, bands = (bucket.labels == label) & (bucket.ids != own), [(-LARGEST, LARGEST)]
                    positives = [{"id": None, "score": None}]
                else:
                    allowed = bucket.labels != label
                    positives = [p for p in positives if p["score"] >= 0]
                    bands = [(-(-low * p["score"] // 100), min(high * p["score"] // 100, LARGEST)) for p in positives]
                if positives and allowed.any():
                    for positive, (rows, score) in zip(positives, bucket.best(anchor, allowed, bands, count)):
                        out += [(own, positive["id"], positive["score"], i, s) for i, s in zip(bucket.ids[rows].tolist(), score.tolist())]
        names = ("anchor_id", "positive_id", "positive_score", "id", "score")
        return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(names, zip(*out) if out else [[]] * 5)})

    return run


_RESULT = "anchor_id long, positive_id long, positive_score long, id long, score long"


def hard_negatives(
    embeddings: DataFrame, anchor: Column, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its up to ``positives`` best positives.

    ``anchor`` is a condition on the rows of ``embeddings``. Components count
    as floor(``scale`` * x), so that scores are whole and exact. A negative's
    score lies between ``low`` and ``high`` percent of the positive's; the
    highest come first, ties by smaller id.

    Rows take no part if id, label or vector is null, if a component is null
    or not finite, or if the squared length of the scaled vector reaches 2**62.
    Rows that share an id count once, as the least of them by label and vector.
    Vectors of different lengths are compared over the components that both
    have. Empty tables, and anchors without positives, give no rows.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.
    """
    staging = Staging(embeddings.sparkSession, "hard-negatives")
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    small = F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v) < float(LARGEST)
    rows = (
        embeddings.select(
            F.col(vec_id).alias("id"), F.col(label).alias("label"), anchor.alias("anchor"),
            F.transform(F.col(vector).cast("array<double>"), lambda v: v * scale).alias("x"),
        )
        .where(usable & small & (F.size("x") > 0))
        .select("id", F.struct("label", F.transform("x", lambda v: F.floor(v).cast("int")).alias("vector"), "anchor").alias("row"))
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
        .withColumn("square", F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v))
        .withColumn("length", F.when(F.col("square") > 0, F.floor(F.log("square") / np.log(1.21)).cast("int")).otherwise(-1))
        .drop("square")
    )
    table = staging.keep(rows)
    # a few hundred lengths at most: each is about a tenth longer than the one before
    sizes = sorted(table.groupBy("length").agg(F.count("*"), F.count_if("anchor")).collect(), reverse=True)
    names, blocks = [F.lit(0)], 0
    for length, n, _ in sizes:
        own = -(-n // BLOCK)
        names += [F.lit(length), F.struct(F.lit(blocks).alias("first"), F.lit(own).alias("count"))]
        blocks += own
    parts = max(1, -(-sum(s[2] for s in sizes) // PART))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    place = F.create_map(*names[1:])[F.col("length")] if sizes else F.struct(F.lit(0).alias("first"), F.lit(1).alias("count"))
    probes = (
        table.withColumn("place", place)
        .withColumn("block", F.col("place.first") + F.pmod(F.xxhash64("id"), F.col("place.count")).cast("int"))
        .select("block", every(parts).alias("part"), "id", "label", "vector")
    )

    def matches(anchors: DataFrame, same: bool, count: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
        own = [F.col(a).alias(b) for a, b in (("id", "anchor_id"), ("label", "own"), ("vector", "anchor"))]
        dealt = anchors.select(every(blocks).alias("block"), part, *own, "positives")
        found = probes.groupBy("block", "part").cogroup(dealt.groupBy("block", "part")).applyInArrow(_searched(same, count, low, high), _RESULT)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    anchors = table.where("anchor").select("id", "label", "vector")
    none = F.lit(None).cast("array<struct<id: bigint, score: bigint>>")
    best = matches(anchors.withColumn("positives", none), True, positives)
    best = staging.keep(best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    return matches(anchors.join(best, "id"), False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
