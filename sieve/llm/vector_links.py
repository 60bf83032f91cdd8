"""Near-equal embeddings of one label, found by range search in flat neighbour graphs.

Vectors go to the shards of their nearest pivots, several each, so that close
vectors meet in at least one. In a shard, each vector keeps links to near ones
that are not much closer to each other than to it (robust pruning), which
leaves a sparse graph in which greedy steps lead anywhere. A search starts at
the medoid, walks greedily toward its query, and from there on spreads over
every node within range. Each link found is checked by its cosine.

A shard is cut into blocks of bounded size, and each pair of blocks has a graph
of its own: a label or a group of copies of any size fits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.components import components
from sieve.llm.staging import Staging

#: Vectors per pivot and per block, about; pivots are drawn from the table, so their number follows its size.
SHARD, BLOCK = 300, 1000
#: Links a node keeps, near vectors it chooses them from, and how much farther than the range a search spreads.
LINKS, CHOICES, SLACK = 24, 64, 0.1


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, also those whose squares would be too small or too large for a double."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def pruned_graph(near: np.ndarray, alpha: float = 1.2) -> np.ndarray:
    """Links of each node by robust pruning, -1 for none, from the matrix of cosines.

    Takes the nearest choice again and again, and drops the choices that are
    ``alpha`` times closer to it than to the node.
    """
    n = len(near)
    near = near.copy()
    np.fill_diagonal(near, -2)
    width = min(CHOICES, n - 1)
    choice = np.argpartition(-near, width - 1, axis=1)[:, :width] if width else np.zeros((n, 0), np.int64)
    own = np.take_along_axis(near, choice, axis=1)
    open_, out = np.ones(choice.shape, bool), np.full((n, LINKS), -1)
    rows = np.arange(n)
    for k in range(min(LINKS, width)):
        best = np.where(open_, own, -3).argmax(axis=1)
        some = open_[rows, best]
        taken = choice[rows, best]
        out[some, k] = taken[some]
        open_[rows, best] = False
        open_ &= alpha * (1 - near[taken[:, None], choice]) > 1 - own
    return out


def range_search(near: np.ndarray, graph: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) with a cosine of ``least`` or more, as a search through the graph finds them."""
    n = len(near)
    back = np.stack([graph.ravel(), np.repeat(np.arange(n), graph.shape[1])])[:, graph.ravel() >= 0]
    edges = np.unique(np.concatenate([back, back[::-1]], axis=1), axis=1)
    first = np.searchsorted(edges[0], np.arange(n + 1))
    at = np.full(len(queries), near.sum(axis=0).argmax())
    while True:  # greedy walk, all queries in step
        steps = np.concatenate([graph[at], at[:, None]], axis=1)
        best = np.where(steps >= 0, near[queries[:, None], steps], -3).argmax(axis=1)
        ahead = steps[np.arange(len(at)), best]
        closer = near[queries, ahead] > near[queries, at]
        if not closer.any():
            break
        at = np.where(closer, ahead, at)
    seen = np.zeros((len(queries), n), bool)
    q = np.concatenate([np.arange(len(queries))] * 2)
    node = np.concatenate([at, queries])
    seen[q, node] = True
    while len(q):
        count = first[node + 1] - first[node]
        q = np.repeat(q, count)
        node = edges[1][np.arange(count.sum()) + np.repeat(first[node] - np.cumsum(count) + count, count)]
        new = ~seen[q, node] & (near[queries[q], node] >= least - SLACK)
        q, node = np.divmod(np.unique(q[new] * n + node[new]), n)
        seen[q, node] = True
    q, node = np.nonzero(seen)
    hit = (near[queries[q], node] >= least) & (queries[q] != node)
    return queries[q[hit]], node[hit]


def _shard_links(least: float):
    """Link counts of the vectors in two blocks of a shard, and a root for each connected part."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        rows, copies = table["row"].to_numpy(), table["copies"].to_numpy()
        block, shard = table["block"].to_numpy(), table["shard"][0].as_py()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        shards = np.stack(table["shards"].to_pylist())
        x = unit_rows(np.stack(table["vector"].to_numpy()).astype(np.float64))
        near = x @ x.T
        graph = pruned_graph(near)
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        pairs = []
        for some in np.array_split(np.arange(len(rows)), len(rows) // 256 + 1):
            a, b = range_search(near, graph, some, least)
            other = (block[a] != block[b]) == (low != high)
            pairs.append(np.stack([a[other], b[other]]))
        a, b = np.concatenate(pairs, axis=1)
        # a pair that meets in several shards counts in the first of them
        common = np.full(len(a), np.iinfo(np.int64).max)
        for k in range(shards.shape[1]):
            shared = (shards[a, k][:, None] == shards[b]).any(axis=1)
            common = np.where(shared, np.minimum(common, shards[a, k]), common)
        own = common == shard
        pair = np.unique(np.concatenate([np.stack([a, b]), np.stack([b, a])], axis=1)[:, np.tile(own, 2)], axis=1)
        np.add.at(links, pair[0], copies[pair[1]])
        while True:
            best = root.copy()
            np.minimum.at(best, pair[0], root[pair[1]])
            best = np.minimum(best, best[best])
            if (best == root).all():
                break
            root = best
        found = links > 0
        return pa.table({"row": rows[found], "links": links[found], "root": rows[root[found]]})

    return run


def vector_links(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    least: float = 0.93, overlap: int = 3,
) -> DataFrame:
    """One row per vector: how many others of its label have a cosine of ``least`` or more, and its component.

    Vectors that are null, zero or hold null or non-finite components, and
    those without label, link with nothing. Vectors of different lengths don't
    link. Equal vectors link with each other. Repeated rows and null ids count
    as vectors of their own. The search is approximate: it can miss links, but
    those it returns are exact.

    Returns ``id``, ``n_links`` and ``component`` (least id reachable over links).
    """
    staging = Staging(vectors.sparkSession, "vector-links")
    finite = F.forall(F.col("vector"), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    table = staging.keep(
        vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("usable", F.coalesce(finite & F.exists("vector", lambda v: v != 0) & F.col("label").isNotNull(), F.lit(False)))
    )
    same = F.xxhash64("label", "vector", F.size("vector"))
    classed = table.where("usable").withColumn("same", same)
    classes = staging.keep(
        classed.groupBy("same").agg(F.count("*").alias("copies"), F.min("row").alias("row")).join(
            table.select("row", "label", "vector"), "row"
        )
    )
    sizes = classes.groupBy("label", F.size("vector").alias("width")).agg(F.count("*").alias("n"))
    part = ["label", "width"]
    sized = classes.withColumn("width", F.size("vector")).join(sizes, part)
    drawn = F.pmod(F.xxhash64("row"), F.lit(SHARD)) == 0
    pivots = sized.where(drawn).select(*part, F.struct(F.col("row").alias("shard"), F.col("vector").alias("pivot")).alias("p"))
    pivots = pivots.groupBy(*part).agg(F.collect_list("p").alias("pivots"))

    def nearest(batches):
        for batch in batches:
            shards = []
            for x, pivots in zip(batch.column("vector"), batch.column("pivots")):
                if not pivots.is_valid or len(pivots) == 0:
                    shards.append([-1] * overlap)
                    continue
                key = pivots.values.field("shard").to_numpy()
                table = unit_rows(np.stack(pivots.values.field("pivot").to_numpy(zero_copy_only=False)))
                score = table @ unit_rows(x.values.to_numpy()[None])[0]
                best = key[np.argsort(-score, kind="stable")[:overlap]].tolist()
                shards.append(best + best[-1:] * (overlap - len(best)))
            columns = [batch.column(c) for c in ("row", "copies", "vector")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(shards, pa.list_(pa.int64()))], ["row", "copies", "vector", "shards"])

    placed = staging.keep(
        sized.join(pivots, part, "left")
        .select("row", "copies", "vector", "pivots", *part)
        .mapInArrow(nearest, "row long, copies long, vector array<double>, shards array<long>")
        .join(classes.select("row", F.xxhash64("label", F.size("vector")).alias("part")), "row")
        .withColumn("shard", F.explode(F.array_distinct("shards")))
    )
    blocks = placed.groupBy("part", "shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    work = (
        placed.join(blocks, ["part", "shard"])
        .withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("part", "shard", "low", "high", "block", "row", "copies", "vector", "shards")
    )
    found = staging.keep(
        work.groupBy("part", "shard", "low", "high").applyInArrow(_shard_links(least), "row long, links long, root long")
    )
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    parts = components(found.select("row", "root"), staging).toDF("row", "component")
    by_class = (
        classes.select("row", "copies")
        .join(links, "row", "left")
        .join(parts, "row", "left")
        .select(F.col("row").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "row").alias("component"))
    )
    firsts = classed.groupBy("same").agg(F.min("row").alias("first"))
    linked = classed.select("row", "same").join(firsts, "same").join(by_class, "first").select("row", "n_links", "component")
    all_rows = staging.keep(
        table.select("id", "row").join(linked, "row", "left").select(
            "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component")
        )
    )
    least_ids = all_rows.groupBy("component").agg(F.min("id").alias("least_id"))
    return all_rows.join(least_ids, "component").select("id", "n_links", F.col("least_id").alias("component"))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding; the least id of a component is the one to keep."""
    return vector_links(spark.read.parquet(f"{root}/embeddings.parquet")).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"),
    )
