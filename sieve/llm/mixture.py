"""Choose documents so that each source contributes a wanted number of words.

A document may belong to several sources. Documents are summed by membership
pattern, and a min-cost flow routes the words of each pattern to the quotas of
its sources. Using a pattern's words a second or third time costs more each
time, so repetition is spread as evenly as the quotas allow. The flow graph has
a node per pattern and per source; documents stay on the executors, where a
seeded order decides which of them fill a pattern's share.
"""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.llm.staging import Staging

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def shared_targets(sizes: dict, weights: tuple[float, ...], total: float, limit: float) -> dict:
    """Share ``total`` by repeating weights over the sources, in code-point order with null last.

    No target exceeds ``limit`` times its source's size; what is cut off is
    shared again among the others until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_, left = {}, set(order), total
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and unit * weight[s] >= limit * sizes[s]]
        for s in full or [s for s in order if s in open_]:
            targets[s] = float(limit * sizes[s] if full else unit * weight[s])
            open_.discard(s)
        left = max(0.0, left - sum(targets[s] for s in full))
    return targets


def route(capacity: dict, members: dict, quotas: dict, repeats: int) -> dict:
    """Min-cost flow of words from patterns to the quotas of their sources.

    Each pattern offers its capacity ``repeats`` times; the k-th use of a word
    costs k. Returns the words per (pattern, source). Augments along cheapest
    paths; every augmentation fills an edge.
    """
    edges: list[list] = []  # to, left, cost
    out: dict = {}

    def link(a, b, size, cost):
        for start, end, room, price in ((a, b, size, cost), (b, a, 0.0, -cost)):
            out.setdefault(start, []).append(len(edges))
            edges.append([end, room, price])

    for p, size in capacity.items():
        for k in range(repeats):
            link("from", ("p", p), float(size), k)
        for s in members[p]:
            link(("p", p), ("s", s), float("inf"), 0)
    for s, quota in quotas.items():
        link(("s", s), "to", float(quota), 0)
    least = 1e-6
    while True:
        cost, via, queue = {"from": 0}, {}, deque(["from"])
        while queue:
            node = queue.popleft()
            for e in out.get(node, ()):
                to, room, price = edges[e]
                if room > least and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + price, e
                    queue.append(to)
        if "to" not in via:
            break
        path, node = [], "to"
        while node != "from":
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
    # forward edges have even numbers, and the room of an edge's reverse is what flows through it
    return {(p, edges[e][0][1]): edges[e ^ 1][1] for p in capacity for e in out.get(("p", p), ()) if e % 2 == 0}


def mix(
    documents: DataFrame,
    sources: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """One row per document: how many of its words the mix takes, and for which sources.

    ``sources`` is an array with the sources a document belongs to; null is a
    source of its own. Targets follow ``shared_targets`` with ``share`` times
    all words as the total. A document is taken whole, up to ``repeats`` times.
    Null and empty texts have size 0 and give nothing. An empty table gives an
    empty mix. The order of selection depends on id, text and ``seed`` only, so
    reruns agree; repeated rows are drawn one by one.

    Returns ``id``, ``key`` (hash of id and text), ``sources``, ``size``,
    ``taken`` and ``taken_for`` (a source per copy), with the sizes and targets
    of the document's sources in ``source_sizes`` and ``targets``.
    """
    spark = documents.sparkSession
    staging = Staging(spark, "mixture")
    sized = staging.keep(
        documents.select(
            F.col(doc_id).alias("id"),
            F.xxhash64(doc_id, text).alias("key"),
            F.array_sort(F.array_distinct(sources.cast("array<string>"))).alias("sources"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
        .withColumn("pattern", F.to_json(F.struct("sources")))
        .withColumn("draw", F.xxhash64(F.lit(seed), "id", "key"))
    )
    capacity = {r.pattern: r.size for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    members = {p: json.loads(p).get("sources") or [] for p in capacity}
    sizes: dict = {}
    for p, size in capacity.items():
        for s in members[p]:
            sizes[s] = sizes.get(s, 0) + size
    quotas = shared_targets(sizes, weights, share * sum(capacity.values()), repeats)
    flow = route(capacity, members, quotas, repeats)
    plan = []
    for p, size in capacity.items():
        ends, done = [], 0.0
        for s in members[p]:
            done += flow[p, s]
            ends.append((s, done))
        own = members[p]
        laps = min(repeats, int((done + 1e-3) // size)) if size else 0
        plan.append((p, float(size), done, laps, max(0.0, done - laps * size), ends, [sizes[s] for s in own], [quotas[s] for s in own]))
    plan = spark.createDataFrame(
        plan,
        "pattern string, capacity double, flow double, laps int, rest double, ends array<struct<source: string, end: double>>, "
        "source_sizes array<long>, targets array<double>",
    )
    slot = F.shiftrightunsigned("draw", 52)
    within = Window.partitionBy("pattern", "slot").orderBy("draw", "id", "key").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("pattern").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (
        sized.groupBy("pattern", slot.alias("slot"))
        .agg(F.sum("size").alias("slot_size"))
        .select("pattern", "slot", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("before"))
    )
    end = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size")
    placed = staging.keep(
        sized.withColumn("slot", slot).join(slots, ["pattern", "slot"]).withColumn("end", end)
        .withColumn("row", F.monotonically_increasing_id()).select("pattern", "row", "id", "key", "sources", "size", "end")
    ).join(F.broadcast(plan), "pattern")
    drawn = (F.col("size") > 0) & (F.col("end") <= F.col("rest") + 1e-3)
    last = _fillers(placed.withColumn("drawn", drawn)).withColumn("fills", F.lit(True))
    out = placed.join(last, "row", "left").withColumn("fills", F.coalesce("fills", F.lit(False)))
    # where each copy stands in what flows to the sources, one after the other
    middle = F.col("end") - F.col("size") / 2
    laps = F.transform(F.filter(F.sequence(F.lit(1), F.lit(repeats)), lambda k: k <= F.col("laps")), lambda k: middle + (k - 1) * F.col("capacity"))
    more = F.when(drawn, F.array(middle + F.col("laps") * F.col("capacity"))).when(F.col("fills"), F.array(F.col("flow") - 0.5))
    copies = F.when(F.col("size") > 0, F.concat(laps, F.coalesce(more, F.array().cast("array<double>")))).otherwise(F.array().cast("array<double>"))
    return out.withColumn(
        "taken_for", F.transform(copies, lambda at: F.filter("ends", lambda end: at < end["end"])[0]["source"])
    ).select(
        "id", "key", "sources", "size", (F.col("size") * F.size("taken_for")).alias("taken"), "taken_for", "source_sizes", "targets",
    )


#: Documents of about one size (a power of two) among which those that fill a gap are chosen.
CHOICES = 4


def _fillers(placed: DataFrame) -> DataFrame:
    """``row`` of further documents that bring each pattern's words nearest to its share.

    Documents drawn whole leave a gap smaller than the next one. The largest
    that fit go in first, and at the end the smallest left if it overshoots by less than
    it closes. A few documents of each size are enough to choose from.
    """
    filled = F.coalesce(F.max(F.when(F.col("drawn"), F.col("end"))), F.lit(0))
    gaps = placed.groupBy("pattern").agg((F.max("rest") - filled).alias("gap")).where("gap >= 0.5")
    # a row per pattern, all of which the plan holds already
    open_ = placed.where("size > 0 and not drawn").select("pattern", "row", "size", "end", "key").join(F.broadcast(gaps), "pattern")
    order = Window.partitionBy("pattern", F.floor(F.log2("size"))).orderBy("end", "key", "row")
    some = open_.where("size < 2 * gap").withColumn("at", F.row_number().over(order)).where(F.col("at") <= CHOICES)
    listed = some.groupBy("pattern").agg(F.max("gap").alias("gap"), F.sort_array(F.collect_list(F.struct("size", "end", "key", "row")), False).alias("choices"))
    start = F.struct(F.col("gap").cast("double").alias("gap"), F.array().cast("array<bigint>").alias("rows"), F.lit(None).cast("struct<size: bigint, row: bigint>").alias("least"))

    def take(so_far: Column, one: Column) -> Column:
        fits = one["size"] <= so_far["gap"]
        return F.struct(
            F.when(fits, so_far["gap"] - one["size"]).otherwise(so_far["gap"]).alias("gap"),
            F.when(fits, F.array_append(so_far["rows"], one["row"])).otherwise(so_far["rows"]).alias("rows"),
            F.when(fits, so_far["least"]).otherwise(F.struct(one["size"].alias("size"), one["row"].alias("row"))).alias("least"),
        )

    def end(found: Column) -> Column:
        closer = F.coalesce(found["least"]["size"] < 2 * found["gap"], F.lit(False))
        return F.when(closer, F.array_append(found["rows"], found["least"]["row"])).otherwise(found["rows"])

    return listed.select(F.explode(F.aggregate("choices", start, take, end)).alias("row"))


def mixed_copies(documents: DataFrame, sources: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that the mix takes, with all their columns and ``copies``, how often each is to be used.

    Rows that agree in id and text are taken as often as any of them.
    """
    taken = mix(documents, sources, doc_id, text).groupBy("key").agg(F.max(F.size("taken_for")).alias("copies"))
    taken = taken.where("copies > 0").select(F.col("key").alias("_key"), F.col("copies").alias("_copies"))
    joined = documents.join(taken, F.xxhash64(doc_id, text) == F.col("_key"))
    return joined.select(*(documents[c] for c in documents.columns if c != "copies"), F.col("_copies").alias("copies"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, beside its source's size and target."""
    mixed = mix(spark.read.parquet(f"{root}/documents.parquet"), F.array("source"))
    return mixed.select(
        F.col("id").alias("doc_id"),
        "size",
        F.col("source_sizes")[0].alias("source_size"),
        F.col("targets")[0].alias("target"),
        "taken",
    )
