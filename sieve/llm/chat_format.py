"""Repair the roles of conversations at least cost and render them as chat text.

A legal conversation has an optional system turn, then user and assistant in
turns. A turn may merge with the one before it, take another role, or have an
empty turn put before it, each at a cost. Dynamic programming over the states
of that automaton picks the cheapest way through a conversation.

Costs of stretches combine like a matrix product, so a long conversation is cut
into stretches: each gives its cost from any state to any other, the states at
the cuts follow from those, and every stretch is then repaired on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.staging import Staging

#: States: nothing yet, or the role of the last turn. Which roles may follow each.
ROLES = ("", "system", "user", "assistant")
LEGAL = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
#: Cost of merging a turn into the one before, of an empty turn, of another role, and of a role for an unknown one.
MERGE, INSERT, RELABEL, NAME = 2, 3, 4, 1
#: Turns of a stretch.
STRETCH = 4096
_NEVER = 1 << 40


def _moves(role: str | None) -> list[tuple[int, int, int, str, int]]:
    """Ways to place a turn of this role: state before, state after, cost, action, role of an empty turn or 0."""
    given = ROLES.index(role) if role in ROLES[1:] else 0
    price = lambda state: 0 if state == given else RELABEL if given else NAME
    said = lambda state: "keep" if state == given else "relabel"
    moves = [(s, t, price(t), said(t), 0) for s in LEGAL for t in LEGAL[s]]
    moves += [(s, t, INSERT + price(t), f"insert, {said(t)}", x) for s in LEGAL for x in LEGAL[s] for t in LEGAL[x]]
    return moves + [(s, s, MERGE + price(s), "merge", 0) for s in (1, 2, 3)]


_BEST: dict = {}
for _role in (*ROLES[1:], None):
    _BEST[_role] = {}
    for _move in sorted(_moves(_role), key=lambda m: (m[2], m[3], m[4])):
        _BEST[_role].setdefault(_move[:2], _move[2:])
_COST = {r: np.array([[best.get((s, t), (_NEVER,))[0] for t in range(4)] for s in range(4)]) for r, best in _BEST.items()}


def _known(role: str | None) -> str | None:
    role = (role or "").strip().lower()
    return role if role in ROLES[1:] else None


def repair(roles: list[str | None], start: int = 0, end: int = -1) -> tuple[int, list[tuple[int, str, int]]]:
    """Least cost from state ``start`` to ``end`` (-1: any), and per turn its new state, action and empty turn."""
    total, back = np.full(4, _NEVER), []
    total[start] = 0
    for role in map(_known, roles):
        ways = total[:, None] + _COST[role]
        back.append(ways.argmin(axis=0))
        total = ways.min(axis=0)
    state = int(total.argmin()) if end < 0 else end
    cost, out = int(total[state]), []
    for role, before in zip(map(_known, reversed(roles)), reversed(back)):
        earlier = int(before[state])
        _, action, empty = _BEST[role][earlier, state]
        out.append((state, action, empty))
        state = earlier
    return cost, out[::-1]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the sorted turns of a partition, and the stretches of one conversation each."""
    place = stretch = TaskContext.get().partitionId() << 40
    last, length = None, STRETCH
    for batch in batches:
        own = np.empty(batch.num_rows, np.int64)
        for i, conversation in enumerate(batch.column("id").to_pylist()):
            if length == STRETCH or conversation != last:
                stretch, length, last = place + i, 0, conversation
            own[i], length = stretch, length + 1
        places = pa.array(np.arange(place, place + batch.num_rows))
        place += batch.num_rows
        yield pa.RecordBatch.from_arrays([*batch.columns, places, pa.array(own)], [*batch.schema.names, "place", "stretch"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each stretch, from batches in which they stand together."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        stretch = batch.column("stretch").to_numpy()
        cuts = np.flatnonzero(np.diff(stretch)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(stretch)]):
            part = batch.slice(low, high - low)
            if rest and rest[0].column("stretch")[0] != part.column("stretch")[0]:
                yield pa.Table.from_batches(rest)
                rest = []
            if part.num_rows:
                rest.append(part)
    if rest:
        yield pa.Table.from_batches(rest)


def _costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in _runs(batches):
        total = np.where(np.eye(4, dtype=bool), 0, _NEVER)
        for role in map(_known, run["role"].to_pylist()):
            total = np.minimum((total[:, :, None] + _COST[role][None]).min(axis=1), _NEVER)
        yield pa.RecordBatch.from_arrays(
            [run["stretch"][:1].combine_chunks(), pa.array([total.ravel().tolist()])], ["stretch", "costs"]
        )


def _join_stretches(table: pa.Table) -> pa.Table:
    """For the stretches of one conversation: states at their ends, from their costs, and which is the last."""
    table = table.sort_by("stretch")
    total, back = np.array([0, _NEVER, _NEVER, _NEVER]), []
    for costs in table["costs"].to_pylist():
        ways = total[:, None] + np.reshape(costs, (4, 4))
        back.append(ways.argmin(axis=0))
        total = ways.min(axis=0)
    ends = [int(total.argmin())]
    for before in reversed(back):
        ends.append(int(before[ends[-1]]))
    ends.reverse()
    last = [i + 1 == len(back) for i in range(len(back))]
    return pa.table(
        {"stretch": table["stretch"], "start": pa.array(ends[:-1], pa.int32()), "end": pa.array(ends[1:], pa.int32()), "last": last}
    )


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in _runs(batches):
        start, last = run["start"][0].as_py() or 0, run["last"][0].as_py() is not False
        end = run["end"][0].as_py()
        _, turns = repair(run["role"].to_pylist(), start, -1 if end is None else end)
        pieces = []
        for i, (text, (state, action, empty)) in enumerate(zip(run["text"].to_pylist(), turns)):
            close = "<|im_end|>\n"
            opening = close * (i > 0 or start > 0) + f"<|im_start|>{ROLES[empty]}\n{close}" * (empty > 0)
            opening = "\n" if action == "merge" else f"{opening}<|im_start|>{ROLES[state]}\n"
            pieces.append(opening + (text or "") + close * (last and i + 1 == len(turns)))
        yield pa.RecordBatch.from_arrays(
            [
                *(run[c].combine_chunks() for c in ("id", "place")),
                pa.array([ROLES[s] for s, _, _ in turns]),
                pa.array([a for _, a, _ in turns]),
                pa.array(pieces, pa.string()),
            ],
            ["id", "place", "role", "action", "piece"],
        )


def formatted_turns(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per turn with its role after repair and its piece of the rendered conversation.

    The pieces of a conversation in order of ``place``, one after the other, are
    its chat text. Turns follow their number, null first, then role and text, so
    repeated turns stand together and merge. Roles other than system, user and
    assistant, null among them, count as unknown. Null texts are empty. Turns
    without conversation id form one conversation; other columns are ignored.

    Returns ``id``, ``place``, ``role``, ``action`` (keep, relabel, merge, or
    one of the first two after an insertion) and ``piece``.
    """
    staging = Staging(turns.sparkSession, "chat")
    kind = turns.schema[conv_id].dataType.simpleString()
    order = ["id", "turn", "role", "text"]
    source = turns.select(*(F.col(c).alias(name) for c, name in zip((conv_id, turn, role, text), order)))
    placed = staging.keep(
        source.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("id", "role", "text")
        .mapInArrow(_stretches, f"id {kind}, role string, text string, place long, stretch long")
    )
    together = lambda df: df.repartition("stretch").sortWithinPartitions("stretch", "place")
    several = placed.groupBy("id").agg(F.min("stretch").alias("a"), F.max("stretch").alias("b")).where("a < b").select(F.col("id").alias("_id"))
    cut = placed.join(several, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    owners = cut.select("id", "stretch").distinct()
    costs = together(cut.select("stretch", "place", "role")).mapInArrow(_costs, "stretch long, costs array<long>")
    ends = owners.join(costs, "stretch").groupBy("id").applyInArrow(
        lambda table: _join_stretches(table), "stretch long, start int, end int, last boolean"
    )
    return together(placed.join(ends, "stretch", "left")).mapInArrow(
        _rendered, f"id {kind}, place long, role string, action string, piece string"
    )


def chat_turns(spark: SparkSession, root: str) -> DataFrame:
    """Every turn of every conversation with its repaired role and its piece of chat text."""
    return formatted_turns(spark.read.parquet(f"{root}/conversations.parquet")).withColumnRenamed("id", "conv_id")
