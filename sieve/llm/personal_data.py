"""Find personal data by patterns and by a character tagger that learned from them.

The patterns give spans that always count: e-mail and IP addresses, card and
phone numbers. A bidirectional LSTM with a CRF on top, trained in numpy on a
bounded sample of such spans, reads the text around every digit and at sign in
overlapping windows and adds spans that look alike but miss a pattern. Every
window is decoded as a whole; a character's tag comes from the window in whose
middle it stands, and spans form over the whole text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm.staging import Staging

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # number of the kind, start, end

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A run of digits with three dotted parts, or just the run, so that it is read once.
_IP = re.compile(r"[0-9]++(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def pattern_spans(text: str, refused: list[Span] | None = None) -> list[Span]:
    """The spans of the four patterns, by kind and start; code points, end exclusive.

    Addresses with a part over 255 and card numbers with a wrong check digit
    are no personal data; they go to ``refused``.
    """
    out: list[Span] = []
    refused = [] if refused is None else refused
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _NAME:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at)):
            out.append((0, start, found.end()))
            done = found.end()
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if m[1]:
            small = all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))
            (out if small else refused).append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19:
            (out if _luhn(digits) else refused).append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((3, *m.span()))
    return out


#: Characters per window and in its middle, and size of the hidden state. Tags: 0 outside, then first and inner per kind.
WIDTH, MIDDLE, HIDDEN, TAGS = 64, 32, 16, 1 + 2 * len(KINDS)
_SIGNS = "@.-_+%() \n=\"':/,"


def _classes() -> np.ndarray:
    table = np.full(129, 1, np.int64)
    table[128] = 2
    table[0x30:0x3A], table[0x41:0x5B], table[0x61:0x7B] = 3, 4, 5
    for k, sign in enumerate(_SIGNS):
        table[ord(sign)] = 6 + k
    return table


_CLASSES, _DIGIT, _AT = _classes(), 3, 6
CLASSES = 6 + len(_SIGNS)


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the windows near digits and at signs, and the character classes in each, 0 outside the text."""
    codes = _CLASSES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]
    near = np.flatnonzero((codes == _DIGIT) | (codes == _AT)) // MIDDLE
    number = np.unique(np.concatenate([near - 1, near, near + 1]))
    number = number[(number >= 0) & (number * MIDDLE < len(codes))]
    place = number[:, None] * MIDDLE - (WIDTH - MIDDLE) // 2 + np.arange(WIDTH)
    inside = (place >= 0) & (place < len(codes))
    return number, np.where(inside, codes[np.clip(place, 0, max(len(codes) - 1, 0))], 0)


class Tagger:
    """Bidirectional LSTM over character classes with a linear-chain CRF."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.w = {"move": np.zeros((TAGS, TAGS)), "bias": np.zeros(TAGS)}
        for side in "fb":
            self.w |= {
                f"in_{side}": draw(0, 0.3, (CLASSES, 4 * HIDDEN)),
                f"loop_{side}": draw(0, 0.2, (HIDDEN, 4 * HIDDEN)),
                f"out_{side}": draw(0, 0.3, (HIDDEN, TAGS)),
            }
            self.w[f"in_{side}"][:, HIDDEN : 2 * HIDDEN] += 1  # remember at first

    def _read(self, x: np.ndarray, side: str) -> list[tuple[np.ndarray, ...]]:
        """States after each character: gates, cell, hidden state, and the two before."""
        h = c = np.zeros((len(x), HIDDEN))
        out = []
        for t in range(x.shape[1]) if side == "f" else reversed(range(x.shape[1])):
            z = self.w[f"in_{side}"][x[:, t]] + h @ self.w[f"loop_{side}"]
            gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN :])
            cell = f * c + i * g
            out.append((i, f, o, g, cell, c, h))
            h, c = o * np.tanh(cell), cell
        return out

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, dict]:
        """Score of each tag for each character, and the states that gave it."""
        states = {side: self._read(x, side) for side in "fb"}
        total = np.tile(self.w["bias"], (*x.shape, 1))
        for side, read in states.items():
            hidden = np.stack([s[2] * np.tanh(s[4]) for s in read], axis=1)
            total += (hidden if side == "f" else hidden[:, ::-1]) @ self.w[f"out_{side}"]
        return total, states

    def tags(self, x: np.ndarray) -> np.ndarray:
        """Best sequence of tags for each window."""
        scores, _ = self.scores(x)
        best, back = scores[:, 0], []
        for t in range(1, x.shape[1]):
            ways = best[:, :, None] + self.w["move"]
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, t]
        out = [best.argmax(axis=1)]
        for before in reversed(back):
            out.append(before[np.arange(len(x)), out[-1]])
        return np.stack(out[::-1], axis=1)

    def gradient(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the log-likelihood of the tags ``y``."""
        scores, states = self.scores(x)
        n, steps = x.shape
        move = self.w["move"]
        log_sum = lambda a, axis: (m := a.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(np.exp(a - m).sum(axis=axis))
        ahead, behind = [scores[:, 0]], [np.zeros((n, TAGS))]
        for t in range(1, steps):
            ahead.append(log_sum(ahead[-1][:, :, None] + move, 1) + scores[:, t])
            behind.append(log_sum((behind[-1] + scores[:, steps - t])[:, None, :] + move, 2))
        behind.reverse()
        norm = log_sum(ahead[-1], 1)[:, None]
        one = np.eye(TAGS)[y]
        delta = one - np.exp(np.stack(ahead, axis=1) + np.stack(behind, axis=1) - norm[:, None])
        out = {"bias": delta.sum(axis=(0, 1)), "move": np.einsum("nti,ntj->ij", one[:, :-1], one[:, 1:])}
        for t in range(1, steps):
            pair = ahead[t - 1][:, :, None] + move + (scores[:, t] + behind[t] - norm)[:, None, :]
            out["move"] = out["move"] - np.exp(pair).sum(axis=0)
        for side, read in states.items():
            w_in, w_loop, w_out = np.zeros((CLASSES, 4 * HIDDEN)), np.zeros((HIDDEN, 4 * HIDDEN)), np.zeros((HIDDEN, TAGS))
            dh = dc = np.zeros((n, HIDDEN))
            order = range(steps) if side == "f" else range(steps - 1, -1, -1)
            for t, (i, f, o, g, cell, before, h) in reversed(list(zip(order, read))):
                squashed = np.tanh(cell)
                w_out += (o * squashed).T @ delta[:, t]
                dh = dh + delta[:, t] @ self.w[f"out_{side}"].T
                dc = dc + dh * o * (1 - squashed**2)
                dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                np.add.at(w_in, x[:, t], dz)
                w_loop += h.T @ dz
                dh, dc = dz @ self.w[f"loop_{side}"].T, dc * f
            out |= {f"in_{side}": w_in, f"loop_{side}": w_loop, f"out_{side}": w_out}
        return out

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.02, seed: int = 0) -> Tagger:
        """Maximise the likelihood of the tags with Adam."""
        first, second, step = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2)), None, 0
        first, second = first
        shuffle = np.random.default_rng(seed).permutation
        for _ in range(epochs):
            for rows in np.array_split(shuffle(len(x)), max(1, len(x) // batch)) if len(x) else ():
                step += 1
                for k, g in self.gradient(x[rows], y[rows]).items():
                    g = np.clip(g / len(rows), -1, 1)
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    self.w[k] += rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return self


def _tagged(text: str, spans: list[Span]) -> np.ndarray:
    tags = np.zeros(len(text), np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * kind
        tags[start] = 1 + 2 * kind
    return tags


def _spans_of(tags: np.ndarray) -> list[Span]:
    """Runs of one kind; a first tag begins a new one."""
    kind = (tags + 1) // 2
    edge = np.flatnonzero((np.diff(kind, prepend=0) != 0) | (tags % 2 == 1))
    ends = np.append(edge[1:], len(tags))
    return [(int(kind[a]) - 1, int(a), int(b)) for a, b in zip(edge, ends) if kind[a]]


def added_spans(text: str, found: list[Span], number: np.ndarray, tags: np.ndarray) -> list[Span]:
    """Spans that the tags of the windows give apart from those ``found``, which includes refused ones: of 6 characters or more, with a digit or at sign."""
    side = (WIDTH - MIDDLE) // 2
    whole = np.zeros((int(number.max()) + 2) * MIDDLE if len(number) else 0, np.int64)
    whole[(number[:, None] * MIDDLE + np.arange(MIDDLE)).ravel()] = tags[:, side : side + MIDDLE].ravel()
    taken = np.zeros(len(text), bool)
    for _, start, end in found:
        taken[start:end] = True
    return [s for s in _spans_of(whole[: len(text)]) if s[2] - s[1] >= 6 and not taken[s[1] : s[2]].any() and re.search("[0-9@]", text[s[1] : s[2]])]


def learn_tagger(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", rows: int = 4000) -> Tagger:
    """Train on the pattern spans of at most ``rows`` documents with digits or at signs, drawn by a hash.

    Each gives the windows at up to eight places, half of them with personal data if it has any.
    """
    staging = Staging(documents.sparkSession, "tagger")
    key = F.xxhash64(doc_id, text)
    drawn = documents.where(F.col(text).rlike("[0-9@]")).select(key.alias("drawn")).distinct()
    drawn = staging.keep(drawn.orderBy(F.xxhash64("drawn"), "drawn").limit(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xs, ys = [], []
            for value in batch.column("text").to_pylist():
                number, x = windows(value)
                tags = np.concatenate([np.zeros(WIDTH, np.int64), _tagged(value, pattern_spans(value)), np.zeros(2 * WIDTH, np.int64)])
                y = tags[number[:, None] * MIDDLE + WIDTH - (WIDTH - MIDDLE) // 2 + np.arange(WIDTH)]
                some = np.argsort(~(y > 0).any(axis=1), kind="stable")
                some = np.unique(np.concatenate([some[:4], some[-4:]]))
                xs += x[some].tolist()
                ys += y[some].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.list_(pa.int64())) for v in (xs, ys)], ["x", "y"])

    sample = documents.select(F.col(text).alias("text"), key.alias("key"))
    sample = sample.join(F.broadcast(drawn), F.col("key") == F.col("drawn")).select("text")
    table = sample.mapInArrow(run, "x array<long>, y array<long>").toArrow()
    if not table.num_rows:
        return Tagger()
    x, y = (np.array(table[c].to_pylist()) for c in "xy")
    order = np.lexsort((*x.T[::8], *y.T[::8]))
    return Tagger().fit(x[order], y[order])


def personal_data(documents: DataFrame, tagger: Tagger, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` with ``found`` (pattern spans) and ``added`` (those of the tagger) for every row.

    A span has kind, start and end in code points. Null texts are empty; null
    ids and repeated rows stay; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        telling = re.compile("[0-9@]")
        for batch in batches:
            found: list[list[Span]] = [[] for _ in range(batch.num_rows)]
            added: list[list[Span]] = [[] for _ in range(batch.num_rows)]
            waiting, size = [], 0
            for row, value in enumerate(batch.column("text")):
                value = value.as_py()
                if value and telling.search(value):
                    refused: list[Span] = []
                    found[row] = pattern_spans(value, refused)
                    waiting.append((row, value, refused, *windows(value)))
                    size += len(waiting[-1][3])
                if waiting and (size > 2000 or row + 1 == batch.num_rows):
                    tags = np.concatenate([tagger.tags(part) for part in np.array_split(np.concatenate([w[4] for w in waiting]), size // 2000 + 1)])
                    for own, text_, refused, number, x in waiting:
                        added[own] = added_spans(text_, found[own] + refused, number, tags[: len(x)])
                        tags = tags[len(x) :]
                    waiting, size = [], 0
            spans = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in part], one) for part in (found, added)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *spans], ["id", "found", "added"])

    span = "array<struct<kind: int, start: int, end: int>>"
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(run, f"id {documents.schema[doc_id].dataType.simpleString()}, found {span}, added {span}")


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts by kind and a digest of the pattern spans, and all spans as text."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    spans = personal_data(documents, learn_tagger(documents))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda column: F.array_join(
        F.transform(F.array_sort(column), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return spans.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(listed(F.col("found")), 256).alias("base_sha256"),
        listed(F.concat("found", "added")).alias("spans"),
    )
