"""Byte-pair encoding as a streaming transducer with bounded lookahead, and incremental decoding.

Text that follows can change the tokens at the end of what was read so far, but
only up to a distance that the list of merges fixes (``lookahead``). A word is
therefore read in pieces: tokens that end farther back than that are final and
leave the buffer at once, so a word of any length needs constant memory.
Decoding feeds the bytes of one token after another to a state machine that
gives text as soon as its characters are complete.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Longest word in bytes that is merged whole, and bytes that a longer word's buffer takes in at a time.
SHORT, PIECE = 64, 1024
#: Characters of a text that are split at a time, words that are merged together, and words that a task remembers at most.
STRETCH, TOGETHER, REMEMBERED = 1 << 16, 1 << 17, 1 << 18
#: Rows that are held in Python at a time.
ROWS = 500

_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_SPACE = re.compile("[ \n]")
_ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
#: What the vocabulary file has to say for its words to be those of the two patterns above.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_WORD_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_names() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Vocabulary(NamedTuple):
    """Tokens by id, merges by rank, special tokens, and the mark that ends a word."""

    tokens: dict[int, str]
    merges: list[tuple[str, str]]
    special: dict[str, int]
    word_end: str


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file with lower-cased words, byte-level merges and word ends.

    Files with other rules for words are refused, as their tokens would differ.
    """
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    kinds = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
    splits = [p.get("pattern", {}).get("Regex") for p in (rules["pre_tokenizer"] or {}).get("pretokenizers", [])]
    if kinds != _NORMALIZERS or splits[:1] != [_WORD_RULE] or not rules["model"]["end_of_word_suffix"]:
        raise ValueError(f"{path}: the rules for words aren't those that this encoder follows")
    special = {t["content"]: t["id"] for t in rules["added_tokens"]}
    tokens = {i: t for t, i in rules["model"]["vocab"].items()} | {i: t for t, i in special.items()}
    return Vocabulary(tokens, [tuple(m) for m in rules["model"]["merges"]], special, rules["model"]["end_of_word_suffix"])


def lookahead(vocabulary: Vocabulary) -> int:
    """Bytes before the end of what was read whose tokens may still change.

    Follows the merges in order. ``open_[t]`` is how far back the undecided part
    can begin if ``t`` is the token there. Merging (u, v) makes a decided u
    undecided where an undecided v may follow it.
    """
    size = lambda token: len(token.removesuffix(vocabulary.word_end))
    open_ = {t: 0 for t in vocabulary.tokens.values() if size(t) == 1}
    for u, v in vocabulary.merges:
        if v in open_:
            open_[u] = max(open_.get(u, 0), open_[v] + size(u))
        if u in open_:
            open_[u + v] = max(open_.get(u + v, 0), open_[u])
    return max(open_.values(), default=0)


class Encoder:
    """Token ids of texts; remembers those of the words that it met.

    White space always ends a word, so only words longer than ``SHORT`` bytes
    need to be read in pieces. The others are merged many at a time.
    """

    def __init__(self, vocabulary: Vocabulary):
        ids = {t: i for i, t in vocabulary.tokens.items()}
        end, names = vocabulary.word_end, byte_names()
        self.inner = np.array([ids[n] for n in names])
        self.last = np.array([ids[n + end] for n in names])
        self.merges = {(ids[u], ids[v]): (rank, ids[u + v]) for rank, (u, v) in enumerate(vocabulary.merges)}
        self.width = max(ids.values()) + 1
        table = sorted((u * self.width + v, *merge) for (u, v), merge in self.merges.items())
        self.pairs, self.ranks, self.made = np.array(table or [(-1, 0, 0)]).T.copy()
        self.length = {i: len(t.removesuffix(end)) for i, t in vocabulary.tokens.items()}
        self.lookahead = lookahead(vocabulary)
        self.piece = max(PIECE, *self.length.values())  # at least one token becomes final with each piece
        self.special = {mark: np.int32(i).tobytes() for mark, i in vocabulary.special.items()}
        self.marks = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.known: dict[str, bytes] = dict(self.special)

    def _merged(self, ids: list[int]) -> list[int]:
        """Apply the merges to one long piece, lowest rank and then leftmost first."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        waiting = [(m[0], k, m[1], pair) for k, pair in enumerate(zip(ids, ids[1:])) if (m := self.merges.get(pair))]
        heapq.heapify(waiting)
        while waiting:
            _, k, made, pair = heapq.heappop(waiting)
            follower = after[k]
            if follower < 0 or (ids[k], ids[follower]) != pair:
                continue
            ids[k], ids[follower] = made, -1
            after[k] = after[follower]
            if after[k] >= 0:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] >= 0 and (m := self.merges.get(pair := (ids[left], ids[after[left]]))):
                    heapq.heappush(waiting, (m[0], left, m[1], pair))
        return [i for i in ids if i >= 0]

    def word_tokens(self, word: bytes) -> Iterator[int]:
        """Tokens of one word, each given once no later byte can change it."""
        start = 0
        while len(word) - start > self.piece + self.lookahead + 1:
            stop = start + self.piece + self.lookahead
            for token in self._merged(self.inner[list(word[start:stop])].tolist()):
                if start + self.length[token] > stop - self.lookahead:
                    break
                yield token
                start += self.length[token]
        yield from self._merged([*self.inner[list(word[start:-1])].tolist(), int(self.last[word[-1]])])

    def _merged_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many words one after the other, and where each word's tokens end: one merge in every word at a time."""
        ends = np.cumsum([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        ids, word = self.inner[data], np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        ids[ends - 1] = self.last[data[ends - 1]]
        done = []
        while len(ids):
            pair = ids[:-1] * self.width + ids[1:]
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.full(len(ids), len(self.merges))
            rank[:-1] = np.where((self.pairs[place] == pair) & (word[:-1] == word[1:]), self.ranks[place], rank[:-1])
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            open_ = best < len(self.merges)
            done.append((word[~open_], ids[~open_]))
            at = np.flatnonzero((rank == best) & open_)
            at = at[np.diff(word[at], prepend=-1) != 0]
            ids[at] = self.made[place[at]]
            open_[at + 1] = False
            ids, word = ids[open_], word[open_]
        word, ids = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(word, kind="stable")
        return ids[order], np.searchsorted(word[order], np.arange(len(words)), side="right")

    def _learn(self, words: Iterable[str]) -> None:
        """Remember the tokens of words that aren't known yet."""
        if len(self.known) >= REMEMBERED:
            self.known = dict(self.special)
        new = {w: w.encode() for w in words if w not in self.known}
        short = {w: b for w, b in new.items() if len(b) <= SHORT}
        if short:
            ids, ends = self._merged_together(list(short.values()))
            raw, start = ids.astype(np.int32).tobytes(), 0
            for w, end in zip(short, (4 * ends).tolist()):
                self.known[w] = raw[start:end]
                start = end

    def _long(self, word: str) -> bytes:
        return np.fromiter(self.word_tokens(word.encode()), np.int32).tobytes()

    def _words(self, text: str) -> Iterator[list[str]]:
        """The words of a text without special tokens, stretch by stretch, each cut before white space."""
        start = 0
        while start < len(text):
            cut = _SPACE.search(text, start + STRETCH)
            stretch = text[start : cut.start() if cut else len(text)]
            start += len(stretch)
            if stretch.isascii():
                yield _ASCII_WORD.findall(stretch.lower())
            else:  # one letter at a time: a final sigma has no form of its own here
                yield _WORD.findall(unicodedata.normalize("NFC", stretch).replace("Σ", "σ").lower())

    def _stretches(self, text: str) -> Iterator[list[str]]:
        start = 0
        for mark in self.marks.finditer(text):
            yield from self._words(text[start : mark.start()])
            yield [mark[0]]
            start = mark.end()
        yield from self._words(text[start:] if start else text)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of each text; the strings of special tokens in it become those tokens."""
        waiting: list[list[str]] = []
        texts_of: list[int] = []
        out: list[list[bytes]] = []
        size = 0

        def flush() -> None:
            self._learn(set().union(*waiting))
            known = self.known.get
            for text, words in zip(texts_of, waiting):
                out[text].append(b"".join([known(word) or self._long(word) for word in words]))
            waiting.clear()
            texts_of.clear()

        for text in texts:
            out.append([])
            for words in self._stretches(text):
                waiting.append(words)
                texts_of.append(len(out) - 1)
                size += len(words)
                if size >= TOGETHER:
                    flush()
                    size = 0
            if not waiting:
                yield from (np.frombuffer(b"".join(parts), np.int32) for parts in out)
                out = []
        flush()
        yield from (np.frombuffer(b"".join(parts), np.int32) for parts in out)


class Decoder:
    """Text of token ids, as pieces (the names of the tokens, with a space between them) or as readable text."""

    def __init__(self, vocabulary: Vocabulary, pieces: bool = False):
        value = {name: byte for byte, name in enumerate(byte_names())}
        end = vocabulary.word_end

        def content(token: str) -> bytes:
            if pieces or token in vocabulary.special:
                return token.encode()
            return bytes(value[c] for c in token.removesuffix(end)) + b" " * token.endswith(end)

        size = max(vocabulary.tokens, default=-1) + 1
        self.bytes = [content(vocabulary.tokens[i]) if i in vocabulary.tokens else b"" for i in range(size)]
        self.between = b" " if pieces else b""

    def stream(self, ids: Iterable[list[int]]) -> Iterator[str]:
        """Text of lists of ids that follow each other; a character may begin in one list and end in a later one."""
        machine, between = codecs.getincrementaldecoder("utf-8")("replace"), b""
        for some in ids:
            if len(some):
                yield machine.decode(between + self.between.join([self.bytes[i] for i in some]))
                between = self.between
        yield machine.decode(b"", True)

    def decode(self, ids: list[int]) -> str:
        return "".join(self.stream(ids[k : k + STRETCH] for k in range(0, len(ids), STRETCH)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(start, ROWS) for start in range(0, batch.num_rows, ROWS))


def encoded(documents: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``tokens`` (list of token ids) of every row.

    Null and empty texts have no tokens. Null ids and repeated rows stay; other
    columns are ignored. Texts of any length are encoded whole. Characters that
    Python's Unicode tables don't know yet count as neither letters nor digits.
    """
    encoder = Encoder(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = list(encoder.encode(value.as_py() or "" for value in batch.column("text")))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), tokens], ["id", "tokens"])

    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(run, f"id {documents.schema[doc_id].dataType.simpleString()}, tokens array<int>")


def decoded(tokens: DataFrame, vocabulary: Vocabulary, pieces: bool = False) -> DataFrame:
    """Add ``decoded``, the text of the token ids in ``tokens``, to the rows that ``encoded`` returns.

    With ``pieces``, the text names the tokens with a space between them;
    otherwise words are followed by a space, and bytes that form no character
    become U+FFFD. A null list gives an empty text.
    """
    decoder = Decoder(vocabulary, pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts = [decoder.decode(value.values.to_numpy() if value.is_valid else []) for value in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return tokens.mapInArrow(run, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in tokens.schema)}, decoded string")


def tokenized_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of the token ids and of the text decoded from them.

    ``tokenizer`` is a vocabulary file, by default the one with word ends in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = encoded(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
    return decoded(tokens, vocabulary, pieces=True).select(
        F.col("id").alias("doc_id"),
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
