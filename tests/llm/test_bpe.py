"""Token ids against the tokenizers library, words read in pieces against words read whole, and round trips."""

import os
import random

import pytest
from tokenizers import Tokenizer

from sieve.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# made up for the tests: special tokens in texts, odd spaces, marks, letters that change with their case, and empty texts
TEXTS = [
    "Hello, World's <|endoftext|>12a b\n\n c", "<|STARTOFTEXT|>x", "ΑΣ ΣΑΣ İstanbul ǅ", "é ́e ö\x1c\x85 x y", "", None, " \n ",
    "They'll we'd I'M rock'n'roll 's'", "日本語 ①½ 한국어 👩‍👩‍👧 \x00\x7f", "<|endoftext|>" * 3, "x" * 200_000, "mo" * 5000 + " end",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(PATH)


def test_tokens_and_pieces_equal_the_library(spark, vocabulary):
    library = Tokenizer.from_file(PATH)
    rows = spark.createDataFrame([(k, t, "tokens", "id") for k, t in enumerate(TEXTS)] + [(None, "no id", "", "")], "doc_id long, text string, tokens string, id string")
    got = {r.id: r for r in bpe.decoded(bpe.encoded(rows, vocabulary), vocabulary, pieces=True).collect()}
    assert len(got) == len(TEXTS) + 1 and len(got[None].tokens) == 2
    for k, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[k].tokens == ids
        assert got[k].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encoded(rows.limit(0), vocabulary).count() == 0


def test_long_words_are_final_piece_by_piece(vocabulary, monkeypatch):
    """Random words of frequent letters and tokens, read in the shortest pieces, against the same words in one piece."""
    encoder, rng = bpe.Encoder(vocabulary), random.Random(3)
    tokens = [t.removesuffix("</w>") for t in vocabulary.tokens.values() if t.isascii() and "<" not in t]
    words = ["".join(rng.choices(tokens, k=200)) for _ in range(40)] + ["".join(rng.choices("aeomnstr", k=900)) for _ in range(40)]
    words += [c * 1000 for c in "aho.!"]
    whole = [list(encoder.word_tokens(w.encode())) for w in words]
    monkeypatch.setattr(bpe, "PIECE", 1)
    encoder = bpe.Encoder(vocabulary)
    assert encoder.piece + encoder.lookahead < 200
    assert [list(encoder.word_tokens(w.encode())) for w in words] == whole


def test_lookahead_follows_the_merges():
    merges = [("b", "c"), ("a", "bc"), ("x", "abc")]
    names = ["a", "b", "c", "x", "bc", "abc", "xabc"]
    assert bpe.lookahead(bpe.Vocabulary(dict(enumerate(names)), merges, {}, "</w>")) == 3
    assert bpe.lookahead(bpe.Vocabulary({0: "a", 1: "aa"}, [("a", "a")], {}, "</w>")) == 1
    assert bpe.lookahead(bpe.Vocabulary({}, [], {}, "</w>")) == 0


def test_characters_split_over_tokens_are_read_back(spark, vocabulary):
    text = "the 🦸 said: žluťoučký kůň 12 <|endoftext|> x"
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    back = bpe.decoded(bpe.encoded(rows, vocabulary), vocabulary).first().decoded
    assert back.replace(" ", "") == text.replace(" ", "")
    ids = [int(i) for i in next(bpe.Encoder(vocabulary).encode([text]))]
    assert "".join(bpe.Decoder(vocabulary).stream([i] for i in ids)) == back
    assert bpe.Decoder(vocabulary).decode(ids[1:2]) != "" and bpe.Decoder(vocabulary).decode([]) == ""


def test_other_word_rules_are_refused():
    with pytest.raises(ValueError):
        bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
