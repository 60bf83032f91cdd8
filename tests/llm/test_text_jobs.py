"""Each operator against a plain version of its definition, on small tables with odd rows."""

import glob
import hashlib
import random
import re

import numpy as np
import pytest

from sieve.llm import contamination, mixture, ngram_join, personal_data, quality, repeated_spans
from sieve.llm import chat_format, toxicity, vector_links
from sieve.llm.toxicity import maximal_segments
from sieve.session import work_root

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BASE = " ".join(f"w{i * i % 97}x{i}" for i in range(120))
# made up for the tests: copies, a near copy, shared parts, odd and empty texts, repeated rows and a null id
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE.replace("w1x1 ", "other ")), (4, "short"), (5, "short"), (6, ""), (7, None),
    (8, BASE[:500] + " and something else\nSecond line of it"), (9, "é ü\n\n" + BASE[:450]), (9, "é ü\n\n" + BASE[:450]),
    (None, "No id here, but a line\nSecond line of it"), (11, "a" * 3000), (12, "..., !!"),
]
SCHEMA = "doc_id long, text string, source string, key string, id string, row string, n_chars long"


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, ["a", "b", None][k % 3], "k", "i", "r", len(t or "")) for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_match_brute_force(documents):
    sets = []
    for _, text in TEXTS:
        w = words(text)
        n = min(5, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    close = lambda a, b: bool(a and b) and len(a & b) / len(a | b) >= 0.8
    want = sorted((t[0] or 0, sum(close(s, o) for o in sets) - bool(s)) for t, s in zip(TEXTS, sets))
    got = sorted((r.id or 0, r.n_links) for r in ngram_join.ngram_links(documents).collect())
    assert got == want
    kept = ngram_join.one_per_group(documents)
    assert kept.columns == documents.columns
    assert sum(r.text == BASE or (r.text or "").startswith("w0x0 other") for r in kept.collect()) == 1


def test_one_per_group_keeps_columns_of_any_name(spark):
    rows = [(1, BASE, "a", "b"), (2, BASE, "c", None), (3, "another text", None, "d")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _key string, _gone string")
    left = ngram_join.one_per_group(documents).sort("doc_id").collect()
    assert [tuple(r) for r in left] == [rows[0], rows[2]]


def test_benchmark_hits(spark, documents):
    items = [(1, " ".join(BASE.split()[20:40])), (2, "short"), (3, None), (4, "!"), (5, "nowhere to be found")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if w else ():
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    want = []
    for doc, text in TEXTS:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        want.append((doc or 0, len(w), len(hit), sorted(found)))
    got = contamination.benchmark_hits(documents, benchmark).collect()
    assert sorted((r.id or 0, r.n_words, r.n_hit, r["items"]) for r in got) == sorted(want)
    assert contamination.benchmark_hits(documents, benchmark.limit(0)).where("n_hit > 0").isEmpty()


def test_repeated_spans_match_brute_force(documents):
    texts, counts = [(i, (t or "").encode()) for i, t in TEXTS], {}
    for _, t in texts:
        for i in range(len(t) - 399):
            counts[t[i : i + 400]] = counts.get(t[i : i + 400], 0) + 1
    want = []
    for doc, t in texts:
        gone = {b for i in range(len(t) - 399) if counts[t[i : i + 400]] > 1 for b in (i, i + 399)}
        mask = np.zeros(len(t) + 1, int)
        for i in range(len(t) - 399):
            if counts[t[i : i + 400]] > 1:
                mask[i] += 1
                mask[i + 400] -= 1
        covered = np.cumsum(mask)[: len(t)] > 0
        assert bool(gone) == covered.any()
        want.append((doc or 0, hashlib.sha256(bytes(b for b, c in zip(t, covered) if not c)).hexdigest()))
    got = [(r.id or 0, r.kept_sha256) for r in repeated_spans.repeated_spans(documents).collect()]
    assert sorted(got) == sorted(want)


def test_repeated_spans_leave_only_spans_on_disk(spark, documents):
    root = work_root(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/repeated-spans-*"))
    assert repeated_spans.repeated_spans(documents).count() == len(TEXTS)
    (own,) = set(glob.glob(f"{root}/repeated-spans-*")) - before
    left = [spark.read.parquet(path).columns for path in sorted(glob.glob(f"{own}/*"))]
    assert left == [["key", "low", "high"], ["key", "start"]]


def test_mixture(documents):
    from pyspark.sql import functions as F

    mixed = mixture.mix(documents, F.array("source")).collect()
    assert len(mixed) == len(TEXTS) and all(r.taken in (0, r.size, 2 * r.size) for r in mixed)
    targets = mixture.shared_targets({"a": 100, "b": 10, None: 90}, (5, 2, 1), 300.0, 2)
    assert targets["b"] == 20 and targets["a"] == 200 and targets[None] == pytest.approx(80)
    flow = mixture.route({"x": 10, "xy": 10}, {"x": ["x"], "xy": ["x", "y"]}, {"x": 10, "y": 10}, 2)
    assert flow == {("x", "x"): 10, ("xy", "x"): 0, ("xy", "y"): 10}


def test_toxic_words_are_found_in_unseen_texts(spark):
    # "grubworm" stands for an insult in these made-up texts
    rng = np.random.default_rng(1)
    vocabulary = [f"{a}{b}" for a in "bdfgklm" for b in ("ano", "eri", "oke", "uta", "ima")]
    rows = []
    for i in range(400):
        w = list(rng.choice(vocabulary, 60))
        if i % 5 == 0:
            w[7:9] = ["grubworm", "grubworms"]
        rows.append((i, " ".join(w), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxic_words(table.where("doc_id < 300").select("doc_id", "text"), table.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (None, "ano")], "doc_id long, text string")
    scores = {r.id: r.score for r in toxicity.toxic_passages(table.select("doc_id", "text").union(odd), model).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(300, 400))
    assert max(scores[1000], scores[1001], scores[None]) < 0.3


def test_maximal_segments():
    assert maximal_segments([0, 1, 50], [3.0, 2.0, 4.0], -1.0) == [(0, 2, 5.0), (50, 51, 4.0)]
    assert maximal_segments([0, 2], [3.0, 4.0], -1.0) == [(0, 3, 6.0)]


def test_quality_trees_learn_a_rule():
    x = np.random.default_rng(2).normal(size=(3000, 6))
    y = (x[:, 1] > 0.3) ^ (x[:, 4] > 0)
    model = quality.grow(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95


def test_chat_repair_is_cheapest_and_loses_no_turn(spark):
    assert [a for _, a, _ in chat_format.repair(["user", "user", "assistant"])[1]] == ["keep", "merge", "keep"]
    assert chat_format.repair(["assistant"])[1] == [(3, "insert, keep", 2)]
    # made-up turns, with an unknown role, a null role and a null text
    turns = [(1, 0, "user", "hi"), (1, 1, "bot", "yes"), (1, 2, None, None), (None, None, "assistant", "x"), (2, 5, "system", "s")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    pieces = sorted(chat_format.formatted_turns(table).collect(), key=lambda r: r.place)
    first = "".join(r.piece for r in pieces if r.id == 1)
    assert first == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert len(pieces) == len(turns)


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 16))
    x[200:] = x[:100] + rng.normal(size=(100, 16)) * 0.05
    x[10:14] = x[9]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [None] * 16, 0), (903, [float("nan")] * 16, 1), (904, x[9].tolist(), None)]
    got = vector_links.vector_links(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    label = np.arange(300) % 2
    want = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    links = {r.id: r.n_links for r in got.collect()}
    assert sum(abs(links[i] - want[i]) for i in range(300)) <= 0.02 * want.sum()
    assert all(links[i] == 0 for i, *_ in odd)


def test_personal_data_patterns():
    # made-up addresses and numbers
    text = "a@b.c x@y.com_foo@bar.org 1.2.3.4 1.2.3.999 4539578763621486 +1 (555) 555-0100 @"
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert found[:2] == [("email", "a@b.c"), ("email", "x@y.com")]
    assert ("email", "_foo@bar.org") in found and ("ip", "1.2.3.4") in found and ("phone", "+1 (555) 555-0100") in found
    assert ("ip", "1.2.3.999") not in found


def test_tagger_gradient():
    tagger = personal_data.Tagger(1)
    rng = np.random.default_rng(4)
    x, y = rng.integers(0, personal_data.CLASSES, (3, 7)), rng.integers(0, personal_data.TAGS, (3, 7))

    def likelihood():
        scores, _ = tagger.scores(x)
        total = 0.0
        for s, tags in zip(scores, y):
            ahead = s[0]
            for t in range(1, len(s)):
                ahead = np.log(np.exp(ahead[:, None] + tagger.w["move"]).sum(axis=0)) + s[t]
            total += s[np.arange(len(s)), tags].sum() + tagger.w["move"][tags[:-1], tags[1:]].sum() - np.log(np.exp(ahead).sum())
        return total

    gradient = tagger.gradient(x, y)
    for name in ("move", "bias", "loop_f", "loop_b", "out_b", "in_f"):
        at = np.unravel_index(np.abs(gradient[name]).argmax(), gradient[name].shape)
        tagger.w[name][at] += 1e-5
        up = likelihood()
        tagger.w[name][at] -= 2e-5
        assert (up - likelihood()) / 2e-5 == pytest.approx(gradient[name][at], rel=1e-3)
        tagger.w[name][at] += 1e-5


def test_personal_data_counts_by_kind(spark, tmp_path):
    # made-up addresses and numbers
    texts = ["a@b.c and 4539578763621486 or +1 (555) 555-0100", "1.2.3.4 9.9.9.9 x@y.com", "nothing", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in personal_data.documents_with_personal_data(spark, str(tmp_path)).collect()}
    assert [tuple(rows[i])[1:5] for i in range(5)] == [(1, 0, 1, 1), (1, 2, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    base = "email:0:5,card:10:26,phone:30:47"
    assert rows[0].base_sha256 == hashlib.sha256(base.encode()).hexdigest() and rows[0].spans == base
    assert rows[4].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_very_small_and_large_vectors_end_and_link(spark):
    rows = [(1, [1e-200] * 4, 0), (2, [1e-200] * 3 + [1.1e-200], 0), (3, [1e200] * 4, 0), (4, [1.0, -1.0, 1.0, -1.0], 0)]
    got = vector_links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.id: (r.n_links, r.component) for r in got.collect()} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4)}


def test_each_source_comes_near_its_target(spark):
    from pyspark.sql import functions as F

    # made-up sources: many short texts, few long ones, and one text alone
    rng = random.Random(2)
    sizes = [("a", rng.randint(1, 300)) for _ in range(400)] + [("b", rng.randint(1, 900)) for _ in range(12)] + [("c", n) for n in (2000, 900, 70, 60, 5)] + [("d", 50)]
    rows = [(k, "w " * n, s) for k, (s, n) in enumerate(sizes)]
    mixed = mixture.mix(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4), F.array("source")).collect()
    taken, target = {}, {}
    for r in mixed:
        assert r.taken in (0, r.size, 2 * r.size) and len(r.taken_for) * r.size == r.taken and set(r.taken_for) <= set(r.sources)
        taken[r.sources[0]] = taken.get(r.sources[0], 0) + r.taken
        target[r.sources[0]] = r.targets[0]
    assert abs(taken["a"] - target["a"]) <= 2 and abs(taken["b"] - target["b"]) <= 0.03 * target["b"]
    # no choice of whole texts comes nearer by more than the least of them
    own = [n for s, n in sizes if s == "c"]
    sums = {0}
    for n in own:
        sums = {t + k * n for t in sums for k in (0, 1, 2)}
    assert abs(taken["c"] - target["c"]) <= min(abs(t - target["c"]) for t in sums) + 70
