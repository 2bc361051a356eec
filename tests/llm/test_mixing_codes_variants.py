"""Source mixing, vector codes and spelling variants against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

import numpy as np
import pytest

from storeys.llm import letter_filter as LF
from storeys.llm.source_mixing import in_order, mixture
from storeys.llm.spelling_variants import near_words, spelling_variants
from storeys.llm.text import stored
from storeys.llm.vector_codes import codebook_digest, decoded, fit_codebooks, nearest, vector_codes, whole_numbers

DOCS = "doc_id long, text string, source string, before string, size string, edit string"


def _documents(n=400, seed=3):
    """Documents of four sources, one of them null and one holding a third of all rows."""
    rng = random.Random(seed)
    rows = [(i, " \t".join(["w"] * rng.choice([0, 1, 5, 40, 90])), rng.choice(["a", "hot", "hot", "b", None]), "x", "y", "z")
            for i in range(n)]
    return rows + [(7, None, "b", "x", "y", "z"), (8, "two words", "empty?", "x", "y", "z")] + [rows[5]] * 40


def _targets(sizes, weights, share, repeats):
    """Sharing out what full sources leave, until none is above its size times ``repeats``."""
    budget, full = Fraction(share) * sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in full]
        level = (budget - sum(full.values())) / sum(weights[s] for s in free)
        above = [s for s in free if weights[s] * level > repeats * sizes[s]]
        if not above:
            return full | {s: weights[s] * level for s in free}
        full |= {s: Fraction(repeats * sizes[s]) for s in above}


def test_sources_are_mixed_to_their_targets(spark):
    rows = _documents()
    weights = {"a": 3, "b": 1, "empty?": 2, "hot": 3, None: 1}
    given = spark.createDataFrame(list(weights.items()), "source string, weight int")
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixture(docs.repartition(5), given, keep=["text"])
    got = mixed.collect()
    sizes = defaultdict(int)
    for row in rows:
        sizes[row[2]] += len((row[1] or "").split())
    expected = _targets(sizes, weights, 1.5, 2)
    taken = defaultdict(int)
    for row in got:
        taken[row["source"]] += row["taken"]
        assert row["size"] == len((row["text"] or "").split())
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(float(expected[row["source"]]))
    assert len(got) == len(rows)
    # No source is further away than the longest documents that did not fit.
    assert all(abs(taken[s] - expected[s]) <= 2 * 90 for s in sizes)
    budget = 1.5 * sum(sizes.values())
    assert budget - 90 <= sum(taken.values()) <= budget

    key = lambda r: (r["doc_id"], str(r["source"]), r["size"], r["taken"])
    again = mixture(docs.repartition(2), given).collect()
    assert sorted(map(key, again)) == sorted(map(key, got))

    # Every prefix holds the sources in proportion to their targets.
    half, order = defaultdict(int), in_order(mixed).collect()
    assert sum(r["size"] for r in order) == sum(taken.values())
    for row in order:
        if row["time"] <= 0.5:
            half[row["source"]] += row["size"]
    assert all(abs(half[s] - expected[s] / 2) <= 90 for s in sizes)


def test_mixture_of_nothing(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mixture(spark.createDataFrame([], DOCS), weights).collect() == []
    only_empty = mixture(spark.createDataFrame([(1, None, "a", "", "", ""), (2, "x", "other", "", "", "")], DOCS), weights)
    assert {(r["doc_id"], r["size"], r["taken"]) for r in only_empty.collect()} == {(1, 0, 0), (2, 1, 0)}


def test_nearest_entry_equals_full_search():
    rng = np.random.default_rng(5)
    for width, spread in ((1, 4), (3, 3), (16, 300)):
        book = rng.integers(-spread, spread, (60, width))
        parts = np.vstack([rng.integers(-spread, spread, (500, width)), book[:20]])
        apart = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
        entry, distance = nearest(parts, book)
        assert (entry == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def _codes(rows, entries=256, rounds=4):
    """Product quantisation of (id, vector, label) rows with plain Python numbers."""
    kept = [(i, [floor(x * 1024) for x in v], l) for i, v, l in rows
            if v and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v)]
    cut = lambda v: [tuple(v[p * 2:p * 2 + 2]) for p in range(4)]
    first = [cut(v) for _, v, _ in sorted(kept, key=lambda r: (r[0], r[1]))[:entries]]
    books = [[f[p] for f in first] for p in range(4)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    closest = lambda part, p: min(range(len(books[p])), key=lambda e: (far(part, books[p][e]), e))
    for _ in range(rounds):
        members = [defaultdict(list) for _ in range(4)]
        for _, v, _ in kept:
            for p, part in enumerate(cut(v)):
                members[p][closest(part, p)].append(part)
        for p in range(4):
            for e, parts in members[p].items():
                books[p][e] = tuple(sum(xs) // len(parts) for xs in zip(*parts))
    out = []
    for i, v, l in kept:
        code = [closest(part, p) for p, part in enumerate(cut(v))]
        out.append((i, bytes(code).hex(), sum(far(part, books[p][code[p]]) for p, part in enumerate(cut(v))), l))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return out, hashlib.sha256(text.encode()).hexdigest()


def test_vector_codes_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = [(i, rng.normal(size=8).astype("f4").tolist(), int(i) % 3 or None) for i in range(700)]
    rows += [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] + [0.0] * 7, 1),
             (904, [], 1), (905, [1.0], None), rows[3], rows[3]]
    random.Random(1).shuffle(rows)
    vectors = spark.createDataFrame([(*r, "clash", 0) for r in rows],
                                    "vec_id long, embedding array<float>, label int, code string, error int").repartition(4)
    expected, digest = _codes(rows)
    by_label = Counter()
    for _, _, error, label in expected:
        by_label[label] += error
    got = vector_codes(vectors).collect()
    key = lambda r: (r[0], r[1], r[2], r[3] or 0)
    assert sorted([(r["vec_id"], r["code"].hex(), r["error"], r["label"]) for r in got], key=key) == sorted(expected, key=key)
    assert all(r["label_error"] == by_label[r["label"]] and r["codebooks_sha256"] == digest for r in got)


def test_few_or_no_vectors(spark):
    ddl = "vec_id long, embedding array<float>, label int"
    assert vector_codes(spark.createDataFrame([], ddl)).collect() == []
    assert vector_codes(spark.createDataFrame([(1, None, None), (2, [], 1)], ddl)).collect() == []
    few = spark.createDataFrame([(2, [1.0, 2.0, 3.0, 4.0], None), (1, [0.5, -0.5, 0.25, 8.0], 1)], ddl)
    whole = stored(whole_numbers(few, "vec_id", "embedding", "label"), "few")
    books = fit_codebooks(whole)
    got = {r["vec_id"]: r for r in vector_codes(few).collect()}
    assert decoded(got[1]["code"], books) == [0.5, -0.5, 0.25, 8.0] and got[1]["error"] == 0
    assert got[2]["codebooks_sha256"] == codebook_digest(books)
    with pytest.raises(ValueError, match="cannot be cut"):
        vector_codes(spark.createDataFrame([(1, [1.0, 2.0, 3.0], None)], ddl))


def _near(a, b):
    """Whether two words differ by one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(texts):
    """What spelling_variants returns, comparing every two words."""
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    uses = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    uses = {w: n for w, n in uses.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in uses if _near(w, v)] for w in uses}
    best = {w: min(found, key=lambda v: (-uses[v], v), default=None) for w, found in near.items()}
    form = {w: v if v and uses[v] >= 2 * uses[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), uses.get(form[w], 0)) for w, n in uses.items())


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(2)
    stems = ["harbour", "Harbor", "aaaaa", "aaaaaa", "ÀÉÎÕÜ", "naïveté", "window", "widow", "x" * 3000]
    texts = [None, "", "12 !?", "a-b", "word" * 3]
    for _ in range(1500):
        word = list(rng.choice(stems))
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            at = rng.randrange(len(word))
            word[at:at + rng.choice([0, 1])] = rng.choice(["", "a", "é", "B", "ÿ"])
        texts.append(f"{''.join(word)}, {rng.choice(stems)}\n1")
    texts += ["castle " * 40, "castlé " * 15, "cbstlé " * 5]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(3)
    got = sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0)
                 for r in spelling_variants(docs).collect())
    assert got == _variants(texts)
    assert ("cbstlé", "castlé", "castle", 5, 1, 15) in got
    assert spelling_variants(docs.where("false")).collect() == []


def test_filters_probed_in_turns_find_the_same_words(spark):
    rng = random.Random(4)
    words = sorted({"".join(rng.choice("abcd") for _ in range(rng.randint(5, 7))) for _ in range(1500)})
    table = stored(spark.createDataFrame([(w, i + 3) for i, w in enumerate(words)], "word string, n long"), "words")
    pairs = lambda df: sorted(tuple(sorted((r["word"], r["near"]))) for r in df.collect())
    at_once = pairs(near_words(table))
    held = set(words)
    letters = lambda w: {w[:i] + c + w[i + 1:] for i in range(len(w)) for c in "abcd"} | {w[:i] + w[i + 1:] for i in range(len(w))}
    assert at_once == sorted(tuple(sorted((w, v))) for w in words for v in letters(w) & held if v != w and (len(v) < len(w) or w < v))
    assert pairs(near_words(table, filter_bytes=1200)) == at_once


def test_filter_holds_few_other_words():
    rng = np.random.default_rng(9)
    held, others = (rng.integers(97, 123, (20_000, 9), np.uint8) for _ in range(2))
    shard = np.zeros(LF.blocks_for(len(held)), np.uint64)
    block, bits = LF.places(LF.hashes(held), len(shard))
    np.bitwise_or.at(shard, block, bits)
    block, bits = LF.places(LF.hashes(others), len(shard))
    assert ((shard[block] & bits) == bits).mean() < 0.01
