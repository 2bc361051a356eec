"""The corpus operators on small tables with odd rows, against brute force."""

from __future__ import annotations

import hashlib
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import near_dedup
from storeys.llm import lm_score, quality_classifier
from storeys.llm.bpe_round_trip import round_trip
from storeys.llm.chat_perspectives import perspectives
from storeys.llm.cuckoo import CuckooIndex
from storeys.llm.encoder import tokenizer_json
from storeys.llm.exact_dedup import digest, exact_duplicates, live_digests
from storeys.llm.license_scan import TEMPLATES, licence_mentions, words
from storeys.llm.line_dedup import drop_repeated_lines
from storeys.llm.lm_score import text_scores
from storeys.llm.packing import packed_documents, plan
from storeys.llm.quality_classifier import fit
from storeys.llm.quality_rules import likelihood_ratios, rated
from storeys.llm.simhash_dedup import _forest, fingerprint, near_duplicates, near_fingerprints, variant_masks

SCHEMA = "doc_id long, text string, kept string, n_lines string, quality string"

PROSE = " ".join(f"w{i * i % 97}x{i}" for i in range(60))

# Texts made up for these tests: null, empty, white space, copies, a very long one.
TEXTS = [
    None, "", " \n\t", "Shared line\n" + PROSE, "SHARED LINE \nother", "shared line", PROSE, PROSE + " ", PROSE.upper(),
    PROSE + " more", "Released under the MIT License.\nmit\nlicense", "a<|endoftext|>b ΑΣ é é 12 x", "x " * 30_000,
    "the same eight words come here twice now " * 4, "\n\n", "tab\x0bfeed\x0c end",
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with clashing columns and one row delivered twice."""
    rows = [(i, t, "k", "l", "q") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repeated_lines_go_everywhere(docs, nothing):
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    held = Counter(k for t in TEXTS for k in {key(line) for line in (t or "").split("\n")} if k)
    got = drop_repeated_lines(docs, min_documents=3).collect()
    assert len(got) == len(TEXTS) + 1
    for row in got:
        before = (TEXTS[row.doc_id] or "").split("\n")
        after = [line for line in before if held[key(line)] < 3]
        assert (row.n_lines, row.n_dropped, row.text) == (len(before), len(before) - len(after), "\n".join(after))
    assert sum(row.n_dropped for row in got) >= 3
    assert drop_repeated_lines(nothing).count() == 0


def test_exact_duplicates(docs, nothing):
    bare = lambda t: re.sub("[\x20\x09-\x0D]", "", t or "")
    groups = defaultdict(list)
    for i, t in [*enumerate(TEXTS), (6, TEXTS[6])]:
        groups[bare(t)].append((-len(t or ""), i))
    for row in exact_duplicates(docs).collect():
        members = groups[bare(TEXTS[row.doc_id])]
        assert (row.keep_id, row.group_size) == (min(members)[1], len(members))
        assert row.kept == (row.doc_id == row.keep_id)
        assert row.digest == hashlib.sha256(bare(TEXTS[row.doc_id]).encode()).hexdigest()
    assert exact_duplicates(nothing).count() == 0


def test_digests_are_added_and_withdrawn(docs):
    first, second = docs.where("doc_id < 7"), docs.where("doc_id >= 7")
    known = live_digests(first)
    together = {tuple(r) for r in live_digests(second, known=known).collect()}
    assert together == {tuple(r) for r in live_digests(docs).collect()}
    gone = docs.where("doc_id = 6").select(digest(docs.text).alias("digest"))
    found = {r.doc_id: r for r in exact_duplicates(docs, withdrawn=gone).collect()}
    assert (found[7].kept, found[7].group_size, found[7].keep_id) == (False, 0, None)
    assert found[9].kept


def test_cuckoo_index_grows_and_forgets():
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    index = CuckooIndex(buckets=2)
    assert [index.insert(k) for k in keys] == list(range(5000))
    assert [index.insert(k) for k in keys] == list(range(5000))
    assert all(index.delete(k) == i for i, k in enumerate(keys) if i % 2)
    assert [index.find(k) for k in keys] == [-1 if i % 2 else i for i in range(5000)]
    assert index.insert(keys[1]) == 5000 and index.live == 2501


def test_variants_of_near_fingerprints_meet():
    draw = np.random.default_rng(1)
    for distance in (1, 2, 3, 4):
        masks = variant_masks(distance)
        for _ in range(20):
            a = int(draw.integers(-2**63, 2**63))
            b = a
            for bit in draw.choice(63, distance, replace=False):
                b ^= 1 << int(bit)
            assert {(a & k) ^ f for k, f in masks} & {(b & k) ^ f for k, f in masks}


def test_forest_joins_all_that_are_connected():
    chain = np.array([0, 7, 63, 511, 15 << 40], np.int64)
    assert len(_forest(chain, 3)) == 3


def test_the_top_bit_counts_as_one(spark):
    # Pairs that differ in these bits, far from each other; the last two are too far apart.
    apart = [(63,), (63, 5), (63, 20, 5), (63, 62, 61), (63, 62, 61, 60), (63, 20, 10, 5)]
    pairs = []
    for bits, a in zip(apart, np.random.default_rng(4).integers(0, 2**63, len(apart)).tolist()):
        pairs.append((a, (a ^ sum(1 << bit for bit in bits)) - 2**64))
    near = {tuple(sorted(pair)) for pair in pairs[:4]}
    prints = spark.createDataFrame([(p,) for pair in pairs for p in pair], "fingerprint long")
    assert {tuple(r) for r in near_fingerprints(prints).collect()} == near
    assert [len(_forest(np.array(pair), 3)) for pair in pairs] == [1, 1, 1, 1, 0, 0]


def test_near_duplicates(docs, nothing):
    prints = [fingerprint(t) for t in TEXTS]
    smallest = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            smallest[i] = min(smallest[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    got = near_duplicates(docs).collect()
    assert len(got) == len(TEXTS) + 1
    assert all((r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], smallest[r.doc_id]) for r in got)
    assert near_duplicates(nothing).count() == 0


def test_packing_is_whole_and_gapless(docs, nothing):
    library = Tokenizer.from_str(tokenizer_json())
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in TEXTS]
    sequences = defaultdict(list)
    for r in packed_documents(docs, capacity=256).collect():
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert (r.start, zlib.crc32(own.tobytes())) == (256 * r.piece, r.ids_crc32) and len(own) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(length for places in sequences.values() for _, length in places) == sum(map(len, ids)) + len(ids[6])
    assert packed_documents(nothing).count() == 0


def test_plan_is_near_the_lower_bound():
    draw = np.random.default_rng(2)
    lengths = np.minimum(draw.lognormal(6, 1.2, 20_000).astype(int) + 1, 4096)
    places = plan(dict(Counter(lengths.tolist())))
    used = (places[:, 4] + places[:, 3]).max()
    assert (places[:, 2] * places[:, 3]).sum() == len(lengths)
    assert used <= 1.01 * lengths.sum() / 4096 + 1


def test_quality_rules(docs, nothing):
    trusted = docs.where("doc_id in (6, 9)").select("doc_id")
    got = {r.doc_id: r.quality for r in rated(docs, trusted).collect()}
    assert got[6].kept and got[9].kept
    assert got[0].base_failed and got[0].n_words == 0 and not got[0].kept
    assert got[13].n_repeat_words == got[13].n_words == 32 and got[13].base_failed
    assert got[12].n_repeat_words == got[12].n_words == 30_000
    assert rated(docs, trusted).where("quality.kept").count() == sum(r.quality.kept for r in rated(docs, trusted).collect())
    assert rated(nothing, nothing.select("doc_id")).count() == 0


def test_quality_classifier_on_held_out_texts(spark, nothing):
    # Made-up good and bad prose: the bad half shouts and repeats itself.
    draw = np.random.default_rng(3)
    word = lambda: "".join(draw.choice(list("abcdefgh"), 5))
    good = [" ".join(word() for _ in range(50)) + "." for _ in range(60)]
    bad = [" ".join([word().upper() + "!!"] * 20) for _ in range(60)]
    texts = [t for pair in zip(good, bad) for t in pair]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast((doc_id + 1) % 2 as int) as quality").where("doc_id < 60")
    scores = fit(docs, labels).scores(texts[60:] + [None, ""])
    assert all((s >= 0.3) == (i % 2 == 0) for i, s in enumerate(scores[:60]))
    assert all(0 <= s <= 1 for s in scores)
    assert fit(nothing, labels).scores(["x"])[0] >= 0.3


def test_licences(docs, nothing):
    got = {r.doc_id: r for r in licence_mentions(docs).collect()}
    assert (got[10].n_base, got[10].first_word, got[10].last_word, got[10].labels) == (2, 3, 5, "mit")
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].labels, got[0].score) == (0, 0, None, "", 0.0)
    assert licence_mentions(nothing).count() == 0


def test_notices_are_found_across_lines(spark):
    # Made-up sources: each notice wrapped behind comment marks, then its words far apart.
    notices = [(label, text) for label, text in TEMPLATES if label in ("mit", "bsd", "mpl")]
    wrapped = ["int x;\n" + textwrap.fill(text, 30, initial_indent=" * ", subsequent_indent=" * ") for _, text in notices]
    apart = ["\n".join(word + " filler" * 9 for word in text.split()) for _, text in notices]
    docs = spark.createDataFrame(list(enumerate(wrapped + apart)), "doc_id long, text string")
    got = {r.doc_id: r for r in licence_mentions(docs).collect()}
    assert [got[i].labels for i in range(len(notices))] == [label for label, _ in notices]
    assert all(got[i].score == 1 for i in range(len(notices)))
    assert all(got[i].labels == "" for i in range(len(notices), 2 * len(notices)))


def test_notices_equal_a_scan_without_filters(spark):
    # Made-up notices, and texts of their words, of filler and of line breaks.
    rng = np.random.default_rng(12)
    templates = [("one", "free to use copy and sell this work"), ("two", "use of this work is free of charge"), ("six", "No warranty")]
    pool = sorted({w for _, t in templates for w in words(t)}) + ["filler", "more", "text"]
    texts = [" ".join(rng.choice(pool, n)).replace("more", "\n") for n in rng.integers(0, 60, 300)]
    texts += ["released " + "x " * 300 + "under the MIT " + "y " * 300 + "license"]

    def expected(text):
        run, found = words(text), []
        for label, template in templates:
            own, reach = set(words(template)), 2 * len(words(template))
            most = max((len(own & set(run[i:i + reach])) for i in range(len(run))), default=0)
            if most >= 0.7 * len(own) - 1e-9:
                found.append((label, most / len(own)))
        return sorted(found)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    some = 0
    for r in licence_mentions(docs, containment=0.7, templates=templates).collect():
        assert sorted((n.label, n.share) for n in r.notices) == expected(texts[r.doc_id])
        for n in r.notices:
            own = set(words(dict(templates)[n.label]))
            assert len(own & set(words(texts[r.doc_id])[n.first_word:n.last_word + 1])) == round(n.share * len(own))
        some += len(r.notices)
    assert 50 < some < 3 * len(texts)
    # The words of a notice far apart on one line are no notice.
    assert licence_mentions(docs.where("doc_id = 300")).first().labels == ""


def test_language_model_scores(docs, nothing):
    tokens = [re.findall("[^\x20\x09-\x0D]+", _lower(t)) + ["\n"] for t in TEXTS]
    counts = Counter(w for i, t in [*enumerate(tokens), (6, tokens[6])] if i % 5 for w in t)
    total, types = sum(counts.values()), len(counts)
    for r in text_scores(docs.selectExpr("*", "doc_id % 5 = 0 as held_out"), "held_out").collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in own)
        assert r.base_score == pytest.approx(base) and r.score <= 0
    assert text_scores(nothing.selectExpr("*", "false as held_out"), "held_out").count() == 0


def _power(n):
    """The middle of the power of two that a count lies in."""
    return (3 * 2 ** int(np.log2(n)) - 1) / 2 if n else 0


@pytest.mark.parametrize("share,filter_bytes", [(1 << 20, 1 << 20), (4, 1 << 20), (4, 1 << 13)])
def test_scores_follow_word_pairs(docs, monkeypatch, share, filter_bytes):
    # With a small share most words are as rare as in a huge corpus, a small filter is
    # sent in parts, and one with much room has no false positives.
    monkeypatch.setattr(lm_score, "SHARE", share)
    monkeypatch.setattr(lm_score, "GRAM_BITS", 1 << 10)
    tokens = [re.findall("[^\x20\x09-\x0D]+", _lower(t)) + ["\n"] for t in TEXTS]
    rows = [*enumerate(tokens), (6, tokens[6])]
    words, pairs = (Counter(x for i, t in rows if i % 5 for x in cut(t)) for cut in (list, lambda t: zip(t, t[1:])))
    uses = Counter(w for _, t in rows for w in t)
    total, n_words = sum(uses.values()), sum(words.values())
    for r in text_scores(docs.selectExpr("*", "doc_id % 5 = 0 as held_out"), "held_out", filter_bytes=filter_bytes).collect():
        own, expected = tokens[r.doc_id], 0.0
        for before, after in zip([None, *own], own):
            alone = (words[after] + 0.1) / (n_words + 0.1 * (len(words) + 1))
            n = words[before] if uses[before] * share >= total else _power(words[before])
            pair = min(_power(pairs[before, after]) if pairs[before, after] > 1 else 0, n)
            expected += np.log10(min((pair + 10 * alone) / (n + 10), 1) if n else alone)
        assert r.score == pytest.approx(expected, rel=1e-5)


def test_filter_tells_counts_within_a_power_of_two():
    rng = np.random.default_rng(3)
    grams, others = rng.integers(0, 1 << 63, (2, 30_000)).astype(np.uint64)
    counts = np.maximum(rng.zipf(1.8, len(grams)), 1).clip(max=10**6)
    filter_ = np.zeros(len(grams) * lm_score.GRAM_BITS // 64, np.uint64)
    for level in range(21):
        reached = grams[counts >= 1 << level]
        np.bitwise_or.at(filter_, lm_score._block(reached, len(filter_)), lm_score._level(reached, level))
    found = lm_score.probed(grams, filter_)
    # Never too low; too high, or found at all, only by chance.
    assert (found * 4 / 3 + 1 >= counts).all() and (found <= counts * 1.5).mean() > 0.9
    assert (lm_score.probed(others, filter_) > 0).mean() < 0.1


def test_round_trip_equals_the_library(docs, nothing):
    library = Tokenizer.from_str(tokenizer_json())
    for r in round_trip(docs).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == np.array(ids, "<u4").tobytes()
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert round_trip(nothing).count() == 0


def test_every_speaker_is_the_assistant_once(spark):
    # A made-up talk of three, out of order, with a turn by nobody and one without text.
    turns = spark.createDataFrame(
        [(1, 1, "ann", "hi"), (1, 0, "system", "be kind"), (1, 2, "bob", None), (1, 3, None, "hm"), (2, 0, "system", "x")],
        "conv_id long, turn long, role string, text string")
    got = {r.speaker: r for r in perspectives(turns).collect()}
    assert set(got) == {"ann", "bob", "unknown"}
    assert got["ann"].text == (
        "<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>user name=unknown\nhm<|im_end|>\n")
    assert [got["ann"].text[m.start:m.end] for m in got["ann"]["mask"]] == ["hi<|im_end|>\n"]
    assert perspectives(turns.limit(0)).count() == 0


def test_no_part_of_a_dialogue_is_longer_than_the_others(spark):
    # Made-up turns without a number or all with the same, in no dialogue and in one.
    turns = [(c, n, "ann", f"t{i % 400:03}") for c, n in ((None, None), (7, 3)) for i in range(600)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    got = perspectives(rows).collect()
    for conversation in (None, 7):
        parts = sorted((r.part, r.n_turns, r.text) for r in got if r.conv_id == conversation)
        assert [p[:2] for p in parts] == [(0, 256), (1, 256), (2, 88)]
        assert re.findall("t[0-9]{3}", "".join(p[2] for p in parts)) == sorted(t[3] for t in turns[:600])


def test_one_of_each_group_stays_whatever_its_id(spark):
    # Made-up texts without an id, or sharing one.
    a, b, c, d, e = (" ".join(f"{name}{i * i % 89}" for i in range(60)) for name in "abcde")
    rows = [(None, a), (None, b), (5, c), (5, c), (3, c), (9, d), (9, d), (None, e), (4, e)]
    kept = near_dedup(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert {tuple(r) for r in kept.collect()} == {(None, a), (None, b), (3, c), (9, d), (4, e)} and kept.count() == 5


def test_threshold_follows_all_labels(spark):
    # Made-up texts, one in ten labelled bad; good and bad ones overlap.
    draw = np.random.default_rng(5)
    texts = [" ".join("ok" if x < 0.5 + 0.1 * (i % 10 > 0) else "99" for x in draw.random(40)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = fit(docs, docs.selectExpr("doc_id", "cast(doc_id % 10 > 0 as int)")).scores(texts)
    assert 0.02 < (scores < 0.3).mean() < 0.25


def test_quality_is_learned_from_all_pairs_of_labelled_documents(spark):
    # Made-up texts: few of very many bad ones shout, and only these tell of it.
    calm, loud = "some calm words.", "SOME LOUD WORDS!"
    docs = spark.range(24_000).selectExpr("id AS doc_id", f"if(id % 2 = 0 OR id % 2999 > 0, '{calm}', '{loud}') AS text")
    model = fit(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 = 0 AS int)"))
    n = docs.where(f"text = '{loud}'").count()
    gap = np.array(quality_classifier.features(calm)) - np.array(quality_classifier.features(loud))
    # Where the loss over all pairs is least, its slope and that of the penalty cancel out.
    share = n / 12_000
    spread = np.abs(gap) * np.sqrt(n / 24_000 * (1 - n / 24_000)) + 1e-3
    slope = share * gap / (1 + np.exp(gap @ model.weights))
    assert n == 4 and model.weights @ gap > 0
    assert np.allclose(slope / spread, quality_classifier.PENALTY * model.weights * spread, atol=1e-5)


def test_every_trusted_document_counts(spark):
    docs = spark.range(20_100).selectExpr("id as doc_id", "concat('word', id % 7, ' end') as text")
    assert set(likelihood_ratios(docs, docs.select("doc_id"), "doc_id", "text")) == {0.0}
