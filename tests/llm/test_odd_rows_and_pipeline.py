"""Chat, quality and duplicate operators against brute force on odd rows, and a whole run.

All texts, turns and labels are made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from storeys.llm import quality_rules as rules
from storeys.llm.chat_perspectives import PART_TURNS, perspectives
from storeys.llm.encoder import tokenizer_json
from storeys.llm.exact_dedup import exact_duplicates
from storeys.llm.quality_classifier import fit

SPACE = "\x20\x09-\x0D"


def test_perspectives_equal_brute_force(spark):
    draw = random.Random(8)
    turns = [(draw.choice([1, 2, 3, None]), draw.choice([None, *range(6)]), draw.choice(["ann", "bob", "system", None]),
              draw.choice(["hi", "", None, "a<|im_end|>b"]), "x", 7) for _ in range(80)]
    turns += turns[:5] + [(4, i, "ann" if i % 2 else "bob", f"t{i}", "x", 7) for i in range(1, 2 * PART_TURNS + 9)]
    turns += [(4, 0, "system", "be brief", "x", 7)]
    # Two further columns bear the names of result columns.
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, mask string, part int").repartition(4)

    dialogues = defaultdict(list)
    for conversation, number, name, text, *_ in turns:
        dialogues[conversation].append((number is not None, number, name or "unknown", text or ""))
    expected = {}
    for conversation, said in dialogues.items():
        said.sort(key=lambda t: (t[0], t[1] or 0, *t[2:]))
        for part in range(0, len(said), PART_TURNS):
            seen = ([said[0]] if part else []) + said[part:part + PART_TURNS]
            for speaker in {t[2] for t in said} - {"system"}:
                text, own = "", []
                for _, _, name, words in seen:
                    role = "system" if name == "system" else "assistant" if name == speaker else f"user name={name}"
                    text += f"<|im_start|>{role}\n"
                    if name == speaker:
                        own.append((len(text), len(text) + len(words) + 11))
                    text += words + "<|im_end|>\n"
                expected[conversation, speaker, part // PART_TURNS] = (len(seen), text, own)
    got = {(r.conv_id, r.speaker, r.part): (r.n_turns, r.text, [tuple(m) for m in r["mask"]]) for r in perspectives(df).collect()}
    assert got == expected and (4, "ann", 2) in got


def brute_statistics(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i:i + 8])].append(i)
    repeated = {j for starts in windows.values() if len(starts) > 1 for i in starts for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules_equal_brute_force(spark):
    draw = random.Random(2)
    few, many = ["a", "b", "b", "#c", "d&"], [f"{a}_{b}" for a in "vwxyz" for b in "klmno"]
    texts = [None, "", " \x0b\n"] + ["".join(
        draw.choice(many if i % 2 else few) + draw.choice([" ", " ", "\n", "\t "]) for _ in range(draw.randint(1, 60))) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, n_words string, ratio string")
    trusted = docs.where("doc_id % 2 = 0").select("doc_id")

    def grams(text):
        hashes = [s64(t) for t in re.findall(r"[^\W_]+|(?:[^\w\s]|_)+", (text or "").lower())]
        # A pair's hash is taken as Spark does: the second number is hashed with the first's hash as seed.
        pairs = [pair_hash(a, b) for a, b in zip(hashes, hashes[1:])]
        return [h % rules.BUCKETS for h in hashes + pairs]

    def s64(text):
        h = xxhash.xxh64_intdigest(text.encode(), 42)
        return h - (1 << 64) if h >> 63 else h

    def pair_hash(a, b):
        seed = xxhash.xxh64_intdigest(a.to_bytes(8, "little", signed=True), 42)
        h = xxhash.xxh64_intdigest(b.to_bytes(8, "little", signed=True), seed)
        return h - (1 << 64) if h >> 63 else h

    corpus, target = Counter(), Counter()
    for i, t in enumerate(texts):
        corpus.update(grams(t))
        target.update([] if i % 2 else grams(t))
    whole = math.log((sum(corpus.values()) + rules.BUCKETS) / (sum(target.values()) + rules.BUCKETS))
    kept = 0
    for r in rules.rated(docs, trusted).collect():
        q, found, own = r.quality, brute_statistics(texts[r.doc_id]), grams(texts[r.doc_id])
        assert tuple(q[c] for c in rules.STATISTICS) == found
        ratio = sum(math.log((target[g] + 1) / (corpus[g] + 1)) + whole for g in own) / max(len(own), 1)
        assert q.ratio == pytest.approx(ratio, abs=1e-4)
        assert q.base_failed == (found[0] < 20 or 100 * found[4] > 30 * found[0])
        assert q.kept == (not q.base_failed and q.ratio >= rules.MIN_RATIO)
        kept += q.kept
    assert 0 < kept < len(texts)


def test_a_repeated_label_or_row_counts_once(spark):
    texts = ["calm words in a row.", "LOUD!! LOUD!! LOUD!!", "some more calm words.", "NO!! NO!! NO!! NO!!"]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in enumerate(texts)], "doc_id long, text string, features string, _quality double")
    labels = docs.selectExpr("doc_id", "cast((doc_id + 1) % 2 as int)")
    once, often = fit(docs, labels), fit(docs.unionByName(docs).unionByName(docs), labels.unionByName(labels))
    assert list(once.weights) == list(often.weights) and once.threshold == often.threshold


@pytest.mark.parametrize("kind", ["decimal(20,0)", "date", "smallint"])
def test_ids_of_any_type(spark, kind):
    ids = "date_add(date'2024-01-01', cast(id as int))" if kind == "date" else f"cast(id as {kind})"
    docs = spark.range(6).selectExpr(f"{ids} as doc_id", "concat('t', id % 2) as text")
    got = exact_duplicates(docs).collect()
    assert sorted(r.group_size for r in got) == [3] * 6
    assert {r.keep_id for r in got if r.kept} == {r.doc_id for r in docs.orderBy("doc_id").limit(2).collect()}


def test_the_whole_pipeline(spark, tmp_path):
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(300)]
    prose = lambda n=60: " ".join(draw.choices(vocabulary, k=n)) + "."
    clean = {i: prose() for i in range(60)}
    copies = {60: clean[5], 61: clean[7] + " "}
    shared = {i: prose() + "\nThis notice stands below every page of the site\n" + prose() for i in range(70, 90)}
    bad = {i: " ".join([draw.choice(vocabulary).upper() + "!!#"] * 40) for i in range(100, 130)} | {130: None, 131: "too short"}
    texts = clean | copies | shared | bad
    rows = [(i, t, "web", "en", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 100), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))

    encode = Tokenizer.from_str(tokenizer_json()).encode
    length = lambda text: len(encode(text, add_special_tokens=False).ids) + 1
    expected = {i: length(t) for i, t in clean.items()}
    expected |= {i: length("\n".join(t.split("\n")[::2])) for i, t in shared.items()}
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.length for r in got} == expected and len(got) == len(expected)
