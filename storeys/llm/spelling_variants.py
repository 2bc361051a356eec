"""Grouping spelling variants: words one letter apart, led by the commonest.

Generated edits of every word are probed against Bloom filters of the
vocabulary, one shard per word length, which workers hold.  Only edits that the
filters may hold are shuffled, to an exact join with the vocabulary that removes
false positives.  Words are maximal runs of the letters of ``LETTERS``, with A-Z
lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeys.llm import letter_filter as LF
from storeys.llm.text import ascii_lower, stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_USES = 3
LEAD = 2

# Largest filter that workers hold; a larger vocabulary is probed in turns.
FILTER_BYTES = 32 << 20


def vocabulary(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS,
               min_uses: int = MIN_USES) -> DataFrame:
    """(word, n) of the words long and common enough, with their uses in all texts."""
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("run"))
    # Folding comes after the first count, so each distinct run is folded once a task.
    return (
        runs.where(F.length("run") >= min_letters).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(ascii_lower(F.col("run")).alias("word")).agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_uses)
    )


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, indexes, letters) of the words of each length."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield length, rows, LF.matrix([words[i].encode("latin-1") for i in rows.tolist()])


def _filter(words: DataFrame, blocks: dict[int, int], number: int, turns: int) -> dict[int, np.ndarray]:
    """The filter of the words whose turn it is, by length."""
    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, letters in _by_length(batch.column(0).to_pylist()):
                hashed = LF.hashes(letters)
                hashed = hashed[LF.turn(hashed, turns) == number]
                block, bits = LF.places(hashed, blocks[length])
                yield pa.record_batch([pa.array(np.full(len(block), length)), pa.array(block), pa.array(bits.view(np.int64))],
                                      ["length", "block", "bits"])

    found = words.select("word").mapInArrow(set_bits, "length bigint, block bigint, bits bigint").groupBy(
        "length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (found.column(i).to_numpy() for i in range(3))
    shards = {n: np.zeros(size, np.uint64) for n, size in blocks.items()}
    for n, shard in shards.items():
        of = length == n
        shard[block[of]] = bits[of].view(np.uint64)
    return shards


def _edits(words: DataFrame, alphabet: np.ndarray, shards: dict[int, np.ndarray], number: int, turns: int) -> DataFrame:
    """(word, n, edit) of the edits that the filter may hold."""
    shared = words.sparkSession.sparkContext.broadcast(shards)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, letters in _by_length(batch.column(0).to_pylist()):
                found = list(LF.replaced(letters, alphabet, shared.value[length], number, turns))
                if length - 1 in shared.value:
                    found += LF.shorter(letters, shared.value[length - 1], number, turns)
                if found:
                    at, edits = zip(*found)
                    of = batch.take(pa.array(rows[list(at)]))
                    yield pa.record_batch([*of.columns, pa.array([e.decode("latin-1") for e in edits])], ["word", "n", "edit"])

    return words.select("word", "n").mapInArrow(probe, "word string, n bigint, edit string")


def near_words(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """(word, n, near, near_n) of every two words of the stored table ``words``
    (word, n) that differ by one inserted, deleted or replaced letter, once each."""
    lengths = words.groupBy(F.length("word").alias("length")).count().collect()
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(row["letter"]) for row in letters if row["letter"]), np.uint8)
    size = sum(LF.blocks_for(row["count"]) for row in lengths) * LF.BLOCK_BITS // 8
    turns = max(1, -(-size // filter_bytes))
    blocks = {row["length"]: LF.blocks_for(-(-row["count"] // turns)) for row in lengths}
    found = []
    for number in range(turns):
        shards = _filter(words, blocks, number, turns)
        found.append(stored(_edits(words, alphabet, shards, number, turns), "possible-words"))
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    return reduce(DataFrame.unionByName, found).join(known, F.col("edit") == F.col("near")).drop("edit")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for the stored table ``forms`` (word, form): where following
    forms ends.  Each round doubles the steps taken, and every form is at least
    twice as common as its word, so a few rounds do."""
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(now.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        now = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return now


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_uses: int = MIN_USES,
                      lead: int = LEAD) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word of the vocabulary.

    ``form`` is the commonest word one letter away (ties: the smallest), if it
    is at least ``lead`` times (more than once) as common; ``root`` is where
    following forms ends, the word itself if it has none.  Null and empty texts
    have no words; repeated rows count as often as they come.  Columns of
    ``docs`` other than ``text`` are not read.
    """
    words = stored(vocabulary(docs, text, min_letters, min_uses), "vocabulary")
    if words.isEmpty():
        return words.select("word", F.lit(None).cast("string").alias("form"), F.col("word").alias("root"), "n",
                            F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"))
    links = stored(near_words(words), "near-words")
    both = links.unionByName(links.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    led = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    leads = -F.col("best.rank") >= lead * F.col("n")
    rows = stored(words.join(led, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.rank")).alias("form_n")), "word-forms")
    roots = _roots(rows.where("form IS NOT NULL").select("word", "form"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
