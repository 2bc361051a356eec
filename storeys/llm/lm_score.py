"""Language-model scores from word pairs held in a log-frequency Bloom filter.

The filter holds every word pair seen at least ``MIN_USES`` times: one
membership for each power of two that its count reaches.  Workers find a count
again by probing one power after the other until one is missing, so the filter
needs neither the pairs nor their counts.  It is sized from the pairs counted
and sent to all workers; one that would be too large is split by the pairs'
first words, and the texts are read once for each part.

A token's probability is its share after the word before it, smoothed by its
share of the whole corpus, which is exact: frequent words are looked up on the
spot, rarer ones by shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeys.llm.text import stored

# Words that make up one part in so many are looked up without a shuffle.
SHARE = 1 << 20
SMOOTHING = 0.1
# How many uses of a word its followers' shares in the whole corpus weigh as much as.
PRIOR = 10.0
MIN_USES = 2

# The filter: 64-bit blocks, each n-gram in one of them.
GRAM_BITS = 24  # room for each n-gram
LEVEL_BITS = 4  # bits set for each power of two
LEVELS = 40
FILTER_BYTES = 64 << 20

# Tokens that a task works on at once.
TOKENS_AT_ONCE = 200_000

_END = b"\n"  # the text's end counts as a token; no word can equal it
_START = np.uint64(0)  # stands before the first token of a text
_ONE = np.uint64(1)
# A gram's first bits are those of its first word, its last bit tells pairs from words.
_FIRST_BITS = np.uint64(48)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A well-spread hash of two 64-bit values."""
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + b
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pairs(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The gram of each pair of words."""
    return before >> _FIRST_BITS << _FIRST_BITS | _mixed(before, after) >> np.uint64(16) | _ONE


def _tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in slices of moderate size, with the hashes of all their tokens and
    where each row's begin; the last column has the texts."""
    digest = xxhash.xxh64_intdigest
    end = digest(_END)

    def finished(batch, first, last, tokens, starts):
        # The last bit is clear, as in every word's gram.
        return batch.slice(first, last - first), np.array(tokens, np.uint64) >> _ONE << _ONE, np.array(starts)

    for batch in batches:
        first, tokens, starts = 0, [], []
        for at, text in enumerate(batch.column(batch.num_columns - 1)):
            starts.append(len(tokens))
            # On bytes, lower() folds A-Z only and split() cuts at ASCII white space.
            tokens.extend(map(digest, (text.as_py() or "").encode().lower().split()))
            tokens.append(end)
            if len(tokens) >= TOKENS_AT_ONCE:
                yield finished(batch, first, at + 1, tokens, starts)
                first, tokens, starts = at + 1, [], []
        if tokens:
            yield finished(batch, first, batch.num_rows, tokens, starts)


def _before(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The token before each; ``starts`` are where texts begin."""
    before = np.concatenate(([_START], tokens[:-1]))
    before[starts] = _START
    return before


def gram_counts(texts: DataFrame, min_uses: int = MIN_USES) -> DataFrame:
    """(gram, n, held, is_pair) of all words, and of the pairs used ``min_uses`` times.

    ``texts`` has a boolean column, true for texts not to learn from, and the
    text.  ``n`` counts uses in the texts learned from, ``held`` those of words in
    the others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, tokens, starts in _tokenised(batches):
            held = np.repeat(np.array(part.column(0).to_pylist(), bool), np.diff(np.append(starts, len(tokens))))
            before = _before(tokens, starts)
            pairs = np.unique(_pairs(before, tokens)[~held & (before != _START)], return_counts=True)
            words, which = np.unique(tokens, return_inverse=True)
            unseen = np.bincount(which, held, len(words)).astype(np.int64)
            for grams, n, out in ((*pairs, np.zeros(len(pairs[0]), np.int64)), (words, np.bincount(which) - unseen, unseen)):
                yield pa.record_batch([pa.array(grams.view(np.int64)), pa.array(n), pa.array(out)], ["gram", "n", "held"])

    counted = texts.mapInArrow(run, "gram bigint, n bigint, held bigint").groupBy("gram").agg(
        F.sum("n").alias("n"), F.sum("held").alias("held"))
    is_pair = F.col("gram").bitwiseAND(F.lit(1)) == 1
    return counted.withColumn("is_pair", is_pair).where(~F.col("is_pair") | (F.col("n") >= min_uses))


def _turn(grams: np.ndarray, turns: int) -> np.ndarray:
    """Which part of the filter each gram is in; pairs go with their first word."""
    return (grams >> _FIRST_BITS) % np.uint64(turns)


def _block(grams: np.ndarray, blocks: int) -> np.ndarray:
    return ((_mixed(grams, _ONE) >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _level(grams: np.ndarray, level: int) -> np.ndarray:
    """The bits that say that a gram's count reaches two to the power of ``level``."""
    hashed, bits = _mixed(grams, np.uint64(level + 2)), np.zeros(len(grams), np.uint64)
    for i in range(LEVEL_BITS):
        bits |= _ONE << ((hashed >> np.uint64(6 * i)) & np.uint64(63))
    return bits


def _filled(grams: DataFrame, blocks: int, number: int, turns: int) -> np.ndarray:
    """One part of the filter, from a table (gram, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram, n = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            own = (_turn(gram, turns) == number) & (n > 0)
            gram, n = gram[own], n[own]
            bits = np.zeros(len(gram), np.uint64)
            for level in range(LEVELS):
                reached = n >= 1 << level
                if not reached.any():
                    break
                bits[reached] |= _level(gram[reached], level)
            yield pa.record_batch([pa.array(_block(gram, blocks)), pa.array(bits.view(np.int64))], ["block", "bits"])

    found = grams.select("gram", "n").mapInArrow(run, "block bigint, bits bigint").groupBy("block").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(blocks, np.uint64)
    out[found.column(0).to_numpy()] = found.column(1).to_numpy().view(np.uint64)
    return out


def probed(grams: np.ndarray, filter_: np.ndarray) -> np.ndarray:
    """The count of each gram as the filter tells it: the middle of its power of two, or 0."""
    held, counts = filter_[_block(grams, len(filter_))], np.zeros(len(grams))
    open_ = np.arange(len(grams))
    for level in range(LEVELS):
        bits = _level(grams[open_], level)
        open_ = open_[(held[open_] & bits) == bits]
        if not len(open_):
            break
        counts[open_] = (3 * 2**level - 1) / 2
    return counts


def text_scores(docs: DataFrame, held_out: str, doc_id: str = "doc_id", text: str = "text",
                filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """One row per document: (id, held_out, n_tokens, n_known, train_tokens,
    base_score, score).

    Rows whose boolean column ``held_out`` is true are scored but not learned
    from.  Tokens are the words, A-Z lower-cased, and one end per text, so a null
    or empty text has one.  ``base_score`` is the log10 probability under
    smoothed word counts, ``n_known`` the tokens found in training, and
    ``score`` the log10 probability of each token after the one before it.
    Repeated rows are learned from and scored as often as they come.  Words are
    told apart by 63-bit hashes.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"),
                       F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    grams = stored(gram_counts(rows.select("held_out", "text")), "gram-counts")
    words = grams.where(~F.col("is_pair"))
    uses, total, types = words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in (
        F.col("n") + F.col("held"), F.col("n"), (F.col("n") > 0).cast("long"))]).first()
    whole = total + SMOOTHING * (types + 1)
    is_frequent = (F.col("n") + F.col("held")) * SHARE >= uses

    frequent = words.where(is_frequent).select("gram", "n").toArrow()
    known, n = frequent.column(0).to_numpy().view(np.uint64), frequent.column(1).to_numpy()
    order = np.argsort(known)
    # The last entry is for rarer words: their own count is not known here.
    table = docs.sparkSession.sparkContext.broadcast((known[order], np.append(n[order], 0)))
    # Frequent words need no place in the filter.
    held = grams.where(F.col("is_pair") | ~is_frequent)
    size = held.count() * GRAM_BITS // 8 + 8
    turns = -(-size // filter_bytes)
    parts = []
    for number in range(turns):
        filter_ = docs.sparkSession.sparkContext.broadcast(_filled(held, -(-size // (8 * turns)), number, turns))
        parts.append(_scored(rows, filter_, table, whole, number, turns))
        if number + 1 < turns:
            # Workers hold one part of the filter at a time.
            parts[-1] = stored(parts[-1], "partly-scored")
            filter_.unpersist()

    # Rows of documents have no word to meet and are dealt out by their number.
    waiting = reduce(DataFrame.unionByName, parts)
    rare = words.where(~is_frequent).select(F.col("gram").alias("word"), F.col("n").alias("word_n"))
    share = (F.coalesce("word_n", F.lit(0)) + SMOOTHING) / whole
    is_word = F.col("pair_share").isNotNull()
    likely = F.least(F.col("pair_share") + F.col("prior_share") * share, F.lit(1.0))
    sums = waiting.join(rare, "word", "left").groupBy("row").agg(
        *[F.first(F.col("whole")[c], ignorenulls=True).alias(c) for c in ("id", "held_out", "n")],
        F.sum(F.when(is_word, (F.col("word_n") > 0).cast("long")).otherwise(F.col("whole")["known"])).alias("known"),
        F.sum(F.when(is_word, F.log10(share)).otherwise(F.col("whole")["base"])).alias("base"),
        F.sum(F.when(is_word, F.log10(likely)).otherwise(F.col("whole")["score"])).alias("score"))
    return sums.select(
        F.col("id").alias(doc_id), "held_out", F.col("n").alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")


def _scored(rows: DataFrame, filter_: Broadcast, table: Broadcast, whole: float, number: int, turns: int) -> DataFrame:
    """What the tokens add whose word before is in one part of the filter.

    A row per document (``whole``) sums up its frequent tokens.  A row per rarer
    one has what is known about it but its own count: the token's probability is
    ``pair_share`` plus ``prior_share`` times its share of the corpus.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts = table.value
        for part, tokens, starts in _tokenised(batches):
            before = _before(tokens, starts)
            at = np.searchsorted(frequent, tokens)
            at[np.append(frequent, 0)[at] != tokens] = len(frequent)
            n_before = np.concatenate(([0.0], counts[at[:-1]]))
            rare_before = np.concatenate(([False], at[:-1] == len(frequent)))
            n_before[rare_before] = probed(before[rare_before], filter_.value)
            n_before[starts] = 0
            followed = n_before > 0
            n_pair = np.zeros(len(tokens))
            n_pair[followed] = probed(_pairs(before[followed], tokens[followed]), filter_.value)
            # After a word never learned from, as at the start, a token is as likely as anywhere.
            pair_share = np.minimum(n_pair, n_before) / (n_before + PRIOR)
            prior_share = PRIOR / (n_before + PRIOR)

            own = _turn(before, turns) == number
            direct = own & (at < len(frequent))
            share = (counts[at] + SMOOTHING) / whole
            likely = np.minimum(pair_share + prior_share * share, 1.0)
            lengths = np.diff(np.append(starts, len(tokens)))
            added = (np.where(direct, v, 0) for v in (counts[at] > 0, np.log10(share), np.log10(likely)))
            row, own_id, held = part.columns[:3]
            sums = pa.StructArray.from_arrays(
                [own_id, held, pa.array(lengths), *(pa.array(np.add.reduceat(v, starts)) for v in added)], names)
            yield pa.record_batch([row, row, pa.nulls(len(row), pa.float32()), pa.nulls(len(row), pa.float32()), sums], columns)
            rare = np.flatnonzero(own & (at == len(frequent)))
            if len(rare):
                yield pa.record_batch(
                    [pa.array(np.repeat(row.to_numpy(), lengths)[rare]), pa.array(tokens[rare].view(np.int64)),
                     *(pa.array(v[rare].astype(np.float32)) for v in (pair_share, prior_share)),
                     pa.nulls(len(rare), sums.type)], columns)

    columns = ["row", "word", "pair_share", "prior_share", "whole"]
    names = ["id", "held_out", "n", "known", "base", "score"]
    return rows.mapInArrow(
        run, f"row bigint, word bigint, pair_share float, prior_share float, whole struct<id:{rows.dtypes[1][1]},"
             "held_out:boolean,n:bigint,known:bigint,base:double,score:double>")
