"""Rule-based quality filter: text statistics, and likeness to trusted documents.

Besides fixed limits on a few statistics, a document is weighed by hashed
n-grams: how much likelier are its words and word pairs under a multinomial
learned from trusted documents than under that of the whole corpus, per n-gram?
Every document is kept or rejected by the same threshold.  All of it is SQL
functions over one row at a time, but for the n-gram counts, which each task sums
up in a table of fixed size before anything is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeys.llm.text import WHITE_SPACE, ascii_lower, bound, lines, words

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30

# N-grams are counted in so many buckets.
BUCKETS = 1 << 14
# Least mean log-likelihood ratio (natural log per n-gram) of a kept document.
MIN_RATIO = -0.1

# A run of letters and digits, or a run of other marks.
_TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def _spans(hashes: Column, gap: int) -> Column:
    """Hashes of each of ``hashes`` and the one ``gap`` places on."""
    count = F.greatest(F.size(hashes) - gap, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, count), F.slice(hashes, gap + 1, count), lambda a, b: F.xxhash64(a, b))


def _covered(windows: Column) -> Column:
    """Words in those of the windows, given by their hashes, that occur twice or more."""

    def counted(in_order: Column) -> Column:
        def is_repeat(entry: Column, at: Column) -> Column:
            return (F.get(in_order, at - 1)["h"].eqNullSafe(entry["h"])
                    | F.get(in_order, at + 1)["h"].eqNullSafe(entry["h"]))

        starts = F.sort_array(F.transform(F.filter(in_order, is_repeat), lambda entry: entry["i"]))
        # Windows overlap: each adds the words that the one before did not cover.
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
            lambda s, i: F.struct((i + WINDOW_WORDS).alias("end"),
                                  (s["words"] + i + WINDOW_WORDS - F.greatest(s["end"], i)).alias("words")))["words"]

    some_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
    entries = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(some_repeat, bound(F.sort_array(entries), counted)).otherwise(0)


def _repeated_words(hashes: Column) -> Column:
    """Words in repeated windows; doubling the span three times makes windows of eight."""
    return bound(_spans(hashes, 1), lambda two: bound(_spans(two, 2), lambda four: bound(_spans(four, 4), _covered)))


def text_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    body = F.coalesce(text, F.lit(""))
    filled = F.filter(lines(text), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    from_words = bound(F.transform(words(text), lambda w: F.xxhash64(w)), lambda hashes: F.struct(
        F.size(hashes).alias("count"), _repeated_words(hashes).alias("repeated")))
    return bound(from_words, lambda found: F.struct(
        found["count"].cast("long").alias("n_words"),
        F.length(F.translate(body, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bound(filled, lambda rows: F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
        found["repeated"].cast("long").alias("n_repeat_words")))


def _ngrams(text: Column) -> Column:
    """Buckets of the tokens of a text and of the pairs of neighbouring tokens."""
    tokens = F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN), F.lit(0))
    return bound(F.transform(tokens, lambda t: F.xxhash64(t)), lambda hashes: F.transform(
        F.concat(hashes, _spans(hashes, 1)), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, doc_id: str, text: str) -> list[float]:
    """Per bucket, log of its share among trusted documents over its share in ``docs``.

    ``trusted`` has one column of ids.  All ratios are 0 when none of them is in
    ``docs``.
    """
    # The trusted ids grow with the corpus, so the join shuffles at every size.
    chosen = trusted.toDF("_trusted").where(F.col("_trusted").isNotNull()).distinct().hint("merge")
    marked = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(
        chosen, F.col("_id") == F.col("_trusted"), "left")
    counts = (
        marked.select(F.col("_trusted").isNotNull().cast("long").alias("t"), F.explode(_ngrams(F.col("_text"))).alias("bucket"))
        .groupBy("bucket").agg(F.sum("t").alias("target"), F.count(F.lit(1)).alias("corpus")).collect()
    )
    target, corpus = [1.0] * BUCKETS, [1.0] * BUCKETS
    for row in counts:
        target[row["bucket"]] += row["target"]
        corpus[row["bucket"]] += row["corpus"]
    if sum(target) == BUCKETS:
        return [0.0] * BUCKETS
    whole = math.log(sum(corpus)) - math.log(sum(target))
    return [math.log(t) - math.log(c) + whole for t, c in zip(target, corpus)]


def rated(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text",
          into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: the statistics, ``base_failed``,
    ``ratio`` and ``kept``.

    ``trusted`` has one column of ids of documents known to be good.  A column
    named ``into`` is replaced.  Null and empty texts have no words and fail.
    Repeated rows are rated alike; no row is dropped.
    """
    ratios = F.split(F.lit(",".join(f"{r:.5f}" for r in likelihood_ratios(docs, trusted, doc_id, text))), ",")
    weights = ratios.cast("array<double>")

    def mean_ratio(buckets: Column) -> Column:
        total = F.aggregate(buckets, F.lit(0.0), lambda sum_, bucket: sum_ + F.get(weights, bucket))
        return F.coalesce(total / F.nullif(F.size(buckets), F.lit(0)), F.lit(0.0))

    def verdict(found: Column) -> Column:
        failed = (found["n_words"] < MIN_WORDS) | (
            100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
        return bound(bound(_ngrams(F.col(text)), mean_ratio), lambda ratio: F.struct(
            *[found[c].alias(c) for c in STATISTICS], failed.alias("base_failed"), ratio.alias("ratio"),
            (~failed & (ratio >= MIN_RATIO)).alias("kept")))

    return docs.withColumn(into, bound(text_statistics(F.col(text)), verdict))
