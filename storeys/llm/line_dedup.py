"""Removing lines that many documents share: navigation, notices, boilerplate.

A line's key is the line without surrounding white space and with A-Z
lower-cased.  Lines are exploded with their position and hashed; a key found in
many documents loses all its lines everywhere, and what stays is put together
again by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeys.llm.shares import join_counted
from storeys.llm.text import WHITE_SPACE, ascii_lower, bound, lines, stored

MIN_DOCUMENTS = 10
MIN_CHARACTERS = 1


def _exploded(docs: DataFrame, doc_id: str, text: str, min_characters: int) -> DataFrame:
    """(id, text_hash, position, line) of every line long enough to be compared."""
    key = ascii_lower(F.btrim(F.col("content"), F.lit(WHITE_SPACE)))
    return (
        docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"),
                    F.posexplode(lines(F.col(text))).alias("position", "content"))
        .where(F.length(key) >= min_characters)
        .select("id", "text_hash", "position", F.unhex(F.md5(key)).alias("line"))
    )


def repeated_lines(places: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(line, documents, places) of each key found in at least ``min_documents``
    distinct documents.

    ``places`` has the columns ``line``, the key's hash, and ``id``.
    """
    return (
        places
        # One row per line and document first, so a line repeated within one
        # document, or in most documents, is summed up before it meets others.
        .groupBy("line", "id").agg(F.count(F.lit(1)).alias("places"))
        .groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.sum("places").alias("places"))
        .where(F.col("documents") >= min_documents)
    )


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """``docs`` with ``text`` reduced to the lines that few documents hold.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of
    those names.  A null text counts as one empty line and becomes empty text,
    as does a text that loses every line.  Rows that repeat an id count as one
    document but keep their own texts.  No row is dropped.
    """
    places = stored(_exploded(docs, doc_id, text, min_characters), "lines")
    repeated = stored(repeated_lines(places, min_documents), "repeated-lines")
    dropped = (
        join_counted(places, "line", F.struct("id", "position"),
                     repeated.select("line", "places"), "places", "inner")
        .groupBy("id", "text_hash").agg(F.collect_set("position").alias("dropped"))
    )
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(text).alias("hash"))
    joined = rows.join(
        dropped, F.col("doc")[doc_id].eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")), "left")
    dropped_at = F.coalesce("dropped", F.array().cast("array<int>"))

    def reassembled(cut: Column) -> Column:
        kept_at = F.array_except(F.sequence(F.lit(0), F.size(cut) - 1), dropped_at)
        return F.struct(F.array_join(F.transform(kept_at, lambda i: cut[i]), "\n").alias("text"),
                        F.size(cut).cast("long").alias("n_lines"))

    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.withColumn("kept", bound(lines(F.col("doc")[text]), reassembled)).select(
        *[F.col("kept.text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in own],
        "kept.n_lines", F.size(dropped_at).cast("long").alias("n_dropped"),
    )
