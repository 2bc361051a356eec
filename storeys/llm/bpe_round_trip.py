"""Encoding whole texts to token ids and back by way of a distinct-word table.

Texts are split in words and the words counted in Spark.  A word that makes up
at least one part in ``SHARE`` of the corpus is encoded once, its ids are turned
back to text by a join with the tokenizer's pieces, and workers get the table,
which cannot exceed ``SHARE`` rows.  They put ids and text together by position.
Rarer words are encoded where they stand, once per worker while remembered: to
shuffle them would take more than the texts themselves.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeys.llm.encoder import REMEMBERED, WordEncoder, tokenizer_json
from storeys.llm.text import stored, words

SHARE = 1 << 17

# Texts converted at once, which bounds what a worker holds.
TEXTS_AT_ONCE = 500


def frequent_words(docs: DataFrame, text: str, definition: str) -> DataFrame:
    """(word, ids, decoded) of the words that hold one part in ``SHARE`` of all
    places or more.  ``decoded`` has the pieces of the ids, a space between."""
    spark = docs.sparkSession
    counted = stored(docs.select(F.explode(words(F.col(text))).alias("word")).groupBy("word").count(), "word-counts")
    total = counted.agg(F.sum("count")).first()[0] or 0
    code = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(code.value)
        for batch in batches:
            ids = encoder.encode_words([w.encode() for w in batch.column(0).to_pylist()])
            yield pa.record_batch([batch.column(0), pa.array([np.frombuffer(i, "<u4") for i in ids],
                                                             pa.list_(pa.int64()))], ["word", "ids"])

    table = counted.where(F.col("count") * SHARE >= total).select("word").mapInArrow(
        encode, "word string, ids array<bigint>")
    pieces = spark.createDataFrame(pa.table({"id": list(piece_of_id(definition)),
                                             "piece": list(piece_of_id(definition).values())}))
    decoded = (
        table.select("word", F.posexplode("ids").alias("position", "id")).join(F.broadcast(pieces), "id")
        .groupBy("word").agg(F.sort_array(F.collect_list(F.struct("position", "id", "piece"))).alias("found"))
    )
    return decoded.select("word", F.col("found.id").alias("ids"), F.array_join("found.piece", " ").alias("decoded"))


def piece_of_id(definition: str) -> dict[int, str]:
    """The text that each id of a tokenizer stands for, special tokens included."""
    parts = json.loads(definition)
    return {i: piece for piece, i in parts["model"]["vocab"].items()} | {
        token["id"]: token["content"] for token in parts["added_tokens"]}


class _Codec:
    """Ids and decoded text of words, from the table or made on the spot."""

    def __init__(self, definition: str, table: dict[bytes, tuple[bytes, bytes]]):
        self._encoder, self._pieces = WordEncoder(definition), piece_of_id(definition)
        self._table, self._own = table, dict(table)

    def convert(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """The ids and the decoded text of each text."""
        cut = [(text or "").encode().split() for text in texts]
        distinct = set().union(*cut)
        new = list(distinct.difference(self._own))
        if len(self._own) + len(new) > REMEMBERED:
            self._own = dict(self._table)
            new = list(distinct.difference(self._own))
        piece = self._pieces.__getitem__
        for word, ids in zip(new, self._encoder.encode_words(new)):
            self._own[word] = ids, " ".join(map(piece, np.frombuffer(ids, "<u4").tolist())).encode()
        for found in ([self._own[word] for word in words_] for words_ in cut):
            yield b"".join([ids for ids, _ in found]), b" ".join([decoded for ids, decoded in found if ids])


def round_trip(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
               with_contents: bool = True) -> DataFrame:
    """One row per document: (id, n_tokens, ids_sha256, decoded_sha256) and,
    ``with_contents``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``.

    ``id`` bears the name of the id column.  No special tokens are added; those
    that stand in a text are encoded as such.  A null text counts as empty and
    has no ids; repeated rows are converted alike.
    """
    definition = tokenizer_json(tokenizer)
    table = {row["word"].encode(): (np.array(row["ids"], "<u4").tobytes(), row["decoded"].encode())
             for row in frequent_words(docs, text, definition).collect()}
    shared = docs.sparkSession.sparkContext.broadcast((definition, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(*shared.value)
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest(),
                     *((ids, decoded.decode()) if with_contents else ()))
                    for ids, decoded in codec.convert(batch.column(1).to_pylist())]
            if rows:
                yield pa.record_batch([batch.column(0), *map(pa.array, zip(*rows))], names)

    rows = docs.select(F.col(doc_id).alias("id"), text)
    names = ["id", "n_tokens", "ids_sha256", "decoded_sha256", *(["ids", "decoded"] if with_contents else [])]
    types = [rows.dtypes[0][1], "bigint", "string", "string", "binary", "string"]
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(names, types))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", doc_id)
