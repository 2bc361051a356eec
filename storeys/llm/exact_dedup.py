"""Exact duplicates: documents whose texts are equal without their white space.

Digests of the texts are dealt out by bucket.  Each bucket has a cuckoo filter:
a digest that it does not know is new, and a hit is verified against the
bucket's stored digests before the documents count as equal.  The live digests
form a table that later runs can extend (``known``) or take texts out of
(``withdrawn``).  Texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from storeys.llm.cuckoo import CuckooIndex
from storeys.llm.shares import join_counted
from storeys.llm.text import WHITE_SPACE, stored

# Digests that one task holds at once before it passes on what it has.
MAX_LIVE = 250_000

INSERT, DELETE = 0, 1


def digest(text: Column) -> Column:
    """SHA-256 (hex) of a text without its white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


class _Bucket:
    """The live digests of one bucket, each with its rows and best document."""

    def __init__(self):
        self.index = CuckooIndex()
        self.found: list[list] = []

    def insert(self, key: str, rows: int, length: int, doc_id) -> None:
        at = self.index.insert(bytes.fromhex(key))
        if at == len(self.found):
            self.found.append([key, rows, length, doc_id])
            return
        best = self.found[at]
        best[1] += rows
        # Most characters, then the smallest id; a null id comes last.
        if (-length, doc_id is None, doc_id) < (-best[2], best[3] is None, best[3]):
            best[2:] = length, doc_id

    def delete(self, key: str) -> None:
        self.index.delete(bytes.fromhex(key))

    def live(self) -> list[list]:
        return [row for key, row in zip(self.index.keys, self.found) if key is not None]


def _gather(batches: Iterator[pa.RecordBatch], schema: pa.Schema, by_bucket: bool) -> Iterator[pa.RecordBatch]:
    """Merge rows of equal digests.

    With ``by_bucket`` the rows come sorted by bucket and a bucket is passed on
    when it ends; otherwise the task's rows are merged as far as memory allows,
    which leaves equal digests for the later merge by bucket.
    """
    bucket, state = None, _Bucket()
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("bucket", "change", *schema.names[1:])]
        for number, change, key, rows, length, doc_id in zip(*columns):
            if number != bucket if by_bucket else len(state.found) >= MAX_LIVE:
                yield from _passed_on(state, schema)
                state = _Bucket()
            bucket = number
            if change == DELETE:
                state.delete(key)
            else:
                state.insert(key, rows, length, doc_id)
    yield from _passed_on(state, schema)


def _passed_on(state: _Bucket, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    live = state.live()
    if live:
        columns = [[int(row[0][:4], 16) for row in live], *zip(*live)]
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _digested(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(id, digest, length) of every document."""
    return docs.select(F.col(doc_id).alias("id"), digest(F.col(text)).alias("digest"),
                       F.coalesce(F.length(text), F.lit(0)).cast("long").alias("length"))


def live_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 known: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """One row per distinct text: (digest, group_size, keep_length, keep_id).

    ``keep_id`` is the document that stays: of the equal ones that with the
    most characters, then the smallest id.  ``known`` is an earlier result of
    this function that the documents are added to; ``withdrawn`` has a column
    ``digest`` of texts to take out, whoever holds them.
    """
    return _live(_digested(docs, doc_id, text), known, withdrawn)


def _live(digested: DataFrame, known: DataFrame | None, withdrawn: DataFrame | None) -> DataFrame:
    id_type = digested.dtypes[0][1]
    ddl = f"bucket int, digest string, group_size bigint, keep_length bigint, keep_id {id_type}"
    schema = pa.schema([("bucket", pa.int32()), ("digest", pa.string()), ("group_size", pa.int64()),
                        ("keep_length", pa.int64()), ("keep_id", to_arrow_type(digested.schema["id"].dataType))])
    bucket = F.conv(F.substring("digest", 1, 4), 16, 10).cast("int").alias("bucket")
    insert = F.lit(INSERT).alias("change")

    rows = digested.select(bucket, insert, "digest", F.lit(1).cast("long").alias("group_size"),
                           F.col("length").alias("keep_length"), F.col("id").alias("keep_id"))
    # A text that most documents share leaves each task as one row.
    changes = rows.mapInArrow(lambda it: _gather(it, schema, False), ddl).select(bucket, insert, *schema.names[1:])
    if known is not None:
        changes = changes.unionByName(known.select(bucket, insert, *schema.names[1:]))
    if withdrawn is not None:
        gone = withdrawn.select("digest").distinct().select(
            bucket, F.lit(DELETE).alias("change"), "digest", F.lit(0).cast("long").alias("group_size"),
            F.lit(0).cast("long").alias("keep_length"), F.lit(None).cast(id_type).alias("keep_id"))
        changes = changes.unionByName(gone)
    merged = changes.repartition("bucket").sortWithinPartitions("bucket", "change").mapInArrow(
        lambda it: _gather(it, schema, True), ddl)
    return merged.drop("bucket")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     known: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """One row per document: (id, digest, group_size, keep_id, kept).

    ``id`` bears the name of the id column and may have any type that has an
    order.  Null texts count as empty; an empty table gives no rows.  Rows of a
    group that share the id that stays are all kept, also where their white space
    differs: they count as one document delivered twice.  A withdrawn text has no
    ``keep_id``, a ``group_size`` of 0 and is not kept.
    """
    digested = stored(_digested(docs, doc_id, text), "digests")
    live = stored(_live(digested, known, withdrawn), "live-digests")
    rows = digested.select("id", "digest")
    found = join_counted(rows, "digest", F.col("id"), live.drop("keep_length"), "group_size")
    return found.select(
        F.col("id").alias(doc_id), "digest", F.coalesce("group_size", F.lit(0).cast("long")).alias("group_size"),
        "keep_id", (F.col("group_size").isNotNull() & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"))
