"""Compressing vectors to a few bytes by product quantisation.

Vectors are cut in parts, and each part is replaced by the number of the
nearest entry of its codebook.  The nearest entry is found by equal-average
search: the squared gap between two component sums, divided by the number of
components, never exceeds the squared distance.  Entries are therefore sorted by
sum and tried outwards from the part's own sum, until the gap alone exceeds the
best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeys.llm.text import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

# Parts compared with the codebook at once.
COMPARED = 1 << 13


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the nearest entry of ``book`` to each row of ``parts`` (ties
    to the lower index) and its squared distance; both hold integers."""
    width = max(parts.shape[1], 1)
    order = np.argsort(book.sum(axis=1), kind="stable")
    sums, own = book.sum(axis=1)[order], parts.sum(axis=1)
    middle = np.searchsorted(sums, own)
    found = np.full(len(parts), len(book))
    best = np.full(len(parts), np.iinfo(np.int64).max // width)
    above = below = np.arange(len(parts))
    step = 0
    while len(above) or len(below):
        above = _tried(above, middle[above] + step, parts, book, order, sums, own, found, best)
        below = _tried(below, middle[below] - 1 - step, parts, book, order, sums, own, found, best)
        step += 1
    return found, best


def _tried(rows, places, parts, book, order, sums, own, found, best) -> np.ndarray:
    """Compare each of ``rows`` with the entry at its place among the sorted ones,
    updating ``found`` and ``best``; returns the rows that may go on that way."""
    inside = (places >= 0) & (places < len(order))
    rows, places = rows[inside], places[inside]
    gap = sums[places] - own[rows]
    near = gap * gap <= best[rows] * max(parts.shape[1], 1)
    rows, entries = rows[near], order[places[near]]
    apart = parts[rows] - book[entries]
    distance = np.einsum("ij,ij->i", apart, apart)
    better = (distance < best[rows]) | ((distance == best[rows]) & (entries < found[rows]))
    found[rows[better]], best[rows[better]] = entries[better], distance[better]
    return rows


def whole_numbers(vectors: DataFrame, vec_id: str, vector: str, label: str, parts: int = PARTS) -> DataFrame:
    """(id, label, vector) with every component x as floor(SCALE * x).

    Rows are left out whose vector is null, holds null or non-finite components
    or has another length than most vectors.
    """
    width = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("width")).count().orderBy(
        F.desc("count"), F.desc("width")).first()
    width = width["width"] if width else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut in {parts} equal parts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(2)), width), False))
            values = right.column(2).flatten().to_numpy(zero_copy_only=False).reshape(right.num_rows, width)
            # Null components have become NaN.
            finite = np.isfinite(values.astype(np.float64)).all(axis=1)
            whole = np.floor(values[finite].astype(np.float64) * SCALE).astype(np.int64)
            kept = right.filter(pa.array(finite))
            yield pa.record_batch([kept.column(0), kept.column(1), _lists(whole)], ["id", "label", "vector"])

    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    if not width:
        return rows.where("false").withColumn("vector", F.array().cast("array<bigint>"))
    return rows.mapInArrow(run, f"id {rows.dtypes[0][1]}, label {rows.dtypes[1][1]}, vector array<bigint>")


def _lists(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix as an Arrow column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _matrices(batches: Iterator[pa.RecordBatch], shape: tuple[int, int]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of bounded size with their vectors as an array (row, part, component)."""
    for batch in (b.slice(at, COMPARED) for b in batches for at in range(0, b.num_rows, COMPARED)):
        yield batch, batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, *shape)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for the rows of :func:`whole_numbers`.

    They start as the parts of the ``entries`` vectors with the smallest ids,
    and each round moves every entry to the mean, rounded down, of all parts
    nearest to it.  Workers send one sum per entry; only the codebooks, whose
    size does not depend on the rows, reach the driver.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([row["vector"] for row in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    width = books.shape[2]
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now = shared.value
            sums, counts = np.zeros_like(now), np.zeros(now.shape[:2], np.int64)
            for _, rows in _matrices(batches, (parts, width)):
                for part in range(parts):
                    entry, _ = nearest(rows[:, part], now[part])
                    np.add.at(sums[part], entry, rows[:, part])
                    counts[part] += np.bincount(entry, minlength=len(now[part]))
            part, entry = np.nonzero(counts)
            yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), _lists(sums[part, entry])],
                                  ["part", "entry", "n", "total"])

        sent = vectors.select("vector").mapInArrow(add_up, "part bigint, entry bigint, n bigint, total array<bigint>")
        means = sent.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]) for i in range(width)])
        books = books.copy()
        for part, entry, n, *total in means.collect():
            books[part, entry] = [x // n for x in total]
        shared.unpersist()
    return books


def encoded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """(id, label, code, error) of rows of :func:`whole_numbers`: one byte per part
    and the squared distance between the vector and what the code stands for."""
    parts, _, width = books.shape
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _matrices(batches, (parts, width)):
            found = [nearest(rows[:, part], shared.value[part]) for part in range(parts)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.record_batch([batch.column("id"), batch.column("label"), pa.array([c.tobytes() for c in codes]),
                                   pa.array(sum(distance for _, distance in found))], ["id", "label", "code", "error"])

    types = dict(vectors.dtypes)
    return vectors.mapInArrow(run, f"id {types['id']}, label {types['label']}, code binary, error bigint")


def decoded(code: bytes, books: np.ndarray) -> list[float]:
    """The vector that a code stands for."""
    return (np.concatenate([books[part, entry] for part, entry in enumerate(code)]) / SCALE).tolist()


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(id, label, code, error, label_error, codebooks_sha256) of each vector.

    ``id`` and ``label`` bear their columns' names.  ``label_error`` is the sum
    of ``error`` over all vectors of the same label, null being a label of its
    own.  Rows without a usable vector are left out (see :func:`whole_numbers`);
    repeated rows count as often as they come, and with fewer vectors than
    entries the codebooks are as much smaller.  Components must stay below a
    million, or sums of squares exceed a long.
    """
    whole = stored(whole_numbers(vectors, vec_id, vector, label), "whole-vectors")
    books = fit_codebooks(whole)
    if not books.size:
        codes = whole.select("id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
    else:
        codes = stored(encoded(whole, books), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias(vec_id), F.col("label").alias(label), "code", "error", "label_error",
        F.lit(codebook_digest(books)).alias("codebooks_sha256"))
