"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Candidates come from meet-in-the-middle ball hashing: every distinct
fingerprint emits all variants of itself within half the distance, and two
fingerprints within the distance share a variant.  An odd distance leaves one
bit over: the fingerprint is then also blanked in each of three blocks in turn,
one of which holds a differing bit.  Variants are shuffled, and fingerprints
that meet at one are linked once their distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeys.llm.components import components
from storeys.llm.shares import join_counted
from storeys.llm.text import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

BITS = 64
BLOCKS = 3
ALL_BITS = (1 << BITS) - 1

# Shingle hashes whose bits are unpacked at once.
UNPACKED = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: each bit is the majority among its shingles' hashes.

    A text shorter than a shingle is one shingle; one without words is 0.
    """
    # On bytes, lower() folds A-Z only and split() cuts at ASCII white space.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[width - 1:].tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), UNPACKED):
        part = hashes[at:at + UNPACKED].astype("<u8").view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) per document, the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [_signed(fingerprint(t.as_py(), shingle_words)) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("id"), text)
    return rows.mapInArrow(run, f"id {rows.dtypes[0][1]}, fingerprint bigint")


def variant_masks(distance: int) -> list[tuple[int, int]]:
    """(kept bits, flipped bits) of each variant that a fingerprint emits.

    Fingerprints at most ``distance`` bits apart have a variant in common.
    """
    kept = [ALL_BITS]
    if distance % 2:
        ends = [BITS * b // BLOCKS for b in range(BLOCKS + 1)]
        kept = [ALL_BITS ^ ((1 << end) - (1 << start)) for start, end in zip(ends, ends[1:])]
    return [
        (_signed(mask), _signed(sum(1 << b for b in flipped)))
        for mask in kept
        for size in range(distance // 2 + 1)
        for flipped in combinations([b for b in range(BITS) if mask >> b & 1], size)
    ]


def _bits_apart(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """In how many bits signed fingerprints differ."""
    # Of a signed number, numpy counts the bits of its absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64))


def _forest(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join exactly those of ``prints`` that are connected by steps
    of at most ``distance`` bits: one less than each connected set has members."""
    links = []
    rest = np.unique(prints)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            near = _bits_apart(rest, here) <= distance
            links += [(int(here), int(there)) for there in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def _meet(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints that share a variant; rows come sorted by variant.

    The fingerprints at one variant differ in the blanked block and few other
    bits, which bounds how many there can be.
    """
    carried = np.empty((2, 0), np.int64)
    for batch in _and_end(batches):
        if batch is None:
            block, carried = carried, np.empty((2, 0), np.int64)
        else:
            block = np.hstack([carried, [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]])
            last = np.searchsorted(block[0], block[0, -1]) if block.shape[1] else 0
            block, carried = block[:, :last], block[:, last:]
        if not block.shape[1]:
            continue
        variants, prints = block
        starts = np.flatnonzero(np.concatenate(([True], variants[1:] != variants[:-1])))
        sizes = np.diff(np.append(starts, len(variants)))
        pairs = starts[sizes == 2]
        near = _bits_apart(prints[pairs], prints[pairs + 1]) <= distance
        links = [np.column_stack([prints[pairs], prints[pairs + 1]])[near]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            links.append(np.array(_forest(prints[start:start + size], distance), np.int64).reshape(-1, 2))
        found = np.unique(np.sort(np.concatenate(links), axis=1), axis=0)
        if len(found):
            yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def near_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``distance`` bits apart.

    ``prints`` has one column of distinct fingerprints.  Not every such pair
    is returned, but enough of them to connect all that are connected.
    """
    kept, flipped = (F.lit(np.array(masks)) for masks in zip(*variant_masks(distance)))
    variants = prints.toDF("fingerprint").select("fingerprint", F.posexplode(kept).alias("at", "kept")).select(
        F.col("fingerprint").bitwiseAND(F.col("kept")).bitwiseXOR(F.get(flipped, F.col("at"))).alias("variant"),
        "fingerprint")
    return (
        variants.repartition("variant").sortWithinPartitions("variant")
        .mapInArrow(lambda it: _meet(it, distance), "a bigint, b bigint").distinct()
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: (id, fingerprint, component_id).

    ``id`` bears the name of the id column.  Documents whose fingerprints
    differ in at most ``distance`` bits are linked, and ``component_id`` is the
    smallest id that a document reaches over such links, itself included.
    Null and empty texts have fingerprint 0 and are linked like any other; an
    empty table gives no rows.
    """
    rows = stored(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("documents")), "distinct-fingerprints")
    reached = components(near_fingerprints(prints.select("fingerprint"), distance))
    grouped = stored(
        prints.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("smallest", F.coalesce("smallest", "fingerprint")), "fingerprint-groups")
    firsts = stored(grouped.groupBy("smallest").agg(
        F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("prints")), "component-ids")
    labels = stored(join_counted(
        grouped.select("fingerprint", "documents", "smallest"), "smallest", F.col("fingerprint"), firsts, "prints",
    ).select("fingerprint", "documents", "component_id"), "fingerprint-labels")
    return join_counted(rows, "fingerprint", F.col("id"), labels, "documents").select(
        F.col("id").alias(doc_id), "fingerprint", "component_id")
