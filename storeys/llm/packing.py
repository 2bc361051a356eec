"""Packing token sequences: as few training sequences as possible, none cut in vain.

Lengths are planned, not documents.  The histogram of lengths is small whatever
the corpus, so the plan is made on the driver: patterns of a few lengths that
fill a sequence are enumerated over length classes, non-negative least squares
fits how often each is repeated, the repeats are rounded down, and what is left
goes best-fit into the gaps.  Documents are then dealt to the planned places by
their rank among those of equal length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeys.llm.encoder import WordEncoder, tokenizer_json
from storeys.llm.text import stored

CAPACITY = 4096
END_ID = 1

# Length classes, and most lengths of a pattern.
CLASSES = 64
PATTERN_SIZE = 4

# Documents of one length are ranked in so many groups.
RANK_GROUPS = 1024

# Texts that a task encodes at once.
TEXTS_AT_ONCE = 500


def patterns(classes: int, size: int) -> list[tuple[int, ...]]:
    """Every way to fill ``classes`` with up to ``size`` classes, largest first."""
    def fill(room: int, largest: int, left: int) -> Iterator[tuple[int, ...]]:
        if room == 0:
            yield ()
        elif left:
            for c in range(min(room, largest), 0, -1):
                if c * left >= room:
                    yield from ((c, *rest) for rest in fill(room - c, c, left - 1))
    return list(fill(classes, classes, size))


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(a.T @ b).max(initial=0))
    for _ in range(3 * a.shape[1]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= tolerance:
            break
        free[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (trial <= 0)
            if not low.any():
                x = trial
                break
            step = (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min()
            x = np.maximum(x + step * (trial - x), 0)
            free &= x > 1e-12
            x[~free] = 0
    return x


class _Plan:
    """Sequences that look alike are planned as one group of ``repeat`` copies.

    A part (length, first, each) of a group holds, in copy i, the documents of
    that length with ranks from ``first + i * each`` on, ``each`` in number.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = Counter(counts)
        self.next = Counter()
        self.capacity = capacity
        self.done: list[tuple[int, list]] = []
        self.rooms: list[int] = []
        self.open: dict[int, list[tuple[int, list]]] = defaultdict(list)

    def take(self, length: int, each: int, repeat: int) -> tuple[int, int, int]:
        first = self.next[length]
        self.next[length] += each * repeat
        self.left[length] -= each * repeat
        return length, first, each

    def add(self, repeat: int, parts: list, room: int) -> None:
        if not repeat:
            return
        if not room:
            self.done.append((repeat, parts))
            return
        if not self.open[room]:
            insort(self.rooms, room)
        self.open[room].append((repeat, parts))

    def best_fit(self, length: int) -> None:
        """Place what is left of ``length`` in the smallest rooms that hold it."""
        while self.left[length]:
            at = bisect_left(self.rooms, length)
            if at < len(self.rooms):
                room = self.rooms[at]
                repeat, parts = self.open[room].pop()
                if not self.open[room]:
                    self.rooms.pop(at)
            else:
                room, parts = self.capacity, []
                repeat = -(-self.left[length] // (room // length))
            each = min(room // length, self.left[length])
            used = min(repeat, self.left[length] // each)
            rest = [(size, first + used * n, n) for size, first, n in parts]
            self.add(used, [*parts, self.take(length, each, used)], room - each * length)
            self.add(repeat - used, rest, room)

    def places(self) -> np.ndarray:
        """(length, first rank, each, repeat, first sequence, offset) per part."""
        rows, sequence = [], 0
        for repeat, parts in [*self.done, *(g for groups in self.open.values() for g in groups)]:
            offset = 0
            for length, first, each in parts:
                rows.append((length, first, each, repeat, sequence, offset))
                offset += length * each
            sequence += repeat
        return np.array(sorted(rows), np.int64).reshape(-1, 6)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` documents of each length.

    Lengths are from 1 to ``capacity``.  The size of the plan depends on
    the capacity only, not on the number of documents.
    """
    made = _Plan(counts, capacity)
    classes = min(CLASSES, capacity)
    width = -(-capacity // classes)
    room = capacity // width
    by_class = defaultdict(list)
    for length in sorted((n for n, count in counts.items() if count), reverse=True):
        by_class[-(-length // width)].append(length)
    usable = patterns(room, PATTERN_SIZE)
    fit = np.array([[p.count(c) for p in usable] for c in range(1, room + 1)], float)
    wanted = np.array([sum(counts[n] for n in by_class[c]) for c in range(1, room + 1)], float)
    for pattern, repeat in zip(usable, np.floor(nonnegative_least_squares(fit, wanted)).astype(int).tolist()):
        while repeat > 0:
            parts, copies = [], repeat
            chosen = []
            for c in pattern:
                held = Counter(chosen)
                length = next((n for n in by_class[c] if made.left[n] > held[n]), None)
                if length is None:
                    break
                chosen.append(length)
            if len(chosen) < len(pattern):
                break
            held = Counter(chosen)
            copies = min(copies, *(made.left[n] // k for n, k in held.items()))
            parts = [made.take(n, k, copies) for n, k in held.items()]
            made.add(copies, parts, capacity - sum(chosen))
            repeat -= copies
    for length in sorted(counts, reverse=True):
        made.best_fit(length)
    return made.places()


def token_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                 end_id: int = END_ID, tokenizer: str | None = None) -> DataFrame:
    """(id, piece, start, length, ids) of each document's token ids and ``end_id``.

    Documents longer than ``capacity`` are cut into pieces of that length, the
    last one shorter.  A null text counts as empty: its one piece is
    ``end_id``.  ``ids`` are little-endian unsigned 32-bit integers.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value)
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            rows = []
            for at, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                ids += end
                rows += [(at, piece, start // 4, ids[start:start + 4 * capacity])
                         for piece, start in enumerate(range(0, len(ids), 4 * capacity))]
            at, piece, start, ids = zip(*rows)
            yield pa.record_batch(
                [batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(doc_id).alias("id"), text)
    return rows.mapInArrow(run, f"id {rows.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their places.

    ``pieces`` is a stored table with a column ``length`` from 1 to
    ``capacity``.  Each sequence is filled from 0 on without gaps.  Columns
    that bear the names of the new ones are replaced.
    """
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    counts = {row[0]: row[1] for row in pieces.groupBy("length").count().collect()}
    places = plan(counts, capacity)

    # Ranks among pieces of equal length: within a group, after all earlier groups.
    rows = pieces.select(F.struct(*own).alias("piece_row"), F.col("length").alias("size"))
    grouped = rows.withColumn("rank_group", F.pmod(F.xxhash64("piece_row"), F.lit(RANK_GROUPS)))
    before = (
        grouped.groupBy("size", "rank_group").agg(F.count(F.lit(1)).alias("members"))
        .withColumn("before", F.sum("members").over(Window.partitionBy("size").orderBy("rank_group")) - F.col("members"))
        .drop("members")
    )
    within = Window.partitionBy("size", "rank_group").orderBy(F.xxhash64("piece_row", F.lit(0)), "piece_row")
    ranked = grouped.withColumn("within", F.row_number().over(within) - 1).join(before, ["size", "rank_group"])

    keys = places[:, 0] << 44 | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("size", "rank"))
            _, first, each, _, sequence, offset = places[np.searchsorted(keys, size << 44 | rank, "right") - 1].T
            copy, turn = np.divmod(rank - first, each)
            yield pa.record_batch([batch.column("piece_row"), pa.array(sequence + copy), pa.array(offset + turn * size)],
                                  ["piece_row", "sequence_id", "offset"])

    row_type = rows.dtypes[0][1]
    return ranked.select("piece_row", "size", (F.col("before") + F.col("within")).alias("rank")).mapInArrow(
        place, f"piece_row {row_type}, sequence_id bigint, offset bigint").select("piece_row.*", "sequence_id", "offset")


def packed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                     end_id: int = END_ID, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document goes: (id, piece, start, length,
    ids_crc32, sequence_id, offset).

    ``id`` bears the name of the id column; ``ids_crc32`` lets a reader who
    encodes the text again confirm the piece.  An empty table gives no rows,
    and repeated rows are packed as often as they come.
    """
    pieces = token_pieces(docs, doc_id, text, capacity, end_id, tokenizer)
    checked = pieces.select("id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(checked, "token-pieces"), capacity).withColumnRenamed("id", doc_id)
