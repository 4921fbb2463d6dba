"""Packing documents into training sequences with little padding.

Documents become pieces of at most ``capacity`` tokens. All that the packing
depends on is how many pieces there are of each length, a table of at most
``capacity`` rows, so it is planned on that histogram alone:

1. Lengths are put into classes, and patterns of one to three classes that
   fill a sequence are enumerated.
2. Non-negative least squares finds how often each pattern repeats so that the
   repeats add up to the histogram; the counts are rounded down.
3. What is left goes, longest first, into the sequence with the least room
   that still fits.

The plan says, for a range of pieces of one length, in which sequences and at
which offset they go; its size depends on ``capacity``, not on the corpus.
Each piece then finds its place from its length and its number among the
pieces of that length.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.llm.texts import small_batches
from tradelens.llm.vocabulary import END_ID, word_encoder

BATCH_BYTES = 1 << 24
RANK_BLOCK = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = END_ID) -> DataFrame:
    """Token ids of ``(doc_id, text)``, cut into pieces of at most ``capacity``.

    ``end_id`` follows each document; a null or empty text has only that. Only
    longer documents are cut. Returns ``(doc_id, piece, start, length, ids)``:
    the piece's number from 0, the document's ids before it, and its ids as
    little-endian unsigned 32-bit integers.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    types = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    )
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows, size = word_encoder(tokenizer), [], 0
        for batch in batches:
            for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(raw.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                size += len(ids)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)

    return small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(encode, schema)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least ``|a x - b|``, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max(initial=0))
    for _ in range(3 * a.shape[0]):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(gradient.argmax())
        if gradient[best] <= tolerance:
            break
        active[best] = True
        while active.any():
            at = np.flatnonzero(active)
            wanted = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            if wanted.min() > 0:
                x[at] = wanted
                break
            down = wanted <= 0
            step = (x[at][down] / (x[at][down] - wanted[down])).min()
            x[at] += step * (wanted - x[at])
            active[at[x[at] <= 1e-12]] = False
            x[~active] = 0
    return x


def patterns(classes: int) -> np.ndarray:
    """Length classes (1 to ``classes``) of one to three pieces that fill a sequence; 0: none."""
    rows = [(classes, 0, 0)]
    rows += [(a, classes - a, 0) for a in range((classes + 1) // 2, classes)]
    for a in range(math.ceil(classes / 3), classes - 1):
        rows += [(a, b, classes - a - b) for b in range((classes - a + 1) // 2, min(a, classes - a - 1) + 1)]
    return np.array(rows)


class PackingPlan:
    """Places for ``counts[n]`` pieces of each length n, in sequences of ``capacity`` tokens.

    ``slots`` has rows (length, first number, first sequence, offset): pieces of
    that length from that number on go into sequences from that one on.
    """

    def __init__(self, counts: np.ndarray, capacity: int, classes: int = 128):
        self.capacity, self.left = capacity, counts.astype(np.int64).copy()
        self.used = np.zeros(capacity + 1, dtype=np.int64)
        self.sequences = 0
        self.room: dict[int, list[tuple[int, int]]] = {}  # tokens free: ranges of sequences
        self.rooms: list[int] = []
        self.rows: list[tuple[int, int, int, int]] = []
        self._repeat_patterns(min(classes, capacity))
        self._best_fit()
        slots = np.array(sorted(self.rows), dtype=np.int64).reshape(-1, 4)
        self.keys, self.slots = slots[:, 0] << 44 | slots[:, 1], slots

    def _place(self, length: int, first: int, n: int, free: int) -> int:
        """Put n pieces of a length into n sequences with that much room; the room left."""
        self.rows.append((length, int(self.used[length]), first, self.capacity - free))
        self.used[length] += n
        self.left[length] -= n
        return free - length

    def _keep_open(self, free: int, first: int, n: int) -> None:
        if free and n:
            if free not in self.room:
                insort(self.rooms, free)
            self.room.setdefault(free, []).append((first, n))

    def _repeat_patterns(self, classes: int) -> None:
        of = -(-np.arange(self.capacity + 1) * classes // self.capacity)  # a length's class, rounded up
        total = np.bincount(of, weights=self.left, minlength=classes + 1)
        options = patterns(classes)
        uses = np.zeros((classes + 1, len(options)))
        for column in options.T:
            np.add.at(uses, (column, np.arange(len(options))), 1)
        repeats = np.floor(non_negative_least_squares(uses[1:], total[1:]) + 1e-6).astype(np.int64)
        lengths = [np.flatnonzero(of == c) for c in range(classes + 1)]
        for option in np.argsort(-repeats, kind="stable"):
            held = [c for c in options[option].tolist() if c]
            n = min(int(repeats[option]), *(int(self.left[lengths[c]].sum()) // held.count(c) for c in held))
            first = self.sequences
            self.sequences += max(n, 0)
            while n > 0:  # a run of sequences that hold the same lengths
                run, chosen = n, []
                for i, c in enumerate(held):
                    own = lengths[c][self.left[lengths[c]] > 0]
                    chosen.append(int(own[-1 if i % 2 == 0 else 0]))
                for length in chosen:
                    run = min(run, int(self.left[length]) // chosen.count(length))
                if not run:  # two slots want the last piece of one length
                    chosen[-1] = next(int(x) for x in lengths[held[-1]] if self.left[x] > chosen[:-1].count(x))
                    run = 1
                free = self.capacity
                for length in chosen:
                    free = self._place(length, first, run, free)
                self._keep_open(free, first, run)
                first, n = first + run, n - run

    def _best_fit(self) -> None:
        for length in range(self.capacity, 0, -1):
            while n := int(self.left[length]):
                at = bisect_left(self.rooms, length)
                if at == len(self.rooms):
                    new = -(-n // (self.capacity // length))
                    self._keep_open(self.capacity, self.sequences, new)
                    self.sequences += new
                    continue
                free = self.rooms[at]
                first, there = self.room[free].pop()
                if not self.room[free]:
                    del self.room[free], self.rooms[at]
                n = min(n, there)
                self._keep_open(free, first + n, there - n)
                self._keep_open(self._place(length, first, n, free), first, n)

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, from their length and number among those of that length."""
        slot = self.slots[np.searchsorted(self.keys, length << 44 | number, side="right") - 1]
        return slot[:, 2] + number - slot[:, 1], slot[:, 3]


def _numbered(pieces: DataFrame, total: int) -> DataFrame:
    """``pieces`` with ``number``, from 0, among the pieces of the same length.

    A length is counted in blocks of bounded size, so one that a third of all
    pieces share is numbered by many tasks.
    """
    blocks = max(1, math.ceil(total / RANK_BLOCK))
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).cast("int"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        dealt.groupBy("length", "block")
        .count()
        .select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    )
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece")
    return (
        dealt.withColumn("within", F.row_number().over(within))
        .join(bases, ["length", "block"])
        .withColumn("number", F.col("base") + F.col("within") - 1)
        .drop("block", "base", "within")
    )


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each one gets.

    ``pieces`` has ``(doc_id, piece, length)``, lengths from 1 to ``capacity``,
    and may carry more columns of numbers or text. Pieces in a sequence follow
    each other without gaps from offset 0. An empty input gives no rows.
    """
    pieces = stored(pieces, "pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    plan = PackingPlan(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = {n: i for i, n in enumerate(batch.schema.names)}
            numbers = [batch.column(at[c]).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "number")]
            sequence, offset = plan.places(*numbers)
            kept = [i for n, i in at.items() if n != "number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(sequence), pa.array(offset)],
                names=[*(batch.schema.names[i] for i in kept), "sequence_id", "offset"],
            )

    numbered = _numbered(pieces, int(counts.sum()))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "number")
    return numbered.mapInArrow(place, f"{kept}, sequence_id long, offset long")
