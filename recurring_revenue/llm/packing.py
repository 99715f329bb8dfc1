"""Packing tokenized documents into training sequences of one length.

Exact-complement hashing works on counts of pieces by length. For the longest
piece left, the gap to a full sequence is looked up among single lengths, sums
of two and sums of three; a combination that fills it exactly is used as often
as the counts allow. What has no exact complement is packed best-fit: longest
first, each gap taking the longest piece that fits.

Tasks fill sequences exactly from the pieces at hand while they tokenize.
Only pieces left without a complement meet across tasks, where one plan over
their counts by length, at most one number for each length, places them all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurring_revenue.llm.batches import text_slices, texts_of
from recurring_revenue.llm.storage import stored
from recurring_revenue.llm.tokenizer import text_encoder

# Pieces that a task holds at once while it looks for exact complements.
POOL_PIECES = 4096
# Pieces handed on in one Arrow batch.
OUTPUT_PIECES = 512
# Parts in which pieces of one length are numbered, so that a length that many
# documents share is not numbered in one task.
NUMBERING_PARTS = 64

Fill = tuple[tuple[int, ...], int]


class GapIndex:
    """Finds one, two or three available lengths that add up to a gap.

    `counts[n]` is the number of pieces of length n left. The sums of two are
    held from when the index was built; as pieces are used up a held sum may
    be outdated, never missing, and each is verified against the counts.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts
        self.build()

    def build(self) -> None:
        there = (self.counts > 0).astype(np.float32)
        self.pair_sums = np.convolve(there, there)[: len(there)] > 0.5

    def pair(self, gap: int) -> tuple[int, ...] | None:
        """The most unequal lengths come last, so that short pieces, which fit
        anywhere, are kept for later."""
        if gap < 2:
            return None
        larger = np.arange((gap + 1) // 2, gap)
        usable = (self.counts[larger] > 0) & (self.counts[gap - larger] > 0)
        if gap % 2 == 0 and self.counts[gap // 2] < 2:
            usable[0] = False
        found = int(usable.argmax())
        return (int(larger[found]), gap - int(larger[found])) if usable[found] else None

    def find(self, gap: int) -> tuple[int, ...] | None:
        if gap == 0:
            return ()
        if self.counts[gap]:
            return (gap,)
        if self.pair_sums[gap] and (pair := self.pair(gap)):
            return pair
        for fresh in (False, True):
            if fresh:
                self.build()
            thirds = np.flatnonzero((self.counts[1:gap] > 0) & self.pair_sums[gap - 1 : 0 : -1]) + 1
            for third in thirds[::-1][:8] if not fresh else thirds[::-1]:
                self.counts[third] -= 1
                pair = self.pair(gap - int(third))
                self.counts[third] += 1
                if pair:
                    return (int(third), *pair)
        return None


def exact_fills(counts: np.ndarray, capacity: int) -> list[Fill]:
    """Combinations of lengths that fill a sequence exactly, each with the
    number of times it is used; what they use is taken off `counts`."""
    fills: list[Fill] = []
    index = GapIndex(counts)
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            rest = index.find(capacity - length)
            counts[length] += 1
            if rest is None:
                break
            fills.append(_use(counts, (length, *rest)))
    return fills


def best_fits(counts: np.ndarray, capacity: int) -> list[Fill]:
    """Place all remaining pieces: the longest opens a sequence and each gap
    takes the longest piece that fits it. Empties `counts`."""
    fills: list[Fill] = []
    while counts.any():
        left, gap, chosen = counts.copy(), capacity, []
        while gap and left[1 : gap + 1].any():
            length = int(np.flatnonzero(left[1 : gap + 1])[-1]) + 1
            left[length] -= 1
            chosen.append(length)
            gap -= length
        fills.append(_use(counts, tuple(chosen)))
    return fills


def _use(counts: np.ndarray, lengths: tuple[int, ...]) -> Fill:
    need = Counter(lengths)
    times = int(min(counts[n] // k for n, k in need.items()))
    for n, k in need.items():
        counts[n] -= k * times
    return lengths, times


def cut_points(length: int, capacity: int) -> list[int]:
    """Ends of a document's pieces: only a longer one is cut, into full pieces
    after a first one that takes the remainder."""
    first = length % capacity or capacity
    return list(range(first, length + 1, capacity))


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize whole texts, close each with `end_id`, and place every piece in
    a sequence of at most `capacity` ids.

    Returns a row for each piece: the id column, piece (from 0), start (ids of
    the document before it), length, ids, sequence_id and offset (place in the
    sequence, without gaps). A missing or empty text is a piece of one id. Only
    the two named columns are read. Repeated rows are packed each. An empty
    table gives no pieces.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    columns = [id_col, "piece", "start", "length", "ids", "sequence_id", "offset"]
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids array<int>, sequence_id long, offset long"

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        sequence = (TaskContext.get().partitionId() + 1) << 32
        pool: dict[int, list[tuple]] = {}
        held = 0

        def exact() -> Iterator[tuple]:
            nonlocal sequence
            counts = np.zeros(capacity + 1, np.int64)
            for n, pieces in pool.items():
                counts[n] = len(pieces)
            for lengths, times in exact_fills(counts, capacity):
                for _ in range(times):
                    offset = 0
                    for n in lengths:
                        yield (*pool[n].pop(), sequence, offset)
                        offset += n
                    sequence += 1

        def left() -> Iterator[tuple]:
            for pieces in pool.values():
                yield from ((*p, None, None) for p in pieces)
            pool.clear()

        def rows(placed: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            while some := list(islice(placed, OUTPUT_PIECES)):
                yield record(some)

        def record(placed: list[tuple]) -> pa.RecordBatch:
            ids, piece, start, tokens, sequences, offsets = zip(*placed)
            lengths = np.array([len(t) for t in tokens])
            bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            arrays = [pa.array(ids, id_type), pa.array(piece, pa.int32()), pa.array(start, pa.int64())]
            arrays += [pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(tokens)))]
            arrays += [pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())]
            return pa.RecordBatch.from_arrays(arrays, columns)

        id_type = None
        for batch in text_slices(batches):
            id_type = batch.schema.field(0).type
            ids, ends = encoder.encode(texts_of(batch))
            begin = 0
            for doc, end in zip(batch.column(0).to_pylist(), ends.tolist()):
                tokens = np.append(ids[begin:end], np.int32(end_id))
                begin, at = end, 0
                for piece, stop in enumerate(cut_points(len(tokens), capacity)):
                    pool.setdefault(stop - at, []).append((doc, piece, at, tokens[at:stop]))
                    at = stop
                    held += 1
            if held >= POOL_PIECES:
                yield from rows(exact())
                held = sum(map(len, pool.values()))
                if held > POOL_PIECES // 2:
                    yield from rows(left())
                    held = 0
        yield from rows(exact())
        yield from rows(left())

    pieces = stored(docs.select(id_col, text_col).mapInArrow(fill, schema), "packed-pieces")
    waiting = pieces.where("sequence_id is null").drop("sequence_id", "offset")
    placed = place_by_length(waiting, capacity)
    return pieces.where("sequence_id is not null").unionByName(placed)


def place_by_length(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces with a length column.

    The pieces of a length are interchangeable, so the plan is made on counts
    alone and the n-th piece of a length takes the n-th place for it.
    """
    part = F.pmod(F.xxhash64(*[c for c in pieces.columns if c not in ("ids", "length")]), F.lit(NUMBERING_PARTS))
    pieces = pieces.withColumn("part", part.cast("int"))
    counts = np.zeros((capacity + 1, NUMBERING_PARTS), np.int64)
    for length, part_no, n in pieces.groupBy("length", "part").count().collect():  # capacity x parts at most
        counts[length, part_no] = n
    before = np.cumsum(counts, axis=1) - counts

    left = counts.sum(axis=1)
    fills = exact_fills(left, capacity) + best_fits(left, capacity)
    slots, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for lengths, times in fills:
        offset = 0
        need = Counter(lengths)
        nth: Counter = Counter()
        for n in lengths:
            # Uses of a length within one combination take turns.
            slots.append((n, used[n] + nth[n] * times, sequence, offset))
            nth[n] += 1
            offset += n
        for n, k in need.items():
            used[n] += k * times
        sequence += times
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 44) | table[:, 1]

    names = [c for c in pieces.columns if c != "part"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            length, part_no, nth = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "part", "nth"))
            rank = before[length, part_no] + nth - 1
            slot = table[np.searchsorted(keys, (length << 44) | rank, side="right") - 1]
            columns = [batch.column(c) for c in names]
            columns += [pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3].copy())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    order = Window.partitionBy("length", "part").orderBy(*[c for c in names if c not in ("ids", "length")])
    numbered = pieces.withColumn("nth", F.row_number().over(order))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*names).schema.fields]
    return numbered.mapInArrow(place, ", ".join([*fields, "sequence_id long", "offset long"]))
