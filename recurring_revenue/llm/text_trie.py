"""Equal texts found by compressed tries over ranges of texts.

Texts are cut into ranges by short beginnings that are only as long as it takes
to tell the texts on both sides of a cut apart. Equal texts fall into one range,
where a trie of whole texts keeps the smallest id of each.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_revenue.llm.batches import text_slices
from recurring_revenue.llm.storage import stored

# Bytes of text in a range, all of which one task holds in its trie.
RANGE_BYTES = 32 << 20
# Sampled texts, weighed by their size, between two cuts.
MARKS = 16


def common_length(a: bytes, b: bytes) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """A piece of text on the way to longer ones; `least` is what the trie
    keeps for the text that ends here, None if none does."""

    __slots__ = ("piece", "kids", "least")

    def __init__(self, piece: bytes, least: tuple | None = None):
        self.piece, self.least, self.kids = piece, least, {}


class TextTrie:
    """Whole texts, each with the smallest value it was added with."""

    def __init__(self):
        self.root = Node(b"")

    def add(self, text: bytes, value: tuple) -> None:
        node, at = self.root, 0
        while at < len(text):
            kid = node.kids.get(text[at])
            if kid is None:
                node.kids[text[at]] = Node(text[at:], value)
                return
            if not text.startswith(kid.piece, at):
                shared = common_length(kid.piece, text[at : at + len(kid.piece)])
                fork = Node(kid.piece[:shared])
                kid.piece = kid.piece[shared:]
                fork.kids[kid.piece[0]] = kid
                node.kids[text[at]] = kid = fork
            node, at = kid, at + len(kid.piece)
        if node.least is None or value < node.least:
            node.least = value

    def values(self) -> Iterator[tuple]:
        """What is kept for each different text."""
        open_nodes = [self.root]
        while open_nodes:
            node = open_nodes.pop()
            open_nodes.extend(node.kids.values())
            if node.least is not None:
                yield node.least


def range_starts(texts: DataFrame, n_bytes: int, range_bytes: int = RANGE_BYTES) -> list[bytes]:
    """Sorted beginnings of texts at which new ranges start.

    `texts` has the binary column text. A sample of different texts, taken with
    a chance in proportion to their size, sets the cuts; it decides how even the
    ranges are and nothing else. The driver receives one short beginning for
    each range.
    """
    if n_bytes <= range_bytes:
        return []
    step = range_bytes / MARKS
    chance = (F.xxhash64("text", F.lit("sample")) / 2.0**64) + 0.5
    sample = stored(texts.where(chance < F.length("text") / step).distinct(), "sampled-texts")

    def cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, weight = None, 0.0
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                weight += max(1.0, len(text) / step)
                if before is not None and weight >= MARKS:
                    found.append(text[: common_length(before, text) + 1])
                    weight = 0.0
                before = text
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["start"])

    return sorted(bytes(r["start"]) for r in sample.sort("text").mapInArrow(cuts, "start binary").collect())


def first_copies(
    docs: DataFrame, n_bytes: int, id_col: str = "doc_id", text_col: str = "text", range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """For every different text, the smallest id it has (first_id) and its
    xxhash64 (text_hash). A missing text is an empty one; a missing id counts
    as larger than all others.

    Copies that meet in a slice of a task are sent on as one row, so even a text
    that fills a large part of the table stays a small part of its range.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash"),
        F.coalesce(text_col, F.lit("")).cast("binary").alias("text"),
    )
    kind = docs.schema[id_col].dataType
    starts = range_starts(texts.select("text"), n_bytes, range_bytes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            least: dict[bytes, tuple] = {}
            for i, h, text in zip(*(batch.column(c).to_pylist() for c in range(3))):
                value = (i is None, i, h)
                if text not in least or value < least[text]:
                    least[text] = value
            ranges = pa.array([bisect_right(starts, text) for text in least], pa.int32())
            ids = pa.array([i for _, i, _ in least.values()], batch.schema.field(0).type)
            hashes = pa.array([h for *_, h in least.values()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ranges, ids, hashes, pa.array(list(least), pa.binary())], ["range", "id", "text_hash", "text"]
            )

    def keep_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie()
        id_type = None
        for batch in text_slices(batches, 2):
            id_type = batch.schema.field(0).type
            for i, h, text in zip(*(batch.column(c).to_pylist() for c in range(3))):
                trie.add(text, (i is None, i, h))
        found = list(trie.values())
        if found:
            ids, hashes = pa.array([i for _, i, _ in found], id_type), pa.array([h for *_, h in found], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, hashes], ["first_id", "text_hash"])

    name = kind.simpleString()
    placed = texts.mapInArrow(place, f"range int, id {name}, text_hash long, text binary")
    ranged = placed.repartitionById(len(starts) + 1, "range").select("id", "text_hash", "text")
    return ranged.mapInArrow(keep_first, f"first_id {name}, text_hash long")
