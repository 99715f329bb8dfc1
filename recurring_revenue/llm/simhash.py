"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are compared in four segments arranged in a ring. If
two differ in at most d bits, then from some segment on every chain of one,
two, three or four consecutive segments differs in at most d/4 of a bit for
each segment in it. The first of them is therefore equal and the second almost
so: both together are the join key, the chains of three and four segments are
checked in the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recurring_revenue.llm.batches import text_slices, texts_of
from recurring_revenue.llm.components import connected_components
from recurring_revenue.llm.storage import stored

SEGMENTS = 4
SEGMENT_BITS = 16
# Fingerprints that may share a key before it is split by more of their bits.
CROWDED = 1000
# Shingle hashes turned into bits at a time.
HASH_BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """The unsigned SimHash of a text: a bit is set if more than half of the
    XXH64 hashes of its word shingles have it. A to Z count as lower case;
    words end at ASCII white space. A shorter text is one shingle; one without
    words has fingerprint 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle_words, 0)
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASH_BLOCK):
        block = hashes[at : at + HASH_BLOCK].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes), bitorder="little").tobytes(), "little")


def simhash_fingerprints(
    docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id column and the fingerprint (as a signed long) of every row."""
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in texts_of(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], [id_col, "fingerprint"])

    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {kind}, fingerprint long")


def _turned(fingerprint: Column, segment: int) -> Column:
    """The fingerprint turned so that the segment comes first."""
    shift = segment * SEGMENT_BITS
    if not shift:
        return fingerprint
    return F.shiftleft(fingerprint, shift).bitwiseOR(F.shiftrightunsigned(fingerprint, 64 - shift))


def _turned_back(ring: str) -> Column:
    """The fingerprint of a ring, whose first segment is numbered in the key."""
    shift = F.expr(f"cast({SEGMENT_BITS} * shiftrightunsigned(key, {2 * SEGMENT_BITS}) as int)")
    return F.call_function("shiftrightunsigned", F.col(ring), shift).bitwiseOR(
        F.call_function("shiftleft", F.col(ring), (64 - shift) % 64)
    )


def _split(side: DataFrame, crowded: DataFrame, ring: str) -> DataFrame:
    """Add part, which divides crowded keys: one byte each of the four that are
    not in the key. Of two close fingerprints at least one of them is equal."""
    parts = [F.shiftrightunsigned(ring, 8 * i).bitwiseAND(F.lit(255)) + F.lit(256 * i) for i in range(SEGMENTS)]
    part = F.when(F.col("crowded").isNotNull(), F.array(*parts)).otherwise(F.array(F.lit(-1).cast("long")))
    return side.join(crowded, F.col("key") == F.col("crowded"), "left").select(*side.columns, F.explode(part).alias("part"))


def close_pairs(prints: DataFrame, max_distance: int = 3, crowded_from: int = CROWDED) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most
    `max_distance` bits (0 to 3), at least once each."""
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}")
    budget = [max_distance * chain // SEGMENTS for chain in range(1, SEGMENTS + 1)]
    starts = F.explode(
        F.array(*[F.struct(F.lit(i).alias("start"), _turned(F.col("fingerprint"), i).alias("ring")) for i in range(SEGMENTS)])
    )
    rings = prints.select(starts.alias("s")).select("s.start", "s.ring")
    # The first two segments, below the number of the first.
    key = F.shiftrightunsigned("ring", 64 - 2 * SEGMENT_BITS).bitwiseOR(
        F.shiftleft(F.col("start").cast("long"), 2 * SEGMENT_BITS)
    )
    flips = [0] + ([1 << bit for bit in range(SEGMENT_BITS)] if budget[1] else [])
    # Fingerprints are read from the rings of the pairs found, not shuffled beside them.
    exact = rings.select(key.alias("key"), F.col("ring").alias("ring_b"))
    near = rings.select(
        F.explode(F.array(*[key.bitwiseXOR(F.lit(f).cast("long")) for f in flips])).alias("key"),
        F.col("ring").alias("ring_a"),
    )
    crowded = exact.groupBy("key").count().where(F.col("count") > crowded_from).select(F.col("key").alias("crowded"))
    exact, near = _split(exact, crowded, "ring_b"), _split(near, crowded, "ring_a")
    differing = F.col("ring_a").bitwiseXOR(F.col("ring_b"))
    # The planner's size estimate leaves out that both sides were multiplied, so
    # it would send one of them whole to the driver to broadcast it.
    met = near.join(exact.hint("merge"), ["key", "part"]).where(
        (F.bit_count(F.shiftrightunsigned(differing, SEGMENT_BITS)) <= budget[2]) & (F.bit_count(differing) <= budget[3])
    )
    return met.select(_turned_back("ring_a").alias("a"), _turned_back("ring_b").alias("b")).where("a < b")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id column, fingerprint (long) and component_id of every document.

    Documents whose fingerprints differ in at most `max_distance` bits are
    linked; component_id is the smallest id reachable over links, the
    document's own if it has none. Missing and empty texts share fingerprint 0
    and are linked like any others. Links join fingerprints, not ids: rows that
    share an id stay apart, and rows without one count in links like all others;
    a group without any id has no component_id. Copies meet in an aggregate
    first, so pairs are formed between distinct fingerprints only, however many
    documents share one.
    """
    prints = stored(simhash_fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(close_pairs(first.select("fingerprint"), max_distance))
    rooted = first.join(roots, first.fingerprint == roots.node, "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("root", "fingerprint").alias("root"), "first_id"
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(least, "root").select("print", "component_id")
    return prints.join(classes, prints.fingerprint == classes.print).select(id_col, "fingerprint", "component_id")
