"""Documents linked by the Jaccard similarity of their word shingles.

Sets of shingle hashes are compared exactly, but only where they have to be:

* Sets of about one size are cut into the same parts of the range of hashes, more
  parts than there are shingles that two linked sets can differ in. Linked sets
  thus agree in a whole part, and an index list of each part's content brings
  them together. Lists are cut into blocks by the position of the part in its
  set; blocks too far apart to allow a link are skipped.
* In a block, every set is compared in full with one only, its leader. Sets
  linked with it are in one group and need no comparison among themselves. Blocks
  that overlap share a leader where they can, so a set has few leaders in a group
  of near copies of any size.
* How the others differ from each other follows from how they differ from the
  leader. Two linked ones share differences, and few of a set's differences are
  its own. Only pairs that meet both conditions, and that links found so far do
  not join, are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recurring_revenue.llm.batches import text_slices, texts_of
from recurring_revenue.llm.components import connected_components
from recurring_revenue.llm.storage import stored

SHINGLE_WORDS = 3
PERCENT = 90
# Sets are cut alike if their sizes lie between two powers of this number.
BAND = 1.5
# Parts more than needed for one to agree. Linked sets agree in one part more than
# this number, so a set with no more empty parts is listed by its others only.
SPARE = 2
# How often differences that no candidate shares any more are looked for.
ROUNDS = 2
# Most bits in which wanted texts are marked, and bits marked at once.
MARK_BITS = 1 << 27
CHUNK_BITS = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose sums say little about their parts."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def shingle_set(text: str, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the different word shingles of a text, A to Z counting
    as lower case. Words end at ASCII white space; fewer words than a shingle
    has are one shingle; a text without words has none."""
    words = text.encode().lower().split()
    if len(words) < shingle_words:
        return np.array([xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    of_word = {w: xxh64_intdigest(w) for w in set(words)}
    hashes = np.fromiter(map(of_word.__getitem__, words), np.uint64, len(words))
    last = len(words) - shingle_words + 1
    total = np.zeros(last, np.uint64)
    for i in range(shingle_words):
        total = total * MIX + hashes[i : i + last]
    return np.unique(total)


def band_of(size: int) -> int:
    return int(math.log(size) / math.log(BAND) + 1e-9)


def most_apart(band: int, percent: int) -> int:
    """Most hashes in which linked sets differ if the smaller one is in the band."""
    return math.ceil(BAND ** (band + 1)) * (100 - percent) // percent


@lru_cache(maxsize=None)
def part_edges(band: int, percent: int = PERCENT) -> np.ndarray:
    """First hash of each part but the first, for pairs whose smaller set is in
    the band. Long sets have a twentieth more, so that a few common phrases don't
    make them look alike."""
    apart = most_apart(band, percent)
    parts = apart + 1 + SPARE + apart // 20
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)


def index_entries(hashes: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray, int]:
    """The index lists of a set, its position in each, and how many of them it
    shares at least with a linked set. A set is listed with
    those of its own band, and of the band below if a linked set may be there."""
    size = len(hashes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes), dtype=np.uint64)])
    lists, places, least = [], [], []
    for band in {band_of(size), band_of(max(1, -(-size * percent // 100)))}:
        inner = np.searchsorted(hashes, part_edges(band, percent))
        starts, ends = np.concatenate([[0], inner]), np.concatenate([inner, [size]])
        number = np.arange(len(starts), dtype=np.uint64) + np.uint64(band << 32)
        of_band = mixed(sums[ends] - sums[starts] + mixed(number + MIX))
        listed = ends > starts
        if np.count_nonzero(~listed) > SPARE:
            listed[:] = True
        lists.append(of_band[listed])
        places.append(starts[listed])
        # Each hash in which two sets differ spoils one part; empty parts may be unlisted.
        least.append(len(starts) - SPARE - min(size * (100 - percent) // percent, most_apart(band, percent)))
    return np.concatenate(lists), np.concatenate(places), min(least)


def indexed_sets(docs: DataFrame, shingle_words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """For every row its id, the hash of its text, the size and hash of its
    shingle set, and the index lists of the set with its place in each. Of copies
    that meet in a slice of a task, the first has the lists."""
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(text_col, F.lit(""))
    none = np.array([], np.int64)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            texts, seen, sizes, keys, lists, places, least = texts_of(batch, 2), {}, [], [], [], [], []
            for text in texts:
                of_text, at, shared = none, none, None
                if text not in seen:
                    hashes = shingle_set(text, shingle_words)
                    seen[text] = len(hashes), xxh64_intdigest(hashes.tobytes())
                    if len(hashes):
                        of_text, at, shared = index_entries(hashes, percent)
                sizes.append(seen[text][0])
                keys.append(seen[text][1])
                lists.append(of_text.view(np.int64))
                places.append(at.astype(np.int32))
                least.append(shared)
            columns = [
                batch.column(0),
                batch.column(1),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(keys, np.uint64).view(np.int64)),
                pa.array(lists, pa.list_(pa.int64())),
                pa.array(places, pa.list_(pa.int32())),
                pa.array(least, pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "text_hash", "size", "set_key", "lists", "places", "least"])

    schema = f"`{id_col}` {kind}, text_hash long, size long, set_key long, lists array<long>, places array<int>, least int"
    return docs.select(id_col, F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInArrow(index, schema)


def maybe_in(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test that holds for all values of a long column and for few others.

    Each value marks a bit by its last digits. The bits take two to four bytes a
    value on the driver and in each task, and never more than MARK_BITS; with more
    values, more others pass.
    """
    bits = min(MARK_BITS, max(CHUNK_BITS, 1 << (16 * hashes.count()).bit_length()))

    def mark(rows: pa.Table) -> pa.Table:
        at = rows.column("at").to_numpy()
        marked = np.zeros(CHUNK_BITS, bool)
        marked[at % CHUNK_BITS] = True
        return pa.table({"chunk": [int(at[0]) // CHUNK_BITS], "marked": [np.packbits(marked).tobytes()]})

    at = hashes.select(F.col(hashes.columns[0]).bitwiseAND(bits - 1).alias("at")).distinct()
    chunks = at.groupBy(F.floor(F.col("at") / CHUNK_BITS)).applyInArrow(mark, "chunk long, marked binary")
    table = np.zeros(bits // 8, np.uint8)
    for chunk, marked in chunks.collect():
        table[chunk * CHUNK_BITS // 8 :][: CHUNK_BITS // 8] = np.frombuffer(marked, np.uint8)

    @F.pandas_udf("boolean")
    def is_marked(values: pd.Series) -> pd.Series:
        at = values.to_numpy() & (bits - 1)
        return pd.Series(table[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1)

    return is_marked


def shingle_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """The wanted sets (team, set_key, size) with their hashes. first_id and
    text_hash name a document that has the set."""
    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    same = (F.col("hash") == F.col("text_hash")) & F.col("id").eqNullSafe(F.col("first_id"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 3):
            sets = [shingle_set(t, shingle_words).view(np.int64) for t in texts_of(batch, 3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sets, pa.list_(pa.int64()))], ["team", "set_key", "size", "hashes"])

    # Most texts resemble no other; they are left out before texts are dealt for the join.
    found = texts.where(maybe_in(wanted.select("text_hash"))("hash")).join(wanted, same).select("team", "set_key", "size", "text")
    return found.mapInArrow(split, "team long, set_key long, size long, hashes array<long>")


def shared_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Columns block, set_key, n (the entries of the block) and lists (how many
    lists it stands for), for the lists that have more than one set.

    Lists are cut into blocks of positions. Linked sets differ in few hashes, so
    their positions are as close; a set near the end of a block is also put into
    the next one, and sets in blocks further apart never meet. Near copies share
    many lists; those with the same sets become one block.
    """
    entries = rows.select("set_key", F.col("size").cast("int").alias("size"), F.inline(F.arrays_zip("lists", "places")).alias("list", "at"))
    low, high = F.min("set_key"), F.max("set_key")
    # Windows deal the entries once, where an aggregate and a join would do so twice.
    of_list, of_block = Window.partitionBy("list"), Window.partitionBy("list", "number")
    met = entries.select("*", F.max("size").over(of_list).alias("largest"), (low.over(of_list) != high.over(of_list)).alias("met")).where("met")
    reach = F.floor(F.col("largest") * (100 - percent) / percent).cast("int") + 1
    number = [F.floor(place / (2 * reach)) for place in (F.col("at"), F.col("at") + reach)]
    met = met.select("list", "set_key", F.explode(F.array_distinct(F.array(*number))).alias("number"))
    content = [f.over(of_block) for f in (low, high, F.count("*"), F.bit_xor(F.xxhash64("set_key")))]
    met = met.select("set_key", *[c.alias(name) for c, name in zip(content, ["low", "high", "n", "mix"])]).where("low != high")
    return met.select(F.xxhash64("low", "high", "n", "mix").alias("block"), "set_key", "n").groupBy("block", "set_key", "n").agg(F.count("*").alias("lists"))


def likely_blocks(blocks: DataFrame, names: DataFrame) -> DataFrame:
    """The blocks without sets that share too few lists to be linked with any
    other, as long sets do that have a common phrase."""
    of_set, of_block = Window.partitionBy("set_key"), Window.partitionBy("block")
    kept = blocks.withColumn("lists", F.sum("lists").over(of_set)).join(names.select("set_key", "least"), "set_key").where("lists >= least")
    several = F.min("set_key").over(of_block) != F.max("set_key").over(of_block)
    return kept.select("block", "set_key", "n", several.alias("several")).where("several").drop("several")


def led_sets(blocks: DataFrame) -> DataFrame:
    """Pairs (team, set_key): the sets of each block with their leader, which
    names the team and is in it.

    The set that meets the most others leads, also in blocks that it isn't in
    itself, if one of their sets meets it elsewhere. So most sets of a group of
    near copies have the same single leader, however large the group is.
    """
    led = blocks.withColumn("leader", F.struct(F.sum("n").over(Window.partitionBy("set_key")).alias("met"), "set_key"))
    for by in ("block", "set_key", "block"):
        led = led.withColumn("leader", F.max("leader").over(Window.partitionBy(by)))
    led = led.select(F.col("leader.set_key").alias("team"), "set_key")
    return led.union(led.select("team", "team")).distinct()


def differences(sets: DataFrame, percent: int) -> DataFrame:
    """The sets of each team but its leader, each once, and whether they are
    linked with it. Teams in which others may be linked with each other are
    unsettled; their sets have the hashes in which they differ from the leader."""
    leaders = sets.where("set_key = team").select("team", F.col("size").alias("leader_size"), F.col("hashes").alias("led_by"))
    both = sets.where("set_key != team").join(leaders.dropDuplicates(["team"]), "team")
    apart = F.concat(F.array_except("hashes", "led_by"), F.array_except("led_by", "hashes"))
    apart = both.select("team", "set_key", "size", "leader_size", apart.alias("hashes")).dropDuplicates(["team", "set_key"])
    apart = apart.withColumn("linked", linked("leader_size", percent)).drop("leader_size")
    of_team = Window.partitionBy("team")
    unsettled = (F.count("*").over(of_team) > 1) & ~F.min("linked").over(of_team)
    return apart.withColumn("unsettled", unsettled).where("linked or unsettled").withColumn("hashes", F.when(F.col("unsettled"), F.col("hashes")))


def linked(other_size: str, percent: int) -> Column:
    """Whether two sets, which differ in `hashes`, are linked."""
    return F.size("hashes") * (100 + percent) <= (F.col("size") + F.col(other_size)) * (100 - percent)


def differing_alike(teams: DataFrame, percent: int) -> DataFrame:
    """Pairs (team, a, b) of sets still to be compared: those of a team that may
    be linked with each other and have different roots, which means that no
    links found so far join them.

    Such sets share a difference from the team's leader, as else both would be
    linked with it. As linked sets differ in few hashes, they even share one of
    their first, in whatever order all hashes are taken; the rarest come first
    here.
    """
    def several(*by: str) -> Column:
        return F.min("root").over(Window.partitionBy(*by)) != F.max("root").over(Window.partitionBy(*by))

    roots = teams.groupBy("team").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    most = F.floor(F.col("size") * (100 - percent) / percent).cast("int") + 1
    each = teams.join(roots.select("team"), "team").select("team", "set_key", "size", "root", F.size("hashes").alias("apart"), most.alias("most"), F.explode("hashes").alias("hash"))
    key = ["team", "set_key", "size", "root", "apart", "most"]
    for _ in range(ROUNDS):
        each = each.withColumn("n", F.count("*").over(Window.partitionBy("team", "hash"))).withColumn("several", several("team", "hash")).where("several")
        shared = each.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("n", "hash"))).alias("shared"))
        left = F.col("most") - (F.col("apart") - F.size("shared"))
        shared = shared.where(left > 0)
        each = shared.select(*key, F.explode("shared.hash").alias("hash"))
    entries = shared.select(*key, F.size("shared").alias("common"), F.explode(F.slice("shared.hash", F.lit(1), left)).alias("hash"))
    names = {"set_key": "b", "root": "root_b", "size": "size_b", "apart": "apart_b", "common": "common_b"}
    other = entries.select("team", "hash", *[F.col(a).alias(b) for a, b in names.items()])
    # Two sets have no more differences in common than either shares with anyone.
    least = F.col("apart") + F.col("apart_b") - 2 * F.least("common", "common_b")
    near = least * (100 + percent) <= (F.col("size") + F.col("size_b")) * (100 - percent)
    pairs = entries.join(other, ["team", "hash"]).where(F.expr("set_key < b and root != root_b") & near)
    return pairs.select("team", F.col("set_key").alias("a"), "b").distinct()


def set_links(docs: DataFrame, rows: DataFrame, shingle_words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Links (a, b) between keys of different sets: enough of them to join all
    sets that are connected by links, and no others."""
    first = F.min(F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("first_id"), "text_hash")).alias("first")
    names = rows.groupBy("set_key").agg(first, F.first("size").alias("size"), F.max("least").alias("least"))
    blocks = stored(shared_blocks(rows, percent), "index-blocks")
    led = stored(led_sets(likely_blocks(blocks, names)), "led-sets")
    # Written first, so that the planner knows its size when it joins the texts.
    wanted = stored(led.join(names, "set_key").select("team", "set_key", "size", "first.first_id", "first.text_hash"), "wanted-sets")
    sets = stored(shingle_sets(docs, wanted, shingle_words, id_col, text_col), "shingle-sets")
    teams = stored(differences(sets, percent), "set-differences")
    links = teams.where("linked").select(F.col("team").alias("a"), F.col("set_key").alias("b"))
    teams = teams.where("unsettled")
    roots = connected_components(links).withColumnRenamed("node", "set_key")
    rooted = teams.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    pairs = stored(differing_alike(rooted, percent), "differing-alike")
    one = teams.select("team", F.col("set_key").alias("a"), "size", F.col("hashes").alias("of_a"))
    other = teams.select("team", F.col("set_key").alias("b"), F.col("size").alias("size_b"), F.col("hashes").alias("of_b"))
    # A hash in which two sets differ is one in which just one of them differs from the leader.
    apart = F.concat(F.array_except("of_a", "of_b"), F.array_except("of_b", "of_a")).alias("hashes")
    both = pairs.join(one, ["team", "a"]).join(other, ["team", "b"]).select("a", "b", "size", "size_b", apart)
    return links.unionByName(both.where(linked("size_b", percent)).select("a", "b"))


def similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id column, n_shingles and component_id of every document.

    Documents are linked if their sets of word shingles have a Jaccard
    similarity of at least `percent` percent; component_id is the smallest id
    reachable over links, the document's own included. Texts without words are
    linked with nothing. Links join texts, not ids: rows that share an id stay
    apart, and rows without one count in links like all others; a group without
    any id has no component_id. Other columns are not read.
    """
    if percent < 67:
        raise ValueError("percent must be at least 67: linked sets may lie two bands apart below that")
    rows = stored(indexed_sets(docs, shingle_words, percent, id_col, text_col), "indexed-sets")
    roots = connected_components(set_links(docs, rows, shingle_words, percent, id_col, text_col))
    # One row for each set, however many copies it has.
    sets = rows.where("size > 0").groupBy("set_key").agg(F.min(id_col).alias("id"))
    rooted = sets.join(roots, F.col("set_key") == F.col("node"), "left").select("set_key", F.coalesce("root", "set_key").alias("root"), "id")
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    keys = rooted.join(least, "root").select(F.col("set_key").alias("key"), "component_id")
    of_row = rows.select(id_col, F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("set_key")).alias("set_key"))
    joined = of_row.join(keys, of_row.set_key == keys.key, "left")
    return joined.select(id_col, "n_shingles", F.when(F.col("set_key").isNull(), F.col(id_col)).otherwise(F.col("component_id")).alias("component_id"))
