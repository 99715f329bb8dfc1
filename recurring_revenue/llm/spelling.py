"""Spelling variants: words of a corpus that one edit turns into a commoner one.

Words are described by how often each of some letters occurs in them, and by the
rest of their length. One inserted, deleted or replaced letter raises at most
one of these counts by one and lowers at most one by one. A trie that branches
by one count after the other is searched depth first with a budget of one
surplus and one deficit; words at the leaves so reached are compared in full.

The first levels of the trie divide the words among tasks. A word is also sent
to each later part that its budget reaches, so every pair meets once.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_revenue.llm.batches import text_slices, texts_of
from recurring_revenue.llm.storage import stored

LETTERS = "etaoinshrdlu"
LEVELS = len(LETTERS) + 1
# Counts above this are taken as equal; full comparison tells them apart.
MOST = 200
# Words that a part of the trie should hold at most.
PART_WORDS = 20_000


def letter_counts(word: str) -> bytes:
    """How often each of LETTERS occurs, and the number of other letters."""
    counts = list(map(word.count, LETTERS))
    return bytes(min(c, MOST) for c in (*counts, len(word) - sum(counts)))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced code point tells two
    words apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = 0
    for x, y in zip(a, b):
        if x != y:
            break
        at += 1
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


class CountTrie:
    """Words by their letter counts from one level on."""

    def __init__(self, words: dict[bytes, list], level: int):
        self.level, self.root = level, {}
        for counts, members in words.items():
            node = self.root
            for c in counts[level:-1]:
                node = node.setdefault(c, {})
            node[counts[-1]] = members

    def within(self, counts: bytes, surplus: int = 1, deficit: int = 1) -> Iterator[list]:
        """The words at each leaf that has at most `surplus` more and `deficit`
        fewer letters than `counts`."""
        todo = [(self.root, self.level, surplus, deficit)]
        while todo:
            node, level, more, fewer = todo.pop()
            if level == LEVELS:
                yield node
                continue
            c = counts[level]
            if c in node:
                todo.append((node[c], level + 1, more, fewer))
            if more and c + 1 in node:
                todo.append((node[c + 1], level + 1, 0, fewer))
            if fewer and c - 1 in node:
                todo.append((node[c - 1], level + 1, more, 0))


def later_parts(part: bytes) -> Iterator[bytes]:
    """The parts after this one that an edit can lead to: one letter more, and
    perhaps one fewer at a later level."""
    for i, c in enumerate(part):
        if c < MOST:
            raised = part[:i] + bytes([c + 1]) + part[i + 1 :]
            yield raised
            for j in range(i + 1, len(part)):
                if part[j]:
                    yield raised[:j] + bytes([part[j] - 1]) + raised[j + 1 :]


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3, text_col: str = "text") -> DataFrame:
    """Words of whole texts with their number of occurrences, n.

    Words are runs of Latin letters with A to Z in lower case; shorter and rarer
    ones are left out. A missing text has none.
    """
    run = re.compile(f"[A-Za-zÀ-ÿ]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            words = Counter(run.findall("\n".join(texts_of(batch, 0)).encode().lower().decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], ["word", "n"]
            )

    counted = docs.select(text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """Pairs word, near, near_n of words one edit apart, in both directions.
    `words` has different words and their n."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array([letter_counts(w) for w in batch.column(0).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], ["word", "n", "counts"])

    words = stored(words.select("word", "n").mapInArrow(describe, "word string, n long, counts binary"), "word-counts")
    depths = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), F.substring("counts", 1, d).alias("part")) for d in range(1, LEVELS)]))
    sizes = words.select(depths.alias("d")).groupBy("d.depth", "d.part").count()
    largest = sizes.groupBy("depth").agg(F.max("count").alias("most")).where(F.col("most") <= part_words)
    depth = largest.agg(F.min("depth")).first()[0] or LEVELS - 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, rows = [], []
            for row, counts in enumerate(batch.column(2).to_pylist()):
                reached = [counts[:depth], *later_parts(counts[:depth])]
                parts += reached
                rows += [row] * len(reached)
            sent = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary()), *sent.columns], ["part", "word", "n", "counts"])

    def search(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        own, visiting = defaultdict(list), defaultdict(list)
        for word, n, counts in zip(*(table.column(c).to_pylist() for c in ("word", "n", "counts"))):
            (own if counts.startswith(part) else visiting)[counts].append((word, n))
        trie, pairs = CountTrie(own, depth), []
        for counts, members in own.items():
            for leaf in trie.within(counts):
                pairs += [(a, b, n) for a, _ in members for b, n in leaf if one_edit_apart(a, b)]
        for counts, members in visiting.items():
            surplus = 1 - any(p > c for p, c in zip(part, counts))
            deficit = 1 - any(p < c for p, c in zip(part, counts))
            for leaf in trie.within(counts, surplus, deficit):
                for a, n_a in members:
                    for b, n_b in leaf:
                        if one_edit_apart(a, b):
                            pairs += [(a, b, n_b), (b, a, n_a)]
        columns = zip(*pairs) if pairs else ([], [], [])
        kinds = (pa.string(), pa.string(), pa.int64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "near", "near_n"])

    sent = words.mapInArrow(send, "part binary, word string, n long, counts binary")
    return sent.groupBy("part").applyInArrow(search, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """Columns word and root: where following word to form ends. Each step
    doubles how far a word has come, so few are needed."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = ways.join(ahead, "root", "left")
        if moved.where("further is not null").isEmpty():
            return ways
        ways = stored(moved.select("word", F.coalesce("further", "root").alias("root")), "word-forms")


def spelling_variants(
    docs: DataFrame, min_length: int = 5, min_count: int = 3, text_col: str = "text", part_words: int = PART_WORDS
) -> DataFrame:
    """Every word of a corpus with the commoner word it seems to be a variant of.

    Columns: word, n (occurrences), n_near (words one edit apart), form (the
    commonest of those if it occurs at least twice as often, the first in code
    point order among equals), form_n, and root, reached by going from form to
    form; a word without a form is its own root. Texts without words add none.
    """
    words = stored(count_words(docs, min_length, min_count, text_col), "words")
    commonest = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words, part_words).groupBy("word").agg(F.count("*").alias("n_near"), commonest)
    found = words.join(near, "word", "left")
    is_form = -F.col("best.less") >= 2 * F.col("n")
    found = stored(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "near-words",
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
