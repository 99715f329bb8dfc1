"""Links by Jaccard similarity against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from recurring_revenue.llm.jaccard_join import index_entries, indexed_sets, led_sets, shared_blocks, shingle_set, similar_documents

rng = random.Random(12)
WORDS = [a + b for a in "amber birch cedar delta ember fjord grove".split() for b in "abcdefghijk"]


def edited(words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


def family(length, members):
    first = [rng.choice(WORDS) for _ in range(length)]
    return [first, *(edited(first, rng.randint(0, max(1, length // 20))) for _ in range(members))]


PASSAGE = [rng.choice(WORDS) for _ in range(60)]
TEXTS = [" ".join(w) for n in (3, 5, 12, 13, 30, 60, 61, 150, 400) for w in family(n, 25)]
TEXTS += [" ".join(PASSAGE + [rng.choice(WORDS) for _ in range(rng.randint(1, 40))]) for _ in range(40)]
TEXTS += [None, "", " \n", "one", "One", "two words", "TWO\twords", "Ünï 日本 語", TEXTS[40].upper(), "a b a b a b a", "w " * 30_000]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_components(texts, ids):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and 100 * both >= 90 * (len(a) + len(sets[j]) - both):
                root[find(i)] = find(j)
    least = {}
    for i, name in enumerate(ids):
        if name is not None:
            least[find(i)] = min(name, least.get(find(i), name))
    return [(name, len(s), least.get(find(i))) for i, (name, s) in enumerate(zip(ids, sets))]


@pytest.mark.parametrize("ids", ["unique", "missing_and_repeated"])
def test_components_match_all_pairs(spark, ids):
    order = rng.sample(range(len(TEXTS)), len(TEXTS))
    names = [i * 3 if ids == "unique" else (None if i % 5 == 0 else i // 2) for i in order]
    rows = list(zip(names, TEXTS, ["x"] * len(TEXTS)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(4)
    got = [tuple(r) for r in similar_documents(docs).collect()]
    assert Counter(got) == Counter(plain_components(TEXTS, names))


def test_no_documents_no_rows(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_linked_sets_share_a_list():
    for size in [*range(1, 40), 100, 333, 1000]:
        a = np.unique(np.array([rng.getrandbits(64) for _ in range(size)], np.uint64))
        for gone in range(size // 10 + 1):
            b = np.delete(a, rng.sample(range(size), gone))
            assert not len(b) or 100 * len(b) < 90 * len(a) or set(index_entries(a)[0].tolist()) & set(index_entries(b)[0].tolist())


def test_shingles_are_a_set():
    assert len(shingle_set("a b a b a b")) == 2 and len(shingle_set("A b")) == 1 and not len(shingle_set(" \n"))


def test_near_copies_have_few_leaders(spark):
    texts = [" ".join(w) for w in family(200, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    blocks = shared_blocks(indexed_sets(docs, 3, 90, "doc_id", "text"), 90)
    assert led_sets(blocks).count() < 2 * len(set(texts))


def test_linked_sets_share_the_least_number_of_lists():
    for size in [*range(10, 60), 333, 1000]:
        a = np.unique(np.array([rng.getrandbits(64) for _ in range(size)], np.uint64))
        b = np.delete(a, rng.sample(range(size), size // 10))
        (of_a, _, least_a), (of_b, _, least_b) = index_entries(a), index_entries(b)
        assert len(set(of_a.tolist()) & set(of_b.tolist())) >= max(least_a, least_b)
