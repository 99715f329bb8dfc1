"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from recurring_revenue.llm.spelling import later_parts, letter_counts, one_edit_apart, spelling_variants

rng = random.Random(13)


def plain_distance_is_one(a, b):
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))}
    edits_b = {b[:i] + b[i + 1 :] for i in range(len(b))}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return replaced or b in edits or a in edits_b


def plain_variants(texts):
    counts = Counter()
    for text in texts:
        runs = re.findall(r"[A-Za-zÀ-ÿ]+", text or "")
        counts.update("".join(c.lower() if c.isascii() else c for c in r) for r in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if plain_distance_is_one(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v if counts[v] >= 2 * counts[w] else None for w, v in best.items()}
    out = set()
    for w, n in counts.items():
        root = w
        while form.get(root):
            root = form[root]
        f = form.get(w)
        out.add((w, f, root, n, len(near[w]), counts.get(f)))
    return out


def texts():
    letters = "etaoinéx"
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(4, 7))) for _ in range(150)}
    words |= {w[:i] + rng.choice(["", "e", "z"]) + w[i + 1 :] for w in list(words) for i in range(2)}
    chain = ["stonework"[:i] + "q" + "stonework"[i:] for i in range(4)]
    rows = [(" ".join([w] * rng.choice((1, 3, 3, 4, 7, 20)))) for w in sorted(words)] + [f"{w}, " * 3 * 2**i for i, w in enumerate(chain)]
    return rows + [None, "", "a" * 5000 + " ", "aaaa" * 1250 + "b", "MEADOW meadow Meadow ÉTAGE étage", "word1word2", "×÷×÷× " * 3] + ["a" * 5000] * 3 + ["a" * 4999] * 7


@pytest.mark.parametrize("part_words", [5, 20_000])
def test_variants_match_all_pairs(spark, part_words):
    rows = texts()
    docs = spark.createDataFrame([(t, "x") for t in rows], "text string, n string").repartition(3)
    found = spelling_variants(docs, part_words=part_words).select("word", "form", "root", "n", "n_near", "form_n")
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_variants(rows)


def test_no_words_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0


def test_edits_and_parts():
    pairs = [("stone", "stone"), ("stone", "store"), ("stone", "stones"), ("tone", "stone"), ("stone", "notes"), ("ab", "ba"), ("a", "b")]
    assert [one_edit_apart(a, b) for a, b in pairs] == [plain_distance_is_one(a, b) for a, b in pairs]
    part = letter_counts("meadowland")[:4]
    reached = list(later_parts(part))
    assert len(reached) == len(set(reached)) and min(reached) > part
