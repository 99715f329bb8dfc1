"""The filter audit against a plain count over all orders, on invented texts."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from recurring_revenue.llm.filter_audit import audit_filters
from recurring_revenue.llm.text_trie import TextTrie, common_length, first_copies, range_starts

rng = random.Random(11)
WORDS = "amber birch cedar Delta ember fjord grove Heath inlet jetty knoll #larch".split()


def prose():
    words = WORDS if rng.random() < 0.5 else [f"{w}{i}" for w in WORDS for i in range(9)]
    return " ".join(rng.choice(words) for _ in range(rng.choice((9, 49, 50, 70))))


OPENING = "This notice opens many texts. " * 20
TEXTS = [prose() for _ in range(40)]
TEXTS += rng.choices(TEXTS, k=30) + [OPENING + t for t in TEXTS[:20]] * 2 + [None, "", "", " \n", "Ünïcode 日本語", OPENING, "x" * 50_000]


def plain_audit(rows, labels):
    fails = []
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and j is not None and (i is None or j < i) for j, t, _ in rows),
        })
    out, shapley = {}, {}
    for order in permutations("ABCDE"):
        for part in {p or "" for *_, p in rows}:
            left = [k for k, r in enumerate(rows) if (r[2] or "") == part]
            whole = list(left)
            for step, name in enumerate(order, 1):
                gone = [k for k in left if fails[k][name]]
                failing = [k for k in whole if fails[k][name]]
                left = [k for k in left if not fails[k][name]]
                marks = [labels.get(rows[k][0], (0, 0)) for k in gone]
                out[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    len(set(failing) - set(gone)),
                    sum(sum(fails[k].values()) == 1 for k in failing),
                    sum(good == 1 for good, _ in marks),
                    sum(toxic == 1 for _, toxic in marks),
                ]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.mark.parametrize("range_bytes", [1 << 10, 1 << 25])
def test_every_order_and_step(spark, range_bytes):
    rows = [(i if i % 17 else None, t, (None, "a", "b")[i % 3]) for i, t in enumerate(TEXTS)]
    labels = {i: (i % 2, i % 5 == 0) for i in range(0, len(TEXTS), 2)} | {None: (0, 0)}
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, failed string").repartition(3)
    marks = [(i, int(g), int(t)) for i, (g, t) in labels.items()] * 2
    found = audit_filters(docs, spark.createDataFrame(marks, "doc_id long, quality int, toxic int"), range_bytes=range_bytes)
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r[n] for n in names) for r in found.collect()}
    assert got == plain_audit(rows, labels)


def test_no_documents_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_trie_keeps_the_least_value_of_each_text():
    texts = [(t or "").encode() for t in TEXTS] + [b"a", b"ab", b"abc", b"abd", b"ab"]
    trie, least = TextTrie(), {}
    for i in rng.sample(range(len(texts)), len(texts)):
        trie.add(texts[i], (i,))
        least[texts[i]] = min(least.get(texts[i], i), i)
    assert sorted(v for (v,) in trie.values()) == sorted(least.values())
    assert [common_length(a, b) for a, b in ((b"", b"x"), (b"ab", b"abc"), (b"xbc", b"abc"), (b"abcd", b"abxd"))] == [0, 2, 0, 2]


def test_ranges_start_where_texts_that_open_alike_differ(spark):
    docs = spark.createDataFrame([(i, OPENING + str(i) * 50) for i in range(400)], "doc_id long, text string")
    texts = docs.selectExpr("cast(text as binary) as text")
    starts = range_starts(texts, 400 * 700, range_bytes=20_000)
    assert len(starts) > 5 and all(len(OPENING) < len(s) < len(OPENING) + 5 for s in starts)
    assert first_copies(docs.union(docs), 800 * 700, range_bytes=20_000).count() == 400
