"""Corpus operators and pipeline stages on awkward tables: no rows, missing
ids, missing values in every column, repeated rows, and extra columns named
like those the operators make themselves."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from recurring_revenue.llm import additive_model, packing, pieces, quality_rules, secrets, simhash, sketches, token_files, toxicity, url_filter

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BPE, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
CLASHING = (
    "a b id ids key kind node root print range at before borrowed stratum good score toxic quality kept spans "
    "fingerprint component_id first_id n_words n_tokens piece start length host path rule verdict file expected_severity"
).split()
TEXTS = [None, "", "\n \t", "meadow river stone", "meadow river stone", "word " * 3000, "Ünïcode 日本語 text with several plain words in it"]


def documents(spark, rows):
    shape = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)
    return spark.createDataFrame([(*r, *["x"] * len(CLASHING)) for r in rows], shape)


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(request, spark):
    """Documents, labels and pages; with every text once more under no id."""
    rows = [(i, t, "en" if i % 2 else None, None, None) for i, t in enumerate(TEXTS)]
    rows += [rows[3], (None, None, None, None, None), (None, "meadow river stone", "en", "s", 1)]
    labels = [(0, 1, 0), (3, 1, 0), (3, 1, 0), (5, 0, 1), (6, None, None), (None, 0, 1), (99, 1, 1)]
    pages = [(1, None), (1, None), (None, "http://A.org/x/"), (2, ""), (3, "http://a.org/x/y")]
    if request.param == "empty":
        rows, labels, pages = [], [], []
    return (
        documents(spark, rows),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        spark.createDataFrame(pages, "page_id long, url string"),
    )


OPERATORS = {
    "quality_rules": lambda docs, labels, _: quality_rules.judge_quality(docs, labels),
    "toxicity": lambda docs, labels, _: toxicity.rate_toxicity(docs, toxicity.fit_severity(docs, labels)),
    "sketches": lambda docs, labels, _: sketches.compare_with_edits(docs),
    "pieces": lambda docs, labels, _: pieces.encode_pieces(docs, PIECES, verify=True),
    "additive_model": lambda docs, labels, _: additive_model.score_quality(docs, additive_model.fit_quality(docs, labels)),
    "secrets": lambda docs, labels, _: secrets.find_secrets(docs, keep=("text", "lang")),
    "simhash": lambda docs, labels, _: simhash.near_duplicates(docs),
    "token_files": lambda docs, labels, folder: token_files.write_token_files(docs, f"{folder}/tokens", BPE),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gives_a_row(tables, scratch, name):
    docs, labels, _ = tables
    ids = sorted(str(r["doc_id"]) for r in docs.select("doc_id").collect())
    assert sorted(str(r["doc_id"]) for r in OPERATORS[name](docs, labels, scratch).collect()) == ids


def test_packing_places_every_row(tables):
    docs = tables[0]
    assert pack_count(docs) == docs.count() + 2 * (docs.count() > 0)


def pack_count(docs):
    """Pieces; the longest text takes three sequences."""
    return packing.pack(docs, BPE).count()


def test_urls_of_odd_pages(spark, tables):
    pages = tables[2]
    for rules in ([], [("a.org", "/x/", "block"), ("a.org", "/x/", "allow"), (None, "/", "block")]):
        listed = spark.createDataFrame(rules, "host string, path string, verdict string")
        assert url_filter.judge_urls(pages, listed).count() == pages.count()


def test_stages_and_the_whole_pipeline(spark, tables, scratch):
    docs, labels, _ = tables
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, scratch)
        assert left.columns == docs.columns and left.count() <= docs.count()
    assert corpus_pipeline.mask_secrets(spark, docs, scratch).count() == docs.count()
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert kept <= {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_one_row_of_each_group_stays_whatever_the_ids(spark, scratch):
    copied, own, other = "meadow river stone", "a text of its own that shares an id", "one more text that has no id at all"
    rows = [(7, copied), (7, copied), (None, copied), (3, copied), (7, own), (None, other), (None, other)]
    docs = documents(spark, [(i, t, None, None, None) for i, t in rows])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()
    assert sorted((r["text"], r["doc_id"]) for r in left) == [(own, 7), (copied, 3), (other, None)]
