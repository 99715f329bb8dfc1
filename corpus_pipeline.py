"""Preparation of a document corpus for training, as a chain of stages.

Documents with toxic language and of low quality are removed, one document of
each group of near duplicates stays, secrets are masked, and what is left is
tokenized and packed into sequences. run() applies the stages to the documents
of a folder; each can also be called alone.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurring_revenue.llm.additive_model import fit_quality, score_quality
from recurring_revenue.llm.batches import default_tokenizer
from recurring_revenue.llm.packing import pack
from recurring_revenue.llm.queries import held_out, table
from recurring_revenue.llm.secrets import find_secrets
from recurring_revenue.llm.simhash import near_duplicates
from recurring_revenue.llm.storage import stored
from recurring_revenue.llm.toxicity import fit_severity, rate_toxicity


def with_findings(docs: DataFrame, operator: Callable[..., DataFrame], keep_if: str = "true") -> DataFrame:
    """Apply an operator to documents and return their own columns of the rows
    for which the condition on its findings holds.

    The operator sees the columns under neutral names, so documents may have
    columns named like the findings.
    """
    neutral = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    names = tuple(neutral.values())
    found = operator(docs.toDF(*names), keep=names, id_col=neutral["doc_id"], text_col=neutral["text"])
    return found.where(keep_if).select(*names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents more likely toxic than not. The model learns from the
    labelled ones among all documents of the folder."""
    model = fit_severity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return with_findings(docs, partial(rate_toxicity, model=model), "not toxic")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents more likely of low quality than not. The model learns
    from the folder's labelled documents that are not held out."""
    model = fit_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels").where(~held_out()))
    return with_findings(docs, partial(score_quality, model=model), "score >= 0.5")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id.
    Rows are told apart by a number of their own, so ids may be missing or
    repeated; a row without an id stays only if its whole group has none."""
    neutral = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    # Stored, as the numbers could differ if the rows were computed again.
    numbered = docs.toDF(*neutral.values()).withColumn("row", F.monotonically_increasing_id())
    rows = stored(numbered, "numbered-documents")
    groups = near_duplicates(rows, id_col="row", text_col=neutral["text"]).select("row", "component_id")
    doc_id = F.col(neutral["doc_id"])
    first = F.min(F.struct(doc_id.isNull().alias("missing"), doc_id, "row")).alias("first")
    kept = groups.join(rows.select("row", doc_id), "row").groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select(*neutral.values()).toDF(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by its kind in brackets; all documents stay."""
    masked = with_findings(docs, find_secrets)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences of at most 1024."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each result is written
    to the shared folder before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
