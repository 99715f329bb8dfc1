"""Corpus queries over a folder of tables: each applies one operator to the
whole table it is meant for and returns the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurring_revenue.llm.additive_model import fit_quality, score_quality
from recurring_revenue.llm.batches import default_tokenizer, with_ids_crc32
from recurring_revenue.llm.filter_audit import audit_filters
from recurring_revenue.llm.jaccard_join import similar_documents
from recurring_revenue.llm.packing import pack
from recurring_revenue.llm.pieces import encode_pieces
from recurring_revenue.llm.quality_rules import judge_quality
from recurring_revenue.llm.secrets import BASE_RULES, find_secrets
from recurring_revenue.llm.simhash import near_duplicates
from recurring_revenue.llm.sketches import compare_with_edits
from recurring_revenue.llm.storage import new_location
from recurring_revenue.llm.token_files import with_start, write_token_files
from recurring_revenue.llm.toxicity import fit_severity, rate_toxicity
from recurring_revenue.llm.url_filter import judge_urls


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out() -> Column:
    """The third of the documents whose labels are kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document stands in sequences of 1024 ids."""
    placed = pack(table(spark, sf_dir, "documents"), default_tokenizer())
    return with_ids_crc32(placed).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def token_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, size and checksum of every document in the written token files."""
    tokens = write_token_files(
        table(spark, sf_dir, "documents"), new_location(spark, "token-files"), default_tokenizer()
    )
    rows = with_ids_crc32(tokens.select("doc_id", "n_tokens", F.col("_metadata.file_path").alias("file"), "ids"))
    return with_start(tokens, rows).select("doc_id", "start", F.col("n_tokens").cast("long"), "ids_crc32")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = near_duplicates(table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts and places of the base kinds, and the
    places of all kinds, written kind:start:end."""
    found = find_secrets(table(spark, sf_dir, "documents"))
    base = [r.kind for r in BASE_RULES]

    def of(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *map(of, base),
        F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text counts and whether the quality rules keep it."""
    judged = judge_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "n_lines", "n_upper")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, from a model that never saw the labels of
    the third of the documents that is held out for measuring it."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Severity of toxic language in every document."""
    docs = table(spark, sf_dir, "documents")
    return rate_toxicity(docs, fit_severity(docs, table(spark, sf_dir, "labels")))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's sketch, next to those of an edited copy and of the
    next document."""
    return compare_with_edits(table(spark, sf_dir, "documents"))


# Host, path and verdict of the sites and sections that are let in or kept out.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address is let in, and by which rule."""
    listed = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, sf_dir, "pages"), listed)


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    docs = table(spark, sf_dir, "documents")
    encoded = encode_pieces(docs, default_tokenizer("piece_bpe_32k.model"), verify=True)
    return encoded.withColumn("n_pieces", F.size("ids").cast("long"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five common filters remove from each source, in every order."""
    return audit_filters(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group by similarity of word shingles."""
    return similar_documents(table(spark, sf_dir, "documents"))
