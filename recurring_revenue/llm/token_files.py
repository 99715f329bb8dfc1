"""Corpora of token ids in ORC files.

Each file holds a contiguous range of document ids in ascending order. ORC
stores the ids with integer run-length encoding in stripes that tasks read in
parallel; row indexes and Bloom filters on the document id let a lookup skip
files, stripes and row groups by their metadata alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurring_revenue.llm.batches import text_slices, texts_of
from recurring_revenue.llm.tokenizer import text_encoder

STRIPE_BYTES = 64 << 20
ROW_INDEX_STRIDE = 10_000


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize whole texts and write them to `location` in id order; returns
    the files as read back: the id column, n_tokens and ids.

    `end_id` closes every document, so a missing or empty text gives that one
    id. Other columns of `docs` are not read. Rows that share a document id
    are all written, next to each other. An empty table gives an empty
    corpus. The texts are range-partitioned before they are tokenized, so
    each is encoded once.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in text_slices(batches):
            ids, ends = encoder.encode(texts_of(batch))
            ids = np.insert(ids, ends, end_id)
            bounds = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds), pa.int32()), lists], [id_col, "n_tokens", "ids"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    tokens = ordered.mapInArrow(encode, f"`{id_col}` {kind}, n_tokens int, ids array<int>")
    (
        tokens.write.option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.row.index.stride", ROW_INDEX_STRIDE)
        .option("orc.bloom.filter.columns", id_col)
        .orc(location)
    )
    return docs.sparkSession.read.schema(tokens.schema).orc(location)


def read_documents(spark: SparkSession, location: str, ids: Iterable[int], id_col: str = "doc_id") -> DataFrame:
    """The token ids of a few documents. The filter reaches the ORC reader,
    which opens only the stripes and row groups that may hold the ids."""
    return spark.read.orc(location).where(F.col(id_col).isin(list(ids)))


def with_start(tokens: DataFrame, rows: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add to `rows` (one per document of the files, with n_tokens and file)
    start: the ids of all documents before it.

    The files hold disjoint ranges in ascending order, so a document starts
    after all earlier files and the documents before it in its own. Only the
    totals, one row for each file, are added up in one place.
    """
    files = tokens.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(id_col).alias("first_id"), F.sum("n_tokens").alias("total")
    )
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("files_before"))
    inside = Window.partitionBy("file").orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    return placed.join(files, "file").withColumn("start", F.col("files_before") + F.col("inside")).drop(
        "files_before", "inside", "file"
    )
