"""Arrow batches inside tasks: bounded slices of texts and token digests."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one slice holds at most `limit` bytes of text, or a
    single row where one text alone is longer. No row is dropped or shortened."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: int = 1) -> list[str]:
    """The texts of a slice, a missing one as the empty text."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def carried(df: DataFrame, names: list[str]) -> str:
    """Schema text of columns that a task hands on unchanged."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*names).schema.fields)


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_ids_crc32(df: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Replace a column of token ids by ids_crc32: the unsigned CRC-32 of the
    ids as little-endian unsigned 32-bit integers. Other columns stay."""
    others = [c for c in df.columns if c != ids_col]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(len(others))
            flat = memoryview(ids.flatten().to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int64) * 4
            starts = np.concatenate([[0], ends[:-1]])
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            columns = [batch.column(i) for i in range(len(others))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(crc, pa.int64())], [*others, "ids_crc32"])

    return df.select(*others, ids_col).mapInArrow(digest, carried(df, others) + ", ids_crc32 long")
