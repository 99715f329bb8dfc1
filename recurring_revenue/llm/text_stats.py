"""Counts over whole texts that the quality operators judge by."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurring_revenue.llm.batches import carried, text_slices, texts_of

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

# n_words         words, ended by ASCII white space
# word_chars      code points in words
# n_symbols       characters of SYMBOLS
# n_lines         lines with a word
# n_dup_lines     of those, lines equal to an earlier one
# n_repeat_words  words inside windows of five words that occur again
# n_distinct      distinct words
# n_upper         capital letters A to Z
# n_digits        digits 0 to 9
# n_marks         other ASCII punctuation than SYMBOLS
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct",
    "n_upper",
    "n_digits",
    "n_marks",
)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of words found more than once."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = total = 0
    for at, words_there in enumerate(windows):
        if times[words_there] > 1:
            total += at + window - max(at, covered)
            covered = at + window
    return total


def _group_of_bytes() -> np.ndarray:
    """For each byte, a row that tells which counts it adds to."""
    rows = np.zeros((5, 256), np.int64)
    for group, members in enumerate((WHITE_SPACE, SYMBOLS, range(65, 91), range(48, 58))):
        rows[group, list(members)] = 1
    marks = [b for b in range(33, 127) if not chr(b).isalnum() and b not in SYMBOLS]
    rows[4, marks] = 1
    return rows


BYTE_GROUPS = _group_of_bytes()


def text_counts(text: str) -> tuple[int, ...]:
    """The values of COUNTS for one text."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces, symbols, upper, digits, marks = (
        BYTE_GROUPS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    ).tolist()
    return (
        len(words),
        len(text) - spaces,
        symbols,
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        upper,
        digits,
        marks,
    )


def counts_of(texts: list[str]) -> np.ndarray:
    """A row of COUNTS for each text."""
    return np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))


def with_text_counts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """The id column, the `keep` columns and COUNTS (long) for every row; a
    missing text counts as empty, with zeros. Other columns are not read."""
    names = [id_col, *keep]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, column=len(names)):
            rows = counts_of(texts_of(batch, len(names)))
            columns = batch.columns[:-1]
            columns += [pa.array(np.ascontiguousarray(rows[:, i])) for i in range(len(COUNTS))]
            yield pa.RecordBatch.from_arrays(columns, [*names, *COUNTS])

    return docs.select(*names, text_col).mapInArrow(count, ", ".join([carried(docs, names), *(f"{c} long" for c in COUNTS)]))


def share(part: str, whole: str) -> Column:
    """One count as a share of another, 0 where the other is 0."""
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
