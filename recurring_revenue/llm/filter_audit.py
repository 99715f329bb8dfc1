"""What each filter of a chain removes, in every order of the filters.

A document fails a set of filters whatever their order, so one mask of failures
for each document is enough: counts of equal masks give the outcome of every
order and step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_revenue.llm.batches import carried, text_slices, texts_of
from recurring_revenue.llm.storage import stored
from recurring_revenue.llm.text_trie import RANGE_BYTES, first_copies

# A  fewer than 50 words
# B  different words are under 65 percent of the words
# C  capitals A to Z are over 5 percent of the characters
# D  has one of the characters # $ % & * |
# E  equal to the text of a smaller id
FILTERS = "ABCDE"
COPIED = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
MARKS = b"#$%&*|"


def text_failures(text: str) -> int:
    """The filters A to D that a text fails, as bits from the lowest on."""
    data = text.encode()
    words = data.split()
    return (
        (len(words) < 50)
        | (100 * len(set(words)) < 65 * len(words)) << 1
        | (100 * (len(data) - len(data.translate(None, CAPITALS))) > 5 * len(text)) << 2
        | (len(data.translate(None, MARKS)) < len(data)) << 3
    )


def failure_masks(
    docs: DataFrame,
    keep: tuple[str, ...] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """The id column, the `keep` columns and failed, the filters that each
    document fails as bits in the order of FILTERS.

    Missing texts are empty. A document fails E if a document with a smaller id
    has the same text; one without an id comes after all that have one. Other
    columns are not read.
    """
    names = [id_col, *keep]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, len(names) + 1):
            failed = np.array([text_failures(t) for t in texts_of(batch, len(names) + 1)], np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(failed)], [*names, "text_hash", "text_failed"])

    text = F.coalesce(text_col, F.lit(""))
    schema = carried(docs, names) + ", text_hash long, text_failed int"
    sized = docs.agg(F.sum(F.octet_length(text_col))).first()[0]
    marked = docs.select(*names, F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInArrow(mark, schema)
    firsts = first_copies(docs, int(sized or 0), id_col, text_col, range_bytes).withColumnRenamed("text_hash", "first_hash")
    is_first = (F.col("text_hash") == F.col("first_hash")) & F.col(id_col).eqNullSafe(F.col("first_id"))
    copied = F.when(F.col("first_hash").isNull(), COPIED).otherwise(0)
    return marked.join(firsts, is_first, "left").select(*names, F.col("text_failed").bitwiseOR(copied).alias("failed"))


def order_rules(filters: str = FILTERS) -> list[tuple]:
    """For each order of the filters, step and mask of failures: whether a
    document with that mask is kept, removed, failing but removed before, or
    failing this filter alone, and in how many orders this filter removes it."""
    bits = {name: 1 << i for i, name in enumerate(filters)}
    orders = list(permutations(filters))
    rules = []
    for order in orders:
        before = 0
        for step, name in enumerate(order, 1):
            bit = bits[name]
            for failed in range(1 << len(filters)):
                fails, gone = bool(failed & bit), bool(failed & before)
                removes = len(orders) // failed.bit_count() if fails else 0
                facts = (not fails and not gone, fails and not gone, fails and gone, failed == bit)
                rules.append((failed, "".join(order), step, *map(int, facts), removes))
            before |= bit
    return rules


def audit_orders(masks: DataFrame, part_col: str = "part", filters: str = FILTERS) -> DataFrame:
    """One row for each part, order of the filters and step.

    `masks` has the part, failed, and the flags good and toxic. Counted within
    the part: kept after the step, removed in it, redundant (failing its filter
    but removed before), unique_fails (failing no other filter), good_lost and
    toxic_lost among the removed, and shapley, what the filter removes in all
    orders together.
    """
    spark = masks.sparkSession
    rules = spark.createDataFrame(
        order_rules(filters), "failed int, filter_order string, step int, k long, r long, again long, alone long, orders long"
    )
    n = F.col("n")
    counts = masks.groupBy(part_col, "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic")
    )
    sums = {
        "kept": n * F.col("k"),
        "removed": n * F.col("r"),
        "redundant": n * F.col("again"),
        "unique_fails": n * F.col("alone"),
        "good_lost": F.col("n_good") * F.col("r"),
        "toxic_lost": F.col("n_toxic") * F.col("r"),
        "shapley": n * F.col("orders"),
    }
    # The rules depend on the number of filters only.
    joined = counts.join(F.broadcast(rules), "failed")
    return joined.groupBy(part_col, "filter_order", "step").agg(*[F.sum(c).alias(name) for name, c in sums.items()])


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    part_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """What the five filters remove from each part of the documents, as
    `audit_orders` counts it, in a column named part.

    Parts are the values of `part_col`, a missing one being the empty string.
    `labels` has the id column, quality and toxic; a document counts as good or
    toxic if one of its labels says so. Without documents there are no rows.
    """
    masks = stored(
        failure_masks(docs.select(id_col, text_col, F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")),
                      ("part",), id_col, text_col, range_bytes),
        "filter-failures",
    )
    marks = labels.groupBy(F.col(id_col).alias("labelled_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    return audit_orders(masks.join(marks, F.col(id_col) == F.col("labelled_id"), "left"))
