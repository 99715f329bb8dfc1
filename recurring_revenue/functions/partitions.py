"""How rows are dealt out to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Agreements or accounts whose months one task sums; about 300 MB of memory.
KEYS_PER_TASK = 20_000


def spread(df: DataFrame, *columns: str, keys: int) -> DataFrame:
    """Deal rows out by columns over all shuffle partitions of the session, or
    over more where a task would get the rows of more than KEYS_PER_TASK of
    `keys`, the number of agreements or accounts that the rows belong to.

    Adaptive execution merges partitions until their written bytes fill a task.
    That is too much for a task in which every row then becomes many, as all of
    them are held in memory to be summed or sorted. Partitions dealt out here
    are not merged.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-keys // KEYS_PER_TASK)), *columns)
