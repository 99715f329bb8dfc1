"""Different accounts over any span of months, from small stored summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^12 registers: estimates lie within about 1.6 percent, one standard
# deviation, and small numbers are nearly exact.
REGISTERS_LOG2 = 12


def monthly_account_sketches(snapshot: DataFrame) -> DataFrame:
    """A distinct-count sketch of the accounts with positive ARR for each month
    end and product family: snapshot_date, product_family, accounts."""
    balances = snapshot.groupBy("snapshot_date", "product_family", "account_id").agg(F.sum("ending_arr").alias("arr"))
    sketch = F.hll_sketch_agg("account_id", REGISTERS_LOG2).alias("accounts")
    return balances.where("arr > 0").groupBy("snapshot_date", "product_family").agg(sketch)


def active_accounts(sketches: DataFrame, month_ends: list[dt.date]) -> DataFrame:
    """The estimated number of different accounts of each family in every span
    of the given month ends, both bounds included, from the sketches alone.

    Each span adds one month to the one before it, so a month's sketch is merged
    once for each first month and not once for each span.
    """
    months = F.array(*[F.lit(d) for d in month_ends]).cast("array<date>")
    spans = sketches.select("product_family").distinct().select("product_family", F.explode(months).alias("first_month_end"))
    later = F.filter(months, lambda m: m >= F.col("first_month_end"))
    spans = spans.select("product_family", "first_month_end", F.explode(later).alias("last_month_end"))
    held = sketches.withColumnRenamed("snapshot_date", "last_month_end").withColumnRenamed("product_family", "family")
    same = spans.product_family.eqNullSafe(held.family) & (spans.last_month_end == held.last_month_end)
    dated = spans.join(held, same, "left").select("first_month_end", spans.last_month_end, "product_family", "accounts")
    so_far = Window.partitionBy("product_family", "first_month_end").orderBy("last_month_end").rowsBetween(Window.unboundedPreceding, 0)
    merged = dated.withColumn("merged", F.hll_union_agg("accounts").over(so_far))
    counted = merged.select("first_month_end", "last_month_end", "product_family", F.hll_sketch_estimate("merged").alias("active_accounts"))
    return counted.where("active_accounts > 0")
