"""Reports over the snapshot and movement facts.

Ending ARR is a balance: it is summed within a snapshot date and never across
dates. Reports that slice by account attributes roll the snapshot up to the
account first and join the dimension afterwards, so the join sees at most one
row per account, month and slice value instead of every snapshot row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_revenue.functions.keys import date_text, entity_key
from recurring_revenue.functions.money import money, zero
from recurring_revenue.operators.snapshot import GRAIN

ACCOUNT_ATTRIBUTES = ("account_name", "segment", "region")


def arr_over_time(snapshot: DataFrame) -> DataFrame:
    """Total Ending ARR per month end, in date order. Months without any
    snapshot row are absent."""
    return (
        snapshot.groupBy("snapshot_date")
        .agg(money(F.sum("ending_arr")).alias("ending_arr"))
        .orderBy("snapshot_date")
    )


def arr_by(snapshot: DataFrame, accounts: DataFrame, by: Sequence[str], *, keep_unmatched: bool = False) -> DataFrame:
    """Ending ARR per month end and the given slices.

    Slices may be account attributes (current values, as stored, NULL a group
    of its own) or snapshot columns. Snapshot rows of accounts missing from
    the dimension drop out unless keep_unmatched, when they fall in the NULL
    member. Output is ordered by date and slices.
    """
    fact_dims = [c for c in by if c not in ACCOUNT_ATTRIBUTES]
    account_dims = [c for c in by if c in ACCOUNT_ATTRIBUTES]
    rolled = snapshot.groupBy("snapshot_date", "account_id", *fact_dims).agg(F.sum("ending_arr").alias("ending_arr"))
    if account_dims:
        dim = accounts.select("account_id", *account_dims)
        rolled = rolled.join(dim, "account_id", "left" if keep_unmatched else "inner")
    keys = ["snapshot_date", *by]
    return (
        rolled.groupBy(*keys)
        .agg(money(F.sum("ending_arr")).alias("ending_arr"))
        .orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    )


def arr_at_levels(snapshot: DataFrame, accounts: DataFrame, levels: Sequence[Sequence[str]]) -> DataFrame:
    """Ending ARR per month end at several levels of detail in one table.

    A level names the slices that its rows are grouped by, as in `arr_by`; an
    empty one is the total. The level column tells a missing attribute from one
    that the level leaves out, both NULL. Accounts missing from the dimension
    count under a NULL attribute, so a month adds up to the same total at every
    level. Levels are summed from the finest slices, not from the snapshot.
    """
    slices = list(dict.fromkeys(c for level in levels for c in level))
    finest = arr_by(snapshot, accounts, slices, keep_unmatched=True)
    named = F.concat_ws(", ", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in slices])
    totals = finest.groupingSets([["snapshot_date", *level] for level in levels], "snapshot_date", *slices).agg(
        F.when(named == "", "total").otherwise(named).alias("level"), money(F.sum("ending_arr")).alias("ending_arr")
    )
    keys = ["snapshot_date", "level", *slices]
    return totals.select(*keys, "ending_arr").orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def movements_by_type(movements: DataFrame) -> DataFrame:
    """Net movement per month end and label, ordered by both. Fully additive."""
    return (
        movements.groupBy("snapshot_date", "movement_type")
        .agg(money(F.sum("movement_amount")).alias("net_arr_movement"))
        .orderBy("snapshot_date", "movement_type")
    )


def latest_arr(snapshot: DataFrame) -> DataFrame:
    """Date and total of the newest snapshot; no row if the snapshot is empty.

    One pass: totals per date (one row per month end), then the newest.
    """
    totals = snapshot.groupBy("snapshot_date").agg(money(F.sum("ending_arr")).alias("ending_arr"))
    return totals.orderBy(F.col("snapshot_date").desc()).limit(1)


def snapshot_ledger(snapshot: DataFrame) -> DataFrame:
    """All snapshot rows in grain order (byte order of strings, NULLs last)."""
    return snapshot.orderBy(*[F.col(c).asc_nulls_last() for c in GRAIN])


def movement_ledger(movements: DataFrame) -> DataFrame:
    """All movements by date and account."""
    return movements.orderBy(F.col("snapshot_date").asc_nulls_last(), F.col("account_id").asc_nulls_last())


def with_entity_key(fact: DataFrame, grain: Sequence[str], key_name: str) -> DataFrame:
    """The fact with one key made from its grain columns ('|'-joined; dates
    as yyyy-MM-dd; NULL if any part is NULL)."""
    types = dict(fact.dtypes)
    parts = [date_text(F.col(c)) if types[c] == "date" else F.col(c) for c in grain]
    return fact.withColumn(key_name, entity_key(*parts))


def compare_balances(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two snapshots side by side per month end: both totals (before_arr,
    after_arr) and the number of accounts whose balance differs. A missing or
    NULL balance is 0.00, so changes may offset each other in the totals."""
    none = F.lit(None).cast("decimal(18,2)")
    keys = ["snapshot_date", "account_id"]
    rows = before.select(*keys, F.col("ending_arr").alias("before"), none.alias("after")).unionByName(
        after.select(*keys, none.alias("before"), F.col("ending_arr").alias("after"))
    )
    accounts = rows.groupBy(*keys).agg(
        F.coalesce(F.sum("before"), zero()).alias("before"), F.coalesce(F.sum("after"), zero()).alias("after")
    )
    return accounts.groupBy("snapshot_date").agg(
        money(F.sum("before")).alias("before_arr"),
        money(F.sum("after")).alias("after_arr"),
        F.count_if(F.col("before") != F.col("after")).alias("changed_accounts"),
    )


def definition_impact(certified: DataFrame, proposed: DataFrame, month_ends: DataFrame) -> DataFrame:
    """Totals of the certified and of a proposed snapshot for every month end
    of the calendar, their difference and the accounts whose balance changes."""
    compared = month_ends.join(compare_balances(certified, proposed), "snapshot_date", "left")
    before, after = (money(F.coalesce(F.col(c), zero())) for c in ("before_arr", "after_arr"))
    return compared.select(
        "snapshot_date",
        before.alias("certified_arr"),
        after.alias("proposed_arr"),
        money(after - before).alias("difference"),
        F.coalesce(F.col("changed_accounts"), F.lit(0)).cast("bigint").alias("changed_accounts"),
    ).orderBy("snapshot_date")


def restatement_log(published: DataFrame, restated: DataFrame) -> DataFrame:
    """The month ends at which the balance of at least one account was
    restated, with both totals and the number of those accounts."""
    return (
        compare_balances(published, restated)
        .where("changed_accounts > 0")
        .select(
            "snapshot_date",
            F.col("before_arr").alias("published_arr"),
            F.col("after_arr").alias("restated_arr"),
            F.col("changed_accounts").alias("restated_accounts"),
        )
    )
