"""Reconciliation of computed results against expected lists, and the
certification checks of the published metric.

Both sides are keyed; one full outer join finds every missing, extra and
differing key. Amounts compare within a tolerance (strictly greater fails,
so a difference of exactly one cent passes a one-cent tolerance) or exactly
and NULL-safely when no tolerance is given.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_revenue.functions.money import CENT, differs_beyond, money

ISSUE_EXTRA = "extra"
ISSUE_MISSING = "missing"
ISSUE_DIFFERS = "differs"


def reconcile(
    actual: DataFrame,
    expected: DataFrame,
    keys: Sequence[str],
    amounts: Sequence[str] = (),
    labels: Sequence[str] = (),
    tolerance: Decimal | None = CENT,
) -> DataFrame:
    """Rows of the full match of actual and expected on keys that disagree.

    Output: the keys, then actual_<c> and expected_<c> for every compared
    column, then issue: 'extra' (key only in actual), 'missing' (only in
    expected) or 'differs' (an amount off by more than the tolerance, a label
    that differs, or exactly one side of a compared column NULL).
    """
    compared = [*amounts, *labels]
    a = actual.select(*keys, *[F.col(c).alias(f"actual_{c}") for c in compared], F.lit(True).alias("_in_actual"))
    e = expected.select(
        *[F.col(k).alias(f"_expected_{k}") for k in keys],
        *[F.col(c).alias(f"expected_{c}") for c in compared],
        F.lit(True).alias("_in_expected"),
    )
    cond = [F.col(k) == F.col(f"_expected_{k}") for k in keys]
    joined = a.join(e, cond, "full")
    differs = F.lit(False)
    for c in amounts:
        differs = differs | differs_beyond(F.col(f"actual_{c}"), F.col(f"expected_{c}"), tolerance)
    for c in labels:
        differs = differs | ~F.col(f"actual_{c}").eqNullSafe(F.col(f"expected_{c}"))
    issue = (
        F.when(F.col("_in_expected").isNull(), F.lit(ISSUE_EXTRA))
        .when(F.col("_in_actual").isNull(), F.lit(ISSUE_MISSING))
        .when(differs, F.lit(ISSUE_DIFFERS))
    )
    return (
        joined.select(
            *[F.coalesce(F.col(k), F.col(f"_expected_{k}")).alias(k) for k in keys],
            *[x for c in compared for x in (F.col(f"actual_{c}"), F.col(f"expected_{c}"))],
            issue.alias("issue"),
        )
        .where(F.col("issue").isNotNull())
    )


def reconcile_exact(actual: DataFrame, expected: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """Keys whose amounts are distinct, NULL-safely, an absent side counting as
    NULL. No tolerance and no issue column."""
    a = actual.select(*keys, F.col(amount).alias(f"actual_{amount}"))
    e = expected.select(*[F.col(k).alias(f"_expected_{k}") for k in keys], F.col(amount).alias(f"expected_{amount}"))
    joined = a.join(e, [F.col(k) == F.col(f"_expected_{k}") for k in keys], "full")
    return joined.where(differs_beyond(F.col(f"actual_{amount}"), F.col(f"expected_{amount}"), None)).select(
        *[F.coalesce(F.col(k), F.col(f"_expected_{k}")).alias(k) for k in keys],
        f"actual_{amount}",
        f"expected_{amount}",
    )


def join_drift(fact: DataFrame, dimension: DataFrame, key: str, amount: str, names: tuple[str, str]) -> DataFrame:
    """Dates whose total changes when the fact is inner-joined to the
    dimension: a repeated dimension key multiplies rows, a missing one drops
    them.

    One pass: the fact is rolled up to (date, key), each key is matched with
    the number of dimension rows holding it, and a single aggregation gives
    both totals: the certified one (all rows) and the joined one (each
    amount times its multiplicity, unmatched keys contributing nothing),
    which is exactly what the inner join would sum. The join sees one row per
    key and month however large the key is.

    Output: snapshot_date and the two totals named by names (before, after),
    for dates where they are distinct NULL-safely; a date with no matched
    row has a NULL joined total.
    """
    before_name, after_name = names
    per_key = fact.groupBy("snapshot_date", key).agg(F.sum(amount).alias("_amount"))
    multiplicity = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("_times"))
    joined = per_key.join(multiplicity, key, "left")
    totals = joined.groupBy("snapshot_date").agg(
        money(F.sum("_amount")).alias(before_name),
        money(F.sum(F.when(F.col("_times").isNotNull(), F.col("_amount") * F.col("_times")))).alias(after_name),
        F.count(F.col("_times")).alias("_matched"),
    )
    after = F.when(F.col("_matched") > 0, F.col(after_name))
    return totals.select("snapshot_date", before_name, after.alias(after_name)).where(
        ~F.col(before_name).eqNullSafe(F.col(after_name))
    )


def audit_latest(snapshot: DataFrame, expected: DataFrame) -> DataFrame:
    """One row confirming the semi-additive rule on the snapshot.

    latest_date and latest_ending_arr: the newest snapshot date and its
    total; all_dates_sum: the (invalid) sum over every snapshot row;
    expected_date and expected_ending_arr: the newest expected date and its
    amount (expected has snapshot_date and ending_arr). dates_match and
    amounts_match compare exactly; differs_from_sum is NULL unless the
    snapshot holds more than one date (applicable).

    Totals per date are one row per month end; they and the expected rows
    meet in one aggregation, so nothing large meets the driver and no join
    is needed.
    """
    totals = snapshot.groupBy("snapshot_date").agg(F.sum("ending_arr").alias("total")).select(
        F.lit(True).alias("_actual"), "snapshot_date", "total"
    )
    wanted = expected.select(F.lit(False).alias("_actual"), "snapshot_date", F.col("ending_arr").cast("decimal(38,2)").alias("total"))
    both = totals.unionByName(wanted)

    def side(actual: bool, c: str):
        return F.when(F.col("_actual") == F.lit(actual), F.col(c))

    one = both.agg(
        F.max(side(True, "snapshot_date")).alias("latest_date"),
        money(F.max_by(side(True, "total"), side(True, "snapshot_date"))).alias("latest_ending_arr"),
        F.sum(side(True, "total")).cast("decimal(28,2)").alias("all_dates_sum"),
        F.count(side(True, "snapshot_date")).alias("_dates"),
        F.max(side(False, "snapshot_date")).alias("expected_date"),
        money(F.max_by(side(False, "total"), side(False, "snapshot_date"))).alias("expected_ending_arr"),
    )
    applicable = F.col("_dates") > 1
    return one.select(
        "latest_date",
        "latest_ending_arr",
        "all_dates_sum",
        "expected_date",
        "expected_ending_arr",
        F.col("latest_date").eqNullSafe(F.col("expected_date")).alias("dates_match"),
        F.col("latest_ending_arr").eqNullSafe(F.col("expected_ending_arr")).alias("amounts_match"),
        F.when(applicable, F.col("latest_ending_arr") != F.col("all_dates_sum")).alias("differs_from_sum"),
        applicable.alias("applicable"),
    )


def semantic_validation(snapshot: DataFrame, movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Certification of the published metric, four rows of check_name,
    mismatch_count and passed:

    join_preserves_arr        dates whose Ending ARR total changes on the account join
    join_preserves_movements  dates whose net movement total changes on it
    grouped_rows_exist        0 if the snapshot joined to accounts yields a
                              (date, segment, region) group, else 1
    latest_not_sum            1 if the newest date's total equals the sum over
                              all snapshot rows, else 0
    """
    arr_drift = join_drift(snapshot, accounts, "account_id", "ending_arr", ("certified_ending_arr", "joined_ending_arr"))
    mov_drift = join_drift(
        movements, accounts, "account_id", "movement_amount", ("certified_movement", "joined_movement")
    )
    grouped = (
        snapshot.select("snapshot_date", "account_id")
        .join(accounts.select("account_id", "segment", "region"), "account_id", "inner")
        .select("snapshot_date", "segment", "region")
        .limit(1)
    )
    totals = snapshot.groupBy("snapshot_date").agg(F.sum("ending_arr").alias("total"))
    latest = totals.agg(
        F.max_by("total", "snapshot_date").alias("latest"), F.sum("total").alias("everything"), F.count(F.lit(1)).alias("n")
    )
    rows = [
        arr_drift.agg(F.count(F.lit(1)).alias("mismatch_count")).select(F.lit("join_preserves_arr").alias("check_name"), "mismatch_count"),
        mov_drift.agg(F.count(F.lit(1)).alias("mismatch_count")).select(
            F.lit("join_preserves_movements").alias("check_name"), "mismatch_count"
        ),
        grouped.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("grouped_rows_exist").alias("check_name"), F.when(F.col("n") > 0, 0).otherwise(1).alias("mismatch_count")
        ),
        latest.select(
            F.lit("latest_not_sum").alias("check_name"),
            F.when((F.col("n") > 0) & (F.col("latest") == F.col("everything")), 1).otherwise(0).alias("mismatch_count"),
        ),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    out = out.select("check_name", F.col("mismatch_count").cast("bigint").alias("mismatch_count"))
    return out.withColumn("passed", F.col("mismatch_count") == 0)
