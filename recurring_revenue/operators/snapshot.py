"""Calendar and the month-end ARR snapshot.

The snapshot pairs every eligible line with each month end inside both its
own and its subscription's dates. Instead of a range join of lines against
the calendar (a nested loop), each line generates exactly the month ends it
covers and the generated rows go straight into a partial aggregate, so the
work follows the output size and the plan has a single shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from recurring_revenue.config import ReportingWindow
from recurring_revenue.functions.calendar import covered_month_starts
from recurring_revenue.functions.money import annualized, money
from recurring_revenue.functions.partitions import spread

GRAIN = ["snapshot_date", "account_id", "subscription_id", "product_family"]


def day_spine(spark: SparkSession, window: ReportingWindow) -> DataFrame:
    """One row per calendar day from the history start to the reporting end
    (today when open), both inclusive. A misordered window is refused."""
    window.validate()
    start, end = window.history_start, window.end_or_today()
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_day")
    )


def month_ends(spine: DataFrame) -> DataFrame:
    """The spine days that end a month. An unfinished last month has none."""
    return spine.where(F.col("date_day") == F.last_day("date_day")).select(F.col("date_day").alias("snapshot_date"))


def month_end_frame(spark: SparkSession, window: ReportingWindow) -> DataFrame:
    """The calendar's month ends as a small frame built from the window
    (at most twelve rows per year of window, whatever the data size)."""
    schema = StructType([StructField("snapshot_date", DateType(), False)])
    return spark.createDataFrame([(d,) for d in window.month_end_dates()], schema)


def calendar_bounds(window: ReportingWindow) -> tuple[dt.date, dt.date] | None:
    ends = window.month_end_dates()
    return (ends[0], ends[-1]) if ends else None


def active_lines(valued: DataFrame, window: ReportingWindow) -> DataFrame:
    """Eligible lines paired with each covered month end.

    All four bounds are inclusive; a NULL bound is not open-ended, so such a
    line yields nothing, and so do inverted ranges and ranges holding no
    month end. A line starting mid-month counts in full at that month's end;
    repeated line rows give repeated rows and overlapping amendments both
    count.
    """
    bounds = calendar_bounds(window)
    eligible = valued.where(F.col("is_arr_eligible"))
    if bounds is None:
        eligible = eligible.where(F.lit(False))
        bounds = (window.history_start, window.history_start)
    covered = covered_month_starts(
        [F.col("subscription_start_date"), F.col("line_start_date")],
        [F.col("subscription_end_date"), F.col("line_end_date")],
        *bounds,
    )
    columns = ["subscription_line_id", "account_id", "subscription_id", "product_family", "line_arr"]
    return eligible.select(F.explode(covered).alias("_month"), *columns).select(
        F.last_day("_month").alias("snapshot_date"), *columns
    )


def arr_snapshot(active: DataFrame) -> DataFrame:
    """Month-end Ending ARR at the grain date, account, subscription and
    product family: the exact sum of line values, NULLs ignored.

    Sparse: only grains with an active line appear, zero and negative sums
    included. Round each line, then sum.
    """
    return active.groupBy(*GRAIN).agg(money(F.sum("line_arr")).alias("ending_arr"))


def flagged_line_values(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Annual value of every line whose product is flagged ARR-eligible, not
    yet filtered by currency: subscription_id, product_family, the line's
    dates, value, and never (billed every 0 months, so without a value)."""
    months = F.col("billing_interval_months")
    flagged = products.where("is_arr_eligible").select("product_id", "product_family")
    return lines.join(flagged, "product_id").select(
        "subscription_id",
        "product_family",
        "line_start_date",
        "line_end_date",
        F.when(months != 0, annualized(F.col("net_amount_per_period"), months)).alias("value"),
        F.coalesce(months == 0, F.lit(False)).alias("never"),
    )


def refuse_unbillable(value: Column, never: Column) -> Column:
    """The value, or a failed job where an eligible line is billed every 0 months."""
    fail = F.raise_error(F.lit("an eligible subscription line is billed every 0 months")).cast("decimal(28,2)")
    return F.when(never, fail).otherwise(value)


def folded_lines(lines: DataFrame, products: DataFrame, window: ReportingWindow) -> DataFrame:
    """Values of flagged lines summed by subscription, product family, and first
    and last covered month end, with never as in flagged_line_values.

    An agreement then brings at most one row for each family and pair of month
    ends to a join with its subscription, however many lines it has.
    """
    low, high = calendar_bounds(window) or (window.history_start, window.history_start)
    end = F.col("line_end_date")
    last = F.when(end == F.last_day(end), end).otherwise(F.last_day(F.add_months(end, -1)))
    return (
        flagged_line_values(lines, products)
        .select(
            "subscription_id",
            "product_family",
            F.when(F.col("line_start_date").isNotNull(), F.greatest(F.last_day("line_start_date"), F.lit(low))).alias("first"),
            F.when(end.isNotNull(), F.least(last, F.lit(high))).alias("last"),
            "value",
            "never",
        )
        .groupBy("subscription_id", "product_family", "first", "last")
        .agg(F.sum("value").alias("value"), F.bool_or("never").alias("never"))
    )


def by_month_end(folded: DataFrame, terms: DataFrame, window: ReportingWindow) -> DataFrame:
    """Folded line values on each month end that both the lines and their
    subscription cover: snapshot_date, value and the other columns of `terms`,
    which has subscription_id, start_date and end_date. A line billed every 0
    months fails the job. The terms are counted at once, to set the number of
    tasks."""
    bounds = calendar_bounds(window)
    low, high = bounds or (window.history_start, window.history_start)
    dealt = spread(folded, "subscription_id", keys=terms.count())
    valued = dealt.join(terms, "subscription_id").withColumn("value", refuse_unbillable(F.col("value"), F.col("never")))
    covered = covered_month_starts([F.col("start_date"), F.col("first")], [F.col("end_date"), F.col("last")], low, high)
    others = [c for c in terms.columns if c not in ("start_date", "end_date")]
    rows = valued.select(F.explode(covered).alias("month"), *others, "product_family", "value")
    if bounds is None:
        rows = rows.where(F.lit(False))
    return rows.select(F.last_day("month").alias("snapshot_date"), *others, "product_family", "value")


def folded_snapshot(
    lines: DataFrame, subscriptions: DataFrame, products: DataFrame, window: ReportingWindow, arr_currency: str
) -> DataFrame:
    """The same snapshot, straight from staged tables: lines are summed before
    they meet their subscription. An eligible line billed every 0 months fails
    the job."""
    terms = subscriptions.where(F.col("currency") == arr_currency).select("subscription_id", "account_id", "start_date", "end_date")
    rows = by_month_end(folded_lines(lines, products, window), terms, window)
    return rows.groupBy(*GRAIN).agg(money(F.sum("value")).alias("ending_arr"))


def excluded_currency_arr(enriched: DataFrame, window: ReportingWindow, arr_currency: str) -> DataFrame:
    """ARR that the currency rule leaves out: lines of ARR-flagged products
    whose subscription currency is anything but arr_currency exactly (other
    codes, case or blank variants, NULL), valued like eligible lines and
    dated like the snapshot, per month end and currency as stored.

    Columns: snapshot_date, currency, line_count, excluded_arr. A line
    billed every 0 months has no annual value and counts with none.
    """
    bounds = calendar_bounds(window) or (window.history_start, window.history_start)
    flagged = enriched.where(
        F.col("product_arr_flag") & ~F.coalesce(F.col("currency") == F.lit(arr_currency), F.lit(False))
    )
    months = F.col("billing_interval_months")
    value = F.when(months != 0, annualized(F.col("net_amount_per_period"), months))
    covered = covered_month_starts(
        [F.col("subscription_start_date"), F.col("line_start_date")],
        [F.col("subscription_end_date"), F.col("line_end_date")],
        *bounds,
    )
    rows = flagged.select(F.explode(covered).alias("_month"), "currency", value.alias("value"))
    if calendar_bounds(window) is None:
        rows = rows.where(F.lit(False))
    return (
        rows.groupBy(F.last_day("_month").alias("snapshot_date"), "currency")
        .agg(F.count(F.lit(1)).alias("line_count"), money(F.sum("value")).alias("excluded_arr"))
        .orderBy("snapshot_date", F.col("currency").asc_nulls_last())
    )
