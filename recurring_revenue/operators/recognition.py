"""Recognized revenue: line values spread over service days, set against ARR."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurring_revenue.config import ReportingWindow
from recurring_revenue.functions.calendar import previous_month_end
from recurring_revenue.functions.money import divide_cents_half_away, money, zero
from recurring_revenue.operators.snapshot import calendar_bounds

DAYS_A_YEAR = 365
AMOUNTS = ["run_rate_revenue", "not_yet_started", "ended_in_month", "recognized_revenue"]


def earned(line_arr: Column, days: Column) -> Column:
    """What a line has earned after some days of service, to the cent."""
    return divide_cents_half_away((line_arr * 100).cast("decimal(38,0)") * days, F.lit(DAYS_A_YEAR))


def monthly_revenue(valued: DataFrame, window: ReportingWindow) -> DataFrame:
    """Each eligible line's revenue in each month that it serves: month_end,
    run_rate (a whole month's revenue if the line is in force at the month end,
    else NULL), revenue, and n, the number of equal lines.

    Service days lie inside the dates of both the line and its subscription; a
    missing date gives none. A month's revenue is what is earned by its last day
    less what was earned by the day before it began, so roundings never add up:
    the months of a line sum to its total. Lines alike in value and service days
    are worked out once.
    """
    bounds = calendar_bounds(window) or (window.history_start, window.history_start)
    start = F.greatest("line_start_date", "subscription_start_date")
    end = F.least("line_end_date", "subscription_end_date")
    dates = ["line_start_date", "subscription_start_date", "line_end_date", "subscription_end_date"]
    served = (
        valued.where(F.col("is_arr_eligible") & F.col("line_arr").isNotNull())
        .dropna(subset=dates)
        .groupBy(start.alias("start"), end.alias("end"), "line_arr")
        .agg(F.count("*").alias("n"))
        .where((F.col("start") <= F.col("end")) & (F.col("start") <= F.lit(bounds[1])) & (F.col("end") >= F.trunc(F.lit(bounds[0]), "MM")))
    )
    first = F.trunc(F.greatest(F.col("start"), F.lit(bounds[0])), "MM")
    last = F.trunc(F.least(F.col("end"), F.lit(bounds[1])), "MM")
    months = served.withColumn("month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    months = months.withColumn("month_end", F.last_day("month"))

    def days_by(day: Column) -> Column:
        return F.greatest(F.datediff(F.least(day, F.col("end")), F.col("start")) + 1, F.lit(0))

    month_end, value = F.col("month_end"), F.col("line_arr")
    in_force = (F.col("start") <= month_end) & (F.col("end") >= month_end)
    revenue = earned(value, days_by(month_end)) - earned(value, days_by(previous_month_end(month_end)))
    return months.select("month_end", F.when(in_force, earned(value, F.dayofmonth(month_end))).alias("run_rate"), revenue.alias("revenue"), "n")


def revenue_against_arr(revenue: DataFrame, month_ends: DataFrame) -> DataFrame:
    """Per month end: the revenue that ARR promises for a whole month
    (run_rate_revenue), less what lines in force had not started to earn
    (not_yet_started), plus what lines earned that ended before the month did
    (ended_in_month), which gives recognized_revenue. 0.00 where nothing counts."""
    n, in_force = F.col("n"), F.col("run_rate").isNotNull()
    sums = revenue.groupBy("month_end").agg(
        F.sum(n * F.col("run_rate")).alias("run_rate_revenue"),
        F.sum(F.when(in_force, n * (F.col("run_rate") - F.col("revenue")))).alias("not_yet_started"),
        F.sum(F.when(~in_force, n * F.col("revenue"))).alias("ended_in_month"),
        F.sum(n * F.col("revenue")).alias("recognized_revenue"),
    )
    months = month_ends.select(F.col("snapshot_date").alias("month_end"))
    filled = months.join(sums, "month_end", "left")
    return filled.select("month_end", *[money(F.coalesce(c, zero())).alias(c) for c in AMOUNTS]).orderBy("month_end")
