"""Account balances over time and their classified monthly movements.

Two forms compute the same movements:

* dense: every dimension account at every month end, zero-filled, then
  windows. Its size is accounts x months whatever the activity, so it backs
  the dense reporting queries and serves as the reference in tests.
* sparse (arr_movements, arr_bridge): a balance can only change in a month
  that has a balance or in the month right after one. Each account-month
  balance therefore emits itself plus a zero row for the next month end, and
  the windows run over those rows only. Work follows activity, not the grid.

Every window is partitioned by account_id after the balances are rolled up to
one row per account and month, so a window partition never holds more rows
than the calendar has months, however large an account is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurring_revenue.config import ReportingWindow
from recurring_revenue.functions.calendar import next_month_end, previous_month_end
from recurring_revenue.functions.money import money, ratio, zero
from recurring_revenue.functions.partitions import spread

MOVEMENT_COLUMNS = ["snapshot_date", "account_id", "beginning_arr", "ending_arr", "movement_amount", "movement_type"]

# Label of classified rows that are not published.
NO_CHANGE = "no_change"


def _month_end_array(window: ReportingWindow) -> Column:
    return F.array(*[F.lit(d) for d in window.month_end_dates()])


def account_month_grid(accounts: DataFrame, window: ReportingWindow) -> DataFrame:
    """Every account row of the dimension at every month end of the calendar.

    Generated per account row from the calendar's month ends (a bounded
    literal list), so no join is needed.
    """
    return accounts.select(F.explode(_month_end_array(window)).alias("snapshot_date"), "account_id")


def arr_by_account(snapshot: DataFrame) -> DataFrame:
    """Snapshot rolled up to account and month end (NULL only if all NULL)."""
    return snapshot.groupBy("snapshot_date", "account_id").agg(money(F.sum("ending_arr")).alias("ending_arr"))


def dimension_account_ids(accounts: DataFrame) -> DataFrame:
    """The set of account ids of the dimension; a repeated id counts once."""
    return accounts.select("account_id").distinct()


def of_dimension(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balances of dimension accounts, dealt out by account for the windows.

    An inner join with the set of ids, as the optimizer would move a semi join
    to before the balances are summed, where there are many more rows. Accounts
    are counted at once, to set the number of tasks; both sides are dealt out
    alike, as Spark else takes the number of the side that it shuffled first.
    """
    n = accounts.count()
    ids = dimension_account_ids(spread(accounts.select("account_id"), "account_id", keys=n))
    return spread(balances, "account_id", keys=n).join(ids, "account_id")


def dense_balances(accounts: DataFrame, balances: DataFrame, window: ReportingWindow) -> DataFrame:
    """Balance of every dimension account at every month end, 0.00 where the
    account has no balance (or only a NULL one). Accounts missing from the
    dimension get no rows.

    Each account's balances are gathered first, at most one per month end, and
    spread over the calendar after the join, so account-months are shuffled
    once and later windows by account find them in place.
    """
    held = balances.groupBy("account_id").agg(
        F.map_from_entries(F.collect_list(F.struct("snapshot_date", "ending_arr"))).alias("held")
    )
    joined = dimension_account_ids(accounts).join(held, "account_id", "left")
    months = joined.select("account_id", "held", F.explode(_month_end_array(window)).alias("snapshot_date"))
    return months.select(
        "snapshot_date", "account_id", money(F.coalesce(F.try_element_at("held", F.col("snapshot_date")), zero())).alias("ending_arr")
    )


def _by_month(partition: str = "account_id") -> Window:
    return Window.partitionBy(partition).orderBy("snapshot_date")


def with_opening_balance(dense: DataFrame) -> DataFrame:
    """Add beginning_arr: the account's balance at the previous month end of
    the dense calendar, 0.00 in the first month."""
    return dense.withColumn(
        "beginning_arr", money(F.coalesce(F.lag("ending_arr").over(_by_month()), zero()))
    ).select("snapshot_date", "account_id", "beginning_arr", "ending_arr")


def with_prior_peak(dense: DataFrame) -> DataFrame:
    """Add historical_max_arr: the highest balance at any earlier month end,
    the current month excluded; 0.00 when there is none."""
    earlier = _by_month().rowsBetween(Window.unboundedPreceding, -1)
    return dense.withColumn("historical_max_arr", money(F.coalesce(F.max("ending_arr").over(earlier), zero()))).select(
        "snapshot_date", "account_id", "ending_arr", "historical_max_arr"
    )


def movement_type(beginning: Column, ending: Column, prior_peak_positive: Column) -> Column:
    """Label of a monthly change; the first matching rule wins. A change to
    or from a negative balance is therefore expansion or contraction."""
    opens_empty = beginning == 0
    return (
        F.when(opens_empty & (ending > 0) & prior_peak_positive, F.lit("reactivation"))
        .when(opens_empty & (ending > 0), F.lit("new"))
        .when((beginning > 0) & (ending == 0), F.lit("churn"))
        .when(ending > beginning, F.lit("expansion"))
        .when(ending < beginning, F.lit("contraction"))
        .otherwise(F.lit(NO_CHANGE))
    )


def classify_movements(dense: DataFrame) -> DataFrame:
    """Signed change and label of every dense account balance, no_change
    included. Opening balance and prior peak share one window partitioning,
    so the plan has one exchange and one sort for both."""
    w = _by_month()
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    beginning = money(F.coalesce(F.lag("ending_arr").over(w), zero()))
    peak = F.coalesce(F.max("ending_arr").over(earlier), zero())
    history = dense.select(
        "snapshot_date", "account_id", beginning.alias("beginning_arr"), "ending_arr", peak.alias("historical_max_arr")
    )
    return history.select(
        "snapshot_date",
        "account_id",
        "beginning_arr",
        "ending_arr",
        money(F.col("ending_arr") - F.col("beginning_arr")).alias("movement_amount"),
        movement_type(F.col("beginning_arr"), F.col("ending_arr"), F.col("historical_max_arr") > 0).alias("movement_type"),
    )


def sparse_history(balances: DataFrame, accounts: DataFrame, window: ReportingWindow) -> DataFrame:
    """Classified changes of dimension accounts, only where a change can occur.

    balances is arr_by_account. Rows: every account-month with a balance and
    the month end after it (zero), summed per account and month, then
    windows. beginning_arr is the previous row's balance only when that row
    is the previous calendar month; otherwise the account held nothing then.
    No row is added past the calendar's last month end.
    """
    ends = window.month_end_dates()
    last = ends[-1] if ends else window.history_start
    in_dimension = of_dimension(balances, accounts)
    amount = F.coalesce(F.col("ending_arr"), zero())
    entries = in_dimension.select(
        "account_id",
        F.explode(
            F.array(
                F.struct(F.col("snapshot_date").alias("d"), amount.alias("v")),
                F.struct(next_month_end(F.col("snapshot_date")).alias("d"), zero().alias("v")),
            )
        ).alias("e"),
    ).where(F.col("e.d") <= F.lit(last))
    per_month = entries.groupBy("account_id", F.col("e.d").alias("snapshot_date")).agg(
        money(F.sum("e.v")).alias("ending_arr")
    )
    w = _by_month()
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    prev_is_last_month = F.lag("snapshot_date").over(w) == previous_month_end(F.col("snapshot_date"))
    beginning = money(F.when(prev_is_last_month, F.lag("ending_arr").over(w)).otherwise(zero()))
    peak_positive = F.coalesce(F.max("ending_arr").over(earlier) > 0, F.lit(False))
    history = per_month.select(
        "snapshot_date",
        "account_id",
        beginning.alias("beginning_arr"),
        "ending_arr",
        peak_positive.alias("had_positive_balance"),
    )
    return history.select(
        "snapshot_date",
        "account_id",
        "beginning_arr",
        "ending_arr",
        money(F.col("ending_arr") - F.col("beginning_arr")).alias("movement_amount"),
        movement_type(F.col("beginning_arr"), F.col("ending_arr"), F.col("had_positive_balance")).alias("movement_type"),
    )


def publishable(classified: DataFrame, window: ReportingWindow) -> DataFrame:
    """Keep real changes from the reporting start on. The cut comes after the
    windows, or customers active before the start would look new."""
    return classified.where(
        (F.col("movement_type") != F.lit(NO_CHANGE)) & (F.col("snapshot_date") >= F.lit(window.reporting_start))
    ).select(*MOVEMENT_COLUMNS)


def arr_movements(snapshot: DataFrame, accounts: DataFrame, window: ReportingWindow) -> DataFrame:
    """The published movement fact: each dimension account's net monthly
    change from the reporting start on, labelled new, expansion,
    contraction, churn or reactivation. Refuses a window whose history does
    not start before reporting."""
    window.validate()
    return publishable(sparse_history(arr_by_account(snapshot), accounts, window), window)


def movement_drivers(balances: DataFrame, movements: DataFrame) -> DataFrame:
    """The product families behind each published movement.

    balances holds ending_arr per account, month end and product family. Every
    balance adds itself to its own month and takes itself off the next one;
    what remains per family is its change, without a window or a self-join. A
    family may shrink within an expansion.
    """
    amount = F.coalesce(F.col("ending_arr"), zero())
    steps = F.array(
        F.struct(F.col("snapshot_date").alias("d"), amount.alias("v")),
        F.struct(next_month_end(F.col("snapshot_date")).alias("d"), (-amount).alias("v")),
    )
    changes = (
        balances.select("account_id", "product_family", F.explode(steps).alias("s"))
        .groupBy(F.col("s.d").alias("snapshot_date"), "account_id", "product_family")
        .agg(money(F.sum("s.v")).alias("change_amount"))
        .where("change_amount != 0")
    )
    labels = movements.select("snapshot_date", "account_id", "movement_type")
    return changes.join(labels, ["snapshot_date", "account_id"]).select(
        "snapshot_date", "account_id", "product_family", "movement_type", "change_amount"
    )


def arr_movements_dense(snapshot: DataFrame, accounts: DataFrame, window: ReportingWindow) -> DataFrame:
    """The same fact computed over the full zero-filled grid."""
    window.validate()
    dense = dense_balances(accounts, arr_by_account(snapshot), window)
    return publishable(classify_movements(dense), window)


BRIDGE_COLUMNS = [
    "snapshot_date",
    "opening_arr",
    "new_arr",
    "expansion_arr",
    "contraction_arr",
    "churn_arr",
    "reactivation_arr",
    "closing_arr",
]


def arr_bridge(snapshot: DataFrame, accounts: DataFrame, window: ReportingWindow, month_ends: DataFrame) -> DataFrame:
    """Monthly ARR bridge over dimension accounts, one row per reported month
    end: opening balance, the five movement amounts and closing balance.

    Sums of the sparse history: every account with a balance last month has
    a row this month, so opening equals the sum of beginning balances and
    closing the sum of ending balances. Months without any activity still
    get a row of zeros from the calendar.
    """
    window.validate()
    history = sparse_history(arr_by_account(snapshot), accounts, window)

    def amount_of(label: str) -> Column:
        return F.sum(F.when(F.col("movement_type") == label, F.col("movement_amount")))

    sums = history.groupBy("snapshot_date").agg(
        F.sum("beginning_arr").alias("opening_arr"),
        *[amount_of(t).alias(f"{t}_arr") for t in ["new", "expansion", "contraction", "churn", "reactivation"]],
        F.sum("ending_arr").alias("closing_arr"),
    )
    months = month_ends.where(F.col("snapshot_date") >= F.lit(window.reporting_start))
    bridged = months.join(sums, "snapshot_date", "left")
    return bridged.select(
        "snapshot_date", *[money(F.coalesce(F.col(c), zero())).alias(c) for c in BRIDGE_COLUMNS[1:]]
    ).orderBy("snapshot_date")


RETENTION_COLUMNS = [
    "year_start",
    "opening_date",
    "closing_date",
    "cohort_accounts",
    "opening_arr",
    "retained_arr",
    "ending_arr",
    "gross_retention",
    "net_retention",
]


def retention_years(window: ReportingWindow) -> list[tuple[dt.date, dt.date, dt.date]]:
    """(year_start, opening_date, closing_date) for every reported calendar
    year: the year's last month end in the calendar, and the previous year's."""
    closing: dict[int, dt.date] = {}
    for d in window.month_end_dates():
        closing[d.year] = d
    return [
        (dt.date(y, 1, 1), closing[y - 1], closing[y])
        for y in sorted(closing)
        if y >= window.reporting_start.year and (y - 1) in closing
    ]


def arr_retention(balances: DataFrame, accounts: DataFrame, window: ReportingWindow) -> DataFrame:
    """Yearly ARR retention of the accounts holding ARR when each year opens.

    balances is arr_by_account. For each reported calendar year the cohort is
    the dimension accounts with a positive balance at the previous year's
    closing month end. opening_arr is their balance then, ending_arr their
    balance at this year's closing month end (zero if none), retained_arr the
    sum of each account's ending balance capped at its opening balance and
    floored at zero. net_retention = ending / opening and gross_retention =
    retained / opening, exact to four decimals. Only balances at the few
    year-end dates are read, so the work is one pass over the account
    balances, filtered at the source.
    """
    window.validate()
    years = retention_years(window)
    pairs = balances.sparkSession.createDataFrame(years, "year_start date, opening_date date, closing_date date")
    day, arr = F.col("snapshot_date"), F.coalesce(F.col("ending_arr"), zero())
    # A balance at a year's end closes that year and opens the next.
    roles = F.array(
        F.struct(F.trunc(day, "year").alias("year_start"), F.lit(None).cast("decimal(18,2)").alias("opening"), arr.alias("closing")),
        F.struct(
            F.add_months(F.trunc(day, "year"), 12).alias("year_start"), arr.alias("opening"), F.lit(None).cast("decimal(18,2)").alias("closing")
        ),
    )
    cohort = (
        balances.where(day.isin(sorted({d for _, o, c in years for d in (o, c)})))
        .join(dimension_account_ids(accounts), "account_id", "left_semi")
        .select("account_id", F.explode(roles).alias("r"))
        .groupBy("account_id", "r.year_start")
        .agg(F.sum("r.opening").alias("opening"), F.coalesce(F.sum("r.closing"), zero()).alias("closing"))
        .where("opening > 0")
    )
    retained = F.least(F.greatest(F.col("closing"), zero()), F.col("opening"))
    per_year = cohort.groupBy("year_start").agg(
        F.count(F.lit(1)).alias("cohort_accounts"),
        F.sum("opening").alias("opening_arr"),
        F.sum(retained).alias("retained_arr"),
        F.sum("closing").alias("ending_arr"),
    )
    out = pairs.join(per_year, "year_start", "left").select(
        "year_start",
        "opening_date",
        "closing_date",
        F.coalesce(F.col("cohort_accounts"), F.lit(0).cast("bigint")).alias("cohort_accounts"),
        *[money(F.coalesce(F.col(c), zero())).alias(c) for c in ("opening_arr", "retained_arr", "ending_arr")],
    )
    return out.select(
        *RETENTION_COLUMNS[:7],
        ratio(F.col("retained_arr"), F.col("opening_arr")).alias("gross_retention"),
        ratio(F.col("ending_arr"), F.col("opening_arr")).alias("net_retention"),
    ).orderBy("year_start")


def arr_cohorts(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """ARR by starting cohort: each dimension account joins the cohort of the
    first month end at which its balance is positive.

    One row per (cohort_month, snapshot_date) from the cohort month on where
    some cohort account has a balance row: months_since_start (whole months),
    cohort_accounts (size of the cohort), active_accounts (cohort accounts
    with a positive balance that month) and ending_arr (their summed
    balances). balances is arr_by_account; per account it holds at most one
    row per month, so the window by account stays within the calendar.
    """
    bal = of_dimension(balances, accounts).select(
        "snapshot_date", "account_id", F.coalesce(F.col("ending_arr"), zero()).alias("arr")
    )
    start = F.min(F.when(F.col("arr") > 0, F.col("snapshot_date"))).over(Window.partitionBy("account_id"))
    rows = bal.withColumn("cohort_month", start).where(F.col("snapshot_date") >= F.col("cohort_month"))
    per_month = rows.groupBy("cohort_month", "snapshot_date").agg(
        F.count_if(F.col("arr") > 0).alias("active_accounts"), money(F.sum("arr")).alias("ending_arr")
    )
    # In its first month every account of a cohort is active.
    size = F.max(F.when(F.col("snapshot_date") == F.col("cohort_month"), F.col("active_accounts"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        per_month.withColumn("cohort_accounts", size)
        .select(
            "cohort_month",
            "snapshot_date",
            F.months_between("snapshot_date", "cohort_month").cast("int").alias("months_since_start"),
            "cohort_accounts",
            "active_accounts",
            "ending_arr",
        )
        .orderBy("cohort_month", "snapshot_date")
    )
