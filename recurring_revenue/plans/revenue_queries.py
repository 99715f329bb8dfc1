"""Valuation, snapshot and movement queries over a folder of raw extracts.

Each function takes (spark, root), reads the extracts under root with the
production window and returns a DataFrame with the documented columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurring_revenue.functions.money import money
from recurring_revenue.operators import activity as ac
from recurring_revenue.operators import churn as ch
from recurring_revenue.operators import currencies as fx
from recurring_revenue.operators import deals as dl
from recurring_revenue.operators import movements as mv
from recurring_revenue.operators import recognition as rr
from recurring_revenue.operators import renewals as rn
from recurring_revenue.operators import reports as rp
from recurring_revenue.operators import snapshot as sn
from recurring_revenue.plans.line_sql import PRICED_LINES
from recurring_revenue.plans.pipeline import RevenuePipeline
from recurring_revenue.sources.publish import MartStore, materialize, shared_dir


def enrich_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines with their subscription's and product's attributes; lines of an
    unknown subscription or product drop out."""
    return RevenuePipeline(spark, root).enriched_lines.drop("product_arr_flag")


def line_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Per enriched line: does it count toward ARR (flag and EUR, three-valued)."""
    return RevenuePipeline(spark, root).valued_lines.select(
        "subscription_line_id", "subscription_id", "product_id", "currency", "is_arr_eligible"
    )


ANNUALIZED_COLUMNS = [
    "subscription_line_id",
    "subscription_id",
    "account_id",
    "product_id",
    "product_family",
    "billing_interval_months",
    "net_amount_per_period",
    "is_arr_eligible",
    "line_arr",
]


def annualize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Annual recurring value of every enriched line; zero unless eligible."""
    return RevenuePipeline(spark, root).valued_lines.select(*ANNUALIZED_COLUMNS)


def active_lines(spark: SparkSession, root: str) -> DataFrame:
    """Eligible lines paired with each month end they cover."""
    return RevenuePipeline(spark, root).active_lines


def arr_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The certified month-end Ending ARR snapshot."""
    return RevenuePipeline(spark, root).snapshot


def arr_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Total Ending ARR per month end, in date order."""
    return rp.arr_over_time(RevenuePipeline(spark, root).snapshot)


def arr_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rolled up to account and month end."""
    return RevenuePipeline(spark, root).arr_by_account


def day_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day of the production window."""
    return RevenuePipeline(spark, root).day_spine


def month_ends(spark: SparkSession, root: str) -> DataFrame:
    """The calendar's month ends."""
    return RevenuePipeline(spark, root).month_ends


def account_month_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every account row of the dimension at every month end."""
    p = RevenuePipeline(spark, root)
    return mv.account_month_grid(p.account_dimension, p.window)


def dense_balances(spark: SparkSession, root: str) -> DataFrame:
    """Every dimension account's balance at every month end, zero-filled."""
    return RevenuePipeline(spark, root).dense_balances


def opening_balance(spark: SparkSession, root: str) -> DataFrame:
    """Dense balances with the previous month end's balance."""
    return mv.with_opening_balance(RevenuePipeline(spark, root).dense_balances)


def prior_peak(spark: SparkSession, root: str) -> DataFrame:
    """Dense balances with the highest balance at any earlier month end."""
    return mv.with_prior_peak(RevenuePipeline(spark, root).dense_balances)


def classify_movements(spark: SparkSession, root: str) -> DataFrame:
    """Signed change and label of every dense balance, no_change included."""
    return mv.classify_movements(RevenuePipeline(spark, root).dense_balances)


def arr_movements(spark: SparkSession, root: str) -> DataFrame:
    """The published ARR movement fact."""
    return RevenuePipeline(spark, root).movements


def arr_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ARR bridge from opening to closing balance."""
    p = RevenuePipeline(spark, root)
    return mv.arr_bridge(p.snapshot, p.account_dimension, p.window, p.month_end_frame)


def entity_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row with its one entity key."""
    snap = RevenuePipeline(spark, root).snapshot
    return rp.with_entity_key(
        snap, ["snapshot_date", "account_id", "subscription_id", "product_family"], "arr_snapshot_key"
    )


def arr_retention(spark: SparkSession, root: str) -> DataFrame:
    """Yearly net and gross ARR retention of the accounts holding ARR at the
    start of each reported year."""
    p = RevenuePipeline(spark, root)
    return mv.arr_retention(p.arr_by_account, p.account_dimension, p.window)


def excluded_currency_arr(spark: SparkSession, root: str) -> DataFrame:
    """ARR of flagged products left out by the currency rule, per month end and currency."""
    p = RevenuePipeline(spark, root)
    return sn.excluded_currency_arr(p.enriched_lines, p.window, p.currency)


def arr_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """ARR of each starting cohort of dimension accounts, month by month."""
    p = RevenuePipeline(spark, root)
    return mv.arr_cohorts(p.arr_by_account, p.account_dimension)


def movement_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every published movement with its one entity key."""
    return rp.with_entity_key(RevenuePipeline(spark, root).movements, ["snapshot_date", "account_id"], "arr_movement_key")


def movement_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The product families behind each published movement. Movements and
    drivers derive from family balances, which are computed once."""
    p = RevenuePipeline(spark, root)
    family = ["snapshot_date", "account_id", "product_family"]
    balances = materialize(p.snapshot.groupBy(*family).agg(money(F.sum("ending_arr")).alias("ending_arr")))
    return mv.movement_drivers(balances, mv.arr_movements(balances, p.account_dimension, p.window))


def renewal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Expired, lapsed and renewed ARR per month."""
    p = RevenuePipeline(spark, root)
    terms = rn.arr_at_term_bounds(p.subscription_lines, p.subscriptions, p.products, p.currency)
    return rn.renewal_outcomes(terms, p.month_end_frame, p.window)


def definition_impact(spark: SparkSession, root: str) -> DataFrame:
    """Certified ARR beside a proposed definition that counts a repeated line
    once and accepts the currency in any case and with blanks around it."""
    p = RevenuePipeline(spark, root)
    return rp.definition_impact(p.snapshot, p.proposed_snapshot(), p.month_end_frame)


def multi_currency_arr(spark: SparkSession, root: str) -> DataFrame:
    """ARR of every billing currency in euros, at the rate in force on each
    month end."""
    p = RevenuePipeline(spark, root)
    balances = fx.local_arr(p.subscription_lines, p.subscriptions, p.products, p.window)
    return fx.converted_arr(balances, p.raw.exchange_rates).orderBy("snapshot_date", F.col("currency").asc_nulls_last())


def recognized_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue recognized per month, and why it differs from the ARR run rate."""
    p = RevenuePipeline(spark, root)
    return rr.revenue_against_arr(rr.monthly_revenue(p.valued_lines, p.window), p.month_end_frame)


def renewal_chains(spark: SparkSession, root: str) -> DataFrame:
    """Every subscription's first term, position and state of its chain."""
    return rn.renewal_chains(RevenuePipeline(spark, root).subscriptions)


def arr_by_deal_type(spark: SparkSession, root: str) -> DataFrame:
    """ARR in force by the type of the won deal that brought it."""
    p = RevenuePipeline(spark, root)
    return dl.arr_by_deal_type(p.active_lines, dl.deal_of_line(p.raw.order_lines, p.raw.order_headers, p.raw.opportunities))


def active_accounts_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Different accounts of each product family in any span of reported
    months, answered from one stored sketch a month and family."""
    p = RevenuePipeline(spark, root)
    store = MartStore(spark, f"{shared_dir(spark)}/recurring_revenue/account_sketches")
    build_id = store.write({"account_sketches": ac.monthly_account_sketches(p.snapshot).coalesce(1)})
    reported = [d for d in p.window.month_end_dates() if d >= p.window.reporting_start]
    sketches = store.read("account_sketches", build_id).where(F.col("snapshot_date").isin(reported))
    return ac.active_accounts(sketches, reported)


# Accounts are scored a year before the extracts' as-of date, so that each score
# stands beside what happened, by a model of the year before.
LEARN_ON, SCORE_ON = dt.date(2024, 10, 31), dt.date(2025, 10, 31)


def churn_risk(spark: SparkSession, root: str) -> DataFrame:
    """Every paying account's risk of losing all its ARR within a year."""
    p = RevenuePipeline(spark, root)
    counted = p.subscriptions.where(F.col("currency") == p.currency)
    folded = sn.folded_lines(p.subscription_lines, p.products, p.window)
    days = [LEARN_ON, SCORE_ON]
    judged = ch.described(ch.judged_balances(folded, counted, days), ch.judged_terms(p.subscriptions, days))
    return ch.churn_risk(materialize(judged), *days)


# The same results in DuckDB SQL over the raw tables.

MULTI_CURRENCY_ARR_SQL = f"""
with {PRICED_LINES},
balances as (
    select month_end, upper(trim(currency)) as code, cast(sum(cents) as decimal(36, 0)) as cents
    from served join months on month_end between first_day and last_day group by all
),
rates as (
    select upper(trim(currency)) as code, rate_date, arg_max(eur_per_unit, rate_id) as rate
    from exchange_rates where eur_per_unit is not null group by all
),
priced_balances as (
    select b.*, r.rate_date, if(b.code = 'EUR', cast(1 as decimal(18, 6)), r.rate) as rate
    from balances b left join rates r on r.code = b.code and b.code <> 'EUR'
        and r.rate_date = (select max(rate_date) from rates x where x.code = b.code and x.rate_date <= b.month_end)
)
select month_end as snapshot_date, code as currency, cast(cents / 100.0 as decimal(18, 2)) as local_arr, rate_date, rate as eur_per_unit,
       cast(sign(cents) * ((2 * abs(cast(cents as hugeint)) * cast(rate * 1000000 as hugeint) + 1000000) // 2000000) / 100.0
           as decimal(18, 2)) as eur_arr
from priced_balances"""

RECOGNIZED_REVENUE_SQL = f"""
with {PRICED_LINES},
days as (
    select month_end, cents, month_end between first_day and last_day as in_force, day(month_end) as whole,
           greatest(0, least(month_end, last_day) - first_day + 1) as until,
           greatest(0, least(month_start - 1, last_day) - first_day + 1) as before
    from served join months on first_day <= month_end and last_day >= month_start
    where currency = 'EUR' and first_day <= last_day and cents is not null
),
earned as (
    select month_end, in_force, sign(cents) * ((2 * abs(cents) * whole + 365) // 730) as whole,
           sign(cents) * ((2 * abs(cents) * until + 365) // 730 - (2 * abs(cents) * before + 365) // 730) as revenue
    from days
)
select m.month_end,
       cast(coalesce(sum(whole) filter (in_force), 0) / 100.0 as decimal(18, 2)) as run_rate_revenue,
       cast(coalesce(sum(whole - revenue) filter (in_force), 0) / 100.0 as decimal(18, 2)) as not_yet_started,
       cast(coalesce(sum(revenue) filter (not in_force), 0) / 100.0 as decimal(18, 2)) as ended_in_month,
       cast(coalesce(sum(revenue), 0) / 100.0 as decimal(18, 2)) as recognized_revenue
from months m left join earned e on e.month_end = m.month_end group by 1"""

RENEWAL_CHAINS_SQL = """
with recursive chain as (
    select s.subscription_id, s.subscription_id as first_id, 1 as term_number,
           if(s.renewed_from_subscription_id is null, 'complete', 'unknown_predecessor') as status
    from subscriptions s left join subscriptions p on p.subscription_id = s.renewed_from_subscription_id
    where p.subscription_id is null
    union all
    select s.subscription_id, c.first_id, c.term_number + 1, c.status
    from subscriptions s join chain c on s.renewed_from_subscription_id = c.subscription_id
)
select s.subscription_id, c.first_id, cast(c.term_number as bigint), coalesce(c.status, 'cycle'), s.original_subscription_id = c.first_id
from subscriptions s left join chain c on c.subscription_id = s.subscription_id"""

ARR_BY_DEAL_TYPE_SQL = f"""
with {PRICED_LINES},
deals as (
    select ol.subscription_line_id as line_id, o.opportunity_id, o.opportunity_type,
           row_number() over (partition by ol.subscription_line_id order by o.close_date nulls last, o.opportunity_id) as place
    from order_lines ol join order_headers h on h.order_id = ol.order_id
    join opportunities o on o.opportunity_id = h.opportunity_id
    where lower(trim(o.stage_name)) = 'closed won'
)
select month_end, opportunity_type, cast(sum(cents) / 100.0 as decimal(18, 2)), count(distinct opportunity_id)
from served join months on month_end between first_day and last_day
left join deals on line_id = subscription_line_id and place = 1
where currency = 'EUR' group by 1, 2"""
