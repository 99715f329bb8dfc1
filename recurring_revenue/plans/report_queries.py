"""Report and staging queries over a folder of raw extracts.

Each function takes (spark, root) and returns a lazy DataFrame; the *_SQL
constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recurring_revenue.operators import reports as rp
from recurring_revenue.operators import staging as st
from recurring_revenue.operators import valuation as va
from recurring_revenue.plans.line_sql import PRICED_LINES
from recurring_revenue.plans.pipeline import RevenuePipeline
from recurring_revenue.schemas import STAGED_RELATIONS
from recurring_revenue.sources.raw import RawTables


def arr_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Ending ARR per month end and current customer segment."""
    p = RevenuePipeline(spark, root)
    return rp.arr_by(p.snapshot, p.account_dimension, ["segment"])


def arr_by_region_family(spark: SparkSession, root: str) -> DataFrame:
    """Ending ARR per month end, current customer region and product family."""
    p = RevenuePipeline(spark, root)
    return rp.arr_by(p.snapshot, p.account_dimension, ["region", "product_family"])


def arr_by_segment_region(spark: SparkSession, root: str) -> DataFrame:
    """Ending ARR per month end, segment and region."""
    p = RevenuePipeline(spark, root)
    return rp.arr_by(p.snapshot, p.account_dimension, ["segment", "region"])


# Levels of the board report: the total, each slice alone, and two pairs.
BOARD_LEVELS = [[], ["segment"], ["region"], ["product_family"], ["segment", "region"], ["region", "product_family"]]


def arr_at_every_level(spark: SparkSession, root: str) -> DataFrame:
    """Ending ARR per month end in total and by segment, region and family."""
    p = RevenuePipeline(spark, root)
    return rp.arr_at_levels(p.snapshot, p.account_dimension, BOARD_LEVELS)


ARR_AT_EVERY_LEVEL_SQL = f"""
with {PRICED_LINES},
balances as (
    select month_end, segment, region, product_family, cents
    from served join months on month_end between first_day and last_day
    left join accounts on accounts.account_id = served.account_id where currency = 'EUR'
)
select month_end,
       coalesce(nullif(concat_ws(', ', if(grouping(segment) = 0, 'segment', null), if(grouping(region) = 0, 'region', null),
                                 if(grouping(product_family) = 0, 'product_family', null)), ''), 'total'),
       segment, region, product_family, cast(sum(cents) / 100.0 as decimal(18, 2))
from balances group by grouping sets ((month_end), (month_end, segment), (month_end, region), (month_end, product_family),
                                      (month_end, segment, region), (month_end, region, product_family))"""


def movements_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Net ARR movement per month end and movement type."""
    return rp.movements_by_type(RevenuePipeline(spark, root).movements)


def latest_arr(spark: SparkSession, root: str) -> DataFrame:
    """Date and total Ending ARR of the newest snapshot."""
    return rp.latest_arr(RevenuePipeline(spark, root).snapshot)


def excluded_lines(spark: SparkSession, root: str) -> DataFrame:
    """Audit list of valued lines that are not ARR-eligible."""
    return va.excluded_lines(RevenuePipeline(spark, root).valued_lines)


def snapshot_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All snapshot rows in grain order."""
    return rp.snapshot_ledger(RevenuePipeline(spark, root).snapshot)


def movement_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All published movements ordered by date and account."""
    return rp.movement_ledger(RevenuePipeline(spark, root).movements)


def account_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Current-state account dimension."""
    return RevenuePipeline(spark, root).account_dimension


ACCOUNT_DIMENSION_SQL = "select account_id, account_name, segment, region from accounts"


def _staged(spark: SparkSession, root: str, relation: str) -> DataFrame:
    return st.STAGERS[relation](RawTables(spark, root).table(STAGED_RELATIONS[relation]))


def stage_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Typed projection of raw accounts."""
    return _staged(spark, root, "stg_accounts")


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    """Typed projection of raw products."""
    return _staged(spark, root, "stg_products")


def stage_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Typed projection of raw contracts."""
    return _staged(spark, root, "stg_contracts")


def stage_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Typed projection of raw opportunities."""
    return _staged(spark, root, "stg_opportunities")


def stage_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Typed projection of raw subscriptions."""
    return _staged(spark, root, "stg_subscriptions")


def stage_subscription_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed projection of raw subscription lines."""
    return _staged(spark, root, "stg_subscription_lines")


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed projection of raw order headers."""
    return _staged(spark, root, "stg_orders")


def stage_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed projection of raw order lines."""
    return _staged(spark, root, "stg_order_lines")


STAGE_ACCOUNTS_SQL = "select account_id, account_name, segment, region from accounts"
STAGE_PRODUCTS_SQL = "select product_id, product_name, product_family, charge_type, is_arr_eligible from products"
STAGE_CONTRACTS_SQL = "select contract_id, account_id, contract_status, start_date, end_date from contracts"
STAGE_OPPORTUNITIES_SQL = (
    "select opportunity_id, account_id, opportunity_type, stage_name, close_date, contract_id from opportunities"
)
STAGE_SUBSCRIPTIONS_SQL = """
select subscription_id, account_id, contract_id, original_subscription_id, renewed_from_subscription_id,
       subscription_status, start_date, end_date, currency
from subscriptions"""
STAGE_SUBSCRIPTION_LINES_SQL = """
select subscription_line_id, subscription_id, product_id, prior_subscription_line_id, amendment_action,
       line_start_date, line_end_date, billing_interval_months, quantity, list_unit_price,
       discount_percent, net_amount_per_period
from subscription_lines"""
STAGE_ORDERS_SQL = """
select order_id, account_id, contract_id, opportunity_id, subscription_id, order_type, order_status, effective_date
from order_headers"""
STAGE_ORDER_LINES_SQL = "select order_line_id, order_id, product_id, subscription_line_id, order_action from order_lines"
