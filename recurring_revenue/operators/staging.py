"""Typed projections of the raw extracts and the account dimension.

Staging binds each raw column by name and casts it to its declared type. It
deliberately does not trim, fold case, filter or de-duplicate: the revenue
rules compare values exactly as delivered, and the checks report dirt rather
than hide it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recurring_revenue import schemas


def conform(raw: DataFrame, schema: StructType) -> DataFrame:
    """Declared columns in declared order, cast by name (ANSI: a value that
    cannot be cast fails the job)."""
    have = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"cannot conform: missing column(s) {', '.join(missing)}")
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def stage_accounts(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.ACCOUNTS)


def stage_products(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.PRODUCTS)


def stage_contracts(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.CONTRACTS)


def stage_opportunities(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.OPPORTUNITIES)


def stage_subscriptions(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.SUBSCRIPTIONS)


def stage_subscription_lines(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.SUBSCRIPTION_LINES)


def stage_orders(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.ORDER_HEADERS)


def stage_order_lines(raw: DataFrame) -> DataFrame:
    return conform(raw, schemas.ORDER_LINES)


STAGERS = {
    "stg_accounts": stage_accounts,
    "stg_products": stage_products,
    "stg_contracts": stage_contracts,
    "stg_opportunities": stage_opportunities,
    "stg_subscriptions": stage_subscriptions,
    "stg_subscription_lines": stage_subscription_lines,
    "stg_orders": stage_orders,
    "stg_order_lines": stage_order_lines,
}


def account_dimension(accounts: DataFrame) -> DataFrame:
    """Current-state account attributes approved for slicing.

    No history: every month is sliced by today's values. Segment and region
    are kept as stored, so variants and NULL are members of their own.
    """
    return accounts.select("account_id", "account_name", "segment", "region")
