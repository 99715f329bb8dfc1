"""Declared schemas of the raw CRM extracts and of the two published facts.

Column order is the delivered file order. Raw and staged tables share these
types: staging only binds and casts, it never cleans.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 6)
S, D, I, B, L = StringType(), DateType(), IntegerType(), BooleanType(), LongType()


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


ACCOUNTS = _schema(("account_id", S), ("account_name", S), ("segment", S), ("region", S))

PRODUCTS = _schema(
    ("product_id", S), ("product_name", S), ("product_family", S), ("charge_type", S), ("is_arr_eligible", B)
)

CONTRACTS = _schema(
    ("contract_id", S), ("account_id", S), ("contract_status", S), ("start_date", D), ("end_date", D)
)

OPPORTUNITIES = _schema(
    ("opportunity_id", S),
    ("account_id", S),
    ("opportunity_type", S),
    ("stage_name", S),
    ("close_date", D),
    ("contract_id", S),
)

SUBSCRIPTIONS = _schema(
    ("subscription_id", S),
    ("account_id", S),
    ("contract_id", S),
    ("original_subscription_id", S),
    ("renewed_from_subscription_id", S),
    ("subscription_status", S),
    ("start_date", D),
    ("end_date", D),
    ("currency", S),
)

SUBSCRIPTION_LINES = _schema(
    ("subscription_line_id", S),
    ("subscription_id", S),
    ("product_id", S),
    ("prior_subscription_line_id", S),
    ("amendment_action", S),
    ("line_start_date", D),
    ("line_end_date", D),
    ("billing_interval_months", I),
    ("quantity", MONEY),
    ("list_unit_price", MONEY),
    ("discount_percent", MONEY),
    ("net_amount_per_period", MONEY),
)

ORDER_HEADERS = _schema(
    ("order_id", S),
    ("account_id", S),
    ("contract_id", S),
    ("opportunity_id", S),
    ("subscription_id", S),
    ("order_type", S),
    ("order_status", S),
    ("effective_date", D),
)

ORDER_LINES = _schema(
    ("order_line_id", S), ("order_id", S), ("product_id", S), ("subscription_line_id", S), ("order_action", S)
)

# Daily rates from the treasury; not part of the CRM extracts.
EXCHANGE_RATES = _schema(("rate_id", L), ("currency", S), ("rate_date", D), ("eur_per_unit", RATE))

# Raw extract name -> declared schema, in load order.
RAW_TABLES: dict[str, StructType] = {
    "accounts": ACCOUNTS,
    "products": PRODUCTS,
    "contracts": CONTRACTS,
    "opportunities": OPPORTUNITIES,
    "subscriptions": SUBSCRIPTIONS,
    "subscription_lines": SUBSCRIPTION_LINES,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
}

# Staged relation name -> raw extract it conforms.
STAGED_RELATIONS: dict[str, str] = {
    "stg_accounts": "accounts",
    "stg_products": "products",
    "stg_contracts": "contracts",
    "stg_opportunities": "opportunities",
    "stg_subscriptions": "subscriptions",
    "stg_subscription_lines": "subscription_lines",
    "stg_orders": "order_headers",
    "stg_order_lines": "order_lines",
}

# Contracts of the two published facts: names, order and types; nullability is
# not part of a contract.
ARR_SNAPSHOT_CONTRACT = _schema(
    ("snapshot_date", D), ("account_id", S), ("subscription_id", S), ("product_family", S), ("ending_arr", MONEY)
)

ARR_MOVEMENT_CONTRACT = _schema(
    ("snapshot_date", D),
    ("account_id", S),
    ("beginning_arr", MONEY),
    ("ending_arr", MONEY),
    ("movement_amount", MONEY),
    ("movement_type", S),
)

ACCOUNT_DIMENSION_CONTRACT = _schema(("account_id", S), ("account_name", S), ("segment", S), ("region", S))
