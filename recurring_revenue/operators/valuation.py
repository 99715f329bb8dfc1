"""Line valuation: attach parents, decide eligibility, annualize.

Eligibility and the annual value each have exactly one definition here; the
snapshot, the audit list and the checks all read them from these functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurring_revenue.config import ARR_CURRENCY
from recurring_revenue.functions.money import annualized, zero

ENRICHED_COLUMNS = [
    "subscription_line_id",
    "subscription_id",
    "account_id",
    "contract_id",
    "product_id",
    "product_name",
    "product_family",
    "charge_type",
    "prior_subscription_line_id",
    "amendment_action",
    "line_start_date",
    "line_end_date",
    "billing_interval_months",
    "quantity",
    "list_unit_price",
    "discount_percent",
    "net_amount_per_period",
    "subscription_status",
    "subscription_start_date",
    "subscription_end_date",
    "currency",
]

def enrich_lines(lines: DataFrame, subscriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with its subscription's and product's attributes.

    Inner joins on exact string equality, so lines of an unknown subscription
    or product drop out and repeated line rows stay repeated. The product
    catalogue is left to the planner, which broadcasts it only while its
    measured size stays under spark.sql.autoBroadcastJoinThreshold (adaptive
    execution checks again at run time) and shuffles it otherwise. The
    subscription join is a plain join on subscription_id, which adaptive
    execution splits where one agreement holds very many lines. The product
    eligibility flag rides along as product_arr_flag for line_eligibility.
    """
    subs = subscriptions.select(
        "subscription_id",
        "account_id",
        "contract_id",
        "subscription_status",
        F.col("start_date").alias("subscription_start_date"),
        F.col("end_date").alias("subscription_end_date"),
        "currency",
    )
    prods = products.select(
        "product_id", "product_name", "product_family", "charge_type", F.col("is_arr_eligible").alias("product_arr_flag")
    )
    with_subs = lines.join(subs, "subscription_id")
    joined = with_subs.join(prods, "product_id", "inner")
    return joined.select(*ENRICHED_COLUMNS, "product_arr_flag")


def eligibility(product_flag: Column, currency: Column, arr_currency: str = ARR_CURRENCY) -> Column:
    """Product flag AND currency = arr_currency, in three-valued logic.

    False wins over NULL; the currency is compared exactly, so 'eur' and
    'EUR ' are not EUR. Charge type, status and amendment play no part.
    """
    return product_flag & (currency == F.lit(arr_currency))


def with_eligibility(enriched: DataFrame, arr_currency: str = ARR_CURRENCY) -> DataFrame:
    return enriched.withColumn("is_arr_eligible", eligibility(F.col("product_arr_flag"), F.col("currency"), arr_currency))


def line_value(is_eligible: Column, net_amount: Column, billing_months: Column) -> Column:
    """Annual value of an eligible line, 0.00 otherwise (also when eligibility is NULL)."""
    return F.when(is_eligible, annualized(net_amount, billing_months)).otherwise(zero())


def annualize_lines(enriched: DataFrame, arr_currency: str = ARR_CURRENCY) -> DataFrame:
    """Valued lines: every enriched column plus is_arr_eligible and line_arr.

    Value comes from the stored net amount only and is never prorated by
    dates. An eligible line billed every 0 months fails the job.
    """
    valued = with_eligibility(enriched, arr_currency)
    return valued.withColumn(
        "line_arr", line_value(F.col("is_arr_eligible"), F.col("net_amount_per_period"), F.col("billing_interval_months"))
    ).drop("product_arr_flag")


def valued_lines(
    lines: DataFrame,
    subscriptions: DataFrame,
    products: DataFrame,
    arr_currency: str = ARR_CURRENCY,
) -> DataFrame:
    return annualize_lines(enrich_lines(lines, subscriptions, products), arr_currency)


def excluded_lines(valued: DataFrame) -> DataFrame:
    """Audit list of lines that are definitely not ARR-eligible (NULL
    eligibility is not listed), ordered by line id."""
    return (
        valued.where(F.col("is_arr_eligible") == F.lit(False))
        .select("subscription_line_id", "product_family", "charge_type", "is_arr_eligible", "line_arr")
        .orderBy(F.col("subscription_line_id").asc_nulls_last())
    )
