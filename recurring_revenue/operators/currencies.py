"""ARR of every billing currency, converted at the rate in force on its date."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurring_revenue.config import ARR_CURRENCY, ReportingWindow
from recurring_revenue.functions.money import money
from recurring_revenue.operators.snapshot import by_month_end, folded_lines


def currency_code(c: Column) -> Column:
    """A currency as it is compared: upper case, no outer spaces."""
    return F.upper(F.trim(c))


def local_arr(lines: DataFrame, subscriptions: DataFrame, products: DataFrame, window: ReportingWindow) -> DataFrame:
    """ARR per month end and billing currency, in that currency.

    Lines are valued and dated like the snapshot; the product's flag alone
    makes a line count. Subscriptions without a currency form a group of their
    own.
    """
    terms = subscriptions.select("subscription_id", "start_date", "end_date", currency_code(F.col("currency")).alias("currency"))
    rows = by_month_end(folded_lines(lines, products, window), terms, window)
    return rows.groupBy("snapshot_date", "currency").agg(money(F.sum("value")).alias("local_arr"))


def published_rates(rates: DataFrame) -> DataFrame:
    """One rate per currency and day: rows without a value are passed over, and
    the entry with the highest id corrects earlier ones."""
    entry = F.max(F.struct("rate_id", "eur_per_unit")).alias("entry")
    known = rates.where("eur_per_unit is not null and rate_date is not null")
    return known.groupBy(currency_code(F.col("currency")).alias("currency"), "rate_date").agg(entry).select(
        "currency", "rate_date", "entry.eur_per_unit"
    )


def with_rate_in_force(balances: DataFrame, rates: DataFrame) -> DataFrame:
    """Balances with the latest rate on or before their snapshot_date, however
    old, and its rate_date; both NULL where there is none.

    Rates and balances of a currency are put in one line by date, and each
    balance takes the last rate seen, so no pair of them is ever formed.
    """
    columns = balances.columns
    dated = rates.select("currency", F.col("rate_date").alias("day"), F.struct("rate_date", "eur_per_unit").alias("rate"))
    asked = balances.select("currency", F.col("snapshot_date").alias("day"), F.struct(*columns).alias("balance"))
    so_far = Window.partitionBy("currency").orderBy("day", F.col("rate").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    line = dated.unionByName(asked, allowMissingColumns=True).withColumn("rate", F.last("rate", ignorenulls=True).over(so_far))
    return line.where("balance is not null").select("balance.*", "rate.rate_date", "rate.eur_per_unit")


def converted_arr(balances: DataFrame, rates: DataFrame, base: str = ARR_CURRENCY) -> DataFrame:
    """Balances in local_arr converted to the base currency as eur_arr, exactly
    and to the cent, halves away from zero. The base currency needs no rate; a
    balance without a rate stays, with NULL as eur_arr."""
    is_base = F.coalesce(F.col("currency") == base, F.lit(False))
    one = F.lit(Decimal(1)).cast("decimal(18,6)")
    priced = with_rate_in_force(balances, published_rates(rates)).select(
        "snapshot_date",
        "currency",
        "local_arr",
        F.when(~is_base, F.col("rate_date")).alias("rate_date"),
        F.when(is_base, one).otherwise(F.col("eur_per_unit")).alias("eur_per_unit"),
    )
    return priced.withColumn("eur_arr", money(F.round(F.col("local_arr") * F.col("eur_per_unit"), 2)))
