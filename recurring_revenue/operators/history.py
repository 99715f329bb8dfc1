"""Account attributes over time, kept from successive extracts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurring_revenue.functions.money import money
from recurring_revenue.operators.reports import ACCOUNT_ATTRIBUTES


def account_history(extracts: Mapping[dt.date, DataFrame]) -> DataFrame:
    """One version per account and span without a change of its attributes,
    from the extracts by their dates.

    valid_from is the date of the first extract that shows the version,
    valid_to the day before the next one, or NULL for the current version. An
    account that a later extract lacks keeps its last version. Each account
    has one row per extract, so no window grows with the data.
    """
    seen = None
    for day, accounts in sorted(extracts.items()):
        dated = accounts.select("account_id", *ACCOUNT_ATTRIBUTES, F.lit(day).alias("valid_from"))
        seen = dated if seen is None else seen.unionByName(dated)
    if seen is None:
        raise ValueError("an account history needs at least one extract")
    by_date = Window.partitionBy("account_id").orderBy("valid_from")
    attributes = F.struct(*ACCOUNT_ATTRIBUTES)
    versions = seen.withColumn("_before", F.lag(attributes).over(by_date)).where(~F.col("_before").eqNullSafe(attributes))
    return versions.drop("_before").withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_date), 1))


def arr_by_attribute_in_force(snapshot: DataFrame, history: DataFrame, attribute: str) -> DataFrame:
    """Ending ARR per month end and account attribute, each balance under the
    value in force on its date. Balances of accounts without a version on that
    date drop out; NULL is a value of its own."""
    balances = snapshot.groupBy("snapshot_date", "account_id").agg(F.sum("ending_arr").alias("ending_arr"))
    in_force = (F.col("snapshot_date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("snapshot_date") <= F.col("valid_to"))
    )
    return (
        balances.join(history.select("account_id", attribute, "valid_from", "valid_to"), "account_id")
        .where(in_force)
        .groupBy("snapshot_date", attribute)
        .agg(money(F.sum("ending_arr")).alias("ending_arr"))
        .orderBy("snapshot_date", F.col(attribute).asc_nulls_last())
    )
