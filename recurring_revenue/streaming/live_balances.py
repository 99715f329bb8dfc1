"""Current ARR of every account, kept up to date while lines arrive.

Lines in force go into a ledger once each, whatever the order and number of
their deliveries; an account's balance is the sum of its ledger entries. Spark's
checkpoint records the files read, the line ids seen and the entries written
together, so a restart neither loses a line nor counts it twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recurring_revenue.functions.money import money, zero
from recurring_revenue.operators.valuation import valued_lines

LEDGER = "account_id string, subscription_line_id string, line_arr decimal(18,2)"


def lines_in_force(lines: DataFrame, subscriptions: DataFrame, products: DataFrame, day: dt.date) -> DataFrame:
    """Eligible lines whose own and subscription's dates include the day:
    account_id, subscription_line_id and line_arr. `lines` may be a stream."""
    valued = valued_lines(lines, subscriptions, products)
    starts = F.greatest("line_start_date", "subscription_start_date")
    ends = F.least("line_end_date", "subscription_end_date")
    dates = ["line_start_date", "subscription_start_date", "line_end_date", "subscription_end_date"]
    included = (starts <= F.lit(day)) & (ends >= F.lit(day))
    return valued.where("is_arr_eligible").dropna(subset=dates).where(included).select("account_id", "subscription_line_id", "line_arr")


def record_lines(
    lines: DataFrame, subscriptions: DataFrame, products: DataFrame, day: dt.date, ledger: str, checkpoint: str
) -> StreamingQuery:
    """Add the lines in force that a stream has delivered to the ledger and stop
    when all that is there has been read. Run again with the same checkpoint, it
    goes on where it stopped.

    Line ids that are in force are remembered for good, as a repeated delivery
    may come at any time; a cluster keeps them on disk with the RocksDB state
    store.
    """
    once = lines_in_force(lines, subscriptions, products, day).dropDuplicates(["subscription_line_id"])
    query = (
        once.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(ledger)
    )
    query.awaitTermination()
    return query


def account_balances(spark: SparkSession, ledger: str) -> DataFrame:
    """Every account with a line in force: how many it has and their exact sum."""
    entries = spark.read.schema(LEDGER).parquet(ledger)
    return entries.groupBy("account_id").agg(
        F.count("*").alias("lines_in_force"), money(F.coalesce(F.sum("line_arr"), zero())).alias("current_arr")
    )
