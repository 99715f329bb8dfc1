"""Which won deals brought the ARR in force."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_revenue.functions.money import money

WON = "closed won"


def deal_of_line(order_lines: DataFrame, orders: DataFrame, opportunities: DataFrame) -> DataFrame:
    """The won opportunity behind each subscription line that has one:
    line_id, opportunity_id and opportunity_type.

    A line stems from the opportunities of all orders that name it. The earliest
    closed one counts, one without a close date last, then the smallest id.
    """
    won = opportunities.where(F.lower(F.trim("stage_name")) == WON)
    won = won.select("opportunity_id", "opportunity_type", "close_date")
    brought = orders.where("opportunity_id is not null").select("order_id", "opportunity_id").join(won, "opportunity_id")
    named = order_lines.where("subscription_line_id is not null").select("order_id", F.col("subscription_line_id").alias("line_id")).distinct()
    order = F.struct(F.col("close_date").isNull().alias("undated"), "close_date", "opportunity_id", "opportunity_type")
    return named.join(brought, "order_id").groupBy("line_id").agg(F.min(order).alias("deal")).select(
        "line_id", "deal.opportunity_id", "deal.opportunity_type"
    )


def arr_by_deal_type(active: DataFrame, deals: DataFrame) -> DataFrame:
    """ARR per month end and type of the deal behind it, with the number of
    different deals; lines without a deal have no type. `active` is
    active_lines, `deals` is deal_of_line.

    Lines are summed by deal first, so counting different deals needs no second
    copy of the rows.
    """
    joined = active.join(deals, active.subscription_line_id == deals.line_id, "left")
    by_deal = joined.groupBy("snapshot_date", "opportunity_type", "opportunity_id").agg(F.sum("line_arr").alias("arr"))
    typed = F.col("opportunity_type").isNotNull() & F.col("opportunity_id").isNotNull()
    return by_deal.groupBy("snapshot_date", "opportunity_type").agg(
        money(F.sum("arr")).alias("ending_arr"), F.count_if(typed).alias("deals")
    ).orderBy("snapshot_date", F.col("opportunity_type").asc_nulls_last())
