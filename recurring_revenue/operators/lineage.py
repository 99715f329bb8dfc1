"""Contradictions in the commercial lineage of orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _conflicts(joined: DataFrame, record_id: str, compared: dict[str, tuple[Column, Column]]) -> DataFrame:
    """A row per record and comparison whose two values are known and differ."""
    found = [
        F.when(
            ours != linked,
            F.struct(F.lit(name).alias("conflict"), ours.alias("order_value"), linked.alias("linked_value")),
        )
        for name, (ours, linked) in compared.items()
    ]
    return (
        joined.select(F.col(record_id).alias("record_id"), F.explode(F.array(*found)).alias("c"))
        .where("c is not null")
        .select("record_id", "c.*")
    )


def lineage_conflicts(
    orders: DataFrame,
    order_lines: DataFrame,
    lines: DataFrame,
    subscriptions: DataFrame,
    contracts: DataFrame,
    opportunities: DataFrame,
) -> DataFrame:
    """Orders and order lines that name another account, contract,
    subscription or product than the records they link to.

    Values are compared as stored. A missing link, or one to an unknown
    record, is no conflict. Repeated order lines or subscription lines report
    a conflict once.
    """
    sold = lines.select(
        "subscription_line_id", F.col("product_id").alias("sold_product"), F.col("subscription_id").alias("sold_subscription")
    ).distinct()
    ordered_under = orders.select("order_id", F.col("subscription_id").alias("order_subscription"))
    of_lines = _conflicts(
        order_lines.where("subscription_line_id is not null").join(sold, "subscription_line_id").join(ordered_under, "order_id", "left"),
        "order_line_id",
        {
            "line_product": (F.col("product_id"), F.col("sold_product")),
            "line_subscription": (F.col("order_subscription"), F.col("sold_subscription")),
        },
    ).distinct()

    def linked(parent: DataFrame, key: str, prefix: str, *columns: str) -> DataFrame:
        return parent.select(key, *[F.col(c).alias(f"{prefix}_{c}") for c in columns])

    joined = (
        orders.select("order_id", "account_id", "contract_id", "subscription_id", "opportunity_id")
        .join(linked(subscriptions, "subscription_id", "subscription", "account_id", "contract_id"), "subscription_id", "left")
        .join(linked(contracts, "contract_id", "contract", "account_id"), "contract_id", "left")
        .join(linked(opportunities, "opportunity_id", "opportunity", "account_id", "contract_id"), "opportunity_id", "left")
    )
    account, contract = F.col("account_id"), F.col("contract_id")
    of_orders = _conflicts(
        joined,
        "order_id",
        {
            "subscription_account": (account, F.col("subscription_account_id")),
            "contract_account": (account, F.col("contract_account_id")),
            "opportunity_account": (account, F.col("opportunity_account_id")),
            "subscription_contract": (contract, F.col("subscription_contract_id")),
            "opportunity_contract": (contract, F.col("opportunity_contract_id")),
        },
    )
    return of_lines.unionByName(of_orders)
