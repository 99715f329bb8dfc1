from __future__ import annotations

import datetime as dt
from decimal import Decimal

import scenario as sc

from recurring_revenue import schemas
from recurring_revenue.streaming.live_balances import account_balances, record_lines

D = dt.date


def test_live_balances_count_each_line_once_across_restarts(spark, scratch):
    subs = [sc.subscription("S1", "A1", D(2025, 1, 1), D(2025, 12, 31)), sc.subscription("S2", "A2", D(2025, 1, 1), D(2025, 12, 31))]
    one = sc.line("L1", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 12, 100)
    two = sc.line("L2", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 12, -30)
    unpriced = sc.line("L3", "S2", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 12, None, price=1)
    ended = sc.line("L4", "S2", "P-SEAT", D(2025, 1, 1), D(2025, 3, 31), 12, 7)
    for i, batch in enumerate([[one, one], [unpriced, two, one], [ended, two]]):
        spark.createDataFrame(batch, schemas.SUBSCRIPTION_LINES).write.parquet(f"{scratch}/lines/part{i}")
        arriving = spark.readStream.schema(schemas.SUBSCRIPTION_LINES).parquet(f"{scratch}/lines/*")
        record_lines(
            arriving, sc.subscriptions(spark, subs), sc.products(spark), D(2025, 6, 30), f"{scratch}/ledger", f"{scratch}/ledger-chk"
        )
    got = {tuple(r) for r in account_balances(spark, f"{scratch}/ledger").collect()}
    assert got == {("A1", 2, Decimal("70.00")), ("A2", 1, Decimal("0.00"))}
