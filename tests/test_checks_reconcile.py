from __future__ import annotations

import datetime as dt
from decimal import Decimal

import scenario as sc
from pyspark.sql import functions as F

from recurring_revenue import schemas
from recurring_revenue.operators import reconcile as rc
from recurring_revenue.operators import snapshot as sn
from recurring_revenue.operators import valuation as va

D = dt.date
TOTALS = "snapshot_date date, ending_arr decimal(18,2)"


def clean_tables(spark):
    return {
        "accounts": sc.accounts(spark),
        "products": sc.products(spark),
        "subscriptions": sc.subscriptions(spark),
        "subscription_lines": sc.lines(spark),
        "contracts": spark.createDataFrame([], schemas.CONTRACTS),
        "opportunities": spark.createDataFrame([], schemas.OPPORTUNITIES),
        "order_headers": spark.createDataFrame([], schemas.ORDER_HEADERS),
        "order_lines": spark.createDataFrame([], schemas.ORDER_LINES),
    }


def test_reconcile_tolerance_and_issues(spark):
    actual = spark.createDataFrame(
        [(D(2025, 1, 31), Decimal("10.00")), (D(2025, 2, 28), Decimal("10.00")), (D(2025, 3, 31), Decimal("10.00")), (D(2025, 4, 30), None), (D(2025, 5, 31), Decimal("1"))],
        TOTALS,
    )
    expected = spark.createDataFrame(
        [(D(2025, 1, 31), Decimal("10.01")), (D(2025, 2, 28), Decimal("10.02")), (D(2025, 4, 30), Decimal("0.00")), (D(2025, 5, 31), Decimal("1")), (D(2025, 6, 30), Decimal("5"))],
        TOTALS,
    )
    got = {r["snapshot_date"]: r["issue"] for r in rc.reconcile(actual, expected, ["snapshot_date"], ["ending_arr"]).collect()}
    assert got == {D(2025, 2, 28): "differs", D(2025, 3, 31): "extra", D(2025, 4, 30): "differs", D(2025, 6, 30): "missing"}
    exact = {r["snapshot_date"] for r in rc.reconcile_exact(actual, expected, ["snapshot_date"], "ending_arr").collect()}
    assert exact == {D(2025, 1, 31), D(2025, 2, 28), D(2025, 3, 31), D(2025, 4, 30), D(2025, 6, 30)}


def test_labels_reconcile_with_null(spark):
    schema = "snapshot_date date, account_id string, movement_amount decimal(18,2), movement_type string"
    actual = spark.createDataFrame([(D(2025, 1, 31), "A", Decimal("1"), "new"), (D(2025, 1, 31), "B", Decimal("1"), None)], schema)
    expected = spark.createDataFrame([(D(2025, 1, 31), "A", Decimal("1"), "churn"), (D(2025, 1, 31), "B", Decimal("1"), None)], schema)
    got = rc.reconcile(actual, expected, ["snapshot_date", "account_id"], ["movement_amount"], ["movement_type"]).collect()
    assert [(r["account_id"], r["issue"]) for r in got] == [("A", "differs")]


def test_join_drift_and_audit(spark):
    v = va.valued_lines(sc.lines(spark), sc.subscriptions(spark), sc.products(spark))
    snap = sn.arr_snapshot(sn.active_lines(v, sc.WINDOW))
    assert rc.join_drift(snap, sc.accounts(spark), "account_id", "ending_arr", ("a", "b")).count() == 0
    faulty = sc.accounts(spark).where(F.col("account_id") != "A5").unionByName(sc.accounts(spark).where(F.col("account_id") == "A1"))
    drift = {r["snapshot_date"] for r in rc.join_drift(snap, faulty, "account_id", "ending_arr", ("a", "b")).collect()}
    assert drift == set(sc.EXPECTED_TOTALS)
    totals = snap.groupBy("snapshot_date").agg(F.sum("ending_arr").cast("decimal(18,2)").alias("ending_arr"))
    audit = rc.audit_latest(snap, totals).collect()[0]
    assert audit["latest_ending_arr"] == Decimal("6080.50") and audit["all_dates_sum"] == Decimal("48400.50")
    assert audit["dates_match"] and audit["amounts_match"] and audit["differs_from_sum"] and audit["applicable"]
    one_month = snap.where(F.col("snapshot_date") == D(2025, 1, 31))
    single = rc.audit_latest(one_month, totals).collect()[0]
    assert single["applicable"] is False and single["differs_from_sum"] is None and single["dates_match"] is False
    checks = {r["check_name"]: r["mismatch_count"] for r in rc.semantic_validation(snap, snap.limit(0).select(
        "snapshot_date", "account_id", F.col("ending_arr").alias("movement_amount")), sc.accounts(spark)).collect()}
    assert checks == {"join_preserves_arr": 0, "join_preserves_movements": 0, "grouped_rows_exist": 0, "latest_not_sum": 0}
