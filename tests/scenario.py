"""Small hand-built CRM tables for unit tests.

Six invented customers, one story each: a steady quarterly plan with a setup
fee, a half-year add-on from mid-month on, a renewal at a higher price, a
customer who leaves and comes back, one who drops an add-on before leaving,
and one who signs on the last day. Yearly values and movements below were
worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from recurring_revenue import schemas
from recurring_revenue.config import ReportingWindow

D = dt.date

WINDOW = ReportingWindow(D(2025, 1, 1), D(2025, 1, 1), D(2025, 6, 30), require_history=False)

EXPECTED_TOTALS = {
    D(2025, 1, 31): Decimal("9880.00"),  # 1800 + 780 + 2200 + 5100
    D(2025, 2, 28): Decimal("9180.00"),  # 1800 + 1500 + 780 + 5100
    D(2025, 3, 31): Decimal("8880.00"),  # 1800 + 1500 + 780 + 4800
    D(2025, 4, 30): Decimal("8940.00"),  # 1800 + 1500 + 840 + 4800
    D(2025, 5, 31): Decimal("5440.00"),  # 1800 + 1500 + 840 + 1300
    D(2025, 6, 30): Decimal("6080.50"),  # 1800 + 1500 + 840 + 1300 + 640.50
}

EXPECTED_MOVEMENTS = {
    ("A1", D(2025, 1, 31)): "new",
    ("A2", D(2025, 2, 28)): "new",
    ("A3", D(2025, 1, 31)): "new",
    ("A3", D(2025, 4, 30)): "expansion",
    ("A4", D(2025, 1, 31)): "new",
    ("A4", D(2025, 2, 28)): "churn",
    ("A4", D(2025, 5, 31)): "reactivation",
    ("A5", D(2025, 1, 31)): "new",
    ("A5", D(2025, 3, 31)): "contraction",
    ("A5", D(2025, 5, 31)): "churn",
    ("A6", D(2025, 6, 30)): "new",
}


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def accounts(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [
        ("A1", "Nordkai Logistik", "Enterprise", "Europe"),
        ("A2", "Pinar Foods", "SMB", "APAC"),
        ("A3", "Quill Press", "SMB", "Europe"),
        ("A4", "Ravensworth Clinics", "Mid-Market", "North America"),
        ("A5", "Solano Mills", "Enterprise", "LATAM"),
        ("A6", "Tamsin Energy", "Strategic", None),
    ]
    return spark.createDataFrame(rows, schemas.ACCOUNTS)


def products(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [
        ("P-SEAT", "Seats", "Platform", "recurring", True),
        ("P-ADDON", "Add-on", "Analytics", "recurring", True),
        ("P-SETUP", "Setup fee", "Platform", "one_time", False),
        ("P-SERV", "Onboarding", "Services", "services", False),
        ("P-LEGACY", "Legacy module", "Analytics", "recurring", None),
    ]
    return spark.createDataFrame(rows, schemas.PRODUCTS)


def subscription(sid, account, start, end, currency="EUR", status="active"):
    return (sid, account, f"C-{sid}", sid, None, status, start, end, currency)


def subscriptions(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [
        subscription("S1", "A1", D(2025, 1, 1), D(2025, 12, 31)),
        subscription("S2", "A2", D(2025, 2, 10), D(2025, 8, 9)),
        subscription("S3", "A3", D(2025, 1, 1), D(2025, 3, 31), status="expired"),
        subscription("S4", "A3", D(2025, 4, 1), D(2026, 3, 31)),
        subscription("S6", "A4", D(2024, 11, 15), D(2025, 2, 14), status="expired"),
        subscription("S7", "A4", D(2025, 5, 20), D(2026, 5, 19)),
        subscription("S5", "A5", D(2025, 1, 1), D(2025, 5, 15), status="cancelled"),
        subscription("S8", "A6", D(2025, 6, 30), D(2026, 6, 29)),
    ]
    return spark.createDataFrame(rows, schemas.SUBSCRIPTIONS)


def line(lid, sid, product, start, end, months, net, quantity=1, price=None, discount=0, action="new", prior=None):
    price = net if price is None else price
    return (lid, sid, product, prior, action, start, end, months, money(quantity), money(price), money(discount), money(net))


def lines(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [
        line("L1", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 3, 450),
        line("L2", "S1", "P-SETUP", D(2025, 1, 1), D(2025, 1, 1), 0, 900),
        line("L3", "S2", "P-ADDON", D(2025, 2, 10), D(2025, 8, 9), 6, 750, price=1000, discount=25),
        line("L4", "S3", "P-SEAT", D(2025, 1, 1), D(2025, 3, 31), 1, 65),
        line("L5", "S4", "P-SEAT", D(2025, 4, 1), D(2026, 3, 31), 1, 70, action="renew", prior="L4"),
        line("L6", "S6", "P-SEAT", D(2024, 11, 15), D(2025, 2, 14), 12, 2200),
        line("L7", "S7", "P-SEAT", D(2025, 5, 20), D(2026, 5, 19), 12, 1300, action="reactivate"),
        line("L8", "S5", "P-SEAT", D(2025, 1, 1), D(2025, 5, 15), 24, 9600),
        line("L9", "S5", "P-ADDON", D(2025, 1, 1), D(2025, 3, 10), 1, 25),
        line("L10", "S8", "P-SEAT", D(2025, 6, 30), D(2026, 6, 29), 12, 640.5),
    ]
    return spark.createDataFrame(rows, schemas.SUBSCRIPTION_LINES)


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    """Write the given tables as Parquet files named like the raw extracts."""
    defaults = {
        "accounts": accounts(spark),
        "products": products(spark),
        "subscriptions": subscriptions(spark),
        "subscription_lines": lines(spark),
        "contracts": spark.createDataFrame([], schemas.CONTRACTS),
        "opportunities": spark.createDataFrame([], schemas.OPPORTUNITIES),
        "order_headers": spark.createDataFrame([], schemas.ORDER_HEADERS),
        "order_lines": spark.createDataFrame([], schemas.ORDER_LINES),
    }
    defaults.update(tables)
    for name, df in defaults.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
