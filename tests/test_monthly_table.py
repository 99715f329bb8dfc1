"""Tables whose months are replaced one by one."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from recurring_revenue.schemas import ARR_SNAPSHOT_CONTRACT
from recurring_revenue.sources.months import MonthlyTable

JAN, FEB, MAR = dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31)


@pytest.fixture()
def table(spark, scratch):
    return MonthlyTable(spark, f"{scratch}/balances", ARR_SNAPSHOT_CONTRACT)


def balances(spark, *rows):
    return spark.createDataFrame([(d, a, "S", "Platform", Decimal(v)) for d, a, v in rows], ARR_SNAPSHOT_CONTRACT)


def content(table, version=None):
    return sorted((r["snapshot_date"], r["account_id"], int(r["ending_arr"])) for r in table.read(version).collect())


def test_only_named_months_are_replaced(spark, table):
    first = table.publish(balances(spark, (JAN, "A", 1), (FEB, "A", 2), (MAR, "A", 3)), [JAN, FEB, MAR])
    folders = {r["month_end"]: r["folder"] for r in table.months().collect()}
    files = {name: os.stat(f"{folders[JAN]}/{name}").st_mtime_ns for name in os.listdir(folders[JAN])}
    second = table.publish(balances(spark, (FEB, "B", 20)), [FEB, MAR])
    assert content(table) == [(JAN, "A", 1), (FEB, "B", 20)]
    assert content(table, first) == [(JAN, "A", 1), (FEB, "A", 2), (MAR, "A", 3)]
    assert {r["month_end"]: r["written_by"] for r in table.months().collect()} == {JAN: first, FEB: second, MAR: second}
    assert files == {name: os.stat(f"{folders[JAN]}/{name}").st_mtime_ns for name in os.listdir(folders[JAN])}


def test_a_stopped_run_changes_nothing_and_can_be_repeated(spark, table):
    base = table.publish(balances(spark, (JAN, "A", 1), (FEB, "A", 2)), [JAN, FEB])
    with pytest.raises(Exception, match="outside the months"):
        table.publish(balances(spark, (FEB, "B", 5), (JAN, "B", 5)), [FEB], base=base)
    assert content(table) == [(JAN, "A", 1), (FEB, "A", 2)]
    for _ in range(2):
        table.publish(balances(spark, (FEB, "B", 5)), [FEB], base=base)
        assert content(table) == [(JAN, "A", 1), (FEB, "B", 5)]


def test_nothing_published_and_empty_tables(spark, table):
    with pytest.raises(LookupError):
        table.read()
    table.publish(balances(spark), [JAN])
    assert content(table) == []
