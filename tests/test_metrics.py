from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
import scenario as sc
from pyspark.sql import functions as F

from recurring_revenue.operators import movements as mv
from recurring_revenue.operators import snapshot as sn
from recurring_revenue.operators import valuation as va
from recurring_revenue.plans.semantic import MetricFacts, SemanticError, query_metrics

D = dt.date


@pytest.fixture(scope="module")
def facts(spark):
    v = va.valued_lines(sc.lines(spark), sc.subscriptions(spark), sc.products(spark))
    snap = sn.arr_snapshot(sn.active_lines(v, sc.WINDOW))
    accounts = sc.accounts(spark)
    return MetricFacts(snapshot=snap, movements=mv.arr_movements(snap, accounts, sc.WINDOW), accounts=accounts)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_latest_is_not_a_sum(facts):
    latest = rows(query_metrics(facts, ["ending_arr"]))
    assert latest == [(D(2025, 6, 30), Decimal("6080.50"))]
    assert latest[0][1] != Decimal("48400.50")  # sum over all months
    assert latest[0][1] != Decimal("10880.50")  # each account's own last balance


def test_month_grain_equals_totals(facts):
    got = dict(rows(query_metrics(facts, ["ending_arr"], grain="month")))
    assert got == sc.EXPECTED_TOTALS


def test_quarter_closes_on_its_last_month(facts):
    got = rows(query_metrics(facts, ["ending_arr"], grain="quarter"))
    assert got == [
        (D(2025, 1, 1), D(2025, 3, 31), Decimal("8880.00")),
        (D(2025, 4, 1), D(2025, 6, 30), Decimal("6080.50")),
    ]


def test_range_takes_latest_inside(facts):
    assert rows(query_metrics(facts, ["ending_arr"], start=D(2025, 2, 1), end=D(2025, 4, 15))) == [
        (D(2025, 3, 31), Decimal("8880.00"))
    ]
    assert rows(query_metrics(facts, ["ending_arr"], start=D(2026, 1, 1), end=D(2026, 2, 1))) == []


def test_slices_add_up(facts):
    by_segment = query_metrics(facts, ["ending_arr"], by=["segment"], grain="quarter")
    totals = by_segment.groupBy("period_start").agg(F.sum("ending_arr").alias("t"))
    assert {r["period_start"]: r["t"] for r in totals.collect()} == {D(2025, 1, 1): Decimal("8880.00"), D(2025, 4, 1): Decimal("6080.50")}
    by_region = dict(rows(query_metrics(facts, ["arr"], by=["territory"]).select("region", "ending_arr")))
    assert sum(by_region.values()) == Decimal("6080.50")
    assert None in by_region  # A6 has no region


def test_filter_to_churned_account_has_no_balance(facts):
    out = query_metrics(facts, ["ending_arr"], by=["customer id"], filters={"customer id": "A5"})
    assert rows(out) == []


def test_fact_attribute_without_join(facts):
    got = dict(rows(query_metrics(facts, ["ending_arr"], by=["product"]).select("product_family", "ending_arr")))
    assert sum(got.values()) == Decimal("6080.50")


def test_net_movement_additive(facts):
    out = query_metrics(facts, ["net arr change"], grain="quarter")
    got = dict(rows(out))
    assert got[D(2025, 1, 1)] == Decimal("8880.00")  # from zero before the first month
    assert got[D(2025, 4, 1)] == Decimal("6080.50") - Decimal("8880.00")


def test_both_facts_side_by_side(facts):
    out = query_metrics(facts, ["ending_arr", "net_arr_movement"], by=["region"], grain="month")
    assert out.columns == ["snapshot_date", "region", "ending_arr", "net_arr_movement"]
    got = {(r[0], r[1]): (r[2], r[3]) for r in out.collect()}
    assert got[(D(2025, 6, 30), None)] == (Decimal("640.50"), Decimal("640.50"))


def test_public_names_and_refusals(facts):
    out = query_metrics(facts, ["Board ARR "], by=["Territory"], labels="public")
    assert out.columns == ["reporting_date", "customer_region", "certified_ending_arr"]
    for bad in (["line_arr"], ["charge_type"]):
        with pytest.raises(SemanticError):
            query_metrics(facts, bad)
    with pytest.raises(SemanticError):
        query_metrics(facts, ["ending_arr"], by=["charge_type"])
    with pytest.raises(SemanticError):
        query_metrics(facts, ["ending_arr"], by=["movement_type"])
    with pytest.raises(SemanticError):
        query_metrics(facts, ["net_arr_movement"], by=["product_family"])


def test_two_metrics_without_keys(facts):
    out = query_metrics(facts, ["ending_arr", "net_arr_movement"])
    assert out.columns == ["ending_arr", "net_arr_movement"]
    assert rows(out) == [(Decimal("6080.50"), Decimal("6080.50"))]


def test_filter_on_a_dimension_not_grouped_by(facts):
    out = query_metrics(facts, ["ending_arr"], by=["product_family"], grain="quarter", filters={"segment": "SMB"})
    assert sorted(rows(out)) == [
        (D(2025, 1, 1), D(2025, 3, 31), "Analytics", Decimal("1500.00")),
        (D(2025, 1, 1), D(2025, 3, 31), "Platform", Decimal("780.00")),
        (D(2025, 4, 1), D(2025, 6, 30), "Analytics", Decimal("1500.00")),
        (D(2025, 4, 1), D(2025, 6, 30), "Platform", Decimal("840.00")),
    ]
    assert rows(query_metrics(facts, ["ending_arr"], filters={"territory": [None, "APAC"]})) == [(D(2025, 6, 30), Decimal("2140.50"))]
    moved = query_metrics(facts, ["net_arr_movement"], filters={"movement_type": "churn", "movement_date": D(2025, 5, 31)})
    assert rows(moved) == [(Decimal("-4800.00"),)]  # A5 leaves


@pytest.mark.parametrize("name", ["line_arr", "amount", "charge_type", "movement_type", "movement month"])
def test_refused_filters(facts, name):
    with pytest.raises(SemanticError):
        query_metrics(facts, ["ending_arr"], filters={name: "new"})


def test_public_requests_know_public_names_only(facts):
    for by in ("region", "account_id", "movement month"):
        with pytest.raises(SemanticError):
            query_metrics(facts, ["board arr"], by=[by], labels="public")
    with pytest.raises(SemanticError):
        query_metrics(facts, ["ending_arr"], labels="public")
    out = query_metrics(facts, ["arr movement"], by=["movement month"], labels="public")
    assert out.columns == ["movement_date", "net_arr_movement"]
