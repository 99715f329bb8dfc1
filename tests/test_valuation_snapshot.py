from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
import scenario as sc
from pyspark.sql import functions as F

from recurring_revenue import schemas
from recurring_revenue.operators import snapshot as sn
from recurring_revenue.operators import valuation as va
from recurring_revenue.operators.reports import arr_over_time

D = dt.date


def valued(spark, lines_rows=None, subs_rows=None, product_rows=None):
    return va.valued_lines(
        sc.lines(spark, lines_rows), sc.subscriptions(spark, subs_rows), sc.products(spark, product_rows)
    )


def test_scenario_month_totals(spark):
    snap = sn.arr_snapshot(sn.active_lines(valued(spark), sc.WINDOW))
    totals = {r["snapshot_date"]: r["ending_arr"] for r in arr_over_time(snap).collect()}
    assert totals == sc.EXPECTED_TOTALS


def test_scenario_account_months(spark):
    snap = sn.arr_snapshot(sn.active_lines(valued(spark), sc.WINDOW))
    by_account = {
        (r["account_id"], r["snapshot_date"]): r["s"]
        for r in snap.groupBy("account_id", "snapshot_date").agg(F.sum("ending_arr").alias("s")).collect()
    }
    assert len(by_account) == 25
    assert by_account[("A3", D(2025, 4, 30))] == Decimal("840.00")
    assert ("A4", D(2025, 3, 31)) not in by_account
    assert ("A5", D(2025, 5, 31)) not in by_account
    assert by_account[("A6", D(2025, 6, 30))] == Decimal("640.50")


def test_intervals_and_eligibility(spark):
    subs = [sc.subscription("SE", "A1", D(2025, 1, 1), D(2025, 12, 31)), sc.subscription("SU", "A1", D(2025, 1, 1), D(2025, 12, 31), "USD")]
    rows = [
        sc.line("HALF", "SE", "P-ADDON", D(2025, 1, 1), D(2025, 12, 31), 6, 410),
        sc.line("TWO", "SE", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 24, 5001),
        sc.line("FEE", "SE", "P-SETUP", D(2025, 1, 1), D(2025, 1, 1), 0, 77),
        sc.line("USD", "SU", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 12, 8),
    ]
    got = {r["subscription_line_id"]: (r["is_arr_eligible"], r["line_arr"]) for r in valued(spark, rows, subs).collect()}
    assert got == {
        "HALF": (True, Decimal("820.00")),
        "TWO": (True, Decimal("2500.50")),
        "FEE": (False, Decimal("0.00")),
        "USD": (False, Decimal("0.00")),
    }


def test_rounding_is_exact_half_away_from_zero(spark):
    subs = [sc.subscription("S1", "A1", D(2025, 1, 1), D(2025, 12, 31))]
    rows = [
        sc.line("H1", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 24, Decimal("0.01")),
        sc.line("H2", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 24, Decimal("0.01")),
        sc.line("NEG", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 24, Decimal("-0.01")),
        sc.line("THIRD", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 36, Decimal("1.00")),
        sc.line("SEVEN", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 7, Decimal("10.01")),
        sc.line("NULLNET", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 12, None),
        sc.line("NULLMONTHS", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), None, Decimal("5")),
    ]
    got = {r["subscription_line_id"]: r["line_arr"] for r in valued(spark, rows, subs).collect()}
    assert got["H1"] == got["H2"] == Decimal("0.01")
    assert got["NEG"] == Decimal("-0.01")
    assert got["THIRD"] == Decimal("0.33")
    assert got["SEVEN"] == Decimal("17.16")  # 120.12 / 7 = 17.16
    assert got["NULLNET"] is None and got["NULLMONTHS"] is None
    snap = sn.arr_snapshot(sn.active_lines(valued(spark, rows[:2], subs), sc.WINDOW))
    assert {r["ending_arr"] for r in snap.collect()} == {Decimal("0.02")}


def test_eligibility_three_valued_and_exact_currency(spark):
    subs = [
        sc.subscription("SN", "A1", D(2025, 1, 1), D(2025, 12, 31), None),
        sc.subscription("SL", "A1", D(2025, 1, 1), D(2025, 12, 31), "eur"),
        sc.subscription("SB", "A1", D(2025, 1, 1), D(2025, 12, 31), "EUR "),
        sc.subscription("SC", "A1", D(2025, 1, 1), D(2025, 12, 31), "EUR", "cancelled"),
    ]
    rows = [
        sc.line("NULLCUR", "SN", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 1, 10),
        sc.line("NULLFLAG", "SC", "P-LEGACY", D(2025, 1, 1), D(2025, 12, 31), 1, 10),
        sc.line("NULLCUR_INELIGIBLE", "SN", "P-SERV", D(2025, 1, 1), D(2025, 12, 31), 1, 10),
        sc.line("LOWER", "SL", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 1, 10),
        sc.line("BLANK", "SB", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 1, 10),
        sc.line("CANCELLED", "SC", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 1, 10),
    ]
    v = valued(spark, rows, subs)
    got = {r["subscription_line_id"]: (r["is_arr_eligible"], r["line_arr"]) for r in v.collect()}
    assert got["NULLCUR"] == (None, Decimal("0.00"))
    assert got["NULLFLAG"] == (None, Decimal("0.00"))
    assert got["NULLCUR_INELIGIBLE"] == (False, Decimal("0.00"))
    assert got["LOWER"][0] is False and got["BLANK"][0] is False
    assert got["CANCELLED"] == (True, Decimal("120.00"))
    excluded = {r["subscription_line_id"] for r in va.excluded_lines(v).collect()}
    assert excluded == {"NULLCUR_INELIGIBLE", "LOWER", "BLANK"}


def test_zero_interval_fails_only_when_eligible(spark):
    subs = [sc.subscription("S1", "A1", D(2025, 1, 1), D(2025, 12, 31))]
    ok = valued(spark, [sc.line("FEE", "S1", "P-SETUP", D(2025, 1, 1), D(2025, 1, 1), 0, 500)], subs).collect()
    assert ok[0]["line_arr"] == Decimal("0.00")
    with pytest.raises(Exception, match="(?i)divide|zero"):
        valued(spark, [sc.line("BAD", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 0, 500)], subs).collect()


def test_orphans_drop_and_repeats_stay(spark):
    subs = [sc.subscription("S1", "A1", D(2025, 1, 1), D(2025, 12, 31))]
    rows = [
        sc.line("R", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 1, 31), 1, 10),
        sc.line("R", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 1, 31), 1, 10),
        sc.line("NOSUB", "S-UNKNOWN", "P-SEAT", D(2025, 1, 1), D(2025, 1, 31), 1, 10),
        sc.line("NOPROD", "S1", "P-UNKNOWN", D(2025, 1, 1), D(2025, 1, 31), 1, 10),
    ]
    v = valued(spark, rows, subs)
    assert sorted(r["subscription_line_id"] for r in v.collect()) == ["R", "R"]
    act = sn.active_lines(v, sc.WINDOW).collect()
    assert len(act) == 2
    snap = sn.arr_snapshot(sn.active_lines(v, sc.WINDOW)).collect()
    assert [r["ending_arr"] for r in snap] == [Decimal("240.00")]


def test_date_bounds(spark):
    window = sc.WINDOW
    subs = [
        sc.subscription("S1", "A1", D(2025, 1, 1), D(2025, 12, 31)),
        sc.subscription("SN", "A1", D(2025, 1, 1), None),
        sc.subscription("NARROW", "A1", D(2025, 2, 1), D(2025, 3, 31)),
    ]
    rows = [
        sc.line("TO_FEB28", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 2, 28), 1, 10),
        sc.line("FROM_FEB1", "S1", "P-SEAT", D(2025, 2, 1), D(2025, 3, 31), 1, 10),
        sc.line("INELIGIBLE", "S1", "P-SERV", D(2025, 1, 1), D(2025, 3, 31), 1, 10),
        sc.line("NULL_LINE_END", "S1", "P-SEAT", D(2025, 1, 1), None, 1, 10),
        sc.line("NULL_SUB_END", "SN", "P-SEAT", D(2025, 1, 1), D(2025, 6, 30), 1, 10),
        sc.line("INVERTED", "S1", "P-SEAT", D(2025, 3, 31), D(2025, 1, 1), 1, 10),
        sc.line("MID_MARCH", "S1", "P-SEAT", D(2025, 3, 5), D(2025, 3, 20), 1, 10),
        sc.line("WIDE", "NARROW", "P-SEAT", D(2025, 1, 1), D(2025, 6, 30), 1, 10),
    ]
    act = sn.active_lines(valued(spark, rows, subs), window).collect()
    got = sorted((r["subscription_line_id"], r["snapshot_date"]) for r in act)
    assert got == [
        ("FROM_FEB1", D(2025, 2, 28)),
        ("FROM_FEB1", D(2025, 3, 31)),
        ("TO_FEB28", D(2025, 1, 31)),
        ("TO_FEB28", D(2025, 2, 28)),
        ("WIDE", D(2025, 2, 28)),
        ("WIDE", D(2025, 3, 31)),
    ]


def test_leap_day_and_mid_month_end(spark):
    from recurring_revenue.config import ReportingWindow

    window = ReportingWindow(D(2024, 1, 1), D(2024, 1, 1), D(2024, 5, 15), require_history=False)
    subs = [sc.subscription("S1", "A1", D(2024, 1, 1), D(2024, 12, 31))]
    rows = [
        sc.line("LEAP", "S1", "P-SEAT", D(2024, 2, 29), D(2024, 2, 29), 1, 10),
        sc.line("LONG", "S1", "P-SEAT", D(2024, 1, 1), D(2024, 12, 31), 1, 10),
    ]
    act = sn.active_lines(valued(spark, rows, subs), window).collect()
    got = sorted((r["subscription_line_id"], r["snapshot_date"]) for r in act)
    assert ("LEAP", D(2024, 2, 29)) in got
    assert [d for lid, d in got if lid == "LONG"] == [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31), D(2024, 4, 30)]


def test_explode_equals_range_join(spark):
    """The month expansion gives the rows of the literal range join."""
    v = valued(spark)
    window = sc.WINDOW
    months = sn.month_ends(sn.day_spine(spark, window))
    eligible = v.where(F.col("is_arr_eligible"))
    d = months["snapshot_date"]
    literal = eligible.join(
        months,
        (eligible["subscription_start_date"] <= d)
        & (eligible["subscription_end_date"] >= d)
        & (eligible["line_start_date"] <= d)
        & (eligible["line_end_date"] >= d),
    ).select("snapshot_date", "subscription_line_id", "account_id", "subscription_id", "product_family", "line_arr")
    got = sn.active_lines(v, window)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, literal.collect()))


def test_day_spine_and_month_ends(spark):
    from recurring_revenue.config import ReportingWindow

    window = ReportingWindow(D(2025, 1, 1), D(2025, 2, 1), D(2025, 3, 15))
    spine = sn.day_spine(spark, window)
    assert spine.count() == 74
    assert [r[0] for r in sn.month_ends(spine).orderBy("snapshot_date").collect()] == [D(2025, 1, 31), D(2025, 2, 28)]
    assert spine.schema["date_day"].dataType == schemas.D


def test_large_agreement_is_folded_before_the_join(spark, scratch):
    from recurring_revenue.plans.pipeline import RevenuePipeline

    many = [sc.line(f"M{i}", "S1", "P-SEAT", D(2025, 1, 1 + i % 28), D(2025, 4, 30), 12, 1) for i in range(500)]
    root = sc.write_tables(spark, f"{scratch}/extracts", subscription_lines=sc.lines(spark, many))
    pipeline = RevenuePipeline(spark, root, sc.WINDOW)
    got = {r["snapshot_date"]: r["ending_arr"] for r in pipeline.snapshot.collect()}
    assert got == {d: Decimal("500.00") for d in sc.EXPECTED_TOTALS if d <= D(2025, 4, 30)}


def test_eligible_line_billed_every_zero_months_fails_the_snapshot(spark, scratch):
    from recurring_revenue.plans.pipeline import RevenuePipeline

    rows = [sc.line("Z", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 4, 30), 0, 1)]
    root = sc.write_tables(spark, f"{scratch}/extracts", subscription_lines=sc.lines(spark, rows))
    with pytest.raises(Exception, match="0 months"):
        RevenuePipeline(spark, root, sc.WINDOW).snapshot.collect()


def test_excluded_currency_arr(spark):
    subs = [
        sc.subscription("SG", "A1", D(2025, 1, 1), D(2025, 12, 31), "GBP"),
        sc.subscription("SL", "A1", D(2025, 1, 1), D(2025, 12, 31), "eur"),
        sc.subscription("SN", "A1", D(2025, 1, 1), D(2025, 12, 31), None),
        sc.subscription("SE", "A1", D(2025, 1, 1), D(2025, 12, 31), "EUR"),
    ]
    rows = [
        sc.line("G1", "SG", "P-SEAT", D(2025, 1, 1), D(2025, 2, 28), 1, 10),
        sc.line("G2", "SG", "P-SEAT", D(2025, 2, 1), D(2025, 2, 28), 12, 120),
        sc.line("GS", "SG", "P-SERV", D(2025, 1, 1), D(2025, 2, 28), 1, 10),
        sc.line("L1", "SL", "P-SEAT", D(2025, 1, 1), D(2025, 1, 31), 3, 30),
        sc.line("N1", "SN", "P-SEAT", D(2025, 6, 1), D(2025, 6, 30), 1, 1),
        sc.line("E1", "SE", "P-SEAT", D(2025, 1, 1), D(2025, 6, 30), 1, 1),
    ]
    enriched = va.enrich_lines(sc.lines(spark, rows), sc.subscriptions(spark, subs), sc.products(spark))
    got = [tuple(r) for r in sn.excluded_currency_arr(enriched, sc.WINDOW, "EUR").collect()]
    assert got == [
        (D(2025, 1, 31), "GBP", 1, Decimal("120.00")),
        (D(2025, 1, 31), "eur", 1, Decimal("120.00")),
        (D(2025, 2, 28), "GBP", 2, Decimal("240.00")),
        (D(2025, 6, 30), None, 1, Decimal("12.00")),
    ]


def test_annualized_equals_decimal_arithmetic(spark):
    """Random amounts and intervals against Python's exact Decimal rounding."""
    import random
    from decimal import ROUND_HALF_UP

    from recurring_revenue.functions.money import annualized

    rng = random.Random(11)
    rows = [(Decimal(rng.randint(-10**11, 10**11)) / 100, rng.randint(1, 36)) for _ in range(500)]
    rows += [(Decimal("0.01"), 24), (Decimal("-0.01"), 24), (Decimal("0.05"), 8), (Decimal("-0.05"), 8)]
    df = spark.createDataFrame(rows, "net decimal(18,2), months int")
    got = [r[0] for r in df.select(annualized(F.col("net"), F.col("months"))).collect()]
    want = [(net * 12 / m).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for net, m in rows]
    assert got == want
    too_big = spark.createDataFrame([(Decimal("9999999999999999.99"), 1)], "net decimal(18,2), months int")
    with pytest.raises(Exception, match="(?i)out_of_range|overflow|cannot be represented"):
        too_big.select(annualized(F.col("net"), F.col("months"))).collect()
