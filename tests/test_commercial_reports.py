"""Currencies, recognized revenue, renewal chains, deals and active accounts on
small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
import scenario as sc

from recurring_revenue import schemas
from recurring_revenue.operators import activity, currencies, deals, recognition, renewals
from recurring_revenue.operators import snapshot as sn
from recurring_revenue.operators import valuation as va

D, M = dt.date, Decimal


def test_balances_take_the_last_rate_on_or_before_their_date(spark):
    # made-up rates: a correction, an unpublished one and one after the balance
    rates = [(1, "USD", D(2024, 12, 20), M("0.9")), (2, "usd ", D(2025, 1, 30), M("0.5")), (3, "USD", D(2025, 1, 30), M("0.333333")),
             (4, "USD", D(2025, 1, 31), None), (5, "USD", D(2025, 2, 10), M("0.8")), (6, "GBP", D(2025, 2, 1), M("1.2"))]
    balances = [(D(2025, 1, 31), "USD", M("10.00")), (D(2025, 2, 28), "USD", M("-0.01")), (D(2025, 1, 31), "GBP", M("7.00")),
                (D(2025, 1, 31), "EUR", M("5.00")), (D(2025, 1, 31), None, M("1.00")), (D(2025, 3, 31), "USD", None)]
    frame = spark.createDataFrame(balances, "snapshot_date date, currency string, local_arr decimal(18,2)")
    got = currencies.converted_arr(frame, spark.createDataFrame(rates, schemas.EXCHANGE_RATES)).collect()
    assert {(r["snapshot_date"].month, r["currency"]): (r["rate_date"], r["eur_arr"]) for r in got} == {
        (1, "USD"): (D(2025, 1, 30), M("3.33")),
        (2, "USD"): (D(2025, 2, 10), M("-0.01")),
        (1, "GBP"): (None, None),
        (1, "EUR"): (None, M("5.00")),
        (1, None): (None, None),
        (3, "USD"): (D(2025, 2, 10), None),
    }


def test_months_of_a_line_add_up_to_what_it_earns(spark):
    subs = [sc.subscription("S1", "A1", D(2025, 1, 10), D(2025, 5, 20))]
    rows = [sc.line("L1", "S1", "P-SEAT", D(2025, 1, 1), D(2025, 12, 31), 12, M("100.01")), sc.line("L2", "S1", "P-SEAT", D(2025, 2, 3), D(2025, 2, 9), 12, 730),
            sc.line("L3", "S1", "P-SEAT", D(2025, 2, 3), D(2025, 2, 9), 12, 730), sc.line("L4", "S1", "P-SEAT", D(2025, 2, 3), None, 12, 5)]
    valued = va.valued_lines(sc.lines(spark, rows), sc.subscriptions(spark, subs), sc.products(spark))
    revenue = recognition.monthly_revenue(valued, sc.WINDOW)
    got = {r["month_end"].month: tuple(r)[1:] for r in recognition.revenue_against_arr(revenue, sn.month_end_frame(spark, sc.WINDOW)).collect()}
    assert got[2] == (M("7.67"), 0, M("28.00"), M("35.67"))  # 13.70 by 28 February less 6.03 by 31 January, and 7 days of 2.00 twice
    assert got[5][0] == 0 and got[6] == (0, 0, 0, 0)
    assert sum(v[3] for v in got.values()) == M("35.89") + 28  # 131 days of 100.01 a year
    assert all(run_rate - late + ended == total for run_rate, late, ended, total in got.values())


def test_chains_of_any_shape(spark):
    def term(name, renewed, original=None):
        return (name, "A1", None, original, renewed, "active", D(2025, 1, 1), D(2025, 12, 31), "EUR")

    rows = [term(f"T{i:02}", f"T{i - 1:02}" if i else None, "T00" if i % 2 else "T01") for i in range(20)]
    rows += [term("FORK", "T03", "T00"), term("LOST", "GONE", "LOST"), term("AFTER", "LOST"), term("SELF", "SELF", "SELF"),
             term("R1", "R3"), term("R2", "R1"), term("R3", "R2"), term("INTO", "R2", "R1"), term("BLANK", " T00")]
    found = renewals.renewal_chains(spark.createDataFrame(rows, schemas.SUBSCRIPTIONS)).collect()
    got = {r["subscription_id"]: tuple(r)[1:] for r in found}
    assert len(found) == len(rows)
    assert all(got[f"T{i:02}"] == ("T00", i + 1, "complete", bool(i % 2)) for i in range(20))
    assert got["FORK"] == ("T00", 5, "complete", True)
    assert got["LOST"] == ("LOST", 1, "unknown_predecessor", True) and got["AFTER"] == ("LOST", 2, "unknown_predecessor", None)
    assert {got[n] for n in ("SELF", "R1", "R2", "R3", "INTO")} == {(None, None, "cycle", None)}
    assert got["BLANK"] == ("BLANK", 1, "unknown_predecessor", None)


def test_the_earliest_won_deal_is_behind_a_line(spark):
    opportunities = [("O1", "A", "renewal", "Closed Won", None, None), ("O3", "A", "upsell", " closed won", D(2025, 2, 1), None),
                     ("O2", "A", "new_business", "Closed Won", D(2025, 2, 1), None), ("O0", "A", "renewal", "Closed Lost", D(2024, 1, 1), None)]
    orders = [(f"H{i}", "A", None, f"O{i}", None, "new", "draft", None) for i in range(4)] + [("H9", "A", None, None, None, "new", "draft", None)]
    lines = [(f"N{i}", f"H{i}", "P", "L1", "add") for i in range(4)] * 2 + [("N5", "H1", "P", "L2", None), ("N6", "H9", "P", "L3", None), ("N7", "H1", "P", None, None)]
    frames = [spark.createDataFrame(r, s) for r, s in ((lines, schemas.ORDER_LINES), (orders, schemas.ORDER_HEADERS), (opportunities, schemas.OPPORTUNITIES))]
    got = {tuple(r) for r in deals.deal_of_line(*frames).collect()}
    assert got == {("L1", "O2", "new_business"), ("L2", "O1", "renewal")}


def test_spans_of_months_count_an_account_once(spark):
    months = [D(2025, m, 28) for m in (1, 2, 3)]
    rows = [(months[m], f"A{i}", f"S{m}", "Platform", M(5)) for m in range(3) for i in range(m * 1000, m * 1000 + 2000)]
    rows += [(months[1], "B", "S", "Support", M(5)), (months[1], "B", "T", "Support", M(-5)), (months[2], "C", "S", "Support", None), (months[0], "C", "S", "Support", M(1))]
    sketches = activity.monthly_account_sketches(spark.createDataFrame(rows, schemas.ARR_SNAPSHOT_CONTRACT))
    got = {(r[0].month, r[1].month, r[2]): r[3] for r in activity.active_accounts(sketches, months).collect()}
    assert {k: v for k, v in got.items() if k[2] == "Support"} == {(1, 1, "Support"): 1, (1, 2, "Support"): 1, (1, 3, "Support"): 1}
    for (first, last, family), n in got.items():
        if family == "Platform":
            assert n == pytest.approx(1000 * (last - first) + 2000, rel=0.05)
    assert sum(family == "Platform" for *_, family in got) == 6
