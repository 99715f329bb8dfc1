from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
import scenario as sc
from pyspark.sql import functions as F

from recurring_revenue.config import ReportingWindow, WindowError
from recurring_revenue.operators import movements as mv
from recurring_revenue.operators import snapshot as sn
from recurring_revenue.operators import valuation as va

D = dt.date
BAL = "snapshot_date date, account_id string, ending_arr decimal(18,2)"


def scenario_snapshot(spark):
    v = va.valued_lines(sc.lines(spark), sc.subscriptions(spark), sc.products(spark))
    return sn.arr_snapshot(sn.active_lines(v, sc.WINDOW))


def test_scenario_movements(spark):
    movements = mv.arr_movements(scenario_snapshot(spark), sc.accounts(spark), sc.WINDOW)
    got = {(r["account_id"], r["snapshot_date"]): r["movement_type"] for r in movements.collect()}
    assert got == sc.EXPECTED_MOVEMENTS
    assert movements.columns == mv.MOVEMENT_COLUMNS


def balances(spark, account, amounts, start=D(2025, 1, 1)):
    months = ReportingWindow(start, start, D(start.year, 12, 31), require_history=False).month_end_dates()
    rows = [(m, account, Decimal(str(a))) for m, a in zip(months, amounts) if a is not None]
    return spark.createDataFrame(rows, BAL)


def labels_of(spark, account, amounts):
    """Labels of one account's balances over exactly len(amounts) month ends."""
    year = ReportingWindow(D(2025, 1, 1), D(2025, 1, 1), D(2025, 12, 31), require_history=False)
    window = ReportingWindow(D(2025, 1, 1), D(2025, 1, 1), year.month_end_dates()[len(amounts) - 1], require_history=False)
    accounts = spark.createDataFrame([(account, None, None, None)], "account_id string, account_name string, segment string, region string")
    hist = mv.sparse_history(balances(spark, account, amounts), accounts, window)
    return [r["movement_type"] for r in hist.orderBy("snapshot_date").collect() if r["movement_type"] != "no_change"]


def test_labels(spark):
    assert labels_of(spark, "X", [45, None, 45]) == ["new", "churn", "reactivation"]
    assert labels_of(spark, "Y", [310, 335, 90]) == ["new", "expansion", "contraction"]
    assert labels_of(spark, "Z", [None, -50, None]) == ["contraction", "expansion"]
    assert labels_of(spark, "F", [100, 100, 100]) == ["new"]
    assert labels_of(spark, "C", [100, 100, None]) == ["new", "churn"]


def test_reporting_cut_after_windows(spark):
    window = ReportingWindow(D(2025, 1, 1), D(2025, 4, 1), D(2025, 12, 31))
    accounts = spark.createDataFrame([("OLD", None, None, None), ("BACK", None, None, None)], "account_id string, account_name string, segment string, region string")
    bal = balances(spark, "OLD", [50, 50, 50, 60, 60]).unionByName(balances(spark, "BACK", [70, None, None, None, 90]))
    got = {(r["account_id"], r["snapshot_date"]): r["movement_type"] for r in mv.arr_movements(bal.select(
        "snapshot_date", "account_id", F.lit("S").alias("subscription_id"), F.lit("P").alias("product_family"), "ending_arr"
    ), accounts, window).collect()}
    assert got[("OLD", D(2025, 4, 30))] == "expansion"
    assert got[("BACK", D(2025, 5, 31))] == "reactivation"
    assert got[("OLD", D(2025, 6, 30))] == "churn"
    assert all(d >= D(2025, 4, 1) for _, d in got)


def test_window_guards(spark):
    with pytest.raises(WindowError):
        ReportingWindow(D(2021, 1, 1), D(2021, 1, 1), D(2026, 10, 31)).validate()
    with pytest.raises(WindowError):
        ReportingWindow(D(2020, 1, 1), D(2027, 1, 1), D(2026, 10, 31)).validate()
    with pytest.raises(WindowError):
        ReportingWindow(D(2027, 1, 1), D(2028, 1, 1), D(2026, 10, 31)).validate()
    ReportingWindow(D(2021, 1, 1), D(2021, 1, 1), D(2026, 10, 31), require_history=False).validate()
    snap = scenario_snapshot(spark)
    with pytest.raises(WindowError):
        mv.arr_movements(snap, sc.accounts(spark), ReportingWindow(D(2025, 1, 1), D(2025, 1, 1), D(2025, 6, 30)))


def test_account_missing_from_dimension_has_no_movements(spark):
    accounts = sc.accounts(spark).where(F.col("account_id") != "A1")
    movements = mv.arr_movements(scenario_snapshot(spark), accounts, sc.WINDOW)
    assert "A1" not in {r["account_id"] for r in movements.collect()}


def random_snapshot(spark, seed: int, accounts: int = 40):
    rng = random.Random(seed)
    window = ReportingWindow(D(2024, 1, 1), D(2024, 7, 1), D(2025, 12, 31))
    months = window.month_end_dates()
    rows = []
    for a in range(accounts):
        for m in months:
            if rng.random() < 0.45:
                for fam in rng.sample(["F1", "F2", "F3"], rng.randint(1, 2)):
                    amount = rng.choice([0, 10, 20, 35, -5, 100, None])
                    rows.append((m, f"AC{a}", f"S{a % 7}", fam, None if amount is None else Decimal(amount)))
    snap = spark.createDataFrame(rows, "snapshot_date date, account_id string, subscription_id string, product_family string, ending_arr decimal(18,2)")
    dim_rows = [(f"AC{a}", None, None, None) for a in range(accounts) if a % 9 != 0] + [("AC1", None, None, None)]
    dim = spark.createDataFrame(dim_rows, "account_id string, account_name string, segment string, region string")
    return snap, dim, window


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sparse_equals_dense(spark, seed):
    snap, dim, window = random_snapshot(spark, seed)
    sparse = mv.arr_movements(snap, dim, window).collect()
    dense = mv.arr_movements_dense(snap, dim, window).collect()
    assert sorted(map(tuple, sparse)) == sorted(map(tuple, dense))


@pytest.mark.parametrize("seed", [4, 5])
def test_bridge_laws(spark, seed):
    snap, dim, window = random_snapshot(spark, seed)
    bridge = mv.arr_bridge(snap, dim, window, sn.month_end_frame(spark, window)).collect()
    assert [r["snapshot_date"] for r in bridge] == [d for d in window.month_end_dates() if d >= window.reporting_start]
    previous_close = None
    for r in bridge:
        flows = r["new_arr"] + r["expansion_arr"] + r["contraction_arr"] + r["churn_arr"] + r["reactivation_arr"]
        assert r["opening_arr"] + flows == r["closing_arr"]
        if previous_close is not None:
            assert r["opening_arr"] == previous_close
        previous_close = r["closing_arr"]


def test_movements_sum_to_balance_change(spark):
    """Per dimension account: balance before reporting plus all movements is the last balance."""
    snap, dim, window = random_snapshot(spark, 7)
    dense = {(r["account_id"], r["snapshot_date"]): r["ending_arr"] for r in mv.dense_balances(dim, mv.arr_by_account(snap), window).collect()}
    moves = mv.arr_movements(snap, dim, window).groupBy("account_id").agg(F.sum("movement_amount").alias("m")).collect()
    months = window.month_end_dates()
    before = [m for m in months if m < window.reporting_start][-1]
    for r in moves:
        assert dense[(r["account_id"], before)] + r["m"] == dense[(r["account_id"], months[-1])]


def test_dense_frames(spark):
    snap, dim, window = random_snapshot(spark, 8, accounts=10)
    dense = mv.dense_balances(dim, mv.arr_by_account(snap), window)
    n_accounts = dim.select("account_id").distinct().count()
    assert dense.count() == n_accounts * len(window.month_end_dates())
    grid = mv.account_month_grid(dim, window)
    assert grid.count() == dim.count() * len(window.month_end_dates())
    opening = mv.with_opening_balance(dense).where(F.col("snapshot_date") == window.month_end_dates()[0])
    assert {r["beginning_arr"] for r in opening.collect()} == {Decimal("0.00")}
    peak = mv.with_prior_peak(dense).where(F.col("snapshot_date") == window.month_end_dates()[0])
    assert {r["historical_max_arr"] for r in peak.collect()} == {Decimal("0.00")}


def test_retention_matches_brute_force(spark):
    snap, dim, window = random_snapshot(spark, 9)
    window = ReportingWindow(D(2023, 1, 1), D(2024, 1, 1), D(2025, 10, 31))
    snap = snap.withColumn("snapshot_date", F.add_months("snapshot_date", -12)).withColumn("snapshot_date", F.last_day("snapshot_date"))
    by_account = mv.arr_by_account(snap)
    got = {r["year_start"]: r for r in mv.arr_retention(by_account, dim, window).collect()}
    dense = {(r["account_id"], r["snapshot_date"]): r["ending_arr"] for r in mv.dense_balances(dim, by_account, window).collect()}
    assert sorted(got) == [D(2024, 1, 1), D(2025, 1, 1)]
    for year, opening_date, closing_date in [(2024, D(2023, 12, 31), D(2024, 12, 31)), (2025, D(2024, 12, 31), D(2025, 10, 31))]:
        cohort = [a for (a, d), v in dense.items() if d == opening_date and v > 0]
        opening = sum(dense[(a, opening_date)] for a in cohort)
        ending = sum(dense[(a, closing_date)] for a in cohort)
        retained = sum(min(max(dense[(a, closing_date)], Decimal(0)), dense[(a, opening_date)]) for a in cohort)
        row = got[D(year, 1, 1)]
        assert (row["closing_date"], row["cohort_accounts"]) == (closing_date, len(cohort))
        assert (row["opening_arr"], row["retained_arr"], row["ending_arr"]) == (opening, retained, ending)
        assert row["net_retention"] == (ending / opening).quantize(Decimal("0.0001"), rounding="ROUND_HALF_UP")


def test_ratio_is_exact_half_away_from_zero(spark):
    from recurring_revenue.functions.money import ratio

    rows = [("1", "3"), ("2", "3"), ("-1", "8"), ("1", "0"), ("0.01", "200.00"), ("-0.01", "200.00"), (None, "1")]
    df = spark.createDataFrame([(None if a is None else Decimal(a), Decimal(b)) for a, b in rows], "a decimal(18,2), b decimal(18,2)")
    got = [r[0] for r in df.select(ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("0.3333"), Decimal("0.6667"), Decimal("-0.1250"), None, Decimal("0.0001"), Decimal("-0.0001"), None]


def test_cohorts_on_scenario(spark):
    got = {(r["cohort_month"], r["snapshot_date"]): tuple(r)[2:] for r in mv.arr_cohorts(mv.arr_by_account(scenario_snapshot(spark)), sc.accounts(spark)).collect()}
    jan, mar = D(2025, 1, 31), D(2025, 3, 31)
    assert got[(jan, jan)] == (0, 4, 4, Decimal("9880.00"))
    assert got[(jan, mar)] == (2, 4, 3, Decimal("7380.00"))
    assert got[(D(2025, 2, 28), mar)] == (1, 1, 1, Decimal("1500.00"))
    assert got[(jan, D(2025, 6, 30))] == (5, 4, 3, Decimal("3940.00"))
