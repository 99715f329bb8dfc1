"""Risk of losing an account: what is known on a day, what came of it, and how
well the scores tell lost accounts from kept ones."""

from __future__ import annotations

import datetime as dt

import scenario as sc
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from recurring_revenue.config import ReportingWindow
from recurring_revenue.operators import churn
from recurring_revenue.operators import snapshot as sn
from recurring_revenue.plans import revenue_queries as rq
from recurring_revenue.plans.pipeline import RevenuePipeline

D = dt.date
WINDOW = ReportingWindow(D(2024, 1, 1), D(2024, 2, 1), D(2026, 12, 31))
DAY = D(2025, 1, 31)


def judged(spark, subscriptions, lines):
    subs = sc.subscriptions(spark, subscriptions)
    folded = sn.folded_lines(sc.lines(spark, lines), sc.products(spark), WINDOW)
    return churn.judged_balances(folded, subs, [DAY]), churn.judged_terms(subs, [DAY])


def test_only_what_had_started_describes_an_account(spark):
    subs = [
        sc.subscription("S1", "KEPT", D(2024, 3, 1), D(2025, 2, 28)),
        sc.subscription("S2", "KEPT", D(2025, 3, 1), D(2026, 2, 28)),
        sc.subscription("S3", "LOST", D(2025, 1, 31), D(2026, 1, 30)),
        sc.subscription("S4", "LATER", D(2025, 2, 1), D(2026, 12, 31)),
        sc.subscription("S5", "OPEN", D(2024, 3, 1), None),
    ]
    rows = [
        sc.line("L1", "S1", "P-SEAT", D(2024, 3, 1), D(2025, 12, 31), 12, 100),
        sc.line("L2", "S2", "P-SEAT", D(2025, 3, 1), D(2026, 2, 28), 12, 300),
        sc.line("L3", "S3", "P-SEAT", D(2025, 1, 31), D(2026, 1, 30), 12, 50),
        sc.line("L4", "S3", "P-ADDON", D(2025, 1, 31), D(2025, 7, 30), 12, 20),
        sc.line("L5", "S4", "P-SEAT", D(2025, 2, 1), D(2026, 12, 31), 12, 70),
        sc.line("L6", "S5", "P-SEAT", D(2024, 3, 1), D(2026, 12, 31), 12, 70),
    ]
    balances, terms = judged(spark, subs, rows)
    got = {r["account_id"]: tuple(map(int, r[2:])) for r in balances.collect()}
    # balance; covered 1, 3, 6, 9 and 12 months on; churned
    assert got == {"KEPT": (100, 100, 0, 0, 0, 0, 0), "LOST": (70, 70, 70, 50, 50, 0, 1)}
    assert {r["account_id"]: r["terms"] for r in terms.collect()} == {"KEPT": 1, "LOST": 1, "OPEN": 1}


def test_nothing_to_learn_gives_the_share_that_churned(spark):
    subs = [sc.subscription("S1", "A1", D(2024, 3, 1), D(2026, 12, 31))]
    rows = [sc.line("L1", "S1", "P-SEAT", D(2024, 3, 1), D(2026, 12, 31), 12, 100)]
    known = churn.described(*judged(spark, subs, rows))
    assert churn.churn_risk(known, DAY, DAY).collect() == [("A1", 0.0, False)]
    assert churn.churn_risk(known, D(2024, 1, 31), DAY).collect() == [("A1", 0.5, False)]


def test_scores_tell_lost_accounts_from_kept_ones(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scored = rq.churn_risk(spark, folder).cache()
    balance = RevenuePipeline(spark, folder).arr_by_account.groupBy("account_id").agg(
        *[F.sum(F.when(F.col("snapshot_date") == F.lit(d), F.col("ending_arr"))).alias(n) for n, d in (("a", rq.SCORE_ON), ("b", D(2026, 10, 31)))]
    )
    expected = {(r["account_id"], not (r["b"] or 0) > 0) for r in balance.where("a > 0").collect()}
    assert {(r["account_id"], r["churned"]) for r in scored.collect()} == expected
    rows = scored.select(F.col("churn_probability").alias("score"), F.col("churned").cast("double").alias("label"))
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(rows) > 0.75
    assert rows.agg(F.abs(F.avg("score") - F.avg("label"))).first()[0] < 0.1
