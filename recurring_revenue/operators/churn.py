"""The risk that a paying account loses all its ARR within a year."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurring_revenue.functions.calendar import last_month_end_on_or_before
from recurring_revenue.operators.snapshot import refuse_unbillable

# Months ahead at which the ARR already under contract is looked up.
AHEAD = (1, 3, 6, 9, 12)


def later(day: Column, months: int) -> Column:
    """The month end that many months after a month end."""
    return F.last_day(F.add_months(day, months))


def judged_balances(folded: DataFrame, subscriptions: DataFrame, days: list[dt.date]) -> DataFrame:
    """Accounts with a positive balance on each of the given month ends: day,
    account_id, balance, ahead_N (the part of the balance that lines started by
    then still cover N months later), and churned (no balance left after a
    year, whatever has started since).

    `folded` holds line values by subscription, family and covered month ends,
    `subscriptions` those that count toward ARR. Both days and outcomes come
    from one pass over the lines.
    """
    terms = subscriptions.select("subscription_id", "account_id", "start_date", "end_date")
    lines = folded.join(terms, "subscription_id").dropna(subset=["first", "last", "start_date", "end_date"])
    lines = lines.select(
        "account_id",
        F.greatest("first", F.last_day("start_date")).alias("since"),
        F.least("last", last_month_end_on_or_before(F.col("end_date"))).alias("until"),
        refuse_unbillable(F.col("value"), F.col("never")).alias("value"),
        F.explode(F.array(*map(F.lit, days))).alias("day"),
    )
    day = F.col("day")

    def held(on: Column, started_by: Column) -> Column:
        covered = (F.col("since") <= F.least(on, started_by)) & (F.col("until") >= on)
        return F.coalesce(F.sum(F.when(covered, F.col("value"))), F.lit(0))

    sums = lines.groupBy("day", "account_id").agg(
        held(day, day).alias("balance"),
        *[held(later(day, n), day).alias(f"ahead_{n}") for n in AHEAD],
        (held(later(day, 12), later(day, 12)) <= 0).alias("churned"),
    )
    return sums.where("balance > 0")


def judged_terms(subscriptions: DataFrame, days: list[dt.date]) -> DataFrame:
    """What each account's subscriptions tell on each day, from those started by
    then: their number, how many are renewals, how many are running, the months
    since the first and the last start, and the usual length of a term."""
    day = F.col("day")
    started = subscriptions.select("*", F.explode(F.array(*map(F.lit, days))).alias("day")).where("start_date <= day")
    return started.groupBy("day", "account_id").agg(
        F.count("*").alias("terms"),
        F.count("renewed_from_subscription_id").alias("renewals"),
        F.count_if(F.col("end_date") >= day).alias("running"),
        F.max(F.months_between(day, "start_date")).alias("months_known"),
        F.min(F.months_between(day, "start_date")).alias("months_since_start"),
        F.avg(F.months_between("end_date", "start_date")).alias("term_months"),
    )


def described(balances: DataFrame, terms: DataFrame) -> DataFrame:
    """The model's view of each judged account, as one vector of features."""
    known = balances.join(terms, ["day", "account_id"], "left")
    shares = [F.least(F.greatest(F.col(f"ahead_{n}") / F.col("balance"), F.lit(0)), F.lit(1)) for n in AHEAD]
    counts = [F.log1p(c) for c in ("terms", "renewals", "running", "months_known", "months_since_start")]
    values = [*shares, (F.col(f"ahead_{AHEAD[-1]}") > 0), F.log1p("balance"), *counts, F.greatest("term_months", F.lit(0))]
    named = [F.coalesce(v.cast("double"), F.lit(0.0)).alias(f"f{i}") for i, v in enumerate(values)]
    vector = VectorAssembler(inputCols=[f"f{i}" for i in range(len(named))], outputCol="features")
    rows = known.select("day", "account_id", F.col("churned"), F.col("churned").cast("double").alias("label"), *named)
    return vector.transform(rows).select("day", "account_id", "churned", "label", "features")


def churn_risk(judged: DataFrame, learn_on: dt.date, score_on: dt.date) -> DataFrame:
    """account_id, churn_probability and churned of every account judged on
    `score_on`, by a logistic regression on the accounts judged on `learn_on`.

    Where those all met the same end, or there are none, there is nothing to
    learn: every account then gets the share that churned, or one half.
    """
    past, now = judged.where(F.col("day") == F.lit(learn_on)), judged.where(F.col("day") == F.lit(score_on))
    share = past.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return now.select("account_id", F.lit(0.5 if share is None else share).alias("churn_probability"), "churned")
    model = LogisticRegression(regParam=0.001).fit(past)
    return model.transform(now).select("account_id", vector_to_array("probability")[1].alias("churn_probability"), "churned")
