"""Metric queries: the semantic model asked typical business questions.

Each function takes (spark, root) and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurring_revenue.operators import movements as mv
from recurring_revenue.plans.access import AccessPolicy, query_as
from recurring_revenue.plans.line_sql import PRICED_LINES
from recurring_revenue.plans.pipeline import RevenuePipeline
from recurring_revenue.plans.semantic import MetricFacts, query_metrics
from recurring_revenue.sources.publish import materialize


def metric_facts(spark: SparkSession, root: str) -> MetricFacts:
    """The facts behind the metrics, computed from the extracts when asked."""
    p = RevenuePipeline(spark, root)
    return MetricFacts(snapshot=p.snapshot, movements=p.movements, accounts=p.account_dimension)


def metric_arr_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Ending ARR at month grain: summed within each snapshot date."""
    return query_metrics(metric_facts(spark, root), ["ending_arr"], grain="month")


def metric_arr_latest(spark: SparkSession, root: str) -> DataFrame:
    """Ending ARR with no date asked: the total at the latest snapshot."""
    return query_metrics(metric_facts(spark, root), ["ending_arr"]).select("ending_arr")


# Date range asked of the in-range metric, both ends inclusive.
RANGE_START = dt.date(2023, 1, 1)
RANGE_END = dt.date(2024, 6, 15)


def metric_arr_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Ending ARR over a date range: the total at the latest snapshot in it."""
    return query_metrics(metric_facts(spark, root), ["ending_arr"], start=RANGE_START, end=RANGE_END)


def metric_arr_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Closing Ending ARR per calendar quarter."""
    return query_metrics(metric_facts(spark, root), ["ending_arr"], grain="quarter")


def metric_arr_by_account_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Closing Ending ARR per quarter by current customer segment."""
    out = query_metrics(metric_facts(spark, root), ["ending_arr"], by=["segment"], grain="quarter")
    return out.select("period_start", "segment", "ending_arr")


def metric_arr_by_fact_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Latest Ending ARR by product family, without any account join."""
    out = query_metrics(metric_facts(spark, root), ["ending_arr"], by=["product_family"])
    return out.select("product_family", "ending_arr")


def metric_net_movement(spark: SparkSession, root: str) -> DataFrame:
    """Net ARR movement by movement type per calendar quarter."""
    return query_metrics(metric_facts(spark, root), ["net_arr_movement"], by=["movement_type"], grain="quarter")


def metric_both_facts(spark: SparkSession, root: str) -> DataFrame:
    """Ending ARR and net ARR movement per month end and customer region. Both
    metrics derive from account balances, which are computed once."""
    p = RevenuePipeline(spark, root)
    balances = materialize(p.arr_by_account)
    movements = mv.arr_movements(balances, p.account_dimension, p.window)
    facts = MetricFacts(snapshot=balances, movements=movements, accounts=p.account_dimension)
    return query_metrics(facts, ["ending_arr", "net_arr_movement"], by=["region"], grain="month")


def metric_arr_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Closing Ending ARR per quarter and product family of SMB customers."""
    out = query_metrics(
        metric_facts(spark, root), ["ending_arr"], by=["product_family"], grain="quarter", filters={"customer segment": "SMB"}
    )
    return out.select("period_start", "product_family", "ending_arr")


# The business request answered by metric_business_names, in public words.
BUSINESS_REQUEST = {"metrics": ["board arr"], "by": ["territory"]}


def metric_business_names(spark: SparkSession, root: str) -> DataFrame:
    """Ending ARR by territory, asked in business words and answered with
    public column names; unknown or private names are refused."""
    return query_metrics(metric_facts(spark, root), BUSINESS_REQUEST["metrics"], by=BUSINESS_REQUEST["by"], labels="public").select(
        "customer_region", "certified_ending_arr"
    )


# Which accounts each user may see.
ACCESS = AccessPolicy(
    {
        "finance": [{}],
        "europe_lead": [{"region": "Europe"}],
        "enterprise_lead": [{"segment": "Enterprise"}],
        "smb_apac": [{"segment": "SMB", "region": "APAC"}],
        "key_accounts": [{"segment": "Strategic"}, {"region": "LATAM"}],
        "trainee": [],
    }
)


def metric_row_security(spark: SparkSession, root: str) -> DataFrame:
    """Ending ARR per month end and product family, asked by several users who
    each see their own accounts only. The snapshot is computed once for all."""
    facts = metric_facts(spark, root)
    facts = replace(facts, snapshot=materialize(facts.snapshot))
    answers = [
        query_as(ACCESS, user, facts, ["ending_arr"], by=["product_family"], grain="month").select(F.lit(user).alias("user_name"), "*")
        for user in ACCESS.groups
    ]
    return reduce(DataFrame.unionByName, answers)


# The same result in DuckDB SQL over the raw tables.

METRIC_ROW_SECURITY_SQL = f"""
with {PRICED_LINES},
visible as (
    select 'finance' as user_name, account_id from accounts
    union all select 'europe_lead', account_id from accounts where region = 'Europe'
    union all select 'enterprise_lead', account_id from accounts where segment = 'Enterprise'
    union all select 'smb_apac', account_id from accounts where segment = 'SMB' and region = 'APAC'
    union all select 'key_accounts', account_id from accounts where segment = 'Strategic' or region = 'LATAM'
)
select user_name, month_end, product_family, cast(sum(cents) / 100.0 as decimal(18, 2))
from served join months on month_end between first_day and last_day join visible using (account_id)
where currency = 'EUR' group by 1, 2, 3"""
