"""Plan shape guards: the revenue queries stay inside Spark's own operators.

No query may plan a nested-loop or cartesian join or evaluate Python per
row; the snapshot must not read the line table more than once."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
import scenario as sc
from pyspark.sql import functions as F

from recurring_revenue.functions import partitions
from recurring_revenue.functions.partitions import spread
from recurring_revenue.operators.movements import sparse_history
from recurring_revenue.operators.snapshot import by_month_end, folded_lines
from recurring_revenue.plans import  metric_queries, report_queries, revenue_queries
from recurring_revenue.plans.pipeline import RevenuePipeline

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

QUERIES = [
    revenue_queries.arr_snapshot,
    revenue_queries.arr_movements,
    revenue_queries.classify_movements,
    revenue_queries.arr_bridge,
    revenue_queries.arr_retention,
    revenue_queries.arr_cohorts,
    revenue_queries.excluded_currency_arr,
    report_queries.arr_by_region_family,
    report_queries.latest_arr,
    metric_queries.metric_both_facts,
    metric_queries.metric_arr_by_account_attribute,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return sc.write_tables(spark, str(tmp_path_factory.mktemp("extracts")))


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_nested_loops_cartesians_or_python(spark, root, query):
    text = plan_text(query(spark, root))
    assert not [op for op in FORBIDDEN if op in text]


def test_snapshot_reads_lines_once(spark, root):
    text = plan_text(revenue_queries.arr_snapshot(spark, root))
    assert text.count("subscription_lines.parquet") == 1
    assert "PushedFilters: [IsNotNull(currency), EqualTo(currency,EUR)" in text


def test_movement_windows_reuse_the_shuffle_of_balances(spark, root):
    dense = plan_text(revenue_queries.dense_balances(spark, root))
    assert plan_text(revenue_queries.classify_movements(spark, root)).count("hashpartitioning") == dense.count("hashpartitioning")


def test_spread_partitions_are_not_merged(spark):
    rows = spread(spark.range(1000), "id", keys=1000).groupBy("id").count()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parts > 1 and rows.select(F.spark_partition_id()).distinct().count() == parts


def test_tasks_grow_with_subscriptions_and_accounts(spark, root, monkeypatch):
    monkeypatch.setattr(partitions, "KEYS_PER_TASK", 1)
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    accounts = spark.range(3 * least).select(F.col("id").cast("string").alias("account_id"))
    balances = accounts.withColumn("snapshot_date", F.lit(sc.WINDOW.month_end_dates()[0])).withColumn("ending_arr", F.lit(1).cast("decimal(18,2)"))
    assert plan_text(sparse_history(balances, accounts, sc.WINDOW)).count(f", {3 * least}), REPARTITION_BY_NUM") == 2
    p = RevenuePipeline(spark, root, sc.WINDOW)
    terms = p.subscriptions.crossJoin(spark.range(2 * least)).where("currency = 'EUR'")
    folded = folded_lines(p.subscription_lines, p.products, sc.WINDOW)
    dealt = by_month_end(folded, terms.select("subscription_id", "start_date", "end_date"), sc.WINDOW)
    assert f", {terms.count()}), REPARTITION_BY_NUM" in plan_text(dealt)


@pytest.mark.parametrize(
    ("query", "dealt_by"),
    [
        (revenue_queries.arr_snapshot, ["subscription_id"]),
        (revenue_queries.arr_movements, ["subscription_id", "account_id"]),
        (revenue_queries.arr_bridge, ["subscription_id", "account_id"]),
        (revenue_queries.arr_cohorts, ["subscription_id", "account_id"]),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_rows_are_spread_before_they_multiply(spark, root, query, dealt_by):
    text = plan_text(query(spark, root))
    spread_by = re.findall(r"hashpartitioning\((\w+)#\d+, \d+\), REPARTITION_BY_NUM", text)
    assert set(spread_by) == set(dealt_by)
    assert "LeftSemi" not in text
