"""Certification queries of the published metric over a folder of extracts.

Each function takes (spark, root).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recurring_revenue.operators import reconcile as rc
from recurring_revenue.plans.pipeline import RevenuePipeline


def join_preserves_arr(spark: SparkSession, root: str) -> DataFrame:
    """Month ends whose Ending ARR total changes when the snapshot is joined
    to the account dimension (a repeated account multiplies, a missing one drops)."""
    p = RevenuePipeline(spark, root)
    return rc.join_drift(
        p.snapshot, p.account_dimension, "account_id", "ending_arr", ("certified_ending_arr", "joined_ending_arr")
    )
