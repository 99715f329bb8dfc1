"""Publishing queries: a named view, an overwritten table and a contracted
fact, each read back from where it was published.

Tables go under the cluster's shared folder (spark.checkpoint.dir). The
*_SQL constants state the rows each returns in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recurring_revenue import schemas
from recurring_revenue.plans.pipeline import RevenuePipeline
from recurring_revenue.sources import publish as pub

PUBLISHED = "recurring_revenue/published"


def publish_view(spark: SparkSession, root: str) -> DataFrame:
    """Register the account dimension as dim_account and read it back by name."""
    return pub.publish_view(RevenuePipeline(spark, root).account_dimension, "dim_account")


PUBLISH_VIEW_SQL = "select account_id, account_name, segment, region from accounts"


def publish_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the ARR snapshot partitioned by snapshot_date, replacing all
    earlier content, and read it back."""
    location = f"{pub.shared_dir(spark)}/{PUBLISHED}/arr_snapshot"
    return pub.publish_table(RevenuePipeline(spark, root).snapshot, location, ["snapshot_date"])


def publish_contracted(spark: SparkSession, root: str) -> DataFrame:
    """Publish the movement fact only if it matches its contract; read it back."""
    location = f"{pub.shared_dir(spark)}/{PUBLISHED}/fct_arr_movement"
    movements = RevenuePipeline(spark, root).movements
    return pub.publish_contracted(movements, location, schemas.ARR_MOVEMENT_CONTRACT, name="fct_arr_movement")


