"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from recurring_revenue.sources.publish import shared_dir


# Small row groups, so that writers of long arrays hold little in memory.
ROW_GROUP_BYTES = 32 << 20


def new_location(spark: SparkSession, name: str) -> str:
    """A folder name not used before, under the session's shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once as Parquet to the shared folder and read it back.

    Later steps read the stored columns they need instead of computing the
    frame again, and a lost executor costs a re-read only. The folder stays
    after the job; its name starts with `name`, so an expiry rule of the
    storage can remove it.
    """
    spark = df.sparkSession
    location = new_location(spark, name)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(location)
    return spark.read.schema(df.schema).parquet(location)
