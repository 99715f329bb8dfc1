"""Incremental ingestion of extract files dropped into a landing folder.

The batch raw load rereads every extract; when the CRM delivers extracts as a
stream of files instead, this job picks up only the files it has not seen,
binds them to the declared schema and appends them to the raw table. Spark's
file source and sink record processed files in the checkpoint, so a restart
after a failure neither skips nor duplicates a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from recurring_revenue.schemas import RAW_TABLES
from recurring_revenue.sources.csv import READ_OPTIONS
from recurring_revenue.sources.raw import bind


def extract_stream(spark: SparkSession, landing: str, table: str, fmt: str = "csv") -> DataFrame:
    """A streaming DataFrame over the extract files of one table.

    CSV files are read as text with the header checked against the declared
    column names (never inferred) and then cast by name under ANSI rules, so a
    file with other columns or an uncastable value fails the stream instead of
    loading wrong rows. Parquet files are read with the declared schema.
    """
    declared = RAW_TABLES[table]
    if fmt == "csv":
        text = StructType([StructField(f.name, StringType(), True) for f in declared.fields])
        raw = spark.readStream.schema(text).options(**READ_OPTIONS).csv(landing)
    elif fmt == "parquet":
        raw = spark.readStream.schema(declared).parquet(landing)
    else:
        raise ValueError(f"unsupported extract format {fmt!r}")
    return bind(raw, declared, source=f"{table} extracts")


def ingest_new_extracts(
    spark: SparkSession, landing: str, table: str, dest: str, checkpoint: str, fmt: str = "csv"
) -> StreamingQuery:
    """Append the not-yet-seen extract files of one table to its raw table.

    Runs as an available-now stream: it processes every new file, then
    stops, so it can be scheduled like a batch job while keeping exactly-once
    file tracking in the checkpoint.
    """
    query = (
        extract_stream(spark, landing, table, fmt)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(dest)
    )
    query.awaitTermination()
    return query
