"""A table stored by month end whose months are replaced one by one.

Each version is a list of months with the folder that holds each. A new version
writes only the months that change and names the old folders for the others, so
unchanged data is neither read nor written again. Readers take the newest
complete list and never see old and new months mixed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MONTHS = "version string, month_end date, folder string, written_by string"


class MonthlyTable:
    """A table under `root` with the given schema, which has snapshot_date."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _lists(self) -> DataFrame:
        return self.spark.read.schema(MONTHS).json(f"{self.root}/versions/*")

    def versions(self) -> list[str]:
        """Complete versions, oldest first."""
        try:
            return sorted(r["version"] for r in self._lists().select("version").distinct().collect())
        except Exception as missing:
            if "PATH_NOT_FOUND" in str(missing):
                return []
            raise

    def months(self, version: str | None = None) -> DataFrame:
        """The months of a version (the newest by default), the folder of each
        and the version that wrote it."""
        known = self.versions()
        if not known:
            raise LookupError(f"nothing is published under {self.root}")
        return self._lists().where(F.col("version") == (version or known[-1]))

    def read(self, version: str | None = None) -> DataFrame:
        """The rows of a version. It has at most one folder a month."""
        folders = [r["folder"] for r in self.months(version).where("folder is not null").collect()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data")
        return reader.parquet(*folders).select(*self.schema.names)

    def publish(self, rows: DataFrame, month_ends: Iterable[dt.date], base: str | None = None) -> str:
        """Replace the given months by `rows` and return the new version; the
        others are taken over from `base`, the newest version if not named.

        Rows dated outside the months are refused. A month without rows becomes
        empty. A run that stops half-way changes nothing for readers; run again
        with the same base, it gives the same table.
        """
        replaced, known = set(month_ends), self.versions()
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"{stamp}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.root}/data/written={version}"
        inside = F.coalesce(F.col("snapshot_date").isin(list(replaced)), F.lit(False))
        stray = F.raise_error(F.lit("a row is dated outside the months to be replaced")).cast("date")
        dated = rows.select(*self.schema.names).withColumn("snapshot_date", F.when(inside, F.col("snapshot_date")).otherwise(stray))
        dated.hint("rebalance", "snapshot_date").write.mode("errorifexists").partitionBy("snapshot_date").parquet(folder)
        written = self.spark.read.schema(self.schema).parquet(folder).select("snapshot_date").distinct()
        filled = {r["snapshot_date"] for r in written.collect()}
        kept = self.months(base).collect() if known else []
        listed = [(version, r["month_end"], r["folder"], r["written_by"]) for r in kept if r["month_end"] not in replaced]
        listed += [(version, d, f"{folder}/snapshot_date={d}" if d in filled else None, version) for d in sorted(replaced)]
        self.spark.createDataFrame(listed, MONTHS).coalesce(1).write.mode("errorifexists").json(f"{self.root}/versions/{version}")
        return version
