"""Publishing relations: named views, overwritten tables, contracted facts and
whole mart builds that become visible only once every table is written."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ContractError(ValueError):
    """A frame whose column names, order or types differ from its contract."""


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's checkpoint folder: spark.checkpoint.dir, or the folder
    set on the context at run time; None when neither is set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    return path.rstrip("/") if path else None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and lineage cuts: the checkpoint
    folder, which a cluster points at storage every executor can reach. Only a
    local session without one falls back to the warehouse folder."""
    path = checkpoint_dir(spark)
    if not path and spark.conf.get("spark.master", "").startswith("local"):
        path = spark.conf.get("spark.sql.warehouse.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to storage that all machines share")
    return path.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once into the shared folder and continue from the
    stored copy.

    For a result that a job reads several times: each use reads the stored
    rows instead of recomputing them, and the lineage is cut, so a lost
    executor costs a re-read rather than a recomputation from the extracts.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation under a name without storing it; later jobs read it
    with spark.table(name). Registering the name again replaces it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, location: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Store a relation at a location, replacing all earlier content, and
    return the stored table read back.

    The overwrite is static, so a partition present earlier but absent from
    this write does not survive.
    """
    parts = list(partition_by)
    writer = _clustered(df, parts).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(location)
    return read_table(df.sparkSession, location, df.schema if parts else None)


def _clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Before a partitioned write, gather each partition value's rows into few
    tasks so the write makes about one file per value instead of one per task
    and value. The rebalance lets adaptive execution split a value too large
    for one task and merge small ones, so a hot date is still written in
    parallel."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def read_table(spark: SparkSession, location: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table back. With its schema, a partitioned table keeps
    the written column order and types, and may be empty."""
    if schema is None:
        return spark.read.parquet(location)
    return spark.read.schema(schema).parquet(location).select(*schema.names)


def contract_mismatches(schema: StructType, contract: StructType) -> list[str]:
    """Differences in names, order and types; nullability is ignored."""
    have = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in contract.fields]
    if have == want:
        return []
    out: list[str] = []
    have_names = [n for n, _ in have]
    want_names = [n for n, _ in want]
    for n in want_names:
        if n not in have_names:
            out.append(f"missing column {n}")
    for n in have_names:
        if n not in want_names:
            out.append(f"extra column {n}")
    have_types, want_types = dict(have), dict(want)
    for n in want_names:
        if n in have_types and have_types[n] != want_types[n]:
            out.append(f"{n} is {have_types[n]}, contract says {want_types[n]}")
    if not out:
        out.append(f"column order {have_names} differs from {want_names}")
    return out


def enforce_contract(df: DataFrame, contract: StructType, name: str = "relation") -> DataFrame:
    """Refuse a frame that does not match its contract exactly. Nothing is
    cast or trimmed to fit, so a wrong frame never reaches storage."""
    problems = contract_mismatches(df.schema, contract)
    if problems:
        raise ContractError(f"{name} does not match its contract: {'; '.join(problems)}")
    return df


def publish_contracted(
    df: DataFrame, location: str, contract: StructType, partition_by: Iterable[str] = (), name: str = "relation"
) -> DataFrame:
    """Check the schema against the contract before any write, then publish."""
    enforce_contract(df, contract, name)
    return publish_table(df, location, partition_by)


class MartStore:
    """Whole-build publishing of a set of tables under one root.

    A build writes every table into its own new folder and, only after all
    of them are stored, a manifest naming the tables and their row counts.
    Readers take the newest build that has a manifest, so a build stopped
    half-way is never seen and a rerun produces a complete newer build that
    replaces the earlier content for every reader. Earlier builds stay in
    storage for audit until an expiry rule of the storage removes them.
    """

    MANIFEST_SCHEMA = "build_id string, table_name string, row_count bigint, table_schema string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _builds(self) -> str:
        return f"{self.root}/builds"

    def begin(self) -> Build:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return Build(self, f"{stamp}-{uuid.uuid4().hex[:8]}")

    def write(self, tables: Mapping[str, DataFrame], partition_by: Mapping[str, Iterable[str]] | None = None) -> str:
        build = self.begin()
        for name, df in tables.items():
            build.write(name, df, (partition_by or {}).get(name, ()))
        return build.commit()

    def manifest(self, build_id: str | None = None) -> DataFrame:
        """Table names and row counts of a build (the newest complete one by default)."""
        build_id = build_id or self.latest()
        return self.spark.read.schema(self.MANIFEST_SCHEMA).json(f"{self._builds()}/{build_id}/manifest")

    def latest(self) -> str:
        try:
            ids = self.spark.read.schema("build_id string").json(f"{self._builds()}/*/manifest")
            row = ids.agg(F.max("build_id").alias("b")).first()
        except Exception as exc:
            raise LookupError(f"no complete build under {self.root}") from exc
        if row is None or row["b"] is None:
            raise LookupError(f"no complete build under {self.root}")
        return row["b"]

    def read(self, name: str, build_id: str | None = None) -> DataFrame:
        """A table of a build (the newest complete one by default)."""
        build_id = build_id or self.latest()
        entry = self.manifest(build_id).where(F.col("table_name") == name).first()
        if entry is None:
            raise LookupError(f"build {build_id} has no table {name}")
        schema = StructType.fromJson(json.loads(entry["table_schema"]))
        return read_table(self.spark, f"{self._builds()}/{build_id}/{name}", schema)


class Build:
    """One build in progress: tables written so far are readable by the
    build itself (to cut lineage between steps) but by nobody else until
    commit() writes the manifest."""

    def __init__(self, store: MartStore, build_id: str):
        self.store = store
        self.build_id = build_id
        self.folder = f"{store._builds()}/{build_id}"
        self.tables: dict[str, tuple[int, str]] = {}

    def write(self, name: str, df: DataFrame, partition_by: Iterable[str] = ()) -> DataFrame:
        """Store one table of the build and return it read back. Its row
        count is observed while it is written, so no second pass counts it."""
        parts = list(partition_by)
        observed = Observation(f"rows_{name}")
        writer = _clustered(df, parts).observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(f"{self.folder}/{name}")
        self.tables[name] = (int(observed.get["rows"]), df.schema.json())
        return read_table(self.store.spark, f"{self.folder}/{name}", df.schema)

    def commit(self) -> str:
        spark = self.store.spark
        counts = [(self.build_id, name, rows, schema) for name, (rows, schema) in self.tables.items()]
        manifest = spark.createDataFrame(counts, MartStore.MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("errorifexists").json(f"{self.folder}/manifest")
        return self.build_id
