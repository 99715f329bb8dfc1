"""Reading the raw CRM extracts, bound by column name to their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recurring_revenue.schemas import EXCHANGE_RATES, RAW_TABLES


class SourceSchemaError(ValueError):
    """A source that lacks a declared column or holds one of another type."""


def bind(df: DataFrame, schema: StructType, *, source: str = "source", strict: bool = False) -> DataFrame:
    """Select the declared columns by name, in declared order, with declared types.

    Never binds by position and never infers. A missing column fails here, on
    the driver, before any data is read. A column of another type fails here
    when strict, otherwise it is cast under ANSI rules so that a value which
    cannot take the declared type fails the job instead of becoming NULL.
    Extra source columns are ignored, or refused when strict.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise SourceSchemaError(f"{source} lacks declared column(s): {', '.join(missing)}")
    if strict:
        declared = {f.name for f in schema.fields}
        extra = [n for n in have if n not in declared]
        if extra:
            raise SourceSchemaError(f"{source} has undeclared column(s): {', '.join(extra)}")
        wrong = [
            f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            for f in schema.fields
            if have[f.name] != f.dataType
        ]
        if wrong:
            raise SourceSchemaError(f"{source} has columns of undeclared types: {'; '.join(wrong)}")
    return df.select(
        *[
            F.col(f"`{f.name}`") if have[f.name] == f.dataType else F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str, *, strict: bool = False) -> DataFrame:
    """One raw extract from a folder of Parquet files named after the tables."""
    schema = RAW_TABLES[name]
    return bind(spark.read.parquet(raw_path(root, name)), schema, source=name, strict=strict)


class RawTables:
    """Lazy access to the raw extracts under one folder.

    Each attribute read builds a fresh scan; Catalyst prunes columns and
    pushes filters into it, so callers never pay for columns they drop.
    """

    def __init__(self, spark: SparkSession, root: str, *, strict: bool = False):
        self.spark = spark
        self.root = root
        self.strict = strict

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name, strict=self.strict)

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def contracts(self) -> DataFrame:
        return self.table("contracts")

    @property
    def opportunities(self) -> DataFrame:
        return self.table("opportunities")

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @property
    def subscription_lines(self) -> DataFrame:
        return self.table("subscription_lines")

    @property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def exchange_rates(self) -> DataFrame:
        path = raw_path(self.root, "exchange_rates")
        return bind(self.spark.read.parquet(path), EXCHANGE_RATES, source="exchange_rates", strict=self.strict)
