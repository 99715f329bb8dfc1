from __future__ import annotations

import datetime as dt
import os

import pytest
import scenario as sc
from pyspark.sql import functions as F

from recurring_revenue import schemas
from recurring_revenue.sources import publish as pub
from recurring_revenue.sources.raw import SourceSchemaError, bind

D = dt.date


def test_bind_refuses_missing_and_strict_types(spark):
    df = spark.createDataFrame([("A1", "x")], "account_id string, account_name string")
    with pytest.raises(SourceSchemaError):
        bind(df, schemas.ACCOUNTS)
    typed = spark.createDataFrame([("P1", "n", "f", "recurring", "true")], "product_id string, product_name string, product_family string, charge_type string, is_arr_eligible string")
    with pytest.raises(SourceSchemaError):
        bind(typed, schemas.PRODUCTS, strict=True)
    assert bind(typed, schemas.PRODUCTS).collect()[0]["is_arr_eligible"] is True


def test_publish_table_overwrites_whole_table(spark, scratch):
    schema = "snapshot_date date, v int"
    location = f"{scratch}/t"
    pub.publish_table(spark.createDataFrame([(D(2025, 1, 31), 1), (D(2025, 2, 28), 2)], schema), location, ["snapshot_date"])
    back = pub.publish_table(spark.createDataFrame([(D(2025, 2, 28), 3)], schema), location, ["snapshot_date"])
    assert back.columns == ["snapshot_date", "v"]
    assert [tuple(r) for r in back.collect()] == [(D(2025, 2, 28), 3)]


def test_publish_contracted_refuses_before_writing(spark, scratch):
    good = spark.createDataFrame([], schemas.ARR_MOVEMENT_CONTRACT)
    wide = good.withColumn("movement_amount", F.col("movement_amount").cast("decimal(28,2)"))
    location = f"{scratch}/fct"
    with pytest.raises(pub.ContractError):
        pub.publish_contracted(wide, location, schemas.ARR_MOVEMENT_CONTRACT)
    assert not os.path.exists(location)
    with pytest.raises(pub.ContractError):
        pub.publish_contracted(good.withColumn("extra", F.lit(1)), location, schemas.ARR_MOVEMENT_CONTRACT)
    with pytest.raises(pub.ContractError):
        pub.publish_contracted(good.select(*reversed(good.columns)), location, schemas.ARR_MOVEMENT_CONTRACT)
    assert not os.path.exists(location)
    assert pub.publish_contracted(good, location, schemas.ARR_MOVEMENT_CONTRACT).count() == 0


def test_publish_view_replaces_name(spark):
    pub.publish_view(spark.createDataFrame([(1,)], "x int"), "some_view")
    pub.publish_view(spark.createDataFrame([(2,)], "x int"), "some_view")
    assert [r[0] for r in spark.table("some_view").collect()] == [2]


def test_mart_build_is_invisible_until_committed(spark, scratch):
    store = pub.MartStore(spark, f"{scratch}/marts")
    with pytest.raises(LookupError):
        store.latest()
    build = store.begin()
    build.write("t", spark.createDataFrame([(1,)], "x int"))
    with pytest.raises(LookupError):
        store.latest()
    build.commit()
    assert store.latest() == build.build_id
    unfinished = store.begin()
    unfinished.write("t", spark.createDataFrame([(9,)], "x int"))
    assert [r[0] for r in store.read("t").collect()] == [1]
