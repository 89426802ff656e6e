"""Incremental fact jobs against DuckDB statements and a step-by-step DuckDB replay."""

import datetime as dt
from dataclasses import replace

import duckdb
import pandas as pd
import pytest
from cabflow.jobs.warehouse_sql import MODEL_CTES
from cabflow.operators import trips
from cabflow.sinks import merges
from cabflow.sinks.catalog import Warehouse
from cabflow.sources.tables import RawTrips
from cabflow.streaming import trips as stream


def _replay_in_duckdb(sf_dir, months):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    fact, steps = None, []
    for k, month in enumerate(months):
        upto = ", ".join(f"'{m}'" for m in months[: k + 1])
        for name in ("yellow_trips", "green_trips"):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet') "
                        f"WHERE regexp_extract(source_file, '_(\\d{{4}}-\\d{{2}})', 1) IN ({upto})")
        for name in ("taxi_zones", "payment_types"):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
        c_k = con.execute(MODEL_CTES + "select * from fact").df()
        if fact is None:
            mark, loaded, skipped, fact = None, len(c_k), 0, c_k
        else:
            mark = fact.pickup_datetime.max()
            late = c_k[(c_k.pickup_datetime <= mark) & ~c_k.trip_id.isin(fact.trip_id)]
            new = c_k[c_k.pickup_datetime > mark]
            loaded, skipped = len(new), len(late)
            fact = pd.concat([fact[~fact.trip_id.isin(new.trip_id)], new], ignore_index=True)
        steps.append((month, None if mark is None else mark.to_pydatetime(), loaded, skipped))
    return fact, steps


def _few_trips(spark):
    """Made-up trips: one in February's file was picked up before the last one in January's."""
    days = {"2019-01": [(1, 5), (2, 3)], "2019-02": [(2, 2), (2, 9)]}
    rows = [{"VendorID": 1, "tpep_pickup_datetime": dt.datetime(2019, *day), "source_file": f"yellow_tripdata_{month}.parquet"}
            for month, picked in days.items() for day in picked]
    return RawTrips(yellow=spark.createDataFrame(rows, stream.YELLOW_RAW_SCHEMA), green=spark.createDataFrame([], stream.GREEN_RAW_SCHEMA),
                    fhv=None, zones=spark.createDataFrame([], "locationid int, borough string, zone string, service_zone string"),
                    payments=spark.createDataFrame([], "payment_type int, description string"))


def _stored_files(table):
    return {row[0] for row in table.selectExpr("_metadata.file_name").distinct().collect()}


def test_upsert_rewrites_only_partitions_with_a_replaced_row(spark):
    wh = Warehouse.fresh(spark, "upsert_files")
    schema = "k string, n int, day string"
    wh.replace(spark.createDataFrame([("a", 1, "x"), ("b", 1, "y"), (None, 1, None)], schema), "keyed", partition_by=["day"])
    kept = _stored_files(wh.table("keyed").where("day = 'x' or day is null"))
    batch = spark.createDataFrame([("c", 2, "x"), ("b", 2, "y"), ("d", 2, "z"), (None, 2, None)], schema)
    assert kept <= _stored_files(merges.upsert_partitions(batch.where("k is not null"), wh, "keyed", "k", "day"))
    merges.upsert_partitions(batch.where("k is not null"), wh, "keyed", "k", "day")  # repeated, it changes nothing
    table = merges.upsert_partitions(batch.where("k is null"), wh, "keyed", "k", "day")
    assert sorted(map(tuple, table.collect()), key=str) == sorted(
        [("a", 1, "x"), ("c", 2, "x"), ("b", 2, "y"), ("d", 2, "z"), (None, 1, None), (None, 2, None)], key=str)


def test_upsert_does_not_broadcast_many_keys(spark, monkeypatch):
    plans = []

    class Recorded(Warehouse):
        def replace(self, df, name, partition_by=None):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().replace(df, name, partition_by)

    monkeypatch.setattr(merges, "BROADCAST_ROW_LIMIT", 0, raising=False)
    wh = Recorded.fresh(spark, "upsert_keys")
    rows = spark.range(10).selectExpr("cast(id as string) k", "id n", "'x' day")
    wh.replace(rows, "keyed", partition_by=["day"])
    merges.upsert_partitions(rows.selectExpr("k", "n + 1 as n", "day"), wh, "keyed", "k", "day")
    assert any("Join" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
