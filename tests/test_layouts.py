"""Partitioned and clustered layouts: contents, lossless round trip and pruning."""

import datetime as dt

from pyspark.sql import functions as F

from cabflow.jobs import layouts as jobs
from cabflow.jobs import layouts_sql
from cabflow.operators import staging, trips
from cabflow.operators.reports import vendors_between
from cabflow.sinks import layouts
from cabflow.sinks.catalog import Warehouse
from cabflow.sources.tables import RawTrips, read_table
from cabflow.streaming import trips as stream
from expected import assert_same_bag, duck


def test_partitioned_by_day(spark, sf_mid):
    assert_same_bag(jobs.run_write_partitioned_by_day(spark, sf_mid),
                    duck(sf_mid, layouts_sql.WRITE_PARTITIONED_BY_DAY_SQL))


def test_clustered_by_dropoff(spark, sf_mid):
    assert_same_bag(jobs.run_write_clustered_by_dropoff(spark, sf_mid),
                    duck(sf_mid, layouts_sql.WRITE_CLUSTERED_BY_DROPOFF_SQL))


def test_round_trip_is_lossless_and_filters_prune(spark, sf_small):
    yellow = read_table(spark, sf_small, "yellow_trips")
    wh = Warehouse.fresh(spark, "layout_test")
    table = layouts.write_partitioned(yellow, wh, "by_day", "tpep_pickup_datetime")
    assert_same_bag(table.drop("pickup_date"), yellow.toPandas())
    low, high = dt.datetime(2019, 3, 1), dt.datetime(2019, 3, 2)
    picked = layouts.in_date_range(table, "tpep_pickup_datetime", low, high, "pickup_date",
                                   closed=False)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert picked.count() == yellow.where(
        (yellow.tpep_pickup_datetime >= low) & (yellow.tpep_pickup_datetime < high)).count()


def test_clustered_vendor_query_equals_raw(spark, sf_mid):
    yellow = read_table(spark, sf_mid, "yellow_trips")
    wh = Warehouse.fresh(spark, "cluster_test")
    table = layouts.write_clustered(yellow, wh, "by_dropoff", "tpep_dropoff_datetime", ["VendorID"])
    low, high = dt.datetime(2019, 3, 1), dt.datetime(2019, 3, 15)
    on_table = vendors_between(table, "tpep_dropoff_datetime", low, high,
                               partition_date="dropoff_date")
    on_raw = vendors_between(yellow, "tpep_dropoff_datetime", low, high)
    assert sorted(on_table.collect(), key=str) == sorted(on_raw.collect(), key=str)
    plan = on_table._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "dropoff_date" in plan


def test_stream_stores_one_file_a_date(spark, sf_small):
    raw = RawTrips.load(spark, sf_small)
    wh = Warehouse.fresh(spark, "stream_files")
    batch = staging.union_trips(staging.stage_green(raw.green), staging.stage_yellow(raw.yellow))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as many tasks as with large tables
    try:
        stream.merge_batch(batch, stream.TripStreamTargets(wh, raw.zones, raw.payments, ""))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    clean = wh.table(stream.CLEAN_TABLE)
    assert len(clean.inputFiles()) == clean.select("pickup_date").distinct().count()


def test_stream_adds_late_trips_without_rewriting_a_date(spark, sf_small):
    raw = RawTrips.load(spark, sf_small)
    wh = Warehouse.fresh(spark, "stream_late")
    targets = stream.TripStreamTargets(wh, raw.zones, raw.payments, "")
    first = staging.union_trips(staging.stage_green(raw.green), staging.stage_yellow(raw.yellow))
    first = first.where("fare_amount > 5 and pickup_datetime >= '2019-03-20' and pickup_datetime < '2019-04-10'")
    earlier = F.col("dropoff_datetime") - F.expr("interval 1 minute")
    # Made up for the test: some trips come again with an earlier dropoff, which replaces the stored ones.
    late = first.where("day(pickup_datetime) % 3 = 0").withColumn("dropoff_datetime", earlier)
    late = late.withColumn("fare_amount", F.lit(None).cast("decimal(18,3)"))
    stream.merge_batch(first, targets)
    files = set(wh.table(stream.CLEAN_TABLE).inputFiles())
    for batch in (late, first, late):  # the last two are replays
        stream.merge_batch(batch, targets)
    assert files < set(wh.table(stream.CLEAN_TABLE).inputFiles())
    clean = trips.clean_trips(first.unionByName(late), raw.payments)
    assert_same_bag(stream.clean_table(targets), clean.toPandas())
    mart = trips.monthly_zone_revenue(trips.fact_trips(clean, trips.dim_zones(raw.zones))).toPandas()
    assert_same_bag(stream.mart_table(targets), mart)
    # A new run counts its months anew, so totals that an interrupted run left wrong are mended.
    wh.replace(wh.table(stream.TOTALS_TABLE).limit(0).localCheckpoint(), stream.TOTALS_TABLE)
    stream.merge_batch(first, stream.TripStreamTargets(wh, raw.zones, raw.payments, ""))
    assert_same_bag(stream.mart_table(targets), mart)
