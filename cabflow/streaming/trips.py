"""Keep clean trips and the monthly zone revenue mart current as raw files arrive.

Raw yellow and green Parquet files stream from two landing folders. Each
micro-batch is staged and deduplicated once, and stored trips are never
rewritten: the table only gains rows, which say in ``counts`` whether a trip
begins (1) or stops (-1) to count. The survivor of a key is the minimum of
its rows under a fixed order, so comparing the new rows with the stored ones
of their keys gives the same answer as deduplicating all rows at once, and
replaying a batch changes nothing. The mart's sums and counts are kept, and
the new rows are added to them; only a stream's first batch counts its months
from the stored trips, as an earlier run may have stopped between the two.
Rows of any age count; a row later replaced in deduplication stops counting.
Progress lives in the checkpoint, so a restart neither loses nor repeats files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabflow.functions import month_of
from cabflow.operators import staging, trips
from cabflow.sinks.catalog import Warehouse
from cabflow.sinks.merges import met_keys, touched_partitions, with_met_keys
from cabflow.session import broadcast_if_small

CLEAN_TABLE = "int_trips"
MART_TABLE = "fct_monthly_zone_revenue"
TOTALS_TABLE = "int_zone_totals"
COUNTS = "counts"
_MEANS = {"avg_monthly_passenger_count": "passenger_count", "avg_monthly_trip_distance": "trip_distance"}
_SUMMED = [*trips.MART_AMOUNTS.values(), *_MEANS.values()]

YELLOW_RAW_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, "
    "source_file string")
GREEN_RAW_SCHEMA = (
    "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
    "passenger_count double, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type double, trip_type double, "
    "congestion_surcharge double, source_file string")


@dataclass
class TripStreamTargets:
    """Where the stream keeps its state: tables, lookups and the checkpoint."""

    warehouse: Warehouse
    zones: DataFrame
    payments: DataFrame
    checkpoint: str
    totals_hold: bool = False  # whether the kept totals are known to match the stored trips


def merge_batch(batch: DataFrame, targets: TripStreamTargets) -> None:
    """Fold one micro-batch of unioned trips into clean trips and the mart."""
    wh = targets.warehouse.bound_to(batch.sparkSession)
    if batch.isEmpty():
        return
    totals_held, targets.totals_hold = targets.totals_hold, False
    survivors = trips.clean_trips(batch.select(*staging.UNIONED), targets.payments)
    arrived = wh.replace(survivors.withColumn("pickup_date", F.to_date("pickup_datetime")), f"{CLEAN_TABLE}__batch")
    changes = _trip_changes(arrived, wh)
    if wh.exists(CLEAN_TABLE):
        changes.select(*wh.table(CLEAN_TABLE).columns).hint("rebalance", "pickup_date").write.insertInto(
            wh.qualified(CLEAN_TABLE))
    else:
        wh.replace(changes.hint("rebalance", "pickup_date"), CLEAN_TABLE, partition_by=["pickup_date"])
    if totals_held:
        totals = _zone_totals(changes, targets.zones).unionByName(wh.table(TOTALS_TABLE))
    else:
        month = F.trunc("pickup_date", "month").alias("revenue_month")
        touched = touched_partitions(arrived.select(month), "revenue_month")
        totals = _zone_totals(wh.table(CLEAN_TABLE).select("*", month).where(touched), targets.zones)
        if wh.exists(TOTALS_TABLE):
            totals = totals.unionByName(wh.table(TOTALS_TABLE).where(~F.coalesce(touched, F.lit(False))))
    added = [F.sum(c).cast(t).alias(c) for c, t in totals.dtypes if c not in trips.MART_KEY]
    staged = wh.replace(totals.groupBy(*trips.MART_KEY).agg(*added).coalesce(1), f"{TOTALS_TABLE}__batch")
    wh.replace(staged, TOTALS_TABLE)
    wh.replace(_revenue(staged), MART_TABLE)
    targets.totals_hold = True


def _trip_changes(arrived: DataFrame, wh: Warehouse) -> DataFrame:
    """The rows to add to the stored trips so that the first row of each key counts once and no other does."""
    begins = F.lit(1).alias(COUNTS)
    if not wh.exists(CLEAN_TABLE):
        return arrived.select("*", begins)
    stored = wh.table(CLEAN_TABLE).where(touched_partitions(arrived, "pickup_date"))
    met = met_keys(arrived, stored, wh, CLEAN_TABLE, trips.TRIP_KEY, "pickup_date")
    rivals = with_met_keys(stored.where(F.coalesce(touched_partitions(met, "pickup_date"), F.lit(False))), met, trips.TRIP_KEY)
    rivals = rivals.unionByName(with_met_keys(arrived, met, trips.TRIP_KEY).select("*", F.lit(0).alias(COUNTS)))
    rivals = rivals.groupBy(*arrived.columns).agg(F.sum(COUNTS).alias("_counted"))
    place = F.row_number().over(Window.partitionBy(*trips.TRIP_KEY).orderBy(*trips.trip_order()))
    changed = rivals.withColumn(COUNTS, ((place == 1).cast("int") - F.col("_counted")).cast("int"))
    changed = wh.replace(changed.where(F.col(COUNTS) != 0).drop("_counted"), f"{CLEAN_TABLE}__changed")
    return with_met_keys(arrived, met, trips.TRIP_KEY, "left_anti").select("*", begins).unionByName(changed)


def _zone_totals(changes: DataFrame, zones: DataFrame) -> DataFrame:
    """Per group of the mart, the sums and numbers of values by which these rows change it."""
    aggs = [F.sum(COUNTS).alias("total_monthly_trips")]
    for c in _SUMMED:
        value = F.when(F.col(COUNTS) < 0, -F.col(c)).otherwise(F.col(c))
        aggs += [F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,3)").alias(c),
                 F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col(COUNTS))), F.lit(0)).alias(f"{c}_values")]
    return (trips.enrich_zones(changes.drop("revenue_month"), trips.dim_zones(zones))
            .groupBy("pickup_zone", month_of("pickup_datetime").alias("revenue_month"), "service_type").agg(*aggs))


def _revenue(totals: DataFrame) -> DataFrame:
    """The mart that these totals make: sums and means are NULL where a group has no value."""
    amounts = [F.when(F.col(f"{c}_values") > 0, F.col(c)).alias(name) for name, c in trips.MART_AMOUNTS.items()]
    means = [F.try_divide(F.col(c).cast("double"), F.col(f"{c}_values")).alias(name) for name, c in _MEANS.items()]
    zone = F.coalesce("pickup_zone", F.lit(trips.UNKNOWN_ZONE)).alias("pickup_zone")
    return totals.select(zone, "revenue_month", "service_type", *amounts, "total_monthly_trips", *means)


def trip_stream(spark: SparkSession, landing_dir: str, service: str, schema: str,
                max_files: int | None = None) -> DataFrame:
    """Raw trip files of one service arriving in ``landing_dir/service`` as a stream."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(f"{landing_dir.rstrip('/')}/{service}")


def start_trip_stream(spark: SparkSession, landing_dir: str, targets: TripStreamTargets,
                      max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed and stops."""
    targets = TripStreamTargets(targets.warehouse, broadcast_if_small(targets.zones),
                                broadcast_if_small(targets.payments), targets.checkpoint)
    green = staging.stage_green(trip_stream(spark, landing_dir, "green", GREEN_RAW_SCHEMA, max_files))
    yellow = staging.stage_yellow(trip_stream(spark, landing_dir, "yellow", YELLOW_RAW_SCHEMA, max_files))
    unioned = staging.union_trips(green, yellow)
    writer = (unioned.writeStream.foreachBatch(lambda df, _: merge_batch(df, targets))
              .option("checkpointLocation", targets.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def clean_table(targets: TripStreamTargets) -> DataFrame:
    """The trips that count, from what the stream's sessions stored."""
    targets.warehouse.refresh(CLEAN_TABLE)
    stored = targets.warehouse.table(CLEAN_TABLE)
    replaced = stored.where(F.col(COUNTS) < 0).select(F.xxhash64(*trips.TRIP_KEY).alias("_hash")).distinct()
    begun = stored.where(F.col(COUNTS) > 0)
    # Of a key with a replaced trip, the first row is the one that counts now.
    latest = trips.dedupe_first(with_met_keys(begun, replaced, trips.TRIP_KEY), trips.TRIP_KEY, trips.trip_order())
    return with_met_keys(begun, replaced, trips.TRIP_KEY, "left_anti").unionByName(latest).select(*trips.CLEAN_COLUMNS)


def mart_table(targets: TripStreamTargets) -> DataFrame:
    """The stored mart, as written by the stream's sessions."""
    targets.warehouse.refresh(MART_TABLE)
    return targets.warehouse.table(MART_TABLE).select(
        "pickup_zone", "revenue_month", "service_type", *trips.MART_AMOUNTS,
        "total_monthly_trips", "avg_monthly_passenger_count", "avg_monthly_trip_distance")
