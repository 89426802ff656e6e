"""Fleet jobs: vehicles needed by zone, where vehicles drift to, and how long trips will take."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.jobs.warehouse import DATABASE, models
from cabflow.operators import fleet
from cabflow.operators.demand import ZONE, forecast_demand
from cabflow.operators.durations import fit_durations
from cabflow.operators.trips import TRIP_KEY
from cabflow.sinks.catalog import Warehouse


def run_zone_vehicle_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles that must stand ready at midnight, per service, zone and day."""
    return fleet.vehicle_need(models(spark, data_dir).fct_trips)


def run_poolable_rides(spark: SparkSession, data_dir: str, max_gap: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Rides each route could save if riders setting off close together shared a vehicle."""
    return fleet.poolable_rides(models(spark, data_dir).int_trips, max_gap)


def run_zone_drift_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's share of pickups, and of vehicles that keep following the riders."""
    m = models(spark, data_dir)
    return fleet.drift_shares(m.fct_trips, m.dim_zones)


def run_predict_trip_duration(spark: SparkSession, data_dir: str, learn_from: int = 2019, predict: int = 2020,
                              shortest: int = 1, longest: int = 180) -> DataFrame:
    """Learn durations from one year's trips and predict those of another; outliers take no part."""
    wh = Warehouse.fresh(spark, DATABASE)
    fact = models(spark, data_dir).fct_trips.where(F.col("trip_duration_minutes").between(shortest, longest))
    known = wh.replace(fact.select(
        "trip_id", "service_type", "pickup_datetime", "pickup_location_id", "dropoff_location_id", "rate_code_id",
        "trip_distance", "trip_duration_minutes"), "timed_trips")
    year = F.year("pickup_datetime")
    model = fit_durations(known.where(year == learn_from), wh)
    return model.predict(known.where(year == predict)).select(
        "trip_id", F.col("trip_duration_minutes").alias("actual_minutes"), "predicted_minutes")


def run_forecast_zone_demand(spark: SparkSession, data_dir: str, month: str = "2020-12") -> DataFrame:
    """Forecast and actual pickups of every service and zone for each day of ``month``."""
    # Clean trips hold one trip for each key, so counting needs no other column.
    clean = models(spark, data_dir).int_trips_unioned.select(*TRIP_KEY).where("pickup_location_id is not null").distinct()
    daily = clean.groupBy(*ZONE, F.to_date("pickup_datetime").alias("day")).agg(F.count("*").alias("pickups"))
    return forecast_demand(Warehouse.fresh(spark, DATABASE).replace(daily, "daily_pickups"), dt.date.fromisoformat(f"{month}-01"))
