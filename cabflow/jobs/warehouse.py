"""Warehouse model jobs: staging, clean trips, star schema and revenue mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import trips
from cabflow.plans.models import Models
from cabflow.session import configure
from cabflow.sinks.catalog import Warehouse
from cabflow.sources.tables import RawTrips

DATABASE = "trips_dw"


def models(spark: SparkSession, data_dir: str, window: tuple | None = None) -> Models:
    configure(spark)
    return Models(RawTrips.load(spark, data_dir), window)


def run_stage_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips, published as a view."""
    m = models(spark, data_dir)
    return Warehouse.fresh(spark, DATABASE).publish_view(m.stg_yellow_tripdata, "stg_yellow_tripdata")


def run_stage_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips, published as a view."""
    m = models(spark, data_dir)
    return Warehouse.fresh(spark, DATABASE).publish_view(m.stg_green_tripdata, "stg_green_tripdata")


def run_stage_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged for-hire trips, published as a view."""
    m = models(spark, data_dir)
    return Warehouse.fresh(spark, DATABASE).publish_view(m.stg_fhv_tripdata, "stg_fhv_tripdata")


def run_union_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow staged trips stacked and tagged by service."""
    m = models(spark, data_dir)
    return Warehouse.fresh(spark, DATABASE).publish_view(m.int_trips_unioned, "int_trips_unioned")


def run_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, keyed and payment-enriched trips, stored as a table."""
    m = models(spark, data_dir)
    return Warehouse.fresh(spark, DATABASE).replace(m.int_trips, "int_trips")


def run_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone lookup stored as a table, then the zone dimension stored from it."""
    m = models(spark, data_dir)
    wh = Warehouse.fresh(spark, DATABASE)
    lookup = wh.replace(m.taxi_zone_lookup, "taxi_zone_lookup")
    return wh.replace(trips.dim_zones(lookup), "dim_zones")


def run_dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors present in the fact, with names, stored as a table."""
    m = models(spark, data_dir)
    return Warehouse.fresh(spark, DATABASE).replace(m.dim_vendors, "dim_vendors")


def run_fact_trips_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27-column fact, checked against its column contract, stored as a table."""
    from cabflow.operators.quality import enforce_contract

    m = models(spark, data_dir)
    fact = enforce_contract(m.fct_trips, trips.FACT_TYPES)
    return Warehouse.fresh(spark, DATABASE).replace(fact, "fct_trips")


def run_monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue mart, computed from raw trips in one plan and stored as a table."""
    m = models(spark, data_dir)
    return Warehouse.fresh(spark, DATABASE).replace(m.fct_monthly_zone_revenue, "fct_monthly_zone_revenue")
