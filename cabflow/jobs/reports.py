"""Report jobs over raw trips, the fact and the revenue mart."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.jobs.warehouse import DATABASE, models
from cabflow.operators import landings, reports, trips
from cabflow.operators.quality import source_freshness
from cabflow.operators.staging import resolve_pickup_time
from cabflow.sinks.catalog import Warehouse
from cabflow.sources.tables import read_table

log = logging.getLogger("cabflow")


def run_short_trip_count(spark: SparkSession, data_dir: str,
                         start=dt.datetime(2019, 11, 1), end=dt.datetime(2019, 12, 1),
                         max_miles: float = 1) -> DataFrame:
    """Green trips picked up in [start, end) with distance at most max_miles."""
    green = models(spark, data_dir).raw.green
    return reports.short_trip_count(green, "lpep_pickup_datetime", start, end, max_miles)


def run_zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trip records with a fare of exactly zero."""
    return reports.zero_fare_count(models(spark, data_dir).raw.yellow)


def run_distinct_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct yellow pickup location ids."""
    return reports.distinct_pickup_count(models(spark, data_dir).raw.yellow)


def run_vendors_between_dropoffs(spark: SparkSession, data_dir: str,
                                 low=dt.datetime(2019, 3, 1),
                                 high=dt.datetime(2019, 3, 15)) -> DataFrame:
    """Distinct yellow vendors dropped off within the closed range [low, high]."""
    yellow = models(spark, data_dir).raw.yellow
    return reports.vendors_between(yellow, "tpep_dropoff_datetime", low, high)


def run_longest_trip_day(spark: SparkSession, data_dir: str,
                         start=dt.datetime(2019, 11, 1), end=dt.datetime(2019, 12, 1),
                         below: float = 100) -> DataFrame:
    """Pickup day of the longest green trip under ``below`` miles in [start, end)."""
    green = models(spark, data_dir).raw.green
    return reports.longest_trip_day(green, "lpep_pickup_datetime", start, end, below)


def run_daily_longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every green pickup day, the longest distance under 100 miles."""
    green = models(spark, data_dir).raw.green
    return reports.daily_longest_trips(green, "lpep_pickup_datetime")


def run_top_pickup_zone_by_day(spark: SparkSession, data_dir: str,
                               day=dt.date(2019, 11, 18)) -> DataFrame:
    """Pickup zone name with the largest summed green total on one day."""
    m = models(spark, data_dir)
    return reports.top_pickup_zone(m.raw.green, m.raw.zones, "lpep_pickup_datetime", day)


def run_top_tip_destination(spark: SparkSession, data_dir: str, origin_id: int = 161,
                            candidate_ids=(88, 81, 133, 169),
                            start=dt.datetime(2019, 11, 1),
                            end=dt.datetime(2019, 12, 1)) -> DataFrame:
    """Candidate destination zone receiving the largest summed green tips from the origin."""
    m = models(spark, data_dir)
    return reports.top_tip_destination(m.raw.green, m.raw.zones, "lpep_pickup_datetime",
                                       origin_id, list(candidate_ids), start, end)


def run_top_revenue_zones(spark: SparkSession, data_dir: str, service: str = "Green",
                          year: int = 2020, k: int = 5) -> DataFrame:
    """The k zones earning most for one service and year, from the mart."""
    mart = models(spark, data_dir).fct_monthly_zone_revenue
    return reports.top_revenue_zones(mart, service, year, k)


def run_monthly_trip_total(spark: SparkSession, data_dir: str, service: str = "Green",
                           month=dt.date(2019, 10, 1)) -> DataFrame:
    """Total trips of one service in one month, from the mart."""
    mart = models(spark, data_dir).fct_monthly_zone_revenue
    return reports.monthly_trip_total(mart, service, month)


def run_top_pickup_zone_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and day, the pickup zone name with the largest summed total."""
    return reports.top_pickup_zone_per_day(models(spark, data_dir).fct_trips)


def run_zone_pair_tip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tips and trips per zone pair and service."""
    return reports.zone_pair_tip_totals(models(spark, data_dir).fct_trips)


def run_fhv_monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly for-hire trips, bases, shared rides and unknown pickup zones."""
    return reports.fhv_monthly_trip_counts(models(spark, data_dir).stg_fhv_tripdata)


def run_raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each raw trip table, of staged for-hire trips and of the mart."""
    m = models(spark, data_dir)
    parts = [
        reports.row_count(m.raw.yellow, "yellow_tripdata"),
        reports.row_count(m.raw.green, "green_tripdata"),
        reports.row_count(m.raw.fhv, "fhv_tripdata"),
        reports.row_count(m.stg_fhv_tripdata, "stg_fhv_tripdata"),
        reports.row_count(m.fct_monthly_zone_revenue, "fct_monthly_zone_revenue"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_approx_distinct_trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trip keys per service and pickup month, with exact row counts."""
    m = models(spark, data_dir)
    return (reports.approx_distinct_trips(m.raw.yellow, "Yellow", "tpep")
            .unionByName(reports.approx_distinct_trips(m.raw.green, "Green", "lpep")))


def run_trip_key_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-row identity against the 7-, 5- and 4-field trip keys, per service."""
    m = models(spark, data_dir)
    return (reports.trip_key_identities(m.raw.yellow, "yellow", "tpep")
            .unionByName(reports.trip_key_identities(m.raw.green, "green", "lpep")))


def run_duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and month, rows removed by deduplication and exact copies."""
    return reports.duplicate_trip_report(models(spark, data_dir).int_trips_unioned)


def run_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart against fact per service and month; the fact is stored once and read twice."""
    m = models(spark, data_dir)
    wh = Warehouse.fresh(spark, DATABASE)
    fact = wh.replace(m.fct_trips, "fct_trips")
    mart = wh.replace(trips.monthly_zone_revenue(fact), "fct_monthly_zone_revenue")
    return reports.revenue_reconciliation(fact, mart)


def run_resolve_pickup_time(spark: SparkSession, data_dir: str,
                            tables=("yellow_trips", "green_trips", "fhv_trips")) -> DataFrame:
    """Pickups of every trip table under one name; tables without a pickup column are
    reported as errors and add no rows."""
    out = None
    for name in tables:
        df = read_table(spark, data_dir, name)
        try:
            column = resolve_pickup_time(df)
        except ValueError as err:
            log.error("table %s refused: %s", name, err)
            continue
        part = df.select(F.lit(name).alias("source_table"),
                         F.col(column).cast("timestamp_ntz").alias("pickup_datetime"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no table has a pickup-time column")
    return out


def run_source_freshness(spark: SparkSession, data_dir: str,
                         now=dt.datetime(2021, 1, 2, 12, 0, 0)) -> DataFrame:
    """Age of the latest pickup of each raw source, graded pass / warn / error."""
    m = models(spark, data_dir)
    sources = [("green_tripdata", m.raw.green, "lpep_pickup_datetime"),
               ("yellow_tripdata", m.raw.yellow, "tpep_pickup_datetime"),
               ("fhv_tripdata", m.raw.fhv, "pickup_datetime")]
    out = None
    for label, df, ts in sources:
        graded = source_freshness(df, ts, now).select(
            F.lit(label).alias("source"), "latest", "age_hours", "status")
        out = graded if out is None else out.unionByName(graded)
    return out


def run_staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows staging drops, per source file; the rows themselves go to quarantine tables."""
    m = models(spark, data_dir)
    wh = Warehouse.fresh(spark, DATABASE)
    inputs = [("yellow", m.raw.yellow, "VendorID"), ("green", m.raw.green, "VendorID"),
              ("fhv", m.raw.fhv, "dispatching_base_num")]
    out = None
    for source, raw, required in inputs:
        wh.replace(raw.where(F.col(required).isNull()), f"rejected_{source}_trips")
        part = reports.staging_rejects(raw, source, required)
        out = part if out is None else out.unionByName(part)
    return out


def run_trip_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and month, fact trips with negative, zero or multi-day durations."""
    return reports.trip_duration_outliers(models(spark, data_dir).fct_trips)


def run_hot_zone_share(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per service and month, the k busiest pickup zones and their shares of trips and revenue."""
    return reports.hot_zone_share(models(spark, data_dir).fct_trips, k)


def run_fhv_base_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire base values stored under several spellings (case, spaces)."""
    return reports.fhv_base_hygiene(models(spark, data_dir).raw.fhv)


def run_zone_pair_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, month and zone pair, trip count and duration quartiles."""
    return reports.zone_pair_duration_profile(models(spark, data_dir).fct_trips)


def run_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's reported trips and revenue changed as further trip files landed."""
    raw = models(spark, data_dir).raw
    files = read_table(spark, data_dir, "file_landings")
    return landings.revenue_restatements(landings.landed_trips(raw.green, raw.yellow, files))


def run_quarterly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borough's quarterly revenue per service against the same quarter a year before."""
    return reports.quarterly_revenue_growth(models(spark, data_dir).fct_trips)


def run_zone_service_share(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Trips of all three services per pickup zone and month of one year."""
    m = models(spark, data_dir)
    return reports.zone_service_share(m.fct_trips, m.stg_fhv_tripdata, m.dim_zones,
                                      dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1))
