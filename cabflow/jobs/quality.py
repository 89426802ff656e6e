"""Data-quality jobs over the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.jobs.warehouse import DATABASE, models
from cabflow.operators import quality, trips
from cabflow.plans import warehouse as plan
from cabflow.session import configure
from cabflow.sinks.catalog import Warehouse
from cabflow.sources.tables import RawTrips


def _built(spark: SparkSession, data_dir: str, tests: list[tuple]) -> plan.BuiltWarehouse:
    """The models that ``tests`` read, stored so that each is computed once."""
    configure(spark)
    return plan.materialize(RawTrips.load(spark, data_dir), Warehouse.fresh(spark, DATABASE),
                            only=plan.tested_models(tests))


def run_build_warehouse(spark: SparkSession, data_dir: str, window: tuple | None = None,
                        strict: bool = True) -> DataFrame:
    """Build every model in order, run the declared tests, report rows per model.

    The build fails when a test fails, after all results are stored and logged;
    with ``strict=False`` it only logs them.
    """
    configure(spark)
    return plan.build_warehouse(RawTrips.load(spark, data_dir),
                                Warehouse.fresh(spark, DATABASE), window, strict)


def run_not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 not-null tests: NULL count and status per tested column."""
    return plan.not_null_violations(_built(spark, data_dir, plan.NOT_NULL_TESTS).tables)


def run_unique_trip_id_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five uniqueness tests: every repeated non-NULL value with its count."""
    return plan.unique_violations(_built(spark, data_dir, plan.UNIQUE_TESTS).tables)


def run_service_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted-values test of service_type in clean trips, the fact and the mart."""
    return plan.accepted_values_violations(_built(spark, data_dir, plan.ACCEPTED_VALUES_TESTS).tables)


def run_zone_relationship_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact location ids missing from the zone dimension."""
    return plan.relationship_violations(_built(spark, data_dir, plan.RELATIONSHIP_TESTS).tables)


def run_revenue_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated zone/month/service keys in the revenue mart."""
    mart = models(spark, data_dir).fct_monthly_zone_revenue  # read once, so nothing is stored
    return plan.unique_combination_violations({"fct_monthly_zone_revenue": mart})


def run_quality_report(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    """All 35 declared tests with failures and status; a failed test fails the job unless ``strict`` is off."""
    tests = (plan.NOT_NULL_TESTS + plan.UNIQUE_TESTS + plan.ACCEPTED_VALUES_TESTS + plan.RELATIONSHIP_TESTS
             + plan.UNIQUE_COMBINATION_TESTS)
    built = _built(spark, data_dir, tests)
    return plan.checked_report(built, strict)


def run_fact_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact's 27-column contract checked on the fact as produced."""
    return quality.contract_report(spark, models(spark, data_dir).fct_trips, trips.FACT_TYPES)


def run_gated_warehouse_build(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    """Build the warehouse, test each model once it stands, and skip what reads a model that failed."""
    configure(spark)
    return plan.gated_build(RawTrips.load(spark, data_dir), Warehouse.fresh(spark, DATABASE), strict=strict)


def run_monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every numeric column of the taxi files, how each month differs from the one before."""
    raw = models(spark, data_dir).raw
    return quality.monthly_value_drift(raw.green, "green").union(quality.monthly_value_drift(raw.yellow, "yellow"))
