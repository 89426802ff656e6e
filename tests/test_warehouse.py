"""The warehouse models against independent DuckDB statements at two scales."""

import pytest

from cabflow.jobs import warehouse, warehouse_sql
from expected import assert_same_bag, duck

CASES = [
    (warehouse.run_stage_yellow, warehouse_sql.STAGE_YELLOW_SQL),
    (warehouse.run_stage_green, warehouse_sql.STAGE_GREEN_SQL),
    (warehouse.run_stage_fhv, warehouse_sql.STAGE_FHV_SQL),
    (warehouse.run_union_trips, warehouse_sql.UNION_TRIPS_SQL),
    (warehouse.run_clean_trips, warehouse_sql.CLEAN_TRIPS_SQL),
    (warehouse.run_dim_zones, warehouse_sql.DIM_ZONES_SQL),
    (warehouse.run_dim_vendors, warehouse_sql.DIM_VENDORS_SQL),
    (warehouse.run_fact_trips_full, warehouse_sql.FACT_TRIPS_SQL),
    (warehouse.run_monthly_zone_revenue, warehouse_sql.MONTHLY_ZONE_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_matches_sql(spark, sf_mid, job, sql):
    assert_same_bag(job(spark, sf_mid), duck(sf_mid, sql))


def test_clean_trips_unique_and_keyed(spark, sf_small):
    from pyspark.sql import functions as F

    clean = warehouse.run_clean_trips(spark, sf_small)
    stats = clean.agg(F.count("*").alias("n"), F.count_distinct("trip_id").alias("k"),
                      F.min(F.length("trip_id")).alias("lo"),
                      F.max(F.length("trip_id")).alias("hi")).first()
    assert stats.n == stats.k and stats.lo == stats.hi == 32


def test_mart_counts_sum_to_fact_rows(spark, sf_small):
    from pyspark.sql import functions as F

    fact = warehouse.run_fact_trips_full(spark, sf_small)
    mart = warehouse.run_monthly_zone_revenue(spark, sf_small)
    assert mart.agg(F.sum("total_monthly_trips")).first()[0] == fact.count()


ODD_CASES = [
    (warehouse.run_clean_trips, warehouse_sql.CLEAN_TRIPS_SQL),
    (warehouse.run_fact_trips_full, warehouse_sql.FACT_TRIPS_SQL),
    (warehouse.run_monthly_zone_revenue, warehouse_sql.MONTHLY_ZONE_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_model_matches_sql_on_odd_rows(spark, sf_odd, job, sql):
    assert_same_bag(job(spark, sf_odd), duck(sf_odd, sql))
