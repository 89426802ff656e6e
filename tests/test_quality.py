"""Data-quality jobs against DuckDB statements, and checks that catch planted faults."""

import datetime as dt
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cabflow.jobs import quality as jobs
from cabflow.jobs import quality_sql
from cabflow.operators import quality, trips
from cabflow.plans import warehouse as plan
from cabflow.sinks.catalog import Warehouse
from cabflow.sources.tables import RawTrips
from expected import assert_same_bag, duck

CASES = [
    (jobs.run_not_null_violations, quality_sql.NOT_NULL_VIOLATIONS_SQL),
    (jobs.run_unique_trip_id_violations, quality_sql.UNIQUE_TRIP_ID_VIOLATIONS_SQL),
    (jobs.run_service_type_violations, quality_sql.SERVICE_TYPE_VIOLATIONS_SQL),
    (jobs.run_zone_relationship_violations, quality_sql.ZONE_RELATIONSHIP_VIOLATIONS_SQL),
    (jobs.run_revenue_key_duplicates, quality_sql.REVENUE_KEY_DUPLICATES_SQL),
    (jobs.run_quality_report, quality_sql.QUALITY_REPORT_SQL),
    (jobs.run_build_warehouse, quality_sql.BUILD_WAREHOUSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_job_matches_sql(spark, sf_mid, job, sql):
    # The given trips always fail a relationship test, so the jobs that test may not be strict here.
    tests = job in (jobs.run_build_warehouse, jobs.run_quality_report)
    assert_same_bag(job(spark, sf_mid, **({"strict": False} if tests else {})), duck(sf_mid, sql))


def test_fact_contract_matches_sql(spark, sf_mid):
    assert_same_bag(jobs.run_fact_schema_contract(spark, sf_mid),
                    duck(sf_mid, quality_sql.FACT_SCHEMA_CONTRACT_SQL))


def test_fact_contract_all_ok(spark, sf_small):
    rows = jobs.run_fact_schema_contract(spark, sf_small).collect()
    assert len(rows) == 27 and all(r.ok for r in rows)
    assert [r.position for r in rows] == list(range(1, 28))


def test_contract_catches_moved_retyped_and_extra_columns(spark):
    cols = list(trips.FACT_TYPES)
    # a fact with two columns swapped, one retyped and one extra
    swapped = [cols[1], cols[0]] + cols[2:]
    select = ", ".join(
        f"cast(null as {'string' if c == 'vendor_id' else trips.FACT_TYPES[c]}) as {c}"
        for c in swapped) + ", 1 as surplus"
    df = spark.sql(f"select {select}")
    report = {r.column_name: r for r in quality.contract_report(spark, df, trips.FACT_TYPES).collect()}
    assert not report["trip_id"].ok and not report["vendor_id"].ok
    assert report["vendor_id"].actual_type == "string"
    assert report["surplus"].position is None and not report["surplus"].ok
    assert report["service_type"].ok
    with pytest.raises(quality.ContractError):
        quality.enforce_contract(df, trips.FACT_TYPES)


def test_checks_catch_planted_faults(spark):
    # made-up rows: a NULL, a repeated id, a bad service and an orphan zone id
    df = spark.createDataFrame(
        [("a", 1, "Green"), ("a", 2, "green"), (None, 3, "Yellow"), ("b", None, None)],
        "trip_id string, zone int, service_type string")
    zones = spark.createDataFrame([(1,), (2,)], "location_id int")
    assert quality.check_not_null(df, "trip_id").count() == 1
    assert [tuple(r) for r in quality.check_unique(df, "trip_id").collect()] == [("a", 2)]
    assert [tuple(r) for r in quality.check_accepted_values(
        df, "service_type", ["Green", "Yellow"]).collect()] == [("green", 1)]
    assert [tuple(r) for r in quality.check_relationship(df, "zone", zones, "location_id")
            .collect()] == [(3, 1)]
    assert quality.check_unique_combination(df, ["trip_id"]).count() == 1


def test_freshness_grades(spark):
    now = dt.datetime(2021, 1, 3, 0, 0, 0)
    for hours, grade in [(1, "pass"), (30, "warn"), (50, "error")]:
        df = spark.createDataFrame([(now - dt.timedelta(hours=hours),)], "ts timestamp_ntz")
        r = quality.source_freshness(df, "ts", now).first()
        assert r.status == grade and abs(r.age_hours - hours) < 1e-9
    empty = spark.createDataFrame([(None,)], "ts timestamp_ntz")
    assert quality.source_freshness(empty, "ts", now).first().status == "error"


def test_quality_report_on_odd_rows(spark, sf_odd):
    assert_same_bag(jobs.run_quality_report(spark, sf_odd, strict=False), duck(sf_odd, quality_sql.QUALITY_REPORT_SQL))


def test_windowed_build_counts_only_the_window(spark, sf_small):
    import datetime as dt

    window = (dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1))
    counts = {r.model: r.row_count for r in jobs.run_build_warehouse(spark, sf_small, window).collect()}
    expected = duck(sf_small, """
        select (select count(*) from green_trips where VendorID is not null
                  and lpep_pickup_datetime >= timestamp '2019-01-01'
                  and lpep_pickup_datetime < timestamp '2019-02-01') as g,
               (select count(*) from fhv_trips where dispatching_base_num is not null
                  and pickup_datetime >= timestamp '2019-01-01'
                  and pickup_datetime < timestamp '2019-02-01') as f,
               (select count(*) from taxi_zones) as z""").iloc[0]
    assert counts["stg_green_tripdata"] == expected.g
    assert counts["stg_fhv_tripdata"] == expected.f
    assert counts["taxi_zone_lookup"] == expected.z == counts["dim_zones"]
    assert counts["int_trips"] <= counts["int_trips_unioned"]


def test_nothing_is_built_on_a_failed_model(spark, sf_small):
    raw, wh = RawTrips.load(spark, sf_small), Warehouse.fresh(spark, "gated")
    # Trips between zones that the dimension has, so that all tests can pass.
    known = [F.col(c).between(1, 263) for c in ("PULocationID", "DOLocationID")]
    clean = replace(raw, green=raw.green.where(known[0] & known[1]), yellow=raw.yellow.where(known[0] & known[1]))
    assert {r.status for r in plan.gated_build(clean, wh).collect()} == {"passed"}
    built = {name: wh.table(name).count() for name in ("fct_trips", "dim_vendors", "fct_monthly_zone_revenue")}
    # A payment code that is listed twice, made up for the test.
    broken = replace(clean, payments=raw.payments.union(raw.payments.limit(1)), green=clean.green.limit(10))
    with pytest.raises(plan.DataTestFailure) as failure:
        plan.gated_build(broken, wh)
    got = {r.model: (r.status, r.failed_tests, r.row_count) for r in failure.value.report.collect()}
    assert got["payment_type_lookup"] == ("failed", 1, 8)
    skipped = {"int_trips", "fct_trips", "dim_vendors", "fct_monthly_zone_revenue"}
    assert {name for name, result in got.items() if result == ("skipped", 0, None)} == skipped
    assert {name for name, result in got.items() if result[0] == "passed"} == set(plan.MODELS) - skipped - {"payment_type_lookup"}
    assert {name: wh.table(name).count() for name in built} == built


def test_given_trips_fail_the_relationship_tests(spark, sf_small):
    got = {r.model: tuple(r[1:]) for r in jobs.run_gated_warehouse_build(spark, sf_small, strict=False).collect()}
    expected = duck(sf_small, quality_sql.BUILD_WAREHOUSE_SQL).set_index("model").row_count
    tests = duck(sf_small, quality_sql.QUALITY_REPORT_SQL)
    failed = ((tests.model == "fct_trips") & (tests.status == "fail")).sum()
    assert failed > 0 and got["fct_trips"] == ("failed", failed, expected["fct_trips"])
    assert got["dim_vendors"] == got["fct_monthly_zone_revenue"] == ("skipped", 0, None)
    assert all(got[m] == ("passed", 0, expected[m]) for m in set(got) - {"fct_trips", "dim_vendors", "fct_monthly_zone_revenue"})


def test_value_drift_is_the_greatest_distance_of_shares(spark, sf_small):
    got = {(r.service, r.file_month, r.column_name): r[3:] for r in jobs.run_monthly_value_drift(spark, sf_small).collect()}
    raw = RawTrips.load(spark, sf_small)
    expected = {}
    for service, table in (("green", raw.green), ("yellow", raw.yellow)):
        pdf = table.toPandas()
        months = dict(list(pdf.groupby(pdf.source_file.str.extract(r"_(\d{4}-\d{2})")[0])))
        for month, now in months.items():
            before = months.get(str(pd.Period(month) - 1))
            for column in [c for c, t in table.dtypes if t in ("bigint", "double")]:
                a, b = (np.sort(x[column].dropna().to_numpy(float)) if x is not None else [] for x in (now, before))
                at = np.concatenate([a, b])
                shift = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max() if len(a) and len(b) else None
                expected[service, month, column] = (now[column].isna().mean(), None if before is None else before[column].isna().mean(), shift)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == tuple(None if v is None else pytest.approx(v, abs=1e-12) for v in values), key
