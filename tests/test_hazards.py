"""Small hand-made cases for the semantics that are easy to get wrong."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cabflow.functions import (row_hash_bytes, row_hash_hex, surrogate_key, to_amount, to_int,
                               trip_duration_minutes, vendor_name)
from cabflow.operators import staging, trips


def test_amounts_keep_three_decimals(spark):
    r = spark.createDataFrame([(12.5,), (None,)], "x double").select(to_amount("x").alias("d")).collect()
    assert r[0].d == Decimal("12.500") and r[1].d is None


def test_integer_casts_round_half_to_even(spark):
    df = spark.createDataFrame([(1.5,), (2.5,), (2.7,), (None,)], "x double")
    assert [r.i for r in df.select(to_int("x").alias("i")).collect()] == [2, 2, 3, None]


def test_bad_cast_fails_the_job(spark):
    df = spark.createDataFrame([("x",)], "x string")
    with pytest.raises(Exception):
        df.select(F.col("x").cast("int")).collect()


def test_duration_counts_minute_boundaries(spark):
    t = dt.datetime
    df = spark.createDataFrame([
        (t(2019, 1, 1, 10, 0, 59), t(2019, 1, 1, 10, 1, 1)),
        (t(2019, 1, 1, 10, 0, 0), t(2019, 1, 1, 10, 0, 59)),
        (t(2019, 1, 1, 10, 1, 1), t(2019, 1, 1, 10, 0, 59)),
        (t(2019, 1, 1, 10, 1, 1), None),
    ], "p timestamp_ntz, d timestamp_ntz")
    got = [r.m for r in df.select(trip_duration_minutes("p", "d").alias("m")).collect()]
    assert got == [1, 0, -1, None]


def _unioned(spark, rows):
    cols = ", ".join(f"{c} {t}" for c, t in [
        ("vendor_id", "int"), ("rate_code_id", "int"), ("pickup_location_id", "int"),
        ("dropoff_location_id", "int"), ("pickup_datetime", "timestamp_ntz"),
        ("dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
        ("passenger_count", "int"), ("trip_distance", "decimal(18,3)"), ("trip_type", "int"),
        ("fare_amount", "decimal(18,3)"), ("extra", "decimal(18,3)"), ("mta_tax", "decimal(18,3)"),
        ("tip_amount", "decimal(18,3)"), ("tolls_amount", "decimal(18,3)"),
        ("ehail_fee", "decimal(18,3)"), ("improvement_surcharge", "decimal(18,3)"),
        ("total_amount", "decimal(18,3)"), ("payment_type", "int"), ("service_type", "string")])
    return spark.createDataFrame(rows, cols)


def _row(dropoff, fare="1.000", payment=1, location=7):
    t = dt.datetime(2019, 1, 1, 10, 0)
    d = Decimal
    return (1, 1, location, 2, t, dropoff, "N", 1, d("1.000"), 1, d(fare), d("0"), d("0.5"),
            d("0"), d("0"), None, d("0.3"), d("1.8"), payment, "Green")


def _payments(spark):
    # the seven payment codes and their descriptions
    return spark.createDataFrame([(0, "Unknown"), (1, "Credit card"), (2, "Cash"), (3, "No charge"),
                                  (4, "Dispute"), (5, "Unknown"), (6, "Voided trip")],
                                 "payment_type bigint, description string")


def test_earliest_dropoff_survives_nulls_last(spark):
    t = dt.datetime
    rows = [_row(None), _row(t(2019, 1, 1, 10, 20)), _row(t(2019, 1, 1, 10, 10))]
    clean = trips.clean_trips(_unioned(spark, rows), _payments(spark)).collect()
    assert len(clean) == 1 and clean[0].dropoff_datetime == t(2019, 1, 1, 10, 10)


def test_ties_go_to_the_smallest_remaining_columns(spark):
    t = dt.datetime(2019, 1, 1, 10, 10)
    rows = [_row(t, fare="9.000"), _row(t, fare="2.000")]
    clean = trips.clean_trips(_unioned(spark, rows), _payments(spark)).collect()
    assert clean[0].fare_amount == Decimal("2.000")


def test_payment_codes_null_unlisted_and_unknown(spark):
    t = dt.datetime(2019, 1, 1, 10, 10)
    rows = [_row(t, payment=None, location=1), _row(t, payment=5, location=2),
            _row(t, payment=9, location=3)]
    got = {(r.payment_type, r.payment_type_description)
           for r in trips.clean_trips(_unioned(spark, rows), _payments(spark)).collect()}
    assert got == {(0, "Unknown"), (5, "Unknown"), (9, "Unknown")}


def test_three_identities(spark):
    t = dt.datetime(2019, 1, 1, 10, 0)
    df = spark.createDataFrame(
        [(1, t, t, 1, 23, 10.0, 1.0), (1, t, t, 12, 3, 10.0, 1.0), (1, t, t, 1, 23, 11.0, 1.0)],
        "v int, p timestamp_ntz, d timestamp_ntz, pu int, do int, fare double, dist double")
    seven = ["v", "p", "d", "pu", "do", "fare", "dist"]
    out = df.select(row_hash_hex(seven).alias("h7"), row_hash_bytes(seven[:5]).alias("h5"),
                    surrogate_key(["v", "p", "pu", F.lit("Green")]).alias("k")).collect()
    assert out[0].h7 == out[1].h7 != out[2].h7          # no separator: (1,23) meets (12,3)
    assert out[0].h5 == out[1].h5 == out[2].h5
    assert out[0].k == out[2].k != out[1].k             # the surrogate key separates fields
    assert len(out[0].h5) == 16 and len(out[0].k) == 32


def test_vendor_names(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (3,), (None,)], "v int")
    assert [r.n for r in df.select(vendor_name("v").alias("n")).collect()] == [
        "Creative Mobile Technologies", "VeriFone Inc.", "Unknown/Other", None, None]


def test_mart_groups_names_and_keeps_null_sums(spark):
    t = dt.datetime(2019, 1, 5)
    d = Decimal
    fact = spark.createDataFrame([
        ("a", "Green", "Twin", t, 1, d("1.000"), None, d("5.000")),
        ("b", "Green", "Twin", t, 1, d("1.000"), None, d("5.000")),
        ("c", "Green", "NA", t, None, d("2.000"), None, d("1.000")),
        ("d", "Green", None, t, 3, None, None, d("2.000")),
        ("e", "Yellow", None, t, 1, d("1.000"), d("0.000"), d("2.000")),
    ], "trip_id string, service_type string, pickup_zone string, pickup_datetime timestamp_ntz, "
       "passenger_count int, trip_distance decimal(18,3), ehail_fee decimal(18,3), "
       "total_amount decimal(18,3)")
    for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
              "improvement_surcharge"):
        fact = fact.withColumn(c, F.lit(0).cast("decimal(18,3)"))
    got = {(r.pickup_zone, r.service_type): r for r in trips.monthly_zone_revenue(fact).collect()}
    assert got[("Twin", "Green")].total_monthly_trips == 2
    assert got[("NA", "Green")].avg_monthly_passenger_count is None
    assert got[("Unknown Zone", "Green")].revenue_monthly_ehail_fee is None
    assert got[("Unknown Zone", "Yellow")].revenue_monthly_ehail_fee == Decimal("0.000")
    assert got[("Twin", "Green")].revenue_month == dt.date(2019, 1, 1)


def test_mean_of_distances_is_exact_double(spark):
    t = dt.datetime(2019, 1, 5)
    fact = spark.createDataFrame([(Decimal(x) if x else None,) for x in ("1", "1", "2", None)],
                                 "trip_distance decimal(18,3)")
    fact = (fact.withColumn("pickup_zone", F.lit("z")).withColumn("service_type", F.lit("Green"))
                .withColumn("pickup_datetime", F.lit(t)).withColumn("passenger_count", F.lit(1)))
    for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
              "improvement_surcharge", "total_amount"):
        fact = fact.withColumn(c, F.lit(0).cast("decimal(18,3)"))
    assert trips.monthly_zone_revenue(fact).first().avg_monthly_trip_distance == 4 / 3


def test_staging_drops_only_rows_without_vendor(spark):
    raw = spark.createDataFrame([(None, 1.0), (2, 2.5), (2, 2.5)],
                                "VendorID bigint, RatecodeID double")
    for c, t in [("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
                 ("store_and_fwd_flag", "string"), ("PULocationID", "bigint"), ("DOLocationID", "bigint"),
                 ("passenger_count", "double"), ("trip_distance", "double"), ("payment_type", "bigint")]:
        raw = raw.withColumn(c, F.lit(None).cast(t))
    for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
              "improvement_surcharge", "total_amount"):
        raw = raw.withColumn(c, F.lit(1.0))
    staged = staging.stage_yellow(raw).collect()
    assert len(staged) == 2 and all(r.rate_code_id == 2 for r in staged)
