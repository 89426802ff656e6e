"""Staging: rename and type raw trip records, then stack the services.

Filters run on raw columns before any cast so they push into the Parquet
scan; the casts are ANSI casts, so a value that cannot be converted fails
the job instead of turning silently into NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions import to_amount, to_int, wall_time

YELLOW_STAGED = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "payment_type",
]

GREEN_STAGED = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
]

UNIONED = GREEN_STAGED + ["service_type"]

FHV_STAGED = [
    "dispatching_base_num", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
    "dropoff_location_id", "sr_flag", "affiliated_base_number",
]

_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount"]


def in_period(df: DataFrame, ts: str, start, end) -> DataFrame:
    """Rows with ``start <= ts < end`` (half-open)."""
    c = F.col(ts)
    return df.where((c >= wall_time(start)) & (c < wall_time(end)))


def between_times(df: DataFrame, ts: str, low, high) -> DataFrame:
    """Rows with ``low <= ts <= high`` (closed); NULL never matches."""
    return df.where(F.col(ts).between(wall_time(low), wall_time(high)))


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows lacking any of the required values."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def _typed_taxi(raw: DataFrame, prefix: str, green: bool) -> list[Column]:
    cols = [
        to_int("VendorID").alias("vendor_id"),
        to_int("RatecodeID").alias("rate_code_id"),
        to_int("PULocationID").alias("pickup_location_id"),
        to_int("DOLocationID").alias("dropoff_location_id"),
        F.col(f"{prefix}_pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(f"{prefix}_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        to_int("passenger_count").alias("passenger_count"),
        to_amount("trip_distance").alias("trip_distance"),
    ]
    if green:
        cols.append(to_int("trip_type").alias("trip_type"))
    cols += [to_amount(a).alias(a) for a in _AMOUNTS]
    if green:
        cols.append(to_amount("ehail_fee").alias("ehail_fee"))
    cols += [
        to_amount("improvement_surcharge").alias("improvement_surcharge"),
        to_amount("total_amount").alias("total_amount"),
        to_int("payment_type").alias("payment_type"),
    ]
    return cols


def stage_yellow(raw: DataFrame, window: tuple | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Raw yellow records in the 17-column staged form; rows without a vendor dropped.

    ``window`` is an optional half-open pickup range for a sampled build;
    ``keep`` names raw columns to carry along, such as the file of a row.
    """
    df = require_not_null(raw, ["VendorID"])
    if window is not None:
        df = in_period(df, "tpep_pickup_datetime", *window)
    return df.select(*_typed_taxi(df, "tpep", green=False), *keep)


def stage_green(raw: DataFrame, window: tuple | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Raw green records in the 19-column staged form; rows without a vendor dropped."""
    df = require_not_null(raw, ["VendorID"])
    if window is not None:
        df = in_period(df, "lpep_pickup_datetime", *window)
    return df.select(*_typed_taxi(df, "lpep", green=True), *keep)


def stage_fhv(raw: DataFrame, window: tuple | None = None) -> DataFrame:
    """Raw for-hire trips in seven staged columns; rows without a base dropped.

    Base strings are kept exactly as stored, case and spaces included.
    """
    df = require_not_null(raw, ["dispatching_base_num"])
    if window is not None:
        df = in_period(df, "pickup_datetime", *window)
    return df.select(
        F.col("dispatching_base_num").cast("string").alias("dispatching_base_num"),
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("dropOff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        to_int("PUlocationID").alias("pickup_location_id"),
        to_int("DOlocationID").alias("dropoff_location_id"),
        to_int("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").cast("string").alias("affiliated_base_number"),
    )


def conform_service(staged: DataFrame, service: str, keep: Sequence[str] = ()) -> DataFrame:
    """Tag staged rows with their service in the 20-column unioned layout.

    Yellow has no trip type or e-hail fee: it gets street hail (1) and 0.000.
    """
    if service == "Yellow":
        staged = staged.withColumns({
            "trip_type": F.lit(1).cast("int"),
            "ehail_fee": F.lit(0).cast("decimal(18,3)"),
        })
    return staged.withColumn("service_type", F.lit(service)).select(*UNIONED, *keep)


def union_trips(green: DataFrame, yellow: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bag union of staged green and yellow trips, tagged by service."""
    return conform_service(green, "Green", keep).unionByName(conform_service(yellow, "Yellow", keep))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Every column name in lower case."""
    return df.toDF(*[c.lower() for c in df.columns])


def resolve_pickup_time(df: DataFrame) -> str:
    """Name of the pickup-time column: green-named if present, else yellow-named.

    Raises ``ValueError`` for a table with neither.
    """
    by_lower = {c.lower(): c for c in df.columns}
    for candidate in ("lpep_pickup_datetime", "tpep_pickup_datetime"):
        if candidate in by_lower:
            return by_lower[candidate]
    raise ValueError("no pickup-time column (lpep_pickup_datetime or tpep_pickup_datetime)")


def filter_in(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose column is one of the bound values."""
    return df.where(F.col(column).isin(values))
