"""Clean trips, the star schema and the monthly revenue mart.

The whole chain from raw files to the mart is one lazy plan with two
shuffles (deduplication on the trip key, aggregation on zone/month/
service) and broadcast joins against the two small lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions import default_if_null, month_of, surrogate_key, trip_duration_minutes, vendor_name
from cabflow.session import broadcast_if_small

TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

CLEAN_COLUMNS = [
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
    "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

FACT_COLUMNS = [
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
    "pickup_borough", "pickup_zone", "dropoff_location_id", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "trip_duration_minutes", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

FACT_TYPES = {
    "trip_id": "string", "vendor_id": "int", "service_type": "string", "rate_code_id": "int",
    "pickup_location_id": "int", "pickup_borough": "string", "pickup_zone": "string",
    "dropoff_location_id": "int", "dropoff_borough": "string", "dropoff_zone": "string",
    "pickup_datetime": "timestamp_ntz", "dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string", "passenger_count": "int", "trip_distance": "decimal(18,3)",
    "trip_type": "int", "trip_duration_minutes": "bigint", "fare_amount": "decimal(18,3)",
    "extra": "decimal(18,3)", "mta_tax": "decimal(18,3)", "tip_amount": "decimal(18,3)",
    "tolls_amount": "decimal(18,3)", "ehail_fee": "decimal(18,3)",
    "improvement_surcharge": "decimal(18,3)", "total_amount": "decimal(18,3)",
    "payment_type": "int", "payment_type_description": "string",
}

MART_AMOUNTS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
}

MART_KEY = ["pickup_zone", "revenue_month", "service_type"]

UNKNOWN_ZONE = "Unknown Zone"


def survivor_order(columns: list[str]) -> list:
    """Earliest dropoff first, then the other columns ascending, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def trip_order() -> list:
    """The order in which rows of one trip key compete: the first one is the trip."""
    tie_break = [c for c in CLEAN_COLUMNS
                 if c not in TRIP_KEY
                 and c not in ("trip_id", "dropoff_datetime", "payment_type_description")]
    return survivor_order(["dropoff_datetime"] + tie_break)


def dedupe_first(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    ``row_number() = 1`` lets Spark plan a partial group limit before the
    shuffle, so a hot key is cut to one row per input partition before it
    moves; NULL keys group together.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def payment_lookup(payments: DataFrame) -> DataFrame:
    return payments.select(
        F.col("payment_type").cast("int").alias("_payment_code"),
        F.col("description").alias("_payment_description"),
    )


def enrich_payment(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment code with NULL as 0, and its description or 'Unknown'."""
    lookup = broadcast_if_small(payment_lookup(payments))
    return (trips.withColumn("payment_type", default_if_null("payment_type", 0))
                 .join(lookup, F.col("payment_type") == F.col("_payment_code"), "left")
                 .withColumn("payment_type_description",
                             default_if_null("_payment_description", "Unknown"))
                 .drop("_payment_code", "_payment_description"))


def clean_trips(unioned: DataFrame, payments: DataFrame) -> DataFrame:
    """Key, deduplicate and enrich unioned trips; 22 columns, unique on trip_id.

    One row survives per vendor, pickup second, pickup zone and service:
    the earliest dropoff (NULL last), remaining ties to the row smallest in
    its other columns in output order. Deduplication runs before the
    payment join so the join sees fewer rows; the coalesced payment code
    decides the description, so the order is the same either way.
    """
    prepared = unioned.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    survivors = dedupe_first(prepared, TRIP_KEY, trip_order())
    keyed = survivors.withColumn("trip_id", surrogate_key([F.col(c) for c in TRIP_KEY]))
    return enrich_payment(keyed, payments).select(*CLEAN_COLUMNS)


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: id, borough, zone and service zone, strings kept as stored."""
    return zones.select(
        F.col("locationid").cast("int").alias("location_id"),
        F.col("borough").cast("string").alias("borough"),
        F.col("zone").cast("string").alias("zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def enrich_zones(trips: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Borough and zone for both trip ends by left joins; unmatched ends stay NULL.

    The dimension is joined twice under two names, once per role.
    """
    small = broadcast_if_small(zones_dim.select("location_id", "borough", "zone"))
    pickup = small.select(F.col("location_id").alias("_pu_id"),
                          F.col("borough").alias("pickup_borough"),
                          F.col("zone").alias("pickup_zone"))
    dropoff = small.select(F.col("location_id").alias("_do_id"),
                           F.col("borough").alias("dropoff_borough"),
                           F.col("zone").alias("dropoff_zone"))
    return (trips.join(pickup, F.col("pickup_location_id") == F.col("_pu_id"), "left")
                 .join(dropoff, F.col("dropoff_location_id") == F.col("_do_id"), "left")
                 .drop("_pu_id", "_do_id"))


def fact_trips(clean: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """The 27-column trip fact: clean trips with zone names and duration."""
    enriched = enrich_zones(clean, zones_dim)
    return (enriched.withColumn("trip_duration_minutes",
                                trip_duration_minutes("pickup_datetime", "dropoff_datetime"))
                    .select(*FACT_COLUMNS))


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Each vendor id present in the fact, with its name (NULL if unknown)."""
    return (fact.select("vendor_id").where(F.col("vendor_id").isNotNull()).distinct()
                .select("vendor_id", vendor_name("vendor_id").alias("vendor_name")))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, pickup month and service.

    Groups on the zone name itself (ids sharing a name add together) and
    labels the NULL group 'Unknown Zone' only afterwards. Sums ignore
    NULLs and stay NULL when every value is NULL; means divide the exact
    sum by the non-NULL count. Partial aggregation runs before the
    shuffle, so a hot zone moves as one row per input partition.
    """
    aggs = [F.sum(src).cast("decimal(38,3)").alias(name) for name, src in MART_AMOUNTS.items()]
    aggs += [
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.try_divide(F.sum("passenger_count").cast("double"),
                     F.count("passenger_count")).alias("avg_monthly_passenger_count"),
        F.try_divide(F.sum("trip_distance").cast("double"),
                     F.count("trip_distance")).alias("avg_monthly_trip_distance"),
    ]
    grouped = (fact.groupBy(F.col("pickup_zone"),
                            month_of("pickup_datetime").alias("revenue_month"),
                            F.col("service_type"))
                   .agg(*aggs))
    return grouped.withColumn("pickup_zone", F.coalesce(F.col("pickup_zone"), F.lit(UNKNOWN_ZONE)))
