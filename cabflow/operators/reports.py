"""Reports over raw trips, the fact and the revenue mart.

Every report is an aggregation with partial (map-side) combining; top-k
answers use an ordered limit, which keeps only k rows per task before the
final merge, and never sort a whole table into one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions import day_of, month_of, wall_time
from cabflow.operators.staging import between_times, filter_in, in_period
from cabflow.operators.trips import UNKNOWN_ZONE
from cabflow.session import broadcast_if_small


def _next_day(day) -> dt.datetime:
    d = dt.date.fromisoformat(str(day)) if not isinstance(day, dt.date) else day
    return dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1)


def _day_start(day) -> dt.datetime:
    d = dt.date.fromisoformat(str(day)) if not isinstance(day, dt.date) else day
    return dt.datetime(d.year, d.month, d.day)


def row_count(df: DataFrame, label: str | None = None) -> DataFrame:
    """Rows of a relation, every row counted; optionally labelled."""
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    if label is None:
        return counted
    return counted.select(F.lit(label).alias("relation"), "row_count")


def short_trip_count(trips: DataFrame, ts: str, start, end, max_miles: float = 1) -> DataFrame:
    """Trips picked up in ``[start, end)`` with distance at most ``max_miles``."""
    picked = in_period(trips, ts, start, end).where(F.col("trip_distance") <= max_miles)
    return picked.agg(F.count(F.lit(1)).alias("trips"))


def zero_fare_count(trips: DataFrame) -> DataFrame:
    """Trip records whose fare is exactly zero."""
    return trips.where(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("trips"))


def distinct_pickup_count(trips: DataFrame, column: str = "PULocationID") -> DataFrame:
    """Exact number of distinct non-NULL pickup locations."""
    return trips.agg(F.count_distinct(column).alias("locations"))


def vendors_between(trips: DataFrame, ts: str, low, high, vendor: str = "VendorID",
                    partition_date: str | None = None) -> DataFrame:
    """Distinct vendors (NULL included) with ``low <= ts <= high``.

    When the table is partitioned on the date of ``ts``, the matching date
    range is added on the partition column so only those partitions are read.
    """
    df = trips
    if partition_date is not None:
        df = df.where(F.col(partition_date).between(F.to_date(wall_time(low)), F.to_date(wall_time(high))))
    return between_times(df, ts, low, high).select(vendor).distinct()


def longest_trip_day(trips: DataFrame, ts: str, start, end, below: float = 100) -> DataFrame:
    """Pickup day holding the longest trip under ``below`` miles; ties to the earliest day."""
    daily = (in_period(trips, ts, start, end).where(F.col("trip_distance") < below)
             .groupBy(day_of(ts).alias("pickup_day"))
             .agg(F.max("trip_distance").alias("max_distance")))
    return daily.orderBy(F.col("max_distance").desc_nulls_last(), F.col("pickup_day")).limit(1)


def daily_longest_trips(trips: DataFrame, ts: str, below: float = 100) -> DataFrame:
    """Per pickup day, the longest distance under ``below`` miles and the trips counted."""
    return (trips.where(F.col("trip_distance") < below)
                 .groupBy(day_of(ts).alias("pickup_day"))
                 .agg(F.max("trip_distance").alias("max_distance"),
                      F.count(F.lit(1)).alias("trips")))


def _zone_names(zones: DataFrame, id_col: str, name_col: str) -> DataFrame:
    return broadcast_if_small(zones.select(F.col("locationid").alias(id_col),
                                           F.col("zone").alias(name_col)))


def top_pickup_zone(trips: DataFrame, zones: DataFrame, ts: str, day) -> DataFrame:
    """Pickup zone name with the largest summed total on one day (inner join on id).

    Ids sharing a name add together; ties go to the smallest name.
    """
    on_day = in_period(trips, ts, _day_start(day), _next_day(day))
    named = on_day.join(_zone_names(zones, "_id", "zone"), F.col("PULocationID") == F.col("_id"))
    sums = named.groupBy("zone").agg(F.sum("total_amount").cast("double").alias("revenue"))
    return sums.orderBy(F.col("revenue").desc_nulls_last(), F.col("zone")).limit(1)


def top_tip_destination(trips: DataFrame, zones: DataFrame, ts: str, origin_id: int,
                        candidate_ids: list[int], start, end) -> DataFrame:
    """Among the candidate zones' names, the one receiving the largest summed tips.

    Origin and candidates are given as zone ids and matched by name, so
    other ids sharing those names count too. Ties go to the smallest name.
    """
    origin = zones.where(F.col("locationid") == origin_id).select(F.col("zone").alias("_origin"))
    targets = filter_in(zones, "locationid", candidate_ids).select(F.col("zone").alias("_target")).distinct()
    routed = (in_period(trips, ts, start, end)
              .join(_zone_names(zones, "_pu", "pickup_zone"), F.col("PULocationID") == F.col("_pu"))
              .join(_zone_names(zones, "_do", "dropoff_zone"), F.col("DOLocationID") == F.col("_do"))
              .join(F.broadcast(origin), F.col("pickup_zone") == F.col("_origin"), "left_semi")
              .join(F.broadcast(targets), F.col("dropoff_zone") == F.col("_target"), "left_semi"))
    sums = routed.groupBy("dropoff_zone").agg(F.sum("tip_amount").cast("double").alias("tips"))
    return sums.orderBy(F.col("tips").desc_nulls_last(), F.col("dropoff_zone")).limit(1)


def sort_desc(df: DataFrame, measure: str) -> DataFrame:
    """All rows, largest measure first (NULLs last)."""
    return df.orderBy(F.col(measure).desc_nulls_last())


def top_k(df: DataFrame, measure: str, k: int, tie_break: list[str]) -> DataFrame:
    """The best ``k`` rows by ``measure`` (NULLs last), ranked 1..k.

    The ordered limit keeps k rows per task; the rank is numbered on
    those k rows only.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_revenue_zones(mart: DataFrame, service: str, year: int, k: int = 5) -> DataFrame:
    """Re-sum the mart by zone for one service and year; the k best zones."""
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    sums = (mart.where((F.col("service_type") == service)
                       & (F.col("revenue_month") >= F.lit(start))
                       & (F.col("revenue_month") < F.lit(end)))
                .groupBy("pickup_zone")
                .agg(F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("total_revenue")))
    return top_k(sums, "total_revenue", k, ["pickup_zone"]).select("rank", "pickup_zone", "total_revenue")


def monthly_trip_total(mart: DataFrame, service: str, month) -> DataFrame:
    """Trips of one service in one month from the mart; NULL when nothing matches."""
    return (mart.where((F.col("service_type") == service)
                       & (F.col("revenue_month") == F.to_date(F.lit(str(month)))))
                .agg(F.sum("total_monthly_trips").cast("bigint").alias("total_trips")))


def top_pickup_zone_per_day(fact: DataFrame) -> DataFrame:
    """For each service and day, the pickup zone name with the largest summed total.

    Zone sums are aggregated first (partial then final), so the per-day
    pick sees one row per zone; ties go to the smallest name.
    """
    sums = (fact.where(F.col("pickup_zone").isNotNull())
                .groupBy("service_type", day_of("pickup_datetime").alias("pickup_day"), "pickup_zone")
                .agg(F.sum("total_amount").cast("decimal(38,3)").alias("revenue")))
    w = Window.partitionBy("service_type", "pickup_day").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("pickup_zone").asc())
    return (sums.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                .select("service_type", "pickup_day", "pickup_zone", "revenue"))


def zone_pair_tip_totals(fact: DataFrame) -> DataFrame:
    """Monthly tips and trips per pickup-to-dropoff zone pair and service."""
    return (fact.groupBy("service_type", month_of("pickup_datetime").alias("month"),
                         "pickup_zone", "dropoff_zone")
                .agg(F.sum("tip_amount").cast("decimal(38,3)").alias("tips"),
                     F.count(F.lit(1)).alias("trips"))
                .withColumn("avg_tip", F.col("tips").cast("double") / F.col("trips")))


def fhv_monthly_trip_counts(staged_fhv: DataFrame) -> DataFrame:
    """Monthly for-hire trips, distinct bases (exact text), shared rides, unknown zones."""
    return (staged_fhv.groupBy(month_of("pickup_datetime").alias("month"))
                      .agg(F.count(F.lit(1)).alias("trips"),
                           F.count_distinct("dispatching_base_num").alias("bases"),
                           F.count_if(F.col("sr_flag") == 1).alias("shared_rides"),
                           F.count_if(F.col("pickup_location_id").isNull())
                            .alias("unknown_pickup_zone")))


def _tuple(columns: list[str]) -> Column:
    """A struct of the columns: non-NULL itself, NULL fields compare equal."""
    return F.struct(*[F.col(c) for c in columns])


def trip_key_identities(trips: DataFrame, service: str, prefix: str) -> DataFrame:
    """Row count and distinct counts of full rows and of the 7-, 5- and 4-field keys.

    Built as a chain of plain aggregations: distinct full rows first (their
    multiplicity kept), then distinct 7-field keys over those, and so on,
    each step smaller than the last. No step copies rows per distinct
    count, and repeated rows are combined map-side at the first step.
    """
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    full = [c for c in trips.columns if c.lower() != "source_file"]
    key5 = ["VendorID", pickup, dropoff, "PULocationID", "DOLocationID"]
    key7 = key5 + ["fare_amount", "trip_distance"]
    key4 = ["VendorID", pickup, "PULocationID"]
    rows = trips.groupBy(*full).agg(F.count(F.lit(1)).alias("_n"))
    by7 = rows.groupBy(*key7).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    by5 = by7.groupBy(*key5).agg(F.sum("_n").alias("_n"), F.sum("_rows").alias("_rows"),
                                F.count(F.lit(1)).alias("_k7"))
    by4 = by5.groupBy(*key4).agg(F.sum("_n").alias("_n"), F.sum("_rows").alias("_rows"),
                                F.sum("_k7").alias("_k7"), F.count(F.lit(1)).alias("_k5"))
    return by4.agg(
        F.lit(service).alias("service"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum("_k7"), F.lit(0)).cast("bigint").alias("keys_7"),
        F.coalesce(F.sum("_k5"), F.lit(0)).cast("bigint").alias("keys_5"),
        F.count_if(F.col("VendorID").isNotNull()).alias("keys_4"),
    )


def duplicate_trip_report(unioned: DataFrame) -> DataFrame:
    """Per service and pickup month: rows, rows kept by deduplication, rows removed
    and exact copies.

    Kept rows are the distinct trip keys (vendor, pickup second, pickup
    zone), which is what deduplication keeps; exact copies are rows
    beyond the distinct full rows. Distinct full rows are aggregated
    first with their multiplicity, then rolled up to keys and to months.
    """
    key = ["vendor_id", "pickup_datetime", "pickup_location_id"]
    rows = unioned.groupBy(*unioned.columns).agg(F.count(F.lit(1)).alias("_n"))
    keys = rows.groupBy("service_type", *key).agg(F.sum("_n").alias("_n"),
                                                  F.count(F.lit(1)).alias("_rows"))
    return (keys.groupBy("service_type", month_of("pickup_datetime").alias("month"))
                .agg(F.sum("_n").cast("bigint").alias("unioned_rows"),
                     F.count(F.lit(1)).alias("kept_rows"),
                     F.sum("_rows").cast("bigint").alias("_distinct_rows"))
                .withColumn("removed_rows", F.col("unioned_rows") - F.col("kept_rows"))
                .withColumn("exact_copy_rows", F.col("unioned_rows") - F.col("_distinct_rows"))
                .select("service_type", "month", "unioned_rows", "kept_rows",
                        "removed_rows", "exact_copy_rows"))


def approx_distinct_trips(trips: DataFrame, service: str, prefix: str,
                          rsd: float = 0.008) -> DataFrame:
    """Estimated distinct trip keys per pickup month, with the exact row count.

    HyperLogLog++ at relative standard deviation ``rsd``: 0.008 selects
    2^15 registers (standard error about 0.6%), so a 2% bound holds at
    more than 3 standard errors, above 99.9% per group. Sketches merge
    map-side, so memory per group is fixed whatever the data size.
    """
    pickup = f"{prefix}_pickup_datetime"
    key = _tuple(["VendorID", pickup, "PULocationID"])
    return (trips.where(F.col("VendorID").isNotNull())
                 .groupBy(F.lit(service).alias("service_type"), month_of(pickup).alias("month"))
                 .agg(F.approx_count_distinct(key, rsd).alias("distinct_trips"),
                      F.count(F.lit(1)).alias("rows_seen")))


def revenue_reconciliation(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Per service and month: fact trips and totals against the mart's."""
    f = (fact.groupBy("service_type", month_of("pickup_datetime").alias("month"))
             .agg(F.count(F.lit(1)).alias("fact_trips"),
                  F.sum("total_amount").cast("decimal(38,3)").alias("fact_total")))
    m = (mart.groupBy(F.col("service_type").alias("_svc"), F.col("revenue_month").alias("_month"))
             .agg(F.sum("total_monthly_trips").cast("bigint").alias("mart_trips"),
                  F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("mart_total")))
    joined = f.join(m, (F.col("service_type") == F.col("_svc")) & (F.col("month") == F.col("_month")),
                    "left")
    matched = (F.col("fact_trips").eqNullSafe(F.col("mart_trips"))
               & F.col("fact_total").eqNullSafe(F.col("mart_total")))
    return joined.select("service_type", "month", "fact_trips", "mart_trips", "fact_total",
                         "mart_total", matched.alias("matched"))


def staging_rejects(raw: DataFrame, source: str, required: str) -> DataFrame:
    """Per source file with dropped rows: rows lacking ``required`` and all rows."""
    return (raw.groupBy(F.lit(source).alias("source"), F.col("source_file"))
               .agg(F.count_if(F.col(required).isNull()).alias("rejected"),
                    F.count(F.lit(1)).alias("total"))
               .where(F.col("rejected") > 0))


def trip_duration_outliers(fact: DataFrame) -> DataFrame:
    """Per service and pickup month: trips whose duration is suspect.

    negative: dropoff before pickup; zero: same minute; multi_day: more than
    24 hours; no_dropoff: dropoff missing. One aggregation pass with
    partial combining.
    """
    minutes = F.col("trip_duration_minutes")
    return (fact.groupBy("service_type", month_of("pickup_datetime").alias("month"))
                .agg(F.count(F.lit(1)).alias("trips"),
                     F.count_if(minutes < 0).alias("negative"),
                     F.count_if(minutes == 0).alias("zero"),
                     F.count_if(minutes > 24 * 60).alias("multi_day"),
                     F.count_if(F.col("dropoff_datetime").isNull()).alias("no_dropoff")))


def hot_zone_share(fact: DataFrame, k: int = 5) -> DataFrame:
    """Per service and pickup month, the k busiest pickup zone ids and their shares.

    Zone counts are aggregated first; the month totals come from the same
    aggregate, and the per-month pick keeps k rows per group before the
    shuffle. Shares show how much one zone skews a month's partitions.
    """
    month = month_of("pickup_datetime").alias("month")
    per_zone = (fact.groupBy("service_type", month, "pickup_location_id")
                    .agg(F.count(F.lit(1)).alias("trips"),
                         F.sum("total_amount").cast("decimal(38,3)").alias("revenue")))
    totals = Window.partitionBy("service_type", "month")
    ranked = Window.partitionBy("service_type", "month").orderBy(
        F.col("trips").desc(), F.col("pickup_location_id").asc_nulls_last())
    shares = (per_zone.withColumn("trip_share", F.col("trips") / F.sum("trips").over(totals))
                      .withColumn("revenue_share",
                                  F.try_divide(F.col("revenue").cast("double"),
                                               F.sum(F.col("revenue").cast("double")).over(totals)))
                      .withColumn("rank", F.row_number().over(ranked).cast("int")))
    return shares.where(F.col("rank") <= k).select(
        "service_type", "month", "rank", "pickup_location_id", "trips", "trip_share", "revenue_share")


def fhv_base_hygiene(fhv: DataFrame) -> DataFrame:
    """For-hire base values that differ only by case or surrounding spaces.

    One row per base kind and normalised value (trimmed, upper case) with
    more than one stored spelling: the number of spellings and of rows.
    Spellings are first counted per exact value, so each base moves once.
    """
    parts = []
    for kind, column in (("dispatching", "dispatching_base_num"),
                         ("affiliated", "Affiliated_base_number")):
        exact = (fhv.where(F.col(column).isNotNull())
                    .groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("n")))
        parts.append(exact.groupBy(F.lit(kind).alias("base_kind"),
                                   F.upper(F.trim("spelling")).alias("normalized"))
                          .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
                          .where(F.col("spellings") > 1))
    return parts[0].unionByName(parts[1])


def zone_pair_duration_profile(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per service, pickup month and zone pair: trips and duration quartiles in minutes.

    Quartiles come from ``percentile_approx``, a mergeable sketch combined
    map-side, so a busy pair never gathers its rows in one place; with the
    default accuracy a quartile is within 1/10000 of the true rank, and
    exact for groups up to that many trips. Trips without a dropoff are
    counted but left out of the quartiles.
    """
    minutes = F.col("trip_duration_minutes")
    quartiles = F.percentile_approx(minutes, [0.25, 0.5, 0.75], accuracy)
    return (fact.groupBy("service_type", month_of("pickup_datetime").alias("month"),
                         "pickup_zone", "dropoff_zone")
                .agg(F.count(F.lit(1)).alias("trips"), quartiles.alias("_q"))
                .select("service_type", "month", "pickup_zone", "dropoff_zone", "trips",
                        F.col("_q")[0].alias("p25_minutes"), F.col("_q")[1].alias("median_minutes"),
                        F.col("_q")[2].alias("p75_minutes")))


def quarterly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Revenue per service, pickup borough and quarter beside that of the same quarter a year before.

    The window reaches back four quarters of the calendar, not four rows, so a
    quarter without trips leaves a gap instead of shifting the comparison.
    """
    quarters = (fact.groupBy("service_type", "pickup_borough", F.trunc("pickup_datetime", "quarter").alias("quarter_start"))
                    .agg(F.sum("total_amount").cast("decimal(38,3)").alias("revenue")))
    number = F.year("quarter_start") * 4 + F.quarter("quarter_start")
    year_before = Window.partitionBy("service_type", "pickup_borough").orderBy(number).rangeBetween(-4, -4)
    before = F.col("revenue_year_before")
    growth = (F.col("revenue") - before).cast("double") / before.cast("double")
    return (quarters.withColumn("revenue_year_before", F.sum("revenue").over(year_before).cast("decimal(38,3)"))
                    .withColumn("growth", F.when(before > 0, growth)))


def zone_service_share(fact: DataFrame, staged_fhv: DataFrame, zones_dim: DataFrame, start, end) -> DataFrame:
    """Green, yellow and for-hire trips per pickup zone name and month, with the for-hire share.

    Pickups lie in [start, end). Trips whose zone is unknown form one group.
    """
    def counted(trips: DataFrame, service: Column) -> DataFrame:
        return in_period(trips, "pickup_datetime", start, end).select(
            F.coalesce("pickup_zone", F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
            month_of("pickup_datetime").alias("month"), service.alias("service"))

    names = broadcast_if_small(zones_dim.select(F.col("location_id").alias("pickup_location_id"), F.col("zone").alias("pickup_zone")))
    both = counted(fact, F.col("service_type")).unionByName(
        counted(staged_fhv.join(names, "pickup_location_id", "left"), F.lit("For-hire")))
    trips = both.groupBy("pickup_zone", "month").agg(*(
        F.count_if(F.col("service") == service).alias(name)
        for service, name in (("Green", "green_trips"), ("Yellow", "yellow_trips"), ("For-hire", "fhv_trips"))))
    return trips.withColumn("fhv_share", F.col("fhv_trips") / (F.col("green_trips") + F.col("yellow_trips") + F.col("fhv_trips")))
