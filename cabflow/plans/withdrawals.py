"""Take a faulty delivery back out of the standing trip fact and revenue mart.

Only trips that a withdrawn file holds can change, so only their pickup months are
worked out again, from the rows that remain. What will change is stored before
anything is changed: a withdrawal that broke off is finished by the next call, and
one that is finished changes nothing any more.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions import wall_time
from cabflow.operators import quality, trips
from cabflow.plans.incremental import MONTH_PARTITION, fact_from_raw, store_fact, with_partition
from cabflow.plans.refresh import FACT, MART
from cabflow.sinks.catalog import Warehouse
from cabflow.sinks.merges import overwrite_partitions, touched_partitions
from cabflow.sources.tables import RawTrips

PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
MART_PARTITION = "revenue_month"


def store_fact_and_mart(raw: RawTrips, wh: Warehouse) -> None:
    """Build fact and mart over all raw rows, each stored by month."""
    fact = store_fact(fact_from_raw(raw), wh, FACT, MONTH_PARTITION)
    wh.replace(trips.monthly_zone_revenue(fact), MART, partition_by=[MART_PARTITION])


def _picked_up_in(time: str, months: list[dt.date | None]) -> Column:
    """Whether a pickup lies in one of these months, as ranges that a file scan can use."""
    def within(month: dt.date | None) -> Column:
        if month is None:
            return F.col(time).isNull()
        after = (month + dt.timedelta(days=31)).replace(day=1)
        start, end = (wall_time(dt.datetime.combine(day, dt.time())) for day in (month, after))
        return (F.col(time) >= start) & (F.col(time) < end)

    return reduce(Column.__or__, map(within, months), F.lit(False))


def _trip_changes(raw: RawTrips, service: str, faulty: Column) -> DataFrame:
    """Every trip that a faulty row holds, with the values that the other rows give it, or as ``gone``."""
    def fact(rows: DataFrame) -> DataFrame:
        others = {name: getattr(raw, name).limit(0) for name in PICKUP if name != service}
        return with_partition(fact_from_raw(replace(raw, **{service: rows}, **others)), MONTH_PARTITION)

    rows = getattr(raw, service)
    met = fact(rows.where(faulty)).select("trip_id", MONTH_PARTITION)
    months = [month for month, in met.select(MONTH_PARTITION).distinct().collect()]
    rest = fact(rows.where(~faulty & _picked_up_in(PICKUP[service], months)))
    rest = quality.enforce_contract(rest.drop(MONTH_PARTITION), trips.FACT_TYPES)
    return met.join(rest.withColumn("gone", F.lit(False)), "trip_id", "left").fillna(True, ["gone"])


def withdraw_files(raw: RawTrips, service: str, file_month: str, wh: Warehouse) -> DataFrame:
    """Withdraw a service's first delivery of a month; its re-sent files (``_r2``) stay.

    Afterwards the stored fact and mart equal a full build from the remaining rows. One
    row for each pickup month with a trip that a withdrawn row holds: how many of these
    trips are ``removed`` and ``kept``, and the service's revenue before and after.
    """
    name = f"withdrawn_{service}_{file_month.replace('-', '_')}"
    if wh.exists(name):
        return wh.table(name)
    if not wh.exists(f"{name}_changes"):
        file = F.coalesce("source_file", F.lit(""))
        faulty = file.contains(f"_{file_month}") & ~file.contains("_r2")
        wh.replace(_trip_changes(raw, service, faulty), f"{name}_changes")
    changes = wh.table(f"{name}_changes")
    touched = touched_partitions(changes, MONTH_PARTITION)

    def totals(label: str) -> DataFrame:
        fact = wh.table(FACT).where(touched & (F.lower("service_type") == service))
        return fact.groupBy(F.col(MONTH_PARTITION).alias("_month")).agg(F.sum("total_amount").alias(label))

    if not wh.exists(f"{name}_before"):
        wh.replace(totals("total_before"), f"{name}_before")
    months = [month for month, in changes.select(MONTH_PARTITION).distinct().collect()]
    stored = wh.table(FACT)
    others = stored.where(touched).join(changes.select("trip_id"), "trip_id", "left_anti").select(*stored.columns)
    fact = others.unionByName(changes.where(~F.col("gone")).select(*stored.columns))
    overwrite_partitions(fact, wh, FACT, MONTH_PARTITION, months)
    mart = trips.monthly_zone_revenue(wh.table(FACT).where(touched))
    overwrite_partitions(mart, wh, MART, MART_PARTITION, months)

    report = changes.groupBy(MONTH_PARTITION).agg(
        F.count_if("gone").alias("removed"), F.count_if(~F.col("gone")).alias("kept"))
    for label, known in (("total_before", wh.table(f"{name}_before")), ("total_after", totals("total_after"))):
        report = report.join(known, F.col(MONTH_PARTITION).eqNullSafe(F.col("_month")), "left").drop("_month")
        report = report.withColumn(label, F.coalesce(label, F.lit(0)).cast("decimal(38,3)"))
    return wh.replace(report, name)
