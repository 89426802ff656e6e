"""Where vehicles are needed and where they end up, from trips."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.session import broadcast_if_small

FOLLOWING = 0.85
PRECISION = 1e-6


def vehicle_need(fact: DataFrame) -> DataFrame:
    """Vehicles that must stand ready at midnight, per service, zone and day with a pickup.

    A pickup takes a vehicle, a drop-off leaves one for later pickups of that day.
    Trips are first counted by second, so the timeline of a zone's day has at most
    86,400 entries however busy it is, and each day is a timeline of its own.
    """
    def event(end: str, is_pickup: int) -> Column:
        return F.struct(F.col(f"{end}_location_id").alias("location_id"), F.col(f"{end}_datetime").alias("time"),
                        F.lit(is_pickup).alias("pickup"), F.lit(1 - is_pickup).alias("dropoff"))

    events = (fact.select("service_type", F.explode(F.array(event("pickup", 1), event("dropoff", 0))).alias("event"))
              .select("service_type", "event.*").where("location_id is not null and time is not null"))
    moments = events.groupBy("service_type", "location_id", "time").agg(F.sum("pickup").alias("pickups"), F.sum("dropoff").alias("dropoffs"))
    day = ["service_type", "location_id", "day"]
    so_far = Window.partitionBy(*day).orderBy("time")
    # At equal times drop-offs come first, so what counts is the balance after all events of a moment.
    missing = F.sum(F.col("pickups") - F.col("dropoffs")).over(so_far)
    timeline = moments.withColumn("day", F.to_date("time")).withColumn("missing", missing)
    return (timeline.groupBy(*day).agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"),
        F.greatest(F.max(F.when(F.col("pickups") > 0, F.col("missing"))), F.lit(0)).alias("vehicles_needed"))
        .where("pickups > 0"))


def poolable_rides(clean: DataFrame, max_gap: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Rides that each route could save if two riders setting off within ``max_gap`` shared a vehicle.

    Along a run of pickups that each follow the last one within the gap, neighbours
    pair up, so half of a run's rides can be saved. Runs are found day by day, from
    trips counted by second, and joined where they go on past midnight; so a busy
    route is spread over tasks.
    """
    route = ["pickup_location_id", "dropoff_location_id"]

    def runs(trips: DataFrame, within: list[str]) -> DataFrame:
        """Join what follows the end of the last entry within the gap: ``start``, ``end``, ``trips``."""
        order = Window.partitionBy(*within).orderBy("start")
        begins = F.lag("end").over(order).isNull() | (F.col("start") - F.lag("end").over(order) > F.lit(max_gap))
        numbered = trips.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
        return numbered.groupBy(*within, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("trips").alias("trips"))

    moments = (clean.where("pickup_location_id is not null and dropoff_location_id is not null")
               .groupBy(*route, F.col("pickup_datetime").alias("start")).agg(F.count("*").alias("trips"))
               .withColumns({"end": F.col("start"), "day": F.to_date("start")}))
    whole = runs(runs(moments, [*route, "day"]).drop("run"), route)
    return whole.groupBy(*route).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("rides_saved"))


def steady_state(origin: np.ndarray, target: np.ndarray, trips: np.ndarray, places: int,
                 following: float = FOLLOWING, precision: float = PRECISION) -> np.ndarray:
    """The shares of vehicles that no further move changes.

    In each move the share ``following`` of an origin's vehicles takes its trips;
    all others are sent to the origins in proportion to their trips. A move shrinks
    any error by that factor, so the last change bounds what is still missing;
    moves go on until this is below ``precision`` of the smallest share.
    """
    starts = np.bincount(origin, trips, places)
    sent, parts = starts / starts.sum(), trips / starts[origin]
    shares, change = sent, np.inf
    while True:
        moved = following * np.bincount(target, shares[origin] * parts, places)
        moved += (1 - following * shares[starts > 0].sum()) * sent
        last, change = change, np.abs(moved - shares).sum()
        shares = moved / moved.sum()
        missing = change * following / (1 - following)
        if missing <= precision * shares[shares > 0].min() or change >= last and missing < 1e-13:  # the limit of doubles
            return shares


def drift_shares(fact: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Each zone's share of pickups, and of vehicles once they have long followed the riders' trips.

    Trips are summed up to one row for each pair of zones. This table does not grow
    with the trips, and the balance is found on it in one place.
    """
    spark: SparkSession = fact.sparkSession
    ends = [F.col(f"{end}_location_id").alias(end) for end in ("pickup", "dropoff")]
    flows = fact.select(*ends).where("pickup is not null and dropoff is not null").groupBy("pickup", "dropoff").count().toPandas()
    schema = "location_id int, pickup_share double, drift_share double"
    if flows.empty:
        shares = spark.createDataFrame([], schema)
    else:
        ids, ends = np.unique(flows[["pickup", "dropoff"]].to_numpy(), return_inverse=True)
        origin, target = ends.reshape(-1, 2).T
        trips = flows["count"].to_numpy(float)
        drift = steady_state(origin, target, trips, len(ids))
        pickups = np.bincount(origin, trips, len(ids)) / trips.sum()
        shares = spark.createDataFrame(list(zip(ids.tolist(), pickups.tolist(), drift.tolist())), schema)
    names = broadcast_if_small(zones_dim.select("location_id", "zone"))
    return shares.join(names, "location_id", "left").select("location_id", "zone", "pickup_share", "drift_share")
