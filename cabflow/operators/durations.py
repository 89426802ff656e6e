"""Predict how long a trip takes from what is known at its start and its distance.

The model is four small tables that Spark fits by aggregation: the median
duration for each band of distances, and how much longer or shorter than that
trips last by hour of the week, by pickup zone and by route. Each correction is
learnt from what the ones before it leave over, and counts less the fewer trips it rests on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.session import broadcast_if_small
from cabflow.sinks.catalog import Warehouse

BANDS_PER_DOUBLING = 8
MIN_TRIPS = 30
DOUBT = 200  # trips at which a correction counts half
CORRECTIONS = {
    "week_hour": ["service_type", "week_hour"],
    "pickup": ["pickup_location_id"],
    "route": ["pickup_location_id", "dropoff_location_id", "rate_code_id"],
}


def _features(trips: DataFrame) -> DataFrame:
    miles = F.col("trip_distance").cast("double")
    return trips.withColumns({
        "band": F.when(miles > 0, F.floor(F.log2(miles) * BANDS_PER_DOUBLING)).cast("int"),
        "week_hour": F.dayofweek("pickup_datetime") * 24 + F.hour("pickup_datetime"),
    })


def _looked_up(trips: DataFrame, table: DataFrame, keys: list[str], value: str, otherwise: Column) -> DataFrame:
    """Add ``value`` from a fitted table; NULL keys match NULL, and what was never seen gets ``otherwise``."""
    table = broadcast_if_small(table.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col(value).alias("_value")))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return trips.join(table, same, "left").withColumn(value, F.coalesce("_value", otherwise)).drop("_value", *(f"_{k}" for k in keys))


@dataclass(frozen=True)
class DurationModel:
    """The fitted tables, and the median duration of all trips for distances that are rare or unknown."""

    median: float
    bands: DataFrame
    corrections: dict[str, DataFrame]

    def predict(self, trips: DataFrame) -> DataFrame:
        """The trips with ``predicted_minutes``, never NULL."""
        known = _looked_up(_features(trips), self.bands, ["band"], "minutes", F.lit(self.median))
        factor = F.lit(0.0)
        for name, table in self.corrections.items():
            known = _looked_up(known, table, CORRECTIONS[name], f"by_{name}", F.lit(0.0))
            factor = factor + F.col(f"by_{name}")
        return known.withColumn("predicted_minutes", F.col("minutes") * F.exp(factor)).select(*trips.columns, "predicted_minutes")


def fit_durations(trips: DataFrame, wh: Warehouse) -> DurationModel:
    """Learn from trips with ``trip_duration_minutes`` of at least 1; the tables are stored in ``wh``."""
    trips = _features(trips.where("trip_duration_minutes >= 1"))
    median = F.percentile_approx("trip_duration_minutes", 0.5).cast("double")
    overall = trips.agg(median).first()[0] or 0.0
    bands = wh.replace(trips.groupBy("band").agg(median.alias("minutes"), F.count("*").alias("trips"))
                       .where(F.col("trips") >= MIN_TRIPS), "duration_by_band")
    known = _looked_up(trips, bands, ["band"], "minutes", F.lit(overall))
    left = F.log(F.col("trip_duration_minutes") / F.col("minutes"))
    # A duration's logarithm is skewed around the median; only deviations from its usual value tell something.
    usual = known.agg(F.avg(left)).first()[0] or 0.0
    known, corrections = known.withColumn("left", left - usual), {}
    for name, keys in CORRECTIONS.items():
        by = known.groupBy(*keys).agg((F.sum("left") / (F.count("*") + DOUBT)).alias(f"by_{name}"))
        corrections[name] = wh.replace(by, f"duration_by_{name}")
        known = _looked_up(known, corrections[name], keys, f"by_{name}", F.lit(0.0))
        known = known.withColumn("left", F.col("left") - F.col(f"by_{name}"))
    return DurationModel(overall, bands, corrections)
