"""The warehouse models as one lazy DataFrame graph.

stage_green, stage_yellow -> union_trips -> clean_trips -> fact_trips
-> monthly_zone_revenue and dim_vendors; taxi_zones -> dim_zones;
fhv_trips -> stage_fhv. Nothing runs until a sink or report asks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from cabflow.operators import staging, trips
from cabflow.sources.tables import RawTrips


@dataclass
class Models:
    raw: RawTrips
    window: tuple | None = None

    @cached_property
    def stg_green_tripdata(self) -> DataFrame:
        return staging.stage_green(self.raw.green, self.window)

    @cached_property
    def stg_yellow_tripdata(self) -> DataFrame:
        return staging.stage_yellow(self.raw.yellow, self.window)

    @cached_property
    def stg_fhv_tripdata(self) -> DataFrame:
        return staging.stage_fhv(self.raw.fhv, self.window)

    @cached_property
    def int_trips_unioned(self) -> DataFrame:
        return staging.union_trips(self.stg_green_tripdata, self.stg_yellow_tripdata)

    @cached_property
    def int_trips(self) -> DataFrame:
        return trips.clean_trips(self.int_trips_unioned, self.raw.payments)

    @cached_property
    def dim_zones(self) -> DataFrame:
        return trips.dim_zones(self.raw.zones)

    @cached_property
    def fct_trips(self) -> DataFrame:
        return trips.fact_trips(self.int_trips, self.dim_zones)

    @cached_property
    def dim_vendors(self) -> DataFrame:
        return trips.dim_vendors(self.fct_trips)

    @cached_property
    def fct_monthly_zone_revenue(self) -> DataFrame:
        return trips.monthly_zone_revenue(self.fct_trips)

    @cached_property
    def taxi_zone_lookup(self) -> DataFrame:
        return self.raw.zones

    @cached_property
    def payment_type_lookup(self) -> DataFrame:
        return self.raw.payments
