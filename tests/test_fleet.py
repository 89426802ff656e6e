"""Vehicle needs, drift and duration predictions, against DuckDB, an exact solution and held-out trips."""

import datetime as dt

import numpy as np
import pandas as pd

from cabflow.jobs import fleet as jobs
from cabflow.jobs import fleet_sql, warehouse
from cabflow.operators import fleet
from cabflow.operators.demand import forecast_demand
from cabflow.operators.durations import fit_durations
from cabflow.sinks.catalog import Warehouse
from expected import assert_same_bag, duck

TRIP = ("service_type string, pickup_location_id int, pickup_datetime timestamp_ntz, dropoff_location_id int, "
        "dropoff_datetime timestamp_ntz")


def test_vehicle_need_matches_sql(spark, sf_mid):
    assert_same_bag(jobs.run_zone_vehicle_need(spark, sf_mid), duck(sf_mid, fleet_sql.ZONE_VEHICLE_NEED_SQL))


def test_poolable_rides_match_sql(spark, sf_mid):
    got = jobs.run_poolable_rides(spark, sf_mid)
    assert_same_bag(got, duck(sf_mid, fleet_sql.POOLABLE_RIDES_SQL))
    # made-up pickups of one route, some of them around midnight
    times = [(1, 8, 0), (1, 8, 4), (1, 8, 8), (1, 8, 30), (1, 23, 58), (2, 0, 2), (2, 0, 7), (2, 0, 12)]
    rows = [("Green", 1, dt.datetime(2019, 5, day, hour, minute), 2, None) for day, hour, minute in times]
    assert [tuple(r) for r in fleet.poolable_rides(spark.createDataFrame(rows, TRIP)).collect()] == [(1, 2, 8, 3)]


def test_vehicles_are_freed_by_earlier_dropoffs(spark):
    # made-up trips of one day around zone 7
    at = lambda hour, minute=0: dt.datetime(2019, 5, 1, hour, minute)
    rows = [("Green", 1, at(7), 7, at(8)), ("Green", 7, at(9), 1, at(12)), ("Green", 7, at(9, 5), None, None),
            ("Green", 1, at(7), 7, at(10)), ("Green", 7, at(10), 1, at(23)), ("Yellow", None, at(9), 7, at(9))]
    got = {(r.service_type, r.location_id): r[3:] for r in fleet.vehicle_need(spark.createDataFrame(rows, TRIP)).collect()}
    assert got == {("Green", 7): (3, 2, 1), ("Green", 1): (2, 2, 2)}


def test_drift_is_the_exact_balance(spark, sf_mid):
    got = jobs.run_zone_drift_shares(spark, sf_mid).toPandas().set_index("location_id").sort_index()
    fact = warehouse.run_fact_trips_full(spark, sf_mid).toPandas()
    trips = fact.dropna(subset=["pickup_location_id", "dropoff_location_id"])
    ids = sorted(set(trips.pickup_location_id) | set(trips.dropoff_location_id))
    place = {id_: i for i, id_ in enumerate(ids)}
    flow = np.zeros((len(ids), len(ids)))
    np.add.at(flow, (trips.pickup_location_id.map(place), trips.dropoff_location_id.map(place)), 1)
    starts = flow.sum(axis=1)
    sent = starts / starts.sum()
    move = np.array([0.85 * row / n + 0.15 * sent if n else sent for row, n in zip(flow, starts)])
    balance = np.linalg.solve(np.vstack([(move.T - np.eye(len(ids)))[1:], np.ones(len(ids))]), np.eye(len(ids))[-1])
    assert got.index.tolist() == ids
    assert np.allclose(got.pickup_share, sent, atol=1e-12) and abs(got.drift_share.sum() - 1) < 1e-9
    assert np.abs(got.drift_share / balance - 1).max() < 1e-5


def test_no_trips_have_no_drift(spark):
    zones = spark.createDataFrame([(1, "a")], "location_id int, zone string")
    assert fleet.drift_shares(spark.createDataFrame([], TRIP), zones).count() == 0


def test_durations_of_another_year(spark, sf_mid):
    got = jobs.run_predict_trip_duration(spark, sf_mid).toPandas()
    fact = warehouse.run_fact_trips_full(spark, sf_mid).toPandas()
    fact = fact[fact.trip_duration_minutes.between(1, 180)]
    year = fact.pickup_datetime.dt.year
    assert sorted(got.trip_id) == sorted(fact[year == 2020].trip_id)
    assert np.isfinite(got.predicted_minutes).all() and (got.predicted_minutes >= 0).all()
    usual = fact[year == 2019].trip_duration_minutes.median()
    error = (got.predicted_minutes - got.actual_minutes).abs().mean()
    assert error <= 0.6 * (usual - got.actual_minutes).abs().mean()


def test_durations_follow_routes_and_fall_back(spark):
    # made-up trips: route 1-2 takes twice as long as others of its distance
    rows = [(None, "Green", 1, dt.datetime(2019, 1, 1 + i % 28), 2 + i % 2, None, 2.0 if i % 50 else None, (20, 10)[i % 2])
            for i in range(4000)]
    trips = spark.createDataFrame(rows, "trip_id string, service_type string, pickup_location_id int, pickup_datetime timestamp_ntz, "
                                        "dropoff_location_id int, rate_code_id int, trip_distance double, trip_duration_minutes long")
    model = fit_durations(trips, Warehouse.fresh(spark, "durations"))
    odd = [("slow", 2, 2.0), ("fast", 3, 2.0), ("unseen", 99, 2.0), ("far", 3, 5000.0), ("unknown", None, None)]
    new = spark.createDataFrame([(i, "Green", 1, dt.datetime(2020, 1, 1), zone, None, miles, None) for i, zone, miles in odd], trips.schema)
    got = {r.trip_id: r.predicted_minutes for r in model.predict(new).collect()}
    assert got["slow"] > 1.7 * got["fast"] and got["fast"] < got["unseen"] < got["slow"]
    assert all(5 < minutes < 25 for minutes in got.values())


def test_demand_forecast_beats_last_week(spark, sf_mid):
    got = jobs.run_forecast_zone_demand(spark, sf_mid).toPandas()
    zone = ["service_type", "pickup_location_id"]
    clean = warehouse.run_clean_trips(spark, sf_mid).select(*zone, "pickup_datetime").toPandas().dropna()
    clean["day"] = clean.pickup_datetime.dt.normalize()
    before = clean[clean.day < "2020-12-01"]
    known = before[zone].drop_duplicates()
    assert len(got) == len(known) * 31 and not got.duplicated([*zone, "day"]).any()
    got["day"] = pd.to_datetime(got.day)
    pickups = clean.groupby([*zone, "day"]).size().rename("pickups").reset_index()
    got = got.merge(pickups, "left", [*zone, "day"]).fillna({"pickups": 0})
    assert (got.pickups == got.actual_pickups).all()
    assert np.isfinite(got.forecast_pickups).all() and (got.forecast_pickups >= 0).all()
    last = pickups[(pickups.day >= "2020-11-24") & (pickups.day < "2020-12-01")]
    last = last.assign(weekday=last.day.dt.weekday).rename(columns={"pickups": "last"}).drop(columns="day")
    got = got.assign(weekday=got.day.dt.weekday).merge(last, "left", [*zone, "weekday"]).fillna({"last": 0})
    error = lambda forecast: np.sqrt(((forecast - got.pickups) ** 2).mean())
    assert error(got.forecast_pickups) <= 0.85 * error(got["last"])


def test_forecast_knows_only_the_past(spark):
    # made-up counts: three pickups a day until the month, then whatever
    def daily(later):
        days = pd.date_range("2020-01-01", "2020-03-31").date
        return spark.createDataFrame([("Green", 1, d, 3 if d < dt.date(2020, 3, 1) else later) for d in days],
                                     "service_type string, pickup_location_id int, day date, pickups long")

    forecasts = [forecast_demand(daily(n), dt.date(2020, 3, 1)).orderBy("day").toPandas() for n in (0, 500)]
    assert forecasts[0].forecast_pickups.equals(forecasts[1].forecast_pickups) and len(forecasts[0]) == 31
    assert np.allclose(forecasts[0].forecast_pickups, 3, rtol=0.1)
    assert forecast_demand(daily(1).limit(0), dt.date(2020, 3, 1)).count() == 0
