"""Properties: results do not depend on partitioning; dedupe equals a plain-Python choice."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cabflow.operators import trips
from cabflow.plans.models import Models
from cabflow.sources.tables import RawTrips
from expected import assert_same_bag


def test_mart_survives_repartitioning(spark, sf_small):
    raw = RawTrips.load(spark, sf_small)
    base = Models(raw).fct_monthly_zone_revenue.toPandas()
    for n in (1, 13):
        shuffled = RawTrips(yellow=raw.yellow.repartition(n), green=raw.green.repartition(n),
                            fhv=raw.fhv, zones=raw.zones, payments=raw.payments)
        assert_same_bag(Models(shuffled).fct_monthly_zone_revenue, base)


_COLUMNS = [
    ("vendor_id", "int"), ("rate_code_id", "int"), ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"), ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
    ("passenger_count", "int"), ("trip_distance", "decimal(18,3)"), ("trip_type", "int"),
    ("fare_amount", "decimal(18,3)"), ("extra", "decimal(18,3)"), ("mta_tax", "decimal(18,3)"),
    ("tip_amount", "decimal(18,3)"), ("tolls_amount", "decimal(18,3)"),
    ("ehail_fee", "decimal(18,3)"), ("improvement_surcharge", "decimal(18,3)"),
    ("total_amount", "decimal(18,3)"), ("payment_type", "int"), ("service_type", "string"),
]
_BASE = dt.datetime(2019, 1, 1, 10, 0)

_rows = st.lists(st.tuples(
    st.sampled_from([1, 2]),                                   # vendor
    st.sampled_from([None, 1, 2]),                             # pickup location
    st.sampled_from([None, 0, 5, 10]),                         # dropoff minutes after pickup
    st.sampled_from([None, "N", "Y"]),                         # flag
    st.sampled_from([Decimal("1.000"), Decimal("2.000"), None]),  # fare
    st.sampled_from([None, 1, 3]),                             # payment
    st.sampled_from(["Green", "Yellow"]),
), min_size=1, max_size=12)


def _expand(v, loc, mins, flag, fare, pay, svc):
    drop = None if mins is None else _BASE + dt.timedelta(minutes=mins)
    return (v, 1, loc, 7, _BASE, drop, flag, 1, Decimal("1.000"), 1, fare, Decimal("0"),
            Decimal("0.5"), Decimal("0"), Decimal("0"), None, Decimal("0.3"), Decimal("2.000"),
            pay, svc)


def _survivors(rows):
    """The expected survivors: per key, the smallest row under the declared order."""
    def sort_key(r):
        r = r[:18] + (0 if r[18] is None else r[18],) + r[19:]
        order = [5, 1, 3, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18]
        return tuple((r[i] is None, r[i] if r[i] is not None else 0) for i in order)
    best = {}
    for r in rows:
        key = (r[0], r[4], r[2], r[19])
        if key not in best or sort_key(r) < sort_key(best[key]):
            best[key] = r
    return {(k[0], k[2], k[3], r[5], r[10], 0 if r[18] is None else r[18], r[6])
            for k, r in best.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_rows)
def test_dedupe_equals_plain_python(spark, rows):
    full = [_expand(*r) for r in rows]
    schema = ", ".join(f"{c} {t}" for c, t in _COLUMNS)
    unioned = spark.createDataFrame(full, schema)
    payments = spark.createDataFrame([(0, "Unknown"), (1, "Credit card")],
                                     "payment_type bigint, description string")
    got = {(r.vendor_id, r.pickup_location_id, r.service_type, r.dropoff_datetime, r.fare_amount,
            r.payment_type, r.store_and_fwd_flag)
           for r in trips.clean_trips(unioned, payments).collect()}
    assert got == _survivors(full)
