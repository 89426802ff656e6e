"""Report jobs against independent DuckDB statements."""

import pytest

from cabflow.jobs import reports, reports_sql
from expected import assert_same_bag, duck

CASES = [
    (reports.run_short_trip_count, reports_sql.SHORT_TRIP_COUNT_SQL),
    (reports.run_zero_fare_count, reports_sql.ZERO_FARE_COUNT_SQL),
    (reports.run_distinct_pickup_locations, reports_sql.DISTINCT_PICKUP_LOCATIONS_SQL),
    (reports.run_vendors_between_dropoffs, reports_sql.VENDORS_BETWEEN_DROPOFFS_SQL),
    (reports.run_longest_trip_day, reports_sql.LONGEST_TRIP_DAY_SQL),
    (reports.run_daily_longest_trips, reports_sql.DAILY_LONGEST_TRIPS_SQL),
    (reports.run_top_pickup_zone_by_day, reports_sql.TOP_PICKUP_ZONE_BY_DAY_SQL),
    (reports.run_top_tip_destination, reports_sql.TOP_TIP_DESTINATION_SQL),
    (reports.run_top_revenue_zones, reports_sql.TOP_REVENUE_ZONES_SQL),
    (reports.run_monthly_trip_total, reports_sql.MONTHLY_TRIP_TOTAL_SQL),
    (reports.run_top_pickup_zone_per_day, reports_sql.TOP_PICKUP_ZONE_PER_DAY_SQL),
    (reports.run_zone_pair_tip_totals, reports_sql.ZONE_PAIR_TIP_TOTALS_SQL),
    (reports.run_fhv_monthly_trip_counts, reports_sql.FHV_MONTHLY_TRIP_COUNTS_SQL),
    (reports.run_raw_row_counts, reports_sql.RAW_ROW_COUNTS_SQL),
    (reports.run_trip_key_identities, reports_sql.TRIP_KEY_IDENTITIES_SQL),
    (reports.run_duplicate_trip_report, reports_sql.DUPLICATE_TRIP_REPORT_SQL),
    (reports.run_revenue_reconciliation, reports_sql.REVENUE_RECONCILIATION_SQL),
    (reports.run_resolve_pickup_time, reports_sql.RESOLVE_PICKUP_TIME_SQL),
    (reports.run_source_freshness, reports_sql.SOURCE_FRESHNESS_SQL),
    (reports.run_staging_rejects, reports_sql.STAGING_REJECTS_SQL),
    (reports.run_trip_duration_outliers, reports_sql.TRIP_DURATION_OUTLIERS_SQL),
    (reports.run_hot_zone_share, reports_sql.HOT_ZONE_SHARE_SQL),
    (reports.run_fhv_base_hygiene, reports_sql.FHV_BASE_HYGIENE_SQL),
    (reports.run_zone_pair_duration_profile, reports_sql.ZONE_PAIR_DURATION_PROFILE_SQL),
    (reports.run_revenue_restatements, reports_sql.REVENUE_RESTATEMENTS_SQL),
    (reports.run_quarterly_revenue_growth, reports_sql.QUARTERLY_REVENUE_GROWTH_SQL),
    (reports.run_zone_service_share, reports_sql.ZONE_SERVICE_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_mid, job, sql):
    assert_same_bag(job(spark, sf_mid), duck(sf_mid, sql))


def test_approx_distinct_within_two_percent(spark, sf_mid):
    got = {(r.service_type, str(r.month)): (r.distinct_trips, r.rows_seen)
           for r in reports.run_approx_distinct_trips_per_month(spark, sf_mid).collect()}
    exact = duck(sf_mid, reports_sql.APPROX_DISTINCT_EXACT_SQL)
    assert len(got) == len(exact)
    for rec in exact.itertuples(index=False):
        est, seen = got[(rec.service_type, str(rec.month.date()))]
        assert seen == rec.rows_seen
        assert abs(est - rec.distinct_trips) <= 0.02 * rec.distinct_trips


def test_vendors_between_excludes_rest_of_last_day(spark):
    import datetime as dt

    from cabflow.operators.reports import vendors_between

    # made-up dropoffs around the closed upper bound
    df = spark.createDataFrame(
        [(1, dt.datetime(2019, 3, 15, 0, 0, 0)), (2, dt.datetime(2019, 3, 15, 0, 0, 1)),
         (None, dt.datetime(2019, 3, 2)), (4, None)],
        "VendorID bigint, tpep_dropoff_datetime timestamp_ntz")
    got = {r.VendorID for r in vendors_between(df, "tpep_dropoff_datetime",
                                               dt.datetime(2019, 3, 1), dt.datetime(2019, 3, 15)).collect()}
    assert got == {1, None}


def test_duration_quartiles_respect_rank_bounds(spark, sf_small):
    import numpy as np

    from cabflow.jobs import warehouse

    profile = {(r.service_type, str(r.month), r.pickup_zone, r.dropoff_zone): r
               for r in reports.run_zone_pair_duration_profile(spark, sf_small).collect()}
    fact = warehouse.run_fact_trips_full(spark, sf_small).toPandas()
    fact["month"] = fact.pickup_datetime.dt.to_period("M").dt.start_time.dt.date.astype(str)
    groups = fact.groupby(["service_type", "month", "pickup_zone", "dropoff_zone"], dropna=False)
    assert len(groups) == len(profile)
    for key, g in groups:
        key = tuple(None if (isinstance(k, float) and np.isnan(k)) else k for k in key)
        row = profile[key]
        assert row.trips == len(g)
        values = np.sort(g.trip_duration_minutes.dropna().to_numpy())
        for p, got in ((0.25, row.p25_minutes), (0.5, row.median_minutes), (0.75, row.p75_minutes)):
            if len(values) == 0:
                assert got is None
                continue
            assert (values <= got).sum() >= p * len(values)
            assert (values < got).sum() < max(p * len(values), 1)
