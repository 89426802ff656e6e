"""DuckDB statements that state what the report jobs return (default parameters)."""

from cabflow.jobs.warehouse_sql import MODEL_CTES, STAGED_GREEN_SELECT, STAGED_YELLOW_SELECT

SHORT_TRIP_COUNT_SQL = """
select count(*) as trips from green_trips
where lpep_pickup_datetime >= timestamp '2019-11-01' and lpep_pickup_datetime < timestamp '2019-12-01'
  and trip_distance <= 1
"""

ZERO_FARE_COUNT_SQL = "select count(*) as trips from yellow_trips where fare_amount = 0"

DISTINCT_PICKUP_LOCATIONS_SQL = "select count(distinct PULocationID) as locations from yellow_trips"

VENDORS_BETWEEN_DROPOFFS_SQL = """
select distinct VendorID from yellow_trips
where tpep_dropoff_datetime between timestamp '2019-03-01 00:00:00' and timestamp '2019-03-15 00:00:00'
"""

LONGEST_TRIP_DAY_SQL = """
select cast(lpep_pickup_datetime as date) as pickup_day, max(trip_distance) as max_distance
from green_trips
where lpep_pickup_datetime >= timestamp '2019-11-01' and lpep_pickup_datetime < timestamp '2019-12-01'
  and trip_distance < 100
group by 1 order by max_distance desc nulls last, pickup_day limit 1
"""

DAILY_LONGEST_TRIPS_SQL = """
select cast(lpep_pickup_datetime as date) as pickup_day, max(trip_distance) as max_distance,
       count(*) as trips
from green_trips where trip_distance < 100 group by 1
"""

TOP_PICKUP_ZONE_BY_DAY_SQL = """
select z.zone, cast(sum(g.total_amount) as double) as revenue
from green_trips g join taxi_zones z on g.PULocationID = z.locationid
where cast(g.lpep_pickup_datetime as date) = date '2019-11-18'
group by z.zone order by revenue desc nulls last, z.zone limit 1
"""

TOP_TIP_DESTINATION_SQL = """
select dz.zone as dropoff_zone, cast(sum(g.tip_amount) as double) as tips
from green_trips g
join taxi_zones pz on g.PULocationID = pz.locationid
join taxi_zones dz on g.DOLocationID = dz.locationid
where g.lpep_pickup_datetime >= timestamp '2019-11-01' and g.lpep_pickup_datetime < timestamp '2019-12-01'
  and pz.zone in (select zone from taxi_zones where locationid = 161)
  and dz.zone in (select zone from taxi_zones where locationid in (88, 81, 133, 169))
group by dz.zone order by tips desc nulls last, dropoff_zone limit 1
"""

TOP_REVENUE_ZONES_SQL = MODEL_CTES + """
select cast(row_number() over (order by total_revenue desc nulls last, pickup_zone) as integer) as rank,
       pickup_zone, total_revenue
from (select pickup_zone, cast(sum(revenue_monthly_total_amount) as decimal(38,3)) as total_revenue
      from mart where service_type = 'Green' and year(revenue_month) = 2020
      group by pickup_zone)
order by total_revenue desc nulls last, pickup_zone limit 5
"""

MONTHLY_TRIP_TOTAL_SQL = MODEL_CTES + """
select cast(sum(total_monthly_trips) as bigint) as total_trips from mart
where service_type = 'Green' and revenue_month = date '2019-10-01'
"""

TOP_PICKUP_ZONE_PER_DAY_SQL = MODEL_CTES + """
select service_type, pickup_day, pickup_zone, revenue from (
  select service_type, cast(pickup_datetime as date) as pickup_day, pickup_zone,
         cast(sum(total_amount) as decimal(38,3)) as revenue
  from fact where pickup_zone is not null group by 1, 2, 3)
qualify row_number() over (partition by service_type, pickup_day
                           order by revenue desc nulls last, pickup_zone) = 1
"""

ZONE_PAIR_TIP_TOTALS_SQL = MODEL_CTES + """
select service_type, cast(date_trunc('month', pickup_datetime) as date) as month,
       pickup_zone, dropoff_zone, cast(sum(tip_amount) as decimal(38,3)) as tips,
       count(*) as trips, cast(sum(tip_amount) as double) / count(*) as avg_tip
from fact group by 1, 2, 3, 4
"""

FHV_MONTHLY_TRIP_COUNTS_SQL = MODEL_CTES + """
select cast(date_trunc('month', pickup_datetime) as date) as month, count(*) as trips,
       count(distinct dispatching_base_num) as bases,
       count(*) filter (where sr_flag = 1) as shared_rides,
       count(*) filter (where pickup_location_id is null) as unknown_pickup_zone
from stg_fhv group by 1
"""

RAW_ROW_COUNTS_SQL = MODEL_CTES + """
select 'yellow_tripdata' as relation, count(*) as row_count from yellow_trips
union all select 'green_tripdata', count(*) from green_trips
union all select 'fhv_tripdata', count(*) from fhv_trips
union all select 'stg_fhv_tripdata', count(*) from stg_fhv
union all select 'fct_monthly_zone_revenue', count(*) from mart
"""

TRIP_KEY_IDENTITIES_SQL = """
select 'yellow' as service, count(*) as rows,
  (select count(*) from (select distinct * exclude (source_file) from yellow_trips)) as distinct_rows,
  (select count(*) from (select distinct VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       PULocationID, DOLocationID, fare_amount, trip_distance from yellow_trips)) as keys_7,
  (select count(*) from (select distinct VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       PULocationID, DOLocationID from yellow_trips)) as keys_5,
  (select count(*) from (select distinct VendorID, tpep_pickup_datetime, PULocationID
       from yellow_trips where VendorID is not null)) as keys_4
from yellow_trips
union all
select 'green', count(*),
  (select count(*) from (select distinct * exclude (source_file) from green_trips)),
  (select count(*) from (select distinct VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       PULocationID, DOLocationID, fare_amount, trip_distance from green_trips)),
  (select count(*) from (select distinct VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       PULocationID, DOLocationID from green_trips)),
  (select count(*) from (select distinct VendorID, lpep_pickup_datetime, PULocationID
       from green_trips where VendorID is not null))
from green_trips
"""

DUPLICATE_TRIP_REPORT_SQL = MODEL_CTES + """
, u as (select *, cast(date_trunc('month', pickup_datetime) as date) as month from unioned)
, totals as (select service_type, month, count(*) as unioned_rows from u group by 1, 2)
, kept as (select service_type, cast(date_trunc('month', pickup_datetime) as date) as month,
                  count(*) as kept_rows from clean group by 1, 2)
, dist as (select service_type, month, count(*) as distinct_rows
           from (select distinct * from u) group by 1, 2)
select t.service_type, t.month, t.unioned_rows, k.kept_rows,
       t.unioned_rows - k.kept_rows as removed_rows, t.unioned_rows - d.distinct_rows as exact_copy_rows
from totals t join kept k using (service_type, month) join dist d using (service_type, month)
"""

REVENUE_RECONCILIATION_SQL = MODEL_CTES + """
, f as (select service_type, cast(date_trunc('month', pickup_datetime) as date) as month,
               count(*) as fact_trips, cast(sum(total_amount) as decimal(38,3)) as fact_total
        from fact group by 1, 2)
, m as (select service_type, revenue_month as month, cast(sum(total_monthly_trips) as bigint) as mart_trips,
               cast(sum(revenue_monthly_total_amount) as decimal(38,3)) as mart_total
        from mart group by 1, 2)
select f.service_type, f.month, f.fact_trips, m.mart_trips, f.fact_total, m.mart_total,
       (f.fact_trips is not distinct from m.mart_trips
        and f.fact_total is not distinct from m.mart_total) as matched
from f left join m using (service_type, month)
"""

RESOLVE_PICKUP_TIME_SQL = """
select 'yellow_trips' as source_table, tpep_pickup_datetime as pickup_datetime from yellow_trips
union all select 'green_trips', lpep_pickup_datetime from green_trips
"""

SOURCE_FRESHNESS_SQL = """
with latest as (
  select 'green_tripdata' as source, max(lpep_pickup_datetime) as latest from green_trips
  union all select 'yellow_tripdata', max(tpep_pickup_datetime) from yellow_trips
  union all select 'fhv_tripdata', max(pickup_datetime) from fhv_trips)
select source, latest,
       (epoch_us(timestamp '2021-01-02 12:00:00') - epoch_us(latest)) / 3600000000.0 as age_hours,
       case when latest is null then 'error'
            when (epoch_us(timestamp '2021-01-02 12:00:00') - epoch_us(latest)) / 3600000000.0 > 48 then 'error'
            when (epoch_us(timestamp '2021-01-02 12:00:00') - epoch_us(latest)) / 3600000000.0 > 24 then 'warn'
            else 'pass' end as status
from latest
"""

STAGING_REJECTS_SQL = """
select 'yellow' as source, source_file, count(*) filter (where VendorID is null) as rejected,
       count(*) as total from yellow_trips group by source_file having rejected > 0
union all
select 'green', source_file, count(*) filter (where VendorID is null), count(*)
from green_trips group by source_file having count(*) filter (where VendorID is null) > 0
union all
select 'fhv', source_file, count(*) filter (where dispatching_base_num is null), count(*)
from fhv_trips group by source_file having count(*) filter (where dispatching_base_num is null) > 0
"""

APPROX_DISTINCT_EXACT_SQL = """
select 'Yellow' as service_type, cast(date_trunc('month', tpep_pickup_datetime) as date) as month,
       count(distinct (VendorID, tpep_pickup_datetime, PULocationID)) as distinct_trips, count(*) as rows_seen
from yellow_trips where VendorID is not null group by 1, 2
union all
select 'Green', cast(date_trunc('month', lpep_pickup_datetime) as date),
       count(distinct (VendorID, lpep_pickup_datetime, PULocationID)), count(*)
from green_trips where VendorID is not null group by 1, 2
"""

TRIP_DURATION_OUTLIERS_SQL = MODEL_CTES + """
select service_type, cast(date_trunc('month', pickup_datetime) as date) as month, count(*) as trips,
       count(*) filter (where trip_duration_minutes < 0) as negative,
       count(*) filter (where trip_duration_minutes = 0) as zero,
       count(*) filter (where trip_duration_minutes > 1440) as multi_day,
       count(*) filter (where dropoff_datetime is null) as no_dropoff
from fact group by 1, 2
"""

HOT_ZONE_SHARE_SQL = MODEL_CTES + """
, z as (select service_type, cast(date_trunc('month', pickup_datetime) as date) as month,
               pickup_location_id, count(*) as trips,
               cast(sum(total_amount) as double) as revenue
        from fact group by 1, 2, 3)
select service_type, month, rank, pickup_location_id, trips, trip_share, revenue_share from (
  select *, cast(row_number() over (partition by service_type, month
                                    order by trips desc, pickup_location_id asc nulls last) as integer) as rank,
         trips / sum(trips) over (partition by service_type, month) as trip_share,
         revenue / sum(revenue) over (partition by service_type, month) as revenue_share
  from z)
where rank <= 5
"""

FHV_BASE_HYGIENE_SQL = """
with d as (select dispatching_base_num as spelling, count(*) as n from fhv_trips
           where dispatching_base_num is not null group by 1),
a as (select Affiliated_base_number as spelling, count(*) as n from fhv_trips
      where Affiliated_base_number is not null group by 1)
select 'dispatching' as base_kind, upper(trim(spelling)) as normalized, count(*) as spellings,
       sum(n) as rows from d group by 2 having count(*) > 1
union all
select 'affiliated', upper(trim(spelling)), count(*), sum(n) from a group by 2 having count(*) > 1
"""

# Exact quartiles: the smallest duration with at least p of the group's durations at or
# below it (the approximate job matches this exactly for groups under 10,000 trips).
ZONE_PAIR_DURATION_PROFILE_SQL = MODEL_CTES + """
, g as (select service_type, cast(date_trunc('month', pickup_datetime) as date) as month,
               pickup_zone, dropoff_zone, trip_duration_minutes as m from fact)
, counted as (select service_type, month, pickup_zone, dropoff_zone, count(*) as trips
              from g group by all)
, ranked as (select *, row_number() over (k order by m) as r, count(*) over k as n from g
             where m is not null
             window k as (partition by service_type, month, pickup_zone, dropoff_zone))
, q as (select service_type, month, pickup_zone, dropoff_zone,
               min(m) filter (where r >= ceil(0.25 * n)) as p25_minutes,
               min(m) filter (where r >= ceil(0.5 * n)) as median_minutes,
               min(m) filter (where r >= ceil(0.75 * n)) as p75_minutes
        from ranked group by all)
select c.service_type, c.month, c.pickup_zone, c.dropoff_zone, c.trips,
       q.p25_minutes, q.median_minutes, q.p75_minutes
from counted c left join q
  on c.service_type = q.service_type and c.month = q.month
 and c.pickup_zone is not distinct from q.pickup_zone
 and c.dropoff_zone is not distinct from q.dropoff_zone
"""

# Rebuilds the clean trips at the end of every month in which a file landed, from all rows known by then.
KNOWN_TRIPS_CTES = f"""
with green as ({STAGED_GREEN_SELECT.replace("select", "select source_file,", 1)}),
yellow as ({STAGED_YELLOW_SELECT.replace("select", "select source_file,", 1)}),
both_services as (
  select *, 'Green' as service_type from green union all by name
  select *, 1 as trip_type, cast(0 as decimal(18,3)) as ehail_fee, 'Yellow' as service_type from yellow),
files as (select file_name as source_file, cast(date_trunc('month', min(landed_at)) as date) as known
          from file_landings group by 1),
months as (select distinct known as landing_month from files),
trips as (
  select * from (select * replace (coalesce(payment_type, 0) as payment_type)
                 from both_services join files using (source_file)) t join months on t.known <= landing_month
  qualify row_number() over (
    partition by landing_month, vendor_id, pickup_datetime, pickup_location_id, service_type
    order by dropoff_datetime asc nulls last, rate_code_id asc nulls last,
             dropoff_location_id asc nulls last, store_and_fwd_flag asc nulls last,
             passenger_count asc nulls last, trip_distance asc nulls last,
             trip_type asc nulls last, fare_amount asc nulls last, extra asc nulls last,
             mta_tax asc nulls last, tip_amount asc nulls last, tolls_amount asc nulls last,
             ehail_fee asc nulls last, improvement_surcharge asc nulls last,
             total_amount asc nulls last, payment_type asc nulls last) = 1)
"""

REVENUE_RESTATEMENTS_SQL = KNOWN_TRIPS_CTES + """
, reported as (
  select service_type, cast(date_trunc('month', pickup_datetime) as date) as pickup_month, landing_month,
         count(*) as trips, cast(sum(total_amount) as decimal(38,3)) as total_amount
  from trips group by 1, 2, 3)
select * from (
  select *, trips - coalesce(lag(trips) over w, 0) as trips_change,
         cast(total_amount - coalesce(lag(total_amount) over w, 0) as decimal(38,3)) as amount_change
  from reported window w as (partition by service_type, pickup_month order by landing_month))
where trips_change <> 0 or amount_change <> 0
"""

QUARTERLY_REVENUE_GROWTH_SQL = MODEL_CTES + """
, q as (select service_type, pickup_borough, cast(date_trunc('quarter', pickup_datetime) as date) as quarter_start,
               cast(sum(total_amount) as decimal(38,3)) as revenue from fact group by 1, 2, 3)
select q.service_type, q.pickup_borough, q.quarter_start, q.revenue, b.revenue as revenue_year_before,
       case when b.revenue > 0 then cast(q.revenue - b.revenue as double) / cast(b.revenue as double) end as growth
from q left join q b on b.service_type = q.service_type and b.pickup_borough is not distinct from q.pickup_borough
                    and b.quarter_start = q.quarter_start - interval 1 year
"""

ZONE_SERVICE_SHARE_SQL = MODEL_CTES + """
, t as (
  select coalesce(pickup_zone, 'Unknown Zone') as pickup_zone, pickup_datetime, service_type from fact
  union all
  select coalesce(z.zone, 'Unknown Zone'), f.pickup_datetime, 'fhv'
  from stg_fhv f left join taxi_zones z on f.pickup_location_id = z.locationid)
select pickup_zone, cast(date_trunc('month', pickup_datetime) as date) as month,
       count(*) filter (where service_type = 'Green') as green_trips,
       count(*) filter (where service_type = 'Yellow') as yellow_trips,
       count(*) filter (where service_type = 'fhv') as fhv_trips,
       count(*) filter (where service_type = 'fhv') / count(*) as fhv_share
from t where year(pickup_datetime) = 2019 group by 1, 2
"""
