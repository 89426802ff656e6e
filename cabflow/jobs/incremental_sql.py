"""DuckDB statements that state what the incremental fact jobs return."""

from cabflow.jobs.reports_sql import KNOWN_TRIPS_CTES
from cabflow.jobs.warehouse_sql import MODEL_CTES

FACT_TRIPS_INCREMENTAL_SQL = MODEL_CTES + """
, existing as (select * from fact where pickup_datetime < timestamp '2020-07-01 00:00:00')
select * from existing
union all
select * from fact
where (select max(pickup_datetime) from existing) is null
   or pickup_datetime > (select max(pickup_datetime) from existing)
"""

MERGE_UPSERT_TRIPS_SQL = MODEL_CTES + """
, target as (select * from fact where year(pickup_datetime) = 2019)
, batch as (
    select * replace (cast(fare_amount + 1 as decimal(18,3)) as fare_amount,
                      cast(total_amount + 1 as decimal(18,3)) as total_amount)
    from fact where year(pickup_datetime) = 2019 and month(pickup_datetime) = 12
    union all
    select * from fact where year(pickup_datetime) = 2020)
select * from target where trip_id not in (select trip_id from batch)
union all
select * from batch
"""

APPEND_NEW_COLUMNS_SQL = MODEL_CTES + """
select *, cast(null as varchar) as pickup_service_zone from fact where year(pickup_datetime) = 2019
union all
select f.* replace (cast(null as varchar) as store_and_fwd_flag), z.service_zone
from fact f left join taxi_zones z on f.pickup_location_id = z.locationid
where year(f.pickup_datetime) = 2020
"""

# A run on the first of a month takes what landed in the month before; its changes are found by comparing full builds.
SCHEDULED_WAREHOUSE_REFRESH_SQL = KNOWN_TRIPS_CTES + """
, compared as (
  select t.landing_month, coalesce(z.zone, 'Unknown Zone') as zone, date_trunc('month', t.pickup_datetime) as month, t.service_type,
         lag(t.landing_month) over w is null as added,
         md5(concat_ws('|', t.dropoff_datetime, coalesce(t.rate_code_id, -9), coalesce(t.dropoff_location_id, -9),
             coalesce(t.store_and_fwd_flag, '-'), coalesce(t.passenger_count, -9), t.trip_distance, coalesce(t.trip_type, -9),
             t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, coalesce(t.ehail_fee, -9),
             t.improvement_surcharge, t.total_amount, t.payment_type)) as content,
         lag(content) over w as content_before
  from trips t left join taxi_zones z on t.pickup_location_id = z.locationid
  window w as (partition by t.vendor_id, t.pickup_datetime, t.pickup_location_id, t.service_type order by t.landing_month)),
changes as (
  select landing_month, count(*) filter (where added) as added,
         count(*) filter (where not added and content <> content_before) as replaced,
         count(distinct (zone, month, service_type)) filter (where added or content <> content_before) as mart_rows,
         count(*) as fact_trips
  from compared group by 1),
landed as (select known as landing_month, count(*) as rows_landed
           from (select source_file from green_trips union all select source_file from yellow_trips)
           join files using (source_file) group by 1)
select cast(landing_month + interval 1 month as timestamp) as run_at, rows_landed, added, replaced, mart_rows, fact_trips
from landed join changes using (landing_month)
"""

_WITHDRAWN = "source_file like '%\\_2020-02%' escape '\\' and source_file not like '%\\_r2%' escape '\\'"
_REMAINING_CTES = MODEL_CTES.replace(
    "from yellow_trips where", f"from (select * from yellow_trips where not ({_WITHDRAWN})) where")
_WITHDRAWN_CTES = MODEL_CTES.replace(
    "from yellow_trips where", f"from (select * from yellow_trips where {_WITHDRAWN}) where")

WITHDRAW_TRIP_FILES_SQL = f"""
with earlier as ({MODEL_CTES} select *, cast(date_trunc('month', pickup_datetime) as date) as pickup_month from fact),
remaining as ({_REMAINING_CTES} select *, cast(date_trunc('month', pickup_datetime) as date) as pickup_month from fact),
withdrawn as ({_WITHDRAWN_CTES} select trip_id from fact where service_type = 'Yellow')
select pickup_month,
       count(*) filter (trip_id not in (select trip_id from remaining)) as removed,
       count(*) filter (trip_id in (select trip_id from remaining)) as kept,
       cast(coalesce((select sum(total_amount) from earlier e
                      where e.service_type = 'Yellow' and e.pickup_month = m.pickup_month), 0) as decimal(38,3)) as total_before,
       cast(coalesce((select sum(total_amount) from remaining r
                      where r.service_type = 'Yellow' and r.pickup_month = m.pickup_month), 0) as decimal(38,3)) as total_after
from earlier m where trip_id in (select trip_id from withdrawn)
group by pickup_month
"""
