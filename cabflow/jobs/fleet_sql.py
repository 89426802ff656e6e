"""DuckDB statements of what the fleet jobs return."""

from cabflow.jobs.warehouse_sql import MODEL_CTES

ZONE_VEHICLE_NEED_SQL = MODEL_CTES + """
, events as (
  select service_type, pickup_location_id as location_id, pickup_datetime as moment, 1 as taken from fact
  union all
  select service_type, dropoff_location_id, dropoff_datetime, -1 from fact where dropoff_datetime is not null)
, running as (
  select *, sum(taken) over (partition by service_type, location_id, cast(moment as date)
                             order by moment, taken rows unbounded preceding) as missing
  from events where location_id is not null)
select service_type, location_id, cast(moment as date) as day, count(*) filter (where taken = 1) as pickups,
       count(*) filter (where taken = -1) as dropoffs,
       greatest(max(missing) filter (where taken = 1), 0) as vehicles_needed
from running group by all having pickups > 0
"""

POOLABLE_RIDES_SQL = MODEL_CTES + """
, gaps as (
  select pickup_location_id, dropoff_location_id, pickup_datetime,
         coalesce(pickup_datetime - lag(pickup_datetime) over w > interval 5 minutes, true) as begins
  from clean where pickup_location_id is not null and dropoff_location_id is not null
  window w as (partition by pickup_location_id, dropoff_location_id order by pickup_datetime)),
runs as (select *, sum(begins::int) over (partition by pickup_location_id, dropoff_location_id
                                          order by pickup_datetime, begins desc rows unbounded preceding) as run from gaps)
select pickup_location_id, dropoff_location_id, sum(n)::bigint as trips, sum(n // 2)::bigint as rides_saved
from (select pickup_location_id, dropoff_location_id, run, count(*) as n from runs group by all) group by all
"""
