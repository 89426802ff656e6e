"""DuckDB statements that state what the load jobs return (default parameters)."""

READ_PARQUET_BY_NAME_SQL = """
select * from yellow_trips union all by name select * from green_trips
"""

RELOAD_RAW_TRIPS_SQL = """
select VendorID as vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID as ratecodeid, store_and_fwd_flag, PULocationID as pulocationid,
       DOLocationID as dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, source_file
from yellow_trips
"""

LAND_RAW_MONTH_SQL = """
select * exclude (source_file) from yellow_trips
where regexp_extract(source_file, '_(\\d{4}-\\d{2})', 1) = '2019-03'
"""

JDBC_TRIP_ROUNDTRIP_SQL = "select * from green_trips"

CONVERT_CSV_TO_PARQUET_SQL = """
select file_name, regexp_extract(file_name, '^([a-z]+)_tripdata', 1) as service,
       regexp_extract(file_name, '_tripdata_(\\d{4}-\\d{2})', 1) as file_month,
       count(*) filter (where line_no > 1) as rows_written
from landed_lines group by file_name
"""

# A trip belongs to the first landing of the first file that holds it.
SCHEDULED_MONTH_LOADS_SQL = """
with trips as (
  select 'green' as service, 9 as hour, source_file, VendorID, lpep_pickup_datetime as pickup, lpep_dropoff_datetime as dropoff,
         PULocationID, DOLocationID, fare_amount, trip_distance from green_trips
  union all
  select 'yellow', 10, source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         PULocationID, DOLocationID, fare_amount, trip_distance from yellow_trips),
sizes as (select service, hour, source_file, count(*) as file_rows from trips group by all),
landings as (
  select service, source_file, file_rows, (landed_at, landing_id) as place,
         date_trunc('month', landed_at) + to_hours(hour) as this_month,
         case when landed_at <= this_month then this_month
              else date_trunc('month', landed_at) + interval 1 month + to_hours(hour) end as run_at
  from sizes join file_landings on file_name = source_file),
firsts as (select service, source_file, min(place) as place, min(run_at) as run_at from landings group by all),
inserted as (
  select service, run_at, count(*) as rows_inserted from (
    select service, run_at, place, min(place) over (
      partition by service, VendorID, pickup, dropoff, PULocationID, DOLocationID, fare_amount, trip_distance) as first
    from trips join firsts using (service, source_file))
  where place = first group by all),
runs as (select service, run_at, count(*) as landings, sum(file_rows) as rows_read from landings group by all)
select service, run_at, landings, rows_read, coalesce(rows_inserted, 0) as rows_inserted,
       sum(coalesce(rows_inserted, 0)) over (partition by service order by run_at) as table_rows
from runs left join inserted using (service, run_at)
"""

REFRESH_CHANGED_MONTHS_SQL = """
with files as (select file_name, count(*) filter (where line_no > 1) as records from landed_lines group by all),
known as (select file_name, records, min(landed_at) <= timestamp '2020-01-01' as early, max(landed_at) > timestamp '2020-01-01' as late
          from files join file_landings using (file_name) group by all)
select split_part(file_name, '_', 1) as service, split_part(file_name, '_', 3) as file_month,
       case when not bool_or(late) then 'kept' when bool_or(early) then 'redone' else 'new' end as action,
       count(*) as files, sum(records) as rows_written
from known group by all
"""
