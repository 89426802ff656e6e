"""DuckDB statements that state what the warehouse jobs return.

They run over the raw tables registered as views under their own names
and serve as independent expectations in tests. Each statement is a
plain query; the shared model chain is spelled out once as CTE text.
"""

_SURROGATE_NULL = "'_dbt_utils_surrogate_key_null_'"

STAGED_GREEN_SELECT = """
select cast(VendorID as integer) as vendor_id,
       cast(round_even(RatecodeID, 0) as integer) as rate_code_id,
       cast(PULocationID as integer) as pickup_location_id,
       cast(DOLocationID as integer) as dropoff_location_id,
       cast(lpep_pickup_datetime as timestamp) as pickup_datetime,
       cast(lpep_dropoff_datetime as timestamp) as dropoff_datetime,
       store_and_fwd_flag,
       cast(round_even(passenger_count, 0) as integer) as passenger_count,
       cast(trip_distance as decimal(18,3)) as trip_distance,
       cast(round_even(trip_type, 0) as integer) as trip_type,
       cast(fare_amount as decimal(18,3)) as fare_amount,
       cast(extra as decimal(18,3)) as extra,
       cast(mta_tax as decimal(18,3)) as mta_tax,
       cast(tip_amount as decimal(18,3)) as tip_amount,
       cast(tolls_amount as decimal(18,3)) as tolls_amount,
       cast(ehail_fee as decimal(18,3)) as ehail_fee,
       cast(improvement_surcharge as decimal(18,3)) as improvement_surcharge,
       cast(total_amount as decimal(18,3)) as total_amount,
       cast(round_even(payment_type, 0) as integer) as payment_type
from green_trips where VendorID is not null
"""

STAGED_YELLOW_SELECT = """
select cast(VendorID as integer) as vendor_id,
       cast(round_even(RatecodeID, 0) as integer) as rate_code_id,
       cast(PULocationID as integer) as pickup_location_id,
       cast(DOLocationID as integer) as dropoff_location_id,
       cast(tpep_pickup_datetime as timestamp) as pickup_datetime,
       cast(tpep_dropoff_datetime as timestamp) as dropoff_datetime,
       store_and_fwd_flag,
       cast(round_even(passenger_count, 0) as integer) as passenger_count,
       cast(trip_distance as decimal(18,3)) as trip_distance,
       cast(fare_amount as decimal(18,3)) as fare_amount,
       cast(extra as decimal(18,3)) as extra,
       cast(mta_tax as decimal(18,3)) as mta_tax,
       cast(tip_amount as decimal(18,3)) as tip_amount,
       cast(tolls_amount as decimal(18,3)) as tolls_amount,
       cast(improvement_surcharge as decimal(18,3)) as improvement_surcharge,
       cast(total_amount as decimal(18,3)) as total_amount,
       cast(payment_type as integer) as payment_type
from yellow_trips where VendorID is not null
"""

STAGED_FHV_SELECT = """
select dispatching_base_num,
       cast(pickup_datetime as timestamp) as pickup_datetime,
       cast(dropOff_datetime as timestamp) as dropoff_datetime,
       cast(PUlocationID as integer) as pickup_location_id,
       cast(DOlocationID as integer) as dropoff_location_id,
       cast(SR_Flag as integer) as sr_flag,
       Affiliated_base_number as affiliated_base_number
from fhv_trips where dispatching_base_num is not null
"""

UNION_SELECT = """
select *, 'Green' as service_type from stg_green
union all
select vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
       1 as trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       cast(0 as decimal(18,3)) as ehail_fee, improvement_surcharge, total_amount,
       payment_type, 'Yellow' as service_type
from stg_yellow
"""

CLEAN_SELECT = f"""
select md5(concat_ws('-',
           coalesce(cast(d.vendor_id as varchar), {_SURROGATE_NULL}),
           coalesce(cast(d.pickup_datetime as varchar), {_SURROGATE_NULL}),
           coalesce(cast(d.pickup_location_id as varchar), {_SURROGATE_NULL}),
           coalesce(d.service_type, {_SURROGATE_NULL}))) as trip_id,
       d.vendor_id, d.service_type, d.rate_code_id, d.pickup_location_id,
       d.dropoff_location_id, d.pickup_datetime, d.dropoff_datetime, d.store_and_fwd_flag,
       d.passenger_count, d.trip_distance, d.trip_type, d.fare_amount, d.extra, d.mta_tax,
       d.tip_amount, d.tolls_amount, d.ehail_fee, d.improvement_surcharge, d.total_amount,
       d.payment_type, coalesce(p.description, 'Unknown') as payment_type_description
from (
  select * from (select * replace (coalesce(payment_type, 0) as payment_type) from unioned)
  qualify row_number() over (
    partition by vendor_id, pickup_datetime, pickup_location_id, service_type
    order by dropoff_datetime asc nulls last, rate_code_id asc nulls last,
             dropoff_location_id asc nulls last, store_and_fwd_flag asc nulls last,
             passenger_count asc nulls last, trip_distance asc nulls last,
             trip_type asc nulls last, fare_amount asc nulls last, extra asc nulls last,
             mta_tax asc nulls last, tip_amount asc nulls last, tolls_amount asc nulls last,
             ehail_fee asc nulls last, improvement_surcharge asc nulls last,
             total_amount asc nulls last, payment_type asc nulls last) = 1
) d
left join payment_types p on d.payment_type = p.payment_type
"""

FACT_SELECT = """
select c.trip_id, c.vendor_id, c.service_type, c.rate_code_id, c.pickup_location_id,
       pz.borough as pickup_borough, pz.zone as pickup_zone, c.dropoff_location_id,
       dz.borough as dropoff_borough, dz.zone as dropoff_zone, c.pickup_datetime,
       c.dropoff_datetime, c.store_and_fwd_flag, c.passenger_count, c.trip_distance,
       c.trip_type,
       cast((epoch_us(date_trunc('minute', c.dropoff_datetime))
             - epoch_us(date_trunc('minute', c.pickup_datetime))) // 60000000 as bigint)
         as trip_duration_minutes,
       c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee,
       c.improvement_surcharge, c.total_amount, c.payment_type, c.payment_type_description
from clean c
left join taxi_zones pz on c.pickup_location_id = pz.locationid
left join taxi_zones dz on c.dropoff_location_id = dz.locationid
"""

MART_SELECT = """
select coalesce(zone_name, 'Unknown Zone') as pickup_zone, revenue_month, service_type,
       revenue_monthly_fare, revenue_monthly_extra, revenue_monthly_mta_tax,
       revenue_monthly_tip_amount, revenue_monthly_tolls_amount, revenue_monthly_ehail_fee,
       revenue_monthly_improvement_surcharge, revenue_monthly_total_amount,
       total_monthly_trips, avg_monthly_passenger_count, avg_monthly_trip_distance
from (
  select pickup_zone as zone_name,
         cast(date_trunc('month', pickup_datetime) as date) as revenue_month,
         service_type,
         cast(sum(fare_amount) as decimal(38,3)) as revenue_monthly_fare,
         cast(sum(extra) as decimal(38,3)) as revenue_monthly_extra,
         cast(sum(mta_tax) as decimal(38,3)) as revenue_monthly_mta_tax,
         cast(sum(tip_amount) as decimal(38,3)) as revenue_monthly_tip_amount,
         cast(sum(tolls_amount) as decimal(38,3)) as revenue_monthly_tolls_amount,
         cast(sum(ehail_fee) as decimal(38,3)) as revenue_monthly_ehail_fee,
         cast(sum(improvement_surcharge) as decimal(38,3)) as revenue_monthly_improvement_surcharge,
         cast(sum(total_amount) as decimal(38,3)) as revenue_monthly_total_amount,
         count(*) as total_monthly_trips,
         cast(sum(passenger_count) as double) / nullif(count(passenger_count), 0)
           as avg_monthly_passenger_count,
         cast(sum(trip_distance) as double) / nullif(count(trip_distance), 0)
           as avg_monthly_trip_distance
  from fact
  group by 1, 2, 3
) g
"""

MODEL_CTES = f"""
with stg_green as ({STAGED_GREEN_SELECT}),
stg_yellow as ({STAGED_YELLOW_SELECT}),
stg_fhv as ({STAGED_FHV_SELECT}),
unioned as ({UNION_SELECT}),
clean as ({CLEAN_SELECT}),
fact as ({FACT_SELECT}),
mart as ({MART_SELECT})
"""

STAGE_YELLOW_SQL = STAGED_YELLOW_SELECT
STAGE_GREEN_SQL = STAGED_GREEN_SELECT
STAGE_FHV_SQL = STAGED_FHV_SELECT
UNION_TRIPS_SQL = MODEL_CTES + "select * from unioned"
CLEAN_TRIPS_SQL = MODEL_CTES + "select * from clean"
FACT_TRIPS_SQL = MODEL_CTES + "select * from fact"
MONTHLY_ZONE_REVENUE_SQL = MODEL_CTES + "select * from mart"
DIM_ZONES_SQL = """
select cast(locationid as integer) as location_id, borough, zone, service_zone from taxi_zones
"""
DIM_VENDORS_SQL = MODEL_CTES + """
select distinct vendor_id,
       case vendor_id when 1 then 'Creative Mobile Technologies' when 2 then 'VeriFone Inc.'
                      when 4 then 'Unknown/Other' end as vendor_name
from fact where vendor_id is not null
"""
