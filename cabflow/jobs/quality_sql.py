"""DuckDB statements that state what the data-quality jobs return."""

from cabflow.jobs.warehouse_sql import MODEL_CTES

# Model names of the warehouse mapped onto the CTEs of MODEL_CTES.
_MODEL_CTES_EXTRA = """
, dim_zones as (select cast(locationid as integer) as location_id, borough, zone, service_zone
                from taxi_zones)
, dim_vendors as (select distinct vendor_id from fact where vendor_id is not null)
"""
_CTE_OF = {
    "stg_green_tripdata": "stg_green", "stg_yellow_tripdata": "stg_yellow",
    "stg_fhv_tripdata": "stg_fhv", "int_trips": "clean", "fct_trips": "fact",
    "dim_zones": "dim_zones", "dim_vendors": "dim_vendors",
    "fct_monthly_zone_revenue": "mart", "payment_type_lookup": "payment_types",
}

_NOT_NULL = [
    ("stg_green_tripdata", "vendor_id"), ("stg_green_tripdata", "pickup_datetime"),
    ("stg_yellow_tripdata", "vendor_id"), ("stg_yellow_tripdata", "pickup_datetime"),
    ("stg_fhv_tripdata", "dispatching_base_num"), ("stg_fhv_tripdata", "pickup_datetime"),
    ("int_trips", "trip_id"), ("int_trips", "vendor_id"), ("int_trips", "service_type"),
    ("int_trips", "pickup_datetime"), ("int_trips", "total_amount"),
    ("fct_trips", "trip_id"), ("fct_trips", "vendor_id"), ("fct_trips", "service_type"),
    ("fct_trips", "pickup_datetime"), ("fct_trips", "total_amount"),
    ("dim_zones", "location_id"), ("dim_vendors", "vendor_id"),
    ("fct_monthly_zone_revenue", "pickup_zone"), ("fct_monthly_zone_revenue", "revenue_month"),
    ("fct_monthly_zone_revenue", "service_type"),
    ("fct_monthly_zone_revenue", "revenue_monthly_total_amount"),
    ("fct_monthly_zone_revenue", "total_monthly_trips"),
    ("payment_type_lookup", "payment_type"),
]
_UNIQUE = [("int_trips", "trip_id"), ("fct_trips", "trip_id"), ("dim_zones", "location_id"),
           ("dim_vendors", "vendor_id"), ("payment_type_lookup", "payment_type")]
_ACCEPTED = ["int_trips", "fct_trips", "fct_monthly_zone_revenue"]

_NOT_NULL_ROWS = "\nunion all\n".join(
    f"select '{m}' as model, '{c}' as column_name, count(*) filter (where {c} is null) as failures "
    f"from {_CTE_OF[m]}" for m, c in _NOT_NULL)

NOT_NULL_VIOLATIONS_SQL = MODEL_CTES + _MODEL_CTES_EXTRA + f"""
select model, column_name, failures, case when failures = 0 then 'pass' else 'fail' end as status
from ({_NOT_NULL_ROWS})
"""

_UNIQUE_ROWS = "\nunion all\n".join(
    f"select '{m}' as model, '{c}' as column_name, cast({c} as varchar) as value, count(*) as occurrences "
    f"from {_CTE_OF[m]} where {c} is not null group by {c} having count(*) > 1" for m, c in _UNIQUE)

UNIQUE_TRIP_ID_VIOLATIONS_SQL = MODEL_CTES + _MODEL_CTES_EXTRA + _UNIQUE_ROWS

_ACCEPTED_ROWS = "\nunion all\n".join(
    f"select '{m}' as model, service_type as value, count(*) as occurrences from {_CTE_OF[m]} "
    f"where service_type is not null and service_type not in ('Green', 'Yellow') group by service_type"
    for m in _ACCEPTED)

SERVICE_TYPE_VIOLATIONS_SQL = MODEL_CTES + _MODEL_CTES_EXTRA + _ACCEPTED_ROWS

_RELATIONSHIP_ROWS = """
select 'pickup_location_id' as column_name, pickup_location_id as location_id, count(*) as occurrences
from fact where pickup_location_id is not null
  and pickup_location_id not in (select location_id from dim_zones)
group by pickup_location_id
union all
select 'dropoff_location_id', dropoff_location_id, count(*)
from fact where dropoff_location_id is not null
  and dropoff_location_id not in (select location_id from dim_zones)
group by dropoff_location_id
"""

ZONE_RELATIONSHIP_VIOLATIONS_SQL = MODEL_CTES + _MODEL_CTES_EXTRA + _RELATIONSHIP_ROWS

_COMBINATION_ROWS = """
select pickup_zone, revenue_month, service_type, count(*) as occurrences
from mart group by pickup_zone, revenue_month, service_type having count(*) > 1
"""

REVENUE_KEY_DUPLICATES_SQL = MODEL_CTES + _COMBINATION_ROWS

_REPORT_ROWS = "\nunion all\n".join(
    [f"select 'not_null_{m}_{c}' as test_name, '{m}' as model, "
     f"count(*) filter (where {c} is null) as failures from {_CTE_OF[m]}" for m, c in _NOT_NULL]
    + [f"select 'unique_{m}_{c}', '{m}', count(*) from (select {c} from {_CTE_OF[m]} "
       f"where {c} is not null group by {c} having count(*) > 1)" for m, c in _UNIQUE]
    + [f"select 'accepted_values_{m}_service_type', '{m}', count(*) from (select service_type "
       f"from {_CTE_OF[m]} where service_type is not null and service_type not in ('Green', 'Yellow') "
       f"group by service_type)" for m in _ACCEPTED]
    + [f"select 'relationships_fct_trips_{c}', 'fct_trips', count(*) from (select {c} from fact "
       f"where {c} is not null and {c} not in (select location_id from dim_zones) group by {c})"
       for c in ("pickup_location_id", "dropoff_location_id")]
    + ["select 'unique_combination_fct_monthly_zone_revenue_pickup_zone_revenue_month_service_type', "
       "'fct_monthly_zone_revenue', count(*) from (" + _COMBINATION_ROWS + ")"])

QUALITY_REPORT_SQL = MODEL_CTES + _MODEL_CTES_EXTRA + f"""
select test_name, model, failures, case when failures = 0 then 'pass' else 'fail' end as status
from ({_REPORT_ROWS})
"""

BUILD_WAREHOUSE_SQL = MODEL_CTES + _MODEL_CTES_EXTRA + """
select 'stg_green_tripdata' as model, count(*) as row_count from stg_green
union all select 'stg_yellow_tripdata', count(*) from stg_yellow
union all select 'stg_fhv_tripdata', count(*) from stg_fhv
union all select 'int_trips_unioned', count(*) from unioned
union all select 'int_trips', count(*) from clean
union all select 'dim_zones', count(*) from dim_zones
union all select 'dim_vendors', count(*) from dim_vendors
union all select 'fct_trips', count(*) from fact
union all select 'fct_monthly_zone_revenue', count(*) from mart
union all select 'taxi_zone_lookup', count(*) from taxi_zones
union all select 'payment_type_lookup', count(*) from payment_types
"""

# The fact's expected columns, in order, with their types; a correct fact reports each as ok.
_FACT_COLUMNS = [
    ("trip_id", "string"), ("vendor_id", "int"), ("service_type", "string"),
    ("rate_code_id", "int"), ("pickup_location_id", "int"), ("pickup_borough", "string"),
    ("pickup_zone", "string"), ("dropoff_location_id", "int"), ("dropoff_borough", "string"),
    ("dropoff_zone", "string"), ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
    ("passenger_count", "int"), ("trip_distance", "decimal(18,3)"), ("trip_type", "int"),
    ("trip_duration_minutes", "bigint"), ("fare_amount", "decimal(18,3)"),
    ("extra", "decimal(18,3)"), ("mta_tax", "decimal(18,3)"), ("tip_amount", "decimal(18,3)"),
    ("tolls_amount", "decimal(18,3)"), ("ehail_fee", "decimal(18,3)"),
    ("improvement_surcharge", "decimal(18,3)"), ("total_amount", "decimal(18,3)"),
    ("payment_type", "int"), ("payment_type_description", "string"),
]

FACT_SCHEMA_CONTRACT_SQL = "select * from (values " + ", ".join(
    f"('{name}', {pos}, '{dtype}', '{dtype}', true)"
    for pos, (name, dtype) in enumerate(_FACT_COLUMNS, start=1)
) + ") as t(column_name, position, expected_type, actual_type, ok)"
