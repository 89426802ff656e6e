"""DuckDB statements that state what the layout jobs return."""

WRITE_PARTITIONED_BY_DAY_SQL = """
select cast(tpep_pickup_datetime as date) as pickup_date, count(*) as rows
from yellow_trips group by 1
"""

WRITE_CLUSTERED_BY_DROPOFF_SQL = """
select cast(tpep_dropoff_datetime as date) as dropoff_date, count(*) as rows,
       min(VendorID) as min_vendor, max(VendorID) as max_vendor
from yellow_trips group by 1
"""
