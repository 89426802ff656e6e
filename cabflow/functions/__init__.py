"""Column expressions shared by the jobs; all built-in and JVM-side."""

from cabflow.functions.columns import (
    SURROGATE_NULL,
    day_of,
    default_if_null,
    epoch_minutes,
    json_field,
    month_of,
    period_label,
    round_money,
    row_hash_bytes,
    row_hash_hex,
    safe_cast,
    strict_cast,
    surrogate_key,
    to_amount,
    to_int,
    trip_duration_minutes,
    vendor_name,
    wall_time,
)
