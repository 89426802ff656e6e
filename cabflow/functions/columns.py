"""Scalar column functions.

Each function returns a ``Column`` built from ``pyspark.sql.functions`` so
that it runs inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a surrogate-key string, so that a NULL
# field and an empty string give different keys.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Vendor codes and their names; any other code has no name.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

AMOUNT_TYPE = "decimal(18,3)"

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """Number to integer, rounding to nearest with halves to even.

    Under ANSI mode a value out of range fails the job.
    """
    return F.bround(_col(c), 0).cast("int")


def to_amount(c: Column | str) -> Column:
    """Number to ``decimal(18,3)``, rounding to three places."""
    return _col(c).cast(AMOUNT_TYPE)


def strict_cast(c: Column | str, data_type: str) -> Column:
    """Cast that fails the job on a value it cannot convert (ANSI cast)."""
    if data_type in ("int", "integer", "bigint", "long"):
        rounded = F.bround(_col(c).cast("decimal(38,9)"), 0)
        return rounded.cast(data_type)
    return _col(c).cast(data_type)


def safe_cast(c: Column | str, data_type: str, lenient: bool = False) -> Column:
    """Strict cast by default; with ``lenient`` a bad value becomes NULL."""
    if not lenient:
        return strict_cast(c, data_type)
    if data_type in ("int", "integer", "bigint", "long"):
        return F.bround(_col(c).try_cast("decimal(38,9)"), 0).try_cast(data_type)
    return _col(c).try_cast(data_type)


def surrogate_key(columns: Sequence[Column | str]) -> Column:
    """Hex MD5 of the fields as text joined by '-', NULL as a sentinel."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in columns]
    return F.md5(F.concat_ws("-", *parts))


def _text_join(columns: Sequence[Column | str], separator: str) -> Column:
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws(separator, *parts)


def row_hash_hex(columns: Sequence[Column | str], separator: str = "") -> Column:
    """Hex MD5 of the fields as text, NULL as empty, no separator by default.

    Without a separator, different tuples can share a key text, for example
    locations (1, 23) and (12, 3); pass a separator to avoid that.
    """
    return F.md5(_text_join(columns, separator))


def row_hash_bytes(columns: Sequence[Column | str], separator: str = "") -> Column:
    """The 16-byte binary MD5 digest of the same key text."""
    return F.unhex(F.md5(_text_join(columns, separator)))


def wall_time(value) -> Column:
    """A zone-less timestamp from a datetime, a date or text.

    ``F.lit`` of a datetime is an instant in the time zone of the Python
    process, so a filter built on it would depend on the machine.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if getattr(value, "tzinfo", None) is not None:
        raise ValueError(f"expected a time without zone, got {value!r}")
    return F.lit(str(value)).cast("timestamp_ntz")


def epoch_minutes(ts: Column | str) -> Column:
    """Whole minutes since 1970 of a zone-less timestamp, floored."""
    seconds = F.timestamp_diff("SECOND", F.expr(_EPOCH), _col(ts))
    return F.floor(seconds / F.lit(60)).cast("bigint")


def trip_duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from start to end; negative if end is earlier.

    10:00:59 to 10:01:01 gives 1. Computed on zone-less epoch minutes so no
    session time zone can shift it.
    """
    return epoch_minutes(end) - epoch_minutes(start)


def vendor_name(c: Column | str) -> Column:
    """Vendor name for a code; NULL for unknown codes."""
    expr = None
    for code, name in VENDOR_NAMES.items():
        expr = (F.when(_col(c) == code, F.lit(name)) if expr is None
                else expr.when(_col(c) == code, F.lit(name)))
    return expr


def default_if_null(c: Column | str, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_col(ts))


def month_of(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def period_label(d: Column | str, pattern: str = "yyyy-MM") -> Column:
    """Month label such as 2019-03 or 2019_03 for naming files and tables."""
    return F.date_format(_col(d), pattern)


def round_money(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero; pass exact decimals to avoid binary ties."""
    return F.round(_col(c), scale)


def json_field(body: Column | str, key: str, default: str) -> Column:
    """A top-level JSON field as text: its value, NULL for JSON null, default if absent.

    Parsing to a map keeps the difference between an absent key and an
    explicit null, which a struct schema would lose.
    """
    m = F.from_json(_col(body), "map<string,string>")
    return F.when(F.map_contains_key(m, key), F.element_at(m, F.lit(key))).otherwise(F.lit(default))
