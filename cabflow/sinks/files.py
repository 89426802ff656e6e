"""File sinks: raw CSV landing, JSON lines and Parquet conversion."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text form of zone-less times in landed CSV files: microseconds kept.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def monthly_name(service: str, month: str) -> str:
    """Standard monthly file name, e.g. yellow_tripdata_2019-03."""
    return f"{service}_tripdata_{month}"


def land_raw(df: DataFrame, landing_dir: str, service: str, month: str) -> str:
    """Write one service-month of raw records as header CSV under its monthly name.

    NULL is an empty field; doubles are written in their shortest exact
    form and times to the microsecond, so reading back with the same
    schema returns equal values. A rerun overwrites the month.
    """
    path = posixpath.join(landing_dir, monthly_name(service, month))
    (df.write.mode("overwrite").option("header", True)
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
       .csv(path))
    return path


def read_landed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files with a fixed schema, times in the landing format."""
    return (spark.read.schema(schema).option("header", True)
                 .option("timestampNTZFormat", CSV_TIME_FORMAT)
                 .option("mode", "FAILFAST").csv(path))


def write_json(df: DataFrame, path: str) -> str:
    """Store records as JSON lines (NULL fields written as null)."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path
