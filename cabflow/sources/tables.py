"""Raw tables as landed Parquet, one file or folder per table."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan Parquet files or folders."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


@dataclass(frozen=True)
class RawTrips:
    """The raw inputs of the warehouse, read lazily from one data folder."""

    yellow: DataFrame
    green: DataFrame
    fhv: DataFrame
    zones: DataFrame
    payments: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawTrips":
        return cls(
            yellow=read_table(spark, data_dir, "yellow_trips"),
            green=read_table(spark, data_dir, "green_trips"),
            fhv=read_table(spark, data_dir, "fhv_trips"),
            zones=read_table(spark, data_dir, "taxi_zones"),
            payments=read_table(spark, data_dir, "payment_types"),
        )


_NUMERIC_RANK = {"tinyint": 1, "smallint": 2, "int": 3, "bigint": 4, "float": 5, "double": 6}


def _common_type(types: list[str]) -> str:
    distinct = sorted(set(types))
    if len(distinct) == 1:
        return distinct[0]
    if all(t in _NUMERIC_RANK for t in distinct):
        return max(distinct, key=_NUMERIC_RANK.get) if not (
            "bigint" in distinct and "float" in distinct) else "double"
    return "string"


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack DataFrames by column name (case-insensitive), widening drifting types.

    Columns keep the first frame's order, then columns new in later frames.
    Integer with floating point widens to double; any other disagreement
    falls back to string. A column a frame lacks reads NULL.
    """
    spelled: dict[str, str] = {}
    types: dict[str, list[str]] = {}
    for df in frames:
        for name, dtype in df.dtypes:
            key = name.lower()
            spelled.setdefault(key, name)
            types.setdefault(key, []).append(dtype)
    common = {k: _common_type(v) for k, v in types.items()}
    aligned = []
    for df in frames:
        own = {n.lower(): n for n in df.columns}
        cols = []
        for key, name in spelled.items():
            value = F.col(own[key]) if key in own else F.lit(None)
            cols.append(value.cast(common[key]).alias(name))
        aligned.append(df.select(*cols))
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df)
    return out


def with_source_file(df: DataFrame, column: str = "filename") -> DataFrame:
    """Add the base name of the file each row was read from, without a '.gz' suffix.

    Works on any file-based DataFrame (CSV, Parquet, JSON, text) through
    the hidden ``_metadata`` column.
    """
    return df.withColumn(column, F.regexp_replace(F.col("_metadata.file_name"), r"\.gz$", ""))
