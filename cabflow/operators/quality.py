"""Declarative data tests over DataFrames.

Each check returns the violating rows or values, so an empty result means
pass. Counting checks of one table share one aggregation pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions import wall_time
from cabflow.session import broadcast_if_small


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """NULL count of each column in one pass: (column_name, failures)."""
    columns = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, failures)")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value occurring more than once, with its count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Each non-NULL value outside the accepted list, with its count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
              .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Each non-NULL child value with no parent row, with its count.

    The parent (a dimension) is broadcast when it is proven small.
    """
    keys = broadcast_if_small(parent.select(F.col(key).alias("_parent_key")).distinct())
    return (child.where(F.col(column).isNotNull())
                 .join(keys, F.col(column) == F.col("_parent_key"), "left_anti")
                 .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences")))


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each combination occurring more than once; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def contract_report(spark: SparkSession, df: DataFrame, expected: dict[str, str]) -> DataFrame:
    """Compare a DataFrame's columns with an ordered name->type contract.

    One row per expected column (position 1..n), plus one row per unexpected
    column. Names compare case-insensitively; built from the schema alone.
    """
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    by_lower = {name.lower(): (i + 1, name, t) for i, (name, t) in enumerate(actual)}
    rows = []
    expected_lower = set()
    for pos, (name, etype) in enumerate(expected.items(), start=1):
        expected_lower.add(name.lower())
        hit = by_lower.get(name.lower())
        atype = hit[2] if hit else None
        ok = bool(hit and hit[0] == pos and atype == etype)
        rows.append((name, pos, etype, atype, ok))
    for name, t in actual:
        if name.lower() not in expected_lower:
            rows.append((name, None, None, t, False))
    schema = T.StructType([
        T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("ok", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


class ContractError(ValueError):
    """A DataFrame does not match its column contract."""


def enforce_contract(df: DataFrame, expected: dict[str, str]) -> DataFrame:
    """Refuse a DataFrame whose names, order or types differ from the contract."""
    actual = [(f.name.lower(), f.dataType.simpleString()) for f in df.schema.fields]
    wanted = [(n.lower(), t) for n, t in expected.items()]
    if actual != wanted:
        bad = [f"{n}: expected {t}" for (n, t) in wanted if (n, t) not in actual]
        extra = [n for n, _ in actual if n not in {w for w, _ in wanted}]
        raise ContractError(f"column contract violated; mismatched {bad}, unexpected {extra}")
    return df


def source_freshness(df: DataFrame, ts: str, now, warn_hours: float = 24,
                     error_hours: float = 48) -> DataFrame:
    """Age in hours of the latest value of ``ts`` and its grade.

    'error' above ``error_hours`` or when there is no value, 'warn' above
    ``warn_hours``, else 'pass'. One aggregation over the column.
    """
    now_col = wall_time(now)
    latest = df.agg(F.max(ts).alias("latest"))
    age = (F.timestamp_diff("MICROSECOND", F.col("latest"), now_col).cast("double")
           / F.lit(3_600_000_000.0))
    return (latest.withColumn("age_hours", age)
                  .withColumn("status",
                              F.when(F.col("latest").isNull(), "error")
                               .when(F.col("age_hours") > error_hours, "error")
                               .when(F.col("age_hours") > warn_hours, "warn")
                               .otherwise("pass")))


def monthly_value_drift(raw: DataFrame, service: str) -> DataFrame:
    """How far each numeric column of a month's files has moved from the month before.

    ``value_shift`` is the greatest difference between the two months' shares of
    values up to any number: 0 for equal distributions, 1 for separate ones. Rows are
    first counted by value, so later steps see each value of a column once a month.
    """
    numeric = [name for name, dtype in raw.dtypes if dtype in ("bigint", "double")]
    month = F.regexp_extract("source_file", r"_(\d{4}-\d{2})", 1)
    values = raw.select(month.alias("file_month"), *(F.col(c).cast("double").alias(c) for c in numeric)).unpivot(
        "file_month", numeric, "column_name", "value")
    counts = values.groupBy("file_month", "column_name", "value").agg(F.count("*").alias("n"))
    following = F.date_format(F.add_months(F.to_date("file_month", "yyyy-MM"), 1), "yyyy-MM")
    pairs = (counts.select("file_month", "column_name", "value", F.col("n").alias("now"), F.lit(0).alias("before"))
             .union(counts.select(following, "column_name", "value", F.lit(0), "n"))
             .groupBy("file_month", "column_name", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    group = Window.partitionBy("file_month", "column_name")
    filled = F.col("value").isNotNull()

    def share(side: str) -> Column:
        so_far = F.sum(F.when(filled, F.col(side))).over(group.orderBy("value"))
        return F.try_divide(so_far, F.sum(F.when(filled, F.col(side))).over(group))

    def null_share(side: str) -> Column:
        return F.try_divide(F.sum(F.when(~filled, F.col(side)).otherwise(0)), F.sum(side))

    shifts = pairs.withColumn("shift", F.when(filled, F.abs(share("now") - share("before"))))
    return (shifts.groupBy("file_month", "column_name").agg(
        null_share("now").alias("null_share"), null_share("before").alias("null_share_before"),
        F.max("shift").alias("value_shift"), F.sum("now").alias("rows")).where("rows > 0")
        .select(F.lit(service).alias("service"), "file_month", "column_name", "null_share", "null_share_before", "value_shift"))
