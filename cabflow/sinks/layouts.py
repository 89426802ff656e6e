"""Date-partitioned and clustered table layouts for range queries.

Writes rebalance on the partition column first: adaptive execution then
splits a date holding a large share of rows over several tasks and merges
small dates, so no single task writes a skewed date alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import wall_time
from cabflow.sinks.catalog import Warehouse


def write_partitioned(df: DataFrame, wh: Warehouse, name: str, ts: str,
                      date_col: str = "pickup_date") -> DataFrame:
    """Store rows partitioned by the calendar date of ``ts`` (one folder per date)."""
    dated = df.withColumn(date_col, F.to_date(ts))
    return wh.replace(dated.hint("rebalance", date_col), name, partition_by=[date_col])


def write_clustered(df: DataFrame, wh: Warehouse, name: str, ts: str,
                    cluster_by: list[str], date_col: str = "dropoff_date") -> DataFrame:
    """Store rows partitioned by the date of ``ts`` and sorted by ``cluster_by`` in each file.

    Sorted files give tight Parquet min/max statistics per row group, so a
    filter on the cluster columns skips row groups as well as partitions.
    """
    dated = df.withColumn(date_col, F.to_date(ts))
    ordered = dated.hint("rebalance", date_col).sortWithinPartitions(date_col, *cluster_by)
    return wh.replace(ordered, name, partition_by=[date_col])


def in_date_range(table: DataFrame, ts: str, low, high, date_col: str,
                  closed: bool = True) -> DataFrame:
    """Filter on ``ts`` plus the matching range on its date partition column.

    Spark cannot infer the partition predicate from one on ``ts``, so it
    is added here; only partitions that can hold matching rows are read.
    """
    low, high = wall_time(low), wall_time(high)
    dates = F.col(date_col).between(F.to_date(low), F.to_date(high))
    c = F.col(ts)
    rows = c.between(low, high) if closed else (c >= low) & (c < high)
    return table.where(dates & rows)
