"""Jobs writing yellow trips in date-partitioned and clustered layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import configure
from cabflow.sinks import layouts
from cabflow.sinks.catalog import Warehouse
from cabflow.sources.tables import read_table

DATABASE = "trips_layouts"


def run_write_partitioned_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips stored by pickup date; rows per stored date partition."""
    configure(spark)
    yellow = read_table(spark, data_dir, "yellow_trips")
    table = layouts.write_partitioned(yellow, Warehouse.fresh(spark, DATABASE), "yellow_by_pickup_date",
                                      "tpep_pickup_datetime")
    return table.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("rows"))


def run_write_clustered_by_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips stored by dropoff date and sorted by vendor; rows and vendor range per date."""
    configure(spark)
    yellow = read_table(spark, data_dir, "yellow_trips")
    table = layouts.write_clustered(yellow, Warehouse.fresh(spark, DATABASE), "yellow_by_dropoff_date",
                                    "tpep_dropoff_datetime", ["VendorID"])
    return table.groupBy("dropoff_date").agg(F.count(F.lit(1)).alias("rows"),
                                             F.min("VendorID").alias("min_vendor"),
                                             F.max("VendorID").alias("max_vendor"))
