"""Jobs over stored JSON replies: products, projected fields, brand prices, pull counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.plans.prices import extend_price_history
from cabflow.session import configure, fresh_workspace
from cabflow.sinks.catalog import Warehouse
from cabflow.sinks.files import write_json
from cabflow.sources import replies
from cabflow.sources.tables import read_table

PRODUCT_FIELDS = ["brand", "price"]


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "api_replies")


def run_read_json_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product of each products reply."""
    return replies.read_json_products(_replies(spark, data_dir))


def _projected(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    projected = replies.keep_fields(replies.product_records(_replies(spark, data_dir)), columns)
    path = write_json(projected, fresh_workspace(spark, "projected_products"))
    schema = "reply_id bigint, position int, " + ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).json(path)


def run_project_product_fields(spark: SparkSession, data_dir: str,
                               columns_to_keep: list[str] | None = None) -> DataFrame:
    """Kept product fields ('N/A' when absent), stored as JSON lines and read back."""
    return _projected(spark, data_dir, columns_to_keep or PRODUCT_FIELDS)


def run_avg_price_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean product price per brand from the projected records, highest first."""
    return replies.avg_price_by_brand(_projected(spark, data_dir, PRODUCT_FIELDS))


def run_registry_pull_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull count of each repository reply, or 'Not available'."""
    return replies.registry_pull_count(_replies(spark, data_dir))


def run_product_price_history(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Which price each product had from when to when; a given ``wh`` keeps the history from run to run."""
    pages = _replies(spark, data_dir)
    return extend_price_history(pages, wh or Warehouse.fresh(spark, "prices"))
