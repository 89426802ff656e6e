"""JSON replies of web endpoints, flattened with built-in JSON functions.

Records are parsed to ``map<string,string>`` rather than a struct, so an
absent key and an explicit JSON null stay different, and numbers keep
their JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import json_field, round_money

_PRODUCTS = "struct<products: array<map<string,string>>>"


def product_records(replies: DataFrame, *carried: str) -> DataFrame:
    """One row per element of each products reply's array: reply_id, ``carried`` columns, position, record map."""
    parsed = (replies.where(F.col("endpoint") == "products")
                     .select("reply_id", *carried, F.from_json("body", _PRODUCTS).getField("products").alias("p")))
    return parsed.select("reply_id", *carried, F.posexplode("p").alias("position", "record"))


def read_json_products(replies: DataFrame, *carried: str) -> DataFrame:
    """Flattened products: id, brand (NULL if absent or null) and numeric price; ``carried`` columns of the reply stay."""
    recs = product_records(replies, *carried)
    price = F.col("record").getItem("price")
    return recs.select(
        "reply_id", *carried, F.col("position").cast("int").alias("position"),
        F.col("record").getItem("id").try_cast("bigint").alias("product_id"),
        F.col("record").getItem("brand").alias("brand"),
        price.try_cast("double").alias("price"))


def keep_fields(records: DataFrame, columns: list[str], default: str = "N/A") -> DataFrame:
    """A run-time list of fields: the value if the key is present (null stays NULL),
    else ``default``."""
    m = F.col("record")
    kept = [F.when(F.map_contains_key(m, c), m.getItem(c)).otherwise(F.lit(default)).alias(c)
            for c in columns]
    return records.select("reply_id", F.col("position").cast("int").alias("position"), *kept)


def avg_price_by_brand(projected: DataFrame) -> DataFrame:
    """Mean price per brand value, 'N/A' and NULL separate, rounded half away from zero.

    The mean is an exact decimal sum over the count of prices that parse,
    rounded once, so no binary tie decides the second decimal.
    """
    price = F.col("price").try_cast("decimal(28,10)")
    grouped = projected.groupBy("brand").agg(F.sum(price).alias("_s"), F.count(price).alias("_n"))
    mean = round_money(F.try_divide(F.col("_s"), F.col("_n").cast("decimal(20,0)"))).cast("double")
    return grouped.select("brand", mean.alias("avg_price")).orderBy(F.col("avg_price").desc_nulls_last())


def registry_pull_count(replies: DataFrame, default: str = "Not available") -> DataFrame:
    """Pull count of each repository reply as text; NULL for JSON null; default if absent."""
    return (replies.where(F.col("endpoint") == "repository")
                   .select("reply_id", "fetched_at",
                           json_field("body", "pull_count", default).alias("pull_count")))
