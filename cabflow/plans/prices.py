"""A standing history of product prices, extended from newly fetched pages.

Every price seen is kept beside the periods, because a page that arrives late can
split a period: what follows it must then be known. Both tables are stored by
groups of products, and only products that a new page shows are worked out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.operators.merge import new_rows
from cabflow.sinks.catalog import Warehouse
from cabflow.sinks.merges import insert_new, touched_partitions, upsert_partitions
from cabflow.sources.replies import read_json_products

SEEN, HISTORY = "prices_seen", "price_history"
GROUP, GROUPS = "product_group", 64
PERIOD_COLUMNS = ["product_id", "price", "valid_from", "valid_to"]


def price_periods(seen: DataFrame) -> DataFrame:
    """The longest runs of equal prices of each product, in order of ``fetched_at``.

    Of several prices at one time, that of the greatest ``reply_id``, then ``position``
    counts. Changes are found day by day first, so a product that is fetched very
    often is spread over tasks.
    """
    def changes(prices: DataFrame, *within: str) -> DataFrame:
        last = F.lag("price").over(Window.partitionBy(*within).orderBy("fetched_at"))
        return prices.withColumn("last", last).where("last is null or price <> last").drop("last")

    prices = (seen.groupBy("product_id", "fetched_at").agg(F.max_by("price", F.struct("reply_id", "position")).alias("price"))
              .withColumn("day", F.to_date("fetched_at")))
    following = F.lead("fetched_at").over(Window.partitionBy("product_id").orderBy("fetched_at"))
    return (changes(changes(prices, "product_id", "day"), "product_id").withColumn("valid_to", following)
            .withColumnRenamed("fetched_at", "valid_from").select(*PERIOD_COLUMNS))


def extend_price_history(replies: DataFrame, wh: Warehouse) -> DataFrame:
    """Add what these replies tell to the history in ``wh`` and return it: one row per product and period.

    Replies may come in any order and more than once. Products without an id or a price count as not seen.
    """
    group = F.pmod(F.xxhash64("product_id"), F.lit(GROUPS)).cast("int")
    seen = (read_json_products(replies, "fetched_at").drop("brand").withColumn(GROUP, group)
            .where("product_id is not null and price is not null and fetched_at is not null"))
    if wh.exists(SEEN):
        seen = new_rows(seen, wh.table(SEEN), ["reply_id", "position", GROUP])
    batch = wh.replace(seen, f"{SEEN}__batch")
    known = batch
    if wh.exists(SEEN):
        earlier = wh.table(SEEN).where(touched_partitions(batch, GROUP))
        known = batch.unionByName(earlier.join(batch.select("product_id").distinct(), "product_id", "left_semi"))
    upsert_partitions(price_periods(known).withColumn(GROUP, group), wh, HISTORY, "product_id", GROUP)
    # Only now do the new prices count as known: a run that broke off before is simply repeated.
    if wh.exists(SEEN):
        insert_new(batch, wh, SEEN, ["reply_id", "position"], GROUP)
    else:
        wh.replace(batch, SEEN, partition_by=[GROUP])
    return wh.table(HISTORY).select(*PERIOD_COLUMNS)
