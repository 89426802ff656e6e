"""Merges into stored, date-partitioned tables without a transactional format.

An upsert rewrites only the partitions in which it replaces a row: their
current rows and the batch are combined into a staging table first, then
swapped in with dynamic partition overwrite. Other partitions only gain
files. Rows that a failed run has already added are replaced by the next
one, so retries are safe; one writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.operators import merge
from cabflow.session import BROADCAST_ROW_LIMIT
from cabflow.sinks.catalog import Warehouse


def add_new_columns(wh: Warehouse, name: str, batch: DataFrame) -> list[str]:
    """Add the batch's columns the stored table lacks; older rows read NULL."""
    stored = {c.lower() for c in wh.table(name).columns}
    added = [(c, t) for c, t in batch.dtypes if c.lower() not in stored]
    if added:
        cols = ", ".join(f"`{c}` {t}" for c, t in added)
        wh.spark.sql(f"ALTER TABLE {wh.qualified(name)} ADD COLUMNS ({cols})")
    return [c for c, _ in added]


def touched_partitions(batch: DataFrame, partition_col: str):
    """A literal filter on the partition values the batch holds.

    The values (dates or months) are few, so they are listed once and
    written into the filter, which lets the scan of the stored table skip
    every other partition.
    """
    values = [r[0] for r in batch.select(partition_col).distinct().collect()]
    known = [v for v in values if v is not None]
    cond = F.col(partition_col).isin(known) if known else F.lit(False)
    if len(known) < len(values):
        cond = cond | F.col(partition_col).isNull()
    return cond


def met_keys(batch: DataFrame, current: DataFrame, wh: Warehouse, name: str, key: str | list[str],
             partition_col: str) -> DataFrame:
    """Store, as hashes with their partition, the keys of ``current`` that ``batch`` holds too.

    Keys can be as many as trips, so they are shuffled, as hashes to keep that
    small, and never broadcast.
    """
    hashed = _key_hash(key).alias("_hash")
    keys = batch.select(hashed).hint("merge")
    return wh.replace(current.select(hashed, partition_col).join(keys, "_hash", "left_semi").distinct(), f"{name}__met")


def with_met_keys(rows: DataFrame, met: DataFrame, key: str | list[str], how: str = "left_semi") -> DataFrame:
    """The rows whose key's hash is among the ``met`` ones, or with ``left_anti`` the others."""
    hashes = _sized_side(met.select("_hash"))
    return rows.join(hashes, _key_hash(key) == F.col("_hash"), how)


def _key_hash(key: str | list[str]) -> Column:
    return F.xxhash64(*([key] if isinstance(key, str) else key))


def _sized_side(keys: DataFrame) -> DataFrame:
    """Few keys are broadcast to a join, many are shuffled, whatever size Spark expects."""
    return keys.hint("broadcast" if keys.count() <= BROADCAST_ROW_LIMIT else "merge")


def upsert_partitions(batch: DataFrame, wh: Warehouse, name: str, key: str,
                      partition_col: str, is_stored: bool = False) -> DataFrame:
    """Replace rows whose key the batch carries, insert the rest; only partitions with a replaced row are rewritten.

    The key must determine the partition (here the pickup date is derived
    from the pickup time inside the trip key), so a key's old row always
    sits in a partition the batch touches. New batch columns are added to
    the table first; stored columns are never dropped. The batch is read
    several times, so it is stored first unless ``is_stored`` says that it is.
    """
    if not wh.exists(name):
        return wh.replace(batch.hint("rebalance", partition_col), name, partition_by=[partition_col])
    if not is_stored:
        batch = wh.replace(batch, f"{name}__batch")
    add_new_columns(wh, name, batch)
    target = wh.table(name)
    if batch.isEmpty():
        return target
    met = met_keys(batch, target.where(touched_partitions(batch, partition_col)), wh, name, key, partition_col)
    rewritten = F.coalesce(touched_partitions(met, partition_col), F.lit(False))
    if not met.isEmpty():
        replaced = _sized_side(with_met_keys(batch, met, key).select(F.col(key).alias("_bk")))
        merged = merge.upsert(target.where(rewritten), batch.where(rewritten), key, replaced).select(*target.columns)
        staged = wh.replace(merged, f"{name}__merge_staging")
        staged.hint("rebalance", partition_col).write.insertInto(wh.qualified(name), overwrite=True)
    added = target.limit(0).unionByName(batch.where(~rewritten), allowMissingColumns=True).select(*target.columns)
    added.hint("rebalance", partition_col).write.insertInto(wh.qualified(name))
    return wh.table(name)


def insert_new(batch: DataFrame, wh: Warehouse, name: str, key: str | list[str], partition_col: str) -> None:
    """Append the batch rows whose key the stored table lacks; copies inside the batch are all kept.

    The key must determine the partition, so only partitions that the batch
    touches are read. ``batch`` should be stored, as it is read twice.
    """
    current = wh.table(name)
    keys = [key] if isinstance(key, str) else list(key)
    met = met_keys(batch, current.where(touched_partitions(batch, partition_col)), wh, name, keys, partition_col)
    known = with_met_keys(current.where(touched_partitions(met, partition_col)), met, keys)
    fresh = merge.new_rows(batch, known, [*keys, partition_col]).select(*current.columns)
    fresh.hint("rebalance", partition_col).write.insertInto(wh.qualified(name))


def overwrite_partitions(rows: DataFrame, wh: Warehouse, name: str, partition_col: str, values: list) -> None:
    """Make these date partitions of a stored table hold exactly ``rows``, also where none is left for one."""
    columns = wh.table(name).columns
    staged = wh.replace(rows.select(*columns), f"{name}__merge_staging")
    staged.hint("rebalance", partition_col).write.insertInto(wh.qualified(name), overwrite=True)
    filled = {value for value, in staged.select(partition_col).distinct().collect()}
    nothing = ", ".join(f"CAST(NULL AS {t}) AS `{c}`" for c, t in staged.dtypes if c != partition_col)
    for value in set(values) - filled:
        literal = "NULL" if value is None else f"DATE'{value}'"
        wh.spark.sql(f"INSERT OVERWRITE {wh.qualified(name)} PARTITION ({partition_col} = {literal}) "
                     f"SELECT {nothing} WHERE false")
