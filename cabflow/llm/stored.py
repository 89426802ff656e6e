"""Intermediate results kept as written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.session import fresh_workspace

# Ids of up to this many rows are sent to every executor, some tens of megabytes.
MAX_SENT_IDS = 2_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result once to the shared folder and read it back.

    What follows then starts from files that every executor sees, so a lost
    executor costs a task, not the whole lineage.
    """
    path = fresh_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sent(ids: DataFrame) -> DataFrame:
    """Ids to compare texts with: sent to the texts if they are few enough, else both sides are shuffled."""
    return F.broadcast(ids) if ids.limit(MAX_SENT_IDS + 1).count() <= MAX_SENT_IDS else ids


def keep_found(docs: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """The documents whose ``key`` is in ``found``, which should be stored."""
    return docs.join(_sent(found.select(key)), key, "left_semi")


def drop_found(docs: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """The documents whose ``key`` is not in ``found``, which should be stored."""
    return docs.join(_sent(found.select(key)), key, "left_anti")


def join_found(docs: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """All documents with what was ``found`` in some of them, null for the others.

    Only texts in which something was found are moved to meet it, as long as their
    ids are few enough to be sent around; beyond that all texts are moved.
    ``found`` has a row for each of the ``keys`` at most and should be stored.
    """
    ids = found.select(*keys)
    if ids.limit(MAX_SENT_IDS + 1).count() > MAX_SENT_IDS:
        return docs.join(found, keys, "left")
    ids = F.broadcast(ids)
    others = [F.lit(None).cast(field.dataType).alias(field.name) for field in found.schema if field.name not in keys]
    met = docs.join(ids, keys, "left_semi").join(found, keys)
    return docs.join(ids, keys, "left_anti").select(*met.columns[:len(met.columns) - len(others)], *others).union(met)
