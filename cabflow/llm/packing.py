"""Pack documents into training sequences of fixed length by conflict-constrained best fit.

No sequence holds two documents of one source or two near copies of one text.
Documents are dealt by hash into shards of bounded size, and each shard is
packed on its own, so the work is spread evenly whatever the sources' sizes;
a shard leaves at most its last sequences loosely filled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.similar import similarity_join
from cabflow.llm.workers import prepare_workers


CAPACITY = 2048
SHARD_DOCUMENTS = 4096


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of every item, placed in the given order.

    ``sources`` and ``clusters`` are bitmaps; a bin takes an item only if they
    have no bit in common with what it holds. Open bins are ordered by the room
    they have left: the search starts at the first bin with enough room and goes
    on to the next larger ones until a compatible bin is found.
    """
    room: list[tuple[int, int]] = []
    held_sources, held_clusters, placed = [], [], []
    for length, source, cluster in zip(lengths, sources, clusters):
        at = bisect_left(room, (length, -1))
        while at < len(room) and (held_sources[room[at][1]] & source or held_clusters[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, bin_ = room.pop(at)
        else:
            left, bin_ = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[bin_] |= source
        held_clusters[bin_] |= cluster
        placed.append((bin_, capacity - left))
        insort(room, (left - length, bin_))
    return placed


def _bitmaps(values: pd.Series) -> list[int]:
    """One bit for each value that occurs more than once; the others cannot conflict."""
    counts = values.value_counts()
    bits = {value: 1 << i for i, value in enumerate(counts.index[counts > 1])}
    return [bits.get(value, 0) for value in values]


def pack(docs: DataFrame, capacity: int = CAPACITY, shard_documents: int = SHARD_DOCUMENTS,
         near_copies: Column | None = None) -> DataFrame:
    """Assign every document to sequences of ``capacity`` words.

    Rows ``doc_id``, ``piece``, ``first_word``, ``n_words``, ``sequence_id``,
    ``position``: a document longer than a sequence is cut into full pieces,
    each a sequence of its own, and a rest that is packed like other documents.
    Documents without words take no room but have a row; a null source or a
    text without words conflicts with nothing. Repeated rows are packed each.
    Near copies are the texts of one class of ``similarity_join``, unless
    ``near_copies`` gives a value that only they have in common.
    """
    prepare_workers(docs.sparkSession)
    rows = docs.select(
        "doc_id", F.xxhash64("source").alias("source"), F.col("source").isNull().alias("no_source"),
        F.xxhash64("text").alias("content"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).alias("words"),
        (F.lit(None).cast("long") if near_copies is None else F.xxhash64(near_copies)).alias("cluster"))
    if near_copies is None:
        # Texts are compared under their own hash, as ids can be null or repeated.
        classes = similarity_join(docs.select(F.xxhash64("text").alias("doc_id"), "text"))
        rows = rows.drop("cluster").join(classes.select(F.col("doc_id").alias("content"), F.col("class_id").alias("cluster")), "content")
    shards = max(1, math.ceil(docs.count() / shard_documents))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "content", "source"), F.lit(shards)).cast("long"))

    def pack_shard(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["words", "doc_id"], ascending=[False, True], kind="stable").reset_index(drop=True)
        full, rest = group["words"] // capacity, group["words"] % capacity
        packed = group[(rest > 0) | (full == 0)].assign(n_words=rest, piece=full)
        packed = packed.sort_values(["n_words", "doc_id"], ascending=[False, True], kind="stable")
        sources = [0 if none else bits for none, bits in zip(packed["no_source"], _bitmaps(packed["source"]))]
        clusters = [bits if words else 0 for words, bits in zip(packed["words"], _bitmaps(packed["cluster"]))]
        placed = best_fit(packed["n_words"].tolist(), sources, clusters, capacity)
        packed["bin"], packed["position"] = [b for b, _ in placed], [p for _, p in placed]
        whole = group.loc[group.index.repeat(full)]
        whole = whole.assign(piece=whole.groupby(level=0).cumcount(), n_words=capacity, position=0)
        whole["bin"] = range(len(placed), len(placed) + len(whole))
        out = pd.concat([packed, whole])
        out["first_word"] = out["piece"] * capacity
        out["sequence_id"] = (int(key[0]) << 32) + out["bin"]
        return out[["doc_id", "piece", "first_word", "n_words", "sequence_id", "position"]]

    return rows.groupBy("shard").applyInPandas(
        pack_shard, "doc_id long, piece int, first_word long, n_words int, sequence_id long, position int")
