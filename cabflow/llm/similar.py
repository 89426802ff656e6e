"""Near-duplicate documents: a MinHash-banded join on word n-grams.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches the threshold. Candidates come from bands of MinHash values
that agree; every candidate is then verified on the full n-gram sets.

Documents with equal sets are joined as one. Sets that share bands are compared
in blocks inside tasks, and only counts and connections come out, never the
pairs. That step takes time in proportion to the square of the *different*
texts in a group. The pairs of blocks are dealt to as many tasks as it takes for
each to hold a bounded number of n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.components import connected_components
from cabflow.llm.stored import drop_found, keep_found, stored
from cabflow.llm.words import hash_words, in_pieces, window_hashes
from cabflow.llm.workers import prepare_workers

NGRAM_WORDS = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.9999
MAX_HASHES = 128
BLOCK = 512
BLOCK_NGRAMS = 1 << 18
TASK_NGRAMS = 1 << 20
MIN_TASKS = 1024


def choose_bands(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows so that a pair at the threshold shares a band with probability ``recall``.

    More rows make a band more selective and so need more bands; the largest
    row count whose bands fit into ``max_hashes`` values is taken.
    """
    best = (math.ceil(math.log(1 - recall) / math.log(1 - min(threshold, 1 - 1e-9))), 1)
    for rows in range(2, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-min(threshold, 1 - 1e-9) ** rows))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def ngram_sets(texts: list, n: int = NGRAM_WORDS) -> Iterator[np.ndarray]:
    """The sorted set of hashed word n-grams of each text.

    A text of fewer than ``n`` words has its whole word sequence as its one n-gram.
    """
    words, begins = hash_words(texts)
    windows = window_hashes(words, n)
    for start, end in zip(begins[:-1], begins[1:]):
        if end - start >= n:
            yield np.unique(windows[start:end - n + 1])
        else:
            yield window_hashes(words[start:end], end - start)[:1] if end > start else np.zeros(0, np.uint64)


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``id``, set size, a 128-bit digest of the set and the bands' hashes of every document with words."""
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    spread = np.uint64(0x9E3779B97F4A7C15)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["id"].to_numpy(), batch["text"].tolist()
            for piece in in_pieces(texts):
                sets = list(ngram_sets(texts[piece], n))
                filled = np.array([len(s) > 0 for s in sets])
                sets = [s for s in sets if len(s)]
                if not sets:
                    continue
                sizes = np.array([len(s) for s in sets])
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                grams = np.concatenate(sets)
                least = np.empty((bands * rows, len(sets)), np.uint64)
                for i, factor in enumerate(factors):
                    least[i] = np.minimum.reduceat((grams ^ (grams >> np.uint64(29 + i % 7))) * factor, starts)
                band = np.zeros((bands, len(sets)), np.uint64)
                for row in range(rows):
                    band = (band ^ (least[row::rows] >> np.uint64(7))) * spread
                    band ^= band >> np.uint64(32)
                band = (band + np.arange(bands, dtype=np.uint64)[:, None]) * spread
                digests = [np.add.reduceat(grams * grams, starts), np.bitwise_xor.reduceat(grams * spread, starts)]
                yield pd.DataFrame({
                    "id": ids[piece][filled], "size": sizes,
                    "d1": digests[0].view(np.int64), "d2": digests[1].view(np.int64),
                    "bands": list(np.ascontiguousarray(band.T).view(np.int64))})

    return docs.mapInPandas(sign, "id long, size int, d1 long, d2 long, bands array<long>")


def _sets(docs: DataFrame, n: int) -> DataFrame:
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for piece in in_pieces(texts):
                grams = [s.view(np.int64) for s in ngram_sets(texts[piece], n)]
                yield pd.DataFrame({"id": batch["id"].to_numpy()[piece], "grams": grams})

    return docs.mapInPandas(make, "id long, grams array<long>")


def _block_pairs(groups: DataFrame) -> DataFrame:
    """Every set once for each pair ``i``, ``j`` of blocks that its own block is in, and the ``task`` of the pair."""
    sizes = groups.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_NGRAMS)).cast("int").alias("blocks"),
        F.sum("size").alias("ngrams"))
    # Each set meets all blocks of its group, so its n-grams are held as many times.
    held = sizes.agg(F.sum(F.col("ngrams").cast("double") * F.col("blocks"))).first()[0] or 0
    tasks = max(MIN_TASKS, math.ceil(held / TASK_NGRAMS))
    return (groups.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("id", "copies", "group", "own", F.least("own", "other").alias("i"),
                    F.greatest("own", "other").alias("j"))
            .withColumn("task", F.pmod(F.xxhash64("group", "i", "j"), F.lit(tasks))))


def _compare(groups: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Compare all sets within each group: rows ``id``, ``links``, ``linked`` for every set and block of its group.

    ``groups`` has ``id``, ``group``, ``size`` and ``copies``. Large groups are cut into
    blocks, and each pair of blocks is compared in one task by counting common
    n-grams. ``links`` counts similar documents; ``linked`` is the smallest id
    that similar pairs of the two blocks connect the set with.
    """

    def common_ngrams(grams: list[np.ndarray]) -> np.ndarray:
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        _, column, uses = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
        order = np.argsort(column, kind="stable")
        order = order[uses[column[order]] > 1]
        owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
        common = np.zeros((len(grams), len(grams)), np.float32)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            span = slice(*np.searchsorted(column, [low, low + 4096]))
            held = np.zeros((len(grams), int(column[span][-1]) - low + 1), np.float32)
            held[owner[span], column[span] - low] = 1
            common += held @ held.T
        return common

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, i, j), part in task.groupby(["group", "i", "j"]):
            ids, grams, own = part["id"].to_numpy(), part["grams"].tolist(), part["own"].to_numpy()
            size, common = np.array([len(g) for g in grams], np.float64), common_ngrams(grams)
            alike = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-6
            np.fill_diagonal(alike, False)
            if i != j:  # pairs within one block are compared where the block meets itself
                alike &= own[:, None] != own[None, :]
            linked, known = ids, None
            while known is None or (linked != known).any():
                known = linked
                linked = np.minimum(known, np.where(alike, known[None, :], known.max()).min(axis=1))
            found.append(pd.DataFrame({"id": ids, "links": alike @ part["copies"].to_numpy(), "linked": linked}))
        return pd.concat(found)

    return (_block_pairs(groups).join(sets, "id")
            .groupBy("task").applyInPandas(compare, "id long, links long, linked long"))


def similarity_join(docs: DataFrame, threshold: float = THRESHOLD, n: int = NGRAM_WORDS) -> DataFrame:
    """Every document's class and its number of links.

    Rows ``doc_id``, ``class_id``, ``n_links``. Two documents are linked when the
    similarity of their n-gram sets is at least ``threshold``. A class holds all
    documents that a chain of links connects, and its id is the smallest of theirs.

    Case and punctuation do not count. Documents that are null or without words
    are in a class of their own; null ids are left out; rows that repeat an id
    count as one document with one of the texts.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null and text is not null")
    bands, rows = choose_bands(threshold, TARGET_RECALL)
    signed = stored(_signatures(texts, n, bands, rows), "signatures")
    # Documents with equal sets count as one from here on, under the smallest id.
    same = ["size", "d1", "d2"]
    twins = signed.groupBy(*same).agg(F.min("id").alias("twin"))
    copies = stored(signed.select("id", *same).join(twins, same).groupBy("id")
                    .agg(F.min("twin").alias("twin"), F.first("size").alias("size")), "copies")
    entries = (signed.join(copies.where("id = twin").select("id"), "id", "left_semi")
               .select("id", F.explode("bands").alias("bucket")))
    met = entries.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # Whatever shares a band is compared within one group, found by linking each bucket to its first member.
    groups = stored(connected_components(entries.join(met, "bucket").select("id", "first")), "candidate-groups")
    sets = _sets(keep_found(texts, groups, "id"), n).dropDuplicates(["id"])
    counts = copies.groupBy(F.col("twin").alias("id")).agg(F.count("*").alias("copies"), F.max("size").alias("size"))
    groups = groups.join(counts, "id").select("id", F.col("component").alias("group"), "size", "copies")
    compared = stored(_compare(groups, sets, threshold), "compared-sets")
    classes = connected_components(compared.select("id", "linked")).toDF("twin", "class_id")
    links = compared.groupBy("id").agg(F.sum("links").alias("links")).toDF("twin", "links")
    found = (copies.select("id", "twin").join(counts.select(F.col("id").alias("twin"), "copies"), "twin")
             .join(classes, "twin", "left").join(links, "twin", "left")
             .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "twin").alias("class_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
            .join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_first(docs: DataFrame, threshold: float = THRESHOLD, n: int = NGRAM_WORDS) -> DataFrame:
    """One document of each class of near duplicates: that with the smallest ``doc_id``, null first.

    Rows are told apart by id and text, so texts that share an id are each judged
    for themselves, and of rows that repeat both, one stays.
    """
    key, keyed = "__row_key", docs.withColumn("__row_key", F.xxhash64("doc_id", "text"))
    classes = similarity_join(keyed.select(F.col(key).alias("doc_id"), "text"), threshold, n).toDF(key, "class", "links")
    ids = stored(keyed.groupBy(key).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")).join(classes, key), "row-classes")
    first = ids.groupBy("class").agg(F.min(F.struct("doc_id", key)).alias("first")).select("class", f"first.{key}")
    later = stored(ids.join(first, ["class", key], "left_anti").select(key), "near-duplicates")
    kept, repeated = drop_found(keyed, later, key), ids.where("rows > 1")
    if not repeated.isEmpty():
        kept = drop_found(kept, repeated, key).union(keep_found(kept, repeated, key).dropDuplicates([key]))
    return kept.select(*docs.columns)
