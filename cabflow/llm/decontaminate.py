"""Find benchmark items inside documents, also where their parts were reordered.

A document and an item that share a run of words are compared by greedy
string tiling: the longest common run of words that no earlier match has
taken is marked in both, again and again, until only runs below the minimum
are left. The share of the item that is marked decides.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.stored import drop_found
from cabflow.llm.words import _power_tables, hash_words, in_pieces, window_hashes
from cabflow.llm.workers import prepare_workers
from cabflow.session import fresh_workspace

MIN_MATCH = 5
THRESHOLD = 0.5
BLOCK_CHARS = 1 << 24
_FILTER_BITS = 22
_LEAK = "struct<item_id:bigint,words:int,covered:int,tiles:int>"


def tile(item: np.ndarray, text: np.ndarray, text_free: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: (place in item, place in text, length) of each match.

    Running Karp-Rabin: windows of one length are compared by rolling hashes,
    hits are extended, and the length halves when no window matches any more.
    Ties go to the earliest place in the item, then in the text.
    """
    item_free, text_free = np.ones(len(item), bool), text_free.copy()
    power, inverse = _power_tables(max(len(item), len(text)) + 1)
    rolling = [np.concatenate([[np.uint64(0)], np.add.accumulate(w * power[:len(w)])]) for w in (item, text)]

    def windows(side: int, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(~free)])
        at = np.flatnonzero(taken[length:] == taken[:-length])
        total = rolling[side]
        return at, (total[at + length] - total[at]) * inverse[at]

    tiles, length = [], max(min_match, len(item) // 2)
    while min_match <= len(item):
        (places, hashes), (at, found) = windows(0, item_free, length), windows(1, text_free, length)
        order = np.argsort(hashes, kind="stable")
        places, hashes = places[order], hashes[order]
        low, high = np.searchsorted(hashes, found), np.searchsorted(hashes, found, "right")
        matches = []
        for t, a, b in zip(at[low < high], low[low < high], high[low < high]):
            for i in places[a:b]:
                if i and t and item_free[i - 1] and text_free[t - 1] and item[i - 1] == text[t - 1]:
                    continue  # part of the match that begins one word earlier
                n = length
                while (i + n < len(item) and t + n < len(text) and item_free[i + n] and text_free[t + n]
                       and item[i + n] == text[t + n]):
                    n += 1
                matches.append((-n, int(i), int(t)))
        if not matches:
            if length == min_match:
                break
            length = max(min_match, length // 2)
            continue
        matches.sort()
        longest = matches[0][0]
        for n, i, t in matches:
            if n != longest:
                break
            if item_free[i:i - n].all() and text_free[t:t - n].all():
                item_free[i:i - n] = text_free[t:t - n] = False
                tiles.append((i, t, -n))
    return tiles


def _matcher(items: pd.DataFrame, min_match: int, threshold: float):
    """A UDF from texts to the items found in them."""
    items = items.sort_values("item_id", kind="stable")
    ids = items["item_id"].tolist()
    words, begins = hash_words(items["text"])
    starts = np.arange(max(0, len(words) - min_match + 1))
    owner = np.searchsorted(begins, starts, "right") - 1
    inside = starts + min_match <= begins[owner + 1]
    starts, owner = starts[inside], owner[inside]
    seeds = window_hashes(words, min_match)[starts]
    order = np.argsort(seeds, kind="stable")
    seeds, starts, owner = seeds[order], starts[order], owner[order]
    likely = np.zeros(1 << _FILTER_BITS, bool)
    likely[seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def leaks(text: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[dict]:
        place = np.repeat(at, high - low)
        seed = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
        found = []
        for k in np.unique(owner[seed]):
            mine = owner[seed] == k
            item = words[begins[k]:begins[k + 1]]
            reach = np.zeros(len(item) + 1, np.int64)
            first = np.unique(starts[seed[mine]]) - begins[k]
            np.add.at(reach, first, 1)
            np.add.at(reach, first + min_match, -1)
            if (np.cumsum(reach)[:-1] > 0).sum() < threshold * len(item):
                continue  # even all shared words would not do
            # Only words of shared seeds can be part of a match; a taken place keeps the stretches apart.
            where = np.unique(place[mine][:, None] + np.arange(min_match))
            gaps = np.flatnonzero(np.diff(where) > 1) + 1
            part, free = np.insert(text[where], gaps, 0), np.insert(np.ones(len(where), bool), gaps, False)
            tiles = tile(item, part, free, min_match)
            covered = sum(n for _, _, n in tiles)
            if covered >= threshold * len(item):
                found.append({"item_id": ids[k], "words": len(item), "covered": covered, "tiles": len(tiles)})
        return found

    @F.pandas_udf(f"array<{_LEAK}>")
    def find(texts: pd.Series) -> pd.Series:
        texts, result = texts.tolist(), []
        for piece in in_pieces(texts):
            text, bounds = hash_words(texts[piece])
            hashes = window_hashes(text, min_match)
            at = np.flatnonzero(likely[hashes >> np.uint64(64 - _FILTER_BITS)])
            low, high = np.searchsorted(seeds, hashes[at]), np.searchsorted(seeds, hashes[at], "right")
            document = np.searchsorted(bounds, at, "right") - 1
            hit = (low < high) & (at + min_match <= bounds[document + 1])
            at, low, high, document = at[hit], low[hit], high[hit], document[hit]
            cuts = np.searchsorted(document, np.arange(len(bounds)))
            result += [leaks(text, at[a:b], low[a:b], high[a:b]) if a < b else [] for a, b in zip(cuts[:-1], cuts[1:])]
        return pd.Series(result)

    return find


def _matches(docs: DataFrame, key: str, benchmark: DataFrame, min_match: int, threshold: float) -> DataFrame:
    """A stored row for each document and item in it: the document's ``key`` and the ``leak``.

    The documents are scanned once for each block of items, one block after the other, so
    that no more than one is held by the tasks at a time, however large the benchmark is.
    """
    prepare_workers(benchmark.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    own = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    path = fresh_workspace(benchmark.sparkSession, "leaks")
    for block in range(blocks):
        part = items.where(own == block).toPandas()
        shortest = np.minimum(np.diff(hash_words(part["text"])[1]), min_match)
        found = [F.array().cast(f"array<{_LEAK}>")]
        found += [_matcher(part[shortest == n], int(n), threshold)("text") for n in np.unique(shortest[shortest > 0])]
        docs.select(key, F.explode(F.concat(*found)).alias("leak")).write.mode("append").parquet(path)
    return docs.sparkSession.read.schema(f"`{key}` {docs.schema[key].dataType.simpleString()}, leak {_LEAK}").parquet(path)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
               threshold: float = THRESHOLD) -> DataFrame:
    """One row for each document and each benchmark item whose words it covers to at least ``threshold``.

    Besides ``doc_id`` and ``item_id``: ``words`` of the item, those ``covered``, the number
    of matches (``tiles``) and the item's share (``coverage``). Case and punctuation do not
    count. An item of fewer than ``min_match`` words must be met as a whole; items without
    words match nothing, and null texts hold none.
    """
    found = _matches(docs.select("doc_id", "text"), "doc_id", benchmark, min_match, threshold)
    return found.select("doc_id", "leak.*", (F.col("leak.covered") / F.col("leak.words")).alias("coverage"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
               threshold: float = THRESHOLD) -> DataFrame:
    """The documents that hold no benchmark item (see ``find_leaks``), all columns unchanged."""
    key = "__text_digest"
    keyed = docs.withColumn(key, F.md5("text"))
    return drop_found(keyed, _matches(keyed.select(key, "text"), key, benchmark, min_match, threshold), key).select(*docs.columns)
