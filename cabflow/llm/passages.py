"""Remove long passages that an earlier document has already, found by seeds that are extended both ways.

A word goes if it lies in a run of ``WINDOW`` words that also starts in a
document with a smaller ``doc_id``.

1. Every such run holds a seed: of its short word sequences the one with the
   smallest hash. Documents are joined on their seeds; those that only one
   document has are dropped.
2. Around each remaining seed a match is extended to both sides. There can be
   very many partners, so it is not compared with one after the other: for every
   split of the words that are still missing into left and right, the earliest
   document with the same words is looked up by a 128-bit hash.
3. Extensions that touch make up the repeats, each as long as it can be.

Texts stay where they are unless they have a seed in common with others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.stored import join_found, stored
from cabflow.llm.words import hash_words, in_pieces, mix, rolling_hashes
from cabflow.llm.workers import prepare_workers

WINDOW = 50
SEED = 16
_IN_WORD = np.ones(256, bool)
_IN_WORD[[*range(9, 14), 32]] = False
_OTHER_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_ROW = ["doc_id", "version"]


def _extreme(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over every ``width`` neighbours, by doubling what is already chosen."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def _seeds(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """The places of each text's seeds, in words: rows ``seed``, ``doc_id``, ``version``, ``at``."""
    reach = window - seed

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for piece in in_pieces(texts):
                words, begins = hash_words(texts[piece], _IN_WORD, fold_case=False)
                if len(words) < window:
                    continue
                hashes = rolling_hashes(words, seed)
                least = _extreme(hashes, reach + 1, np.minimum)
                for end in begins[1:-1]:  # no run of words crosses the end of a text
                    least[max(0, end - window + 1):end] = 0
                around = np.pad(least, reach)
                at = np.flatnonzero(_extreme(around, reach + 1, np.maximum) == hashes)
                text = np.searchsorted(begins, at, "right") - 1
                rows = batch.iloc[piece]
                yield pd.DataFrame({"seed": hashes[at].view(np.int64), "at": at - begins[text],
                                    **{c: rows[c].to_numpy()[text] for c in _ROW}})

    return docs.mapInPandas(choose, "seed long, doc_id long, version int, at int")


def _extensions(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """All runs of ``window`` words around the ``seeds`` of each text, by hash.

    ``earlier`` says that a smaller ``doc_id`` in the same piece of a batch has
    the run. So of a passage that everybody has, few rows are left to be looked up.
    """
    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for piece in in_pieces(texts):
                rows = batch.iloc[piece]
                words, begins = hash_words(texts[piece], _IN_WORD, fold_case=False)
                more, _ = hash_words(texts[piece], _IN_WORD, _OTHER_VALUES, fold_case=False)
                if len(words) < window:
                    continue
                wanted = np.zeros(len(words) + 1, np.int32)
                for begin, end, seeds in zip(begins[:-1], begins[1:], rows["seeds"]):
                    first, last = np.maximum(seeds + seed - window, 0), np.minimum(seeds, end - begin - window)
                    fits = first <= last
                    np.add.at(wanted, begin + first[fits], 1)
                    np.add.at(wanted, begin + last[fits] + 1, -1)
                start = np.flatnonzero(np.cumsum(wanted) > 0)
                text = np.searchsorted(begins, start, "right") - 1
                found = pd.DataFrame({"run": rolling_hashes(words, window)[start].view(np.int64),
                                      "more": rolling_hashes(more, window)[start].view(np.int64),
                                      "start": start - begins[text], **{c: rows[c].to_numpy()[text] for c in _ROW}})
                order = np.lexsort((found["doc_id"], found["more"], found["run"]))
                found = found.iloc[order]
                new = (found[["run", "more"]].diff() != 0).any(axis=1).to_numpy()
                least = found["doc_id"].to_numpy()[new][np.cumsum(new) - 1]
                yield found.assign(earlier=least < found["doc_id"])

    return docs.mapInPandas(extend, "run long, more long, doc_id long, version int, start int, earlier boolean")


def find_repeats(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Where documents repeat earlier ones: rows ``doc_id``, ``version`` (a hash of the text), ``starts``.

    ``starts`` has the first word of every run of ``window`` words that an earlier document has.
    """
    seeds = stored(_seeds(docs, window, seed), "seeds")
    joined = seeds.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    joined = stored(joined.select("seed"), "joined-seeds")  # joined from there, a seed that very many texts have is split over tasks
    shared = stored(seeds.join(joined, "seed", "left_semi").groupBy(*_ROW).agg(F.collect_list("at").alias("seeds")), "shared-seeds")
    runs = _extensions(join_found(docs, shared, _ROW).where("seeds is not null"), window, seed)
    # Where an earlier document is known already, the run need not meet the others.
    same = Window.partitionBy("run", "more", F.when(F.col("earlier"), F.col("doc_id")))
    known = runs.withColumn("first", F.min("doc_id").over(same)).where("earlier or first < doc_id")
    return known.groupBy(*_ROW).agg(F.collect_list("start").alias("starts"))


def remove_passages(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Every document's words without the passages that earlier documents have.

    Rows ``doc_id``, ``kept`` (the remaining words, one space between them),
    ``n_words``, ``n_removed``, ``repeats`` (array of ``start``, ``end``: the
    removed stretches, in words, end exclusive). Words are what white space
    separates, and count as they are written. All passages are judged on the input.

    A null text has no words. Rows without ``doc_id`` lose nothing and take
    nothing from others, and neither do rows of the same ``doc_id`` from each other.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.hash("text"))
    found = stored(find_repeats(texts.where("doc_id is not null"), window, seed), "repeated-runs")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch["text"], batch["starts"]):
                words, repeats = text.encode().split(), []
                if starts is not None:
                    starts = np.sort(starts)
                    breaks = np.flatnonzero(np.diff(starts) > window)
                    repeats = list(zip(starts[np.append(0, breaks + 1)].tolist(),
                                       (starts[np.append(breaks, len(starts) - 1)] + window).tolist()))
                kept, at = [], 0
                for start, end in repeats:
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept),
                             [{"start": a, "end": b} for a, b in repeats]))
            yield pd.DataFrame(rows, columns=["kept", "n_words", "n_removed", "repeats"]).assign(
                doc_id=batch["doc_id"].astype("Int64").to_numpy())

    return join_found(texts, found, _ROW).mapInPandas(
        cut, "doc_id long, kept string, n_words long, n_removed long, repeats array<struct<start:int,end:int>>")
