"""Cut documents into searchable passages and find those that share most with a question.

A passage scores by the words and pairs of neighbouring words that it has in common
with the question, rare ones counting more; so wording that is only nearly the same
is found too. Passages stay where they are: the questions travel, a bounded number at
a time, and each task keeps its best passages of every question.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.session import fresh_workspace, ship_package
from cabflow.sinks.catalog import Warehouse

PASSAGE_CHARS, OVERLAP_CHARS = 1000, 200
QUESTIONS_AT_ONCE = 1024
_ROWS = 256
_PASSAGE = "doc_id long, passage_start int, passage string"
_WORD = re.compile(r"\w+")


def cut_text(text: str, size: int = PASSAGE_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[tuple[int, str]]:
    """Start and characters of overlapping passages that cover the text, cut at spaces where there are any."""
    start = 0
    while start + size < len(text):
        end = text.rfind(" ", start + size - overlap // 2, start + size) + 1 or start + size
        yield start, text[start:end]
        start = text.find(" ", end - overlap, end - overlap // 2) + 1 or end - overlap
    if text:
        yield start, text[start:]


def store_passages(docs: DataFrame, wh: Warehouse, name: str = "passages") -> DataFrame:
    """Store the passages of all documents, replacing those of the run before."""
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                for start, passage in cut_text(text):
                    rows.append((doc_id, start, passage))
                    if len(rows) == 4096:
                        yield pd.DataFrame(rows, columns=["doc_id", "passage_start", "passage"])
                        rows = []
            yield pd.DataFrame(rows, columns=["doc_id", "passage_start", "passage"])

    readable = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    return wh.replace(readable.mapInPandas(cut, _PASSAGE), name)


def terms(text: str | None) -> set[str]:
    """The words of a text and its pairs of neighbouring words, in lower case."""
    words = _WORD.findall((text or "").lower())
    return {*words, *map(" ".join, zip(words, words[1:]))}


def _count_terms(wanted: frozenset[str]):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met: Counter[str] = Counter()
        for batch in batches:
            for passage in batch["passage"]:
                met.update(terms(passage) & wanted)
        yield pd.DataFrame(list(met.items()), columns=["term", "passages"])

    return count


class _Scorer:
    """Scores passages for some questions, from the weights of their terms."""

    def __init__(self, questions: list[tuple[int, set[str]]], weights: dict[str, int]):
        self.ids = [item_id for item_id, _ in questions]
        self.places = {term: i for i, term in enumerate(weights)}
        uses = sorted((self.places[t], q, weights[t]) for q, (_, own) in enumerate(questions) for t in own)
        term, self.question, self.weight = np.array(uses, np.int64).reshape(-1, 3).T
        self.begins = np.searchsorted(term, np.arange(len(weights) + 1))
        self.best = np.maximum(np.bincount(self.question, self.weight, len(questions)), 1)

    def scores(self, passages: list[str]) -> np.ndarray:
        """For each passage and question, the share of the question's weight that the passage has."""
        found = [[self.places[t] for t in terms(p) if t in self.places] for p in passages]
        row = np.repeat(np.arange(len(found)), [len(f) for f in found])
        term = np.array([t for f in found for t in f], np.int64)
        uses = self.begins[term + 1] - self.begins[term]
        at = np.arange(uses.sum()) + np.repeat(self.begins[term] - np.cumsum(uses) + uses, uses)
        cell = np.repeat(row, uses) * len(self.ids) + self.question[at]
        # Weights are whole numbers, so equal texts have equal scores whatever the order.
        total = np.bincount(cell, self.weight[at], len(found) * len(self.ids))
        return total.reshape(len(found), -1) / self.best

    def keep_best(self, batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
        """The ``k`` best different passages of every question among these."""
        held: list[dict[str, tuple[float, int, int]]] = [{} for _ in self.ids]
        least = np.full(len(self.ids), -1.0)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.iloc[at:at + _ROWS]
                texts, scores = part["passage"].tolist(), self.scores(part["passage"].tolist())
                docs, starts = part["doc_id"].tolist(), part["passage_start"].tolist()
                for i, q in np.argwhere(scores >= least):
                    mine, place = held[q], (-float(scores[i, q]), docs[i], starts[i])
                    mine[texts[i]] = min(place, mine.get(texts[i], place))
                    if len(mine) > k:
                        del mine[max(mine, key=mine.get)]
                    if len(mine) == k:
                        least[q] = -max(mine.values())[0]
        rows = [(self.ids[q], doc, start, text, -score) for q, mine in enumerate(held)
                for text, (score, doc, start) in mine.items()]
        yield pd.DataFrame(rows, columns=["item_id", "doc_id", "passage_start", "passage", "score"])


def best_passages(questions: DataFrame, passages: DataFrame, k: int = 3, at_once: int = QUESTIONS_AT_ONCE) -> DataFrame:
    """Each question's ``k`` best passages: ``item_id``, ``rank``, ``doc_id``, ``passage_start``, ``passage``, ``score``.

    The passages of one question differ in text; of equal ones the first, by document
    and place, is named. ``score`` is the share of the question that a passage holds, from
    0 to 1. Questions without words, or null, get the first passages. Rows without an
    ``item_id`` are left out; of rows that repeat one, the smallest text counts.
    """
    spark = questions.sparkSession
    ship_package(spark)
    asked = questions.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    total, chunks = passages.count(), max(1, math.ceil(asked.count() / at_once))
    path, hits = fresh_workspace(spark, "question-passages"), f"item_id long, {_PASSAGE}, score double"
    for chunk in range(chunks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(chunks)) == chunk).collect()
        own = [(row.item_id, terms(row.text)) for row in part]
        wanted = frozenset().union(*(t for _, t in own))
        counts = (passages.select("passage").mapInPandas(_count_terms(wanted), "term string, passages long")
                  .groupBy("term").agg(F.sum("passages")).collect())  # at most the terms of these questions
        known = dict(map(tuple, counts))
        weights = {t: round(1000 * math.log(1 + total / (1 + known.get(t, 0)))) for t in sorted(wanted)}
        shared = spark.sparkContext.broadcast(_Scorer(own, weights))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            return shared.value.keep_best(batches, k)

        passages.select("doc_id", "passage_start", "passage").mapInPandas(search, hits).write.mode("append").parquet(path)
        shared.destroy()
    found = (spark.read.schema(hits).parquet(path).groupBy("item_id", "passage", "score")
             .agg(F.min(F.struct("doc_id", "passage_start")).alias("first")).select("*", "first.*"))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id", "passage_start")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "passage_start", "passage", "score"))
