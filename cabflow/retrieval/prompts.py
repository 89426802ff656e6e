"""Prompts from an instruction, retrieved context and each question.

A question's hits are the documents containing its text as an exact
substring. The question texts are compiled into one Aho-Corasick
automaton that each document task scans once per document, over the
whole text. Documents stay where they are (no shuffle of the corpus);
only the question texts travel, as a broadcast whose size is measured
first. Question sets above the bound are split into chunks, one scan
each and one after the other, so the driver never holds more than one
chunk. A task keeps only the k smallest document ids of each question,
however many documents contain it.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.session import fresh_workspace, ship_package

BROADCAST_BYTES = 64 * 1024 * 1024

_MATCHES = "item_id long, doc_id long"


def _matcher(questions: list[tuple[int, str]], k: int):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    by_text: dict[str, list[int]] = {}
    everything: list[int] = []
    for item_id, text in questions:
        if text == "":
            everything.append(item_id)
        else:
            by_text.setdefault(text, []).append(item_id)
    for text, ids in by_text.items():
        automaton.add_word(text, ids)
    if by_text:
        automaton.make_automaton()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        smallest: dict[int, list[int]] = {}  # ids are negated: the first of a heap is its largest id
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                found = set(everything)
                if by_text:
                    for _, ids in automaton.iter(text):
                        found.update(ids)
                for item_id in found:
                    held = smallest.setdefault(item_id, [])
                    if len(held) < k:
                        heappush(held, -doc_id)
                    else:
                        heappushpop(held, -doc_id)
        hits = [(item_id, -doc_id) for item_id, held in smallest.items() for doc_id in held]
        yield pd.DataFrame(hits, columns=["item_id", "doc_id"])

    return scan


def substring_hits(questions: DataFrame, docs: DataFrame, k: int,
                   max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """For each question, the k smallest doc_ids whose text contains it exactly.

    Documents without id or text, and questions without id or text, have no hits.
    """
    ship_package(questions.sparkSession)
    sized = questions.select("item_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("_b"))
    total = sized.agg(F.sum("_b")).first()[0] or 0
    chunks = max(1, -(-int(total) // max_bytes))
    spark = questions.sparkSession
    sized = sized.where("item_id is not null and text is not null")
    readable = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    path = fresh_workspace(spark, "question-hits")
    for chunk in range(chunks):
        part = sized.where(F.pmod(F.xxhash64("item_id"), F.lit(chunks)) == chunk)
        shared = spark.sparkContext.broadcast([(r.item_id, r.text) for r in part.select("item_id", "text").collect()])

        def scan(batches, shared=shared):
            return _matcher(shared.value, k)(batches)

        readable.mapInPandas(scan, _MATCHES).write.mode("append").parquet(path)
        shared.destroy()
    matches = spark.read.schema(_MATCHES).parquet(path).distinct()
    w = Window.partitionBy("item_id").orderBy("doc_id")
    return matches.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def build_prompts(questions: DataFrame, docs: DataFrame, system: str, k: int = 3) -> DataFrame:
    """One prompt per question: instruction, hit texts in doc_id order, question.

    A question without hits gets the context-free prompt.
    """
    hits = substring_hits(questions, docs, k)
    texts = hits.join(docs.select("doc_id", F.col("text").alias("_doc")), "doc_id")
    context = (texts.groupBy("item_id")
                    .agg(F.slice(F.array_sort(F.collect_list(F.struct("doc_id", "_doc"))), 1, k).alias("_hits")))
    joined = questions.join(context, "item_id", "left")
    n = F.coalesce(F.size("_hits"), F.lit(0))
    body = F.array_join(F.transform("_hits", lambda h: h.getField("_doc")), "\n---\n")
    prompt = F.when(n > 0, F.concat(F.lit(system + "\n\nContext:\n"), body,
                                    F.lit("\n\nQuestion: "), F.col("text")))
    prompt = prompt.otherwise(F.concat(F.lit(system + "\n\nQuestion: "), F.col("text")))
    return joined.select("item_id", n.cast("int").alias("hits"), prompt.alias("prompt"))
