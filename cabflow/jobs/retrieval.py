"""Retrieval jobs: document embeddings, nearest stored vectors and prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.retrieval import embed, neighbours, passages, prompts
from cabflow.session import configure
from cabflow.sinks.catalog import Warehouse
from cabflow.sources.tables import read_table

DATABASE = "retrieval"
SYSTEM_TEXT = "Answer using the context."


def run_embed_documents(spark: SparkSession, data_dir: str, model: embed.Embedder | None = None) -> DataFrame:
    """Embed every document (hashed term counts unless a model is given); replace the index."""
    configure(spark)
    docs = read_table(spark, data_dir, "documents")
    return embed.embed_documents(docs, model or embed.hashed_term_counts(),
                                 Warehouse.fresh(spark, DATABASE))


def run_retrieve_context(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every stored vector, its k nearest other vectors by cosine similarity."""
    configure(spark)
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), k)


def run_build_prompts(spark: SparkSession, data_dir: str, k: int = 3,
                      system: str = SYSTEM_TEXT) -> DataFrame:
    """A prompt per benchmark question with up to k documents containing it."""
    configure(spark)
    return prompts.build_prompts(read_table(spark, data_dir, "benchmark"),
                                 read_table(spark, data_dir, "documents"), system, k)


def run_question_passages(spark: SparkSession, data_dir: str, k: int = 3, wh: Warehouse | None = None) -> DataFrame:
    """Store all documents as passages, replacing those in ``wh``, and find the ``k`` best for each benchmark question."""
    configure(spark)
    stored = passages.store_passages(read_table(spark, data_dir, "documents"), wh or Warehouse.fresh(spark, DATABASE))
    return passages.best_passages(read_table(spark, data_dir, "benchmark"), stored, k)
