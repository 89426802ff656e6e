"""Runnable jobs over a data folder, one for each preparation step."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import (decontaminate, language, lines, nearest, packing, passages, repeats, secret_scan, similar, token_files,
                         whitening)
from cabflow.session import configure, fresh_workspace
from cabflow.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "documents")


def run_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate class and number of near duplicates."""
    return similar.similarity_join(_documents(spark, data_dir))


def run_nearest_neighbours(spark: SparkSession, data_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """The nearest stored vectors of each vector whose id is divisible by ``every``."""
    vectors = read_table(configure(spark), data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, F.col("vec_id") % every == 0, k)


def run_find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_leaks(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def run_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of fixed length."""
    return packing.pack(_documents(spark, data_dir))


def run_encode_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents to token files and describe what the files hold.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = fresh_workspace(configure(spark), "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    token_files.write_tokens(_documents(spark, data_dir), path, tokenizer)
    return token_files.token_digests(token_files.read_tokens(spark, path))


def run_find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document, by kind and place."""
    return secret_scan.summarise_spans(secret_scan.find_secrets(_documents(spark, data_dir)))


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier documents have, and a digest of the rest."""
    return repeats.summarise_kept(repeats.remove_repeats(_documents(spark, data_dir)))


def run_drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier ones have."""
    return lines.drop_repeated_lines(_documents(spark, data_dir)).select("doc_id", "text", "lines_dropped")


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language."""
    return language.identify_languages(_documents(spark, data_dir))


def run_whiten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The widest uncorrelated components of every stored vector."""
    return whitening.whitened_components(read_table(configure(spark), data_dir, "embeddings"))


def run_remove_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of earlier ones, and a digest of the rest."""
    cleaned = passages.remove_passages(_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
