"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last one returns the layout of the sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import decontaminate, language, lines, packing, similar
from cabflow.llm.stored import stored
from cabflow.session import configure
from cabflow.sources.tables import read_table

# Documents in any learnt language score above 0.5; what shares few n-grams with all of them is not text.
MIN_LANGUAGE_SCORE = 0.2


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language can be told."""
    return language.keep_identified(docs, MIN_LANGUAGE_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that an earlier document has, and documents of which nothing is left."""
    dropped = "__lines_dropped"
    shorter = lines.drop_repeated_lines(docs, count=dropped).where(f"{dropped} = 0 or text rlike '\\\\S'")
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return similar.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign the documents to training sequences. Near copies are gone by now, so only equal texts are kept apart."""
    return packing.pack(docs, near_copies=F.col("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored before the next stage reads it."""
    docs = read_table(configure(spark), data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
