"""Embed documents with a caller-supplied model and store the vector index.

The model is any function from a pandas Series of texts to a Series of
float vectors; it runs inside an Arrow-batched pandas UDF, so Spark
partitions the documents and the model sees whole texts in batches.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.session import prepare_workers
from cabflow.sinks.catalog import Warehouse

Embedder = Callable[[pd.Series], pd.Series]

_TOKEN = re.compile(r"\w+", re.UNICODE)


def hashed_term_counts(dim: int = 64) -> Embedder:
    """A deterministic stand-in model: L2-normalised hashed term counts of the whole text."""

    def embed(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            vec = np.zeros(dim, dtype=np.float32)
            if isinstance(text, str):
                for token in _TOKEN.findall(text.lower()):
                    vec[zlib.crc32(token.encode("utf-8")) % dim] += 1.0
            norm = float(np.linalg.norm(vec))
            out.append(vec / norm if norm > 0 else vec)
        return pd.Series(out)

    return embed


def embed_column(model: Embedder) -> Callable:
    """Wrap a model as a pandas UDF returning ``array<float>``."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed(texts: pd.Series) -> pd.Series:
        return model(texts).map(lambda v: None if v is None else [float(x) for x in v])

    return embed


def embed_documents(docs: DataFrame, model: Embedder, wh: Warehouse,
                    name: str = "document_vectors") -> DataFrame:
    """Embed every document and replace the stored index in one write."""
    prepare_workers(docs.sparkSession)
    vectors = docs.select(F.col("doc_id"), embed_column(model)(F.col("text")).alias("embedding"))
    return wh.replace(vectors, name)
