"""Exact k-nearest neighbours by cosine similarity, computed block against block.

Vectors are hashed into B blocks. Every unordered pair of blocks meets
in one pandas task that multiplies the two normalised blocks and keeps
each vector's k best hits in the other block; a final ranking per query
picks the k best of its B*k hits. No pair of rows is ever emitted, each
task holds two blocks, and the answer is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.session import ship_package

BLOCK_ROWS = 8192
COMPARED_PAIRS = 1 << 22

_HITS = "query_id long, hit_id long, score double"


def usable(vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """Vectors that can take part: not NULL, not empty, not all zero."""
    v = F.col(vec_col)
    ok = v.isNotNull() & (F.size(v) > 0) & F.exists(v, lambda x: x != 0)
    return vectors.where(ok).select(F.col(id_col).alias("id"), v.alias("vec"))


def _best_hits(queries: pd.DataFrame, cands: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k most similar candidates, in slices of bounded size."""
    qid, cid = queries["id"].to_numpy(), cands["id"].to_numpy()
    q, c = (np.vstack(side["vec"].to_numpy()).astype(np.float64) for side in (queries, cands))
    q /= np.linalg.norm(q, axis=1, keepdims=True)
    c /= np.linalg.norm(c, axis=1, keepdims=True)
    take, step, found = min(k, len(cid)), max(1, COMPARED_PAIRS // len(cid)), []
    for at in range(0, len(qid), step):
        ids = qid[at:at + step]
        sims = q[at:at + step] @ c.T
        sims[(ids[:, None] == cid) | ~np.isfinite(sims)] = -np.inf
        limit = np.partition(sims, -take, axis=1)[:, -take]
        row, col = np.nonzero((sims >= limit[:, None]) & (sims > -np.inf))
        order = np.lexsort((cid[col], -sims[row, col], row))
        row, col = row[order], col[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, col = row[best], col[best]
        found.append(pd.DataFrame({"query_id": ids[row], "hit_id": cid[col], "score": sims[row, col]}))
    return pd.concat(found)


def _compare_blocks(k: int):
    def run(key: tuple, pair: pd.DataFrame) -> pd.DataFrame:
        if key[0] == key[1]:
            return _best_hits(pair, pair, k)
        first, second = pair[pair["own"] == key[0]], pair[pair["own"] == key[1]]
        if first.empty or second.empty:
            return pd.DataFrame({"query_id": [], "hit_id": [], "score": []})
        return pd.concat([_best_hits(first, second, k), _best_hits(second, first, k)])

    return run


def nearest_neighbours(vectors: DataFrame, k: int, id_col: str = "vec_id",
                       vec_col: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each vector, its k most cosine-similar other vectors (ties to smaller id).

    Output: query_id, rank (1..k), hit_id, score.
    """
    ship_package(vectors.sparkSession)
    valid = usable(vectors, id_col, vec_col)
    n = valid.count()
    blocks = max(1, math.ceil(n / block_rows))
    own, other = F.col("own"), F.col("other")
    pairs = (valid.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select("id", "vec", "own", F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    partial = pairs.groupBy("i", "j").applyInPandas(_compare_blocks(k), _HITS)
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("hit_id").asc())
    ranked = partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "hit_id", "score")
