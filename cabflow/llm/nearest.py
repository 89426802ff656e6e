"""Approximate nearest neighbours: a forest of random-projection trees, then exact distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.forest import Forest
from cabflow.llm.workers import prepare_workers

TREES = 2
SAMPLE_ROWS = 8192
SAMPLE_PER_LEAF = 128
RECALL, MEASURED_QUERIES = 0.95, 128
SLICE_ROWS, SLICE_QUERIES = 8192, 1 << 17
COMPARED_PAIRS = 1 << 20


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest(queries: np.ndarray, asked: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows of ``matrix`` nearest to each query, other than the query's own, with exact distances."""
    lengths = np.einsum("ij,ij->i", matrix, matrix)
    near = lengths - 2 * asked @ matrix.T
    near[queries[:, None] == ids] = np.inf
    last = min(k, len(ids)) - 1
    limit = np.partition(near, last, axis=1)[:, last]
    # The quick form above is off by rounding: what it puts near the limit is measured exactly.
    slack = 1e-9 * (1 + lengths.max() + np.einsum("ij,ij->i", asked, asked))
    row, column = np.nonzero((near <= (limit + slack)[:, None]) & (near < np.inf))
    score = np.empty(len(row))
    for at in range(0, len(row), 1 << 16):
        span = slice(at, at + (1 << 16))
        gap = matrix[column[span]] - asked[row[span]]
        score[span] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
    order = np.lexsort((ids[column], score, row))
    row, column, score = row[order], column[order], score[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return pd.DataFrame({"query_id": queries[row[best]], "vec_id": ids[column[best]], "score": score[best]})


def _rows_to_visit(rows: DataFrame, asked: pd.DataFrame, forest: Forest, shared: Broadcast, sizes: np.ndarray, k: int,
                   recall: float) -> int:
    """How many rows the queries must visit for this recall, measured on the few ``asked`` against all rows.

    Their true neighbours are found by comparing them with every row. How much a query
    visits before it comes to the leaf of each one then tells the recall of any number of visits.
    """
    ids, matrix = asked["vec_id"].to_numpy(), np.stack(asked["v"]).astype(np.float64)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "leaves": []})
        for batch in batches:
            if len(batch):
                held = np.stack(batch["v"])
                found = _nearest(ids, matrix, batch["vec_id"].to_numpy(), held.astype(np.float64), k)
                leaves = pd.Series(list(shared.value.leaves(held.astype(np.float32)).astype(np.int32)), batch["vec_id"])
                found["leaves"] = found["vec_id"].map(leaves[~leaves.index.duplicated()])
                best = pd.concat([best, found] if len(best) else [found]).sort_values(["score", "vec_id"]).groupby("query_id").head(k)
        yield best

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    near = (rows.select("vec_id", "v").mapInPandas(compare, "query_id long, vec_id long, score double, leaves array<int>")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "leaves").toPandas())
    needed = []
    for query, leaves in near.groupby("query_id")["leaves"]:
        order = forest.search(matrix[ids == query][0].astype(np.float32), sizes, int(sizes.sum()) + 1)
        before = dict(zip(order, np.cumsum([0, *(sizes[leaf] for leaf in order)])))
        needed += [min(before[tree, int(leaf)] for tree, leaf in enumerate(own)) + 1 for own in leaves]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, trees: int = TREES,
                       sample_rows: int = SAMPLE_ROWS, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other vectors of every row that ``queries`` selects.

    Rows ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the Euclidean
    distance in double precision, ties to the smaller ``vec_id``. Fewer than
    ``k`` rows come back only where fewer other vectors exist. Vectors that are
    null, all zero, or hold a null or non-finite component take no part, nor do
    those with a null id or another length than most. A repeated id counts once,
    at its smallest distance.

    The trees are fitted on a sample of about ``sample_rows`` rows, and every row is put
    into a leaf of each. A query visits leaves, best first over all trees, until
    they hold enough rows for this ``recall``. How many that takes depends on the
    vectors, so it is measured in every run: 128 of the queries are compared with all
    rows. Each tree sends every vector over the network once, so few trees with many
    visits cost less than many trees.
    A leaf's rows meet its queries in slices of bounded size.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("v"),
                          F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("v")))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == usual["n"])
    share = min(1.0, sample_rows / rows.count())
    sample = rows.select("v") if share == 1.0 else rows.select("v").sample(share, seed=11)
    sample = np.stack(sample.toPandas()["v"])
    forest = Forest(sample.astype(np.float32), trees, (len(sample) // SAMPLE_PER_LEAF or 1).bit_length() - 1)
    shared = spark.sparkContext.broadcast(forest)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaves = shared.value.leaves(np.stack(batch["v"]).astype(np.float32))
                yield batch.assign(leaves=list(leaves.astype(np.int32)))

    kind = rows.schema["v"].dataType.simpleString()
    leaf = (rows.mapInPandas(place, f"vec_id long, v {kind}, asks boolean, leaves array<int>")
            .select("vec_id", "v", F.posexplode("leaves").alias("tree", "leaf")))
    sizes = np.zeros((trees, 1 << forest.depth), np.int64)
    for row in leaf.groupBy("tree", "leaf").count().collect():  # as many rows as the forest has leaves
        sizes[row["tree"], row["leaf"]] = row["count"]
    slices = np.maximum(-(-sizes // SLICE_ROWS), 1)
    asking = rows.where("asks").select("vec_id", "v")
    measured = asking.orderBy(F.xxhash64("vec_id")).limit(MEASURED_QUERIES).toPandas().drop_duplicates("vec_id")
    # Enough rows for k others besides the query itself, each counted once for each tree.
    wanted = trees * (k + 1)
    if len(measured):
        wanted = max(wanted, _rows_to_visit(rows, measured, forest, shared, sizes, k, recall))
    query_slices = -(-asking.count() // SLICE_QUERIES) or 1

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, vector in zip(batch["vec_id"], batch["v"]):
                found = shared.value.search(np.asarray(vector, np.float32), sizes, wanted)
                found = [(t, leaf, part) for t, leaf in found for part in range(slices[t, leaf])]
                yield pd.DataFrame(found, columns=["tree", "leaf", "part"]).assign(vec_id=query, v=[vector] * len(found))

    visits = (asking.mapInPandas(visit, f"tree int, leaf int, part int, vec_id long, v {kind}")
              .withColumn("query_part", F.pmod(F.xxhash64("vec_id"), F.lit(query_slices)).cast("int")))
    parts = F.array(*(F.array(*(F.lit(int(n)) for n in tree)) for tree in slices))
    part = F.pmod(F.xxhash64("vec_id"), F.get(F.get(parts, F.col("tree")), F.col("leaf"))).cast("int")
    leaf = (leaf.withColumn("part", part)
            .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_slices - 1)))))

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(asking) and len(held):
            # Of equal vectors only those with the smallest ids can be among the nearest, besides the query itself.
            held = held.assign(bytes=[v.tobytes() for v in held["v"]]).drop_duplicates(["vec_id", "bytes"])
            held = held.sort_values("vec_id")
            held = held[held.groupby("bytes").cumcount() <= k]
            ids, matrix = held["vec_id"].to_numpy(), np.stack(held["v"]).astype(np.float64)
            step = max(1, COMPARED_PAIRS // len(ids))
            for at in range(0, len(asking), step):
                part = asking.iloc[at:at + step]
                found.append(_nearest(part["vec_id"].to_numpy(), np.stack(part["v"]).astype(np.float64), ids, matrix, k))
        return pd.concat(found[1:] or found)

    key = ["tree", "leaf", "part", "query_part"]
    near = (visits.groupBy(*key).cogroup(leaf.groupBy(*key))
            .applyInPandas(compare, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
