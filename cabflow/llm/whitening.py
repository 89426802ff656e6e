"""Whiten embeddings: turn and scale them so that their components are uncorrelated and equally wide.

Entries are first put on a grid of whole numbers, so sums over any number of
tasks are exact. Tasks add up products of centred vectors; what reaches the
driver is one square matrix with as many rows as a vector has entries. Its
eigenvectors are found in single precision and then corrected by matrix
products in higher precision until nothing is left to correct.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.stored import stored
from cabflow.llm.workers import prepare_workers

COMPONENTS = 16
GRID = 64
OFFSET = 1_000_000
_LARGEST = 2.0 ** 52  # entries beyond it have no place on the grid


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix.

    Starts from single-precision vectors ``x``. Each round measures in extended
    precision how far they are from orthonormal and how far they leave the matrix
    from diagonal, and takes both out, which doubles the number of right digits.
    This cannot separate vectors whose eigenvalues are close for that error. They
    do span the right space, so the matrix is shifted by their mean eigenvalue,
    reduced to this space and solved there, where their distances are large.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1
    a = np.asarray(matrix, np.longdouble) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    best, idle = (np.inf, np.zeros(size), x), 0
    while idle < 3:
        skew = np.eye(size) - x.T @ x
        turned = x.T @ (a @ x)
        turned = (turned + turned.T) / 2  # else rounding between close values makes vectors lean
        values = np.diag(turned) / (1 - np.diag(skew))
        error = np.linalg.norm((turned - np.diag(values)).astype(float)) + np.linalg.norm(skew.astype(float))
        idle = 0 if error < best[0] / 2 else idle + 1
        if error < best[0]:
            best = (error, values, x)
        distance = values[None, :] - values[:, None]
        limit = np.cbrt(error)  # a correction, the error over the distance, leaves its own square as new error
        close = np.abs(distance) <= limit
        x = x + x @ np.where(close, skew / 2, (turned + values * skew) / np.where(close, 1, distance))
        order = np.argsort(values)
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > limit) + 1):
            if len(cluster) > 1:
                basis = x[:, cluster]
                within = basis.T @ (a @ basis - values[cluster].mean() * basis)
                within = (within / (np.abs(within).max() or 1)).astype(float)
                turn = np.linalg.eigh(within + within.T)[1].astype(np.longdouble)
                turn = turn + turn @ (np.eye(len(cluster)) - turn.T @ turn) / 2
                x[:, cluster] = basis @ turn
    _, values, x = best
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))


def _on_grid(vectors: DataFrame) -> DataFrame:
    entries = F.transform("embedding", lambda c: c.cast("double"))
    # NaN compares as larger than any number.
    usable = F.forall("v", lambda c: F.coalesce(F.abs(c) < _LARGEST, F.lit(False)))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("v"))
            .where((F.size("v") > 0) & usable)
            .select("vec_id", F.transform("v", lambda c: F.floor(c * GRID) + OFFSET).alias("x")))


def _covariance(rows: DataFrame, width: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of what ``centred`` makes of all rows ``x``; it needs to be centred only roughly."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            if len(batch):
                y = centred(np.stack(batch["x"].to_numpy()))
                y = np.hstack([y, np.ones((len(y), 1))])  # the last column counts, and sums up the others
                total += y.T @ y
        yield pd.DataFrame({"row": np.arange(width + 1), "products": list(total)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "products": [np.stack(rows["products"].to_numpy()).sum(axis=0)]})

    schema = "row int, products array<double>"
    summed = rows.select("x").mapInPandas(products, schema).groupBy("row").applyInPandas(add, schema).orderBy("row").collect()
    total = np.array([row["products"] for row in summed], np.longdouble)
    mean = total[-1, :-1] / total[-1, -1]
    return total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean)


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with their ``sums``, and the components that have variance, widest first."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centre(self, x: np.ndarray) -> np.ndarray:
        """Distance from the mean; the whole part is taken off first, so no digit is lost."""
        whole = self.sums // self.n
        return (x - whole).astype(float) - (self.sums - whole * self.n) / self.n

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Rows ``vec_id``, ``deviation``, ``whitened`` (array) for all vectors that ``fit_whitening`` can use.

        ``deviation`` is the squared distance from the mean times the square of
        ``n``, a whole number; null if it does not fit into 64 bits.
        """
        prepare_workers(vectors.sparkSession)
        turn = (self.components / np.sqrt(self.variances)).astype(float)

        def whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    x = np.stack(batch["x"].to_numpy())
                    y = self.centre(x)
                    # Arithmetic wraps around, so the last result is exact wherever it fits.
                    deviation = ((x * self.n - self.sums) ** 2).sum(axis=1)
                    fits = (y ** 2).sum(axis=1) * float(self.n) ** 2 < 2.0 ** 63
                    yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "whitened": list(y @ turn),
                                        "deviation": pd.Series(deviation, dtype="Int64").where(fits).to_numpy()})

        rows = _on_grid(vectors).where(F.size("x") == len(self.sums))
        return rows.mapInPandas(whiten, "vec_id long, deviation long, whitened array<double>")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of ``embedding`` from all distinct vectors.

    Left out are vectors that are null, empty or hold null, non-finite or
    huge entries, and those whose length is not the most frequent one. Vectors
    that fall on the same grid points count once. Directions without variance
    give no component; a table without vectors gives none at all.
    """
    prepare_workers(vectors.sparkSession)
    distinct = stored(_on_grid(vectors).select("x").distinct(), "distinct-vectors")
    widths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    width, n = widths
    distinct = distinct.where(F.size("x") == width)
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    sums = np.array([total for _, total in sums], np.int64)
    whole = sums // n
    covariance = _covariance(distinct, width, lambda x: (x - whole).astype(float))
    variances, turned = eigenvectors(covariance)
    held = min(components, int((variances > variances[0] * width * np.finfo(float).eps).sum()))
    variances, turned = variances[:held], turned[:, :held]
    found = Whitening(n, sums, variances, turned, (variances / np.trace(covariance)).astype(float), 0.0)
    if not held:
        return found
    scaled = (turned / np.sqrt(variances)).astype(float)
    error = np.abs(_covariance(distinct, held, lambda x: found.centre(x) @ scaled) - np.eye(held)).max()
    return Whitening(n, sums, variances, turned, found.explained, float(error))


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component, with the fit's figures."""
    fit = fit_whitening(vectors, components)
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    rows = fit.apply(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, F.col("place")).alias("explained"),
                       F.lit(fit.identity_error).alias("identity_error"))
