"""Whiten embeddings: project them on their strongest directions of variation, each scaled to variance one.

The directions are the leading eigenvectors of the vectors' covariance V, which is never built.  A block Q of somewhat
more directions than wanted is improved instead: every step multiplies it by V in one pass over the vectors, XᵀXQ with X
centred.  Chebyshev polynomials of V, built by their three-term recurrence from such passes, keep the unwanted part of the
spectrum small while the wanted part grows.  After each polynomial, Q is made orthogonal, and the eigenvectors of the small
matrix QᵀVQ turn it into approximate eigenvectors.  This ends when what V does to them differs from a mere scaling
by so little that they are exact to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.session import materialize
from quoteflow.sources.tables import table_path

#: Directions in the block beyond the wanted ones; with more of them, fewer passes are needed.
GUARD = 16
#: Steps of one polynomial.
DEGREE = 8
#: Vectors in one stored block.
BLOCK = 4096
#: What V q - e q may be for an eigenvector q, in parts of the distance to the next eigenvalue, and of the largest one,
#: below which rounding in sums over many vectors hides all progress.
CLOSE, ROUNDING = 1e-12, 3e-15


def packed(vectors: DataFrame, id: str, vector: str, scale: float) -> DataFrame:
    """``size, n, ids, x, sums``: blocks of whole numbers floor(scale * entry) from the usable vectors of one length."""
    entry = F.col("v").cast("array<double>")
    usable = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("v"))
    rows = rows.where(F.col("v").isNotNull() & (F.size("v") > 0)).where(usable).select("id", F.size("v").alias("size"), entry.alias("v"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for size, part in pdf.groupby("size"):
                for at in range(0, len(part), BLOCK):
                    some = part.iloc[at : at + BLOCK]
                    x = np.floor(np.stack(some["v"]) * scale).astype(np.int64)
                    ids = [None if pd.isna(i) else int(i) for i in some["id"]]
                    yield pd.DataFrame({"size": size, "n": len(x), "ids": [ids], "x": [x.tobytes()], "sums": [x.sum(0)]})

    return materialize(rows.mapInPandas(pack, "size int, n long, ids array<long>, x binary, sums array<long>"))


class Centre:
    """The mean of n vectors as whole numbers and the rest of the division, so that differences lose no digits."""

    def __init__(self, n: int, sums: np.ndarray):
        self.n = n
        self.whole, self.rest = np.divmod(sums, n)

    def offsets(self, x: bytes) -> np.ndarray:
        return np.frombuffer(x, np.int64).reshape(-1, len(self.whole)) - self.whole

    def centred(self, x: bytes) -> np.ndarray:
        return self.offsets(x) - self.rest / self.n

    def deviations(self, x: bytes) -> list[int]:
        """For each vector, the sum over its entries of (n * x - sum)^2, as a whole number of any size."""
        z, n = self.offsets(x), self.n
        if abs(z).max(initial=0) >= 1 << 20 or n >> 32:
            z = z.astype(object)
        rest = sum(int(r) ** 2 for r in self.rest)
        return [n * n * int(a) - 2 * n * int(b) + rest for a, b in zip((z * z).sum(1), (z * self.rest).sum(1))]


def summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], centre: Centre) -> np.ndarray:
    """The sum over all blocks of ``part(centred vectors)``, a matrix of a size that doesn't depend on the rows."""

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for pdf in batches:
            for x in pdf["x"]:
                one = part(centre.centred(x))
                total = one if total is None else total + one
        if total is not None:
            yield pd.DataFrame({"cells": [total.ravel()]})

    cells = blocks.select("x").mapInPandas(multiply, "cells array<double>").select(F.posexplode("cells").alias("cell", "value"))
    out = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    return out["value"].to_numpy()


def lower_end(times: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 10) -> float:
    """A value below the least eigenvalue, as far as some Lanczos steps can tell; never negative."""
    q = np.random.default_rng(1).normal(size=size)
    q /= np.linalg.norm(q)
    basis, diagonal, side = np.zeros((0, size)), [], []
    for _ in range(min(steps, size)):
        basis = np.vstack([basis, q])
        w = times(q[:, None])[:, 0]
        diagonal.append(q @ w)
        for _ in range(2):
            w -= basis.T @ (basis @ w)
        side.append(np.linalg.norm(w))
        if side[-1] <= 1e-12 * abs(diagonal[0]):
            break
        q = w / side[-1]
    t = np.diag(diagonal) + np.diag(side[:-1], 1) + np.diag(side[:-1], -1)
    return max(0.0, np.linalg.eigvalsh(t)[0] - side[-1])


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their eigenvectors as columns, of the symmetric matrix without
    negative eigenvalues that ``times`` multiplies by."""
    q, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(size, min(size, wanted + GUARD))))
    low = lower_end(times, size) if q.shape[1] < size else 0.0
    last = np.inf
    while True:
        v = times(q)
        # Rayleigh-Ritz: the best approximations within the block.
        values, turn = np.linalg.eigh((q.T @ v + v.T @ q) / 2)
        values, q, v = values[::-1], q @ turn[:, ::-1], v @ turn[:, ::-1]
        left = np.linalg.norm(v - q * values, axis=0)[:wanted]
        near = np.abs(values[:, None] - values[None, :]) + np.diag(np.full(len(values), np.inf))
        top = max(values[0], 0.0)
        if (left <= np.maximum(CLOSE * near.min(1, initial=np.inf)[:wanted], ROUNDING * top)).all():
            break
        # Close to the end, no more progress means that only rounding is left.
        if left.max() < 1e-12 * top and left.max() > last / 2:
            break
        last = left.max()
        # The interval to damp ends at the block's least value; a lower one than ``low`` shows that it was too high.
        high, low = values[-1], low if values[-1] > low else 0.0
        middle, half = (high + low) / 2, max((high - low) / 2, 1e-9 * top)
        scale = first = half / (top - middle)
        before, now = q, (v - middle * q) * (scale / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            before, now = now, (times(now) - middle * now) * (2 * following / half) - before * (scale * following)
            scale = following
        q, _ = np.linalg.qr(now)
    return values[:wanted], q[:, :wanted]


class Whitening(NamedTuple):
    """``values`` are the largest eigenvalues of the covariance, falling, ``directions`` their eigenvectors as columns, and
    ``trace`` is the sum of all eigenvalues."""

    centre: Centre
    values: np.ndarray
    directions: np.ndarray
    trace: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return x @ (self.directions / np.sqrt(self.values))


def fit_whitening(blocks: DataFrame, components: int) -> Whitening | None:
    """Learn from all vectors in ``blocks``; None if there are no vectors.  Directions without variation are left out."""
    sums = blocks.select("n", F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("n"), F.sum("sum")).collect()
    if not sums:
        return None
    sums = sorted(map(tuple, sums))
    centre, size = Centre(sums[0][1], np.array([s for *_, s in sums])), len(sums)
    trace = summed(blocks, lambda x: (x * x).sum(0), centre).sum() / centre.n
    times = lambda q: summed(blocks, lambda x: x.T @ (x @ q), centre).reshape(q.shape) / centre.n
    values, directions = leading_eigenvectors(times, size, min(size, components))
    varied = values > 1e-12 * trace
    return Whitening(centre, values[varied], directions[:, varied], trace)


def whiten(vectors: DataFrame, id: str, vector: str, components: int = 32, scale: float = 64) -> DataFrame:
    """``id, whitened, explained, n, deviation, identity_error`` for each usable vector.

    ``whitened`` has a value for each component, by falling share ``explained`` of the variance; over all ``n`` vectors, the
    values of a component have variance one and no two components correlate, up to ``identity_error``.  ``deviation`` is
    the exact sum of (n * x - sum of all x)^2 over a vector's entries.  Entries are used as x = floor(scale * entry).
    Vectors that are NULL, empty, hold NULL, NaN or infinity, or are of another length than most (the shorter, if equally many) are left out.
    Components without variation are missing, so equal vectors have none.  Repeated rows count each time.
    """
    blocks = packed(vectors, id, vector, scale)
    size = blocks.groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "size").first()
    blocks = blocks.where(F.col("size") == (size["size"] if size else 0))
    model = fit_whitening(blocks, components)
    result = f"`{id}` long, whitened array<double>, explained array<double>, n long, deviation decimal(38,0), identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], result)
    n, k = model.centre.n, len(model.values)

    def covariance(x: np.ndarray) -> np.ndarray:
        y = model.project(x)
        return y.T @ y

    error = abs(summed(blocks, covariance, model.centre).reshape(k, k) / n - np.eye(k)).max(initial=0) if k else 0.0
    shares = (model.values / model.trace).tolist() if k else []

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for ids, x in zip(pdf["ids"], pdf["x"]):
                y = model.project(model.centre.centred(x))
                yield pd.DataFrame({"id": pd.array(ids, "Int64"), "whitened": list(y), "deviation": [Decimal(d) for d in model.centre.deviations(x)]})

    rows = blocks.select("ids", "x").mapInPandas(apply, "id long, whitened array<double>, deviation decimal(38,0)")
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return rows.select(
        F.col("id").alias(id), "whitened", explained.alias("explained"), F.lit(n).cast("long").alias("n"), "deviation", F.lit(float(error)).alias("identity_error")
    )


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest components of all embeddings, one row for each vector and component."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    found = whiten(vectors, "vec_id", "embedding").select("*", F.posexplode("whitened").alias("at", "value"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        # NULL only where it doesn't fit.
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", "at").alias("explained"),
        "identity_error",
    )
