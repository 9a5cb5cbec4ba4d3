"""Exact k-means of whole-number vectors with a vector-approximation file.

Every vector is kept twice, side by side in one row: as cell numbers of a few
bits for each dimension, and in full. For each cell and centroid, a lookup table has
the least and the greatest squared distance along that dimension; summed over
the dimensions they bound the distance of a vector to each centroid. Full vectors
are compared only with centroids whose bounds overlap those of the best one.

All sums are whole numbers, so a rerun gives the same clusters whatever the
order in which tasks add up their vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.llm.sampling import share_of
from leadtime.session import run_folder

CELL_BITS = 6
SAMPLE_VECTORS = 10_000
# Squared distances of larger components would not fit 64 bits.
LARGEST = 1 << 27
SLICE = 2048
NO_BOUND = np.iinfo(np.int64).max


def usable(vector: Column, dimensions: int, scale: int) -> Column:
    """Whether a vector has ``dimensions`` finite components, none too large to scale."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / scale, F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(vector) == dimensions) & fits, F.lit(False))


def _integers(packed: pd.Series, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype).reshape(len(packed), -1)


def cells_of(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The cell of each component; cell ``c`` of a dimension begins at its edge ``c - 1``."""
    found = [np.searchsorted(own, column, side="right") for own, column in zip(edges, vectors.T)]
    return np.stack(found, axis=1).astype(np.uint8)


@dataclass(frozen=True)
class CellBounds:
    """Centroids, and the squared distance bounds of every cell of every dimension to each of them."""

    centroids: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, edges: np.ndarray, low: int, high: int) -> CellBounds:
        """``edges`` (dimension, edge) cut the range from ``low`` to ``high``, both inclusive."""
        outer = np.ones((len(edges), 1), np.int64)
        first = np.hstack([outer * low, edges])[:, :, None]
        last = np.hstack([edges - 1, outer * high])[:, :, None]
        at = centroids.T[:, None, :]
        outside = np.maximum(np.maximum(first - at, at - last), 0)
        return cls(centroids, outside**2, np.maximum(abs(at - first), abs(at - last)) ** 2)

    def nearest(self, cells: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, int]:
        """The nearest centroid of every vector (ties: the smaller number), and how many vectors were compared in full."""
        found, compared = np.empty(len(cells), np.int64), 0
        for at in range(0, len(cells), SLICE):
            own = cells[at : at + SLICE]
            least, greatest = (np.zeros((len(own), len(self.centroids)), np.int64) for _ in range(2))
            for dimension, column in enumerate(own.T):
                least += self.least[dimension][column]
                greatest += self.greatest[dimension][column]
            possible = least <= greatest.min(axis=1)[:, None]
            nearest = possible.argmax(axis=1)
            unsure = np.flatnonzero(possible.sum(axis=1) > 1)
            if len(unsure):
                # |x|^2 is the same for all centroids of a vector.
                far = (self.centroids**2).sum(axis=1) - 2 * (vectors[at + unsure].astype(np.int64) @ self.centroids.T)
                nearest[unsure] = np.where(possible[unsure], far, NO_BOUND).argmin(axis=1)
            found[at : at + SLICE] = nearest
            compared += len(unsure)
        return found, compared


def approximate(vectors: DataFrame, dimensions: int, scale: int, bits: int = CELL_BITS) -> tuple[DataFrame, np.ndarray, int, int]:
    """The written table of usable vectors, with the cells' edges and the range of all components.

    The table has ``vec_id``, ``cells`` and ``parts``: floor(``scale`` * x) of each component x,
    packed. The edges are quantiles of about ``SAMPLE_VECTORS`` vectors, so that cells hold like shares; they
    decide how tight the bounds are, never the result.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "cells")
    good = vectors.filter(usable(F.col("embedding"), dimensions, scale)).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    whole = good.agg(F.count("*").alias("n"), F.min(F.array_min("embedding")).alias("low"), F.max(F.array_max("embedding")).alias("high")).first()
    sampled = good.filter(share_of("vec_id", seed=5) < SAMPLE_VECTORS / max(whole["n"], 1)).select("embedding").toPandas()
    sample = np.array(sampled["embedding"].tolist() or [[0.0] * dimensions])
    share = np.arange(1, 1 << bits) / (1 << bits)
    edges = np.floor(np.quantile(sample, share, axis=0).T * scale).astype(np.int64)

    @F.pandas_udf("cells binary, parts binary")
    def pack(embeddings: pd.Series) -> pd.DataFrame:
        parts = np.floor(np.array(embeddings.tolist(), np.float64).reshape(-1, dimensions) * scale).astype(np.int32)
        cells = cells_of(parts, edges)
        return pd.DataFrame({"cells": [c.tobytes() for c in cells], "parts": [p.tobytes() for p in parts]})

    good.select("vec_id", pack("embedding").alias("_packed")).select("vec_id", "_packed.*").write.parquet(folder)
    low, high = (int(np.floor(scale * (whole[x] or 0.0))) for x in ("low", "high"))
    return spark.read.parquet(folder), edges, min(low, int(edges.min())), max(high, int(edges.max()))


def _moved(table: DataFrame, bounds: CellBounds) -> np.ndarray:
    """The centroids after one round; an empty one stays. One row for each centroid and dimension reaches the driver."""
    sent = table.sparkSession.sparkContext.broadcast(bounds)
    shape = bounds.centroids.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, n = np.zeros(shape, np.int64), np.zeros(shape[0], np.int64)
        for batch in batches:
            vectors = _integers(batch["parts"], np.int32)
            nearest, _ = sent.value.nearest(_integers(batch["cells"], np.uint8), vectors)
            np.add.at(sums, nearest, vectors)
            n += np.bincount(nearest, minlength=len(n))
        yield pd.DataFrame({"place": np.arange(sums.size), "total": sums.ravel(), "n": np.repeat(n, shape[1])})

    added = table.select("cells", "parts").mapInPandas(add, "place int, total long, n long")
    added = added.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").toPandas()
    sums, n = (added[c].to_numpy(np.int64).reshape(shape) for c in ("total", "n"))
    return np.where(n > 0, sums // np.maximum(n, 1), bounds.centroids)


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, seed: int, dimensions: int, scale: int = 256) -> DataFrame:
    """The cluster of every usable vector after ``rounds`` rounds of k-means.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to its centroid, in units of 1 / ``scale``),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all)
    and ``centroid_sha256`` (of the centroid's components, joined by commas).

    The first centroids are the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``; a null
    id counts as an empty text. Vectors that are null, of another length, or that hold a null,
    non-finite or too large component (2^27 / ``scale`` or more) take no part. Repeated rows
    count one by one. With fewer than ``k`` vectors there are as many clusters.
    """
    spark = vectors.sparkSession
    table, edges, low, high = approximate(vectors, dimensions, scale)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = table.orderBy(draw, "parts").limit(k).select("parts").toPandas()
    if not len(first):
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    centroids = _integers(first["parts"], np.int32).astype(np.int64)
    for _ in range(rounds):
        centroids = _moved(table, CellBounds.build(centroids, edges, low, high))
    sent = spark.sparkContext.broadcast(CellBounds.build(centroids, edges, low, high))

    @F.pandas_udf("cluster int, distance long")
    def assign(cells: pd.Series, parts: pd.Series) -> pd.DataFrame:
        if not len(cells):
            return pd.DataFrame({"cluster": [], "distance": []})
        own = _integers(parts, np.int32)
        nearest, _ = sent.value.nearest(_integers(cells, np.uint8), own)
        return pd.DataFrame({"cluster": nearest, "distance": ((own - sent.value.centroids[nearest]) ** 2).sum(axis=1)})

    folder = run_folder(spark, "clusters")
    table.select("vec_id", assign("cells", "parts").alias("_found")).select("vec_id", "_found.*").write.parquet(folder)
    assigned = spark.read.parquet(folder)
    sums = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    found = [(c, n, sum(sums.values()), digests[c]) for c, n in sums.items()]  # one row for each centroid
    clusters = spark.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])
