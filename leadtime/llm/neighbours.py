"""Approximate nearest neighbours with an inverted multi-index.

The two halves of each vector are quantised separately, so a pair of centroids
names a cell and few centroids make many cells. A query visits cells in order of
its summed distance to the two centroids, which a heap yields one by one,
until the cells hold the share of all vectors that the wanted recall takes. The
vectors found there are reranked by their exact inner product.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtime.llm.sampling import share_of

CENTROIDS = 32
SAMPLE_VECTORS = 10_000
SAMPLE_QUERIES = 256
RECALL = 0.97
# Vectors and queries that meet in one task.
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 5_000


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not null, empty or zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _cluster(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids by Lloyd's algorithm, from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)
        sums, n = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, points)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, the vectors in each cell, and the share a query visits."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray
    share: float

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = vectors.shape[1] // 2
        near = [np.argmin((c**2).sum(1) - 2 * v @ c.T, axis=1) for v, c in ((vectors[:, :half], self.first), (vectors[:, half:], self.second))]
        return near[0] * len(self.second) + near[1]

    def visit(self, query: np.ndarray) -> list[int]:
        """Cells by summed distance (the negated inner product), until they hold enough vectors."""
        half, wanted = len(query) // 2, self.share * self.sizes.sum()
        far = [-(c @ q) for c, q in ((self.first, query[:half]), (self.second, query[half:]))]
        a, b = (np.argsort(d, kind="stable") for d in far)
        far = [far[0][a].tolist(), far[1][b].tolist()]
        heap, found, held = [(far[0][0] + far[1][0], 0, 0)], [], 0
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(a[i]) * len(self.second) + int(b[j])
            if self.sizes[cell]:
                found.append(cell)
                held += int(self.sizes[cell])
            if j + 1 < len(b):
                heapq.heappush(heap, (far[0][i] + far[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (far[0][i + 1] + far[1][0], i + 1, 0))
        return found


def _needed_share(index: MultiIndex, sample: np.ndarray, k: int, recall: float) -> float:
    """The share of a sample to visit so that ``recall`` of the true neighbours is met."""
    cells = index.cells(sample)
    whole = MultiIndex(index.first, index.second, np.bincount(cells, minlength=len(index.sizes)), 1.0)
    shares = []
    for at in np.linspace(0, len(sample) - 1, min(SAMPLE_QUERIES, len(sample))).astype(int):
        scores = sample @ sample[at]
        scores[at] = -np.inf
        order = whole.visit(sample[at])
        upto = np.zeros(len(index.sizes))
        upto[order] = np.cumsum(whole.sizes[order]) / len(sample)
        shares.extend(upto[cells[np.argsort(-scores)[: min(k, len(sample) - 1)]]])
    return float(np.quantile(shares, recall)) if shares else 1.0


def search_neighbours(vectors: DataFrame, is_query: Column, k: int, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` nearest vectors of each query.

    Nearness is the inner product in double precision; ties go to the smaller
    ``vec_id``, and no query finds its own id. Null, zero and non-finite
    vectors, and those of another length than most, take no part. Repeated rows count once. Centroids and
    the share to visit are fitted on at most about ``SAMPLE_VECTORS`` vectors;
    every vector is indexed. Of equal vectors only the ``k + 1`` smallest ids
    can be among anyone's neighbours, so no more are indexed, and equal queries
    are searched once.
    """
    spark = vectors.sparkSession
    good = vectors.select("vec_id", "embedding", is_query.alias("is_query")).filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    good = good.dropDuplicates(["vec_id", "embedding"])
    lengths = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    results = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return spark.createDataFrame([], results)
    good = good.filter(F.size("embedding") == lengths["n"])
    sample = good.filter(share_of("vec_id", seed=3) < SAMPLE_VECTORS / lengths["count"]).orderBy("vec_id").select("embedding").toPandas()
    sample = np.array(sample["embedding"].tolist() or [[0.0] * lengths["n"]], np.float64)
    half = lengths["n"] // 2
    index = MultiIndex(_cluster(sample[:, :half], CENTROIDS), _cluster(sample[:, half:], CENTROIDS), np.zeros(0), 1.0)
    cells = len(index.first) * len(index.second)
    index = MultiIndex(index.first, index.second, np.zeros(cells, np.int64), 1.0)
    share = _needed_share(index, sample, k, recall)

    sent = spark.sparkContext.broadcast(index)

    @F.pandas_udf("long")
    def cell(embeddings: pd.Series) -> pd.Series:
        return pd.Series(sent.value.cells(np.array(embeddings.tolist(), np.float64)) if len(embeddings) else [], dtype="int64")

    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    indexed = good.withColumn("_copy", copy).filter(F.col("_copy") <= k + 1).select("vec_id", "embedding", cell("embedding").alias("cell"))
    sizes = indexed.groupBy("cell").count().toPandas()
    index.sizes[sizes["cell"]] = sizes["count"]
    index = MultiIndex(index.first, index.second, index.sizes, share)
    starts = np.concatenate([[0], np.cumsum(index.sizes)])

    queries = good.filter("is_query")
    asked = queries.groupBy("embedding").agg(F.min("vec_id").alias("query_id"))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    asked_block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    visiting = spark.sparkContext.broadcast((index, starts))

    @F.pandas_udf("array<struct<bin: long, cells: array<long>>>")
    def visits(embeddings: pd.Series) -> pd.Series:
        index, starts = visiting.value
        out = []
        for query in embeddings:
            bins: dict[int, list[int]] = {}
            for c in index.visit(np.asarray(query, np.float64)):
                for b in range(int(starts[c]) // BLOCK_VECTORS, (int(starts[c + 1]) - 1) // BLOCK_VECTORS + 1):
                    bins.setdefault(b, []).append(c)
            out.append([{"bin": b, "cells": found} for b, found in bins.items()])
        return pd.Series(out)

    probes = asked.select("query_id", "embedding", asked_block.alias("block"), F.explode(visits("embedding")).alias("_visit"))
    probes = probes.select("query_id", "embedding", "block", "_visit.bin", "_visit.cells")

    @F.pandas_udf("long")
    def place(cells: pd.Series, ids: pd.Series) -> pd.Series:
        """Cells lie one after another on a line that is cut into bins; a large cell spans several."""
        _, starts = visiting.value
        c = cells.to_numpy(int)
        return pd.Series((starts[c] + ids.to_numpy() % np.maximum(starts[c + 1] - starts[c], 1)) // BLOCK_VECTORS)

    entries = indexed.withColumn("bin", place("cell", F.xxhash64("vec_id")))
    entries = entries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def rerank(entries: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
        if not len(entries) or not len(probes):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        entries = entries.sort_values("cell", kind="stable")
        points, ids, cells = np.array(entries["embedding"].tolist(), np.float64), entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
        visited, rows = np.zeros(len(visiting.value[0].sizes), bool), []
        for probe in probes.itertuples():
            query = np.asarray(probe.embedding, np.float64)
            visited[:] = False
            visited[np.asarray(probe.cells, int)] = True
            at = np.flatnonzero(visited[cells])
            rough = points[at] @ query if len(at) < len(points) // 4 else (points @ query)[at]
            if len(at) > k + 1:  # the exact score of equal vectors must not depend on their place
                at = at[rough >= np.partition(rough, len(rough) - k - 1)[len(rough) - k - 1] - 1e-9 * (1 + abs(rough).max())]
            exact = (points[at] * query).sum(axis=1)
            best = np.lexsort((ids[at], -exact))[: k + 1]
            rows.append(pd.DataFrame({"query_id": probe.query_id, "vec_id": ids[at][best], "score": exact[best]}))
        return pd.concat(rows)

    near = entries.groupBy("bin", "block").cogroup(probes.groupBy("bin", "block")).applyInPandas(rerank, "query_id long, vec_id long, score double")
    order = [F.desc("score"), F.asc("vec_id")]
    nearest = near.withColumn("_place", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).filter(F.col("_place") <= k + 1)
    alike = asked.withColumnRenamed("query_id", "_asked").join(queries.select("embedding", F.col("vec_id").alias("query_id")), "embedding")
    found = nearest.withColumnRenamed("query_id", "_asked").join(alike.select("_asked", "query_id"), "_asked").filter("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
