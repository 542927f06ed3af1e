"""Exact top-k search by inner product: a ball tree per shard of the vectors, searched by branch and bound.

A node's ball bounds the inner product of a query with every vector inside it.  Queries visit the leaves in
falling order of that bound and stop at their current k-th best score.  Each query first searches one shard, and
the k-th score found there is shared with the searches of all other shards.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.sources.scratch import scratch_tables

SHARD_ROWS = 8192
QUERY_ROWS = 4096
LEAF_ROWS = 256
#: No vector has this id.
NONE = np.iinfo(np.int64).max
RESULT = "query_id bigint, vec_id bigint, score bigint"


class BallTree:
    """Vectors of whole numbers in a balanced tree of balls; node 1 is the root, 2i and 2i + 1 the halves of i."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        self.depth = max(0, math.ceil(math.log2(max(1, len(ids)) / leaf_rows)))
        order = np.arange(len(ids))
        parts = {1: order}
        self.centres = np.zeros((2 << self.depth, vectors.shape[1]))
        self.radii = np.zeros(2 << self.depth)
        for node in range(1, 2 << self.depth):
            rows = parts[node] if node >= 1 << self.depth else parts.pop(node)
            own = vectors[rows].astype(np.float64)
            if len(rows):
                self.centres[node] = own.mean(axis=0)
                from_centre = np.linalg.norm(own - self.centres[node], axis=1)
                self.radii[node] = from_centre.max()
            if node < 1 << self.depth:
                if len(rows):  # halve along the line from the farthest vector to the one farthest from it
                    pole = own[from_centre.argmax()]
                    other = own[np.linalg.norm(own - pole, axis=1).argmax()]
                    rows = rows[np.argsort(own @ (other - pole), kind="stable")]
                parts[2 * node], parts[2 * node + 1] = rows[: len(rows) // 2], rows[len(rows) // 2 :]
        self.leaves = [(vectors[parts[n]], ids[parts[n]]) for n in range(1 << self.depth, 2 << self.depth)]
        self.largest = float(np.abs(vectors).max(initial=0))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best (score, id) of each query with ids other than its own, from the score ``least`` on.

        Ties go to the smaller id.  Missing places have the id ``NONE``.
        """
        count = len(queries)
        scores = np.full((count, k), -NONE)
        found = np.full((count, k), NONE)
        real = queries.astype(np.float64)
        norms = np.linalg.norm(real, axis=1)
        exact = float(np.abs(queries).max(initial=0)) * self.largest * queries.shape[1] < 2**53
        kth = least.copy()
        bounds = np.full((count, len(self.leaves)), -np.inf)
        active = {1: np.arange(count)}
        for node in range(1, 2 << self.depth):  # a part without hope at a node is not looked at below it
            rows = active.pop(node)
            bound = real[rows] @ self.centres[node] + norms[rows] * self.radii[node]
            bound += 1 + 1e-9 * norms[rows] * (np.linalg.norm(self.centres[node]) + self.radii[node])
            rows, bound = rows[bound >= kth[rows]], bound[bound >= kth[rows]]
            if node < 1 << self.depth:
                active[2 * node] = active[2 * node + 1] = rows
            else:
                bounds[rows, node - (1 << self.depth)] = bound
        order = np.argsort(-bounds, axis=1, kind="stable")
        for turn in range(len(self.leaves)):
            leaf = order[:, turn]
            open_ = np.flatnonzero(bounds[np.arange(count), leaf] >= kth)
            if not len(open_):
                break
            for one in np.unique(leaf[open_]):
                rows = open_[leaf[open_] == one]
                vectors, ids = self.leaves[one]
                if exact:
                    new = (real[rows] @ vectors.T.astype(np.float64)).astype(np.int64)
                else:
                    new = queries[rows] @ vectors.T
                usable = (new >= kth[rows, None]) & (ids[None, :] != own[rows, None])
                new = np.where(usable, new, -NONE)
                new_ids = np.where(usable, ids[None, :], NONE)
                both, both_ids = np.hstack([scores[rows], new]), np.hstack([found[rows], new_ids])
                best = np.lexsort((both_ids, np.where(both_ids == NONE, NONE, -both)), axis=1)[:, :k]
                scores[rows] = np.take_along_axis(both, best, axis=1)
                found[rows] = np.take_along_axis(both_ids, best, axis=1)
                full = found[rows, -1] != NONE
                kth[rows[full]] = np.maximum(kth[rows[full]], scores[rows[full], -1])
        return scores, found


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), dtype=np.int64)
    for i, values in enumerate(column):
        out[i, : len(values)] = values
    return out


def _search(k: int):
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(vectors["vector"].map(len).max(), queries["vector"].map(len).max())
        tree = BallTree(_matrix(vectors["vector"], width), vectors["id"].to_numpy())
        own = queries["id"].to_numpy()
        scores, ids = tree.search(_matrix(queries["vector"], width), own, k, queries["least"].to_numpy())
        rows, places = np.nonzero(ids != NONE)
        return pd.DataFrame({"query_id": own[rows], "vec_id": ids[rows, places], "score": scores[rows, places]})

    return run


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 64,
    shard_rows: int = SHARD_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """For every row that ``is_query`` selects, the ``k`` other rows of highest inner product.

    Components become ``floor(scale * x)``, so scores are exact whole numbers.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller id.  Vectors that are null or hold a null or non-finite
    component, and rows with a null id, take no part.  Rows that repeat an id and its vector count once.  Shorter
    vectors are taken as padded with zeros.  A query with fewer than ``k`` other rows gets them all; an empty table
    gives an empty result.  Other columns are ignored, whatever their names.

    Searches run by shard of the vectors and block of the queries, so each task holds a bounded number of both.
    """
    sound = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.filter(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & sound)
        .select(
            F.col(id_column).cast("bigint").alias("id"),
            F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
        )
        .distinct()
    )
    # Of equal vectors, only the k + 1 smallest ids can be in any result.
    copies = Window.partitionBy("vector").orderBy("id")
    with scratch_tables(vectors.sparkSession) as scratch:
        rows = scratch.keep(rows)
        searched = rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
        searched = scratch.keep(searched.select("id", "vector"))
        shards = max(1, math.ceil(searched.count() / shard_rows))
        queries = rows.filter("is_query").select("id", "vector")
        parts = max(1, math.ceil(queries.count() / query_rows))
        shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
        part = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(parts)).cast("int")
        by_part = searched.select("id", "vector", shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        queries = queries.select("id", "vector", shard.alias("home"), part.alias("part"))

        def search(asked: DataFrame) -> DataFrame:
            keys = ["shard", "part"]
            return by_part.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_search(k), RESULT)

        lowest = F.lit(-(2**62))
        first = scratch.keep(search(queries.select("id", "vector", F.col("home").alias("shard"), "part", lowest.alias("least"))))
        shared = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
        asked = (
            queries.join(shared, queries.id == shared.query_id, "left")
            .withColumn("least", F.when(F.col("n") >= k, F.col("kth")).otherwise(lowest))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
            .filter("shard != home")
            .select("id", "vector", "shard", "part", "least")
        )
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        merged = first.unionByName(search(asked)) if shards > 1 else first
        ranked = merged.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        return ranked.select("query_id", "rank", "vec_id", "score").checkpoint()
