"""Approximate nearest neighbours with a permutation index.

Vectors are described by which pivots are nearest to them, in order.  Each shard of the
collection posts its vectors in one inverted file per pivot, with the pivot's place in the
vector's order.  A query reads the files of its own nearest pivots and adds up how well the
places agree, which ranks the shard by footrule distance between the orders; the best are
ranked again by exact cosine.  Equal vectors are kept once per shard with their smallest ids,
so a vector that fills a large part of the table takes up one place among the candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256  # vectors drawn by a hash of their id: the sample that the index is fitted on
ORDERED = 128  # nearest pivots kept of each vector
SHARD, BLOCK = 16_384, 2_048  # vectors and queries compared in one task
RERANKED = 0.25  # part of a shard's distinct vectors that are ranked by cosine
RERANKED_LEAST = 400


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` with double components; no null, zero or non-finite ones."""
    embedding = F.col("embedding").cast("array<double>")
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (vectors.select("vec_id", embedding.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(~F.exists("embedding", odd)).where(F.exists("embedding", lambda x: x != 0)))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :ORDERED]


class InvertedFiles:
    def __init__(self, orders: np.ndarray, pivots: int):
        """Per pivot the vectors that have it in their order, and at which place."""
        self.size, width = orders.shape
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        self.vector, self.place = by_pivot // width, by_pivot % width
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(orders.ravel(), minlength=pivots))])

    def agreement(self, order: np.ndarray) -> np.ndarray:
        """For each vector a score that falls as the footrule distance to ``order`` grows.

        A pivot missing from an order counts as just behind its end; then a shared pivot lowers the
        distance by twice what the later of its two places leaves to the end.
        """
        total = np.zeros(self.size)
        for place, pivot in enumerate(order):
            posted = slice(self.ends[pivot], self.ends[pivot + 1])
            total[self.vector[posted]] += len(order) - np.maximum(self.place[posted], place)
        return total


def _search(pivots: np.ndarray, k: int, reranked: float):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            ids = np.asarray(vectors.column("vec_id").combine_chunks())
            distinct, group = np.unique(matrix(vectors.column("embedding")), axis=0, return_inverse=True)
            order = np.lexsort((ids, group.ravel()))
            first = np.searchsorted(group.ravel()[order], np.arange(len(distinct) + 1))
            files = InvertedFiles(pivot_orders(distinct, pivots), len(pivots))
            norms = np.linalg.norm(distinct, axis=1)
            asked = matrix(queries.column("embedding"))
            depth = min(len(distinct), max(RERANKED_LEAST, int(len(distinct) * reranked)))
            for query, vector, ranks in zip(queries.column("vec_id").to_pylist(), asked, pivot_orders(asked, pivots)):
                near = np.argpartition(-files.agreement(ranks), depth - 1)[:depth]
                cosine = (distinct[near] * vector).sum(axis=1) / (norms[near] * np.sqrt((vector * vector).sum()))
                # The best k + 1 distinct values hold the best k neighbours besides the query itself.
                level = np.sort(cosine)[::-1][min(k, depth - 1)]
                found = [(-c, i) for c, v in zip(cosine, near) if c >= level
                         for i in ids[order[first[v]:first[v + 1]][:k + 1]].tolist() if i != query]
                for score, i in sorted(found)[:k]:
                    out["query_id"].append(query)
                    out["vec_id"].append(i)
                    out["score"].append(-score)
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, reranked: float = RERANKED) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for each query, by cosine.

    Both tables hold ``(vec_id, embedding)``; a query is no neighbour of itself.  Ties go to the smaller
    id.  Vectors that are null, zero or hold null or non-finite components take no part, nor do those
    of another length than most.  An empty table gives an empty result.  Every vector is indexed; the
    queries meet all shards in blocks, and each pair of a block and a shard returns ``k`` rows a query.

    ``reranked`` is the part of each shard that is ranked by exact cosine after the index has put it in
    order.  More of it finds more of the true neighbours; 1 finds them all.
    """
    clean, asked = usable_vectors(vectors), usable_vectors(queries)
    lengths = clean.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    length = lengths[0]["length"]
    clean, asked = (t.where(F.size("embedding") == length) for t in (clean, asked))
    sample = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.unique(np.array([r["embedding"] for r in sample]), axis=0)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)

    shards, blocks = -(-lengths[0]["count"] // SHARD), max(1, -(-asked.count() // BLOCK))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = clean.withColumn("shard", part(shards)).withColumn("block", every(blocks))
    right = asked.withColumn("block", part(blocks)).withColumn("shard", every(shards))
    found = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
             .applyInArrow(_search(pivots, k, reranked), "query_id bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
