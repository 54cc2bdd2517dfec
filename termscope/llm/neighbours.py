"""Nearest neighbours with a forest of sorted hash strings.

Vectors are hashed to long bit strings, several per vector (one per tree). A
tree is the sorted array of its strings. A query descends each tree to its
longest matching prefix; then all trees ascend together, one bit at a time,
until enough candidates share a prefix with the query in some tree. Candidates
are measured exactly.

The vectors lie in blocks of bounded size, each with its own forest, and every
query visits each block, so more rows mean more blocks, not larger ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .tasks import share_package

BITS = 20


class PrefixForest:
    """Sorted arrays of hash strings over a block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 7):
        self.vectors, self.trees = vectors, trees
        self.centre = vectors.mean(0)
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], trees * BITS))
        codes = self._codes(vectors)
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, 0)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = ((vectors - self.centre) @ self.planes > 0).reshape(len(vectors), self.trees, BITS)
        return bits @ (1 << np.arange(BITS - 1, -1, -1))

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query, the rows that share its longest prefixes, at least ``wanted`` of them."""
        codes = self._codes(queries)
        ranges = []
        for depth in range(BITS, -1, -1):
            low = codes >> BITS - depth << BITS - depth
            high = low + (1 << BITS - depth)
            ranges.append([(np.searchsorted(self.sorted[:, t], low[:, t]),
                            np.searchsorted(self.sorted[:, t], high[:, t])) for t in range(self.trees)])
        ranges = np.array(ranges)  # depth, tree, side, query
        reach = (ranges[:, :, 1] - ranges[:, :, 0]).sum(1)
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), bool)
            for level in range(BITS + 1):
                if reach[level, q] < wanted:
                    continue
                for t in range(self.trees):
                    found[self.order[ranges[level, t, 0, q]:ranges[level, t, 1, q], t]] = True
                if found.sum() >= wanted:
                    break
            yield np.flatnonzero(found)


def nearest(embeddings: DataFrame, is_query: str, k: int = 10, trees: int = 64, block_rows: int = 8192,
            query_rows: int = 4096, candidates: float = 0.5, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score: each query's k nearest other rows by Euclidean distance.

    is_query: SQL condition that picks the query rows. candidates: least share
    of a block to measure for each query; it sets recall. Ties go to the smaller
    id. Vectors that are null, empty, all zero or hold null or non-finite
    numbers take no part, nor do rows without an id. Vectors are compared with
    those of the same length only. Other columns are ignored.

    Equal vectors are indexed once with their k + 1 smallest ids, which are the
    only ones that can be among the k nearest. Repeated rows count once.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    share_package(spark)
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    usable = (embeddings.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("v"),
                                F.expr(is_query).alias("q"))
              .where(F.col("id").isNotNull() & F.exists("v", lambda x: x != 0)
                     & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))
    # -0.0 and 0.0 are the same number, so adding 0.0 makes equal vectors equal bytes.
    usable = usable.withColumn("v", F.transform("v", lambda x: x + F.lit(0.0))).withColumn("size", F.size("v"))
    same = Window.partitionBy("v").orderBy("id")
    points = (usable.withColumn("n", F.dense_rank().over(same)).where(F.col("n") <= k + 1)
              .groupBy("v", "size").agg(F.sort_array(F.collect_set("id")).alias("ids")).checkpoint())
    queries = usable.where("q").select("id", "v", "size").checkpoint()
    n_points, n_queries = points.count(), queries.count()
    blocks = max(1, math.ceil(n_points / block_rows))
    groups = max(1, math.ceil(n_queries / query_rows))

    def dealt(key, n):  # an even share for each block; adjacent ids may be alike, so they are hashed
        return F.pmod(F.xxhash64(key, F.lit(11)), F.lit(n)).cast("int")

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = points.withColumn("block", dealt("v", blocks)).withColumn("part", every(groups))
    right = queries.withColumn("part", dealt("id", groups)).withColumn("block", every(blocks))

    def search(data, asked):
        rows = []
        if data.num_rows and asked.num_rows:
            size = data.column("size")[0].as_py()
            vectors = _matrix(data, size)
            ids = data.column("ids").to_pylist()
            forest = PrefixForest(vectors, trees)
            targets = _matrix(asked, size)
            wanted = min(len(vectors), max(20 * k, math.ceil(candidates * len(vectors))))
            for query, target, near in zip(asked.column("id").to_pylist(), targets,
                                           forest.candidates(targets, wanted)):
                distance = np.sqrt(((vectors[near] - target) ** 2).sum(1))
                limit = np.partition(distance, min(k, len(near) - 1))[min(k, len(near) - 1)]
                best = np.flatnonzero(distance <= limit)
                found = sorted((distance[i], v) for i in best for v in ids[near[i]] if v != query)[:k]
                rows += [(query, v, float(d)) for d, v in found]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    keys = ["size", "block", "part"]
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(table: pa.Table, size: int) -> np.ndarray:
    flat = table.column("v").combine_chunks()
    if isinstance(flat, pa.ChunkedArray):
        flat = pa.concat_arrays(flat.chunks)
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
