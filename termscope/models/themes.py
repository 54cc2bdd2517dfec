"""Group posts into themes by the mean of their word vectors (spherical k-means).

A pass sends the themes' centers to all tasks, which return only sums per theme.
Passes go on until the grouping has settled: nearly all posts are in the theme
whose center, the sum of its posts' vectors, is most like them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termscope.functions.text import terms
from termscope.sources.tables import bounded_broadcast, vector_lookup

NEARER = 1e-6
SAMPLE = 4096


def post_vectors(current: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """content_index and vector: the mean vector of a post's term occurrences, scaled to length 1.

    Terms are looked up in lower case. Posts without a known term, or whose vectors cancel out, are absent.
    """
    vectors = vector_lookup(word_vectors)
    size = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    words = (current.select("content_index", F.explode(terms("clean_tokens")).alias("word"))
             .groupBy("content_index", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n")))
    sums = (words.join(bounded_broadcast(vectors), "word").groupBy("content_index")
            .agg(F.array(*[F.sum(F.col("n") * F.col("embedding")[k].cast("double")) for k in range(size)]).alias("sum")))
    norm = F.sqrt(F.aggregate("sum", F.lit(0.0), lambda total, x: total + x * x))
    return (sums.withColumn("norm", norm).where("norm > 1e-9")
            .select("content_index", F.transform("sum", lambda x: x / F.col("norm")).alias("vector")))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _unit(centers: np.ndarray) -> np.ndarray:
    return centers / np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-300)


def _pass(vectors: DataFrame, old: np.ndarray, new: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Posts that leave their theme when centers change from old to new; then the sum and the number of posts per theme."""
    old, new = _unit(old), _unit(new)

    def regroup(batches: Iterator[pa.RecordBatch]):
        sums, moved = np.zeros((len(new), new.shape[1] + 1)), 0
        for batch in batches:
            rows = _rows(batch)
            likeness = rows @ new.T
            theme, best = (rows @ old.T).argmax(1), likeness.argmax(1)
            at = np.arange(len(rows))
            moved += int((likeness[at, best] > likeness[at, theme] + NEARER).sum())
            np.add.at(sums, best, np.column_stack((rows, np.ones(len(rows)))))
        values = np.append(sums.ravel(), moved)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["cell", "value"])

    cells = vectors.mapInArrow(regroup, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    *values, moved = [value for _, value in sorted(cells)]
    sums = np.array(values).reshape(len(new), -1)
    return int(moved), sums[:, :-1], sums[:, -1]


def _placed(vectors: DataFrame, chosen_by: np.ndarray, centers: np.ndarray) -> DataFrame:
    """content_index, theme and similarity: the theme whose center in chosen_by is nearest, and the cosine to its center."""
    chosen_by, centers = _unit(chosen_by), _unit(centers)

    def place(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows = _rows(batch)
            theme = (rows @ chosen_by.T).argmax(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("content_index"), pa.array(theme.astype(np.int32)), pa.array((rows * centers[theme]).sum(1))],
                ["content_index", "theme", "similarity"])

    return vectors.mapInArrow(place, "content_index long, theme int, similarity double")


def _first_centers(vectors: DataFrame, themes: int, seed: int = 3) -> np.ndarray:
    """Distinct vectors far from each other, from a sample of SAMPLE vectors; fewer if there are fewer."""
    rounded = vectors.select(F.transform("vector", lambda x: F.round(x, 9)).alias("vector")).distinct()
    sample = np.array([r.vector for r in rounded.orderBy(F.xxhash64("vector")).limit(SAMPLE).collect()])
    rng = np.random.default_rng(seed)
    chosen = [0] if len(sample) else []
    while chosen and len(chosen) < min(themes, len(sample)):
        far = np.maximum(1 - (sample @ sample[chosen].T).max(1), 0)
        far[chosen] = 0
        left = np.setdiff1d(np.arange(len(sample)), chosen)
        chosen.append(int(rng.choice(len(sample), p=far / far.sum()) if far.sum() > 0 else left[0]))
    return sample[chosen]


def group_posts(vectors: DataFrame, themes: int = 20, unsettled: float = 0.01, turns: int = 500) -> DataFrame:
    """content_index, theme (from 0) and similarity, for vectors (content_index, vector) of length 1.

    Ends when at most a share ``unsettled`` of the posts, rounded up, is nearer to
    another theme. An empty theme starts anew from the post that is least like its
    own. With fewer distinct vectors than themes, each of them is a theme. Raises
    ArithmeticError if ``turns`` passes don't suffice.
    """
    vectors = vectors.select("content_index", "vector").checkpoint()
    old = _first_centers(vectors, themes)
    if not len(old):
        return vectors.select("content_index", F.lit(0).alias("theme"), F.lit(0.0).alias("similarity"))
    _, centers, sizes = _pass(vectors, old, old)
    for _ in range(turns):
        empty = np.flatnonzero(sizes == 0)
        if len(empty):
            far = (_placed(vectors, old, centers).orderBy("similarity", "content_index").limit(len(empty))
                   .join(vectors, "content_index").collect())
            old = _unit(centers)
            old[empty[:len(far)]] = [r.vector for r in far][:len(empty)]
            _, centers, sizes = _pass(vectors, old, old)
            continue
        moved, sums, counts = _pass(vectors, old, centers)
        if moved <= math.ceil(unsettled * sizes.sum()):
            return _placed(vectors, old, centers)
        old, centers, sizes = centers, sums, counts
    raise ArithmeticError(f"themes have not settled after {turns} passes")
