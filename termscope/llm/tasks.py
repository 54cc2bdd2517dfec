"""Small helpers for code that runs inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# Documents handled together inside a task: enough to fill numpy's vectors,
# few enough that their word lists stay small next to the Arrow batch.
SLICE_ROWS = 256


class Memo(dict):
    """Results of a function by its argument.

    Keys longer than ``longest`` are computed each time. When ``limit`` keys
    are held, all are dropped, so memory stays bounded on any corpus.
    """

    def __init__(self, function: Callable, limit: int = 200_000, longest: int = 64):
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


_kept: dict[str, object] = {}


def worker_memory(name: str, make: Callable):
    """What a worker process keeps from task to task, made when it is first asked for.

    A worker serves many jobs, one after the other. It keeps the memory of one
    name only, so that the jobs' memories don't add up.
    """
    if name not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[name] = make()
    return _kept[name]


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(batch: pa.RecordBatch, column: str | int) -> list[str]:
    """The strings of a column, null as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """df.mapInArrow, with this package importable by workers that share the machine's folders.

    On a cluster the package is shipped as usual (--py-files or an installed
    package); the added path is then ignored.
    """
    share_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def share_package(spark: SparkSession) -> None:
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in known:
        environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, known)])


def sized_slices(batches: Iterator[pa.RecordBatch], column: str | int, size: int = 1 << 22,
                 rows: int = 4 * SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, each with at most ``size`` bytes in a string column, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, min(start + rows, int(np.searchsorted(ends, before + size, "right"))))
            yield batch.slice(start, end - start)
            start = end
