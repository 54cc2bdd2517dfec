"""Corpus profiles and the input quarantine compared with their reference SQL in DuckDB."""

from __future__ import annotations

import os

import pytest
from termscope.operators.quality import repeat_rows
from termscope.plans import profiles_sql as sql


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no tables in {d}")
    return d


def test_repeat_rows_counts_exactly(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 25), ("e", -2)], "k string, t long")
    got = {}
    for r in repeat_rows(df, "t", chunk=4).collect():
        got[r.k] = got.get(r.k, 0) + 1
    assert got == {"b": 1, "c": 7, "d": 25}
