"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ("keyword_index", "link_map", "doc_content", "doc_tokens", "batch_log", "spell_vocab",
          "word_bigrams", "lemma_forms", "stop_list", "word_vectors", "entity_phrases",
          "sentiment_lexicon")


def norm(v, digits=9):
    if isinstance(v, Row):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k, digits), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(t):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, (tuple, list)) else repr(x)) for x in t)


def spark_rows(df, digits=9):
    return sorted((norm(tuple(r), digits) for r in df.collect()), key=_key)


def duck_rows(sql, tables_dir, digits=9):
    import pyarrow as pa
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    tbl = con.sql(sql).to_arrow_table()
    cols = [[_arrow_value(v, f.type) for v in tbl.column(i).to_pylist()]
            for i, f in enumerate(tbl.schema)]
    out = [norm(tuple(c[r] for c in cols), digits) for r in range(tbl.num_rows)]
    return sorted(out, key=_key)


def _arrow_value(x, typ):
    import pyarrow as pa
    if x is None:
        return None
    if pa.types.is_map(typ):
        return {k: _arrow_value(v, typ.item_type) for k, v in x}
    if pa.types.is_struct(typ):
        return Row(**{f.name: _arrow_value(x[f.name], f.type) for f in typ})
    if pa.types.is_list(typ) or pa.types.is_large_list(typ):
        return [_arrow_value(v, typ.value_type) for v in x]
    return x


def assert_same(df, sql, tables_dir, digits=9):
    a = spark_rows(df, digits)
    b = duck_rows(sql, tables_dir, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: spark {x} vs sql {y}"
