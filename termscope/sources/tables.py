"""Declared schemas and readers for the corpus tables and dictionaries.

Every table is read with a declared schema: the Parquet footer must hold each
required column with a compatible type, otherwise reading fails early with a
clear message instead of deep inside a job. Only the columns a job selects are
read, because Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "keyword_index": T.StructType([
        T.StructField("link_id", T.LongType()),
        T.StructField("keyword", T.StringType()),
    ]),
    "link_map": T.StructType([
        T.StructField("link_id", T.LongType()),
        T.StructField("trimmed_link_id", T.LongType()),
        T.StructField("url", T.StringType()),
    ]),
    "doc_content": T.StructType([
        T.StructField("content_index", T.LongType()),
        T.StructField("trimmed_link_id", T.LongType()),
        T.StructField("content", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "doc_tokens": T.StructType([
        T.StructField("content_index", T.LongType()),
        T.StructField("clean_tokens", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]),
    "batch_log": T.StructType([
        T.StructField("batch_end", T.LongType()),
        T.StructField("batch_low", T.LongType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "spell_vocab": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("n", T.LongType()),
    ]),
    "word_bigrams": T.StructType([
        T.StructField("left_word", T.StringType()),
        T.StructField("right_word", T.StringType()),
        T.StructField("n", T.LongType()),
    ]),
    "lemma_forms": T.StructType([
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]),
    "stop_list": T.StructType([
        T.StructField("word", T.StringType()),
    ]),
    "word_vectors": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]),
    "entity_phrases": T.StructType([
        T.StructField("phrase", T.StringType()),
        T.StructField("entity", T.StringType()),
    ]),
    "sentiment_lexicon": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("subjectivity", T.DoubleType()),
    ]),
}

# Columns a table must carry; optional columns (such as url) may be absent.
REQUIRED: dict[str, tuple[str, ...]] = {
    "keyword_index": ("link_id", "keyword"),
    "link_map": ("link_id", "trimmed_link_id"),
    "doc_content": ("content_index", "trimmed_link_id", "content"),
    "doc_tokens": ("content_index", "clean_tokens", "written_at"),
    "batch_log": ("batch_end", "n_rows", "status", "logged_at"),
    "spell_vocab": ("word", "n"),
    "word_bigrams": ("left_word", "right_word", "n"),
    "lemma_forms": ("form", "lemma"),
    "stop_list": ("word",),
    "word_vectors": ("word", "embedding"),
    "entity_phrases": ("phrase", "entity"),
    "sentiment_lexicon": ("word", "valence", "polarity", "subjectivity"),
}


class SchemaError(ValueError):
    """A table lacks a required column or carries it with the wrong type."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def check_columns(df: DataFrame, name: str, required: tuple[str, ...] | None = None) -> DataFrame:
    """Fail unless df holds each required column with the declared type."""
    required = REQUIRED.get(name, ()) if required is None else required
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields} if name in SCHEMAS else {}
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in present]
    if missing:
        raise SchemaError(f"table {name} lacks required column(s) {missing}; has {sorted(present)}")
    for c in required:
        want = declared.get(c)
        got = present[c]
        if want is None or got == want:
            continue
        if isinstance(want, T.LongType) and isinstance(got, (T.IntegerType, T.ShortType, T.ByteType)):
            continue
        if isinstance(want, T.DoubleType) and isinstance(got, (T.FloatType, T.DecimalType)):
            continue
        if isinstance(want, T.ArrayType) and isinstance(got, T.ArrayType):
            continue
        if isinstance(want, T.TimestampType) and isinstance(got, T.TimestampNTZType):
            continue
        raise SchemaError(f"table {name} column {c} has type {got.simpleString()}, expected {want.simpleString()}")
    return df


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast present declared columns to their declared types, keep column order."""
    declared = SCHEMAS[name]
    cols = []
    present = set(df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    for f in declared.fields:
        if f.name not in present:
            continue
        if isinstance(f.dataType, T.TimestampType) and isinstance(types[f.name], T.TimestampNTZType):
            cols.append(F.col(f.name))  # kept as stored: UTC wall-clock values
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, validating its required columns against the declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    check_columns(df, name)
    return conform(df, name)


class Tables:
    """Lazy accessor for the tables of one folder, each read with its declared schema."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.dir, name)
        return self._cache[name]


# ---------------------------------------------------------------------------
# Dictionaries, reduced to one row per key. Repeated keys would otherwise
# multiply token rows in the joins that use them.
# ---------------------------------------------------------------------------

def vocabulary(spell_vocab: DataFrame) -> DataFrame:
    """One row per vocabulary word with its largest count."""
    return (spell_vocab.where(F.col("word").isNotNull())
            .groupBy("word").agg(F.max("n").alias("n")))


def bigram_counts(word_bigrams: DataFrame) -> DataFrame:
    """One row per (left_word, right_word) with its largest count."""
    return (word_bigrams.where(F.col("left_word").isNotNull() & F.col("right_word").isNotNull())
            .groupBy("left_word", "right_word").agg(F.max("n").alias("n")))


def lemma_lookup(lemma_forms: DataFrame) -> DataFrame:
    """One lemma per form: the smallest by code point."""
    return (lemma_forms.where(F.col("form").isNotNull() & F.col("lemma").isNotNull())
            .groupBy("form").agg(F.min("lemma").alias("lemma")))


def stop_words(stop_list: DataFrame) -> DataFrame:
    return stop_list.where(F.col("word").isNotNull()).select("word").distinct()


def vector_lookup(word_vectors: DataFrame) -> DataFrame:
    """Words with a usable (non-null) embedding."""
    return (word_vectors.where(F.col("word").isNotNull() & F.col("embedding").isNotNull())
            .groupBy("word").agg(F.first("embedding").alias("embedding")))


def lexicon_lookup(sentiment_lexicon: DataFrame) -> DataFrame:
    """One row per lexicon word: mean valence, mean of non-null polarity and subjectivity."""
    return (sentiment_lexicon.where(F.col("word").isNotNull())
            .groupBy("word")
            .agg(F.avg("valence").alias("valence"),
                 F.avg("polarity").alias("polarity"),
                 F.avg("subjectivity").alias("subjectivity")))


# Largest dictionary, in bytes of its rows as text, that is broadcast to every task.
MAX_BROADCAST_BYTES = 256 << 20
_bounded: dict[tuple, bool] = {}


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark a dictionary for broadcast after measuring that it holds at most max_bytes.

    It is measured once for its plan and the present size of its inputs, so a
    table that has grown is measured again. A larger dictionary is joined with a
    shuffle instead and stays correct.
    """
    inputs = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    key = (df.semanticHash(), inputs, max_bytes)
    if key not in _bounded:
        size = df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
        _bounded[key] = size <= max_bytes
    return F.broadcast(df) if _bounded[key] else df
