"""Count tokens with two tiers of remembered lengths.

Texts are cut into chunks (a word with what touches it). A table of the most
frequent chunks of the whole corpus and their token counts is broadcast; other
chunks are encoded where they occur and remembered by the worker. Only each
task's frequent chunks are shuffled, never the chunks of the texts.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_tokens import byte_tokenizer
from .tasks import map_batches, slices, texts_of

LONGEST_CHUNK = 32


class Lengths(dict):
    """Token counts of frequent chunks; others are looked up in the tokenizer's memory."""

    def __init__(self, frequent: dict, encoder):
        super().__init__(frequent)
        self.rest = encoder.after_space

    def __missing__(self, chunk):
        return len(self.rest[chunk]) // 4


def frequent_chunks(texts: DataFrame, tokenizer: str, size: int = 65_536) -> dict[str, int]:
    """Token counts of about the ``size`` most frequent chunks of a one-column table.

    All texts are read. Each task counts chunks in a table of at most eight
    times size, from which the rarer half goes when it is full, and passes on
    its ``size`` most frequent. The choice affects speed only, never counts.
    """
    def count(batches):
        encoder, seen = byte_tokenizer(tokenizer), Counter()
        for batch in slices(batches):
            for text in texts_of(batch, 0):
                seen.update((encoder.chunks(text) or [])[1:])
            if len(seen) > 8 * size:
                seen = Counter(dict(seen.most_common(4 * size)))
        top = [(c, n) for c, n in seen.most_common(size) if n > 1 and len(c) <= LONGEST_CHUNK]
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in top], pa.string()),
                                          pa.array([n for _, n in top], pa.int64())], ["chunk", "n"])

    rows = (map_batches(texts, count, "chunk string, n long").groupBy("chunk").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "chunk").limit(size).select("chunk").toArrow())
    encoder = byte_tokenizer(tokenizer)
    return {c: len(encoder.encode(" " + c)) // 4 for c in rows.column("chunk").to_pylist()}


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 512, table_size: int = 65_536,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than limit tokens), one row per input row.

    tokenizer: content of a ``tokenizers`` JSON file. Counts are those of the
    library for the whole text. Null text counts as empty: 0 bytes, 0 tokens.
    Repeated rows stay; other columns are ignored.
    """
    texts = documents.select(F.col(f"`{id_column}`").cast("long"), F.col(f"`{text_column}`").cast("string"))
    frequent = documents.sparkSession.sparkContext.broadcast(
        frequent_chunks(texts.select(texts.columns[1]), tokenizer, table_size))

    def count(batches):
        encoder = byte_tokenizer(tokenizer)
        lengths = Lengths(frequent.value, encoder)
        for batch in slices(batches):
            sizes, tokens = [], []
            for text in texts_of(batch, 1):
                parts = encoder.chunks(text)
                sizes.append(len(text.encode()))
                tokens.append(len(encoder.encode(text)) // 4 if parts is None else
                              len(encoder.encode(parts[0])) // 4 + sum(map(lengths.__getitem__, parts[1:])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return map_batches(texts, count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
