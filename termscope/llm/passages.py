"""Remove passages that an earlier document holds too.

Every run of ``width`` consecutive words gets a Rabin-Karp hash, and Spark
finds the smallest document id of each hash. Runs that start in a document
with a smaller id are repeats; those of one document merge into maximal
intervals of words, which are removed.

Most runs occur once, so only those that may repeat are shuffled. Each run has
an anchor: the smallest hash among the runs of half its length inside it.
Equal runs have equal anchors, and neighbours mostly share theirs, so there is
about one anchor per quarter of a run's length. A run whose anchor lies in one
document only cannot repeat. Texts with the same words are found by one hash of
all their words, so that large groups of copies never meet run by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .tasks import Memo, map_batches, sized_slices, worker_memory
from .words import mix

_BASE, _CHECK_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


def _memory() -> Memo:
    return worker_memory("plain words", lambda: Memo(xxhash.xxh3_64_intdigest, limit=200_000))


def split_words(batch: pa.RecordBatch, column: str) -> list[list[bytes]]:
    """The words of each text in UTF-8. Only ASCII white space parts words; null has none."""
    return [(text or b"").split() for text in batch.column(column).cast(pa.binary()).to_pylist()]


def run_hashes(words: np.ndarray, width: int, base: np.uint64 = _BASE) -> np.ndarray:
    """The Rabin-Karp hash (modulo 2**64) of each run of ``width`` words.

    Hashes of long runs are put together from those of runs half as long.
    """
    found, done = None, 0
    part, size, factor = words, 1, base
    while width:
        if width & 1:
            found = part if found is None else found[:len(part) - done] * factor + part[done:]
            done += size
        width >>= 1
        if width:
            part = part[:-size] * factor + part[size:]
            size, factor = 2 * size, np.uint64(int(factor) ** 2 % (1 << 64))
    return found


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:])


class _Runs:
    """All runs of ``width`` words in a list of texts: word hashes, and start, text and anchor of each run."""

    def __init__(self, texts: list[list[bytes]], width: int):
        lengths = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(lengths)
        memory = _memory().__getitem__
        self.words = np.fromiter((memory(word) for text in texts for word in text), np.uint64, int(lengths.sum()))
        self.starts = self.owners = np.zeros(0, np.int64)
        self.anchors = np.zeros(0, np.int64)
        if len(self.words) >= width:
            half = width // 2 or 1
            owner = np.repeat(np.arange(len(texts)), lengths)
            inside = owner[:len(owner) - width + 1] == owner[width - 1:]
            self.starts = np.flatnonzero(inside)
            self.owners = owner[self.starts]
            anchors = _smallest(mix(run_hashes(self.words, half)), width - half + 1)
            self.anchors = anchors[self.starts].view(np.int64)


def _signed(texts: DataFrame, width: int) -> DataFrame:
    """id, version, words_key (128 bits for all words) and anchors of texts with at least ``width`` words."""
    def sign(batches: Iterator[pa.RecordBatch]):
        for batch in sized_slices(batches, "text"):
            runs = _Runs(split_words(batch, "text"), width)
            long_enough = np.diff(runs.ends, prepend=0) >= width
            new = np.ones(len(runs.anchors), bool)
            new[1:] = (runs.anchors[1:] != runs.anchors[:-1]) | (runs.owners[1:] != runs.owners[:-1])
            ends = np.searchsorted(runs.owners[new], np.arange(batch.num_rows), "right")
            anchors = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(runs.anchors[new]))
            begins = np.append(0, runs.ends[:-1])
            keys = [xxhash.xxh3_128_digest(runs.words[a:b].tobytes()) for a, b in zip(begins, runs.ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("version"), pa.array(keys, pa.binary()), anchors],
                ["id", "version", "words_key", "anchors"]).filter(pa.array(long_enough))

    return map_batches(texts, sign, "id long, version long, words_key binary, anchors array<long>")


def _runs_to_count(texts: DataFrame, width: int) -> DataFrame:
    """run, check (96 bits of hash), id, version and start of each run whose anchor is among its text's ``anchors``."""
    def find(batches: Iterator[pa.RecordBatch]):
        for batch in sized_slices(batches, "text"):
            runs = _Runs(split_words(batch, "text"), width)
            # An anchor that repeats does so for every text that holds it, so one set serves the whole slice.
            chosen = np.isin(runs.anchors, np.unique(batch.column("anchors").flatten().to_numpy()))
            starts, owners = runs.starts[chosen], runs.owners[chosen]
            if not len(starts):
                continue
            hashes = mix(run_hashes(runs.words, width)[starts]).view(np.int64)
            checks = (mix(run_hashes(runs.words, width, _CHECK_BASE)[starts]) >> np.uint64(32)).astype(np.uint32)
            begins = np.append(0, runs.ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), pa.array(checks.view(np.int32)), batch.column("id").take(pa.array(owners)),
                 batch.column("version").take(pa.array(owners)), pa.array((starts - begins[owners]).astype(np.int32))],
                ["run", "check", "id", "version", "start"])

    return map_batches(texts, find, "run long, check int, id long, version long, start int")


def merge_runs(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Maximal intervals (first word, word after the last) that runs at sorted ``starts`` cover."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > width)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), (starts[np.append(cut, len(starts) - 1)] + width).tolist()))


def _without(texts: DataFrame, width: int) -> DataFrame:
    """Texts without the words that runs at ``starts`` cover, or without any word where ``copy`` is true."""
    interval = pa.struct([("first", pa.int32()), ("after", pa.int32())])

    def cut(batches: Iterator[pa.RecordBatch]):
        for batch in sized_slices(batches, "text"):
            texts = split_words(batch, "text")
            removed, kept = [], []
            for words, copy, starts in zip(texts, batch.column("copy").to_pylist(), batch.column("starts")):
                gone = [(0, len(words))] if copy else merge_runs(
                    np.unique(starts.values.to_numpy()) if starts.is_valid else np.zeros(0, np.int32), width)
                at, parts = 0, []
                for first, after in gone:
                    parts += words[at:first]
                    at = after
                removed.append(gone)
                kept.append(b" ".join(parts + words[at:] if gone else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(len, texts), pa.int64()),
                 pa.array([sum(b - a for a, b in gone) for gone in removed], pa.int64()),
                 pa.array([[{"first": a, "after": b} for a, b in gone] for gone in removed], pa.list_(interval)),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "removed", "kept_text"])

    return map_batches(texts, cut, "doc_id long, n_words long, n_removed long, "
                                   "removed array<struct<first:int,after:int>>, kept_text string")


def drop_repeated_passages(documents: DataFrame, width: int = 50, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed, removed (intervals of word numbers) and kept_text, a row per input row.

    Words are parted by ASCII white space and otherwise compared as they are. A
    word goes if a run of ``width`` words around it also starts in a document
    with a smaller id, judged on the texts as given; so the first document with a
    passage keeps it, also where it repeats the passage itself. kept_text joins
    the other words by one space. Null, empty and shorter texts lose nothing. Rows
    that share an id never repeat each other, whatever their texts; rows without
    an id are left as they are and make nothing a repeat.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"),
                            F.col(f"`{text_column}`").cast("string").alias("text"))
    # Rows that share an id are told apart by their texts.
    texts = rows.where("id IS NOT NULL").withColumn("version", F.xxhash64("text"))
    signed = _signed(texts, width).checkpoint()
    first = signed.groupBy("words_key").agg(F.min("id").alias("first"))
    known = signed.select("id", "version", "words_key").join(first, "words_key")
    copies = known.where("first < id").select("id", "version").distinct().checkpoint()

    anchors = (signed.join(copies, ["id", "version"], "left_anti")
               .select("id", "version", F.explode("anchors").alias("anchor")))
    shared = (anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"))
              .where("low < high").select("anchor"))
    suspects = (anchors.join(shared, "anchor").groupBy("id", "version")
                .agg(F.collect_set("anchor").alias("anchors")).checkpoint())

    runs = _runs_to_count(texts.join(suspects, ["id", "version"]).select("id", "version", "text", "anchors"), width)
    origins = runs.groupBy("run", "check").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    # With a key of another type, Spark shuffles the origins once more. Only then can it split the rows of a very common run.
    origins = origins.select("run", F.col("check").cast("long").alias("wide_check"), "low")
    repeats = (runs.join(origins, (runs["run"] == origins["run"]) & (runs["check"].cast("long") == origins["wide_check"]))
               .where("low < id")
               .groupBy("id", "version").agg(F.collect_list("start").alias("starts")))
    marks = (repeats.withColumn("copy", F.lit(False))
             .unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True))
    marked = texts.join(marks, ["id", "version"], "left").select("id", "text", "starts", "copy")
    nameless = rows.where("id IS NULL").select("id", "text", F.lit(None).cast("array<int>").alias("starts"),
                                               F.lit(None).cast("boolean").alias("copy"))
    return _without(marked.unionByName(nameless), width)
