"""Document fingerprints by consistent weighted sampling.

A text is the set of its words, weighted by how often they occur. Each of the
samples picks one (word, weight level) pair with gamma-distributed variables
that depend on the word alone, so that two texts pick the same pair with a
probability equal to their generalized Jaccard similarity: the sum of smaller
weights over the sum of larger ones.
"""

from __future__ import annotations

import hashlib
import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tasks import SLICE_ROWS, map_batches, slices
from .words import mix, word_hashes

SAMPLES = 64


def _gamma_draws(words: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word and sample: r and log c, with r and c from Gamma(2, 1), and a uniform beta.

    A Gamma(2, 1) variable is minus the logarithm of the product of two uniform
    ones. Three uniforms of 21 bits and two of 32 bits come from two hashes.
    """
    def hashed(stream: int) -> np.ndarray:
        x = words[:, None] ^ mix(np.arange(1, samples + 1, dtype=np.uint64) + np.uint64(stream << 32))
        x *= np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
        return x

    def uniform(x: np.ndarray, shift: int, bits: int) -> np.ndarray:
        part = (x >> np.uint64(shift) & np.uint64((1 << bits) - 1)).astype(np.float32)
        part += np.float32(0.5)
        part *= np.float32(2.0 ** -bits)
        return part

    x = hashed(1)
    r = -np.log(uniform(x, 0, 21) * uniform(x, 21, 21))
    beta = uniform(x, 42, 21)
    x = hashed(2)
    # Close to 1, a 32-bit float can't hold the distance, and its logarithm would be 0.
    log_c = np.log(np.maximum(-np.log(uniform(x, 0, 32) * uniform(x, 32, 32)), np.float32(1e-7)))
    return r, log_c, beta


def fingerprints(texts: list[str], samples: int = SAMPLES) -> np.ndarray:
    """A row of ``samples`` 16-bit values per text. Texts without words get the hash of their characters."""
    counted = [np.unique(word_hashes(t), return_counts=True) for t in texts]
    out = np.zeros((len(texts), samples), np.uint16)
    every = np.concatenate([w for w, _ in counted] or [np.zeros(0, np.uint64)])
    words, at = np.unique(every, return_inverse=True)
    r, log_c, beta = _gamma_draws(words, samples)
    single = log_c - r * (1 - beta)  # log of the sampled value at weight 1, where the level is 0
    start = 0
    for row, (own, counts) in enumerate(counted):
        if not len(own):
            seed = int.from_bytes(hashlib.blake2b(texts[row].encode(), digest_size=8).digest(), "little")
            out[row] = mix(np.arange(samples, dtype=np.uint64) ^ np.uint64(seed)) >> np.uint64(48)
            continue
        index = at[start:start + len(own)]
        start += len(own)
        value = single[index]
        often = np.flatnonzero(counts > 1)
        scale = r[index[often]]
        level = np.floor(np.log(counts[often, None].astype(np.float32)) / scale + beta[index[often]])
        value[often] -= scale * level
        best = value.argmin(0)
        levels = np.zeros(samples, np.uint64)
        if len(often):
            where = np.searchsorted(often, best)
            hit = (where < len(often)) & (often[np.minimum(where, len(often) - 1)] == best)
            levels[hit] = level[where[hit], np.flatnonzero(hit)].astype(np.int64).astype(np.uint64)
        out[row] = mix(own[best] + levels * np.uint64(0x632BE59BD9B4E019)) >> np.uint64(48)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples: an estimate of the texts' generalized Jaccard similarity."""
    return float((a == b).mean())


def edited(text: str, following: str) -> str:
    """text with its second half replaced by the start of another text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def in_descending_order(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows (bucket, borrowed, id, text), each range of ids in one partition and sorted.

    The order is descending ids; rows with one id follow by their text's hash,
    null ids come last. The first row of each range is also sent to the range before it
    (that of the first range to the last), marked as borrowed and sorted last,
    so every row meets its successor. Ids alone are read to find the ranges, and
    texts are shuffled once.
    """
    rows = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"),
                            F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"))
    ids = rows.select("id")
    parts = max(1, ids.rdd.getNumPartitions())
    cuts = ids.agg(F.percentile_approx("id", [k / parts for k in range(1, parts + 1)], 20 * parts)).first()[0] or []
    cuts = sorted(set(cuts[:-1]), reverse=True)
    # The number of cuts above an id is its range. Cuts are kept in groups, so
    # that a row is compared with about twice the square root of their number.
    step = max(1, math.isqrt(len(cuts)))
    groups = [cuts[k:k + step] for k in range(0, len(cuts), step)] + [[]]

    def constant(value, kind: str):
        return F.from_json(F.lit(json.dumps(value)), kind)

    def above(array):
        return F.size(F.filter(array, lambda cut: cut > F.col("id")))

    whole = above(constant([g[-1] for g in groups[:-1]], "array<bigint>"))
    bucket = whole * step + above(F.get(constant(groups, "array<array<bigint>>"), whole))
    bucket = F.least(bucket, F.lit(len(cuts)))  # the last group of cuts may be shorter
    placed = F.when(F.col("id").isNull(), F.lit(len(cuts))).otherwise(bucket).cast("int")
    tops = {r["bucket"]: r["top"] for r in ids.groupBy(placed.alias("bucket")).agg(F.max("id").alias("top")).collect()}
    used = sorted(tops)
    before = {b: used[k - 1] for k, b in enumerate(used)}
    first = F.get(constant([tops.get(b) for b in range(len(cuts) + 1)], "array<bigint>"), F.col("own"))
    target = F.get(constant([before.get(b) for b in range(len(cuts) + 1)], "array<int>"), F.col("own"))
    kept = F.struct(F.col("own").alias("bucket"), F.lit(False).alias("borrowed"))
    lent = F.struct(target.alias("bucket"), F.lit(True).alias("borrowed"))
    return (rows.withColumn("own", placed)
            .withColumn("copy", F.explode(F.when(F.col("id").eqNullSafe(first), F.array(kept, lent))
                                          .otherwise(F.array(kept))))
            .select("copy.*", "id", "text")
            .repartitionById(len(cuts) + 1, F.col("bucket"))
            .sortWithinPartitions("bucket", "borrowed", F.desc_nulls_last("id"), F.xxhash64("text")))


def fingerprint_edits(documents: DataFrame, samples: int = SAMPLES, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    The edited version has its second half (rounded down) replaced by the start
    of the next document in descending order of ids; the first follows the last.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited (likeness of the two) and near_next (likeness to the next
    document's fingerprint), a row per input row. Null text counts as empty.
    """
    def compare(batches):
        waiting: list[tuple] = []  # rows of one range, the last without its successor
        for batch in slices(batches):
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting and waiting[-1][1]:  # a borrowed row ends its range
                    if row[0] == waiting[-1][0]:
                        continue
                    yield finish(waiting)
                    waiting = []
                waiting.append(row)
            if len(waiting) > SLICE_ROWS:
                yield finish(waiting)
                waiting = waiting[-1:]
        if len(waiting) > 1:
            yield finish(waiting)

    def finish(rows: list[tuple]) -> pa.RecordBatch:
        texts = [r[3] for r in rows]
        changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
        marks = fingerprints(texts + changed, samples)
        plain, other = marks[:len(texts)], marks[len(texts):]
        return pa.RecordBatch.from_arrays([
            pa.array([r[2] for r in rows[:-1]], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
            pa.array([m.astype(">u2").tobytes().hex() for m in plain[:-1]], pa.string()),
            pa.array([m.astype(">u2").tobytes().hex() for m in other], pa.string()),
            pa.array([likeness(a, b) for a, b in zip(plain, other)], pa.float64()),
            pa.array([likeness(a, b) for a, b in zip(plain, plain[1:])], pa.float64())],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return map_batches(in_descending_order(documents, id_column, text_column), compare,
                       "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                       "edited_fingerprint string, near_edited double, near_next double")
