"""Language identification with one character model per language.

The models are interpolated Kneser-Ney n-gram models over the letters of
words. Their probabilities lie in sorted arrays of n-gram hashes, with a column
per language. A text gets the language with the lowest cross-entropy per
letter, and is rejected if that is far above what the language's own texts have.
"""

from __future__ import annotations

import uuid
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tasks import map_batches, sized_slices, worker_memory
from .words import mix

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
# Each character of a new word takes several rows of numbers while the word is scored.
WORDS_AT_ONCE = 4096
_START, _END = 2, 3
_BASE = np.array([0x9E3779B97F4A7C15], np.uint64)


def letters(word: str) -> str:
    """A word in lower case without signs and digits."""
    return "".join(filter(str.isalpha, word.lower()))


def _padded(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character codes of all words, positions of the predicted ones, and how many each word has.

    A word is padded with start marks and closed by an end mark, which is predicted too.
    """
    pad = chr(_START) * (ORDER - 1)
    text = "".join(f"{pad}{w}{chr(_END)}" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(w) + 1 for w in words])
    starts = np.cumsum(lengths + ORDER - 1) - lengths
    return codes, np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum()), lengths


def _grams(codes: np.ndarray, at: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the n characters that end at each position, for n = 0 .. longest."""
    out, value, power = [np.zeros(len(at), np.uint64)], np.zeros(len(at), np.uint64), _BASE
    for n in range(longest):
        value = value + mix(codes[at - n] + np.uint64(1)) * power
        power = power * _BASE
        out.append(mix(value + np.uint64(n + 1)))
    return out


@dataclass
class LanguageModels:
    """Discounted probabilities and back-off weights by n-gram hash, a column per language."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]     # for n = 1 .. ORDER: sorted hashes, probabilities
    backoffs: list[tuple[np.ndarray, np.ndarray]]  # for n = 1 .. ORDER: sorted context hashes, weights
    floor: float                                   # probability of a character that no text had
    typical: np.ndarray | None = None              # by language: mean cross-entropy of its texts,
    spread: np.ndarray | None = None               # their standard deviation,
    noise: np.ndarray | None = None                # and the deviation of a single letter

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Natural logarithms of the words' probabilities, a row per word and a column per language."""
        codes, at, lengths = _padded(words)
        grams, contexts = _grams(codes, at, ORDER), _grams(codes, at - 1, ORDER - 1)
        p = np.full((len(grams[0]), len(self.languages)), self.floor)
        for n in range(1, ORDER + 1):
            p *= _lookup(*self.backoffs[n - 1], contexts[n - 1], 1.0)
            p += _lookup(*self.grams[n - 1], grams[n], 0.0)
        return np.add.reduceat(np.log(p), np.cumsum(lengths) - lengths, axis=0)


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], missing)


def _estimate(words: Counter) -> tuple[list, list]:
    """One language's n-gram probabilities and back-off weights, as (hashes, values) by order."""
    types = list(words)
    codes, at, lengths = _padded(types)
    found, contexts = _grams(codes, at, ORDER), _grams(codes, at - 1, ORDER - 1)
    counts = np.repeat([words[w] for w in types], lengths).astype(float)
    grams, backoffs = [], []
    at = np.arange(len(counts))
    for n in range(ORDER, 0, -1):
        keys, first, inverse = np.unique(found[n][at], return_index=True, return_inverse=True)
        total = np.bincount(inverse, counts)  # below the highest order: how many characters came before it
        at = at[first]
        parents, of = np.unique(contexts[n - 1][at], return_inverse=True)
        mass = np.bincount(of, total)
        grams.append((keys, np.maximum(total - DISCOUNT, 0) / mass[of]))
        backoffs.append((parents, np.bincount(of, np.minimum(total, DISCOUNT)) / mass))
        counts = np.ones(len(at))
    return grams[::-1], backoffs[::-1]


def _columns(tables: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    """The languages' tables as one, with a column for each."""
    keys = np.unique(np.concatenate([k for k, _ in tables]))
    values = np.full((len(keys), len(tables)), missing)
    for column, (own, value) in enumerate(tables):
        values[np.searchsorted(keys, own), column] = value
    return keys, values


def _totals(text: str, rows: dict[str, int], table: np.ndarray) -> tuple[np.ndarray, int]:
    """A text's log-probability by language and its number of predicted characters."""
    at = np.fromiter(map(rows.__getitem__, text.split()), np.int64)
    total = table[at].sum(0)
    return total[:-1], int(total[-1])


class Scorer:
    """Scores texts by the words that it has met; words are scored once and remembered up to a limit."""

    def __init__(self, models: LanguageModels, limit: int = 300_000):
        self.models, self.limit = models, limit
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1 << 12, len(models.languages) + 1))

    def __call__(self, texts: list[str]) -> list[tuple[np.ndarray, int]]:
        if len(self.rows) > self.limit:
            self.rows = {}
        new = [w for w in dict.fromkeys(w for t in texts for w in t.split()) if w not in self.rows]
        if new:
            known = len(self.rows)
            while len(self.table) < known + len(new):
                self.table = np.concatenate((self.table, np.zeros_like(self.table)))
            added = self.table[known:known + len(new)]
            added[:] = 0
            plain = [letters(w) for w in new]
            full = [k for k, w in enumerate(plain) if w]
            for start in range(0, len(full), WORDS_AT_ONCE):
                part = full[start:start + WORDS_AT_ONCE]
                added[part, :-1] = self.models.log_probabilities([plain[k] for k in part])
                added[part, -1] = [len(plain[k]) + 1 for k in part]
            self.rows.update(zip(new, range(known, known + len(new))))
        return [_totals(t, self.rows, self.table) for t in texts]


def train(labelled: DataFrame, per_language: int = 400, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "lang") -> LanguageModels | None:
    """Fit models on a sample of at most per_language texts for each non-null label.

    The sample is the texts with the smallest hashes of their ids. One in five
    is kept back to learn what cross-entropy a language's own texts have. None if no
    labelled text has a letter.
    """
    rows = labelled.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"),
                           F.col(f"`{label_column}`").alias("label")).where("label IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = (rows.select("id", "label").withColumn("turn", F.row_number().over(order))
              .where(F.col("turn") <= per_language).drop("label"))
    sample = (rows.join(F.broadcast(chosen), "id").select("label", "turn", "text")
              .orderBy("label", "turn", F.xxhash64("text")).toArrow())
    columns = [sample.column(n).to_pylist() for n in ("label", "turn", "text")]
    words: dict[str, Counter] = {}
    kept = []
    for label, turn, text in zip(*columns):
        if turn % 5 == 0 and label in words:
            kept.append((label, text))
        else:
            own = words.setdefault(label, Counter())
            own.update(filter(None, map(letters, text.split())))
    words = {label: w for label, w in words.items() if w}
    if not words:
        return None
    languages = sorted(words)
    tables = [_estimate(words[label]) for label in languages]
    characters = len({c for w in words.values() for t in w for c in t}) + 1
    models = LanguageModels(languages,
                            [_columns([t[0][n] for t in tables], 0.0) for n in range(ORDER)],
                            [_columns([t[1][n] for t in tables], 1.0) for n in range(ORDER)],
                            1.0 / (10 * characters))
    _calibrate(models, [(label, t) for label, t in kept if label in words])
    return models


def _calibrate(models: LanguageModels, kept: list[tuple[str, str]]) -> None:
    """Set what cross-entropy the languages' own texts have, from texts kept back; 2 +- 0.5 nats where none is."""
    found: dict[str, list] = {label: [] for label in models.languages}
    score = Scorer(models)
    for (label, _), (total, n) in zip(kept, score([t for _, t in kept])):
        if n:
            found[label].append((-total[models.languages.index(label)] / n, n))
    typical, spread, noise = [], [], []
    for label in models.languages:
        own = np.array(found[label] or [(2.0, 100.0)])
        mean = np.average(own[:, 0], weights=own[:, 1])
        # A text's deviation has a part of its own and one that shrinks with its length.
        noise.append(max(1.0, float(np.sqrt(np.mean((own[:, 0] - mean) ** 2 * own[:, 1])))))
        typical.append(mean)
        spread.append(max(0.1, float(np.std(own[:, 0]))) if len(own) > 1 else 0.5)
    models.typical, models.spread, models.noise = map(np.array, (typical, spread, noise))


def identify(documents: DataFrame, models: LanguageModels | None, deviations: float = 8.0, text_column: str = "text",
             prefix: str = "lang_") -> DataFrame:
    """The same rows with <prefix>pred, <prefix>score and <prefix>rejected.

    pred is the language with the lowest cross-entropy, or ``und`` for null
    texts and texts without a letter. score is its probability among the
    learned languages, 0 for ``und``. A text is rejected if it is ``und`` or its
    cross-entropy lies more than ``deviations`` standard deviations above that
    of the language's own texts; short texts have a wider range. Whole texts
    count. Without models, every text is ``und``. The new names must not be columns
    of documents.
    """
    names = [f"{prefix}{n}" for n in ("pred", "score", "rejected")]
    if clash := set(names) & set(documents.columns):
        raise ValueError(f"documents has columns {sorted(clash)}")
    if models is None:
        return documents.withColumns(dict(zip(names, (F.lit(UNKNOWN), F.lit(0.0), F.lit(True)))))
    at, run = documents.columns.index(text_column), uuid.uuid4().hex
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def predict(batches):
        known = shared.value
        scorer = worker_memory(run, lambda: Scorer(known))
        for batch in sized_slices(batches, at):
            rows = []
            for total, n in scorer([t or "" for t in batch.column(at).to_pylist()]):
                if not n:
                    rows.append((UNKNOWN, 0.0, True))
                    continue
                best = int(total.argmax())
                limit = known.typical[best] + deviations * np.hypot(known.spread[best], known.noise[best] / np.sqrt(n))
                rows.append((known.languages[best], float(1 / np.exp(total - total[best]).sum()),
                             bool(-total[best] / n > limit)))
            found = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, t) for c, t in zip(found, (pa.string(), pa.float64(), pa.bool_())))],
                [*batch.schema.names, *names])

    added = [T.StructField(n, t) for n, t in zip(names, (T.StringType(), T.DoubleType(), T.BooleanType()))]
    return map_batches(documents, predict, T.StructType([*documents.schema.fields, *added]))
