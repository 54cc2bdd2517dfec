"""Words and word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from .tasks import Memo, worker_memory

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _hash_word(word: str) -> int:
    """Hash of a word in lower case without the signs around it; 0 if nothing is left."""
    word = word.lower()
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while start < end and not word[end - 1].isalnum():
        end -= 1
    return xxhash.xxh3_64_intdigest(word[start:end]) or 1 if start < end else 0


def _new_memory() -> Memo:
    return Memo(_hash_word, limit=400_000)


def word_hashes(text: str) -> np.ndarray:
    """A hash per word of the text; words are parted by white space."""
    parts = text.split()
    found = np.fromiter(map(worker_memory("words", _new_memory).__getitem__, parts), np.uint64, len(parts))
    return found[found != 0] if len(found) else found


# The last bits of a sized hash: the number of the word's letters, 31 at most.
LETTERS = np.uint64(31)


def _size_word(word: str) -> int:
    return _hash_word(word) & ~31 | min(31, max(1, sum(map(str.isalnum, word)))) if _hash_word(word) else 0


def sized_hashes(text: str) -> np.ndarray:
    """As word_hashes, with the number of each word's letters in the last bits."""
    parts = text.split()
    memory = worker_memory("sized words", lambda: Memo(_size_word, limit=400_000))
    found = np.fromiter(map(memory.__getitem__, parts), np.uint64, len(parts))
    return found[found != 0] if len(found) else found


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; a shorter text is one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = out * _STEP + words[k:len(words) - width + 1 + k]
    return mix(out)
