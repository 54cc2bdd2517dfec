"""Token ids of whole texts with a byte-level BPE tokenizer file.

The tokenizer splits a text before it merges, and a single space between two
other characters always starts a new part. A text can therefore be cut at
those spaces, and each part ("chunk") encoded once and remembered. The ids are
those of the ``tokenizers`` library for the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np

from .tasks import Memo, worker_memory

# How byte-level tokenizers part a text before they merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space inside or at the end of a run of white space belongs to that run.
_IN_RUN = re.compile(r"\s (?:\s|\Z)")
_FREE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class ByteTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids.

    definition is the content of a ``tokenizers`` JSON file. Files that are not
    plain byte-level BPE are supported too; their texts are encoded in one go.
    """

    def __init__(self, definition: str, limit: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        self.cuttable = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not spec.get("normalizer"))
        self.specials = [t["content"] for t in spec.get("added_tokens", [])]
        merge = _ranked_merges(spec["model"]) if self.cuttable else self.encode
        signs = {c: self.encode(c) for c in ",.;:!?"}

        def encode_chunk(chunk: str) -> bytes:
            # A sign after a letter is a part of its own, so the word before it may be known.
            if self.cuttable and chunk[-1:] in signs and chunk[-2:-1].isalpha():
                return self.after_space[chunk[:-1]] + signs[chunk[-1]]
            return merge(" " + chunk)

        self.after_space = Memo(encode_chunk, limit)

    def encode(self, text: str) -> bytes:
        """Ids of a text by the library itself."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def chunks(self, text: str) -> list[str] | None:
        """The text cut at free spaces (the spaces left out), or None where it can't be cut."""
        if not self.cuttable or any(s in text for s in self.specials):
            return None
        return _FREE_SPACE.split(text) if _IN_RUN.search(text) else text.split(" ")

    def ids(self, text: str) -> bytes:
        parts = self.chunks(text)
        if parts is None:
            return self.encode(text)
        return self.encode(parts[0]) + b"".join(map(self.after_space.__getitem__, parts[1:]))


def _ranked_merges(model: dict) -> Callable[[str], bytes]:
    """The same merges by ranks of byte strings, which takes a third of the time on short chunks.

    The bytes come first and merged tokens follow in the order of their merges.
    """
    import tiktoken

    # Printable bytes stand for themselves in the file; the others, in order, for what follows 255.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    names = list(byte_of)
    for merge in model["merges"]:
        names.append("".join(merge.split(" ") if isinstance(merge, str) else merge))
    names = list(dict.fromkeys(names))
    ranks = {bytes(byte_of[c] for c in name): rank for rank, name in enumerate(names)}
    core = tiktoken.Encoding("merges", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})._core_bpe
    ids = [model["vocab"][name] for name in names]
    if ids == list(range(len(ids))):
        return lambda text: np.array(core.encode_ordinary(text), "<u4").tobytes()
    return lambda text: np.array([ids[rank] for rank in core.encode_ordinary(text)], "<u4").tobytes()


def byte_tokenizer(definition: str) -> ByteTokenizer:
    """One tokenizer with its memory per worker process."""
    return worker_memory(f"tokenizer {hash(definition)}", lambda: ByteTokenizer(definition))


def read_definition(path: str) -> str:
    """The tokenizer file's content, read where the job starts, so that tasks need no such file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
