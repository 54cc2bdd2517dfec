"""SentencePiece encoding that keeps the source bytes of every piece.

The model's compiled character map is applied by longest prefix while the
source offset of each normalized byte is recorded. The normalized text is cut
where no piece can cross, the cuts are encoded by the library and remembered,
and each piece is projected back to the bytes of the original text.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tasks import Memo, map_batches, slices, texts_of

SPACE = "\u2581"  # stands for a space in pieces
_RUNS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 followed by its replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = blob[4 + size:]

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of text[at:], if any."""
        if not self.units:
            return None
        found, node = None, self._child(0, self.units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node = self._child(node, unit)
            if unit >> 8 & 1:
                found = (i + 1 - at, self.units[node] & 0x7FFFFFFF)
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]

    @staticmethod
    def _child(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << ((unit & 0x200) >> 6))


class PieceEncoder:
    """Encodes and decodes as the sentencepiece library does, with source spans.

    model: content of a .model file with byte fallback.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as messages

        spec = messages.ModelProto()
        spec.ParseFromString(model)
        if not spec.trainer_spec.byte_fallback or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must have byte fallback and white space before words")
        self.library = SentencePieceProcessor(model_proto=model)
        rules = spec.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        # Normalized bytes and spaces in each piece; a byte piece stands for its one byte.
        kind = messages.ModelProto.SentencePiece
        sizes = [0 if p.type == kind.CONTROL else 1 if p.type == kind.BYTE else len(p.piece.encode())
                 for p in spec.pieces]
        self.sizes = np.array(sizes)
        self.spaces = np.array([p.piece.count(SPACE) for p in spec.pieces])
        self.cuttable = not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in spec.pieces)
        # The same model for text that is normalized already.
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces = b"", False, False
        plain = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.encode_normalized = lambda t: np.array(plain.encode(t), "<u4").tobytes()
        self.word = Memo(lambda w: self.encode_normalized(SPACE + w))

    def normalize(self, text: str) -> tuple[str, list[int]]:
        """The normalized text, and for each of its byte boundaries the source byte offset."""
        source, out, offsets, at = text.encode(), bytearray(), [], 0

        def emit(part: bytes) -> None:
            out.extend(part)
            same = source.startswith(part, at)  # kept characters are aligned byte by byte
            offsets.extend(range(at, at + len(part)) if same else [at] * len(part))

        def step() -> tuple[int, bytes]:
            if mapped := self.map.longest_prefix(source, at):
                return mapped
            lead = source[at]
            n = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            return n, source[at:at + n]

        while self.squeeze and at < len(source):
            n, part = step()
            if part != b" ":
                break
            at += n
        if at == len(source):
            return "", [at]
        space = SPACE.encode()
        if self.prefix:
            emit(space)
        after_space = self.squeeze
        while at < len(source):
            n, part = step()
            if after_space:
                part = part.lstrip(b" ")
            if part:
                for i, piece in enumerate(part.split(b" ")):
                    emit(space * (i > 0) + piece)
                after_space = self.squeeze and part.endswith(b" ")
            at += n
        offsets.append(at)
        while self.squeeze and out.endswith(space):
            del out[-3:], offsets[-3:]
        return out.decode(), offsets

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, and where each piece ends in the text's UTF-8 bytes (it starts where the last ended)."""
        offsets = None
        if self.map.units or self.squeeze or SPACE in text:
            normal, offsets = self.normalize(text)
        else:  # every character maps to itself, so offsets follow from the spaces
            normal = SPACE * self.prefix * bool(text) + text.replace(" ", SPACE)
        ids = np.frombuffer(self._ids(normal), "<u4")
        if offsets is not None:
            return ids, np.array(offsets)[np.cumsum(self.sizes[ids])]
        return ids, np.cumsum(self.sizes[ids] - 2 * self.spaces[ids]) - self.prefix

    def _ids(self, normal: str) -> bytes:
        if not self.cuttable or not normal.startswith(SPACE):
            return self.encode_normalized(normal) if normal else b""
        if SPACE * 2 in normal or normal.endswith(SPACE):
            words = [w[1:] for w in _RUNS.findall(normal)]
        else:
            words = normal[1:].split(SPACE)
        return b"".join(map(self.word.__getitem__, words))


@cache
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder with its memory per worker process."""
    return PieceEncoder(model)


def encode_pieces(documents: DataFrame, model: bytes, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """doc_id, ids and ends: every piece of each text and the source byte at which it ends.

    Null text counts as empty and gives empty arrays. One row per input row;
    other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        encoder = piece_encoder(shared.value)
        for batch in slices(batches):
            found = [encoder.encode(t) for t in texts_of(batch, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([i.astype("i4") for i, _ in found], pa.list_(pa.int32())),
                 pa.array([e for _, e in found], pa.list_(pa.int64()))], ["doc_id", "ids", "ends"])

    rows = documents.select(F.col(f"`{id_column}`").cast("long"), F.col(f"`{text_column}`").cast("string"))
    return map_batches(rows, encode, "doc_id long, ids array<int>, ends array<long>")


def round_trip(documents: DataFrame, model: bytes, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Encode every text with an end id, decode it again, and return checksums of both.

    doc_id, n_tokens (with the end id), ids_sha256 (of the decimal ids joined by
    one space), decoded_sha256 and covered_bytes (source bytes that the pieces
    span). Null text counts as empty: the end id alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def check(batches):
        encoder = piece_encoder(shared.value)
        end = encoder.library.eos_id()
        for batch in slices(batches):
            rows = []
            for text in texts_of(batch, 1):
                ids, ends = encoder.encode(text)
                ids = [*ids.tolist(), end]
                rows.append((len(ids), digest(" ".join(map(str, ids))), digest(encoder.library.decode(ids)),
                             int(ends[-1]) if len(ends) else 0))
            n, hashes, decoded, covered = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(hashes), pa.array(decoded),
                 pa.array(covered, pa.int64())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"])

    rows = documents.select(F.col(f"`{id_column}`").cast("long"), F.col(f"`{text_column}`").cast("string"))
    return map_batches(rows, check,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")
