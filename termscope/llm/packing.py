"""Pack documents into token sequences of a fixed size with little padding.

Each partition is read once. A fixed number of windows stays open; a piece
goes to the window it fits most tightly. When none fits, the fullest window is
completed with the front of the piece and emitted. What is left at the end of
the partitions (less than one sequence each) is merged in groups until one
unfinished sequence remains in the whole corpus, the only one with padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .byte_tokens import byte_tokenizer
from .tasks import map_batches, share_package, texts_of

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
# Unfinished pieces keep their ids until they are placed for good.
_OPEN = PIECES + ", ids binary"
_ARROW = pa.schema([*((n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32",
                                                "doc_tokens", "sequence_id", "offset")),
                    ("ids", pa.binary())])
MERGE_WINDOWS = 256


class Packer:
    """Bounded-space best-fit packing of pieces (doc_id, start, doc_tokens, ids)."""

    def __init__(self, size: int, windows: int, sequence_ids: Iterator[int]):
        self.size, self.windows, self.sequence_ids = size, windows, sequence_ids
        self.open: list[tuple[int, list]] = []  # (free tokens, pieces)
        self.done: list[tuple] = []

    def add(self, doc_id, start: int, total: int, ids: bytes) -> None:
        while ids:
            n = len(ids) // 4
            fits = [k for k, (free, _) in enumerate(self.open) if free >= n]
            if fits:
                self._put(min(fits, key=lambda k: self.open[k][0]), doc_id, start, total, ids)
                return
            if n >= self.size or len(self.open) < self.windows:
                self.open.append((self.size, []))
                k = len(self.open) - 1
            else:
                k = min(range(len(self.open)), key=lambda k: self.open[k][0])
            part = min(n, self.open[k][0])
            self._put(k, doc_id, start, total, ids[:4 * part])
            start, ids = start + part, ids[4 * part:]

    def _put(self, k: int, doc_id, start, total, ids) -> None:
        free, pieces = self.open[k]
        pieces.append((doc_id, start, total, ids))
        free -= len(ids) // 4
        self.open[k] = (free, pieces)
        if not free:
            self.close(k)

    def close(self, k: int, keep_ids: bool = False) -> None:
        _, pieces = self.open.pop(k)
        sequence, offset = next(self.sequence_ids), 0
        for doc_id, start, total, ids in pieces:
            n = len(ids) // 4
            self.done.append((doc_id, start, n, zlib.crc32(ids), total, sequence, offset,
                              ids if keep_ids else None))
            offset += n

    def merge(self) -> None:
        """Join the open windows so that at most one stays unfinished."""
        left, self.open, self.windows = self.open, [], 1
        for _, pieces in sorted(left, key=lambda w: w[0]):
            for piece in pieces:
                self.add(piece[0], piece[1], piece[2], piece[3])

    def take(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        columns = zip(*rows) if rows else [[]] * len(_ARROW)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _ARROW.types)],
                                          schema=_ARROW)


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 2048, windows: int = 32,
                   end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    tokenizer: content of a ``tokenizers`` JSON file. A document is its ids
    followed by end_id; null text counts as empty, so it is end_id alone. One
    row per piece: doc_id, start (the document's ids before it), length,
    ids_crc32 (checksum of its little-endian unsigned 32-bit ids), doc_tokens,
    sequence_id and offset in that sequence. Every id lies in one piece.
    Repeated documents and ids are packed as often as they occur; other columns
    are ignored; an empty table gives no rows.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        encoder = byte_tokenizer(tokenizer)
        first = TaskContext.get().partitionId() << 32
        packer = Packer(size, windows, iter(range(first, first + (1 << 32))))
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch, 1)):
                ids = encoder.ids(text) + end
                packer.add(doc_id, 0, len(ids) // 4, ids)
            yield packer.take()
        packer.merge()
        for _ in packer.open[:]:
            packer.close(0, keep_ids=True)
        yield packer.take()

    def merge(table):
        rows = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        columns = [rows.column(n).to_pylist() for n in ("doc_id", "start", "doc_tokens", "ids")]
        packer = Packer(size, 1, iter(sorted(set(rows.column("sequence_id").to_pylist()))))
        for piece in zip(*columns):
            packer.add(*piece)
        for _ in packer.open[:]:
            packer.close(0, keep_ids=True)
        return pa.Table.from_batches([packer.take()])

    rows = documents.select(F.col(f"`{id_column}`").cast("long"), F.col(f"`{text_column}`").cast("string"))
    placed = map_batches(rows, pack, _OPEN).checkpoint()
    share_package(spark)
    finished, width = [placed.where("ids IS NULL")], 1
    left = placed.where("ids IS NOT NULL")
    partitions = placed.select((F.max(F.shiftright("sequence_id", 32)) + 1).alias("n")).first()["n"] or 1
    while width < partitions:
        width *= MERGE_WINDOWS
        group = F.floor(F.shiftright("sequence_id", 32) / width)
        merged = left.groupBy(group).applyInArrow(merge, _OPEN).checkpoint()
        finished.append(merged.where("ids IS NULL"))
        left = merged.where("ids IS NOT NULL")
    out = left
    for part in finished:
        out = out.unionByName(part)
    return out.drop("ids")
