"""Pack tokenised documents into training sequences with little padding.

Each task packs its documents online. An array counts the open sequences at every fill level, and a
document goes to the level that leaves the sum of the squared counts lowest. That keeps no level
crowded, so for almost any mix of lengths a fitting gap exists when a document comes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.tokens import tokenizer_path, word_tokenizer
from reelspark.sources.tables import read_table

OUTPUT_BYTES = 8_000_000
Piece = tuple[object, int, int, bytes]  # document id, ids before the piece, ids of the document, ids


class OpenSequences:
    """The partially filled sequences of one task."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, dtype=np.int64)  # at each fill level; none for empty and full
        self.at_level: dict[int, list[list[Piece]]] = {}

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put ``piece`` into the best level; returns the sequence if that fills it."""
        length = len(piece[3]) // 4
        after = self.count[length:]
        change = 2 * (after - self.count[:len(after)] + 1)
        change[-1] -= 1  # a full sequence leaves the array
        possible = np.flatnonzero(self.count[:len(after)])
        level = int(possible[-1 - np.argmin(change[possible][::-1])]) if len(possible) else 0
        if level and change[level] > 2 * self.count[length] + 1:
            level = 0  # opening a new sequence is better
        sequence = self.at_level[level].pop() if level else []
        self.count[level] -= level > 0
        sequence.append(piece)
        if level + length == self.size:
            return sequence
        self.count[level + length] += 1
        self.at_level.setdefault(level + length, []).append(sequence)
        return None

    def rest(self) -> list[Piece]:
        """The pieces of all open sequences, the fullest first."""
        return [p for level in sorted(self.at_level, reverse=True) for s in self.at_level[level] for p in s]


def cut(piece: Piece, ids: int) -> tuple[Piece, Piece]:
    doc, start, total, data = piece
    return (doc, start, total, data[:4 * ids]), (doc, start + ids, total, data[4 * ids:])


def refill(pieces: list[Piece], size: int) -> Iterator[list[Piece]]:
    """Lay ``pieces`` end to end and cut full sequences; the remainder is cut at powers of two,
    which need no padding."""
    left = sum(len(p[3]) // 4 for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = size if left >= size else 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            piece = pieces.pop()
            if len(piece[3]) // 4 > room:
                piece, tail = cut(piece, room)
                pieces.append(tail)
            sequence.append(piece)
            room -= len(piece[3]) // 4
        yield sequence


def sequences(documents: Iterator[tuple[object, bytes]], size: int) -> Iterator[list[Piece]]:
    open_ones = OpenSequences(size)
    for doc, data in documents:
        piece = (doc, 0, len(data) // 4, data)
        while len(piece[3]) // 4 >= size:
            full, piece = cut(piece, size)
            yield [full]
        if piece[3]:
            filled = open_ones.place(piece)
            if filled:
                yield filled
    yield from refill(open_ones.rest(), size)


def pack_documents(docs: DataFrame, size: int = 4096, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (ids of the document before it),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian 32-bit).

    Documents of ``size`` ids and more are cut; others only when a task lays its last open sequences
    end to end. Every id lies in exactly one piece. A null or empty text is its end id alone. Repeated
    rows and null ids are packed like others. Other columns are not read. Each task packs what it
    reads, in the order it reads it, so nothing is shuffled.
    """
    path = tokenizer_path(tokenizer)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(path).encode
        first = TaskContext.get().partitionId() << 40
        kind = None

        def documents() -> Iterator[tuple[object, bytes]]:
            nonlocal kind
            for batch in batches:
                kind = batch.column(0).type
                yield from zip(batch.column(0).to_pylist(), encode(batch.column(1), end_id))

        def table(rows: list[tuple]) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "doc_tokens", "ids", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        rows, held = [], 0
        for number, sequence in enumerate(sequences(documents(), size)):
            offset = 0
            for piece in sequence:
                rows.append((*piece, first + number, offset))
                offset += len(piece[3]) // 4
            held += 4 * offset
            if held > OUTPUT_BYTES:
                yield table(rows)
                rows, held = [], 0
        if rows:
            yield table(rows)

    return docs.select("doc_id", "text").mapInArrow(pack, (
        f"doc_id {id_type}, start long, doc_tokens long, ids binary, sequence_id long, offset long"))


def digest_of_pieces(pieces: DataFrame) -> DataFrame:
    """The packed pieces with length and checksum in place of the ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    return digest_of_pieces(pack_documents(read_table(spark, data_dir, "documents")))
