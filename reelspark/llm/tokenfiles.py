"""Token files: all documents' ids in ``doc_id`` order, entropy-coded, decodable in parallel.

A file holds stripes. A stripe is, in this order: a header of five little-endian 32-bit integers
(magic, version, symbols, blocks, bytes of the document list), the symbols and their frequencies,
for each block its ids, bytes and CRC-32 (the checkpoints from which any block can be decoded by
itself), the document list as an Arrow stream (``doc_id``, ``n_tokens``), then the blocks. The
index, a table with one row per stripe, says where each begins and how many ids precede it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.rans import FrequencyTable, checksum, decode_block, encode_block
from reelspark.llm.sharedfiles import create, in_reading_order, read_ranges
from reelspark.llm.tokens import tokenizer_path, word_tokenizer
from reelspark.session import TableStore, run_folder
from reelspark.sources.tables import read_table

MAGIC, VERSION = 0x464B4F54, 1
STRIPE_IDS = 1 << 22
BLOCK_IDS = 1 << 19


def stripe_bytes(documents: pa.RecordBatch, ids: np.ndarray) -> bytes:
    table = FrequencyTable.of(ids)
    blocks = [ids[i:i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
    coded = [encode_block(b, table) for b in blocks]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema) as stream:
        stream.write_batch(documents)
    listing = sink.getvalue().to_pybytes()
    header = np.array([MAGIC, VERSION, len(table.symbols), len(blocks), len(listing)], dtype="<u4")
    checkpoints = np.array([(len(b), len(c), checksum(b)) for b, c in zip(blocks, coded)], dtype="<u4")
    return b"".join([header.tobytes(), table.symbols.tobytes(), table.frequencies.tobytes(), checkpoints.tobytes(),
                     listing, *coded])


def read_stripe(data: bytes) -> tuple[pa.Table, Iterator[np.ndarray]]:
    """The document list of a stripe and its blocks' ids, each checked against its checksum."""
    magic, version, symbols, blocks, listing = np.frombuffer(data, "<u4", 5).tolist()
    if (magic, version) != (MAGIC, VERSION):
        raise ValueError("not a stripe of a token file")
    numbers = np.frombuffer(data, "<u4", 2 * symbols + 3 * blocks, offset=20)
    table = FrequencyTable(numbers[:symbols], numbers[symbols:2 * symbols])
    begin = 20 + numbers.nbytes
    documents = pa.ipc.open_stream(data[begin:begin + listing]).read_all()

    def ids(at: int) -> Iterator[np.ndarray]:
        for count, length, crc in numbers[2 * symbols:].reshape(-1, 3).tolist():
            block = decode_block(data[at:at + length], count, table)
            if checksum(block) != crc:
                raise ValueError("a block of a token file is damaged")
            yield block
            at += length
    return documents, ids(begin + listing)


def write_token_files(docs: DataFrame, folder: str, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of ``docs`` below ``folder`` and return the index: ``part``, ``address``,
    ``offset``, ``bytes``, ``documents``, ``ids``, ``start`` (ids before the stripe).

    Documents are sorted by ``doc_id``, null first; repeated ids keep all their rows. A null or empty
    text is its end id alone. An empty table gives an empty index. Other columns are not read.
    """
    path = tokenizer_path(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(path).encode
        address = stream = None
        names, held, size, rows = [], [], 0, []

        def flush() -> None:
            nonlocal names, held, size
            documents = pa.RecordBatch.from_arrays(
                [pa.array(names, kind), pa.array([len(x) // 4 for x in held], pa.int64())], ["doc_id", "n_tokens"])
            offset = stream.tell()
            stream.write(stripe_bytes(documents, np.frombuffer(b"".join(held), "<u4")))
            rows.append((TaskContext.get().partitionId(), address, offset, stream.tell() - offset, len(names), size))
            names, held, size = [], [], 0

        for batch in batches:
            kind = batch.column(0).type
            for name, data in zip(batch.column(0).to_pylist(), encode(batch.column(1), end_id)):
                if stream is None:
                    address, stream = create(folder, ".tokens")
                names.append(name)
                held.append(data)
                size += len(data) // 4
                if size >= STRIPE_IDS:
                    flush()
        if names:
            flush()
        if stream is not None:
            stream.close()
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], ["part", "address", "offset", "bytes", "documents", "ids"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = TableStore(docs.sparkSession, folder).write("index", ordered.mapInArrow(
        write, "part long, address string, offset long, bytes long, documents long, ids long"))
    before = Window.orderBy("part", "offset").rowsBetween(Window.unboundedPreceding, -1)
    return index.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(index: DataFrame, id_type: str = "long") -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit) of
    every document in the stripes of ``index``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            ranges = ((r["address"], r["offset"], r["bytes"]) for r in rows)
            for row, data in zip(rows, read_ranges(ranges)):
                documents, blocks = read_stripe(data)
                ends = np.cumsum(documents["n_tokens"].to_numpy())
                ids = np.concatenate(list(blocks)).astype("<u4")
                starts = ends - documents["n_tokens"].to_numpy()
                offsets = pa.array(np.append(0, 4 * ends), pa.int32())
                values = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [documents["doc_id"].combine_chunks(), pa.array(starts + row["start"]), values],
                    ["doc_id", "start", "ids"])

    stripes = index.select("address", "offset", "bytes", "start")
    return in_reading_order(stripes, "bytes").mapInArrow(read, f"doc_id {id_type}, start long, ids binary")


def documents_from_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and digest every document's ids."""
    docs = read_table(spark, data_dir, "documents")
    index = write_token_files(docs, run_folder(spark, "token-files"))
    return read_token_files(index, docs.schema["doc_id"].dataType.simpleString()).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
