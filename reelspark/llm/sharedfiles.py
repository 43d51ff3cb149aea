"""Files of their own formats in the shared folder, written and read inside tasks.

A task writes under a name of its own and reports what it wrote as rows. Only files that these rows
name are ever read, so what a lost or repeated task leaves behind does no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_GAP = 64 * 1024
MAX_READ = 8 * 1024 * 1024
TASK_BYTES = 8 * 1024 * 1024


def create(folder: str, suffix: str):
    """A new file in ``folder`` for this task: its address and an open stream."""
    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def in_reading_order(ranges: DataFrame, length: str) -> DataFrame:
    """``ranges`` sorted by ``address`` and ``offset``, dealt to tasks by the bytes they have to read. Left to
    itself Spark would go by the size of these few rows and put them all into one task."""
    size = ranges.agg(F.sum(length)).first()[0] or 0
    return (ranges.repartitionByRange(max(1, -(-size // TASK_BYTES)), "address", "offset")
            .sortWithinPartitions("address", "offset"))


def read_ranges(ranges: Iterator[tuple[str, int, int]]) -> Iterator[bytes]:
    """The bytes of each ``(address, offset, length)``, given in order of address and offset.

    Neighbouring ranges are fetched in one read of up to ``MAX_READ`` bytes.
    """
    def fetch(group: list[tuple[int, int]]) -> Iterator[bytes]:
        start = group[0][0]
        data = memoryview(file.read_at(group[-1][0] + group[-1][1] - start, start))
        for offset, length in group:
            yield bytes(data[offset - start:offset - start + length])

    file, address, group = None, None, []
    for where, offset, length in ranges:
        near = group and where == address and 0 <= offset - sum(group[-1]) <= MAX_GAP
        if group and not (near and offset + length - group[0][0] <= MAX_READ):
            yield from fetch(group)
            group = []
        if where != address:
            system, path = fs.FileSystem.from_uri(where)
            file, address = system.open_input_file(path), where
        group.append((offset, length))
    if group:
        yield from fetch(group)
