"""Reading text columns inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

SLICE_BYTES = 1 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Runs of rows whose texts fill about ``SLICE_BYTES``, with the texts as UTF-8 bytes (NULL: empty).

    A batch holds a fixed number of rows however long they are; cutting it keeps a task's memory
    near the size of its longest text.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        start, size = 0, 0
        for i, length in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
            size += length
            if size >= SLICE_BYTES or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), [t or b"" for t in texts.slice(start, i + 1 - start).to_pylist()]
                start, size = i + 1, 0


def row_numbers() -> Iterator[int]:
    """Numbers that no other task gives: the task's partition in the upper bits, then a count."""
    number = TaskContext.get().partitionId() << 33
    while True:
        yield number
        number += 1
