"""Memory of Python workers that go on to other tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system. Otherwise Arrow and the C library keep what
    large batches took, and workers that Spark uses again add that up from stage to stage."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim is not None:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts and new words are held at once."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)
