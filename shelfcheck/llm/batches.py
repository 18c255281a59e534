"""Arrow helpers for tasks that read texts: bounded slices and gathering of ragged pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task works on at a time (a single longer text makes a slice of its own).
SLICE_BYTES = 4_000_000


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The rows of all batches in slices of bounded text size, each with its texts (null as empty)."""
    for batch in batches:
        texts = pc.fill_null(batch[column], "")
        size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, done + most, side="right")))
            yield batch.slice(start, end - start), texts.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()  # workers live on after a task, beside the next stage's needs


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text starts (and the last one ends)."""
    texts = pa.concat_arrays([texts]) if texts.offset == 0 else pa.array(texts.to_pylist(), texts.type)
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)[: len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8)[: offsets[-1]] if data else np.zeros(0, np.uint8), offsets


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces values[starts[i] : starts[i] + lengths[i]], one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
