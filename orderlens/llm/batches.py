"""Arrow batches cut into slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str, most_rows: int = 65_536) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``SLICE_BYTES`` of ``column``; one longer value is a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            end = min(max(int(np.searchsorted(ends, done + SLICE_BYTES, side="right")), start + 1), start + most_rows)
            yield batch.slice(start, end - start)
            start = end
