"""Arrow batches cut to a bounded number of characters."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 256


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``rows``, so that what a step makes of
    a slice stays small however many rows a batch holds."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
