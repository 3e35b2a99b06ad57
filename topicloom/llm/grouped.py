"""Groups of rows in Arrow batches that are sorted by their keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Tables of whole groups and where each begins and ends.

    Rows are sorted by their first ``keys`` columns (numbers without nulls). A group
    that a batch ends in waits for the next one.
    """
    rest = None
    for batch in _and_end(batches):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
        if rest is None or not rest.num_rows:
            continue
        changes = np.zeros(rest.num_rows - 1, dtype=bool)
        for i in range(keys):
            changes |= np.diff(rest.column(i).to_numpy()) != 0
        ends = np.flatnonzero(changes) + 1
        if batch is None:
            ends = np.append(ends, rest.num_rows)
        if len(ends):
            yield rest.slice(0, ends[-1]).combine_chunks(), np.concatenate([[0], ends[:-1]]).astype(np.int64), ends
            rest = rest.slice(ends[-1])


def _and_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None
