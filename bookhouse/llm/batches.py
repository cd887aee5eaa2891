"""Working on Arrow batches inside tasks, a bounded amount at a time."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

# Partial sums travel in slices of this many values, so that many tasks share adding them up.
_VALUES_PER_SLICE = 4096


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a run of items into slices whose ``sizes`` sum to ``limit`` at most, or of one item."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        fitting = np.searchsorted(
            ends, ends[start] - sizes[start] + limit, side="right"
        )
        stop = max(start + 1, int(fitting))
        yield slice(start, stop)
        start = stop


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Count from 0 within consecutive runs of the given ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def coalesce_batches(batches: Batches, n_rows: int, n_bytes: int) -> Batches:
    """Join consecutive batches until they reach ``n_rows`` or ``n_bytes``."""
    pending, rows_held, bytes_held = [], 0, 0
    for batch in filter(len, batches):
        pending.append(batch)
        rows_held = rows_held + len(batch)
        bytes_held = bytes_held + batch.nbytes
        if rows_held >= n_rows or bytes_held >= n_bytes:
            yield pa.concat_batches(pending)
            pending, rows_held, bytes_held = [], 0, 0
    if pending:
        yield pa.concat_batches(pending)


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Where each run of equal non-null ``keys`` starts, and after those the batch's length."""
    changes = [
        np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
    ]
    return np.flatnonzero(np.concatenate([[True], np.any(changes, axis=0), [True]]))


def align_batches_to_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Re-cut batches that are sorted by ``keys`` so that none ends in the middle of a group."""
    pending = []
    for batch in filter(len, batches):
        last_start = group_bounds(batch, keys)[-2]
        if last_start:
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending = []
        elif pending and pending[-1].select(keys)[:1] != batch.select(keys)[:1]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """One batch for each group of sorted rows. The caller must have bounded the groups' size."""
    for batch in align_batches_to_groups(batches, keys):
        for start, stop in pairwise(group_bounds(batch, keys)):
            yield batch[start:stop]


def sum_partition_arrays(
    rows: DataFrame, partial_sum: Callable[[Batches], np.ndarray], shape: Sequence[int]
) -> np.ndarray:
    """Add up on the executors the arrays of ``shape`` that each partition gives."""

    def slice_up(batches: Batches) -> Batches:
        values = partial_sum(batches).ravel()
        starts = range(0, len(values), _VALUES_PER_SLICE)
        yield _serialise_slices(
            {start: values[start : start + _VALUES_PER_SLICE] for start in starts}
        )

    def add_up(batches: Batches) -> Batches:
        sums = {}
        for start, values in (
            row for batch in batches for row in _deserialise_slices(batch)
        ):
            sums[start] = sums.get(start, 0) + values.astype(np.float64)
        if sums:
            yield _serialise_slices(sums)

    schema = "start bigint, dtype string, values binary"
    slices = (
        rows.mapInArrow(slice_up, schema)
        .repartition("start")
        .mapInArrow(add_up, schema)
    )
    total = np.zeros(shape)
    for start, values in _deserialise_slices(slices.toArrow()):
        total.ravel()[start : start + len(values)] = values
    return total


def _serialise_slices(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [
            {"start": start, "dtype": values.dtype.str, "values": values.tobytes()}
            for start, values in slices.items()
        ]
    )


def _deserialise_slices(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (row["start"], np.frombuffer(row["values"], row["dtype"]))
        for row in rows.to_pylist()
    )
