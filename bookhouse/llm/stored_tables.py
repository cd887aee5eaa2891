"""Numeric tables too large for one process, sharded into one scratch file per range of cells."""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import astuple, dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow.fs as arrow_fs
from pyspark.sql import SparkSession

from bookhouse.sources.direct_access import arrow_file_system
from bookhouse.storage.files import Location
from bookhouse.storage.scratch import scratch_path

_ROWS_PER_BATCH = 2**10


@dataclass(frozen=True)
class StoredTable:
    """A file-backed float32 table with one row per cell. Only its metadata is sent to tasks.

    Files on a local or mounted file system are memory-mapped, so workers on a machine share pages
    that the OS can reclaim. On other file systems, :meth:`multiply` loads the whole table into the
    task's memory. Without a ``folder``, every value is ``fill``. An ``exponentiated`` table stores
    ``exp(value)``, so that :meth:`multiply` can scale odds directly.
    """

    shape: tuple[int, int]
    cells_per_range: int
    folder: str | None = None
    fill: float = 0.0
    exponentiated: bool = False

    def __reduce__(self):
        return StoredTable, astuple(self)

    def __len__(self) -> int:
        return self.shape[0]

    def __array__(self, dtype=None, copy=None) -> np.ndarray:
        """Return an in-memory copy, for inspecting small tables."""
        range_starts = range(0, len(self), self.cells_per_range)
        stored = np.concatenate(
            [self.read_range(start) for start in range_starts], dtype=dtype
        )
        return np.log(stored) if self.exponentiated else stored

    @property
    def size(self) -> int:
        return math.prod(self.shape)

    def multiply(self, rows: np.ndarray, cells: np.ndarray) -> None:
        """Multiply each row in place by the stored values for its cell."""
        if self.folder is None:
            rows *= self._stored_fill
        else:
            self._opened.multiply(rows, cells)

    def read_range(self, range_start: int) -> np.ndarray:
        shape = self.cells_per_range, self.shape[1]
        if self.folder is None:
            return np.full(shape, self._stored_fill, np.float32)
        fs, folder = self._files
        with fs.open_input_file(f"{folder}/{range_start}") as file:
            return np.frombuffer(file.read_buffer(), "<f4").reshape(shape)

    def write_range(self, range_start: int, values: np.ndarray) -> None:
        """Write a range atomically, so that failed or duplicate task attempts are safe."""
        fs, folder = self._files
        temp_path = f"{folder}/{range_start}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            file.write(np.ascontiguousarray(values, "<f4"))
        fs.move(temp_path, f"{folder}/{range_start}")

    @property
    def _stored_fill(self) -> float:
        return math.exp(self.fill) if self.exponentiated else self.fill

    @cached_property
    def _opened(self) -> "_Ranges":
        range_starts = range(0, len(self), self.cells_per_range)
        return _Ranges([self.read_range(start) for start in range_starts])

    @cached_property
    def _files(self) -> tuple[arrow_fs.FileSystem, str]:
        fs, folder = arrow_file_system(self.folder)
        is_local = isinstance(fs, arrow_fs.LocalFileSystem)
        return arrow_fs.LocalFileSystem(use_mmap=True) if is_local else fs, folder


class _Ranges:
    """Zero-copy row lookup across arrays of the same shape, as if they were concatenated.

    A single strided view spans the arrays from the lowest memory address to the highest. The gaps
    are never read: each cell is first resolved to its array, and out-of-range cells raise an error.
    """

    def __init__(self, arrays: Sequence[np.ndarray]):
        self._arrays = [_align_to_row_size(array) for array in arrays]
        length, width = arrays[0].shape
        self._range_bits = length.bit_length() - 1
        if length != 2**self._range_bits:
            raise ValueError(f"A range has {length} cells, which is no power of two.")
        starts = np.array(
            [array.ctypes.data // array[0].nbytes for array in self._arrays]
        )
        self._shifts = starts - starts.min() - length * np.arange(len(arrays))
        base_array = self._arrays[starts.argmin()]
        shape = (np.ptp(starts) + length, width)
        self._view = np.lib.stride_tricks.as_strided(base_array, shape, writeable=False)

    def multiply(self, rows: np.ndarray, cells: np.ndarray) -> None:
        if cells.min(initial=0) < 0:
            raise IndexError("A cell cannot be negative.")
        view_indices = cells + self._shifts.take(cells >> self._range_bits)
        first_column = self._view[:, 0]
        for start in range(0, len(cells), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            # Prefetch: reading one value per row first lets the CPU load many rows in parallel.
            first_column[view_indices[batch]]
            rows[batch] *= self._view.take(view_indices[batch], axis=0, mode="clip")


def _align_to_row_size(array: np.ndarray) -> np.ndarray:
    """Return ``array`` contiguous and aligned to its row size in bytes, copying only if needed."""
    row_bytes = array[0].nbytes
    if array.flags.c_contiguous and array.ctypes.data % row_bytes == 0:
        return array
    buffer = np.empty(array.nbytes + row_bytes, np.uint8)
    aligned = np.ndarray(
        array.shape, array.dtype, buffer, offset=-buffer.ctypes.data % row_bytes
    )
    aligned[:] = array
    return aligned


@dataclass(frozen=True)
class _VersionTransition:
    """A range-by-range update from one version of a :class:`TableVersions` to the next."""

    earlier: StoredTable
    later: StoredTable

    def add(self, range_start: int, delta: np.ndarray) -> np.ndarray:
        """Write a range plus ``delta`` to the next version and return it. Idempotent on retry."""
        try:
            stored = self.earlier.read_range(range_start)
        except FileNotFoundError:
            return self.later.read_range(range_start)
        values = (
            stored * np.exp(delta) if self.earlier.exponentiated else stored + delta
        )
        self.later.write_range(range_start, values)
        if self.earlier.folder:
            fs, folder = self.earlier._files
            with suppress(FileNotFoundError):
                fs.delete_file(f"{folder}/{range_start}")
        return values


class TableVersions:
    """A versioned table that is initialised to ``fill`` and updated by adding deltas.

    This class creates a new folder for each version. A range's file is deleted as soon as it is
    written to the next version, so two versions together use the storage of one.
    """

    def __init__(
        self,
        spark: SparkSession,
        shape: tuple[int, int],
        cells_per_range: int,
        fill: float,
        exponentiated: bool = False,
    ):
        self._spark = spark
        self._current = StoredTable(
            shape, cells_per_range, fill=fill, exponentiated=exponentiated
        )

    @property
    def current(self) -> StoredTable:
        return self._current

    @contextmanager
    def next(self) -> Iterator[_VersionTransition]:
        """Yield a transition to the next version. The ``with`` block must update every range."""
        location = Location(self._spark, scratch_path(self._spark, "table"))
        location.make_folder()
        next_version = replace(self._current, folder=location.uri)
        yield _VersionTransition(self._current, next_version)
        self.reset()
        self._current = next_version

    def reset(self) -> None:
        """Delete the current version's files, restoring the table to its initial state."""
        if self._current.folder:
            fs, folder = arrow_file_system(self._current.folder)
            fs.delete_dir(folder)
        self._current = replace(self._current, folder=None)
