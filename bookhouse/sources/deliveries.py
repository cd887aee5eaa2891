"""The common interface for sources of delivered files."""

import math
import sys
from abc import ABC, abstractmethod
from collections.abc import Iterator
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, floor, lit, substr, when

from bookhouse.functions.lineage import FILE_SCHEME
from bookhouse.operators.lookup import Lookup
from bookhouse.operators.ordered_groups import OrderedGroups
from bookhouse.sources.json_deliveries import json_records
from bookhouse.storage.scratch import materialize

JSON, PARQUET = "json", "parquet"

# Flags records from Parquet files large enough that a single skewed id could overload a task.
IN_LARGE_FILE = "in_large_file"


def file_format() -> Column:
    """Return ``json`` or ``parquet`` from the case-sensitive extension of ``path``, else null."""
    path = col("path")
    return when(path.endswith(f".{JSON}"), JSON).when(
        path.endswith(f".{PARQUET}"), PARQUET
    )


def materialize_file_list(paths_df: DataFrame) -> Lookup:
    """Materialize and count the file list, one row per ``path``, before the ledger can change."""
    return Lookup.stored(paths_df.select("path"), ["path"])


class ParquetReadMode(Enum):
    """How Parquet files are validated and read, from fastest to most robust."""

    # Validate only the footer of each file.
    FOOTERS = auto()
    # Also validate the data pages by decoding them with Arrow first.
    PAGES = auto()
    # Also read the rows with Arrow, in case Spark fails on a file that Arrow accepts.
    ARROW = auto()


class FileContents(NamedTuple):
    """The contents of a set of files. Each DataFrame has a ``source_file`` column."""

    json_documents: DataFrame
    parquet_records: DataFrame
    sound_parquet_files: DataFrame

    def records(self) -> DataFrame:
        """Return the union of the raw JSON and Parquet records. Corrupt files produce no rows."""
        json_df = json_records(self.json_documents).drop("position")
        return self.parquet_records.drop(IN_LARGE_FILE).unionByName(json_df)


class Deliveries(ABC):
    """Files under the folder ``path``. A file's ``source_file`` is ``scheme`` plus its path."""

    path: str
    scheme: str = FILE_SCHEME
    files_per_load: int = sys.maxsize

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return one row per ``path``, without reading file contents."""

    @abstractmethod
    def all_json_documents(self) -> DataFrame:
        """Return the ``content`` of every listed JSON file, eligible for loading or not."""

    @abstractmethod
    def all_parquet_rows(self) -> DataFrame:
        """Return the rows of every valid Parquet file, with their ``source_file``."""

    @abstractmethod
    def open(
        self, files: Lookup, read_mode: ParquetReadMode = ParquetReadMode.FOOTERS
    ) -> FileContents:
        """Read the JSON documents and Parquet records of a :func:`materialize_file_list` result."""

    def shares(self, files: Lookup) -> Iterator[Lookup]:
        """Split ``files`` into disjoint batches of at most ``files_per_load`` files."""
        if files.n_rows <= self.files_per_load:
            yield files
            return
        numbered = OrderedGroups.in_slices(files.table, [], ["path"]).with_row_number(
            "number"
        )
        numbered = materialize(numbered.rows())
        batch_index_col = floor((col("number") - 1) / self.files_per_load)
        for batch_index in range(math.ceil(files.n_rows / self.files_per_load)):
            yield materialize_file_list(numbered.where(batch_index_col == batch_index))

    def with_source_file(self, df: DataFrame) -> DataFrame:
        return df.withColumn("source_file", concat(lit(self.scheme), "path"))

    def with_path(self, df: DataFrame) -> DataFrame:
        """Invert :meth:`with_source_file`; ``path`` is null if the scheme does not match."""
        path = substr("source_file", lit(len(self.scheme) + 1))
        return df.withColumn(
            "path", when(col("source_file").startswith(self.scheme), path)
        )

    def relative_path(self) -> Column:
        """Return ``path`` relative to the folder, or null if it is outside the folder."""
        is_in_folder = col("path").startswith(f"{self.path}/")
        return when(is_in_folder, substr("path", lit(len(self.path) + 2)))

    def is_top_level(self) -> Column:
        return self.relative_path().contains("/").eqNullSafe(False)

    def is_eligible(self) -> Column:
        """Return whether ``path`` should be loaded: a non-hidden top-level JSON or Parquet file."""
        is_hidden = self.relative_path().startswith(".")
        return self.is_top_level() & ~is_hidden & file_format().isNotNull()
