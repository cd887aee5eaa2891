"""Executor-side Arrow readers for files that Spark's file sources cannot handle.

Spark silently skips names that begin with ``_`` or ``.``, treats glob characters as patterns, and
fails on a colon. It also lacks support for some Parquet types and codecs. The few affected
deliveries are read here instead.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as arrow_fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookhouse.sources.parquet_deliveries import DELIVERY_TYPES
from bookhouse.storage.frames import create_small_dataframe

_SPECIAL_NAME_PATTERN = re.compile(r"^[._]|[:*?\[\]{}\\]")

# The error condition that Spark's built-in readers raise for a corrupt file.
UNREADABLE_FILE = "FAILED_READ_FILE"

# The exceptions that Arrow raises for a file it cannot decode.
CORRUPT_FILE_ERRORS = (OSError, ValueError, pa.ArrowException)

Batches = Iterator[pa.RecordBatch]


class StorageFault(Exception):
    """A file system failure that does not imply a corrupt file. Spark retries the task."""


def is_awkward(name: str) -> bool:
    """Return whether the file name is unsupported by Spark's file sources."""
    return bool(_SPECIAL_NAME_PATTERN.search(name))


def arrow_file_system(folder_uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a folder URI to an Arrow file system and a path on it."""
    if folder_uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), folder_uri.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder_uri))


def distribute_entries(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return one ``entry`` row per name, distributed across partitions."""
    return create_small_dataframe(spark, [(name,) for name in names], "entry string")


def read_texts(spark: SparkSession, folder_uri: str, names: Sequence[str]) -> DataFrame:
    """Read each named file into ``content``, with its name as ``entry``."""
    system, folder = arrow_file_system(folder_uri)

    def read_partition(batches: Batches) -> Batches:
        for name in (name for batch in batches for name in batch["entry"].to_pylist()):
            if system.get_file_info(f"{folder}/{name}").is_file:
                with system.open_input_file(f"{folder}/{name}") as file:
                    yield pa.record_batch({"content": [file.read()], "entry": [name]})

    files_df = distribute_entries(spark, names).mapInArrow(
        read_partition, "content binary, entry string"
    )
    return files_df.withColumn("content", col("content").cast("string"))


def read_rows(
    spark: SparkSession, folder_uri: str, names: Sequence[str], schema: str
) -> DataFrame:
    """Read each named Parquet delivery using ``schema``, with its name as ``entry``."""
    system, folder = arrow_file_system(folder_uri)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Batches) -> Batches:
        for name in (name for batch in batches for name in batch["entry"].to_pylist()):
            try:
                for part_path in list_part_files(system, f"{folder}/{name}"):
                    with parquet_file(system, part_path) as file:
                        for rows in read_declared_columns(file, arrow_schema):
                            yield rows.append_column(
                                "entry", pa.repeat(name, len(rows))
                            )
            except CORRUPT_FILE_ERRORS as error:
                raise OSError(f"[{UNREADABLE_FILE}] {folder}/{name}") from error

    return distribute_entries(spark, names).mapInArrow(
        read_partition, f"{schema}, entry string"
    )


def list_part_files(system: arrow_fs.FileSystem, path: str) -> list[str]:
    """Return ``[path]`` for a file, or all non-hidden files under it for a folder."""
    with _classify_storage_errors([]):
        if system.get_file_info(path).is_file:
            return [path]
        file_infos = system.get_file_info(arrow_fs.FileSelector(path, recursive=True))
    relative_paths = [
        info.path.removeprefix(path) for info in file_infos if info.is_file
    ]
    return [
        path + part for part in relative_paths if "/_" not in part and "/." not in part
    ]


@contextmanager
def parquet_file(system: arrow_fs.FileSystem, path: str) -> Iterator[pq.ParquetFile]:
    """Open a Parquet file, reporting I/O failures as :class:`StorageFault`, not as corruption."""
    faults: list[StorageFault] = []
    with _classify_storage_errors(faults):
        input_file = system.open_input_file(path)
    try:
        with input_file:
            yield pq.ParquetFile(
                _ErrorTrackingFile(input_file, faults), page_checksum_verification=True
            )
    finally:
        # Arrow's decoder may have wrapped the storage error in another exception.
        if faults:
            raise faults[0]


def read_declared_columns(file: pq.ParquetFile, schema: pa.Schema) -> Batches:
    """Decode the declared columns present in ``file`` and conform them to ``schema``."""
    present_columns = [
        name for name in file.schema_arrow.names if name.lower() in DELIVERY_TYPES
    ]
    for batch in file.iter_batches(columns=present_columns, use_threads=False):
        arrays = [
            batch[name] if name in present_columns else pa.nulls(len(batch))
            for name in schema.names
        ]
        yield pa.record_batch(
            list(map(_cast_array, arrays, schema.types)), schema=schema
        )


def _cast_array(values: pa.Array, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ExtensionArray):
        values = values.storage
    if not pa.types.is_timestamp(values.type):
        return values.cast(data_type)
    utc_strings = values.cast(pa.timestamp(values.type.unit)).cast(data_type)
    return pc.replace_substring_regex(utc_strings, r"(\.\d*[1-9])0*$|\.0+$", r"\1")


@contextmanager
def _classify_storage_errors(faults: list[StorageFault]) -> Iterator[None]:
    """Re-raise I/O errors as :class:`StorageFault` and record them in ``faults``.

    Missing-file and permission errors propagate unchanged, since retrying would not help.
    """
    try:
        yield
    except (FileNotFoundError, PermissionError):
        raise
    except OSError as error:
        faults.append(StorageFault(str(error)))
        raise faults[-1] from error


class _ErrorTrackingFile:
    def __init__(self, file: pa.NativeFile, faults: list[StorageFault]):
        self.closed = False
        self.close = file.close
        self.seek = file.seek
        self.tell = file.tell
        self.read = _classify_storage_errors(faults)(file.read)
