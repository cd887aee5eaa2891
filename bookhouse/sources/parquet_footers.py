"""Group Parquet deliveries by their footer metadata before reading any rows.

Senders store the same column in different types: a price may be a double, float, integer or
string. A scan accepts only one schema and would fail on a truncated file, so files are grouped by
schema and unreadable ones are excluded. Spark scans files with common types and codecs; all others
are read with Arrow.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs as arrow_fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from bookhouse.settings import hot_key_rows
from bookhouse.sources import direct_access
from bookhouse.sources.deliveries import ParquetReadMode
from bookhouse.sources.direct_access import CORRUPT_FILE_ERRORS, Batches, is_awkward
from bookhouse.sources.parquet_deliveries import DELIVERY_TYPES

# Spark's read type for each Parquet physical type, the logical type annotations that preserve
# this mapping, and the codecs that Spark ships with.
_PLAIN_TYPES = {
    "BOOLEAN": pa.bool_(),
    "INT32": pa.int64(),
    "INT64": pa.int64(),
    "FLOAT": pa.float32(),
    "DOUBLE": pa.float64(),
    "BYTE_ARRAY": pa.binary(),
}
_PLAIN_ANNOTATIONS = ("NONE", "STRING", "INT")
_SPARK_CODECS = ("UNCOMPRESSED", "SNAPPY", "GZIP", "ZSTD", "LZ4")
_MAX_PRECISION = 38

_INSPECTION_SCHEMA = (
    "entry string, schema string, needs_arrow boolean, n_rows bigint, problem string"
)


class Layout(NamedTuple):
    """How to read a group of files. ``schema`` has the read types of the seven declared columns."""

    schema: str
    is_large: bool = False
    through_arrow: bool = False


def group_by_layout(
    spark: SparkSession,
    folder_uri: str,
    names: Sequence[str],
    read_mode: ParquetReadMode,
    all_columns: bool,
) -> dict[Layout, list[str]]:
    """Group the named deliveries by layout, excluding those that fail :func:`inspect_files`."""
    groups = defaultdict(list)
    large_file_threshold = hot_key_rows(spark)
    if names:
        entries_df = direct_access.distribute_entries(spark, names)
        inspection_df = inspect_files(
            entries_df,
            folder_uri,
            read_mode is not ParquetReadMode.FOOTERS,
            all_columns,
        )
        for file in inspection_df.where("problem IS NULL").collect():
            use_arrow = (
                file.needs_arrow
                or read_mode is ParquetReadMode.ARROW
                or is_awkward(file.entry)
            )
            groups[
                Layout(file.schema, file.n_rows > large_file_threshold, use_arrow)
            ].append(file.entry)
    return groups


def inspect_files(
    entries_df: DataFrame, folder_uri: str, verify_pages: bool, all_columns: bool
) -> DataFrame:
    """Return each ``entry`` with its ``schema`` and ``n_rows``, or its error as ``problem``.

    A delivery is invalid if it is not Parquet, if a declared column is duplicated, non-scalar or
    (with ``all_columns``) missing, or if it is a folder with no part files or mismatched schemas.
    Tasks read the footers; with ``verify_pages`` they also decode the declared columns to detect
    corrupt pages. A file system error fails the task instead of marking the delivery invalid.
    """
    filesystem, folder = direct_access.arrow_file_system(folder_uri)
    result_schema = to_arrow_schema(StructType.fromDDL(_INSPECTION_SCHEMA))

    def inspect_partition(batches: Batches) -> Batches:
        for batch in batches:
            results = [
                {"entry": name}
                | _inspect_file(
                    filesystem, f"{folder}/{name}", verify_pages, all_columns
                )
                for name in batch["entry"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, result_schema)

    return entries_df.mapInArrow(inspect_partition, _INSPECTION_SCHEMA)


def _inspect_file(
    filesystem: arrow_fs.FileSystem, path: str, verify_pages: bool, all_columns: bool
) -> dict:
    schemas, needs_arrow, n_rows = set(), False, 0
    try:
        for part_path in direct_access.list_part_files(filesystem, path):
            with direct_access.parquet_file(filesystem, part_path) as file:
                schema, is_spark_readable = _resolve_read_schema(
                    file.metadata, all_columns
                )
                for batch in (
                    direct_access.read_declared_columns(file, schema)
                    if verify_pages
                    else ()
                ):
                    batch.validate()
                schemas.add(schema)
                needs_arrow |= not is_spark_readable or not _has_spark_codecs(
                    file.metadata
                )
                n_rows += file.metadata.num_rows
        if len(schemas) != 1:
            raise ValueError("Its parts are missing or disagree in their types.")
    except CORRUPT_FILE_ERRORS as error:
        return {"problem": str(error)}
    ddl = ", ".join(
        f"{f.name} {from_arrow_type(f.type).simpleString()}" for f in schemas.pop()
    )
    return {"schema": ddl, "needs_arrow": needs_arrow, "n_rows": n_rows}


def _resolve_read_schema(
    footer: pq.FileMetaData, all_columns: bool
) -> tuple[pa.Schema, bool]:
    """Return the read schema for the declared columns, and whether Spark can read them natively."""
    fields, is_spark_readable = {}, True
    for column in footer.schema:
        name = (
            column.name if column.name == column.path else column.path.partition(".")[0]
        )
        if name.lower() not in DELIVERY_TYPES:
            continue
        if name != column.path or column.max_repetition_level:
            raise ValueError(f"Column {name} does not hold single values.")
        if name.lower() in fields:
            raise ValueError(f"Column {name} is there twice.")
        data_type, is_supported = _resolve_read_type(column)
        fields[name.lower()], is_spark_readable = (
            pa.field(name, data_type),
            is_spark_readable and is_supported,
        )
    if all_columns and (missing := sorted(DELIVERY_TYPES.keys() - fields.keys())):
        raise ValueError(f"It lacks the column {missing[0]}.")
    return (
        pa.schema(fields.get(name, (name, pa.binary())) for name in DELIVERY_TYPES),
        is_spark_readable,
    )


def _resolve_read_type(column: pq.ColumnSchema) -> tuple[pa.DataType, bool]:
    logical_type = column.logical_type.type
    physical_type = column.physical_type
    if logical_type == "DECIMAL" and column.precision <= _MAX_PRECISION:
        return pa.decimal128(column.precision, column.scale), True
    is_unsigned = column.converted_type.startswith("UINT")
    if (
        logical_type in _PLAIN_ANNOTATIONS
        and physical_type in _PLAIN_TYPES
        and not is_unsigned
    ):
        return _PLAIN_TYPES[physical_type], True
    is_binary = physical_type.endswith("BYTE_ARRAY") and logical_type not in (
        "DECIMAL",
        "FLOAT16",
    )
    return pa.binary() if is_binary else pa.string(), False


def _has_spark_codecs(footer: pq.FileMetaData) -> bool:
    row_groups = map(footer.row_group, range(footer.num_row_groups))
    chunks = (
        group.column(index)
        for group in row_groups
        for index in range(group.num_columns)
    )
    return all(chunk.compression in _SPARK_CODECS for chunk in chunks)
