"""A drop folder archived as tables in a snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bookhouse.operators.lookup import Lookup
from bookhouse.operators.skew import find_hot_keys
from bookhouse.sources.deliveries import (
    IN_LARGE_FILE,
    JSON,
    PARQUET,
    ParquetReadMode,
    Deliveries,
    FileContents,
)
from bookhouse.sources.parquet_deliveries import to_raw_records


class ArchivedFolder(Deliveries):
    """An archive of the drop folder originally located at ``path``.

    ``files`` has each file's ``path``, ``modified_at``, ``size_bytes`` and text ``content``;
    ``typed_rows`` has the rows of the Parquet files with their ``path``.
    """

    def __init__(self, files: DataFrame, typed_rows: DataFrame, path: str):
        self.path = path.rstrip("/")
        self.files = self.with_source_file(files)
        self.typed_rows = self.with_source_file(typed_rows)

    def listing(self) -> DataFrame:
        return self.files.select("path", "size_bytes")

    def all_json_documents(self) -> DataFrame:
        return self.files.where(col("path").endswith(f".{JSON}"))

    def all_parquet_rows(self) -> DataFrame:
        return self.typed_rows

    def open(
        self, files: Lookup, read_mode: ParquetReadMode = ParquetReadMode.FOOTERS
    ) -> FileContents:
        """Read the given files. ``read_mode`` is ignored, as archives hold only readable rows."""
        is_parquet = col("path").endswith(f".{PARQUET}")
        is_large = find_hot_keys(self.typed_rows, ["path"]).contain(["path"])
        typed_df = files.keep(self.typed_rows.where(is_parquet))
        return FileContents(
            json_documents=files.keep(self.all_json_documents()),
            parquet_records=to_raw_records(typed_df, is_large.alias(IN_LARGE_FILE)),
            sound_parquet_files=self.with_source_file(files.table.where(is_parquet)),
        )
