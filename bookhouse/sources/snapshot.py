"""Read-only snapshots of the drop folder and the warehouse between two runs.

A snapshot is either the current state of a live warehouse or an export of one as seven Parquet
tables. Reports read it directly. Jobs that write use a scratch warehouse, so it is never modified.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from bookhouse.schemas import (
    DUPLICATE,
    INVALID,
    LEDGER_SCHEMA,
    LEDGER_TABLE,
    RAW_SCHEMA,
    RAW_TABLES,
    TYPED_SCHEMA,
    VALID,
)
from bookhouse.sources.archived_folder import ArchivedFolder
from bookhouse.sources.deliveries import Deliveries
from bookhouse.sources.parquet_deliveries import DELIVERY_SCHEMA
from bookhouse.storage.warehouse import Warehouse

SNAPSHOT_TABLES = {
    "drop_files": "path string, modified_at timestamp_ntz, size_bytes bigint, content string",
    "drop_parquet_rows": f"{DELIVERY_SCHEMA}, path string",
    "processed_files": LEDGER_SCHEMA,
    "raw_bookings": RAW_SCHEMA,
    "raw_bookings_duplicates": RAW_SCHEMA,
    "raw_bookings_invalid": RAW_SCHEMA,
    "staging_snapshot": TYPED_SCHEMA,
}


class Snapshot(ABC):
    """Base class for snapshots.

    ``raw_paths`` maps the names of the three raw tables and the ledger to their paths.
    """

    def __init__(self, spark: SparkSession, raw_paths: Mapping[str, str]):
        self.spark = spark
        self.raw_paths = raw_paths

    @staticmethod
    def of(spark: SparkSession, source: "SnapshotSource") -> "Snapshot":
        """Return ``source`` if it is a snapshot; otherwise open the export in that directory."""
        return (
            source if isinstance(source, Snapshot) else ExportedSnapshot(spark, source)
        )

    @property
    @abstractmethod
    def folder(self) -> Deliveries:
        """The drop folder."""

    @property
    @abstractmethod
    def staging(self) -> DataFrame:
        """The stored staging table."""

    @property
    def ledger(self) -> DataFrame:
        return self._read(self.raw_paths[LEDGER_TABLE], LEDGER_SCHEMA)

    @property
    def bookings(self) -> DataFrame:
        return self._raw_table(VALID)

    @property
    def duplicates(self) -> DataFrame:
        return self._raw_table(DUPLICATE)

    @property
    def invalid(self) -> DataFrame:
        return self._raw_table(INVALID)

    @property
    def raw_tables(self) -> dict[str, DataFrame]:
        """The three raw tables, keyed by route."""
        return {route: self._raw_table(route) for route in RAW_TABLES}

    def branch(self) -> Warehouse:
        """Create a scratch warehouse on top of the raw tables and ledger, without copying them."""
        return Warehouse.scratch(self.spark, self.raw_paths)

    def _raw_table(self, route: str) -> DataFrame:
        return self._read(self.raw_paths[RAW_TABLES[route]], RAW_SCHEMA)

    def _read(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


SnapshotSource = Snapshot | str


class ExportedSnapshot(Snapshot):
    """A snapshot exported as ``NAME.parquet`` tables in ``directory``.

    ``drop_path`` is the original path of the drop folder.
    """

    def __init__(self, spark: SparkSession, directory: str, drop_path: str = "/drop"):
        self.directory = directory
        self.drop_path = drop_path
        raw_paths = {name: self._path(f"raw_{name}") for name in RAW_TABLES.values()}
        super().__init__(spark, raw_paths | {LEDGER_TABLE: self._path(LEDGER_TABLE)})

    @property
    def folder(self) -> ArchivedFolder:
        files_df = self._table("drop_files")
        typed_df = self._table("drop_parquet_rows")
        return ArchivedFolder(files_df, typed_df, self.drop_path)

    @property
    def staging(self) -> DataFrame:
        return self._table("staging_snapshot")

    def _table(self, name: str) -> DataFrame:
        return self._read(self._path(name), SNAPSHOT_TABLES[name])

    def _path(self, name: str) -> str:
        return f"{self.directory}/{name}.parquet"


class LiveSnapshot(Snapshot):
    """A live warehouse, read in place. Only jobs that read deliveries need ``folder``."""

    def __init__(self, warehouse: Warehouse, folder: Deliveries | None = None):
        if warehouse.history:
            raise ValueError(
                "A live snapshot needs a warehouse that holds its own raw history."
            )
        tables = [*warehouse.raw_tables.values(), warehouse.ledger]
        super().__init__(
            warehouse.spark, {table.name: table.location.uri for table in tables}
        )
        self._warehouse = warehouse
        self._folder = folder

    @property
    def folder(self) -> Deliveries:
        if self._folder is None:
            raise ValueError(
                "This job reads deliveries, so it needs the drop folder too."
            )
        return self._folder

    @property
    def staging(self) -> DataFrame:
        return self._warehouse.staging.read()
