"""The warehouse's raw, staging and marts layers, stored as Parquet tables under one root path."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bookhouse.schemas import (
    LEDGER_SCHEMA,
    LEDGER_TABLE,
    RAW_SCHEMA,
    RAW_TABLES,
    RECEIPT,
    RECORD_COLUMNS,
    REPORT_SCHEMA,
    TYPED_SCHEMA,
    VALID,
)
from bookhouse.storage.append_only import (
    AppendOnlyTable,
    HistoryBackedTable,
    Load,
    utc_now,
)
from bookhouse.storage.catalog import Layer, Relation
from bookhouse.storage.files import Location
from bookhouse.storage.frames import create_small_dataframe
from bookhouse.storage.load_times import LoadTimeIndex
from bookhouse.storage.scratch import scratch_path
from bookhouse.storage.versioned import VersionedTable

RAW, STAGING, MARTS = "raw", "staging", "marts"

# These layers are created lazily on first write.
QUARANTINE = "quarantine"
MONITORING = "monitoring"

STAGING_TABLE = "stg_bookings"
MART_TABLE = "marts_bookings"


class Warehouse:
    """The tables stored under ``location``. ``prefix`` is prepended to catalog schema names.

    ``history`` maps raw table or ledger names to external Parquet data holding their initial rows.
    The data is read in place, so a warehouse can continue from another without copying it. Pass
    ``history`` every time the warehouse is opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        prefix: str = "",
        history: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self.prefix = prefix
        self.history = history or {}
        self._layers: dict[str, Layer] = {}
        self._tables: dict[tuple[str, str], VersionedTable] = {}

        # The raw tables are partitions of one directory, so a single write populates all three.
        raw_folder = self.layer(RAW).folder
        self._records = raw_folder / "records"
        self.raw_tables = {
            route: self._raw_table(name, RAW_SCHEMA, self._records / f"route={route}")
            for route, name in RAW_TABLES.items()
        }
        self.bookings = self.raw_tables[VALID]
        self.bookings.load_times = LoadTimeIndex(raw_folder / "load_times")
        self.ledger = self._raw_table(
            LEDGER_TABLE, LEDGER_SCHEMA, raw_folder / LEDGER_TABLE
        )
        self.load_reports = AppendOnlyTable(
            self.layer(MONITORING),
            "load_reports",
            f"{REPORT_SCHEMA}, loaded_at timestamp_ntz",
        )
        self.staging = self.table(STAGING, STAGING_TABLE, ["booking_id"], TYPED_SCHEMA)
        self.mart = self.table(MARTS, MART_TABLE, ["booking_id"], TYPED_SCHEMA)

    @classmethod
    def scratch(
        cls, spark: SparkSession, history: Mapping[str, str] | None = None
    ) -> "Warehouse":
        """Create a warehouse in scratch storage to test a job without affecting a real one."""
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        return cls(spark, scratch_path(spark, "warehouse"), prefix, history)

    def layer(self, name: str) -> Layer:
        if name not in self._layers:
            self._layers[name] = Layer(
                self.spark, name, self.location / name, self.prefix
            )
        return self._layers[name]

    def table(
        self, layer: str, name: str, key: Sequence[str] = (), schema: str | None = None
    ) -> VersionedTable:
        """Return a versioned table. Its key and schema are reused by later calls that omit both."""
        if key or schema or (layer, name) not in self._tables:
            self._tables[layer, name] = VersionedTable(
                self.layer(layer), name, key, schema
            )
        return self._tables[layer, name]

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored data."""
        table = self.table(layer, name)
        table.replace(df)
        return table.read()

    def checkpoint(self, job: str) -> str:
        """Return a stream's checkpoint path, colocated with the tables it must stay in sync with."""
        return f"{self.location.uri}/checkpoints/{job}"

    def setup(self) -> None:
        """Create the layers, raw tables and ledger if missing, preserving existing data."""
        for name in (RAW, STAGING, MARTS):
            self.layer(name).create()
        for table in (*self.raw_tables.values(), self.ledger):
            table.create()
        self.staging.publish()
        self.mart.publish()

    def expect_patches(self) -> None:
        """Prepare staging and the mart for incremental runs; see :class:`VersionedTable`."""
        self.staging.expect_patches()
        self.mart.expect_patches()

    def describe(self, layer: str) -> DataFrame:
        """Return one row per column of each table in a layer, with the table's row count."""
        columns = []
        for name in self.layer(layer).relation_names():
            df = Relation(self.layer(layer), name).read()
            n_rows = df.count()
            for position, (column, data_type) in enumerate(df.dtypes, start=1):
                columns.append((name, column, position, data_type, n_rows))
        return create_small_dataframe(
            self.spark,
            columns,
            "table_name string, column_name string, position int, data_type string, n_rows bigint",
        )

    def next_load_time(self) -> datetime:
        """Return the current time, advanced past the latest load to keep order under clock skew."""
        latest = self.bookings.load_times.latest(self.bookings.read)
        return (
            max(utc_now(), latest + timedelta(microseconds=1)) if latest else utc_now()
        )

    def read_raw_tables(self) -> dict[str, DataFrame]:
        """Read the three raw tables, keyed by route."""
        return {route: table.read() for route, table in self.raw_tables.items()}

    def processed_files(self) -> DataFrame:
        return self.ledger.read()

    def append_routed(self, routed: DataFrame, load: Load) -> DataFrame:
        """Append records to the raw tables by ``route``; return each stored row's file and route."""
        self.bookings.load_times.note(load.loaded_at)
        loaded_at = load.stamp().alias("loaded_at")
        rows = routed.select(*RECORD_COLUMNS, loaded_at, "source_file", "route")
        load.write(rows, self._records, "route")
        for table in self.raw_tables.values():
            table.refresh()

        partitions = [
            self._records / f"route={r}/{load.subfolder}"
            for r in (*RAW_TABLES, RECEIPT)
        ]
        reader = self.spark.read.schema(f"{RAW_SCHEMA}, route string, load string")
        written_paths = [
            partition.uri for partition in partitions if partition.exists()
        ]
        written_df = reader.option("basePath", self._records.uri).parquet(
            *written_paths
        )
        return written_df.select("source_file", "route", lit(1).alias("n_rows"))

    def keep_report(self, report: DataFrame, load: Load) -> DataFrame:
        """Append a load's report to ``load_reports`` and return the stored report."""
        self.load_reports.append(report.withColumn("loaded_at", load.stamp()), load)
        return self.load_reports.read_load(load).drop("loaded_at")

    def mark_processed(self, files: DataFrame, load: Load) -> None:
        self.ledger.append(files, load)

    def _raw_table(self, name: str, schema: str, location: Location) -> AppendOnlyTable:
        if name not in self.history:
            return AppendOnlyTable(self.layer(RAW), name, schema, location)
        history = Location(self.spark, self.history[name])
        return HistoryBackedTable(self.layer(RAW), name, schema, location, history)
