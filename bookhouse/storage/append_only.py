"""Append-only tables: the raw tables and the ledger."""

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from bookhouse.functions.lineage import timestamp_ntz_literal
from bookhouse.storage.catalog import Layer, Relation
from bookhouse.storage.files import Location
from bookhouse.storage.load_times import LoadTimeIndex

# Without these options, a file stream skips files a week older than the newest it has seen.
STREAM_ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

_DONE_MARKER = ".done"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the warehouse."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Load:
    """A single append. Its rows share a load timestamp and are partitioned by load id.

    A ``repeatable`` load, such as a micro-batch, is idempotent and keeps its id across retries. Its
    files are published once and never modified, so streaming readers see no row twice.
    """

    loaded_at: datetime = field(default_factory=utc_now)
    id: str = field(
        default_factory=lambda: f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    )
    repeatable: bool = False

    @property
    def subfolder(self) -> str:
        return f"load={self.id}"

    def stamp(self) -> Column:
        return timestamp_ntz_literal(self.loaded_at)

    def wrote_row(self) -> Column:
        """Return whether a scanned row comes from a file written by this load."""
        return col("_metadata.file_path").contains(f"/{self.subfolder}/")

    def write(self, df: DataFrame, folder: Location, *partition_by: str) -> bool:
        """Write ``df`` under ``folder``; return False if an earlier attempt already wrote it.

        No data file is written if ``df`` is empty.
        """
        writer = df.withColumn("load", lit(self.id)).write.partitionBy(
            *partition_by, "load"
        )
        if not self.repeatable:
            writer.parquet(folder.uri, mode="append")
            return True
        # Stage attempts in a hidden folder. Only the first to finish is marked done and published.
        attempts_dir = folder / f"_attempts/{self.id}"
        existing_names = attempts_dir.names() if attempts_dir.exists() else []
        completed_ids = [
            name.removesuffix(_DONE_MARKER)
            for name in existing_names
            if name.endswith(_DONE_MARKER)
        ]
        attempt_id = completed_ids[0] if completed_ids else uuid.uuid4().hex
        if not completed_ids:
            writer.parquet((attempts_dir / attempt_id).uri)
            (attempts_dir / (attempt_id + _DONE_MARKER)).make_empty_file()
        (attempts_dir / attempt_id).merge_into(folder)
        return not completed_ids


class FileTable(Relation):
    """A table with a declared schema, backed by the Parquet files at one location."""

    def __init__(
        self, layer: Layer, name: str, schema: str, location: Location | None = None
    ):
        super().__init__(layer, name)
        self.schema = schema
        self.location = location or layer.folder / name

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing data."""
        self.layer.create()
        if not self.location.exists():
            self.location.make_folder()
        self._create_table(self.location.uri, self.schema)

    def publish(self) -> None:
        self.create()

    def refresh(self) -> None:
        """Refresh cached metadata so that SQL queries and views see newly added files."""
        self.spark.catalog.refreshTable(self.sql_name)

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(self.location.uri, recursiveFileLookup=True)

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the existing rows and all rows appended later."""
        reader = self.spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # File streams accept a single file only as a glob; this pattern also matches a folder.
        parent, _, name = self.location.uri.rpartition("/")
        return reader.options(**STREAM_ALL_FILES_OPTIONS).parquet(
            f"{parent}/{{{name}}}"
        )


class AppendOnlyTable(FileTable):
    """An append-only table. Appends record their latest ``loaded_at`` in ``load_times``, if set."""

    load_times: LoadTimeIndex | None = None

    def append(self, df: DataFrame, load: Load | None = None) -> int:
        """Append ``df``, matching columns by name, and return its row count."""
        fields = StructType.fromDDL(self.schema).fields
        metrics = [
            count("*").alias("n"),
            *([LoadTimeIndex.of_rows()] if self.load_times else []),
        ]
        observation = Observation()
        conformed_df = df.select(*[col(f.name).cast(f.dataType) for f in fields])
        conformed_df = conformed_df.observe(observation, *metrics)
        self.create()
        if not (load or Load()).write(conformed_df, self.location):
            # A replayed micro-batch must still be evaluated so that streaming state includes it.
            conformed_df.write.format("noop").mode("append").save()
        if self.load_times:
            self.load_times.note(observation.get["latest"])
        self.refresh()
        return observation.get["n"]

    def read_load(self, load: Load) -> DataFrame:
        """Read the rows of one load without listing the files of other loads."""
        folder = self.location / load.subfolder
        paths = [folder.uri] if folder.exists() else []
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_without(self, load: Load) -> DataFrame:
        """Read all rows except those written by an earlier attempt at ``load``."""
        return self.read().where(~load.wrote_row())


class HistoryBackedTable(AppendOnlyTable):
    """An append-only table built on the existing Parquet data at ``history``.

    The historical data is read in place and never modified. In SQL, the table is exposed as a view
    over the historical and appended rows.
    """

    def __init__(
        self,
        layer: Layer,
        name: str,
        schema: str,
        location: Location,
        history: Location,
    ):
        super().__init__(layer, name, schema, location)
        self._history = FileTable(layer, f"{name}_history", schema, history)
        self._appended = FileTable(layer, f"{name}_appended", schema, location)

    def create(self) -> None:
        if not self._history.location.exists():
            raise FileNotFoundError(
                f"There is no table at {self._history.location.uri}."
            )
        if self.kind() is None:
            tables = [self._history, self._appended]
            for table in tables:
                table.create()
            self._list_as_view(
                " UNION ALL ".join(f"TABLE {table.sql_name}" for table in tables)
            )

    def refresh(self) -> None:
        self._appended.refresh()

    def read(self) -> DataFrame:
        history_df = self._history.read()
        return (
            history_df.unionByName(self._appended.read())
            if self.location.exists()
            else history_df
        )

    def read_without(self, load: Load) -> DataFrame:
        return self._history.read().unionByName(
            self._appended.read().where(~load.wrote_row())
        )

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        self.create()
        history_df = self._history.read_stream(files_per_batch)
        return history_df.unionByName(self._appended.read_stream(files_per_batch))
