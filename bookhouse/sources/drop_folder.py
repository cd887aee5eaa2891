"""The drop folder where senders deliver their files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract, replace, url_decode

from bookhouse.functions.lineage import FILE_SCHEME
from bookhouse.operators.lookup import Lookup
from bookhouse.settings import session_settings, clone_session
from bookhouse.sources import direct_access
from bookhouse.sources.deliveries import (
    IN_LARGE_FILE,
    JSON,
    PARQUET,
    ParquetReadMode,
    Deliveries,
    FileContents,
    file_format,
    materialize_file_list,
)
from bookhouse.sources.parquet_deliveries import DELIVERY_SCHEMA, to_raw_records
from bookhouse.sources.parquet_footers import Layout, group_by_layout, inspect_files
from bookhouse.storage.append_only import STREAM_ALL_FILES_OPTIONS
from bookhouse.storage.files import Location
from bookhouse.storage.frames import create_small_dataframe
from bookhouse.storage.scratch import union_frame_groups

# The fixed schema of Spark's binaryFile source.
_WHOLE_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class DropFolder(Deliveries):
    """A folder on any file system that both Spark and Arrow can access from the executors.

    A delivery is a top-level entry in the folder. ``NAME.parquet`` may itself be a folder of part
    files, as written by Spark. Senders must move a delivery into place only once it is complete.

    ``known_as`` is the folder's canonical path in the ledger and in lineage. Set it if the folder
    has several mount points or has moved, so that its files are not reloaded.

    The folder is listed, read and loaded in batches of at most ``files_per_load``. This limits the
    number of file names held in Python at a time, and the work repeated after a failure.

    A declared column missing from a Parquet file is read as null, or makes the file invalid if
    ``all_columns`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        known_as: str | None = None,
        files_per_load: int = 100_000,
        all_columns: bool = False,
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self.path = (known_as or self.location.uri.removeprefix("file:")).rstrip("/")
        self.scheme = FILE_SCHEME if self.path.startswith("/") else ""
        self.files_per_load = files_per_load
        self.all_columns = all_columns

    def listing(self, pattern: str = "*") -> DataFrame:
        """List the entries whose name matches the glob ``pattern``."""
        pages = self.location.pages_of_names(self.files_per_load, pattern)
        (listing_df,) = union_frame_groups([self.named(names)] for names in pages)
        return listing_df

    def named(self, names: Sequence[str]) -> DataFrame:
        """Build a listing from the given entry names."""
        return create_small_dataframe(
            self.spark, [(f"{self.path}/{name}",) for name in names], "path string"
        )

    def arrivals(self) -> DataFrame:
        """Stream the ``path`` of each eligible delivery, once per file in the delivery.

        Like all Spark file sources, the stream skips names that begin with an underscore. Every
        trigger produces a micro-batch, even an empty one, so that callers can check for such files.
        """
        session = clone_session(self.spark, self._listing_settings())
        heartbeat_df = session.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        files_df = session.readStream.load(
            self.location.uri,
            "binaryFile",
            _WHOLE_FILE_SCHEMA,
            pathGlobFilter=f"*.{{{JSON},{PARQUET}}}",
            maxFilesPerTrigger=self.files_per_load,
            **STREAM_ALL_FILES_OPTIONS,
        )
        entries_df = files_df.select(self._entry()).union(
            heartbeat_df.selectExpr("string(value)")
        )
        return self._with_lineage(entries_df).where(self.is_eligible()).select("path")

    def all_json_documents(self) -> DataFrame:
        return self.open(
            materialize_file_list(self.listing(f"*.{JSON}"))
        ).json_documents

    def all_parquet_rows(self) -> DataFrame:
        """Return all Parquet rows as strings, since column types may differ between files."""
        contents = self.open(materialize_file_list(self.listing(f"*.{PARQUET}")))
        return contents.parquet_records.drop(IN_LARGE_FILE)

    def check_parquet_files(self) -> DataFrame:
        """Decode each eligible Parquet file and report its row count and schema, or its error."""
        files_df = self.listing().where(self.is_eligible() & (file_format() == PARQUET))
        entries_df = files_df.select(self.relative_path().alias("entry"))
        entries_df = entries_df.repartition(self.spark.sparkContext.defaultParallelism)
        inspection_df = inspect_files(
            entries_df, self.location.uri, True, self.all_columns
        )
        return self._with_lineage(inspection_df).select(
            "path", "n_rows", "schema", "problem"
        )

    def open(
        self, files: Lookup, read_mode: ParquetReadMode = ParquetReadMode.FOOTERS
    ) -> FileContents:
        def open_batch(batch: Lookup) -> FileContents:
            names_df = batch.table.where(self.is_top_level()).select(
                self.relative_path()
            )
            return self.open_names([name for (name,) in names_df.collect()], read_mode)

        return FileContents(*union_frame_groups(map(open_batch, self.shares(files))))

    def open_names(
        self, names: Sequence[str], read_mode: ParquetReadMode = ParquetReadMode.FOOTERS
    ) -> FileContents:
        """Read the folder entries with the given names. See :meth:`open`."""
        parquet_names = [name for name in names if name.endswith(f".{PARQUET}")]
        groups = group_by_layout(
            self.spark, self.location.uri, parquet_names, read_mode, self.all_columns
        )
        groups = groups or {Layout(DELIVERY_SCHEMA): []}
        record_dfs = [
            self._parquet_records(layout, group) for layout, group in groups.items()
        ]
        valid_names = [name for group in groups.values() for name in group]
        return FileContents(
            json_documents=self._json_documents(names),
            parquet_records=reduce(DataFrame.unionByName, record_dfs),
            sound_parquet_files=self.with_source_file(self.named(valid_names)),
        )

    def _json_documents(self, names: Sequence[str]) -> DataFrame:
        json_names = [name for name in names if name.endswith(f".{JSON}")]
        supported_names = [
            name for name in json_names if not direct_access.is_awkward(name)
        ]
        files_df = self._scan(supported_names, "binaryFile", _WHOLE_FILE_SCHEMA)
        documents_df = files_df.select(col("content").cast("string"), self._entry())
        if unsupported_names := list(filter(direct_access.is_awkward, json_names)):
            fallback_df = direct_access.read_texts(
                self.spark, self.location.uri, unsupported_names
            )
            documents_df = documents_df.unionByName(fallback_df)
        return self._with_lineage(documents_df).where(self.is_top_level())

    def _parquet_records(self, layout: Layout, names: Sequence[str]) -> DataFrame:
        if layout.through_arrow:
            df = direct_access.read_rows(
                self.spark, self.location.uri, names, layout.schema
            )
        else:
            df = self._scan(names, "parquet", layout.schema).select("*", self._entry())
        return to_raw_records(
            self._with_lineage(df), lit(layout.is_large).alias(IN_LARGE_FILE)
        )

    def _scan(self, names: Sequence[str], source_format: str, schema: str) -> DataFrame:
        paths = [f"{self.location.uri}/{name}" for name in names]
        with session_settings(self.spark, self._listing_settings()):
            return self.spark.read.load(
                paths, source_format, schema, recursiveFileLookup=True
            )

    def _listing_settings(self) -> dict[str, int]:
        """Return settings that cap listing parallelism; by default Spark runs one task per path."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}

    def _entry(self) -> Column:
        """Return the folder-relative path of the delivery that a scanned row belongs to."""
        depth = len([part for part in self.location.uri.split("/") if part])
        entry_pattern = rf"^(?:[^/]++/++){{{depth}}}([^/]*\.{PARQUET}(?=/)|.*)"
        encoded_entry = regexp_extract("_metadata.file_path", entry_pattern, 1)
        # Escape "+": it is literal in a file URI, but url_decode would turn it into a space.
        return url_decode(replace(encoded_entry, lit("+"), lit("%2B"))).alias("entry")

    def _with_lineage(self, df: DataFrame) -> DataFrame:
        path = concat(lit(f"{self.path}/"), "entry")
        return self.with_source_file(df.withColumn("path", path).drop("entry"))


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw records of a single file, as JSON or Parquet depending on its extension."""
    if not path.endswith((f".{JSON}", f".{PARQUET}")):
        raise ValueError(
            f"Cannot read {path}: a delivery must end in .{JSON} or .{PARQUET}."
        )
    parent, _, name = path.rpartition("/")
    folder = DropFolder(spark, parent or ".")
    if not (folder.location / name).exists():
        raise FileNotFoundError(f"Cannot read {path}: there is no such file.")
    return folder.open_names([name]).records()
