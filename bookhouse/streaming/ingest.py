"""Streaming ingestion from the drop folder, loading each file once as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bookhouse.ingest.loader import load_files
from bookhouse.ingest.routing import NullIds
from bookhouse.sources.deliveries import materialize_file_list
from bookhouse.sources.drop_folder import DropFolder
from bookhouse.storage.append_only import AppendOnlyTable, Load
from bookhouse.storage.warehouse import MONITORING, Warehouse
from bookhouse.streaming.running import batch_key, start


def watch_folder(
    folder: DropFolder,
    warehouse: Warehouse,
    poll: bool = False,
    null_ids: NullIds = NullIds.FIRST_INVALID,
) -> StreamingQuery:
    """Stream the folder's JSON and Parquet files into the raw tables.

    Each micro-batch is one load: its files are read with the declared schemas, routed, timestamped
    and marked as processed. A retried batch keeps existing output and completes only the remaining
    work. The stream shares the ledger with the batch loader, so either can take over from the
    other. Corrupt files are reported and left out of the ledger; a batch load picks them up once
    they are fixed.

    Spark's file source ignores files whose names start with an underscore, so each batch lists
    these hidden files separately and records them, as the checkpoint does for other files.
    """
    hidden_file_log = AppendOnlyTable(
        warehouse.layer(MONITORING), "unseen_by_stream", "path string"
    )

    def load_unprocessed_files(files: DataFrame, load: Load) -> None:
        unprocessed = materialize_file_list(
            files.subtract(warehouse.ledger.read_without(load))
        )
        if unprocessed.n_rows:
            load_files(folder, unprocessed, warehouse, load, null_ids)

    def load_hidden_files(load: Load) -> None:
        hidden_files = folder.listing("_*").where(folder.is_eligible())
        if not hidden_files.isEmpty():
            hidden_file_log.append(hidden_files.subtract(warehouse.ledger.read()), load)
            load_unprocessed_files(hidden_file_log.read_load(load), load)

    def on_batch(new_files: DataFrame, batch_id: int) -> None:
        load_id = batch_key(new_files, batch_id)
        load_unprocessed_files(new_files, Load(id=load_id, repeatable=True))
        load_hidden_files(Load(id=f"{load_id}-unseen", repeatable=True))

    warehouse.setup()
    return start(
        folder.arrivals().writeStream.foreachBatch(on_batch), warehouse, "folder", poll
    )
