"""Shared helpers for starting streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bookhouse.schemas import RUN_INTERVAL_MINUTES
from bookhouse.settings import session_settings
from bookhouse.storage.warehouse import Warehouse

POLL_INTERVAL = f"{RUN_INTERVAL_MINUTES} minutes"

# These jobs have no watermark, so their state is unbounded and must be kept off-heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter, warehouse: Warehouse, job: str, poll: bool
) -> StreamingQuery:
    """Start or resume ``job``, triggering every 30 minutes if ``poll``, else ``availableNow``."""
    trigger = {"processingTime": POLL_INTERVAL} if poll else {"availableNow": True}
    conf = warehouse.spark.conf
    effective_conf = {
        name: conf.get(name, default) for name, default in _STATE_STORE_CONF.items()
    }
    with session_settings(warehouse.spark, effective_conf):
        return writer.trigger(**trigger).start(
            checkpointLocation=warehouse.checkpoint(job)
        )


def batch_key(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch identifier that is unique across streams and stable across retries."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"stream-{query_id}-{batch_id}"
