"""Streaming deduplication: emit each distinct record once, even if it is reloaded or resent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from bookhouse.schemas import RECORD_COLUMNS
from bookhouse.storage.append_only import AppendOnlyTable, Load
from bookhouse.storage.warehouse import STAGING, Warehouse
from bookhouse.streaming.running import batch_key, start


class DistinctRecords:
    """An append-only table of records, deduplicated by exact match on all seven string columns."""

    SCHEMA = ", ".join(f"{column} string" for column in RECORD_COLUMNS)

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = AppendOnlyTable(
            warehouse.layer(STAGING), "distinct_records", self.SCHEMA
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def follow(self, raw_stream: DataFrame, poll: bool = False) -> StreamingQuery:
        """Start a query that appends the first occurrence of each record in ``raw_stream``.

        State is retained indefinitely. ``dropDuplicates`` would send every duplicate of a record
        to one task, whereas partial aggregation combines them before the shuffle.
        """
        new_records = (
            raw_stream.withColumn("batch_time", current_timestamp())
            .groupBy(*RECORD_COLUMNS)
            .agg(
                (F.min("batch_time") == F.max("batch_time")).alias("only_in_this_batch")
            )
            .where("only_in_this_batch")
        )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.append(
                batch_df, Load(id=batch_key(batch_df, batch_id), repeatable=True)
            )

        self.table.create()
        writer = new_records.writeStream.outputMode("update").foreachBatch(append_batch)
        return start(writer, self.warehouse, self.table.name, poll)
