"""Streaming ingestion metrics and data quality alerts, backed by Spark's state store.

No watermark is set because files can be loaded days late and must still be counted. Each job
resumes from its checkpoint, and its sink is idempotent, so retried batches are not counted twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from bookhouse.functions.faults import price_invalid, rating_out_of_range
from bookhouse.functions.lineage import schedule_slot, slot_start
from bookhouse.functions.numbers import parse_double, parse_integer
from bookhouse.ingest.routing import route_counts, union_raw_tables
from bookhouse.storage.warehouse import MONITORING, Warehouse
from bookhouse.streaming.running import start


class LoadWindows:
    """Counts of valid, duplicate and invalid rows per scheduled run."""

    SCHEMA = (
        "window_start timestamp_ntz, window_end timestamp_ntz, n_valid bigint, "
        "n_duplicates bigint, n_invalid bigint, rejected_share double"
    )

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(
            MONITORING, "load_windows", ["window_start"], self.SCHEMA
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def follow(
        self, raw_streams: dict[str, DataFrame], poll: bool = False
    ) -> StreamingQuery:
        """Start a query that upserts the windows updated by each micro-batch of ``raw_streams``."""
        n_rejected = col("n_duplicates") + col("n_invalid")
        window_counts = (
            union_raw_tables(raw_streams)
            .where(col("loaded_at").isNotNull())
            .groupBy(schedule_slot().alias("slot"))
            .agg(*route_counts())
            .select(
                slot_start(col("slot")).alias("window_start"),
                slot_start(col("slot") + 1).alias("window_end"),
                "n_valid",
                "n_duplicates",
                "n_invalid",
                (n_rejected / (n_rejected + col("n_valid"))).alias("rejected_share"),
            )
        )
        writer = window_counts.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.table.apply_changes(batch_df)
        )
        return start(writer, self.warehouse, self.table.name, poll)


class QualityAlerts:
    """Alerts for files with at least ``min_rows`` rows where over half fail the same check."""

    SCHEMA = "source_file string, fault string, n_rows bigint, n_faulty bigint"

    def __init__(self, warehouse: Warehouse, min_rows: int = 10):
        self.warehouse = warehouse
        self.min_rows = min_rows
        key = ["source_file", "fault"]
        self.table = warehouse.table(MONITORING, "quality_alerts", key, self.SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def follow(self, raw_stream: DataFrame, poll: bool = False) -> StreamingQuery:
        """Start a query that raises, updates or clears alerts for the files in each micro-batch."""
        checks = {
            "null_type": col("type").isNull(),
            "null_location": col("location").isNull(),
            "rating_range": rating_out_of_range(parse_double("rating")),
            "bad_price": price_invalid(parse_integer("price")),
        }
        failure_counts = [
            count_if(condition).alias(name) for name, condition in checks.items()
        ]
        alert_candidates = (
            raw_stream.groupBy("source_file")
            .agg(count("*").alias("n_rows"), *failure_counts)
            .unpivot(["source_file", "n_rows"], list(checks), "fault", "n_faulty")
            # Lower failure counts can never have raised an alert, so there is nothing to clear.
            .where(col("n_faulty") * 2 > self.min_rows)
        )
        is_active = (col("n_rows") >= self.min_rows) & (
            col("n_faulty") * 2 > col("n_rows")
        )
        writer = alert_candidates.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.table.apply_changes(batch_df, delete=~is_active)
        )
        return start(writer, self.warehouse, self.table.name, poll)
