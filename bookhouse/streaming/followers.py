"""Named entry points for the streaming queries that consume a warehouse's raw tables.

Each query resumes from its checkpoint and, unless ``poll`` is set, stops after processing all
available data.
"""

from pyspark.sql.streaming import StreamingQuery

from bookhouse.storage.warehouse import Warehouse
from bookhouse.streaming.monitors import LoadWindows, QualityAlerts
from bookhouse.streaming.replays import DistinctRecords
from bookhouse.streaming.staging import MartTotals, stream_staging_upserts


def staging(warehouse: Warehouse, poll: bool = False) -> StreamingQuery:
    """Upsert into staging.stg_bookings, keeping the latest load regardless of arrival order."""
    return stream_staging_upserts(warehouse.bookings.read_stream(), warehouse, poll)


def stream_mart_totals(warehouse: Warehouse, poll: bool = False) -> StreamingQuery:
    """Maintain the mart's bookings, total price and mean rating per type in marts.live_totals."""
    return MartTotals(warehouse).follow(warehouse.bookings.read_stream(), poll)


def load_windows(warehouse: Warehouse, poll: bool = False) -> StreamingQuery:
    """Count the valid, duplicate and invalid rows of each run in monitoring.load_windows."""
    streams = {
        route: table.read_stream() for route, table in warehouse.raw_tables.items()
    }
    return LoadWindows(warehouse).follow(streams, poll)


def quality_alerts(warehouse: Warehouse, poll: bool = False) -> StreamingQuery:
    """Record files where most rows fail the same quality check in monitoring.quality_alerts."""
    return QualityAlerts(warehouse).follow(warehouse.bookings.read_stream(), poll)


def distinct_records(warehouse: Warehouse, poll: bool = False) -> StreamingQuery:
    """Append the first occurrence of each record to staging.distinct_records."""
    return DistinctRecords(warehouse).follow(warehouse.bookings.read_stream(), poll)
