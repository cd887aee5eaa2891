"""Track a table's latest load time in a sidecar index to avoid a table scan on each run."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookhouse.storage.files import Location


class LoadTimeIndex:
    """An index of load timestamps, stored as empty marker files in one directory per day."""

    def __init__(self, location: Location):
        self._days = location / "days"
        self._complete = location / "complete"

    @staticmethod
    def of_rows() -> Column:
        """Return ``max(loaded_at)`` for :meth:`note`, as a string to avoid time zone conversion."""
        return F.max("loaded_at").cast("string").alias("latest")

    def note(self, load_time: datetime | str | None) -> None:
        if load_time is not None:
            load_time = datetime.fromisoformat(str(load_time))
            marker = self._days / f"{load_time.date()}/{load_time:%H%M%S.%f}"
            if not marker.exists():
                marker.make_empty_file()

    def latest(self, read_table: Callable[[], DataFrame]) -> datetime | None:
        """Return the latest load time. Only the first call scans the table, for unindexed rows."""
        if not self._complete.exists():
            self.note(read_table().agg(self.of_rows()).first()[0])
            self._complete.make_empty_file()
        for day in reversed(self._days.names() if self._days.exists() else []):
            if times := (self._days / day).names():
                return datetime.fromisoformat(f"{day}T{times[-1]}")
        return None
