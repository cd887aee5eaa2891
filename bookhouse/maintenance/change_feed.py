"""Change data capture (CDC) for keeping a downstream replica of the mart in sync."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from bookhouse.schemas import VALUE_COLUMNS
from bookhouse.storage.versioned import VersionedTable
from bookhouse.storage.warehouse import MARTS, Warehouse

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
CHANGES_TABLE = "mart_changes"


def diff_marts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per booking that differs between two marts, with its ``change_type``.

    Values come from ``new``, or from ``old`` for deletes. Reloading a booking with the same values
    is not a change. All comparisons are null-safe, including on the join key.
    """

    def nest_values(mart: DataFrame, name: str) -> DataFrame:
        return mart.select(
            col("booking_id").alias(f"{name}_id"), struct(*VALUE_COLUMNS).alias(name)
        )

    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    return (
        nest_values(old, "old")
        .join(nest_values(new, "new"), col("old_id").eqNullSafe(col("new_id")), "full")
        .where(~before.eqNullSafe(after))
        .select(
            coalesce("new_id", "old_id").alias("booking_id"),
            change_type.alias("change_type"),
            *[coalesce(after, before)[name].alias(name) for name in VALUE_COLUMNS],
        )
    )


def apply_mart_changes(replica: VersionedTable, changes: DataFrame) -> None:
    replica.apply_changes(changes, delete=col("change_type") == DELETE)


def sync_copy(
    warehouse: Warehouse, mart: DataFrame, replica: VersionedTable
) -> DataFrame:
    """Store, apply and return the changes needed to sync ``replica`` with ``mart``."""
    changes = warehouse.store(MARTS, CHANGES_TABLE, diff_marts(replica.read(), mart))
    apply_mart_changes(replica, changes)
    return changes
