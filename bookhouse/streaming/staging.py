"""Streaming jobs that keep the staging table and mart totals up to date from raw rows.

Both jobs merge each micro-batch into a stored table, so late-arriving rows are handled correctly
no matter how late they are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from bookhouse.maintenance.merge import INSERTED, changes_for_batch
from bookhouse.plans.mart import apply_mart_rules
from bookhouse.schemas import BOOKING_COLUMNS, TYPED_SCHEMA
from bookhouse.storage.scratch import cached
from bookhouse.storage.versioned import VersionedTable
from bookhouse.storage.warehouse import MARTS, STAGING, Warehouse
from bookhouse.streaming.running import batch_key, start

# Store sums as decimals so that retracting a row introduces no rounding error.
_SUM_COLUMN_TYPES = {
    "n_bookings": "bigint",
    "n_rated": "bigint",
    "price_sum": "decimal(38, 0)",
    "rating_sum": "decimal(38, 20)",
}
_TOTALS_SCHEMA = ", ".join(
    [
        "type string",
        *map(" ".join, _SUM_COLUMN_TYPES.items()),
        "total_price bigint, avg_rating double",
    ]
    + ["batch string"]
)


def upsert_batch(staging: VersionedTable, raw_df: DataFrame) -> None:
    """Upsert one batch of raw rows into staging. This operation is idempotent."""
    with changes_for_batch(staging, raw_df) as changes_df:
        _store_changes(staging, changes_df)


def stream_staging_upserts(
    raw_df: DataFrame, warehouse: Warehouse, poll: bool = False
) -> StreamingQuery:
    """Upsert the stream ``raw_df`` into the warehouse's staging table."""
    writer = raw_df.writeStream.foreachBatch(
        lambda batch_df, _: upsert_batch(warehouse.staging, batch_df)
    )
    return start(writer, warehouse, "staging", poll)


class MartTotals:
    """Incrementally maintained booking count, total price and average rating of the mart, by type."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.totals = warehouse.table(MARTS, "live_totals", schema=_TOTALS_SCHEMA)
        # The version of each booking that the totals currently reflect.
        self.counted = warehouse.table(
            STAGING, "live_totals_rows", ["booking_id"], TYPED_SCHEMA
        )

    def read(self) -> DataFrame:
        return self.totals.read().select(
            "type", "n_bookings", "total_price", "avg_rating"
        )

    def follow(self, raw_df: DataFrame, poll: bool = False) -> StreamingQuery:
        """Publish updated totals after each micro-batch of the stream ``raw_df``."""
        writer = raw_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.add_batch(
                batch_df, batch_key(batch_df, batch_id)
            )
        )
        return start(writer, self.warehouse, self.totals.name, poll)

    def add_batch(self, raw_df: DataFrame, idempotency_key: str) -> None:
        """Add the batch's inserts and updates to the totals, and retract the rows they replace.

        The totals are written first, tagged with ``idempotency_key``. A retry therefore either
        finds its key and completes only the second write, or finds no changes left to apply.
        """
        with changes_for_batch(self.counted, raw_df) as changes_df, cached(changes_df):
            totals_df = self.totals.read()
            if totals_df.where(col("batch") == idempotency_key).isEmpty():
                updated_df = _apply_changes_to_totals(totals_df, changes_df)
                self.totals.replace(
                    updated_df.withColumn("batch", lit(idempotency_key))
                )
            _store_changes(self.counted, changes_df)


def _store_changes(table: VersionedTable, changes_df: DataFrame) -> None:
    """Write the changes, flagging the merge's inserts so readers need not identify them again."""
    is_inserted = (col("action") == INSERTED).alias("inserted")
    table.apply_changes(
        changes_df.select(*BOOKING_COLUMNS, is_inserted), is_new="inserted"
    )


def _apply_changes_to_totals(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    def apply_sign(amount: Column, name: str) -> Column:
        return (col("sign") * amount).cast(_SUM_COLUMN_TYPES[name]).alias(name)

    signed_df = changes_df.selectExpr(
        "stack(2, 1, type, rating, price, -1, stored.type, stored.rating, stored.price)"
        " AS (sign, type, rating, price)"
    )
    deltas_df = apply_mart_rules(signed_df).select(
        "type",
        apply_sign(lit(1), "n_bookings"),
        apply_sign(col("rating").isNotNull().cast("int"), "n_rated"),
        apply_sign(col("price"), "price_sum"),
        apply_sign(zeroifnull("rating"), "rating_sum"),
    )
    return (
        totals_df.select("type", *_SUM_COLUMN_TYPES)
        .unionByName(deltas_df)
        .groupBy("type")
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES])
        .where("n_bookings > 0")
        .withColumn("total_price", col("price_sum").try_cast("bigint"))
        .withColumn(
            "avg_rating", try_divide(col("rating_sum").cast("double"), "n_rated")
        )
    )
