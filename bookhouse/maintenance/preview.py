"""Dry run of the next load, showing how pending files would affect the mart and quality gates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, struct

from bookhouse.functions.lineage import timestamp_ntz_literal
from bookhouse.maintenance.merge import KEPT, compute_staging_changes
from bookhouse.operators.lookup import Lookup
from bookhouse.plans.mart import in_mart, mart_rating
from bookhouse.plans.staging import stage
from bookhouse.quality.diagnosis import blocks_gates
from bookhouse.schemas import VALID, VALUE_COLUMNS
from bookhouse.storage.scratch import materialize


def preview_load(routed: DataFrame, staging: DataFrame) -> DataFrame:
    """Summarize each file in ``routed`` that would write to ``staging``, without loading it.

    ``n_staged`` counts the rows that would be staged. Of those, ``n_inserted``, ``n_updated`` and
    ``n_deleted`` count the resulting mart changes, and ``n_blocking`` the rows that would fail a
    quality gate and stop the run. The raw table is append-only, so files with blocking rows
    should be quarantined before the load.

    Only the latest row per id in ``staging`` is used, so cleaned raw rows can be passed instead.
    """
    valid = routed.where(col("route") == VALID)
    incoming = materialize(
        stage(valid.withColumn("loaded_at", timestamp_ntz_literal(datetime.max)))
    )
    incoming_ids = Lookup.measured(incoming.select("booking_id"), ["booking_id"])

    was_in_mart = in_mart(col("stored.type"))
    is_in_mart = in_mart(col("type"))
    has_changed = ~_mart_values("stored.").eqNullSafe(_mart_values())
    return (
        compute_staging_changes(materialize(incoming_ids.keep(staging)), incoming)
        .where(col("action") != KEPT)
        .groupBy("source_file")
        .agg(
            count("*").alias("n_staged"),
            count_if(is_in_mart & ~was_in_mart).alias("n_inserted"),
            count_if(is_in_mart & was_in_mart & has_changed).alias("n_updated"),
            count_if(~is_in_mart & was_in_mart).alias("n_deleted"),
            count_if(blocks_gates()).alias("n_blocking"),
        )
    )


def _mart_values(prefix: str = "") -> Column:
    values = {name: col(prefix + name) for name in VALUE_COLUMNS}
    values["rating"] = mart_rating(values["rating"])
    return struct(*[value.alias(name) for name, value in values.items()])
