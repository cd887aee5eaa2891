"""Feed audits: load gaps, freshness and cross-feed overwrites."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lead, lit, struct

from bookhouse.functions.lineage import feed, schedule_slot, sent_at, slot_start
from bookhouse.operators.lookup import Lookup
from bookhouse.operators.newest import get_latest_per_booking
from bookhouse.operators.skew import salted_join
from bookhouse.plans.staging import clean
from bookhouse.schemas import RUN_INTERVAL_MINUTES, VALUE_COLUMNS
from bookhouse.storage.scratch import materialize


def find_feed_gaps(raw: DataFrame) -> DataFrame:
    """Find gaps of one or more scheduled runs between consecutive loads of each feed."""
    slot = col("slot")
    next_slot = col("next_slot")
    return (
        raw.where(col("loaded_at").isNotNull())
        .select(feed().alias("feed"), schedule_slot().alias("slot"))
        # Deduplicate so the window processes one row per feed and run, regardless of data volume.
        .distinct()
        .withColumn(
            "next_slot", lead(slot).over(Window.partitionBy("feed").orderBy(slot))
        )
        .where(next_slot > slot + 1)
        .select(
            "feed",
            slot_start(slot + 1).alias("gap_start"),
            slot_start(next_slot).alias("gap_end"),
            (next_slot - slot - 1).alias("missed_runs"),
        )
    )


def compute_feed_freshness(
    raw: DataFrame,
    late_threshold: timedelta = timedelta(minutes=2 * RUN_INTERVAL_MINUTES),
) -> DataFrame:
    """Compute freshness and load delay metrics per feed.

    ``runs_behind`` counts the scheduled runs from a feed's last load to the last load of any feed.
    A file's delay is the time from the send timestamp in its name to its first load. ``n_timed``
    counts files with both timestamps, and ``n_late`` those whose delay exceeds ``late_threshold``.
    """
    delay = col("delay")
    delay_minutes = delay.cast("decimal(20, 6)").cast("double") / 60
    feed_stats = materialize(
        raw.groupBy("source_file")
        .agg(
            (F.min("loaded_at") - sent_at()).alias("delay"),
            F.max("loaded_at").alias("loaded_at"),
        )
        .groupBy(feed().alias("feed"))
        .agg(
            count("*").alias("n_files"),
            count(delay).alias("n_timed"),
            count_if(delay > lit(late_threshold)).alias("n_late"),
            avg(delay_minutes).alias("mean_delay_minutes"),
            F.max(delay_minutes).alias("max_delay_minutes"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )
    latest_slot = feed_stats.agg(F.max(schedule_slot())).scalar()
    freshness = feed_stats.withColumn("runs_behind", latest_slot - schedule_slot())
    return freshness.withColumnRenamed("loaded_at", "last_loaded_at")


def count_cross_feed_overwrites(raw: DataFrame) -> DataFrame:
    """Count, per feed pair, the bookings where one feed's row overwrites the other's in staging.

    Staging assumes that an id identifies the same booking across feeds. ``n_conflicting`` counts
    bookings where the overwritten feed's latest values differ from the staged values; a high count
    suggests overlapping id ranges.
    """
    cleaned = clean(raw, feed().alias("feed"))
    # Shuffle only ids and feeds to find the few bookings whose values need to be compared.
    shared_ids = (
        cleaned.groupBy("booking_id")
        .agg((F.min("feed") != F.max("feed")).alias("is_shared"))
        .where("is_shared AND booking_id IS NOT NULL")
        .select("booking_id")
    )
    shared_id_rows = Lookup.stored(shared_ids, ["booking_id"]).keep(cleaned)
    latest_per_feed = materialize(
        get_latest_per_booking(shared_id_rows, within=["feed"])
    )
    values = struct(*VALUE_COLUMNS)
    staged_values = get_latest_per_booking(latest_per_feed).select(
        "booking_id", "feed", values.alias("kept")
    )
    feed_values = latest_per_feed.select(
        "booking_id", col("feed").alias("overwritten"), values.alias("sent")
    )
    return (
        salted_join(feed_values, staged_values, ["booking_id"])
        .where("feed != overwritten")
        .groupBy("feed", col("overwritten").alias("overwritten_feed"))
        .agg(
            count("*").alias("n_bookings"),
            count_if(col("kept") != col("sent")).alias("n_conflicting"),
        )
    )
