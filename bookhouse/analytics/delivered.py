"""Exploratory reports on a folder's source JSON files, without cleaning or deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from bookhouse.sources.deliveries import Deliveries
from bookhouse.sources.json_deliveries import json_records
from bookhouse.storage.scratch import materialize

ATTRACTION = "attraction"


def read_delivered_bookings(folder: Deliveries) -> DataFrame:
    """Read all top-level JSON files in the folder, including hidden and already loaded files."""
    return json_records(folder.all_json_documents().where(folder.is_top_level()))


def summarise_booking_types(folder: Deliveries) -> DataFrame:
    """Count records per raw type value, including null, and add the folder's attraction count."""
    records = read_delivered_bookings(folder)
    type_counts = materialize(
        records.groupBy("type").agg(count("*").alias("n_records"))
    )
    attraction_count = type_counts.where(col("type") == ATTRACTION).agg(
        zeroifnull(F.sum("n_records"))
    )
    return type_counts.withColumn("attraction_count", attraction_count.scalar())


def list_attractions(folder: Deliveries) -> DataFrame:
    """Return the name and location of each record whose type is exactly ``attraction``."""
    return (
        read_delivered_bookings(folder)
        .where(col("type") == ATTRACTION)
        .select("name", "location")
    )
