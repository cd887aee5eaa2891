"""Matching of source files by shared booking ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from bookhouse.functions.numbers import parse_integer
from bookhouse.operators.components import (
    find_connected_components,
    with_group_aggregates,
)
from bookhouse.operators.set_similarity import find_similar_sets


def _ids_by_file(raw: DataFrame) -> DataFrame:
    return raw.select(
        "source_file", parse_integer("booking_id").alias("booking_id")
    ).dropna()


def find_redelivered_files(
    raw: DataFrame, threshold: float = 0.8, min_bookings: int = 10
) -> DataFrame:
    """Find file pairs whose booking id sets have a Jaccard similarity of at least ``threshold``.

    The load ledger tracks files by name only, so it does not detect renamed exports. Files with
    fewer than ``min_bookings`` ids are skipped because they can be similar by chance.
    """
    set_elements = _ids_by_file(raw).toDF("set", "element")
    pairs = find_similar_sets(set_elements, threshold, min_bookings)
    return pairs.withColumnsRenamed({"set_a": "file_a", "set_b": "file_b"})


def group_linked_files(raw: DataFrame) -> DataFrame:
    """Group files connected by shared bookings, returning each with its group's first file and size.

    All versions of a booking are in one group, so groups can be replayed or archived independently.
    """
    files = raw.select(col("source_file").alias("node")).distinct()
    components = find_connected_components(
        files, _ids_by_file(raw).toDF("node", "link")
    )
    return with_group_aggregates(
        components, F.min("node").alias("group_file"), count("*").alias("group_size")
    ).select(col("node").alias("source_file"), "group_file", "group_size")
