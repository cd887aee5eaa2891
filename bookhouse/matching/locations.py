"""Canonical spellings for locations, which staging does not normalize."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, md5, struct, trim

from bookhouse.operators.components import (
    find_connected_components,
    with_group_aggregates,
)
from bookhouse.operators.spelling import with_one_edit_links
from bookhouse.storage.scratch import materialize

# Shorter names that differ in one letter are usually different places.
MIN_LENGTH_FOR_TYPOS = 5


def find_canonical_spellings(
    df: DataFrame, match_key: Column | None = None
) -> DataFrame:
    """Return each distinct ``location`` with its ``n_rows`` and its group's most frequent spelling.

    Locations are linked if their ``match_key`` values are equal or one edit apart, and each
    connected component is a group. The key defaults to the lowercased, trimmed location.
    Locations with an empty key are excluded.
    """
    match_key = lower(trim("location")) if match_key is None else match_key
    location_counts = df.groupBy("location").agg(count("*").alias("n_rows"))
    # Materialize before filtering, or predicate pushdown would compute the key for every input row.
    spellings = materialize(location_counts.withColumn("form", match_key)).where(
        col("form") != ""
    )
    spellings = spellings.withColumn("node", md5("form"))
    links = with_one_edit_links(spellings, "form", MIN_LENGTH_FOR_TYPOS).select(
        "node", "link"
    )
    most_frequent = F.min(struct(-col("n_rows"), "location"))["location"]
    return with_group_aggregates(
        find_connected_components(spellings.drop("form"), links),
        most_frequent.alias("preferred"),
        count("*").alias("group_size"),
    ).select("location", "n_rows", "preferred", "group_size")
