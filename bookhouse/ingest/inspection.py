"""Validation and profiling of deliveries before loading, so issues can be reported to senders."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_prepend,
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    flatten,
    inline,
    lit,
    lower,
    struct,
    transform,
    when,
)

from bookhouse.functions import json_text
from bookhouse.functions.faults import price_invalid, rating_in_range, type_not_in
from bookhouse.functions.json_scanner import NULL, Value, scan
from bookhouse.functions.numbers import parse_double, parse_integer
from bookhouse.sources.json_deliveries import (
    BOOKING_FIELDS,
    DOCUMENT_DEPTH,
    METADATA_FIELDS,
    content_to_scan,
    with_bookings,
)
from bookhouse.storage.scratch import materialize
from bookhouse.storage.warehouse import QUARANTINE, Warehouse

BROKEN_FILES_TABLE = "broken_files"

# The fields in the declared schema, keyed by nesting level.
DECLARED_FIELDS = {
    "root": ("bookings",),
    "booking": (*BOOKING_FIELDS, "metadata"),
    "metadata": METADATA_FIELDS,
}


def quarantine_broken_files(documents_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each JSON file's status (``ok``, ``empty`` or ``broken``) and record count.

    Overwrites the quarantine table with the path and content of the currently broken files.
    """
    n_records = col("n_records")
    status = (
        when(n_records.isNull(), "broken").when(n_records == 0, "empty").otherwise("ok")
    )
    counts_df = with_bookings(documents_df).withColumn(
        "n_records", array_size("bookings")
    )
    status_df = materialize(
        counts_df.select(
            "path",
            status.alias("status"),
            n_records.cast("bigint"),
            when(n_records.isNull(), col("content")).alias("content"),
        )
    )
    broken_df = status_df.where(n_records.isNull()).select("path", "content")
    warehouse.store(QUARANTINE, BROKEN_FILES_TABLE, broken_df)
    return status_df.drop("content")


def count_delivery_issues(records_df: DataFrame) -> DataFrame:
    """Count the records with each known data quality issue, per source file."""
    has_id = col("booking_id").isNotNull()
    checks = {
        "n_bad_type": type_not_in(lower("type")),
        "n_null_location": col("location").isNull(),
        "n_bad_rating": col("rating").isNotNull()
        & ~rating_in_range(parse_double("rating")),
        "n_bad_price": price_invalid(parse_integer("price")),
    }
    id_counts_df = records_df.groupBy("source_file", "booking_id").agg(
        count("*").alias("n"),
        *[count_if(check).alias(name) for name, check in checks.items()],
    )
    return id_counts_df.groupBy("source_file").agg(
        F.sum("n").alias("n_records"),
        F.sum(when(has_id, 0).otherwise(col("n"))).alias("n_null_id"),
        F.sum(when(has_id, col("n") - 1).otherwise(0)).alias("n_repeated"),
        *[F.sum(name).alias(name) for name in checks],
    )


def profile_json_fields(documents_df: DataFrame) -> DataFrame:
    """Profile the field names and value types observed in valid JSON files, per nesting level.

    ``declared`` indicates whether a field is in the schema; other fields are dropped on load.
    """
    level = col("level")
    member = col("member")
    value = col("value")

    def extract_fields(level_name: str, json_object: Column) -> Column:
        def build_entry(pair: Column) -> Column:
            name = json_text.untag(pair["key"]).alias("member")
            return struct(
                lit(level_name).alias("level"), name, pair["value"].alias("value")
            )

        return transform(json_text.object_entries(json_object), build_entry)

    def null_if_invalid(root_fields: Column) -> Column:
        arrays = F.filter(
            root_fields, lambda entry: json_text.json_type(entry["value"]) == "array"
        )
        return when(array_contains(arrays["member"], "bookings"), root_fields)

    def explode_nested(level_name: str, name: str, children: Column) -> Column:
        """Emit a row for each field, followed by its ``children`` if the level and name match."""
        parent = struct(level, member, value)
        expanded = when(
            (level == level_name) & (member == name), array_prepend(children, parent)
        )
        return inline(coalesce(expanded, array(parent)))

    is_declared = lit(False)
    for level_name, names in DECLARED_FIELDS.items():
        is_declared |= (level == level_name) & member.isin(*names)

    @arrow_udf("string")
    def extract_structure_udf(texts: pa.Array) -> pa.Array:
        roots = (scan(text or "", DOCUMENT_DEPTH) or NULL for text in texts.to_pylist())
        return pa.array(
            [json.dumps(_extract_structure(root)) for root in roots], pa.string()
        )

    # Fall back to a structure-only outline for files that exceed the limits of Spark's parser.
    tagged_df = documents_df.withColumn(
        "tagged", json_text.tag_json_strings(col("content"))
    )
    tagged_df = tagged_df.withColumn(
        "outline", extract_structure_udf(content_to_scan(unless=col("tagged")))
    )
    root_fields = extract_fields(
        "root", coalesce("tagged", json_text.tag_json_strings(col("outline")))
    )
    booking_fields = transform(
        json_text.elements(value), lambda record: extract_fields("booking", record)
    )
    return (
        tagged_df.select("path", inline(json_text.let(root_fields, null_if_invalid)))
        .select(
            "path",
            explode_nested("root", "bookings", flatten(array_compact(booking_fields))),
        )
        .select(
            "path",
            explode_nested("booking", "metadata", extract_fields("metadata", value)),
        )
        .groupBy(level, member, json_text.json_type(value).alias("json_type"))
        .agg(count("*").alias("n_values"), count_distinct("path").alias("n_files"))
        .withColumn("declared", is_declared)
    )


def _extract_structure(value: Value) -> object:
    """Return the keys and types of a scanned value, replacing its data with placeholders."""
    if value.members:
        return {
            name: _extract_structure(member) for name, member in value.members.items()
        }
    if value.elements:
        return list(map(_extract_structure, value.elements))
    return {"{": {}, "[": [], '"': "", "t": True, "f": False, "n": None}.get(
        value.first, 0
    )
