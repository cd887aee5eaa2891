"""JSON deliveries: one object per file, whose ``bookings`` array holds the records.

Any other file is treated as corrupt. No record in a valid file is rejected: numbers and other
non-string values keep their original text, and missing or misplaced fields become null.

Typical files are parsed in the JVM with the declared schema. Documents that the JVM parser rejects
fall back, in the same pass, to an exact scanner. Only the scanner can classify a file as corrupt.
"""

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    is_valid_utf8,
    lit,
    posexplode,
    rtrim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from bookhouse.functions import json_text
from bookhouse.functions.json_scanner import NULL, Value, scan
from bookhouse.schemas import RECORD_COLUMNS

BOOKING_FIELDS = ("booking_id", "type", "location")
METADATA_FIELDS = ("name", "category", "rating", "price")

DOCUMENT_SCHEMA = """
    bookings: array<struct<
        booking_id: string, type: string, location: string,
        metadata: struct<name: string, category: string, rating: string, price: string>>>
"""

# Nesting levels: root object, bookings array, booking and metadata.
DOCUMENT_DEPTH = 4


def with_bookings(documents: DataFrame) -> DataFrame:
    """Add a ``bookings`` array parsed from ``content``, or null if the file is corrupt."""
    data_type = StructType.fromDDL(DOCUMENT_SCHEMA)["bookings"].dataType

    @arrow_udf(data_type)
    def scan_bookings(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_scan_bookings, texts.to_pylist()), to_arrow_type(data_type)
        )

    # Marked nondeterministic so the optimizer does not copy the UDF and JVM parser into filters.
    fallback_bookings = scan_bookings.asNondeterministic()(
        content_to_scan(unless=col("declared"))
    )
    parsed_df = documents.withColumn("declared", declared_bookings()).withColumn(
        "scanned", fallback_bookings
    )
    return parsed_df.select(
        *documents.columns, coalesce("declared", "scanned").alias("bookings")
    )


@cache
def declared_bookings() -> Column:
    """Return the ``bookings`` array of ``content``, or null if the JVM cannot parse it exactly."""
    content = col("content")
    text = when(is_valid_utf8(content), json_text.quote_values(content, RECORD_COLUMNS))
    return json_text.parse_object(text, DOCUMENT_SCHEMA)["bookings"]


def content_to_scan(unless: Column) -> Column:
    """Return ``content`` if it is valid UTF-8 ending in ``}`` and ``unless`` is null, else null."""
    content = col("content")
    ends_with_brace = rtrim(content, lit(" \t\r\n")).endswith("}")
    return when(
        unless.isNull(), when(is_valid_utf8(content) & ends_with_brace, content)
    )


def as_declared(element: Value) -> dict:
    """Convert a scanned element to a dict that matches the declared schema."""

    def extract_fields(value: Value, names: tuple[str, ...]) -> dict[str, str | None]:
        return {name: value.members.get(name, NULL).text() for name in names}

    metadata = extract_fields(element.members.get("metadata", NULL), METADATA_FIELDS)
    return extract_fields(element, BOOKING_FIELDS) | {"metadata": metadata}


def record_fields(booking: Column) -> dict[str, Column]:
    """Return the seven string fields of a ``bookings`` element, keyed by column name."""
    top_level_fields = {name: booking[name] for name in BOOKING_FIELDS}
    return top_level_fields | {
        name: booking["metadata"][name] for name in METADATA_FIELDS
    }


def json_records(documents: DataFrame) -> DataFrame:
    """Flatten ``(source_file, content)`` rows to one raw record per booking, with ``position``.

    Corrupt files produce no rows.
    """
    record_columns = [
        column.alias(name) for name, column in record_fields(col("booking")).items()
    ]
    return (
        with_bookings(documents)
        .select("source_file", posexplode("bookings").alias("position", "booking"))
        .select("source_file", "position", *record_columns)
    )


def _scan_bookings(text: str | None) -> list[dict] | None:
    root = scan(text or "", DOCUMENT_DEPTH) or NULL
    elements = root.members.get("bookings", NULL).elements
    return elements and list(map(as_declared, elements))
