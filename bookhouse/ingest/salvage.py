"""Recovery of complete records from truncated or incorrectly structured JSON deliveries."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    posexplode,
    size,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from bookhouse.functions.json_scanner import NULL, Value, scan, scan_prefix
from bookhouse.sources.json_deliveries import (
    BOOKING_FIELDS,
    DOCUMENT_DEPTH,
    DOCUMENT_SCHEMA,
    as_declared,
    record_fields,
    with_bookings,
)
from bookhouse.storage.scratch import materialize_with_metrics
from bookhouse.storage.warehouse import QUARANTINE, Warehouse

log = logging.getLogger(__name__)

UNRECOVERED_FILES_TABLE = "unrecovered_files"


def salvage_records(documents_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Recover records from broken documents, with their ``position`` and ``damage`` type.

    ``damage`` is the first match among ``root_array``, ``other_member`` (an object with one array,
    under another key), ``json_lines`` and ``cut_off``. Only complete objects with at least one
    declared field are recovered. Nothing is loaded and source files are not modified. A table in
    the quarantine layer is overwritten with the broken files that yield no records.
    """
    result_schema = StructType.fromDDL(f"damage: string, {DOCUMENT_SCHEMA}")

    @arrow_udf(result_schema)
    def salvage_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_salvage_document, texts.to_pylist()), to_arrow_type(result_schema)
        )

    # Truncation may split a multi-byte character.
    text = make_valid_utf8(coalesce("content", lit("")))
    broken_df = with_bookings(documents_df).where(col("bookings").isNull())
    salvaged_df = broken_df.select("source_file", salvage_udf(text).alias("found"))
    is_unrecovered = size(array_compact("bookings")) == 0
    files_df, metrics = materialize_with_metrics(
        salvaged_df.select("source_file", "found.*"),
        n_broken=count("*"),
        n_lost=count_if(is_unrecovered),
    )
    warehouse.store(
        QUARANTINE,
        UNRECOVERED_FILES_TABLE,
        files_df.where(is_unrecovered).drop("bookings"),
    )
    log.info("%(n_lost)d of %(n_broken)d broken files gave no record.", metrics)

    record_columns = [
        text.alias(name) for name, text in record_fields(col("booking")).items()
    ]
    return (
        files_df.select(
            "source_file", "damage", posexplode("bookings").alias("position", "booking")
        )
        .where(col("booking").isNotNull())
        .select("source_file", "position", "damage", *record_columns)
    )


def _salvage_document(text: str) -> tuple[str | None, list[dict | None]]:
    damage_type, candidates = _find_candidate_records(text)
    declared_fields = {*BOOKING_FIELDS, "metadata"}
    return damage_type, [
        as_declared(record) if declared_fields & set(record.members) else None
        for record in candidates
    ]


def _find_candidate_records(text: str) -> tuple[str | None, list[Value]]:
    root = scan_prefix(text, DOCUMENT_DEPTH)
    if root is None:
        lines = [
            scan(line, DOCUMENT_DEPTH)
            for line in text.split("\n")
            if line.strip(" \t\r")
        ]
        return ("json_lines", lines) if len(lines) > 1 and all(lines) else (None, [])
    if root.end is None:
        elements = root.members.get("bookings", NULL).elements or []
        return "cut_off", [element for element in elements if element.end]
    if root.first == "[":
        return "root_array", root.elements
    arrays = [
        member.elements for member in root.members.values() if member.first == "["
    ]
    return ("other_member", arrays[0]) if len(arrays) == 1 else (None, [])
