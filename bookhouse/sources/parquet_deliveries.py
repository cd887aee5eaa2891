"""Parquet deliveries: flat files with typed columns."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from bookhouse.functions.numbers import double_text, float_text
from bookhouse.schemas import RECORD_COLUMNS

# The columns read from each file, with their usual types. Missing columns are read as null.
DELIVERY_TYPES = {
    "booking_id": "bigint",
    "type": "string",
    "location": "string",
    "name": "string",
    "category": "string",
    "rating": "double",
    "price": "double",
}
DELIVERY_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in DELIVERY_TYPES.items()
)


def to_raw_records(typed_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Cast typed rows to the raw layer's seven string columns, keeping ``source_file``."""
    column_types = {name.lower(): data_type for name, data_type in typed_df.dtypes}
    record_columns = [_as_text(name, column_types.get(name)) for name in RECORD_COLUMNS]
    return typed_df.select(*record_columns, "source_file", *extra_columns)


@cache
def _as_text(name: str, data_type: str | None) -> Column:
    formatter = {"double": double_text, "float": float_text}.get(data_type)
    return (formatter(col(name)) if formatter else col(name).cast("string")).alias(name)
