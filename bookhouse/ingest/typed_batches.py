"""Appending records that another job has already read, without routing them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bookhouse.functions.numbers import nan_to_null
from bookhouse.sources.parquet_deliveries import to_raw_records
from bookhouse.storage.append_only import AppendOnlyTable, Load

log = logging.getLogger(__name__)


def append_batch(table: AppendOnlyTable, batch_df: DataFrame) -> int:
    """Append a batch to a raw table as strings, set ``loaded_at``, and return the count written.

    Columns are matched by name. NaN becomes null, since DataFrame libraries use it for missing
    values and it would otherwise be stored as the string ``NaN``.
    """
    float_cols = [
        name for name, data_type in batch_df.dtypes if data_type in ("float", "double")
    ]
    cleaned_df = batch_df.withColumns(
        {name: nan_to_null(col(name)) for name in float_cols}
    )
    load = Load()
    n_written = table.append(
        to_raw_records(cleaned_df).withColumn("loaded_at", load.stamp()), load
    )
    log.info("Appended %d rows to %s.", n_written, table.sql_name)
    return n_written
