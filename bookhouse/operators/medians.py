"""Exact medians, without gathering a group's values in one task as ``median`` does."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from bookhouse.operators.ordered_groups import OrderedGroups
from bookhouse.storage.scratch import materialize


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per key with the ``median`` of its non-null values, as a double.

    Equal values are counted first. A running sum of the counts then shows which one or two of
    them stand in the middle.
    """
    present = rows.where(col(value).isNotNull())
    counts = materialize(present.groupBy(*keys, value).agg(count("*").alias("_n")))
    return (
        OrderedGroups.of(counts, keys, [value])
        .with_running_sum("_through", "_n")
        .with_group_sum("_size", "_n")
        .rows()
        .where("2 * _through >= _size AND 2 * (_through - _n) <= _size")
        .groupBy(*keys)
        .agg(avg(col(value).cast("double")).alias("median"))
    )
