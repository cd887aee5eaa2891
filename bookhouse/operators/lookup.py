"""Joins against a lookup table that is usually, but not always, small enough to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, octet_length, zeroifnull
from pyspark.sql.types import NumericType

from bookhouse.operators.key_filter import KeyFilter
from bookhouse.operators.skew import find_hot_keys, null_safe_join, salted_join
from bookhouse.settings import max_broadcast_bytes
from bookhouse.storage.scratch import materialize_with_metrics

# Fixed size per row and per field in Spark's row format, excluding variable-length data.
_SLOT_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table of at most ``n_rows`` and ``n_bytes``, for null-safe joins on ``keys``.

    If it fits the session's broadcast limit, it is broadcast to avoid shuffling the large side.
    Otherwise both sides are shuffled, with the hot keys salted.
    """

    table: DataFrame
    keys: Sequence[str]
    n_rows: int
    n_bytes: int

    @classmethod
    def stored(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize ``table`` to scratch storage, collecting size metrics in the same pass."""
        materialized_df, metrics = materialize_with_metrics(
            table, **memory_size_aggregates(table)
        )
        return cls(materialized_df, keys, **metrics)

    @classmethod
    def measured(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup from an already stored or cached ``table`` that is cheap to scan twice."""
        return cls(
            table, keys, *table.agg(*memory_size_aggregates(table).values()).first()
        )

    def join(
        self, df: DataFrame, how: str = "inner", base: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table with an inner, left, semi or anti join.

        When chaining joins, pass the stored source DataFrame as ``base`` to detect hot keys on it.
        """
        if self.n_bytes <= max_broadcast_bytes(df.sparkSession):
            return null_safe_join(df, broadcast(self.table), self.keys, how)
        hot_keys = find_hot_keys(df if base is None else base, self.keys)
        return salted_join(df, self.table, self.keys, how, hot_keys)

    def keep(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` to the lookup table, shuffling only likely matches, if anything."""
        if self.n_bytes > max_broadcast_bytes(df.sparkSession):
            df, _ = self._key_filter.split(df)
        return self.join(df, "left_semi")

    @cached_property
    def _key_filter(self) -> KeyFilter:
        return KeyFilter.of(self.table.select(*self.keys), self.n_rows)


def memory_size_aggregates(df: DataFrame) -> dict[str, Column]:
    """Return aggregate expressions for the row count and estimated in-memory size in bytes."""
    variable_sizes = [
        zeroifnull(octet_length(col(field.name).cast("string")))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = sum(variable_sizes, lit(_SLOT_BYTES * (len(df.columns) + 1)))
    return {"n_rows": count("*"), "n_bytes": zeroifnull(F.sum(row_bytes))}
