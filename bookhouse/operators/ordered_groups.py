"""Skew-tolerant window functions for groups that may be too large for one task.

Non-skewed keys use a regular window, and chained functions share a single shuffle. Rows with hot
keys are range-partitioned into ordered slices. The same window is applied to each slice, then
adjusted with a carry-over from the neighbouring slices: their total, or their first or last value.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_first,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from bookhouse.operators.skew import find_hot_keys, num_salt_buckets, null_safe_join
from bookhouse.storage.scratch import materialize


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` with null-safe equality, and ordered within each group."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        hot_keys = find_hot_keys(df, keys)
        if not hot_keys:
            return cls(keys, order, df)
        hot_groups = cls.in_slices(df.where(hot_keys.contain(keys)), keys, order)
        return replace(hot_groups, ordinary=df.where(~hot_keys.contain(keys)))

    @classmethod
    def in_slices(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Treat every key as hot. Use only when the key cardinality is bounded."""
        sliced = (
            # Including the input partition id lets a long run of ties be split across slices.
            df.withColumn("_slice", spark_partition_id())
            .repartitionByRange(
                num_salt_buckets(df.sparkSession), *keys, *order, "_slice"
            )
            .withColumn("_slice", spark_partition_id())
        )
        # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
        return cls(keys, order, df.limit(0), materialize(sliced))

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice"))

    def where(self, condition: Column) -> "OrderedGroups":
        sliced = (
            None if self.sliced is None else materialize(self.sliced.where(condition))
        )
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def with_row_number(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group, as a bigint."""
        return self._with_total_so_far(name, row_number(), count("*"))

    def with_running_sum(self, name: str, count_col: str) -> "OrderedGroups":
        """Add the running sum of the integer column ``count_col``, including the current row."""
        return self._with_total_so_far(name, F.sum(count_col), F.sum(count_col))

    def with_group_sum(self, name: str, count_col: str) -> "OrderedGroups":
        """Add the group total of the integer column ``count_col`` to each row."""

        def group_total(column: str, window: WindowSpec) -> Column:
            full_frame = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return F.sum(column).over(full_frame)

        sliced = self.sliced
        if sliced is not None:
            totals = sliced.groupBy(*self.keys, "_slice").agg(
                F.sum(count_col).alias("_total")
            )
            sliced = self._with_carry(
                sliced, totals, group_total("_total", self._across_slices())
            )
            sliced = sliced.withColumnRenamed("_carry", name)
        ordinary = self.ordinary.withColumn(
            name, group_total(count_col, self._window())
        )
        return replace(self, ordinary=ordinary, sliced=sliced)

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the previous row's ``value`` (lag), or null. Only identical rows may sort as ties."""
        return self._with_neighbour(name, value, 1)

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add the next row's ``value`` (lead), or null. Only identical rows may sort as ties."""
        return self._with_neighbour(name, value, -1)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _with_carry(
        self, df: DataFrame, per_slice_df: DataFrame, carry: Column
    ) -> DataFrame:
        # Safe to broadcast: slice and hot key counts are bounded by session settings, not data
        # size, and range partitioning yields fewer (key, slice) pairs than the sum of the two.
        carry_df = per_slice_df.select(*self.keys, "_slice", carry.alias("_carry"))
        return null_safe_join(df, broadcast(carry_df), [*self.keys, "_slice"])

    def _with_total_so_far(
        self, name: str, window_fn: Column, total: Column
    ) -> "OrderedGroups":
        def running_total(window: WindowSpec) -> Column:
            return window_fn.over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ).cast("bigint")

        sliced = self.sliced
        if sliced is not None:
            totals = sliced.groupBy(*self.keys, "_slice").agg(total.alias("_total"))
            preceding_total = F.sum("_total").over(self._across_slices()) - col(
                "_total"
            )
            partial_df = sliced.withColumn(name, running_total(self._window("_slice")))
            sliced = self._with_carry(partial_df, totals, preceding_total)
            sliced = sliced.withColumn(name, col(name) + col("_carry")).drop("_carry")
        ordinary = self.ordinary.withColumn(name, running_total(self._window()))
        return replace(self, ordinary=ordinary, sliced=sliced)

    def _with_neighbour(self, name: str, value: Column, lag: int) -> "OrderedGroups":
        sliced = self.sliced
        if sliced is not None:
            # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
            boxed = struct(value.alias("value"))
            slice_window = self._window("_slice")
            is_boundary = F.lag(lit(True), -lag).over(slice_window).isNull()
            edges = sliced.withColumn("_at_edge", is_boundary).where("_at_edge")
            lagged = sliced.withColumn(name, F.lag(boxed, lag).over(slice_window))
            sliced = self._with_carry(
                lagged, edges, F.lag(boxed, lag).over(self._across_slices())
            )
            sliced = sliced.withColumn(name, coalesce(name, "_carry")["value"]).drop(
                "_carry"
            )
        ordinary = self.ordinary.withColumn(
            name, F.lag(value, lag).over(self._window())
        )
        return replace(self, ordinary=ordinary, sliced=sliced)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: str = "loaded_at"
) -> DataFrame:
    """Add a 1-based ``row_num`` per key, ordered by ``order_by`` descending with nulls first.

    Filter on ``row_num = 1`` to deduplicate any table. Ties are broken arbitrarily.
    """
    latest_first = [desc_nulls_first(order_by)]
    return OrderedGroups.of(df, keys, latest_first).with_row_number("row_num").rows()
