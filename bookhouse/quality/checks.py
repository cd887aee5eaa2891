"""Declarative data quality checks for any table.

Each check selects its violations and passes if there are none.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

ERROR, WARN = "error", "warn"


@dataclass(frozen=True)
class RowCheck:
    """Row-level check that counts one failure per row matching the SQL ``condition``.

    ``value`` is the SQL expression to report for a failing row.
    """

    name: str
    condition: str
    severity: str = ERROR
    value: str = "boolean(NULL)"

    def failures(self) -> Column:
        return count_if(expr(self.condition))

    def offenders(self, df: DataFrame) -> DataFrame:
        return df.where(self.condition)

    def example(self) -> Column:
        return F.min(when(expr(self.condition), expr(self.value)))

    def offending_values(self, df: DataFrame) -> DataFrame:
        return self.offenders(df).groupBy(expr(self.value).cast("string")).count()


@dataclass(frozen=True)
class NotEmpty:
    """Table-level check that counts one failure if the table is empty."""

    name: str
    severity: str = ERROR

    def failures(self) -> Column:
        return (count("*") == 0).cast("bigint")

    def example(self) -> Column:
        return lit(None)

    def offending_values(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("string(NULL)", "count(*) AS n_rows").where("n_rows = 0")


@dataclass(frozen=True)
class ValueCheck(ABC):
    """Base class for checks that count one failure per distinct invalid value of ``column``."""

    name: str
    column: str

    @abstractmethod
    def offends(self) -> Column:
        """Return the failure condition, evaluated on each distinct value and its ``n_rows``."""

    def failures(self) -> Column:
        return count_if(self.offends())

    def offenders(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return the failing values with their ``n_rows`` and any extra aggregates."""
        return _count_values(df, self.column, *extra_aggs).where(self.offends())

    def example(self) -> Column:
        return F.min(when(self.offends(), col(self.column)))

    def offending_values(self, df: DataFrame) -> DataFrame:
        return self.offenders(df).select(col(self.column).cast("string"), "n_rows")


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Check that no value occurs more than once."""

    severity: str = ERROR
    null_is_a_value: bool = False

    def offends(self) -> Column:
        duplicated = col("n_rows") > 1
        return (
            duplicated
            if self.null_is_a_value
            else duplicated & col(self.column).isNotNull()
        )


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Check that every non-null value is in ``values``."""

    values: Sequence[object]
    severity: str = ERROR

    def offends(self) -> Column:
        value = col(self.column)
        return value.isNotNull() & ~value.isin(*self.values)


Check = RowCheck | NotEmpty | ValueCheck


def not_null(column: str, severity: str = ERROR) -> RowCheck:
    return RowCheck(f"not_null_{column}", f"`{column}` IS NULL", severity)


def count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``check_name``, ``severity``, ``failures`` and ``example``.

    Row-level and table-level checks share one scan. Value checks share one scan per column.
    """

    def build_result(check: Check) -> Column:
        return struct(
            lit(check.name).alias("check_name"),
            lit(check.severity).alias("severity"),
            check.failures().alias("failures"),
            check.example().cast("string").alias("example"),
        )

    def prepare_input(column: str | None, group: list[Check]) -> DataFrame:
        if column is None:
            return df
        # Spark pushes this predicate down to the scan if it does not depend on the counts.
        return _count_values(df, column).where(
            reduce(or_, [check.offends() for check in group])
        )

    checks_by_column = defaultdict(list)
    for check in checks:
        checks_by_column[
            check.column if isinstance(check, ValueCheck) else None
        ].append(check)
    result_dfs = [
        prepare_input(column, group).agg(
            array(*map(build_result, group)).alias("results")
        )
        for column, group in checks_by_column.items()
    ]
    return reduce(DataFrame.union, result_dfs).select(inline("results"))


def _count_values(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("n_rows"), *extra_aggs)


def find_null_values(df: DataFrame, severities: dict[str, str]) -> DataFrame:
    """Return each row once per null in the listed columns, with the column name and severity."""
    violations = [
        when(
            col(column).isNull(),
            struct(lit(column).alias("column_name"), lit(severity).alias("severity")),
        )
        for column, severity in severities.items()
    ]
    has_null = reduce(or_, [col(column).isNull() for column in severities])
    return df.where(has_null).select(inline(array_compact(array(*violations))), "*")
