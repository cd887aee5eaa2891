"""Skew-resistant flagging of the first row per key, without dropping any rows.

A single ``row_number`` window would sort every row of a hot key in one task, so potentially hot
keys are ranked in two phases. Rows are first ranked by key within each input partition. Only the
local first rows are then ranked globally, while the remaining rows stay distributed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

IS_FIRST = "is_first"


def flag_first(
    df: DataFrame, keys: Sequence[str], order_by: str, crowded: Column
) -> DataFrame:
    """Add ``is_first``, true for exactly one row per key: the first by the SQL ``order_by``.

    ``crowded`` must be true for all rows of any key that may be too large for one task. Only those
    rows incur two-phase ranking; the others need a single shuffle.
    """
    regular_rows = df.where(~crowded).selectExpr(
        "*", f"{_is_first_sql(keys, order_by)} AS {IS_FIRST}"
    )
    skewed_rows = df.where(crowded)
    for expr in _two_phase_rank_sql(keys, order_by):
        skewed_rows = skewed_rows.selectExpr("*", expr)
    return regular_rows.unionByName(skewed_rows.drop("_heat", "_won_heat"))


def flag_first_sql(query: str, keys: Sequence[str], order_by: str, crowded: str) -> str:
    """Return the SQL equivalent of :func:`flag_first`, for use in a persistent view."""
    skewed_query = f"SELECT * FROM ({query}) WHERE {crowded}"
    for expr in _two_phase_rank_sql(keys, order_by):
        skewed_query = f"SELECT *, {expr} FROM ({skewed_query})"
    return f"""
        SELECT *, {_is_first_sql(keys, order_by)} AS {IS_FIRST} FROM ({query}) WHERE NOT ({crowded})
        UNION ALL SELECT * EXCEPT (_heat, _won_heat) FROM ({skewed_query})
    """


def _is_first_sql(keys: Sequence[str], order_by: str, *extra_exprs: str) -> str:
    partition_by = ", ".join([*[f"`{column}`" for column in keys], *extra_exprs])
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def _two_phase_rank_sql(keys: Sequence[str], order_by: str) -> list[str]:
    return [
        "spark_partition_id() AS _heat",
        f"{_is_first_sql(keys, order_by, '_heat')} AS _won_heat",
        f"_won_heat AND {_is_first_sql(keys, order_by, 'if(_won_heat, -1, _heat)')} AS {IS_FIRST}",
    ]
