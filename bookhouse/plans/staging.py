"""Staging layer: parse raw strings into typed columns and deduplicate by booking id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from bookhouse.functions.numbers import double_sql, integer_sql, parse_integer
from bookhouse.operators.first_rows import IS_FIRST, flag_first_sql
from bookhouse.operators.newest import LATEST_FIRST_SQL, get_latest_per_booking
from bookhouse.operators.skew import find_hot_keys
from bookhouse.schemas import BOOKING_COLUMNS, UNKNOWN
from bookhouse.storage.catalog import Relation


def _cleaned_columns(keep_negative_price: bool = False) -> list[str]:
    price_function = "coalesce" if keep_negative_price else "greatest"
    rules = {
        "booking_id": integer_sql("booking_id"),
        "type": f"lower(coalesce(type, '{UNKNOWN}'))",
        "location": f"coalesce(location, '{UNKNOWN}')",
        "rating": double_sql("rating"),
        "price": f"{price_function}({integer_sql('price')}, 0L)",
    }
    return [
        f"{rules[name]} AS {name}" if name in rules else name
        for name in BOOKING_COLUMNS
    ]


def clean(raw: DataFrame, *extra: Column | str) -> DataFrame:
    """Apply staging types and defaults. ``extra`` columns are evaluated against the raw values.

    Unparseable numbers become null, and a price that is then null or negative becomes 0. A null
    type or location becomes ``unknown`` and the type is lowercased. Strings are not trimmed and
    out-of-range ratings are kept, so that the checks can report them.
    """
    return raw.select(*map(expr, _cleaned_columns()), *extra)


def clean_with_flags(raw: DataFrame) -> DataFrame:
    """Apply :func:`clean`, adding the raw id and a ``price_state`` showing why a price became 0."""
    price = parse_integer("price")
    price_state = (
        when(price >= 0, "ok")
        .when(col("price").isNull(), "missing")
        .when(price.isNull(), "unreadable")
        .otherwise("negative")
    )
    return clean(
        raw, col("booking_id").alias("raw_id"), price_state.alias("price_state")
    )


def stage(raw: DataFrame) -> DataFrame:
    """Return the latest cleaned row for each booking.

    Ids such as ``7``, ``007`` and ``7.0`` normalize to the same key. All rows with unparseable ids
    are deduplicated to a single row with a null id, which fails the gates.
    """
    return get_latest_per_booking(clean(raw))


def superseded_rows_sql(raw: Relation, find_hot_ids: bool = True) -> str:
    """Return the view SQL for all cleaned rows of ``raw`` that a later row supersedes.

    Negative prices are preserved for auditing. With ``find_hot_ids``, the current hot keys are
    embedded in the SQL so that all other keys need one shuffle instead of two. The hot key list
    does not affect the result.
    """
    key_columns = ["booking_id"]
    hot_key_condition = "true"
    if find_hot_ids:
        ids_df = raw.read().select(parse_integer("booking_id").alias("booking_id"))
        hot_key_condition = find_hot_keys(ids_df, key_columns).contain_sql(key_columns)
    cleaned_sql = (
        f"SELECT {', '.join(_cleaned_columns(keep_negative_price=True))} FROM {raw}"
    )
    flagged_sql = flag_first_sql(
        cleaned_sql, key_columns, LATEST_FIRST_SQL, hot_key_condition
    )
    return (
        f"SELECT {', '.join(BOOKING_COLUMNS)} FROM ({flagged_sql}) WHERE NOT {IS_FIRST}"
    )
