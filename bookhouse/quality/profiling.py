"""Data profiling for the raw table: string column statistics and the impact of cleaning rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lower,
    struct,
    trim,
    try_divide,
    unix_date,
    when,
)

from bookhouse.functions.faults import (
    price_invalid,
    rating_in_range,
    rating_out_of_range,
    type_not_in,
)
from bookhouse.functions.lineage import feed, load_date
from bookhouse.functions.numbers import parse_double, parse_integer
from bookhouse.plans.mart import mart_rating
from bookhouse.storage.frames import create_small_dataframe


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and ``value``, using a single scan."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(count("*").alias("n_rows"))


def profile_integer_parsing(raw: DataFrame) -> DataFrame:
    """Return each distinct raw id and price string with its parsed integer value."""
    return _value_counts(raw, ["booking_id", "price"]).select(
        col("column_name").alias("field"),
        col("value").alias("raw_text"),
        parse_integer("value").alias("value"),
        "n_rows",
    )


def profile_rating_parsing(raw: DataFrame) -> DataFrame:
    """Return each distinct raw rating string with its staging and mart values."""
    return _value_counts(raw, ["rating"]).select(
        col("value").alias("raw_text"),
        parse_double("value").alias("value"),
        mart_rating(parse_double("value")).alias("mart_value"),
        "n_rows",
    )


def measure_rule_impact(raw: DataFrame) -> DataFrame:
    """Return the count and share of raw rows affected by each cleaning rule."""
    parsed_df = raw.withColumns(
        {
            "id_value": parse_integer("booking_id"),
            "rating_value": parse_double("rating"),
            "price_value": parse_integer("price"),
        }
    )
    rules = {
        "id_unreadable": expr("booking_id IS NOT NULL AND id_value IS NULL"),
        "id_respelled": expr("booking_id != string(id_value)"),
        "type_filled": expr("type IS NULL"),
        "type_lowered": expr("type != lower(type)"),
        "location_filled": expr("location IS NULL"),
        "rating_unreadable": expr("rating IS NOT NULL AND rating_value IS NULL"),
        "rating_out_of_range": rating_out_of_range(col("rating_value")),
        "price_filled": expr("price IS NULL"),
        "price_unreadable": expr("price IS NOT NULL AND price_value IS NULL"),
        "price_negative": expr("price_value < 0"),
    }
    counts = [count_if(condition).alias(rule) for rule, condition in rules.items()]
    return (
        parsed_df.agg(count("*").alias("n_all"), *counts)
        .unpivot("n_all", list(rules), "rule", "n_rows")
        .select("rule", "n_rows", try_divide("n_rows", "n_all").alias("share"))
    )


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact null, blank and distinct counts, maximum length and mode for each column."""
    # Zero-count placeholder rows ensure one output row per column, even for an empty table.
    placeholders_df = create_small_dataframe(
        df.sparkSession,
        [(column, None, 0) for column in columns],
        "column_name string, value string, n_rows bigint",
    )
    value, n_rows = col("value"), col("n_rows")
    most_frequent = F.min(when(value.isNotNull(), struct(-n_rows, value, n_rows)))
    return (
        _value_counts(df, columns)
        .unionByName(placeholders_df)
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), n_rows)).alias("n_null"),
            F.sum(when(trim(value) == "", n_rows).otherwise(0)).alias("n_blank"),
            count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            most_frequent["n_rows"].alias("top_count"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return each column's non-null values that occur in at least ``min_share`` of the rows.

    The first pass finds candidates using a fixed number of counters per column, with no false
    negatives. The second pass counts only those candidates, so rare values are never shuffled.
    """
    # At most 2 / min_share candidates per column, regardless of table size.
    candidates_df = (
        df.freqItems(list(columns), min_share / 2)
        .toDF(*columns)
        .unpivot([], list(columns), "column_name", "values")
        .select("column_name", explode("values").alias("value"))
        .withColumn("candidate", col("value"))
    )
    total_rows = F.sum("est_rows").over(Window.partitionBy("column_name"))
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .join(broadcast(candidates_df), ["column_name", "value"], "left")
        .groupBy("column_name", col("candidate").alias("value"))
        .agg(count("*").alias("est_rows"))
        .withColumn("share", col("est_rows") / total_rows)
        .where(col("value").isNotNull() & (col("share") >= min_share))
        .drop("share")
    )


def daily_fault_trend(raw: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Return each feed's daily invalid row rate and its rate over the prior ``lookback_days``."""
    is_invalid = (
        parse_integer("booking_id").isNull()
        | type_not_in(lower("type"))
        | col("location").isNull()
        | ~rating_in_range(parse_double("rating"))
        | price_invalid(parse_integer("price"))
    )
    # The window runs after aggregation, on one row per feed and day.
    window = Window.partitionBy("feed").orderBy(unix_date("load_date"))
    window = window.rangeBetween(-lookback_days, -1)
    return (
        raw.where(col("loaded_at").isNotNull())
        .groupBy(feed().alias("feed"), load_date().alias("load_date"))
        .agg(count("*").alias("n_rows"), count_if(is_invalid).alias("n_faulty"))
        .withColumn("faulty_share", col("n_faulty") / col("n_rows"))
        .withColumn(
            "prior_share", F.sum("n_faulty").over(window) / F.sum("n_rows").over(window)
        )
    )
