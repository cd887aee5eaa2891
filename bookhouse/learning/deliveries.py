"""Anomaly detection for delivered files that pass validation but deviate from their feed's baseline.

Each file is summarised by a few metrics: size, price and rating level, type distribution and fault
rates. A feed's baseline is the median of each metric over its files. A file's distance from the
baseline is a robust z-score whose scale combines the spread across those files with the sampling
variance for the file's size, so a single outlier in a two-record file is not flagged.

In very small files, even a common kind of record has a median share of 0. Share metrics therefore
treat any value between the median and the mean as normal.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    asin,
    avg,
    col,
    count,
    count_if,
    every,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from bookhouse.functions.faults import rating_in_range, rating_out_of_range
from bookhouse.functions.lineage import feed
from bookhouse.ingest.routing import union_raw_tables
from bookhouse.operators.lookup import Lookup
from bookhouse.plans.staging import clean
from bookhouse.quality.diagnosis import blocks_gates
from bookhouse.schemas import DUPLICATE, KNOWN_TYPES, UNKNOWN, VALID
from bookhouse.storage.scratch import materialize

# Minimum number of files needed to compute a feed's baseline.
MIN_FILES = 5

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826

# Sampling variance of a single file's log size and of a single record's log price or rating.
_SAMPLING_VARIANCE = {"size": 0.25, "price_level": 1.0, "rating_level": 1.0}


def score_deliveries(
    raw_tables: dict[str, DataFrame], threshold: float = 5.0
) -> DataFrame:
    """Score each loaded file, flagging it ``unusual`` if any z-score reaches ``threshold``.

    ``score`` is the highest z-score, and ``top_measure``, ``observed`` and ``expected`` describe
    that metric. These columns and ``unusual`` are null until the feed has enough files for a
    baseline. ``reasons`` lists every metric at or above the threshold. ``passes_gates`` is true if
    no row in the file could fail a quality gate, meaning no other check would surface the file.
    """
    file_metrics = materialize(_compute_file_metrics(union_raw_tables(raw_tables)))
    top_metric = array_max("distances")
    anomalous_metrics = F.filter(
        "distances", lambda metric: metric["distance"] >= threshold
    )
    return _with_baseline_distances(file_metrics).select(
        "source_file",
        "feed",
        "n_records",
        "passes_gates",
        top_metric["distance"].alias("score"),
        top_metric["measure"].alias("top_measure"),
        top_metric["observed"].alias("observed"),
        top_metric["expected"].alias("expected"),
        array_join(anomalous_metrics["measure"], ",").alias("reasons"),
        (top_metric["distance"] >= threshold).alias("unusual"),
    )


def _rate_conditions() -> dict[str, Column]:
    """Return the row predicate for each share metric, keyed by name."""
    return {
        **{name: col("type") == name for name in KNOWN_TYPES},
        "no_id": col("booking_id").isNull(),
        "duplicate": col("route") == DUPLICATE,
        "no_type": col("type") == UNKNOWN,
        "no_location": col("location") == UNKNOWN,
        "no_price": col("price") == 0,
        "no_rating": col("rating").isNull(),
        "rating_off_scale": rating_out_of_range(col("rating")),
    }


def _arcsine_transform(share: Column) -> Column:
    """Stabilise variance: a transformed share of n records has variance 1 / n at any value."""
    return 2 * asin(sqrt(share))


def _metric_struct(
    name: str, observed: Column, value: Column, sampling_variance: Column
) -> Column:
    """Build a metric struct. ``value`` is ``observed`` on a scale with known sampling variance."""
    return struct(
        lit(name).alias("measure"),
        observed.cast("double").alias("observed"),
        value.alias("value"),
        sampling_variance.alias("chance_variance"),
    )


def _compute_file_metrics(routed: DataFrame) -> DataFrame:
    n_records = count("*")
    rating = col("rating")
    price = col("price")
    log_price = log(price)
    valid_rating = when(rating_in_range(rating), rating)

    def level_metric(name: str, observed: Column, value: Column, n: Column) -> Column:
        return _metric_struct(
            name, observed, value, try_divide(lit(_SAMPLING_VARIANCE[name]), n)
        )

    def share_metric(name: str, condition: Column) -> Column:
        observed = count_if(condition) / n_records
        return _metric_struct(
            f"{name}_share", observed, _arcsine_transform(observed), 1 / n_records
        )

    metrics = [
        level_metric("size", n_records, log(n_records), lit(1)),
        level_metric(
            "price_level", exp(avg(log_price)), avg(log_price), count(log_price)
        ),
        level_metric(
            "rating_level", avg(valid_rating), avg(valid_rating), count(valid_rating)
        ),
        *[
            share_metric(name, condition)
            for name, condition in _rate_conditions().items()
        ],
    ]
    fails_gates = (col("route") == VALID) & blocks_gates()
    return (
        clean(routed, "route")
        .groupBy("source_file")
        .agg(
            feed().alias("feed"),
            n_records.alias("n_records"),
            every(~fails_gates).alias("passes_gates"),
            array(*metrics).alias("measures"),
        )
    )


def _with_baseline_distances(file_metrics: DataFrame) -> DataFrame:
    """Add ``distances``: each file's z-scores for the metrics that have a feed baseline."""
    values = col("measures.value")
    observed = col("measures.observed")

    def with_feed_stats(df: DataFrame, *aggregates: Column) -> DataFrame:
        return Lookup.stored(df.groupBy("feed").agg(*aggregates), ["feed"]).join(df)

    def score_metric(metric: Column, i: Column) -> Column:
        value = metric["value"]
        median = get("centre", i)
        mean = when(
            metric["measure"].endswith("_share"), _arcsine_transform(get("mean", i))
        )
        below = least(median, mean) - value
        above = value - greatest(median, mean)
        sigma = sqrt(
            (get("scatter", i) * _MAD_TO_SIGMA) ** 2 + metric["chance_variance"]
        )
        return struct(
            (greatest(below, above, lit(0.0)) / sigma).alias("distance"),
            metric["measure"].alias("measure"),
            metric["observed"].alias("observed"),
            get("expected", i).alias("expected"),
        )

    file_metrics = with_feed_stats(
        file_metrics,
        _aggregate_per_metric(_median, values).alias("centre"),
        _aggregate_per_metric(_median, observed).alias("expected"),
        _aggregate_per_metric(avg, observed).alias("mean"),
    )
    deviations = zip_with(values, "centre", lambda value, median: F.abs(value - median))
    file_metrics = with_feed_stats(
        file_metrics.withColumn("deviations", deviations),
        _aggregate_per_metric(_median, col("deviations")).alias("scatter"),
    )
    distances = F.filter(
        transform("measures", score_metric), lambda x: x["distance"].isNotNull()
    )
    return file_metrics.withColumn("distances", distances)


def _median(value: Column) -> Column:
    return when(count(value) >= MIN_FILES, percentile_approx(value, 0.5, 1000))


def _aggregate_per_metric(
    aggregate: Callable[[Column], Column], values: Column
) -> Column:
    """Apply ``aggregate`` element-wise to an array column with one element per metric."""
    return array(
        *[
            aggregate(values[i])
            for i in range(len(_SAMPLING_VARIANCE) + len(_rate_conditions()))
        ]
    )
