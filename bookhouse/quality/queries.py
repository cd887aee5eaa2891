"""Quality checks, gates and profiling queries that run on the snapshot specified by ``source``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from bookhouse.quality import diagnosis, gates, profiling
from bookhouse.quality.checks import find_null_values
from bookhouse.schemas import ACCEPTED_TYPES, RECORD_COLUMNS
from bookhouse.sources.snapshot import Snapshot, SnapshotSource


def model_test_gate(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Run the model tests on the staging table and report errors, warnings and the overall result.

    To stop the pipeline on failure, call :meth:`Gate.enforce`, which lists the failed checks.
    """
    return gates.MODEL_TESTS.report(Snapshot.of(spark, source).staging)


def assertion_gate(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Run the strict assertion gate on the staging table and return its report.

    To stop the pipeline on failure, call :meth:`Gate.enforce`, which lists the failed assertions.
    """
    return gates.ASSERTIONS.report(Snapshot.of(spark, source).staging).drop("severity")


def gate_offending_values(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Return every id, type and price in the staging table that fails a gate, with its row count.

    :class:`GateFailed` reports one value per check and exposes all of them via
    ``offending_values``.
    """
    df = Snapshot.of(spark, source).staging
    return reduce(
        DataFrame.union, [gate.offending_values(df) for gate in gates.STAGING_GATES]
    )


def check_null_values(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Return one row per null in a required staging column, with its booking id and source file."""
    nulls_df = find_null_values(
        Snapshot.of(spark, source).staging, gates.REQUIRED_COLUMNS
    )
    return nulls_df.select("column_name", "severity", "booking_id", "source_file")


def check_duplicate_ids(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Return duplicate staging ids. Only the assertion gate treats repeated nulls as duplicates."""
    n_files = count_distinct("source_file").alias("n_files")
    duplicates_df = gates.NO_DUPLICATES.offenders(
        Snapshot.of(spark, source).staging, n_files
    )
    return duplicates_df.withColumn("fails_model_test", col("booking_id").isNotNull())


def check_rating_range(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Return the staging rows whose rating is out of range or NaN."""
    staging_df = Snapshot.of(spark, source).staging
    return gates.RATING_RANGE.offenders(staging_df).select("booking_id", "rating")


def check_negative_price(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Return the staging rows with a negative price."""
    staging_df = Snapshot.of(spark, source).staging
    return gates.NEGATIVE_PRICE.offenders(staging_df).select("booking_id", "price")


def check_accepted_types(
    spark: SparkSession,
    source: SnapshotSource,
    approved: Sequence[str] = ACCEPTED_TYPES,
) -> DataFrame:
    """Return the booking types in staging that are not in ``approved``, with their row counts."""
    return gates.accepted_types(approved).offenders(Snapshot.of(spark, source).staging)


def gate_by_feed(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Report whether each feed could be published on its own, or which gate it would fail."""
    return diagnosis.evaluate_gates_per_feed(Snapshot.of(spark, source).bookings)


def gate_failure_sources(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Return the source files and values that prevent the mart from being published."""
    return diagnosis.find_failure_sources(Snapshot.of(spark, source).bookings)


def parse_integer_text(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Return the parsed value of each distinct raw id and price string."""
    return profiling.profile_integer_parsing(Snapshot.of(spark, source).bookings)


def parse_rating_text(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Return the parsed value of each distinct raw rating string."""
    return profiling.profile_rating_parsing(Snapshot.of(spark, source).bookings)


def cleaning_impact(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Count the raw rows affected by each cleaning rule."""
    return profiling.measure_rule_impact(Snapshot.of(spark, source).bookings)


def raw_column_profile(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Profile the seven string columns of the source records."""
    return profiling.profile_text_columns(
        Snapshot.of(spark, source).bookings, RECORD_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Find ids, locations, venues and files in at least 0.5% of raw rows, such as test bookings."""
    columns = ["booking_id", "location", "name", "source_file"]
    return profiling.find_frequent_values(
        Snapshot.of(spark, source).bookings, columns, 0.005
    )


def feed_quality_trend(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Compare each feed's daily invalid row rate with its rate over the previous seven days."""
    return profiling.daily_fault_trend(Snapshot.of(spark, source).bookings)
