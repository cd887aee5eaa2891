"""Deterministic fixed-size stratified sampling based on row content."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from bookhouse.operators.skew import null_safe_join


def sample_per_stratum(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows without replacement from each stratum, or all rows if it has fewer.

    Adds ``sample_no`` and the stratum's total ``n_rows``. Each row gets an exponentially
    distributed arrival time derived from its content hash, and the earliest rows are selected.
    Duplicates must be sampled independently, so ``n`` identical rows use inter-arrival times with
    rates ``n``, ``n - 1``, and so on. Only their first ``size`` arrivals need to be computed.
    """

    def add_interarrival_time(acc: Column, copy_no: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64("_content", copy_no), 11) + 1) / 2.0**53
        return acc - log(uniform) / (col("_copies") - copy_no + 1)

    # xxhash64 skips nulls, so also hash a null flag for each column.
    content_hash = xxhash64(lit(seed), *df.columns, *map(isnull, df.columns))
    arrival_time = aggregate(sequence(lit(1), "_copy"), lit(0.0), add_interarrival_time)
    arrival_window = Window.partitionBy(*strata).orderBy(
        "_arrival", "_content", "_copy"
    )
    sample_df = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_content", content_hash)
        .withColumn("_copy", explode(sequence(lit(1), least("_copies", lit(size)))))
        .withColumn("_arrival", arrival_time)
        # Spark applies this limit before the shuffle too, so no task receives a whole stratum.
        .withColumn("sample_no", row_number().over(arrival_window))
        .where(col("sample_no") <= size)
        .select(*df.columns, "sample_no")
    )
    return null_safe_join(
        sample_df, df.groupBy(*strata).agg(count("*").alias("n_rows")), strata
    )
