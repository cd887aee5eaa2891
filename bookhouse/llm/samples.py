"""Bounded, deterministic sampling for model fitting, independent of input partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample ``size`` rows by the hash of ``key``, or return all rows if there are fewer."""
    key_hash = xxhash64(key)
    # Pre-filter so that the total task output stays near ``size``, regardless of the task count.
    candidates = df.where(pmod(key_hash, lit(max(df.count(), 1))) < 2 * size + 100)
    return candidates.orderBy(key_hash, *df.columns).limit(size)
