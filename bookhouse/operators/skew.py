"""Data skew handling: hot key detection, salted joins and salted aggregation."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from bookhouse.settings import (
    hot_key_rows,
    rows_per_task,
    shuffle_partitions,
    shuffle_bypass_threshold,
)

# Expected number of sampled rows for the smallest hot key when estimating row counts per key.
_SAMPLES_PER_HOT_KEY = 200

# Salt buckets are hash-partitioned across tasks, so too few of them would be spread unevenly.
_MIN_SALT_BUCKETS = 32


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent keys. They affect only partitioning, never the result."""

    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain(self, keys: Sequence[str]) -> Column:
        # Built from SQL because ``isin`` would make a JVM call for each of thousands of values.
        return expr(self.contain_sql(keys))

    def contain_sql(self, keys: Sequence[str]) -> str:
        cols = ", ".join(f"`{name}`" for name in keys)
        hashes = ", ".join(map(str, self.hashes))
        return f"xxhash64({cols}) IN ({hashes})" if self else "false"


def num_salt_buckets(spark: SparkSession) -> int:
    """Return the number of buckets to split rows with hot keys across."""
    return max(shuffle_partitions(spark), _MIN_SALT_BUCKETS)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: float = math.inf
) -> HotKeys:
    """Estimate row counts per key and return at most as many hot keys as shuffle partitions.

    The cap bounds the list, and any key it excludes has no more rows than an average task.
    The scan is skipped if ``max_rows`` shows that the whole table fits in one task.
    """
    spark = rows.sparkSession
    threshold = hot_key_rows(spark)
    if max_rows <= threshold:
        return HotKeys()
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    top_keys = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key"))
        .count()
        .where(col("count") > threshold * fraction)
        .orderBy(desc("count"), "key")
        .limit(shuffle_partitions(spark))
    )
    return HotKeys(tuple(row.key for row in top_keys.collect()))


def aggregate_in_bounded_tasks(
    rows: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``agg_fn(rows)`` in tasks of bounded size. Its grouping columns must include ``keys``.

    When most keys are rare, Spark's map-side partial aggregation holds nearly a whole input
    partition in memory for little benefit. To avoid that, rows are first repartitioned by key,
    with the partition count based on the row count. Hot keys are salted as in :func:`salted_join`,
    so only their partial aggregates are merged in one task.
    """
    spark = rows.sparkSession
    sizes = (
        rows.select(spark_partition_id().alias("partition"))
        .groupBy("partition")
        .count()
    )
    n_rows, max_partition_rows = sizes.agg(
        zeroifnull(F.sum("count")), F.max("count")
    ).first()
    if n_rows <= rows_per_task(spark):
        return agg_fn(rows)
    n_tasks = _choose_partition_count(spark, n_rows, max_partition_rows)
    hot_keys = find_hot_keys(rows, keys, n_rows)
    unskewed_agg = agg_fn(
        rows.where(~hot_keys.contain(keys)).repartition(n_tasks, *keys)
    )
    if not hot_keys:
        return unskewed_agg
    salted = rows.where(hot_keys.contain(keys)).withColumn(
        "_salt", F.hash("*", spark_partition_id())
    )
    return unskewed_agg.unionByName(
        agg_fn(salted.repartition(n_tasks, "_salt").drop("_salt"))
    )


def _choose_partition_count(
    spark: SparkSession, n_rows: int, max_partition_rows: int
) -> int:
    """Choose a partition count that limits memory use in both map and reduce tasks.

    With up to :func:`shuffle_bypass_threshold` reducers, a map task streams its rows. With more,
    it buffers its whole partition, which pays off only if a reducer would otherwise get more rows.
    """
    target = max(
        math.ceil(n_rows / rows_per_task(spark)), spark.sparkContext.defaultParallelism
    )
    bypass_limit = shuffle_bypass_threshold(spark)
    return (
        min(target, bypass_limit)
        if n_rows < bypass_limit * max_partition_rows
        else target
    )


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Perform a :func:`null_safe_join`, salting any skewed keys in ``rows``.

    Rows with a hot key are spread across all salt buckets, and only their matches in ``other``
    are replicated to each bucket. The salt hashes the row's content and, to separate duplicates,
    its input partition id; both are stable across task retries. Hot keys are detected first
    unless ``hot_keys`` is given.
    """
    hot_keys = find_hot_keys(rows, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return null_safe_join(rows, other, keys, how)
    n_salts = when(
        hot_keys.contain(keys), num_salt_buckets(rows.sparkSession)
    ).otherwise(1)
    salted = rows.withColumn("_salt", pmod(F.hash("*", spark_partition_id()), n_salts))
    replicated = other.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")
