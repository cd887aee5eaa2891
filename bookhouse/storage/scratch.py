"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import chain, islice

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, grouped by application for easy cleanup."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        root = _local_temp_dir()
    return f"{root.rstrip('/')}/bookhouse-{sc.applicationId}/{label}-{uuid.uuid4().hex}"


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="bookhouse-")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads the stored copy.

    This truncates the lineage, pins nondeterministic results, and lets downstream steps prune
    columns and plan joins using the actual data size.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect the named ``aggregates`` in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get


def union_frame_groups(groups: Iterable[Sequence[DataFrame]]) -> Sequence[DataFrame]:
    """Union the DataFrames at each index across one or more ``groups``.

    Multiple groups are written sequentially, so the metadata in their query plans, such as file
    listings, is never all in memory at once.
    """
    groups = iter(groups)
    first, *second = islice(groups, 2)
    if not second:
        return first
    spark = first[0].sparkSession
    paths = [scratch_path(spark, "shares") for _ in first]
    for group in chain([first], second, groups):
        for df, path in zip(group, paths, strict=True):
            df.write.parquet(path, mode="append")
    return [
        spark.read.schema(df.schema).parquet(path) for df, path in zip(first, paths)
    ]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def replicated(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for a ``with`` block, replicating each partition on two executors.

    The block can therefore modify the source data and still tolerate losing an executor. Shuffle
    files are cleaned up on exit, as they would otherwise remain until garbage collection.
    """
    n_replicas = 1 if is_local_mode(rows.sparkSession) else 2
    # Cache deserialized: serialized blocks use 1 MB chunks, each of which can take 2 MB of heap.
    rows.persist(
        StorageLevel(True, True, False, deserialized=True, replication=n_replicas)
    )
    try:
        rows.count()
        rdd = rows.rdd
        # Spark only cleans up shuffle dependencies once it has traversed the lineage.
        rdd.toDebugString()
        yield rows
    finally:
        rows.unpersist(blocking=True)
    rdd.cleanShuffleDependencies(blocking=True)
