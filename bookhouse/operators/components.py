"""Connected components by iterative graph contraction.

Each pass range-partitions the edges by hub, the endpoint expected to have a high degree. Each task
contracts its local components into one of their hubs, the first in a random order that changes
every pass. A node seen by several tasks links the representatives they chose, and those edges form
the next pass's graph (cf. Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via
Local Contractions", 2018). A star graph of any size takes one pass, and a long path shrinks by a
constant factor per pass.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    size,
    xxhash64,
)

from bookhouse.operators.lookup import Lookup
from bookhouse.operators.skew import find_hot_keys, salted_join
from bookhouse.settings import hot_key_rows, shuffle_partitions
from bookhouse.storage.scratch import materialize, materialize_with_metrics

# Maximum Arrow batches a task holds in memory: one million edges at the default batch size.
_BATCHES_IN_MEMORY = 100


def find_connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``group`` column to ``nodes`` that labels each node's connected component.

    ``nodes`` has a column ``node``. ``links`` has the non-null columns ``link`` and ``node``,
    and all nodes with the same link are connected. The label is one of the component's nodes.
    """
    hubs = (
        links.groupBy("link")
        .agg(F.min("node").alias("centre"), F.max("node").alias("largest"))
        .where("centre != largest")
        .drop("largest")
    )
    # Connect each node to the smallest node sharing its link to avoid generating all pairs.
    return find_components_from_edges(
        nodes, Lookup.stored(hubs, ["link"]).join(links)["node", "centre"]
    )


def find_components_from_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Like :func:`find_connected_components`, for edges in two non-null columns with the hub second."""
    edges, metrics = materialize_with_metrics(
        edges.toDF("node", "hub").where("node != hub").distinct(), n_pairs=count("*")
    )
    passes = []
    while metrics["n_pairs"]:
        contracted, metrics = materialize_with_metrics(
            _contract_edges(edges, metrics["n_pairs"], pass_no=len(passes)),
            n_nodes=count("*"),
            n_pairs=F.sum(size("choices") - 1),
        )
        passes.append((contracted["node", "group"], metrics["n_nodes"]))
        next_edges = contracted.select(
            explode("choices").alias("node"), col("group").alias("hub")
        )
        edges = next_edges.where("node != hub").distinct()
    if not passes:
        return nodes.withColumn("group", col("node"))

    # Resolve labels in reverse pass order so that each table is joined once, smallest first.
    labels, _ = passes.pop()
    for contracted, n_nodes in reversed(passes):
        hot_keys = find_hot_keys(contracted, ["group"], n_nodes)
        labels = salted_join(
            contracted, labels.toDF("group", "final"), ["group"], "left", hot_keys
        ).select("node", coalesce("final", "group").alias("group"))
    return nodes.join(labels, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )


def with_group_aggregates(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Add per-``group`` aggregates to every row without shuffling a whole group to one task."""
    df = materialize(df)
    return Lookup.stored(df.groupBy("group").agg(*aggregates), ["group"]).join(df)


def min_reachable_nodes(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return each node's smallest reachable node in an in-memory, zero-indexed undirected graph."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        labels_differ = labels[src] != labels[dst]
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
    return labels


def _contract_edges(edges: DataFrame, n_edges: int, pass_no: int) -> DataFrame:
    """Run one pass, returning each ``node``, its local labels (``choices``) and the first (``group``)."""
    spark = edges.sparkSession
    n_partitions = min(
        shuffle_partitions(spark), math.ceil(n_edges / hot_key_rows(spark))
    )
    priorities = [
        xxhash64(lit(pass_no), endpoint).alias(f"{endpoint}_place")
        for endpoint in edges.columns
    ]
    node_type = edges.dtypes[0][1]
    return (
        edges.repartitionByRange(n_partitions, "hub", "node")
        .sortWithinPartitions("hub")
        .select("*", *priorities)
        .mapInArrow(
            _merge_locally, f"node {node_type}, group {node_type}, place bigint"
        )
        .groupBy("node")
        .agg(
            min_by("group", "place").alias("group"),
            collect_set("group").alias("choices"),
        )
    )


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in map(pa.concat_batches, batched(batches, _BATCHES_IN_MEMORY)):
        endpoints = pa.concat_arrays([edges["node"], edges["hub"]]).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), np.int64)
        priorities[node_indices] = np.concatenate(
            [edges["node_place"], edges["hub_place"]]
        )
        is_leaf = (
            np.bincount(node_indices[len(edges) :], minlength=len(priorities)) == 0
        )
        order = np.lexsort((priorities, is_leaf))
        roots = min_reachable_nodes(
            *np.argsort(order)[node_indices].reshape(2, -1), len(order)
        )
        nodes = endpoints.dictionary.take(order)
        yield pa.record_batch(
            {
                "node": nodes,
                "group": nodes.take(roots),
                "place": priorities[order][roots],
            }
        )
