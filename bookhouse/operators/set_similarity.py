"""Set similarity join that uses MinHash LSH to avoid an all-pairs comparison.

Identical sets are deduplicated by fingerprint and compared only once. MinHash banding generates
the remaining candidate pairs (Broder, "On the resemblance and containment of documents", 1997), so
an element common to every set does not make every pair a candidate. Candidates are then verified
exactly, without comparing full sets: each connected component of candidates has a core, the
elements found in more than half of its sets, and the symmetric difference of two sets equals the
symmetric difference of their diffs against that core.
"""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from bookhouse.operators.components import (
    find_components_from_edges,
    with_group_aggregates,
)
from bookhouse.operators.lookup import Lookup
from bookhouse.operators.skew import salted_join
from bookhouse.settings import hot_key_rows
from bookhouse.storage.scratch import materialize

# Maximum probability of missing a pair at the threshold; it drops steeply for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 1e-3


def choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """Return the band count and hashes per band that satisfy :data:`MAX_FALSE_NEGATIVE_RATE`."""
    if not 0 < threshold < 1:
        raise ValueError("The similarity threshold must lie strictly between 0 and 1.")
    # Use the widest band that still has a 25% collision probability for a pair at the threshold.
    width = max(1, min(16, math.floor(math.log(0.25) / math.log(threshold))))
    return (
        math.ceil(math.log(MAX_FALSE_NEGATIVE_RATE) / math.log(1 - threshold**width)),
        width,
    )


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``members`` has the non-null columns ``set`` and ``element``. Duplicate rows and sets smaller
    than ``min_size`` are ignored. Returns ``set_a < set_b`` with exact ``n_shared`` and
    ``similarity``.
    """
    members = materialize(members.select("set", "element").distinct())
    sets = materialize(_compute_fingerprints(members).where(col("size") >= min_size))
    representatives = sets.groupBy("fingerprint", "size").agg(F.min("set").alias("set"))
    unique_sets = representatives.withColumn("node", monotonically_increasing_id())
    unique_sets = Lookup.stored(unique_sets, ["set"])

    candidates = materialize(_find_candidate_pairs(members, unique_sets, threshold))
    differences = _diff_against_core(candidates, unique_sets.table, members)
    similar_pairs = _verified(candidates, differences, threshold)
    identical_pairs = unique_sets.table.select(
        col("fingerprint").alias("fingerprint_a"),
        col("fingerprint").alias("fingerprint_b"),
        col("size").alias("n_shared"),
        lit(1.0).alias("similarity"),
    )
    return _expand_to_set_pairs(
        materialize(similar_pairs.unionByName(identical_pairs)), sets
    )


def _suffix_columns(rows: DataFrame, side: str, *exclude: str) -> DataFrame:
    return rows.toDF(
        *[name if name in exclude else f"{name}_{side}" for name in rows.columns]
    )


def _compute_fingerprints(members: DataFrame) -> DataFrame:
    """Compute each set's size and an order-independent 128-bit digest of its elements."""
    hash_sums = [
        F.sum(xxhash64(lit(half), "element").cast("decimal(38, 0)")).alias(half)
        for half in ("low", "high")
    ]
    size = count("*").alias("size")
    return members.groupBy("set").agg(
        size, struct(size, *hash_sums).alias("fingerprint")
    )


def _find_candidate_pairs(
    members: DataFrame, unique_sets: Lookup, threshold: float
) -> DataFrame:
    """Return pairs of distinct sets that share an LSH bucket and are therefore likely similar."""
    n_bands, width = choose_lsh_bands(threshold)

    def hash_band(band: int) -> Column:
        minhashes = ", ".join(
            f"min(xxhash64(digest, {band * width + i}))" for i in range(width)
        )
        return expr(f"xxhash64({band}, {minhashes})")

    buckets = materialize(
        unique_sets.keep(members)
        .withColumn("digest", xxhash64("element"))
        .groupBy("set")
        .agg(array(*map(hash_band, range(n_bands))).alias("bucket"))
        .join(unique_sets.table, "set")
        .select("node", "fingerprint", "size", explode("bucket").alias("bucket"))
    )
    size_filter = least("size_a", "size_b") / greatest("size_a", "size_b") >= threshold
    return (
        salted_join(
            _suffix_columns(buckets, "a", "bucket"),
            _suffix_columns(buckets, "b", "bucket"),
            ["bucket"],
        )
        .where((col("node_a") < col("node_b")) & size_filter)
        .drop("bucket")
        .distinct()
    )


def _diff_against_core(
    candidates: DataFrame, sets: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each set's symmetric difference from its group's core, per ``node`` and ``chunk``.

    A group's elements are hash-partitioned into chunks to keep arrays bounded as sets grow.
    """
    edges = candidates["node_a", "node_b"]
    paired = sets.join(
        edges.select(explode(array("*")).alias("node")), "node", "left_semi"
    )
    n_chunks = ceil(F.max("size") / hot_key_rows(sets.sparkSession)).alias("n_chunks")
    grouped = find_components_from_edges(paired["set", "node", "size"], edges)
    grouped = Lookup.stored(
        with_group_aggregates(grouped, count("*").alias("n"), n_chunks), ["set"]
    )

    chunked = grouped.join(members).withColumn(
        "chunk", pmod(xxhash64("element"), "n_chunks")
    )
    set_elements = chunked.groupBy("node", "chunk").agg(
        collect_list("element").alias("own")
    )
    cores = (
        chunked.groupBy("group", "n", "chunk", "element")
        .count()
        .where("2 * count > n")
        .groupBy("group", "chunk")
        .agg(collect_list("element").alias("core"))
    )
    chunks = grouped.table.selectExpr(
        "node", "group", "explode(sequence(0, n_chunks - 1)) chunk"
    )
    elements, core = (coalesce(name, array()) for name in ("own", "core"))
    symmetric_diff = concat(array_except(elements, core), array_except(core, elements))
    return materialize(
        Lookup.stored(cores, ["group", "chunk"])
        .join(chunks, "left")
        .join(set_elements, ["node", "chunk"], "left")
        .select("node", "chunk", symmetric_diff.alias("difference"))
    )


def _verified(
    candidates: DataFrame, differences: DataFrame, threshold: float
) -> DataFrame:
    """Compute each candidate pair's exact Jaccard similarity and filter by ``threshold``."""
    left = Lookup.measured(_suffix_columns(differences, "a", "chunk"), ["node_a"])
    right = replace(
        left, table=_suffix_columns(differences, "b", "chunk"), keys=["node_b", "chunk"]
    )
    a = col("difference_a")
    b = col("difference_b")
    symmetric_diff_size = F.sum(
        F.size(a) + F.size(b) - 2 * F.size(array_intersect(a, b))
    )
    union_size = col("size_a") + col("size_b") - col("n_shared")
    return (
        right.join(left.join(candidates))
        .groupBy(*candidates.columns)
        .agg(symmetric_diff_size.alias("n_apart"))
        .withColumn("n_shared", expr("(size_a + size_b - n_apart) DIV 2"))
        .withColumn("similarity", col("n_shared") / union_size)
        .where(col("similarity") >= threshold)
        .select("fingerprint_a", "fingerprint_b", "n_shared", "similarity")
    )


def _expand_to_set_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand fingerprint pairs into all pairs of sets with those fingerprints."""
    sets = sets.select("set", "fingerprint")
    is_unique = (col("fingerprint_a") != col("fingerprint_b")) | (
        col("set_a") < col("set_b")
    )
    pairs_with_set_a = salted_join(_suffix_columns(sets, "a"), pairs, ["fingerprint_a"])
    return (
        salted_join(_suffix_columns(sets, "b"), pairs_with_set_a, ["fingerprint_b"])
        .where(is_unique)
        .select(
            least("set_a", "set_b").alias("set_a"),
            greatest("set_a", "set_b").alias("set_b"),
            "n_shared",
            "similarity",
        )
    )
