"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, isnull, struct
from xxhash import xxh64_intdigest

from bookhouse.llm.classes import with_component_id
from bookhouse.llm.pigeonhole import N_BITS, unpack_bits, find_near_duplicate_links
from bookhouse.llm.texts import (
    DOCUMENT_KEY,
    document_key,
    sanitized_text,
    join_document_results,
)
from bookhouse.operators.components import find_components_from_edges
from bookhouse.operators.skew import null_safe_join, salted_join
from bookhouse.storage.scratch import materialize, materialize_with_metrics

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is labelled with its smallest id. The search is exact and runs on distinct fingerprints only.
    Null and blank texts have fingerprint 0 and are linked like any other. Rows with null or
    duplicate ids are included; a component with only null ids gets a null ``component_id``.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(sanitized_text(), shingle_words))
    )
    groups = _assign_groups(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")),
        max_distance,
    )
    components = with_component_id(groups, "id")["fingerprint", "component_id"]
    return salted_join(fingerprints, components, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the smallest id is kept, with nulls last. Exact duplicates collapse to one row.
    """
    fingerprints = docs.select(
        *document_key(), fingerprint(sanitized_text(), shingle_words)
    )
    fingerprints = materialize(
        fingerprints.groupBy("fingerprint", *DOCUMENT_KEY).count()
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    candidates = fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    canonical = (
        _assign_groups(candidates, max_distance)
        .groupBy("group")
        .agg(F.min("first").alias("first"))
    )

    # Only document keys with rows to drop need to be joined back to the texts.
    flagged_keys = null_safe_join(
        fingerprints,
        canonical.selectExpr("first.*", "true AS stays"),
        DOCUMENT_KEY,
        "left",
    )
    duplicate_keys, metrics = materialize_with_metrics(
        flagged_keys.where("stays IS NULL OR count > 1")[
            *DOCUMENT_KEY, "count", "stays"
        ],
        n_repeated=count("stays"),
    )
    flagged_docs = join_document_results(docs, duplicate_keys)
    deduplicated = flagged_docs.where("count IS NULL")
    if metrics["n_repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged_docs.where("stays").dropDuplicates(DOCUMENT_KEY)
        )
    return deduplicated.select("row.*")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute a bigint SimHash as the bitwise strict majority of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts,
    and a text with fewer than ``shingle_words`` words forms a single shingle.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary")).alias("fingerprint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(N_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    majority = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)


def _assign_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add the connected component as ``group`` to a DataFrame with one row per ``fingerprint``."""
    fingerprints = materialize(fingerprints)
    edges = find_near_duplicate_links(fingerprints.select("fingerprint"), max_distance)
    return find_components_from_edges(
        fingerprints.withColumn("node", col("fingerprint")), edges
    ).drop("node")
