import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from bookhouse.llm import pigeonhole, queries
from bookhouse.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from bookhouse.storage.frames import create_small_dataframe
from tests.llm.corpora import (
    make_document,
    make_dataframe,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import (
    assert_same_rows,
    brute_force_connected_components,
    get_sample_snapshot_path,
)


def compute_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_by_hamming_distance(fingerprints, max_distance) -> dict[int, set]:
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return brute_force_connected_components(fingerprints, edges)


def expected_rows(rows) -> list[tuple]:
    fingerprints = [(row[0], compute_simhash(row[1])) for row in rows]
    groups = group_by_hamming_distance(
        [fingerprint for _, fingerprint in fingerprints], 2
    )

    def get_group_id(fingerprint):
        return min(
            (
                i
                for i, fp in fingerprints
                if fp in groups[fingerprint] and i is not None
            ),
            default=None,
        )

    return [
        (doc_id, fingerprint, get_group_id(fingerprint))
        for doc_id, fingerprint in fingerprints
    ]


def build_corpus() -> list[tuple]:
    original = generate_prose(900, "original")
    near_duplicates = [
        make_document(n, f"{original} {generate_prose(n % 9, n)}") for n in range(60)
    ]
    return near_duplicates + [
        make_document(70, generate_prose(70_000, "long")),
        *make_edge_case_documents(100),
    ]


def test_groups_match_brute_force_on_edge_cases_and_long_texts(spark):
    actual = find_near_duplicate_groups(make_dataframe(spark, build_corpus())).collect()
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ]
    assert_same_rows(actual_unsigned, expected_rows(build_corpus()))


@pytest.mark.usefixtures("hot_keys")
def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs = make_dataframe(spark, build_corpus())
    expected = {
        row
        for row, (doc_id, _, group_id) in zip(
            docs.collect(), expected_rows(build_corpus())
        )
        if doc_id == group_id
    }
    assert_same_rows(drop_near_duplicates(docs), expected)


def test_groups_match_brute_force_on_sample_documents(spark):
    snapshot_dir = get_sample_snapshot_path("sf0.001")
    expected = expected_rows(
        queries.read_table(spark, snapshot_dir, "documents").collect()
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert_same_rows(queries.document_duplicates(spark, snapshot_dir), expected_hex)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_dataframe(spark, [])).isEmpty()


@pytest.mark.parametrize("max_distance, n_partitions", [(2, 3), (3, 2)])
def test_unequal_thresholds_preserve_connected_components(
    spark, monkeypatch, max_distance, n_partitions
):
    monkeypatch.setattr(pigeonhole, "n_partitions", lambda *_: n_partitions)
    rng = random.Random(3)
    # Only 20 bits vary, so that all fingerprints share a bucket in some partition.
    fingerprints = list({rng.getrandbits(20) << 2 | -(2**63) for _ in range(2600)})
    fingerprints_df = create_small_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    ).coalesce(2)
    thresholds = pigeonhole.PigeonholeIndex.fit(
        fingerprints_df, max_distance
    ).thresholds(np.array(fingerprints))
    assert (thresholds.sum(axis=0) == max_distance - n_partitions + 1).all()
    assert n_partitions == 2 or thresholds.min() == -1
    links = pigeonhole.find_near_duplicate_links(
        fingerprints_df, max_distance
    ).collect()
    actual = brute_force_connected_components(fingerprints, links)
    expected = group_by_hamming_distance(fingerprints, max_distance)
    assert all(min(actual[fp]) == min(expected[fp]) for fp in fingerprints)


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for query_costs, thresholds in zip(
        costs.transpose(2, 0, 1), pigeonhole.allocate_thresholds(costs).T
    ):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: query_costs[range(3), allocation].sum(),
        )


def test_correlated_bits_are_grouped_and_large_corpora_use_wider_partitions():
    parity = np.arange(64) % 2
    partitions = pigeonhole.group_correlated_bits(1.0 * (parity[:, None] == parity), 2)
    assert sorted(map(sorted, partitions)) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]
    assert [pigeonhole.n_partitions(n, 2) for n in (10**5, 10**11)] == [3, 2]
