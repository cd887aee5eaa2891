import math
from itertools import product

import numpy as np
import pytest

from bookhouse.llm import queries
from bookhouse.llm.embedding_dedup import find_near_duplicate_vectors
from bookhouse.llm.hilbert import hilbert_keys
from bookhouse.llm.neighbours import nearest_neighbours
from bookhouse.llm.quantiser import ProductQuantiser
from tests.llm.corpora import EMBEDDINGS_SCHEMA, make_dataframe
from tests.support import (
    assert_same_rows,
    brute_force_connected_components,
    get_sample_snapshot_path,
)

DIMENSION = 24
INVALID_ROWS = [
    (9000, None, 0),
    (9010, [], 0),
    (9020, [0.0] * DIMENSION, 0),
    (9030, [1.0, None], 0),
    (9040, [1.0, math.nan], 0),
    (9050, [math.inf, 1.0], 0),
    (None, [1.0] * DIMENSION, 0),
]


def unit(vectors) -> np.ndarray:
    return np.array(vectors) / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_valid_rows() -> list[tuple]:
    """Return random vectors, near-threshold neighbours, and a duplicate cluster (1/3 of the rows)."""
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.normal(size=(500, DIMENSION)))
    neighbours = base_vectors[:300] + rng.normal(size=(300, DIMENSION)) * 0.08
    cluster = base_vectors[499] + rng.normal(size=(340, DIMENSION)) * 0.045
    vectors = np.vstack(
        [base_vectors, 3 * neighbours, cluster, [base_vectors[499]] * 60]
    )
    return [
        (n, vector.tolist(), n % 2 if n < 800 else 1)
        for n, vector in enumerate(vectors)
    ]


def exact_neighbours(rows, query_ids, k) -> list[tuple]:
    ids = [row[0] for row in rows]
    vectors = unit([row[1] for row in rows])
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[ids.index(query_id)]).sum(axis=1)
        ranked = sorted(
            (-score, vec_id) for score, vec_id in zip(scores, ids) if vec_id != query_id
        )
        neighbours += [
            (query_id, n + 1, vec_id, -score)
            for n, (score, vec_id) in enumerate(ranked[:k])
        ]
    return neighbours


@pytest.mark.parametrize("n_axes, n_bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, n_bits):
    cells = np.array(list(product(range(2**n_bits), repeat=n_axes)))
    keys = hilbert_keys(cells, n_bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_full_recall_search_matches_brute_force_with_ties_and_invalid_rows(spark):
    rows = make_valid_rows()
    vectors_df = make_dataframe(
        spark, rows + rows[:20] + INVALID_ROWS, EMBEDDINGS_SCHEMA
    )
    query_df = vectors_df.where("vec_id % 10 = 0")
    actual_df = nearest_neighbours(
        query_df, vectors_df, 5, target_recall=1, block_rows=16
    )
    assert_same_rows(actual_df, exact_neighbours(rows, range(0, len(rows), 10), 5))


def test_recall_holds_for_out_of_sample_queries(spark):
    vectors_df = queries.read_table(
        spark, get_sample_snapshot_path("sf0.1"), "embeddings"
    )
    rows = vectors_df.collect()
    query_df = vectors_df.where("vec_id % 4 = 0")
    actual = nearest_neighbours(query_df, vectors_df, 5, sample_size=64).collect()
    expected = exact_neighbours(rows, [row[0] for row in rows if row[0] % 4 == 0], 5)
    assert len(
        {(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}
    ) >= 0.9 * len(expected)


def test_narrow_window_gives_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    centroids = np.repeat(rng.normal(size=(600, DIMENSION)), 10, axis=0)
    rows = list(
        enumerate((centroids + rng.normal(size=centroids.shape) * 0.1).tolist())
    )
    vectors_df = make_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    actual = nearest_neighbours(
        vectors_df.where("vec_id % 100 = 0"), vectors_df, 5, window=12
    ).collect()
    expected = exact_neighbours(rows, range(0, len(rows), 100), 5)
    assert len(
        {(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}
    ) >= 0.95 * len(expected)


def test_returns_all_neighbours_when_fewer_than_k_and_pads_short_vectors(spark):
    vectors_df = make_dataframe(
        spark, [(1, [1e200, 0.0], None), (2, [-3.0], None)], EMBEDDINGS_SCHEMA
    )
    assert_same_rows(
        nearest_neighbours(vectors_df, vectors_df, 5),
        [(1, 1, 2, -1.0), (2, 1, 1, -1.0)],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_dataframe(spark, [], EMBEDDINGS_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df, 5).isEmpty()
    assert find_near_duplicate_vectors(empty_df, 0.93, "label").isEmpty()


def test_lookup_distance_error_is_bounded_by_quantisation_error():
    vectors = unit([row[1] for row in make_valid_rows()])
    quantiser = ProductQuantiser.fit(vectors, n_lists=6, n_subspaces=4)
    members = vectors[quantiser.probes(vectors, 0.3, 4)[0] == 2]
    codes, errors = quantiser.encode(members, np.full(len(members), 2))
    approx_distances = np.sqrt(quantiser.distances(vectors, 2, codes).clip(0))
    exact_distances = np.linalg.norm(members[:, None] - vectors, axis=2)
    assert (
        np.abs(approx_distances - exact_distances) <= errors[:, None] + 1e-3
    ).all() and errors.mean() < 0.5


@pytest.mark.usefixtures("either_plan")
def test_edge_counts_and_connected_components_match_brute_force(spark):
    rows = make_valid_rows()
    vectors = unit([row[1] for row in rows])
    labels = np.array([row[2] for row in rows])
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    components = brute_force_connected_components(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, min(components[n]), n == min(components[n]))
        for n in range(len(rows))
    ]
    isolated_rows = [*INVALID_ROWS, (9100, rows[0][1], None), (9101, rows[0][1], None)]
    actual_df = find_near_duplicate_vectors(
        make_dataframe(spark, rows + isolated_rows, EMBEDDINGS_SCHEMA), 0.93, "label"
    )
    assert_same_rows(
        actual_df, expected + [(row[0], 0, row[0], True) for row in isolated_rows]
    )


def test_identical_rows_count_as_duplicates(spark):
    vectors_df = make_dataframe(
        spark, [(4, [1.0, 2.0], None)] * 2 + [(7, [1.0, 2.0], 3)], EMBEDDINGS_SCHEMA
    )
    expected = [(4, 2, 4, True)] * 2 + [(7, 2, 4, False)]
    assert_same_rows(find_near_duplicate_vectors(vectors_df, 1.0), expected)
