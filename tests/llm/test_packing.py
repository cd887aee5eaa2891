import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bookhouse.llm import queries
from bookhouse.llm.bin_completion import best_fit_decreasing, pack_sizes
from bookhouse.llm.packing import pack_documents, stored_order
from bookhouse.storage.scratch import materialize
from tests.llm.corpora import (
    make_document,
    make_dataframe,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, get_sample_snapshot_path


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def min_bins_and_load(remaining: frozenset) -> tuple[int, int]:
        options = [
            (*min_bins_and_load(remaining - {item}), sizes[item]) for item in remaining
        ]
        placements = [
            (n, load + s) if load + s <= capacity else (n + 1, s)
            for n, load, s in options
        ]
        return min(placements, default=(0, capacity))

    return min_bins_and_load(frozenset(range(len(sizes))))[0]


def expected_pieces(rows, tokenizer_file: str, sequence_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        chunks = np.split(
            token_ids, range(sequence_length, len(token_ids), sequence_length)
        )
        pieces += [
            (doc_id, n, n * sequence_length, len(chunk), chunk.tobytes())
            for n, chunk in enumerate(chunks)
        ]
    return pieces


def count_best_fit_sequences(pieces, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 40) | st.integers(8, 18), max_size=10))
def test_bin_completion_is_optimal(sizes):
    bins = pack_sizes(sizes, 40, max_steps=10**6)
    assert sorted(sum(bins, [])) == sorted(sizes) and all(
        sum(bin_items) <= 40 for bin_items in bins
    )
    assert len(bins) == optimal_bin_count(sizes, 40)


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [51, 27, 26, 23, 23] * 60
    assert (
        len(best_fit_decreasing(sorted(sizes), 100))
        == len(pack_sizes(sizes, 100, max_steps=0))
        == 110
    )
    assert len(pack_sizes(sizes, 100, max_steps=10**5)) == 90
    for max_steps in range(1, 800, 37):
        bins = pack_sizes(sizes, 100, max_steps)
        assert sorted(sum(bins, [])) == sorted(sizes) and len(bins) <= 110


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_on_edge_cases_and_long_texts(spark, name):
    rng = random.Random(2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [
        *" \n'.,!<|>7sÉΣ́ ",
        "The",
        "'ll",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rows = [
        make_document(n, "".join(rng.choices(fragments, k=rng.randint(1, 20))))
        for n in range(300)
    ]
    rows += [
        make_document(400, generate_prose(20_000, 4, "bb")),
        make_document(401, "x" * 3000),
        *make_edge_case_documents(500),
    ]
    pieces = pack_documents(
        make_dataframe(spark, rows), path, 1, 64, group_bytes=80_000
    ).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected_pieces(rows, path, 64))
    assert (
        count_best_fit_sequences(pieces, 64)
        < sum(piece.length for piece in pieces) / 64 + 5
    )


def test_uppercase_keeps_combining_marks_that_compose_only_with_lowercase(spark):
    rows = [
        make_document(
            1, "Our J\u030cam, H\u0331a and T\u0308a. W\u030a Y\u030a j\u030cam"
        )
    ]
    pieces = pack_documents(
        make_dataframe(spark, rows), queries.tokenizer_file(), 1, 64
    ).collect()
    assert [piece[:5] for piece in pieces] == expected_pieces(
        rows, queries.tokenizer_file(), 64
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs = make_dataframe(
        spark, [make_document(n, "the " * (n % 5)) for n in range(100)]
    )
    baseline_df, repartitioned_df = (
        pack_documents(df, queries.tokenizer_file(), 1, 8, group_bytes=9000)
        for df in (docs, docs.repartition(2))
    )
    assert_same_rows(baseline_df, repartitioned_df)


def test_oversized_group_is_split_and_fully_packed(spark):
    docs = spark.range(300_000).selectExpr(
        "id AS doc_id", "repeat('a ', id % 3) AS text"
    )
    pieces = pack_documents(
        docs, queries.tokenizer_file(), 1, 4096, group_bytes=2**30
    ).toPandas()
    assert sorted(pieces.doc_id) == list(range(300_000))
    assert (
        count_best_fit_sequences(pieces.itertuples(), 4096)
        < pieces.length.sum() / 4096 + 3
    )


def test_sequences_follow_stored_order_across_files_and_groups(spark):
    docs = make_dataframe(
        spark, [make_document(n, "the " * (n % 5)) for n in range(200)]
    )
    docs = materialize(
        docs.repartitionByRange(3, -docs.doc_id).sortWithinPartitions(-docs.doc_id)
    )
    pieces = pack_documents(
        docs, queries.tokenizer_file(), 1, 8, stored_order(docs), 15_000
    )
    first_doc_ids = pieces.toPandas().groupby("sequence_id").doc_id.max()
    assert first_doc_ids.is_monotonic_decreasing and len(first_doc_ids) < 80


def test_stored_order_handles_part_numbers_over_five_digits(spark, tmp_path):
    part_numbers = [7, 20_000, 99_999, 100_000, 250_000]
    for number in part_numbers:
        pq.write_table(
            pa.table({"doc_id": [number]}), tmp_path / f"part-{number:05}-a.parquet"
        )
    docs = spark.read.parquet(str(tmp_path))
    assert [
        row.doc_id for row in docs.orderBy(*stored_order(docs)).collect()
    ] == part_numbers


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        make_dataframe(spark, []), queries.tokenizer_file(), 1, 64
    ).isEmpty()


def test_sample_documents_pack_into_minimum_sequence_count(spark):
    snapshot_dir = get_sample_snapshot_path("sf0.001")
    rows = queries.read_table(spark, snapshot_dir, "documents").collect()
    expected = expected_pieces(rows, queries.tokenizer_file(), 4096)
    pieces = queries.packed_sequences(spark, snapshot_dir).collect()
    assert_same_rows(
        [p[:5] for p in pieces], [(*p[:4], zlib.crc32(p[4])) for p in expected]
    )
    assert count_best_fit_sequences(pieces, 4096) == -(
        -sum(p.length for p in pieces) // 4096
    )
