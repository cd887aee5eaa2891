import math
import pickle
import random
import re
import tracemalloc
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from bookhouse.llm import queries
from bookhouse.llm.language_model import LanguageModel
from bookhouse.llm.maxent import FEATURES, MaxEnt, hash_bits_for
from bookhouse.llm.stored_tables import StoredTable, TableVersions
from bookhouse.llm.vocabulary import MIN_SYMBOLS
from bookhouse.storage.scratch import replicated
from tests.llm.corpora import (
    make_document,
    make_dataframe,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, get_sample_snapshot_path


def reference_tokenize(text: str | None) -> list[str | None]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), None]


def random_model(n_symbols: int = MIN_SYMBOLS, hash_bits: int = 6) -> MaxEnt:
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(rng.integers(1, 50, n_symbols), FEATURES, hash_bits)
    model.weights[:] = rng.normal(size=model.weights.shape)
    return model


def feature_counts(
    model: MaxEnt, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    counts = np.zeros((2, *model.weights.shape))
    for chunk in model.ngrams_by_range(symbols, lengths):
        cells = slice(chunk["first_cell"], chunk["first_cell"] + model.cells_per_range)
        model.add_counts(chunk["feature"], chunk["ngrams"], counts[:, cells])
    return counts


@pytest.mark.parametrize("n_symbols", [MIN_SYMBOLS, MIN_SYMBOLS + 1, 2**16, 70_000])
def test_conditional_probabilities_sum_to_one(n_symbols):
    texts = np.column_stack(
        [np.full(n_symbols, 7), np.full(n_symbols, 900), np.arange(n_symbols)]
    )
    scores = random_model(n_symbols).log10_probabilities(
        texts.ravel(), np.full(n_symbols, 3)
    )
    assert (10 ** scores[2::3]).sum() == pytest.approx(1, abs=1e-5)
    assert len(set(scores[0::3])) == 1


@pytest.mark.parametrize("hash_bits", [6, 17])
def test_gradient_equals_observed_minus_expected_counts(hash_bits):
    model = random_model(hash_bits=hash_bits)
    texts = np.random.default_rng(1).integers(0, 40, 60), np.array([25, 35])
    counts = feature_counts(model, *texts)
    gradient = (counts[0] - counts[1]).ravel()
    for weight_index in np.argsort(gradient)[[0, -1]]:
        baseline = model.log10_probabilities(*texts).sum()
        model.weights.ravel()[weight_index] += 0.01
        numerical_gradient = (
            (model.log10_probabilities(*texts).sum() - baseline) * math.log(10) / 0.01
        )
        assert numerical_gradient == pytest.approx(gradient[weight_index], rel=0.02)


@pytest.mark.usefixtures("hot_keys")
def test_counts_and_base_scores_match_brute_force_on_edge_case_and_long_texts(spark):
    rows = [
        make_document(n, generate_prose(150, n)) for n in range(40)
    ] + make_edge_case_documents(100)
    rows += [make_document(50, generate_prose(70_000, "long"))]
    counts = Counter(token for row in rows[10:] for token in reference_tokenize(row[1]))
    smoothed_total = counts.total() + len(counts) + 1
    model = LanguageModel.train(
        make_dataframe(spark, rows[10:]), n_updates=1, max_common_words=50
    )
    actual = sorted(model.score(make_dataframe(spark, rows)).collect(), key=str)
    expected = []
    for row in rows:
        token_counts = [counts[token] for token in reference_tokenize(row[1])]
        base_score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                row[0],
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                pytest.approx(base_score),
            )
        )
    assert len(actual) == len(expected) and all(
        tuple(row[:5]) in expected for row in actual
    )
    assert Counter(row[:4] for row in actual) == Counter(row[:4] for row in expected)
    assert all(-math.inf < row.score < 0 for row in actual)


def test_model_learns_word_order_and_skip_grams(spark):
    rng = random.Random(0)

    def generate_text(pairs) -> str:
        return " ".join(
            f"{a} gap{rng.randrange(400)} {b}" for a, b in rng.choices(pairs, k=30)
        )

    training_pairs = [("open", "close"), ("begin", "finish")]
    model = LanguageModel.train(
        make_dataframe(
            spark, [make_document(n, generate_text(training_pairs)) for n in range(60)]
        )
    )
    matched, mismatched = generate_text(training_pairs), generate_text(
        [("open", "finish"), ("begin", "close")]
    )
    shuffled = " ".join(rng.sample(matched.split(), 90))
    docs = make_dataframe(
        spark,
        [
            make_document(n, text)
            for n, text in enumerate([matched, mismatched, shuffled])
        ],
    )
    matched, mismatched, shuffled = model.score(docs).orderBy("doc_id").collect()
    assert matched.base_score == pytest.approx(shuffled.base_score)
    assert (
        matched.score > mismatched.score + 10
        and matched.score > matched.base_score > shuffled.score
    )


def test_all_words_are_out_of_vocabulary_without_training_data(spark):
    model = LanguageModel.train(make_dataframe(spark, []), n_updates=1)
    assert model.score(make_dataframe(spark, [])).isEmpty()
    (row,) = model.score(
        make_dataframe(spark, [make_document(1, "new words")])
    ).collect()
    assert row[:5] == (1, 3, 0, 0, 0) and row.score < 0


def test_model_beats_unigram_baseline_on_held_out_documents(spark):
    scores_df = queries.document_likelihoods(spark, get_sample_snapshot_path("sf0.01"))
    held_out_pdf = scores_df.where("held_out").toPandas()
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.95
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() / held_out_pdf.n_tokens.sum() > 0.1


@pytest.mark.usefixtures("either_plan")
def test_oversized_tokens_are_counted_but_not_collected_to_driver(spark):
    long_tokens = [
        generate_prose(2000, n).replace(" ", "").replace("\n", "") for n in range(5)
    ]
    docs = make_dataframe(
        spark, [make_document(n, f"{long_tokens[n % 5]} ok") for n in range(20)]
    )
    model = LanguageModel.train(docs, n_updates=1)
    assert set(model.common.words.to_pylist()) == {"", "ok"}
    base_score = math.log10((4 + 1) * (20 + 1) ** 2 / (60 + 7 + 1) ** 3)
    expected = [(n, 3, 3, 60, base_score) for n in range(20)]
    assert_same_rows(model.score(docs).drop("score"), expected)


def test_hash_table_size_is_not_capped():
    assert [hash_bits_for(16**power) for power in range(5, 11)] == [
        18,
        21,
        24,
        27,
        30,
        33,
    ]


def test_weight_table_and_symbol_count_scale_with_corpus(spark):
    text = " ".join(f"word{n}" for n in range(5000))
    docs = make_dataframe(spark, [make_document(n, text) for n in range(300)])
    model = LanguageModel.train(docs, n_updates=1, max_common_words=50)
    assert model.maxent.weights.size == 16 * 2**19
    words = model.common.words
    assert len(set(model.common.symbols(words, model.common.ranks(words)))) == 5001
    row = model.score(make_dataframe(spark, [make_document(1, text)])).first()
    assert row.score > row.base_score + 5001


def test_range_partitioned_update_matches_local_update(spark):
    rows = [
        make_document(n, generate_prose(2000, n) + " again" * 10_000) for n in range(6)
    ]
    model = LanguageModel.train(make_dataframe(spark, rows), hash_bits=20, n_updates=1)
    texts = [[word or "" for word in reference_tokenize(row[1])] for row in rows]
    words = pa.array([word for text in texts for word in text])
    symbols = model.common.symbols(words, model.common.ranks(words))
    untrained = MaxEnt.untrained(model.masses, FEATURES, hash_bits=20)
    observed, expected = feature_counts(
        untrained, symbols, np.array(list(map(len, texts)))
    )
    assert observed.sum() == len(words) * len(FEATURES) * len(untrained.priors)
    reference_weights = 0.7 * (observed - expected) / (10 + (observed + expected) / 2)
    assert np.allclose(model.maxent.weights, reference_weights, atol=1e-5)


def test_weights_are_not_collected_to_driver_and_only_latest_version_is_retained(spark):
    docs = make_dataframe(
        spark, [make_document(n, generate_prose(300, n)) for n in range(12)]
    )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(scratch_dir.glob("*/table-*/*"))
    tracemalloc.start()
    try:
        model = LanguageModel.train(docs, hash_bits=21, n_updates=2)
        scores = model.score(docs).collect()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 64 * 2**21 / 4
    assert len(pickle.dumps(model.maxent)) < 2**20
    assert all(row.score > row.base_score for row in scores)
    new_files = set(scratch_dir.glob("*/table-*/*")) - existing_files
    assert sum(file.stat().st_size for file in new_files) == 64 * 2**21


def test_stored_weights_match_in_memory_weights_after_multiple_updates(spark):
    docs = make_dataframe(
        spark,
        [make_document(n, generate_prose(500, n) + " again" * 9000) for n in range(9)],
    )
    model = LanguageModel.train(docs, hash_bits=18, n_updates=3)
    reference_model = MaxEnt.untrained(model.masses, FEATURES, hash_bits=18)
    curvature = np.full(reference_model.weights.shape, 10.0)
    for update in range(3):
        minibatch = docs.where(f"pmod(xxhash64(doc_id), 3) = {update}").collect()
        texts = [
            [word or "" for word in reference_tokenize(row.text)] for row in minibatch
        ]
        words = pa.array([word for text in texts for word in text])
        symbols = model.common.symbols(words, model.common.ranks(words))
        observed, expected = feature_counts(
            reference_model, symbols, np.array(list(map(len, texts)))
        )
        curvature += (observed + expected) / 2
        reference_model.weights[:] += 0.7 * (observed - expected) / curvature
    assert np.allclose(model.maxent.weights, reference_model.weights, atol=1e-5)


def test_training_keeps_one_copy_of_each_table_and_cleans_up_shuffle_files(
    spark, monkeypatch
):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_block_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = {*scratch_dir.glob("*/table-*/*"), *list_shuffle_files()}
    sizes, original_reset = [], TableVersions.reset

    def measure_and_reset(versions: TableVersions) -> None:
        new_files = set(scratch_dir.glob("*/table-*/*")) - existing_files
        sizes.append(sum(file.stat().st_size for file in new_files))
        original_reset(versions)

    monkeypatch.setattr(TableVersions, "reset", measure_and_reset)
    docs = make_dataframe(
        spark, [make_document(n, generate_prose(5000, n)) for n in range(12)]
    )
    model = LanguageModel.train(docs, hash_bits=17, n_updates=3)
    assert max(sizes) == 2 * 64 * 2**17
    remaining_bytes = 0
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            remaining_bytes += file.stat().st_size
    assert remaining_bytes < model.n_tokens


def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    text = " ".join(["long" * 15] * 400)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = spark.range(0, 1000, 1, 1).selectExpr("id AS doc_id", f"'{text}' AS text")
    original_map_in_arrow = type(docs).mapInArrow
    original_limit = spark.conf.get(config_key)

    def map_with_size_check(df, func, schema):
        def check_batch_size(batch):
            if batch.nbytes > 2**22:
                raise ValueError(f"A batch has {batch.nbytes} bytes.")
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", map_with_size_check)
    scores_df = LanguageModel.train(docs, n_updates=1).score(docs)
    base_score = 400 * math.log10(400_001 / 401_003) + math.log10(1001 / 401_003)
    expected = [(n, 401, 401, 401_000, base_score) for n in range(1000)]
    assert_same_rows(scores_df.drop("score"), expected)
    assert spark.conf.get(config_key) == original_limit


def test_replicated_rows_are_cached_deserialized_and_can_spill_to_disk(spark):
    with replicated(spark.range(10)) as df:
        assert df.storageLevel.deserialized and df.storageLevel.useDisk


def test_range_updates_are_idempotent_on_retry_and_never_mix_versions(spark):
    versions = TableVersions(spark, (8, 16), 4, fill=10)
    delta = np.ones((4, 16), np.float32)
    for expected in (11, 12, 13):
        previous_version = versions.current
        with versions.next() as next_version:
            for first_cell in (0, 0, 4, 0, 4):
                assert (next_version.add(first_cell, delta) == expected).all()
        assert (np.array(versions.current) == expected).all()
    with pytest.raises(FileNotFoundError):
        previous_version.read_range(0)


def test_scoring_with_trained_weights_avoids_per_token_exponentials(spark, monkeypatch):
    docs = make_dataframe(
        spark, [make_document(n, generate_prose(3000, n)) for n in range(4)]
    )
    stored_model = LanguageModel.train(docs, hash_bits=17, n_updates=1).maxent
    texts = np.random.default_rng(0).integers(0, MIN_SYMBOLS, 50_000), np.array(
        [1, 2, 49_997]
    )
    expected = replace(
        stored_model, weights=np.array(stored_model.weights)
    ).log10_probabilities(*texts)
    input_sizes, original_exp = [], np.exp

    def exp_spy(values, **kwargs):
        input_sizes.append(np.size(values))
        return original_exp(values, **kwargs)

    monkeypatch.setattr(np, "exp", exp_spy)
    assert np.allclose(
        stored_model.log10_probabilities(*texts), expected, rtol=0, atol=1e-5
    )
    assert sum(input_sizes) < 2 * MIN_SYMBOLS


def test_training_scans_input_twice_regardless_of_update_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_dataframe(
        spark, [make_document(n, generate_prose(50, n)) for n in range(20)]
    )
    LanguageModel.train(docs.mapInArrow(count_rows, docs.schema), n_updates=3)
    assert rows_read.value == 2 * 20


@pytest.mark.usefixtures("hot_keys")
def test_rare_words_use_shuffled_hash_join_only_if_vocabulary_fits_in_task_memory(
    spark, capsys
):
    docs = make_dataframe(
        spark, [make_document(n, generate_prose(200, n)) for n in range(6)]
    )
    small_model = LanguageModel.train(docs, n_updates=1, max_common_words=5)
    score_dfs = [
        model.score(docs)
        for model in (small_model, replace(small_model, word_bytes=2**40))
    ]
    for df, expect_hash_join in zip(score_dfs, (True, False)):
        df.explain()
        assert ("ShuffledHashJoin" in capsys.readouterr().out) == expect_hash_join
    assert_same_rows(score_dfs[0], [tuple(row) for row in score_dfs[1].collect()])


@pytest.mark.parametrize("gaps", [(0, 0, 0, 0), (16, 3, 0, 7)])
def test_cell_lookup_is_independent_of_range_memory_alignment(monkeypatch, gaps):
    table_values = np.arange(32 * 16, dtype=np.float32).reshape(32, 16)

    def read_range(_, first_cell: int) -> np.ndarray:
        offset = gaps[first_cell // 8]
        values = np.frombuffer(pa.allocate_buffer(4 * (offset + 128)), np.float32)[
            offset:
        ]
        values[:] = table_values[first_cell : first_cell + 8].ravel()
        return values.reshape(8, 16)

    monkeypatch.setattr(StoredTable, "read_range", read_range)
    table = StoredTable(table_values.shape, 8, "unused")
    cells = np.random.default_rng(0).integers(0, 32, 2500)
    rows = np.full((2500, 16), 2.0)
    table.multiply(rows, cells)
    assert (rows == 2 * table_values[cells]).all()
    for out_of_bounds_cell in (-1, 32):
        with pytest.raises(IndexError):
            table.multiply(rows[:2], np.array([0, out_of_bounds_cell]))
