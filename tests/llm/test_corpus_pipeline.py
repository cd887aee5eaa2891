import re
from collections import Counter

import pytest

import corpus_pipeline
from bookhouse.llm.queries import read_table
from bookhouse.storage.scratch import materialize
from tests.llm.corpora import (
    make_document,
    make_dataframe,
    make_edge_case_documents,
    generate_prose,
)
from tests.llm.test_packing import count_best_fit_sequences
from tests.llm.test_pii import find_credential_spans, find_pii_spans
from tests.llm.test_simhash import expected_rows
from tests.support import to_multiset, get_sample_snapshot_path


def test_each_stage_processes_full_output_of_previous_stage(spark):
    sf_dir = get_sample_snapshot_path("sf0.001")
    stage_dfs = [read_table(spark, sf_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sf_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, deduplicated, masked, mixed, packed = (
        df.collect() for df in stage_dfs[1:]
    )

    def get_doc_ids(rows) -> set[int]:
        return {row.doc_id for row in rows}

    def has_sensitive_data(row) -> bool:
        return bool(find_pii_spans(row.text) + find_credential_spans(row.text))

    labels = read_table(spark, sf_dir, "labels").collect()
    assert all(
        (label.doc_id in get_doc_ids(filtered)) == label.quality for label in labels
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {row[2] for row in expected_rows(filtered)}
    )
    assert get_doc_ids(masked) == get_doc_ids(deduplicated) < get_doc_ids(filtered)
    assert get_doc_ids(set(deduplicated) - set(masked)) == get_doc_ids(
        filter(has_sensitive_data, deduplicated)
    )
    assert all(
        row.n_chars == len(row.text) and not has_sensitive_data(row) for row in masked
    )
    assert set(mixed) < set(masked) and get_doc_ids(packed) == get_doc_ids(mixed)
    assert any(re.search(r"\[(EMAIL|PHONE|IP)]", row.text) for row in mixed)
    assert count_best_fit_sequences(packed, 4096) < len(packed)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, stage):
    docs = make_dataframe(
        spark,
        [
            *make_edge_case_documents(9000),
            make_document(8000, generate_prose(30_000, "long")),
        ],
    )
    input_rows = docs.collect()
    result = stage(spark, docs, get_sample_snapshot_path("sf0.001")).collect()
    if name == "best_fit_packing":
        assert to_multiset(row[:1] for row in result if row.piece == 0) == to_multiset(
            row[:1] for row in input_rows
        )
    elif name == "pii":
        assert to_multiset(result) == to_multiset(input_rows)
    elif name == "quality_classifier":
        assert to_multiset(result) == to_multiset(
            row for row in input_rows if (row.text or "").strip()
        )
    else:
        assert result and to_multiset(result) <= to_multiset(input_rows)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    make_dataframe(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_dataframe(spark, [], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("sizes", [[50], [50, 50, 50], [50, 55, 60]])
def test_mixing_downsamples_only_enough_to_balance_sources(spark, sizes):
    sources = [f"site {n}" for n, size in enumerate(sizes) for _ in range(size)]
    docs = make_dataframe(
        spark,
        [make_document(n, f"{n:10}", source=name) for n, name in enumerate(sources)],
    )
    mixed = corpus_pipeline.mix_sources(
        spark, docs, get_sample_snapshot_path("sf0.001")
    ).collect()
    assert Counter(row.source for row in mixed) == dict.fromkeys(sources, 50)
