import numpy as np
import pyarrow as pa
import pytest

from bookhouse.llm import queries
from bookhouse.llm.quality import QualityModel
from bookhouse.llm.text_statistics import (
    RATIO_STATISTICS,
    LENGTH_FEATURES,
    text_statistics,
)
from tests.llm.corpora import (
    make_document,
    make_dataframe,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import get_sample_snapshot_path

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted prose to use as low-quality test data."""
    words = generate_prose(30 + 7 * seed, seed).split()
    return ["$$$ ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 40)][
        seed % 3
    ]


HIGH_QUALITY_DOCS = [make_document(n, generate_prose(20 + 9 * n, n)) for n in range(60)]
LOW_QUALITY_DOCS = [make_document(100 + n, make_corrupted_text(n)) for n in range(30)]


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    labels = [
        (row[0], int(row in HIGH_QUALITY_DOCS))
        for row in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
    ] + [(None, 0), (300, None), (301, 7)]
    docs = make_dataframe(
        spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + make_edge_case_documents(300)
    )
    return QualityModel.fit(
        docs, make_dataframe(spark, labels, LABEL_SCHEMA), pooling=0.6, shrinkage=0.2
    )


def test_text_statistics_match_hand_computed_values():
    features = text_statistics(
        pa.array(["other", "Go go go go, now 42 $$\nlast words.", ""])
    )[1]
    lengths = np.expm1(features[: len(LENGTH_FEATURES)])
    ratios = np.sin(features[len(LENGTH_FEATURES) :]) ** 2
    assert list(lengths) == pytest.approx([9, 26 / 9, 4.5])
    expected = [1 / 20, 2 / 26, 2 / 26, 2 / 26, 7 / 9, 2 / 9, 2 / 9, 2 / 9, 0]
    assert dict(zip(RATIO_STATISTICS, ratios)) == pytest.approx(
        dict(zip(RATIO_STATISTICS, expected))
    )


def test_scores_match_reference_regularized_discriminant(model):
    low_quality, high_quality = (
        text_statistics(pa.array([row[1] for row in rows]))
        for rows in (LOW_QUALITY_DOCS, HIGH_QUALITY_DOCS)
    )
    pooled_cov = (
        30 * np.cov(low_quality.T, bias=True) + 60 * np.cov(high_quality.T, bias=True)
    ) / 90

    def log_density(points, class_features):
        blended_cov = 0.4 * np.cov(class_features.T, bias=True) + 0.6 * pooled_cov
        covariance = 0.8 * blended_cov + np.diag(0.2 * np.diag(pooled_cov) + 1e-4)
        centered = points - class_features.mean(axis=0)
        distances = np.einsum(
            "pi,ij,pj->p", centered, np.linalg.inv(covariance), centered
        )
        return -(np.linalg.slogdet(covariance)[1] + distances) / 2

    test_points = np.linspace(low_quality.mean(axis=0), high_quality.mean(axis=0), 30)
    odds = (
        61
        / 31
        * np.exp(
            log_density(test_points, high_quality)
            - log_density(test_points, low_quality)
        )
    )
    assert model.probabilities(test_points) == pytest.approx(odds / (1 + odds))


def test_all_edge_case_rows_are_scored_and_blank_texts_score_zero(spark, model):
    rows = make_edge_case_documents(300)
    predictions = model.classify(make_dataframe(spark, rows)).collect()
    assert [row.doc_id for row in predictions] == [row[0] for row in rows]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    assert [row.score for row in predictions[:3]] == [0, 0, 0]


def test_long_text_is_not_truncated_and_accepted_rows_keep_all_columns(spark, model):
    partly_corrupted = f"{generate_prose(3000, 'start')} {make_corrupted_text(9000)}"
    docs = make_dataframe(
        spark,
        [
            make_document(1, generate_prose(50_000, "long")),
            make_document(2, partly_corrupted),
        ],
    )
    assert model.accepted(docs).collect() == docs.where("doc_id = 1").collect()


def test_model_without_labels_accepts_non_blank_text_with_neutral_score(spark):
    model = QualityModel.fit(
        make_dataframe(spark, []), make_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert model.classify(make_dataframe(spark, [])).isEmpty()
    assert model.classify(make_dataframe(spark, LOW_QUALITY_DOCS[:1])).collect() == [
        (100, 0.5, 1)
    ]


def test_per_class_recall_is_high_on_held_out_sample(spark):
    snapshot_dir = get_sample_snapshot_path("sf0.01")
    labels = queries.read_table(spark, snapshot_dir, "labels")
    held_out = queries.document_quality(spark, snapshot_dir).where("held_out")
    predictions = held_out.join(labels, "doc_id").toPandas()
    assert (predictions.predicted == predictions.quality).groupby(
        predictions.quality
    ).mean().min() > 0.95
