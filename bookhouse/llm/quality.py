"""Classify text quality with regularised quadratic discriminant analysis over text statistics.

Good and bad texts are each modelled as a multivariate normal. Each class covariance is shrunk
towards the pooled covariance, and then towards a diagonal (Friedman, "Regularized Discriminant
Analysis", 1989). This needs few labels and avoids rejecting good texts that are mild outliers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from bookhouse.llm.batches import Batches, sum_partition_arrays
from bookhouse.llm.samples import bounded_sample
from bookhouse.llm.text_statistics import STATISTICS, text_statistics
from bookhouse.llm.texts import sanitized_text
from bookhouse.operators.lookup import Lookup

ACCEPTANCE_THRESHOLD = 0.5

# Keeps the covariance positive definite when a feature is constant across all labelled texts.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class _Normal:
    """A per-class Gaussian. Precomputes the inverse Cholesky factor so scoring only multiplies."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "_Normal":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to an additive constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return np.log(np.diag(self.inverse_factor)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    prior_log_odds: float
    bad: _Normal | None = None
    good: _Normal | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pooling: float = 0.75,
        shrinkage: float = 0.1,
        max_labels: int = 500_000,
    ) -> "QualityModel":
        """Fit on ``docs`` joined by ``doc_id`` to the ``labels`` with a ``quality`` of 0 or 1.

        ``pooling`` weights the pooled covariance, and ``shrinkage`` weights the diagonal. At most
        ``max_labels`` labels are sampled by hash; the default is small enough to broadcast, so no
        text is shuffled. Labels with nulls are ignored, and duplicate rows each count. If either
        class is missing, every text containing a word scores the smoothed fraction of good labels.
        """
        non_null_labels = labels.select("doc_id", col("quality").cast("int")).dropna()
        sample = bounded_sample(
            non_null_labels.where("quality IN (0, 1)"), "doc_id", max_labels
        )
        texts = docs.select("doc_id", sanitized_text().alias("text"))
        labelled = Lookup.stored(sample, ["doc_id"]).join(texts).drop("doc_id")
        width = len(STATISTICS) + 1
        return cls.from_moments(
            sum_partition_arrays(labelled, _moments, (2, width, width)),
            pooling,
            shrinkage,
        )

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Build a model from the per-class sums of the outer products of ``[1, *features]``."""
        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        products = moments[:, 1:, 1:]
        prior_log_odds = np.log((counts[1] + 1) / (counts[0] + 1))
        if not counts.all():
            return cls(prior_log_odds)
        means = sums / counts[:, None]
        class_covs = (
            products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        )
        pooled_cov = np.average(class_covs, axis=0, weights=counts)
        blended_covs = (1 - pooling) * class_covs + pooling * pooled_cov
        diagonal = np.diag(shrinkage * np.diag(pooled_cov) + _MIN_VARIANCE)
        return cls(
            prior_log_odds,
            *map(_Normal.of, means, (1 - shrinkage) * blended_covs + diagonal),
        )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` for every row, regardless of its id.

        The score is the probability that the whole text is good; 0.5 or more is classified as good.
        Texts that are null or have no words score 0. Duplicate rows are each scored, other columns
        are ignored, and empty input returns no rows.
        """
        scored = docs.select("doc_id", self._score().alias("score"))
        return scored.withColumn(
            "predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter to rows :meth:`classify` predicts as good, keeping all columns, with no shuffle."""
        return docs.where(self._score() >= ACCEPTANCE_THRESHOLD)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.good:
            log_odds += self.good.log_density(features) - self.bad.log_density(features)
        has_words = features[:, STATISTICS.index("words")] > 0
        return np.where(has_words, np.exp(-np.logaddexp(0, -log_odds)), 0.0)

    def _score(self) -> Column:
        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(text_statistics(texts)))

        return quality_score(sanitized_text())


def _moments(batches: Batches) -> np.ndarray:
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        features = np.insert(text_statistics(batch["text"]), 0, 1, axis=1)
        for label, class_moments in enumerate(moments):
            class_features = features[batch["quality"].to_numpy() == label]
            class_moments += class_features.T @ class_features
    return moments
