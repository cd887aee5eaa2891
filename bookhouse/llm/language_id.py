"""Language identification using rank-order n-gram profiles.

A profile lists the top n-grams of a text or language by descending frequency. Each text is assigned
the language whose profile has the smallest out-of-place distance to its own (Cavnar and Trenkle,
"N-Gram-Based Text Categorization", 1994). The n-grams are one to three characters of lower-cased,
space-padded words, each packed into one integer.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, row_number

from bookhouse.llm.batches import Batches
from bookhouse.llm.texts import (
    CharacterClass,
    character_kinds,
    code_points,
    text_slices,
    sanitized_text,
)

UNDETERMINED = "und"

_BITS_PER_CHARACTER = 21
_CHARACTERS_PER_BATCH = 2**18
_SPACE = ord(" ")
_NGRAM_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram profiles, where ``ranks[g, l]`` is the rank of ``grams[g]`` in ``languages[l]``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    profile_size: int

    @classmethod
    def learn(cls, docs: DataFrame, profile_size: int = 400) -> "LanguageProfiles":
        """Build profiles from the full ``text`` of every row with a non-null ``lang``.

        Counts are pre-aggregated in each task to avoid skew from a dominant language. Only the top
        ``profile_size`` n-grams per language are collected. Ties are broken by n-gram value.
        """
        labelled_df = docs.where(col("lang").isNotNull()).select(
            col("lang").cast("string"), sanitized_text().alias("text")
        )
        rank_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
        top_ngrams = (
            labelled_df.mapInArrow(
                _count_by_language, "lang string, gram bigint, count bigint"
            )
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .withColumn("rank", row_number().over(rank_window))
            .where(col("rank") <= profile_size)
            .toArrow()
        )
        languages, lang_indices = np.unique(
            top_ngrams["lang"].to_numpy(), return_inverse=True
        )
        ngrams, ngram_indices = np.unique(
            top_ngrams["gram"].to_numpy(), return_inverse=True
        )
        # Missing n-grams default to a rank large enough to always incur the maximum penalty.
        ranks = np.full((len(ngrams) + 1, len(languages)), 2 * profile_size, np.int32)
        ranks[ngram_indices, lang_indices] = top_ngrams["rank"].to_numpy() - 1
        return cls(
            languages.tolist(), np.append(ngrams, _NGRAM_SENTINEL), ranks, profile_size
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, regardless of its id.

        The score is 1 minus the normalized out-of-place distance. Ties are broken by language
        name. Texts that are null or contain no letters get ``und`` and 0, as do all texts if no
        language was learned. Long texts are not truncated. Duplicate rows are preserved, other
        columns are ignored, and empty input returns no rows.
        """
        predictions = docs.select(
            "doc_id", self._verdict(sanitized_text()).alias("verdict")
        )
        return predictions.select("doc_id", "verdict.*")

    def _verdict(self, text: Column) -> Column:
        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            return pa.array(
                [self._nearest(text.as_py()) for text in texts], result_type
            )

        return predict_language(text)

    def _nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.profile_size]]
        ngram_indices = np.searchsorted(self.grams, profile)
        ngram_indices[self.grams[ngram_indices] != profile] = -1
        rank_diffs = np.abs(
            self.ranks[ngram_indices] - np.arange(len(profile))[:, None]
        )
        distances = np.minimum(rank_diffs, self.profile_size).sum(axis=0)
        nearest = distances.argmin()
        return self.languages[nearest], 1 - distances[nearest] / (
            len(profile) * self.profile_size
        )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of ``text`` in ascending order, and their counts."""
    codes = code_points(f"{text.lower()} ")
    is_letter = character_kinds().take(codes) >= CharacterClass.LETTER
    word_codes = np.where(is_letter, codes, _SPACE)[
        is_letter | np.append(False, is_letter[:-1])
    ]
    padded = np.concatenate(
        [[_SPACE], word_codes, [_SPACE]], dtype=np.int32, casting="unsafe"
    )
    ngrams, counts = _count_window_ngrams(padded[: _CHARACTERS_PER_BATCH + 2])
    for start in range(_CHARACTERS_PER_BATCH, len(word_codes), _CHARACTERS_PER_BATCH):
        new_ngrams, new_counts = _count_window_ngrams(
            padded[start : start + _CHARACTERS_PER_BATCH + 2]
        )
        ngrams, inverse = np.unique(np.append(ngrams, new_ngrams), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, new_counts)).astype(np.int64)
    return ngrams, counts


def _count_window_ngrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams at each position, using the first and last characters only as context."""
    codes = codes.astype(np.int64)
    unigrams = codes[1:-1]
    bigrams = codes[:-2] << _BITS_PER_CHARACTER | unigrams
    trigrams = bigrams << _BITS_PER_CHARACTER | codes[2:]
    in_word = np.flatnonzero(unigrams != _SPACE)
    return np.unique(
        np.concatenate([unigrams[in_word], bigrams, trigrams[in_word]]),
        return_counts=True,
    )


def _count_by_language(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in text_slices(batch["text"], 2**22):
            for lang, texts in batch[chunk].to_pandas().groupby("lang")["text"]:
                ngrams, counts = count_ngrams(" ".join(texts))
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "gram": ngrams, "count": counts})
