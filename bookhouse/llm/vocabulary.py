"""Exact corpus word counts and the mapping from words to language model symbols."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, octet_length

from bookhouse.llm.batches import Batches, coalesce_batches
from bookhouse.llm.maxent import FANOUT
from bookhouse.llm.texts import text_slices, split_words_with_end_marker

# The most frequent words get dedicated symbols. All others share symbols, bucketed by suffix.
N_SUFFIX_BUCKETS = 1021
MIN_SYMBOLS = FANOUT**3

_SUFFIX_BYTES = 3
_TEXTS_AT_ONCE, _BYTES_AT_ONCE = 2**16, 2**24

# Bounds the size of CommonWords in bytes. Longer words, such as texts without spaces, go through
# the same join as rare words.
_MAX_COMMON_WORD_LENGTH = 64


def count_words(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in ``text``, including each text's empty end marker."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, _TEXTS_AT_ONCE, _BYTES_AT_ONCE):
            texts = batch["text"]
            words = [
                split_words_with_end_marker(texts[chunk]).flatten()
                for chunk in text_slices(texts)
            ]
            word_counts = pc.value_counts(pa.chunked_array(words, texts.type))
            yield pa.record_batch(word_counts.flatten(), ["word", "count"])

    partial_counts = docs.mapInArrow(count_per_batch, "word string, count bigint")
    # Batches share few words, so another map-side aggregation would cost more than it saves.
    return (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class CommonWords:
    """The most frequent words of a vocabulary, by descending count, to be sent to every task.

    The first ``n_own`` symbols each represent one word; the rest represent suffix buckets.
    """

    words: pa.Array
    counts: np.ndarray
    n_own: int

    @classmethod
    def of(
        cls, counts: DataFrame, max_words: int, min_dedicated_count: int
    ) -> "CommonWords":
        """Select as many top frequency bands as fit in ``max_words``, avoiding a global sort.

        Words seen at least ``min_dedicated_count`` times get dedicated symbols and are included
        even if that exceeds ``max_words``.
        """
        candidates = counts.where(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
        band = floor(8 * log2("count"))
        min_band, n_words = float("inf"), 0
        for band_id, band_size in sorted(
            candidates.groupBy(band).count().collect(), reverse=True
        ):
            n_words += band_size
            if n_words <= max_words:
                min_band = band_id
        top_words = candidates.where(
            (band >= min_band) | (col("count") >= min_dedicated_count)
        ).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        frequencies = top_words["count"].to_numpy()
        n_dedicated = max(
            MIN_SYMBOLS - N_SUFFIX_BUCKETS,
            int((frequencies >= min_dedicated_count).sum()),
        )
        return cls(top_words["word"].combine_chunks(), frequencies, n_dedicated)

    def with_own_symbols(self) -> "CommonWords":
        """Return only the words with dedicated symbols, which leaves :meth:`symbols` unchanged."""
        indices = np.arange(min(len(self.words), self.n_own))
        return CommonWords(self.words.take(indices), self.counts[indices], self.n_own)

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's frequency rank among the common words, or -1 if absent."""
        return pc.index_in(words, self.words).fill_null(-1).to_numpy()

    def symbols(self, words: pa.Array, ranks: np.ndarray) -> np.ndarray:
        symbols = ranks.astype(np.int32)
        is_bucketed = (ranks < 0) | (ranks >= self.n_own)
        symbols[is_bucketed] = (
            self.n_own + _encode_suffixes(words.filter(is_bucketed)) % N_SUFFIX_BUCKETS
        )
        return symbols


def _encode_suffixes(words: pa.Array) -> np.ndarray:
    """Encode the last ``_SUFFIX_BYTES`` bytes of each word as an integer."""
    padded = pc.ascii_lpad(words, _SUFFIX_BYTES).cast(pa.binary())
    suffixes = pc.binary_slice(padded, -_SUFFIX_BYTES, 2**31)
    raw_bytes = np.frombuffer(
        suffixes.buffers()[2] or b"", np.uint8, _SUFFIX_BYTES * len(words)
    )
    return raw_bytes.reshape(-1, _SUFFIX_BYTES) @ 256 ** np.arange(_SUFFIX_BYTES)
