"""Text scoring with a language model trained on the corpus.

A word's probability is that of its symbol in context, from :mod:`bookhouse.llm.maxent`, times the
add-one smoothed probability of the word given that symbol. Each shared symbol reserves mass for one
unknown word, so the probabilities sum to one. All counts are exact: common-word counts are shipped
in the task closure, and only rare words are joined with the stored counts, which avoids hot keys.

The weights are stored in shared scratch space, where each range of cells is rewritten by a single
task. They are never collected or broadcast.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from bookhouse.llm.batches import Batches, coalesce_batches, sum_partition_arrays
from bookhouse.llm.maxent import FANOUT, FEATURES, MaxEnt, hash_bits_for
from bookhouse.llm.stored_tables import TableVersions
from bookhouse.llm.texts import text_slices, sanitized_text, split_words_with_end_marker
from bookhouse.llm.vocabulary import N_SUFFIX_BUCKETS, CommonWords, count_words
from bookhouse.operators.skew import salted_join
from bookhouse.settings import session_settings, shuffle_partitions
from bookhouse.storage.scratch import (
    cached,
    materialize,
    materialize_with_metrics,
    replicated,
)

_BYTES_PER_BATCH = 2**22
# Larger scoring batches let more softmax computations be reused across texts.
_TEXTS_SCORED_AT_ONCE = 2**16
_BYTES_SCORED_AT_ONCE = 2**23
_NGRAMS_PER_TASK = 2**22
_RANGES_PER_TASK = 16
_FEWEST_TASKS = 8
# A hash join cannot spill, so use it only when each partition of the vocabulary is small.
_HASHED_BYTES_PER_TASK = 2**24
_OVERHEAD_PER_WORD = 96
# The default batch of 10,000 rows takes tens of MB, and the JVM and Python each hold several copies
# off-heap. A batch is flushed only after exceeding the limit, so leave headroom for its last row.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": _BYTES_PER_BATCH * 7 // 8
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}
_SYMBOL_SCHEMA = "share bigint, symbols binary"
_NGRAM_SCHEMA = "first_cell bigint, feature bigint, piece bigint, ngrams binary"
_RANGE_COUNT_SCHEMA = "first_cell bigint, counts binary"
_RANGE_STEP_SCHEMA = "first_cell bigint, step binary"
_PARTIAL_SCORE_SCHEMA = """doc_id bigint, n_tokens bigint, log_counts double, log_rest double,
    rare_words array<string>"""


@dataclass(frozen=True)
class LanguageModel:
    """A word-level language model that combines word counts with a maximum-entropy model.

    ``masses`` holds the sum of the add-one smoothed word counts for each symbol.
    ``word_bytes`` is the total byte length of all distinct words.
    """

    counts: DataFrame
    n_tokens: int
    n_words: int
    common: CommonWords
    masses: np.ndarray
    maxent: MaxEnt
    word_bytes: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        features: Sequence[Sequence[int]] = FEATURES,
        hash_bits: int | None = None,
        n_updates: int = 6,
        learning_rate: float = 0.7,
        damping: float = 10.0,
        max_common_words: int = 2**18,
        min_own_count: int = 300,
    ) -> "LanguageModel":
        """Count the words in ``docs``, then train for one epoch split into ``n_updates`` shards.

        For each shard, all tasks compute the gradient from the same weights. Each weight is then
        updated by ``learning_rate * gradient / (accumulated curvature + damping)``. Shards are
        assigned by hash, so partitioning affects only rounding. With empty input, every word is
        unknown.

        The model scales with the corpus. Words seen at least ``min_own_count`` times get their own
        symbol, and unless ``hash_bits`` is given, the weight table is sized from the token count.
        It uses 64 bytes of scratch space per cell, and twice that during training.
        """
        texts = docs.select("doc_id", sanitized_text().alias("text"))
        with session_settings(
            docs.sparkSession, _SMALL_BATCH_CONF | _SHUFFLE_CLEANUP_CONF
        ):
            counts, stats = materialize_with_metrics(
                count_words(texts.select("text")),
                n_tokens=zeroifnull(F.sum("count")),
                n_words=count("*"),
                word_bytes=zeroifnull(F.sum(octet_length("word"))),
            )
        common_words = CommonWords.of(counts, max_common_words, min_own_count)
        vocab = common_words.with_own_symbols()
        masses = _symbol_masses(counts, vocab)

        if hash_bits is None:
            hash_bits = hash_bits_for(stats["n_tokens"])
        maxent = MaxEnt.unigram(masses, features, hash_bits)
        table_args = docs.sparkSession, maxent.weights.shape, maxent.cells_per_range
        weights = TableVersions(*table_args, fill=0, exponentiated=True)
        curvature = TableVersions(*table_args, fill=damping)
        # Packed n-grams are compute-heavy for their size, so Spark cannot infer the task count.
        n_mappers = math.ceil(stats["n_tokens"] / max(n_updates, 1) / _NGRAMS_PER_TASK)
        n_reducers = max(
            n_mappers * len(features), math.ceil(maxent.n_ranges / _RANGES_PER_TASK)
        )
        min_tasks = max(
            docs.sparkSession.sparkContext.defaultParallelism, _FEWEST_TASKS
        )
        with (
            session_settings(docs.sparkSession, _SMALL_BATCH_CONF),
            cached(
                _encode_symbol_shards(texts, vocab, maxent.symbol_type, n_updates)
            ) as symbols,
        ):
            symbols.count()
            for update in range(n_updates):
                shard = symbols.where(col("share") == update).coalesce(
                    max(n_mappers, min_tasks)
                )
                with cached(_ngrams_by_range(shard, maxent)) as ngrams_df:
                    by_range = _partition_by_range(
                        ngrams_df, maxent, max(n_reducers, min_tasks)
                    )
                    _update_weights(by_range, maxent, weights, curvature, learning_rate)
                maxent = replace(maxent, weights=weights.current)
        curvature.reset()
        return cls(counts, common=common_words, masses=masses, maxent=maxent, **stats)

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute the log10 probability of each text.

        Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (from
        add-one smoothed counts alone) and ``score`` (from the full model).

        Texts are split on ASCII whitespace, with A-Z lower-cased and an end marker appended; a null
        or empty text has only the end marker. Every row is scored, even with a null or duplicate
        id. Other columns are ignored, and empty input returns no rows.
        """
        texts = docs.select(
            col("doc_id").cast("bigint"), sanitized_text().alias("text")
        )
        partial = _score_common_words(texts, self.common, self.masses, self.maxent)
        with session_settings(docs.sparkSession, _SMALL_BATCH_CONF):
            partial = materialize(
                partial.withColumn("row_no", monotonically_increasing_id())
            )
        rare_words = partial.select("row_no", explode("rare_words").alias("word"))
        rare_word_stats = (
            salted_join(rare_words, self._counts_to_join(), ["word"])
            .groupBy("row_no")
            .agg(
                count("*").alias("n_found"), expr("sum(log10(count + 1)) AS log_found")
            )
        )
        n_tokens = col("n_tokens")
        log_counts = col("log_counts") + zeroifnull("log_found")
        log_total = math.log10(self.n_tokens + self.n_words + 1)
        return (
            partial.withColumn("n_common", n_tokens - size("rare_words"))
            .join(rare_word_stats, "row_no", "left")
            .select(
                "doc_id",
                "n_tokens",
                (col("n_common") + zeroifnull("n_found")).alias("n_known"),
                lit(self.n_tokens).cast("bigint").alias("train_tokens"),
                (log_counts - n_tokens * log_total).alias("base_score"),
                (log_counts + col("log_rest")).alias("score"),
            )
        )

    def _counts_to_join(self) -> DataFrame:
        """Return the counts, hinting a shuffle hash join to avoid a sort if they fit in memory."""
        n_bytes = self.word_bytes + _OVERHEAD_PER_WORD * self.n_words
        fits = n_bytes <= _HASHED_BYTES_PER_TASK * shuffle_partitions(
            self.counts.sparkSession
        )
        return self.counts.hint("shuffle_hash") if fits else self.counts


class _Tokens(NamedTuple):
    """Flattened tokens for a batch of texts, with each text's token count in ``lengths``."""

    lengths: np.ndarray
    words: pa.Array
    ranks: np.ndarray
    symbols: np.ndarray


def _split_batches(batches: Batches, max_bytes: int) -> Batches:
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch["text"], max_bytes)
    )


def _tokenize(texts: pa.Array, vocab: CommonWords) -> _Tokens:
    word_lists = pa.concat_arrays(
        [split_words_with_end_marker(texts[chunk]) for chunk in text_slices(texts)]
    )
    words = word_lists.flatten()
    lengths = pc.list_value_length(word_lists).to_numpy()
    ranks = vocab.ranks(words)
    return _Tokens(lengths, words, ranks, vocab.symbols(words, ranks))


def _symbol_masses(counts: DataFrame, vocab: CommonWords) -> np.ndarray:
    n_symbols = vocab.n_own + N_SUFFIX_BUCKETS

    def sum_masses(batches: Batches) -> np.ndarray:
        masses = np.zeros(n_symbols)
        for batch in batches:
            symbols = vocab.symbols(batch["word"], vocab.ranks(batch["word"]))
            masses += np.bincount(symbols, batch["count"].to_numpy() + 1, n_symbols)
        return masses

    return sum_partition_arrays(counts, sum_masses, [n_symbols]) + (
        np.arange(n_symbols) >= vocab.n_own
    )


def _encode_symbol_shards(
    texts: DataFrame, vocab: CommonWords, symbol_type: np.dtype, n_shards: int
) -> DataFrame:
    """Encode each text as a shard id (``share``) and packed ``symbols`` to avoid rereading it."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in _split_batches(batches, _BYTES_PER_BATCH):
            lengths, _, _, symbols = _tokenize(batch["text"], vocab)
            offsets = np.cumsum([0, *lengths * symbol_type.itemsize], dtype=np.int32)
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(symbols.astype(symbol_type)),
            ]
            packed = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
            yield pa.record_batch({"share": batch["share"], "symbols": packed})

    shard_id = pmod(xxhash64("doc_id"), lit(max(n_shards, 1)))
    return texts.select(shard_id.alias("share"), "text").mapInArrow(
        encode_batches, _SYMBOL_SCHEMA
    )


def _ngrams_by_range(shard: DataFrame, maxent: MaxEnt) -> DataFrame:
    """Group a shard's n-grams by weight range; they are far cheaper to shuffle than gradients."""

    def extract_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in text_slices(batch["symbols"], _BYTES_PER_BATCH // 3):
                packed = batch["symbols"][chunk]
                symbols = np.frombuffer(
                    b"".join(packed.to_pylist()), maxent.symbol_type
                )
                lengths = pc.binary_length(packed).to_numpy() // symbols.itemsize
                yield pa.RecordBatch.from_pylist(
                    list(maxent.ngrams_by_range(symbols, lengths))
                )

    return shard.select("symbols").mapInArrow(extract_ngrams, _NGRAM_SCHEMA)


def _partition_by_range(
    ngrams_df: DataFrame, maxent: MaxEnt, n_tasks: int
) -> DataFrame:
    """Repartition the cached ``ngrams_df`` by weight range, with at least one row for every range.

    To limit skew, a range's overflow chunks are pre-aggregated into ``counts`` by separate tasks.
    """

    def aggregate_counts(batches: Batches) -> Batches:
        for first_cell, counts in _feature_counts(batches, maxent):
            yield pa.record_batch(
                {"first_cell": [first_cell], "counts": [counts.tobytes()]}
            )

    # Populate the cache first, so the two branches below do not race to compute it.
    ngrams_df.count()
    overflow_df = (
        ngrams_df.where("piece > 0")
        .repartition("first_cell", "piece")
        .sortWithinPartitions("first_cell", "feature")
        .mapInArrow(aggregate_counts, _RANGE_COUNT_SCHEMA)
    )
    ranges_df = ngrams_df.sparkSession.range(
        0, len(maxent.weights), maxent.cells_per_range, 1
    )
    return (
        ngrams_df.where("piece = 0")
        .unionByName(overflow_df, allowMissingColumns=True)
        .unionByName(ranges_df.toDF("first_cell"), allowMissingColumns=True)
        .repartition(min(n_tasks, maxent.n_ranges), "first_cell")
        .sortWithinPartitions("first_cell", "feature")
    )


def _update_weights(
    by_range: DataFrame,
    maxent: MaxEnt,
    weights: TableVersions,
    curvature: TableVersions,
    learning_rate: float,
) -> None:
    """Update weights and curvature one range at a time, so neither table is ever stored twice.

    Every step reads old weights from across the table, so steps are persisted on the executors
    until all are computed. A range's curvature affects only its own step, so it is updated
    immediately.
    """
    with weights.next() as next_weights, curvature.next() as next_curvature:

        def compute_steps(batches: Batches) -> Batches:
            for first_cell, (observed, expected) in _feature_counts(batches, maxent):
                curvature_sum = next_curvature.add(
                    first_cell, (observed + expected) / 2
                )
                step = (learning_rate * (observed - expected) / curvature_sum).astype(
                    "<f4", copy=False
                )
                yield pa.record_batch(
                    {"first_cell": [first_cell], "step": [step.tobytes()]}
                )

        def apply_steps(batches: Batches) -> Batches:
            for batch in batches:
                for first_cell, packed in zip(
                    batch["first_cell"].to_pylist(), batch["step"]
                ):
                    step = np.frombuffer(packed.as_buffer(), "<f4").reshape(-1, FANOUT)
                    next_weights.add(first_cell, step)
                yield batch.select(["first_cell"])

        with replicated(
            by_range.mapInArrow(compute_steps, _RANGE_STEP_SCHEMA)
        ) as steps:
            updated_ranges = steps.mapInArrow(apply_steps, "first_cell bigint")
            updated_ranges.write.format("noop").mode("append").save()


def _feature_counts(
    batches: Batches, maxent: MaxEnt
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield observed and expected counts per range, from rows sorted by range and feature."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for first_cell, range_rows in groupby(rows, itemgetter("first_cell")):
        counts = np.zeros((2, maxent.cells_per_range, FANOUT))
        for feature, feature_rows in groupby(range_rows, itemgetter("feature")):
            if feature is None:
                for packed in filter(None, map(itemgetter("counts"), feature_rows)):
                    counts += np.frombuffer(packed, np.float32).reshape(counts.shape)
            else:
                for packed in _concat_chunks(map(itemgetter("ngrams"), feature_rows)):
                    maxent.add_counts(feature, packed, counts)
        yield first_cell, counts.astype(np.float32)


def _concat_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Concatenate consecutive ``chunks`` into buffers of bounded size."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= _BYTES_PER_BATCH:
            yield bytes(buffer)
            buffer.clear()
    if buffer:
        yield bytes(buffer)


def _score_common_words(
    texts: DataFrame, vocab: CommonWords, masses: np.ndarray, maxent: MaxEnt
) -> DataFrame:
    """Compute each text's partial score, which excludes the counts of its ``rare_words``."""

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths, words, ranks, symbols = _tokenize(batch["text"], vocab)
        starts = np.cumsum(lengths) - lengths
        is_rare = ranks < 0
        rare_ends = np.cumsum(np.add.reduceat(is_rare, starts, dtype=np.int32))
        rare_words = pa.ListArray.from_arrays([0, *rare_ends], words.filter(is_rare))
        # Arrow's pool retains freed memory, so release it for NumPy to use in the model.
        del words
        pa.default_memory_pool().release_unused()
        log_counts = np.add.reduceat(
            np.append(np.log10(vocab.counts + 1), 0)[ranks], starts
        )
        log_rest = maxent.log10_probabilities(symbols, lengths)
        log_rest -= np.log10(np.maximum(masses, 1))[symbols]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths.astype(np.int64),
                "log_counts": log_counts,
                "log_rest": np.add.reduceat(log_rest, starts),
                "rare_words": rare_words,
            }
        )

    def score_partition(batches: Batches) -> Batches:
        coalesced = coalesce_batches(
            batches, _TEXTS_SCORED_AT_ONCE, _BYTES_SCORED_AT_ONCE - _BYTES_PER_BATCH
        )
        return map(score_batch, _split_batches(coalesced, _BYTES_SCORED_AT_ONCE))

    return texts.mapInArrow(score_partition, _PARTIAL_SCORE_SCHEMA)
