"""A hashed maximum-entropy model of the next symbol, with a class-factored softmax.

A symbol's probability is the product of the conditional probabilities along its path in the class
tree, so 48 outputs cover 4,096 symbols and 64 cover 65,536 (Goodman, "Classes for Fast
Maximum Entropy Training", 2001). Each factor is log-linear in n-gram and skip-gram features, whose
weights are hashed into one table (Mikolov et al., "Strategies for Training Large Scale Neural
Network Language Models", 2011). With all weights at zero, it reduces to the unigram model.

All cells for a context fall in the same range of the table, so a range's gradient can be computed
from only the n-grams with a context that hashes to it.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from bookhouse.llm.stored_tables import StoredTable

_BITS_PER_LEVEL = 4
FANOUT = 2**_BITS_PER_LEVEL

# Lookback offsets of each feature's context symbols: a bigram, a trigram and a skip bigram.
FEATURES = ((1,), (1, 2), (2,))

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NGRAMS_PER_BATCH = 2**15
_ROWS_PER_BATCH = 2**11
_SMALLEST_PIECE, _LARGEST_PIECE = 2**12, 2**15
_CELLS_PER_RANGE = 2**14


def hash_bits_for(n_tokens: int) -> int:
    """Return the number of hash bits that gives about six features per cell at any corpus size.

    Prose has about ``60 * n_tokens ** 0.75`` distinct features.
    """
    return max(16, round(math.log2(10 * max(n_tokens, 1) ** 0.75)))


class _SoftmaxFactors(NamedTuple):
    """The distinct softmaxes at one tree level for a slice of ``ngrams``.

    ``odds`` holds the unnormalized probabilities and ``totals`` their sum per softmax.
    Each n-gram selects branch ``chosen[ngram]`` of softmax ``rows[ngram]``.
    """

    ngrams: slice
    rows: np.ndarray
    chosen: np.ndarray
    cells: list[np.ndarray]
    odds: np.ndarray
    totals: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """A model whose logits sum ``priors[level][node, branch]`` and ``weights[cell, branch]``.

    The methods take the concatenated ``symbols`` of several texts, and the texts' ``lengths``.
    """

    features: Sequence[Sequence[int]]
    n_symbols: int
    priors: list[np.ndarray]
    weights: np.ndarray | StoredTable

    @classmethod
    def untrained(
        cls, masses: np.ndarray, features: Sequence[Sequence[int]], hash_bits: int
    ) -> "MaxEnt":
        """Build the :meth:`unigram` model with mutable in-memory weights."""
        model = cls.unigram(masses, features, hash_bits)
        return replace(model, weights=np.array(model.weights))

    @classmethod
    def unigram(
        cls, masses: np.ndarray, features: Sequence[Sequence[int]], hash_bits: int
    ) -> "MaxEnt":
        """Build a zero-weight model with enough tree levels to cover every symbol in ``masses``."""
        n_levels = math.ceil(math.log2(len(masses)) / math.log2(FANOUT))
        leaves = np.maximum(np.pad(masses, (0, FANOUT**n_levels - len(masses))), 1e-9)
        priors = []
        for level in range(n_levels):
            branch_mass = leaves.reshape(FANOUT**level, FANOUT, -1).sum(axis=2)
            priors.append(
                np.log(branch_mass / branch_mass.sum(axis=1, keepdims=True)).astype(
                    np.float32
                )
            )
        n_cells = 2**hash_bits
        zeros = StoredTable(
            (n_cells, FANOUT), min(n_cells, _CELLS_PER_RANGE), exponentiated=True
        )
        return cls(features, len(masses), priors, zeros)

    @property
    def cells_per_range(self) -> int:
        return min(len(self.weights), _CELLS_PER_RANGE)

    @property
    def n_ranges(self) -> int:
        return len(self.weights) // self.cells_per_range

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_symbols)

    def log10_probabilities(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        ngrams, inverse = _unique_with_inverse(self._ngrams(symbols, lengths))
        probs = np.ones(len(ngrams))
        for batch, rows, branches, _, odds, totals in self._factors(ngrams):
            probs[batch] *= odds.take(rows * FANOUT + branches) / totals.take(rows)
        return np.log10(probs, out=probs)[inverse]

    def ngrams_by_range(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> Iterator[dict]:
        """Yield packed ``ngrams`` grouped by ``feature`` and their context's weight range.

        Each range is identified by its ``first_cell``. Skewed ranges are split into chunks,
        numbered by ``piece``, so a common word's n-grams can be spread across tasks.
        """
        ngrams = self._ngrams(symbols, lengths)
        n_ranges = self.n_ranges
        chunk_size = min(
            max(_SMALLEST_PIECE, 2 * len(ngrams) // n_ranges), _LARGEST_PIECE
        )
        for feature, context in enumerate(self._contexts(ngrams)):
            range_ids = (context // self.cells_per_range).astype(
                np.min_scalar_type(n_ranges)
            )
            ordered = ngrams.take(np.argsort(range_ids, kind="stable"), axis=0)
            for range_id, group in enumerate(
                np.split(ordered, np.cumsum(np.bincount(range_ids)))
            ):
                for chunk_id, start in enumerate(range(0, len(group), chunk_size)):
                    yield {
                        "first_cell": range_id * self.cells_per_range,
                        "feature": feature,
                        "piece": chunk_id,
                        "ngrams": group[start : start + chunk_size].tobytes(),
                    }

    def add_counts(self, feature: int, packed: bytes, counts: np.ndarray) -> None:
        """Accumulate a range's observed and expected counts; their difference is the gradient."""
        observed, expected = counts
        all_ngrams = np.frombuffer(packed, self.symbol_type).reshape(-1, self._order)
        if self._is_unigram:
            # Context has no effect yet, so mask positions this feature ignores to merge n-grams.
            all_ngrams = all_ngrams * np.isin(
                np.arange(self._order), [0, *self.features[feature]]
            )
        ngrams, ngram_counts = _unique_with_counts(all_ngrams)
        freqs = ngram_counts.astype(counts.dtype)
        for batch, rows, branches, cells, odds, totals in self._factors(ngrams):
            cell_offsets = cells[feature] & (self.cells_per_range - 1)
            np.add.at(
                observed.ravel(),
                (cell_offsets * FANOUT).take(rows) + branches,
                freqs[batch],
            )
            scales = np.bincount(rows, freqs[batch]).astype(np.float32) / totals
            _scatter_add_rows(expected, cell_offsets, odds, scales)

    @property
    def _is_unigram(self) -> bool:
        return isinstance(self.weights, StoredTable) and self.weights.folder is None

    @property
    def _order(self) -> int:
        return 1 + max((lag for lags in self.features for lag in lags), default=0)

    def _ngrams(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each symbol and its predecessors, padded with ``n_symbols`` at a text's start."""
        starts = (np.cumsum(lengths) - lengths)[lengths > 0]
        ngrams = np.empty((len(symbols), self._order), self.symbol_type)
        ngrams[:, 0] = symbols
        for lag in range(1, self._order):
            ngrams[1:, lag] = ngrams[:-1, lag - 1]
            ngrams[starts, lag] = self.n_symbols
        return ngrams

    def _factors(self, ngrams: np.ndarray) -> Iterator[_SoftmaxFactors]:
        """Yield softmaxes per level, shared by sorted n-grams with the same context and parent."""
        for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
            batch = slice(start, start + _NGRAMS_PER_BATCH)
            symbols, contexts = ngrams[batch, 0].astype(np.int64), self._contexts(
                ngrams[batch]
            )
            is_run_start = _run_starts(ngrams[batch, 1:])
            parents = np.zeros_like(symbols)
            for shift, prior_odds, salts in self._levels:
                is_run_start[1:] |= parents[1:] != parents[:-1]
                (run_starts,) = is_run_start.nonzero()
                nodes = parents.take(run_starts)
                children = symbols >> shift
                salt, odds = salts.take(nodes), prior_odds.take(
                    nodes, axis=0, mode="clip"
                )
                cells = [context.take(run_starts) ^ salt for context in contexts]
                for feature_cells in cells:
                    self._weigh(odds, feature_cells)
                rows = is_run_start.astype(np.int64).cumsum() - 1
                branches = children & (FANOUT - 1)
                yield _SoftmaxFactors(
                    batch, rows, branches, cells, odds, np.einsum("ij->i", odds)
                )
                parents = children

    @cached_property
    def _levels(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """The symbol bit shift and the per-node prior odds and hash salts for each tree level."""
        levels, n_levels = [], len(self.priors)
        for level, priors in enumerate(self.priors):
            node_ids = np.arange(len(priors), dtype=np.uint64) * n_levels + level
            salts = _mix_hash(node_ids) & (self.cells_per_range - 1)
            levels.append(
                (_BITS_PER_LEVEL * (n_levels - 1 - level), np.exp(priors), salts)
            )
        return levels

    def _weigh(self, odds: np.ndarray, cells: np.ndarray) -> None:
        if isinstance(self.weights, StoredTable):
            self.weights.multiply(odds, cells)
        else:
            odds *= np.exp(self.weights[cells])

    def _contexts(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Hash each n-gram's context to a cell index, returning one array per feature."""
        return [
            (
                self._single_contexts[feature].take(ngrams[:, lags[0]])
                if len(lags) == 1
                else self._hashed(feature, ngrams.T[list(lags)])
            )
            for feature, lags in enumerate(self.features)
        ]

    @cached_property
    def _single_contexts(self) -> list[np.ndarray]:
        """Per-feature lookup tables from single-symbol context to cell index."""
        symbols = np.arange(self.n_symbols + 1, dtype=np.uint64)[None]
        return [self._hashed(feature, symbols) for feature in range(len(self.features))]

    def _hashed(self, feature: int, columns: np.ndarray) -> np.ndarray:
        hashes = np.full(columns.shape[1], feature + 1, np.uint64)
        for symbols in columns:
            hashes = hashes * _HASH_MULTIPLIER + symbols
        return _mix_hash(hashes) & (len(self.weights) - 1)


def _unique_with_counts(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams, sorted by context then symbol, and their counts."""
    ngrams = ngrams.take(np.lexsort(ngrams.T), axis=0)
    starts = np.flatnonzero(_run_starts(ngrams))
    return ngrams.take(starts, axis=0), np.diff(starts, append=len(ngrams))


def _unique_with_inverse(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams, sorted by context then symbol, and the inverse indices."""
    order = np.lexsort(ngrams.T)
    inverse = np.empty(len(ngrams), np.uint32)
    ngrams = ngrams.take(order, axis=0)
    is_run_start = _run_starts(ngrams)
    inverse[order] = is_run_start.cumsum(dtype=inverse.dtype) - 1
    del order
    return ngrams.compress(is_run_start, axis=0), inverse


def _run_starts(rows: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of identical ``rows``."""
    is_run_start = np.arange(len(rows)) == 0
    for column in rows.T:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def _scatter_add_rows(
    sums: np.ndarray, indices: np.ndarray, rows: np.ndarray, scales: np.ndarray
) -> None:
    """Add ``scales[i] * rows[i]`` to ``sums[indices[i]]`` in place, for every ``i``."""
    # Viewing each float64 pair as one complex number updates two sums per index lookup.
    columns = list(sums.view(np.complex128).T)
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        terms = (scales[batch, None] * rows[batch]).astype(np.float64)
        for column, column_terms in zip(
            columns, terms.view(np.complex128).T, strict=True
        ):
            np.add.at(column, indices[batch], column_terms)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    mixed = (mixed ^ mixed >> np.uint64(29)) * _HASH_MULTIPLIER
    return (mixed ^ mixed >> np.uint64(32)).view(np.int64)
