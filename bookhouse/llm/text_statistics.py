"""Document-level text quality features, transformed to be approximately normally distributed."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bookhouse.llm.texts import (
    CharacterClass,
    character_kinds,
    code_points,
    text_slices,
    split_words_with_end_marker,
)

# Lengths are log-transformed. Ratios use the variance-stabilising arcsine square root transform.
LENGTH_FEATURES = ("words", "characters_per_word", "words_per_line")
RATIO_STATISTICS = (
    "capitals",
    "digits",
    "symbols",
    "punctuation",
    "short_words",
    "commonest_word",
    "stuttered_words",
    "repeated_words",
    "repeated_triples",
)
STATISTICS = LENGTH_FEATURES + RATIO_STATISTICS

_MAX_SHORT_WORD_LENGTH = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per text. Texts must be non-null."""
    features = np.empty((len(texts), len(STATISTICS)))
    for chunk in text_slices(texts):
        stats = _compute_statistics(texts[chunk])
        lengths = [np.log1p(stats[name]) for name in LENGTH_FEATURES]
        ratios = [np.arcsin(np.sqrt(stats[name])) for name in RATIO_STATISTICS]
        features[chunk] = np.column_stack(lengths + ratios)
    return features


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    char_counts = np.transpose(
        [_count_character_classes(text) for text in texts.to_pylist()]
    )
    n_letters = char_counts[CharacterClass.LETTER] + char_counts[CharacterClass.CAPITAL]
    n_visible = (
        char_counts.sum(axis=0)
        - char_counts[CharacterClass.SPACE]
        - char_counts[CharacterClass.LINE_BREAK]
    )

    tokens = split_words_with_end_marker(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    n_words = pc.list_value_length(tokens).to_numpy() - 1
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[word_ids]

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    text_word_keys = text_indices << 32 | word_ids
    distinct_keys, counts = np.unique(text_word_keys[lengths > 0], return_counts=True)
    max_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_counts, distinct_keys >> 32, counts)
    consecutive_repeats = text_indices[1:][text_word_keys[1:] == text_word_keys[:-1]]

    return {
        "words": n_words,
        "characters_per_word": _ratio(n_visible, n_words),
        "words_per_line": n_words / (char_counts[CharacterClass.LINE_BREAK] + 1),
        "capitals": _ratio(char_counts[CharacterClass.CAPITAL], n_letters),
        "digits": _ratio(char_counts[CharacterClass.DIGIT], n_visible),
        "symbols": _ratio(char_counts[CharacterClass.SYMBOL], n_visible),
        "punctuation": _ratio(char_counts[CharacterClass.PUNCTUATION], n_visible),
        "short_words": _ratio(
            count_per_text(text_indices[lengths <= _MAX_SHORT_WORD_LENGTH]) - 1, n_words
        ),
        "commonest_word": _ratio(np.maximum(max_word_counts - 1, 0), n_words),
        "stuttered_words": _ratio(count_per_text(consecutive_repeats), n_words),
        "repeated_words": _ratio(
            n_words - count_per_text(distinct_keys >> 32), n_words
        ),
        "repeated_triples": _ratio(
            count_per_text(_find_repeated_trigrams(word_ids, text_indices)), n_words
        ),
    }


def _count_character_classes(text: str) -> np.ndarray:
    return np.bincount(
        character_kinds().take(code_points(text)), minlength=len(CharacterClass)
    )


def _find_repeated_trigrams(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the text index of each word trigram already seen in that text, compared by hash."""
    word_ids = word_ids.astype(np.uint64)
    hashes = (
        (word_ids[:-2] * _HASH_MULTIPLIER + word_ids[1:-1]) * _HASH_MULTIPLIER
        + word_ids[2:]
    ) * _HASH_MULTIPLIER
    keys = text_indices[2:] << 42 | (hashes >> np.uint64(22)).astype(np.int64)
    keys = np.sort(keys[text_indices[2:] == text_indices[:-2]])
    return keys[1:][keys[1:] == keys[:-1]] >> 42


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
