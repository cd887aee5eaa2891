"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import string
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bookhouse.llm.batches import Batches, positions_within_runs
from bookhouse.llm.texts import text_slices

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
TOKEN_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 64

_PUNCTUATION = string.punctuation.encode()

# UTF-8 lead byte of U+0300 to U+033F. Some of these marks compose with a lowercase letter but not
# its uppercase form, so lowercasing such texts is left to the tokenizer.
_COMBINING_MARK = b"\xcc"

# Used to check that a tokenizer ignores case and whitespace and splits punctuation from words.
_PROBE_TEXT = "It's  42,\n\tOR\r\nmore (Déjà vu) .\x0b\x0c e.g. unheardofness?! The end. ".encode()


def tokenize_into_pieces(
    batches: Batches, tokenizer_file: str, end_id: int, max_length: int
) -> Batches:
    """Tokenize each binary ``text`` in full, append ``end_id`` and split every ``max_length`` ids.

    Yields batches with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). ``tokenizer_file`` must be the path of
    a ``tokenizers`` file that every executor can read.
    """
    encoder = _load_encoder(tokenizer_file)
    end_token = _pack_ids([end_id])
    for rows in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        encoded_docs = [
            encoder.encode(text) + end_token for text in rows["text"].to_pylist()
        ]
        yield _split_into_pieces(rows["doc_id"], encoded_docs, max_length)


def _split_into_pieces(
    doc_ids: pa.Array, encoded_docs: list[bytes], max_length: int
) -> pa.RecordBatch:
    n_tokens = np.array([len(ids) for ids in encoded_docs]) // TOKEN_DTYPE.itemsize
    n_pieces = -(-n_tokens // max_length)
    doc_indices = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_indices = positions_within_runs(n_pieces)
    step = max_length * TOKEN_DTYPE.itemsize
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": np.minimum(
                n_tokens[doc_indices] - piece_indices * max_length, max_length
            ),
            "ids": [
                ids[i : i + step]
                for ids in encoded_docs
                for i in range(0, len(ids), step)
            ],
        }
    )


class _CachingEncoder(dict):
    """A tokenizer wrapper that caches token ids per word if tokenization is context-independent."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._control_strings = [
            token.content.encode().lower() for token in added_tokens
        ]
        self._context_free = self._word_by_word(_PROBE_TEXT.lower()) == self._in_one(
            _PROBE_TEXT
        )

    def encode(self, text: bytes) -> bytes:
        lowercased = text.lower()
        if self._context_free and not any(
            map(lowercased.__contains__, self._control_strings)
        ):
            return self._word_by_word(text if _COMBINING_MARK in text else lowercased)
        return self._in_one(text)

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_PUNCTUATION)
        if word.isalpha():
            ids = _pack_ids(
                [token.id for token in self._model.tokenize(word.lower().decode())]
            )
        elif stripped != word and stripped[-1:].isalpha():
            ids = self[stripped] + self[word[len(stripped) :]]
        else:
            ids = self._in_one(word)
        if len(self) >= _WORD_CACHE_SIZE:
            # Evict the newest entries: common words are cached early, so these are mostly rare.
            for _ in range(_WORD_CACHE_SIZE // 8):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _word_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _in_one(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_file: str) -> _CachingEncoder:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _CachingEncoder(tokenizer)
