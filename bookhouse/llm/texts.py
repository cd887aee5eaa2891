"""Shared helpers for text operators: preprocessing text and joining results back to documents."""

import sys
from collections.abc import Iterator
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from bookhouse.llm.batches import slice_by_size
from bookhouse.operators.lookup import Lookup

# The text hash distinguishes documents with null or duplicate ids.
DOCUMENT_KEY = ["doc_id", "text_hash"]


class CharacterClass(IntEnum):
    SYMBOL = 0
    PUNCTUATION = 1
    SPACE = 2
    LINE_BREAK = 3
    DIGIT = 4
    LETTER = 5
    CAPITAL = 6


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def document_key() -> list[Column]:
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add the document key."""
    return docs.select(struct("*").alias("row"), *document_key())


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap ``docs`` with :func:`wrap_documents` and left join ``results`` on the document key.

    ``results`` must have at most one row per key. Texts are shuffled only if its measured size is
    too large to broadcast.
    """
    return Lookup.stored(results, DOCUMENT_KEY).join(wrap_documents(docs), "left")


def text_slices(texts: pa.Array, max_bytes: int = 2**20) -> Iterator[slice]:
    """Yield slices of whole texts, each small enough to allocate per-character arrays for."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def split_words_with_end_marker(texts: pa.Array) -> pa.ListArray:
    """ASCII-lowercase each text, split on ASCII whitespace and append ``""`` as an end marker."""
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to :class:`CharacterClass`."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(characters)
    classes = np.full(len(characters), CharacterClass.SYMBOL, np.uint8)
    classes[code_points(".,;:?'。，、")] = CharacterClass.PUNCTUATION
    classes[np.strings.isspace(characters)] = CharacterClass.SPACE
    classes[ord("\n")] = CharacterClass.LINE_BREAK
    classes[np.strings.isdigit(characters)] = CharacterClass.DIGIT
    classes[is_letter] = CharacterClass.LETTER
    classes[is_letter & np.strings.isupper(characters)] = CharacterClass.CAPITAL
    return classes
