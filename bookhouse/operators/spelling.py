"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
    transform,
    xxhash64,
)

# Wildcards are placed within blocks of this many code points. The text outside a block is hashed
# once per block, so a long string is not rescanned for every wildcard position.
BLOCK_LENGTH = 256


def with_one_edit_links(nodes: DataFrame, text_col: str, min_length: int) -> DataFrame:
    """Explode each row into ``link`` keys that match only strings within edit distance 1.

    A link is the string with a wildcard that either replaces one code point or is inserted
    between two. Two strings share a link if and only if they are equal or differ by one insertion,
    deletion or substitution. Strings shorter than ``min_length`` are dropped.

    Links are 128-bit digests, two per code point. Drop the text column before shuffling them.
    """
    text = col(text_col)
    start = col("_start")
    width = col("_width")
    block = col("_block")
    span = BLOCK_LENGTH + width

    def build_link(pos: Column) -> Column:
        return _digest(
            col("_outside"), left(block, pos), substr(block, pos + width + 1)
        )

    block_starts = sequence(lit(0), length(text) - width, lit(BLOCK_LENGTH))
    positions = sequence(lit(0), least(length(block) - width, lit(BLOCK_LENGTH - 1)))
    return (
        nodes.where(length(text) >= max(min_length, 1))
        .withColumn("_width", explode(lit([0, 1])))
        .withColumn("_start", explode(block_starts))
        .withColumn("_block", substr(text, start + 1, span))
        .withColumn(
            "_outside", _digest(left(text, start), substr(text, start + span + 1))
        )
        .select(*nodes.columns, explode(transform(positions, build_link)).alias("link"))
    )


def _digest(*parts: Column) -> Column:
    return struct(
        *[xxhash64(lit(half), *parts).alias(half) for half in ("low", "high")]
    )
