"""Bloom filter that prunes rows before a shuffle when the join keys are too large to broadcast."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    collect_list,
    expr,
    sort_array,
    struct,
)

from bookhouse.settings import max_broadcast_bytes
from bookhouse.storage.scratch import materialize

_BITS_PER_KEY = 16
_MAX_HASHES = 4
_WORDS_PER_BLOCK = 512
_BITS_PER_BLOCK = 64 * _WORDS_PER_BLOCK

# Size of a block in Spark's row format: its words, one null bit per word, and fixed row overhead.
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + _WORDS_PER_BLOCK // 8 + 32


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter stored as a DataFrame of ``blocks`` that fits within the broadcast limit.

    There are no false negatives, and null keys match each other. Because the size is capped, the
    false positive rate grows with the number of keys, so an exact join must follow.
    """

    key_types: Sequence[tuple[str, str]]
    blocks: DataFrame | None = None
    n_words: int = 0
    n_hashes: int = 0

    @classmethod
    def of(cls, keys_df: DataFrame, n_keys: int) -> "KeyFilter":
        """Build a filter from ``keys_df``, sized for approximately ``n_keys`` keys."""
        spark = keys_df.sparkSession
        target_blocks = math.ceil(n_keys * _BITS_PER_KEY / _BITS_PER_BLOCK)
        n_words = _WORDS_PER_BLOCK * min(
            target_blocks, max_broadcast_bytes(spark) // _BLOCK_BYTES
        )
        if n_words <= 0:
            return cls(keys_df.dtypes)
        n_hashes = min(_MAX_HASHES, math.ceil(math.log(2) * 64 * n_words / n_keys))
        word_index, mask = _bit_position_sql(keys_df.columns, n_words, n_hashes)
        blocks = (
            keys_df.selectExpr(f"{word_index} AS word", f"{mask} AS bits")
            .union(spark.range(n_words).selectExpr("id", "0L"))
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
            .groupBy(expr(f"word DIV {_WORDS_PER_BLOCK} AS _block"))
            .agg(
                sort_array(collect_list(struct("word", "bits")))["bits"].alias("_words")
            )
        )
        return cls(keys_df.dtypes, materialize(blocks), n_words, n_hashes)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        keys = [name for name, _ in self.key_types]
        # Equal values of different types have different hashes.
        if self.blocks is None or df.select(*keys).dtypes != self.key_types:
            return df, df.limit(0)
        word_index, mask = _bit_position_sql(keys, self.n_words, self.n_hashes)
        in_block = expr(f"{word_index} DIV {_WORDS_PER_BLOCK} = _block")
        might_contain = expr(
            f"_words[{word_index} % {_WORDS_PER_BLOCK}] & ({mask}) = ({mask})"
        )
        blocks = broadcast(self.blocks)
        return (
            df.join(blocks, in_block & might_contain, "left_semi"),
            df.join(blocks, in_block & might_contain, "left_anti"),
        )


def _bit_position_sql(
    keys: Sequence[str], n_words: int, n_hashes: int
) -> tuple[str, str]:
    """Return SQL for the index of a key's 64-bit word and its bitmask within that word."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    bits = [
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(n_hashes)
    ]
    return (
        f"(shiftrightunsigned({key_hash}, {6 * _MAX_HASHES}) % {n_words})",
        " | ".join(bits),
    )
