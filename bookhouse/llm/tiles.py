"""Co-partition probes with the members of their bucket, in tiles of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from bookhouse.operators.lookup import Lookup
from bookhouse.settings import shuffle_partitions


def assign_tiles(
    df: DataFrame, bucket_cols: Sequence[str], item_col: str, block_rows: int
) -> DataFrame:
    """Add a ``tile`` column, then repartition and sort within partitions by bucket and tile.

    ``df`` must have a boolean ``probing`` column; members sort before probes. Both sides of a
    skewed bucket are split by the hash of ``item_col`` into blocks of about ``block_rows`` rows.
    Each member block and probe block pair forms a tile that any task can process. Every probe is
    thus paired with every member of its bucket exactly once, and no task holds a whole bucket.
    """
    is_probe = col("probing")

    def count_blocks(condition: Column) -> Column:
        return ceil(count_if(condition) / block_rows)

    skewed_buckets = (
        df.groupBy(*bucket_cols)
        .agg(
            count_blocks(~is_probe).alias("member_blocks"),
            count_blocks(is_probe).alias("probe_blocks"),
        )
        .where("member_blocks > 1 OR probe_blocks > 1")
    )
    height, width = (
        greatest(name, lit(1)) for name in ("member_blocks", "probe_blocks")
    )
    tile_row, tile_col = (
        pmod(xxhash64(item_col), n_blocks) for n_blocks in (height, width)
    )
    tiles = when(is_probe, sequence(tile_col, height * width - 1, width)).otherwise(
        sequence(tile_row * width, (tile_row + 1) * width - 1)
    )
    return (
        Lookup.stored(skewed_buckets, bucket_cols)
        .join(df, "left")
        .select(*df.columns, explode(tiles).alias("tile"))
        .repartition(shuffle_partitions(df.sparkSession), *bucket_cols, "tile")
        .sortWithinPartitions(*bucket_cols, "tile", "probing")
    )
