from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bookhouse.llm.batches import iter_groups, slice_by_size
from bookhouse.llm.samples import bounded_sample
from bookhouse.llm.tiles import assign_tiles


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 7))
def test_iter_groups_preserves_groups_across_batch_boundaries(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    groups = iter_groups(iter(table.to_batches(batch_size)), ["key"])
    expected = [[key] * count for key, count in sorted(Counter(keys).items())]
    assert [group["key"].to_pylist() for group in groups] == expected


def test_oversized_item_gets_its_own_slice():
    slices = slice_by_size(np.array([2, 3, 0, 9, 1]), 5)
    assert [(span.start, span.stop) for span in slices] == [(0, 3), (3, 4), (4, 5)]


def test_tiling_pairs_each_probe_with_each_member_of_skewed_bucket_once(spark):
    df = spark.range(400).selectExpr(
        "id", "if(id < 300, -1, id % 7) b", "id % 3 = 0 probing"
    )
    tiled_pdf = assign_tiles(df, ["b"], "id", block_rows=20).toPandas()
    actual = tiled_pdf[tiled_pdf.probing].merge(
        tiled_pdf[~tiled_pdf.probing], on=["b", "tile"]
    )
    input_pdf = df.toPandas()
    expected = input_pdf[input_pdf.probing].merge(input_pdf[~input_pdf.probing], on="b")
    assert sorted(zip(actual.id_x, actual.id_y)) == sorted(
        zip(expected.id_x, expected.id_y)
    )
    assert tiled_pdf.groupby(["b", "tile"]).size().max() < 70


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(0, 5000, 1, n), "id", 50) for n in (1, 7)
    )
    assert (
        single_partition_df.collect() == multi_partition_df.collect()
        and single_partition_df.count() == 50
    )
    assert bounded_sample(spark.range(30), "id", 50).agg(F.sum("id")).first()[0] == sum(
        range(30)
    )
