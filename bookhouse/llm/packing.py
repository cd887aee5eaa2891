"""Pack tokenized document pieces into as few training sequences as possible."""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    regexp_extract,
    shiftleft,
    spark_partition_id,
    struct,
    zeroifnull,
)

from bookhouse.llm.batches import Batches, coalesce_batches
from bookhouse.llm.bin_completion import pack_sizes
from bookhouse.llm.texts import sanitized_text
from bookhouse.llm.tokenizing import PIECES_SCHEMA, tokenize_into_pieces

# Per-document overhead added to the text size, so groups of tiny documents stay bounded too.
_BYTES_PER_DOCUMENT = 256

# Limits on what a task buffers for one bin-packing search. Larger groups are packed in batches.
_PIECES_AT_ONCE, _BYTES_AT_ONCE = 2**17, 2**26

# Group size grows once there is enough parallelism, to avoid millions of partitions at 100 TB.
_TARGET_GROUPS = 4096
_SMALLEST_GROUP, _LARGEST_GROUP = 2**24, 2**30

_MIN_STEPS = 100_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_length: int,
    order: Sequence[Column] = (),
    group_bytes: int | None = None,
    steps_per_piece: int = 100,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece from :func:`tokenize_into_pieces`.

    Pieces are never split to fit, and are contiguous from offset 0 within a sequence. Documents are
    partitioned into groups of about ``group_bytes`` of text, by default 16 MB to 1 GB depending on
    corpus size. Each group is tokenized and then packed by bin completion in bounded batches, with
    a search budget of ``steps_per_piece``. This wastes about half a sequence per batch.

    If ``order`` is given, documents are range partitioned by it and sequences are numbered in order
    of their first piece, which preserves the source mix. Otherwise documents are hash partitioned
    and ties are broken by id, so the result does not depend on the input partitioning.

    Null and empty texts produce one token. Null and duplicate ids are packed like any other. Other
    columns are ignored, and empty input returns no rows.
    """
    doc_bytes = zeroifnull(octet_length("text")) + _BYTES_PER_DOCUMENT
    total_bytes = docs.agg(F.sum(doc_bytes)).first()[0] or 1
    group_bytes = group_bytes or np.clip(
        total_bytes / _TARGET_GROUPS, _SMALLEST_GROUP, _LARGEST_GROUP
    )
    n_groups = math.ceil(total_bytes / group_bytes)

    def pack_partition(texts: Batches) -> Batches:
        batches = tokenize_into_pieces(texts, tokenizer_file, eos_token_id, max_length)
        n_sequences = 0
        for pieces in coalesce_batches(batches, _PIECES_AT_ONCE, _BYTES_AT_ONCE):
            max_steps = max(_MIN_STEPS, steps_per_piece * len(pieces))
            sequence_ids, offsets = _assign_sequence_offsets(
                pieces["length"].to_pylist(), max_length, max_steps
            )
            assigned = pieces.append_column(
                "sequence_id", pa.array(n_sequences + sequence_ids)
            )
            yield assigned.append_column("offset", pa.array(offsets))
            n_sequences += sequence_ids.max() + 1

    schema = f"{PIECES_SCHEMA}, sequence_id bigint, offset bigint"
    partition_base_id = shiftleft(spark_partition_id().cast("bigint"), 32)
    packed = _partition_by_group(docs, n_groups, order).mapInArrow(
        pack_partition, schema
    )
    return packed.withColumn("sequence_id", partition_base_id + col("sequence_id"))


def stored_order(docs: DataFrame) -> list[Column]:
    """Return sort keys for the row order in the source Parquet files, or none for other sources."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return []
    # Spark only pads part numbers to five digits, so sorting by file name fails for large tables.
    part_number = regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "bigint"
    )
    return [part_number, metadata["file_name"], metadata["row_index"]]


def _partition_by_group(
    docs: DataFrame, n_groups: int, order: Sequence[Column]
) -> DataFrame:
    """Repartition ``docs`` into one sorted partition per group."""
    columns = col("doc_id").cast("bigint"), sanitized_text().cast("binary").alias(
        "text"
    )
    if order:
        keyed = docs.select(*columns, struct(*order).alias("place"))
        range_partitioned = keyed.repartitionByRange(n_groups, "place")
        return range_partitioned.sortWithinPartitions("place").drop("place")
    hash_partitioned = docs.select(*columns).repartition(n_groups, "doc_id", "text")
    return hash_partitioned.sortWithinPartitions("doc_id", "text")


def _assign_sequence_offsets(
    lengths: list[int], capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the pieces and return the sequence id and offset of each."""
    rows_by_length = defaultdict(list)
    for row in reversed(range(len(lengths))):
        rows_by_length[lengths[row]].append(row)
    bins = pack_sizes(lengths, capacity, max_steps)
    sequence_rows = sorted(
        sorted(rows_by_length[length].pop() for length in sizes) for sizes in bins
    )
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for sequence_id, rows in enumerate(sequence_rows):
        offset = 0
        for row in rows:
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += lengths[row]
    return sequence_ids, offsets
