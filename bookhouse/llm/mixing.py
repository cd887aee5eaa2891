"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into equal blocks. At weight w, block j (zero-based) is released
at slot floor(j / w) and due before slot ceil((j + 1) / w). Scheduling released blocks earliest
deadline first always keeps every source less than one block from its target share (Baruah, Cohen,
Plaxton and Varvel, "Proportionate Progress", 1996). With integer shares the schedule is periodic,
so one cycle is precomputed and joined to the blocks to assign their slots.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    try_divide,
    xxhash64,
    zeroifnull,
)

from bookhouse.llm.texts import DOCUMENT_KEY, wrap_documents, document_key
from bookhouse.operators.lookup import Lookup
from bookhouse.operators.ordered_groups import OrderedGroups
from bookhouse.operators.skew import null_safe_join
from bookhouse.storage.frames import create_small_dataframe
from bookhouse.storage.scratch import materialize, materialize_with_metrics

# For ordering, weights are rounded to whole slots in a cycle of this length, which keeps
# percentages and fractions with denominators up to 10 exact. The length is multiplied until lanes
# average at least 100 slots.
_CYCLE_LENGTH = 25_200


@dataclass(frozen=True)
class Mixture:
    """A mix of ``n_characters`` with relative ``weights`` by source. Null is a valid source.

    Each source in ``weights`` gets its own scheduling queue, called a lane. All remaining sources
    share one additional lane, whose weight is ``others``.
    """

    weights: Mapping[str | None, float]
    n_characters: int
    others: float = 0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.others)
        ):
            raise ValueError("Weights must be finite and not negative.")

    @classmethod
    def most_even(
        cls, docs: DataFrame, fraction: float, max_sources: int = 10_000
    ) -> "Mixture":
        """Build the most uniform mix with at least ``fraction`` of the characters, without repeats.

        Small sources are included in full, and the others are capped at a common size (Chung et
        al., "UniMax", 2023). Among equally uniform mixes the largest is chosen: the cap is never
        below the smallest source, so a balanced corpus is kept in full. Only the ``max_sources``
        largest sources are collected. The rest are pooled and weighted as if each had their mean
        size.
        """
        source_sizes, stats = materialize_with_metrics(
            docs.groupBy(_source()).agg(F.sum(_size()).alias("size")),
            n_sources=F.count("*"),
            size=zeroifnull(F.sum("size")),
            smallest=zeroifnull(F.min("size")),
        )
        top_sources = source_sizes.orderBy(desc("size"), "source").take(max_sources)
        budget = max(
            math.ceil(fraction * stats["size"]), stats["n_sources"] * stats["smallest"]
        )
        budget_per_source = budget / max(stats["n_sources"], 1)
        pooled_size = stats["size"] - sum(size for _, size in top_sources)
        others = min(
            pooled_size, budget_per_source * (stats["n_sources"] - len(top_sources))
        )
        weights, remaining_budget = {}, budget - others
        for source, size in reversed(top_sources):
            weights[source] = min(
                size, remaining_budget / (len(top_sources) - len(weights))
            )
            remaining_budget -= weights[source]
        return cls(weights, budget, others)

    def sources(self) -> list[str | None]:
        """Return the sources in ``weights`` in lane order, which is used to break ties."""
        return sorted(self.weights, key=lambda source: (source is None, source))

    def quotas(self) -> list[int]:
        """Return each lane's character quota."""
        return [round(self.n_characters * fraction) for fraction in self._fractions()]

    def shares(self) -> list[int]:
        """Return each lane's block count per cycle: at least one, unless its weight is zero."""
        fractions = self._fractions()
        n_slots = _CYCLE_LENGTH * math.ceil(100 * len(fractions) / _CYCLE_LENGTH)
        counts = [
            max(1, round(n_slots * fraction)) if fraction else 0
            for fraction in fractions
        ]
        divisor = math.gcd(*counts) or 1
        return [count // divisor for count in counts]

    def _fractions(self) -> list[float]:
        weights = [*map(self.weights.get, self.sources()), self.others]
        total = math.fsum(weights) or 1
        return [weight / total for weight in weights]


def schedule(
    docs: DataFrame, mixture: Mixture, block_size: int = 4096, seed: int = 0
) -> DataFrame:
    """Return every row's ``doc_id`` and ``source`` with its position in the mix.

    ``size`` is the text's character count, or 1 for a null or empty text. ``start`` is its
    character offset in its lane, whose documents are shuffled using ``seed``. A document is
    assigned in full to the ``block`` it starts in, and consumes any further blocks it spans. It is
    ``in_mix`` if it starts within its lane's quota, so a lane overshoots by less than one document.
    ``weight`` is the lane's fraction of the slots, which bounds the block's ``slot`` to
    ``[release, deadline)``. A zero-weight lane gets no slots, and an exhausted lane leaves its
    slots empty.

    Rows with a null id are scheduled like any other. Duplicate rows share one position, but each
    adds to the lane's length. Other columns are ignored, and empty input returns no rows.
    """
    slots_df = _assign_slots(docs, mixture, block_size, seed)
    exploded_df = slots_df.withColumn("copy", explode(sequence(lit(1), "n_rows")))
    schedule_columns = "slot", "in_mix", "weight", "release", "deadline"
    return exploded_df.select(
        "doc_id", "source", "size", "start", "block", *schedule_columns
    )


def mix(
    docs: DataFrame, mixture: Mixture, block_size: int = 4096, seed: int = 0
) -> DataFrame:
    """Return the rows that :func:`schedule` selects, with all their columns, in training order."""
    slots_df = _assign_slots(docs, mixture, block_size, seed).where("in_mix")
    wrapped_df = wrap_documents(docs).withColumn(
        "source", col("row.source").cast("string")
    )
    selected_df = null_safe_join(wrapped_df, slots_df, [*DOCUMENT_KEY, "source"])
    return selected_df.orderBy("slot", "start").select("row.*")


def pfair_cycle(shares: Sequence[int]) -> list[tuple[int, int]]:
    """Return the ``(lane, block)`` for each slot of one cycle, earliest deadline first."""
    n_slots, cycle, released = sum(shares), [], []
    waiting = [(0, lane, 0) for lane, share in enumerate(shares) if share]
    for slot in range(n_slots):
        while waiting and waiting[0][0] <= slot:
            _, lane, block = heapq.heappop(waiting)
            deadline = -(-(block + 1) * n_slots // shares[lane])
            heapq.heappush(released, (deadline, lane, block))
        _, lane, block = heapq.heappop(released)
        cycle.append((lane, block))
        heapq.heappush(
            waiting, ((block + 1) * n_slots // shares[lane], lane, block + 1)
        )
    return cycle


def _assign_slots(
    docs: DataFrame, mixture: Mixture, block_size: int, seed: int
) -> DataFrame:
    source_lanes, allocations, cycle = _tables(docs.sparkSession, mixture)
    doc_sizes = docs.groupBy(*document_key(), _source(), _size().alias("size"))
    doc_sizes = materialize(doc_sizes.agg(F.count("*").alias("n_rows")))
    doc_sizes = source_lanes.join(doc_sizes, "left").withColumns(
        {
            "lane": coalesce("lane", lit(len(mixture.weights))),
            "draw": xxhash64(lit(seed), *DOCUMENT_KEY),
            "room": col("size") * col("n_rows"),
        }
    )
    # Range-partition each lane so that no single task has to process all of it.
    shuffled = OrderedGroups.in_slices(
        doc_sizes, ["lane"], ["draw", *DOCUMENT_KEY, "source"]
    )
    blocks_df = (
        shuffled.with_running_sum("end", "room")
        .rows()
        .withColumn("start", col("end") - col("room"))
        .withColumn("block", expr(f"start DIV {block_size}"))
    )
    allocated_df = allocations.join(blocks_df).withColumn(
        "turn", col("block") % col("share")
    )
    return cycle.join(allocated_df, "left").withColumns(
        {
            "slot": expr("block DIV share") * cycle.n_rows + col("slot_in_cycle"),
            "in_mix": col("start") < col("quota"),
            "weight": try_divide("share", lit(cycle.n_rows)),
            "release": expr(f"block * {cycle.n_rows} DIV share"),
            "deadline": expr(f"((block + 1) * {cycle.n_rows} + share - 1) DIV share"),
        }
    )


def _tables(spark: SparkSession, mixture: Mixture) -> tuple[Lookup, Lookup, Lookup]:
    """Build lookups for each source's lane, each lane's share and quota, and one cycle's slots."""
    shares = mixture.shares()
    lanes_df = create_small_dataframe(
        spark, enumerate(mixture.sources()), "lane bigint, source string"
    )
    rows = [
        (lane, shares[lane] or None, quota)
        for lane, quota in enumerate(mixture.quotas())
    ]
    allocations_df = create_small_dataframe(
        spark, rows, "lane bigint, share bigint, quota bigint"
    )
    lane_ids, turns = np.array(pfair_cycle(shares), np.int64).reshape(-1, 2).T
    slots = pa.table(
        {"lane": lane_ids, "turn": turns, "slot_in_cycle": np.arange(len(turns))}
    )
    return (
        Lookup.measured(lanes_df, ["source"]),
        Lookup.measured(allocations_df, ["lane"]),
        Lookup.stored(spark.createDataFrame(slots), ["lane", "turn"]),
    )


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _size() -> Column:
    return greatest(length("text"), lit(1)).cast("bigint")
