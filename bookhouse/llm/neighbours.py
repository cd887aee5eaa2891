"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Vectors and queries are sorted together along each curve with range partitioning. A query's
candidates lie within a window around its position. Candidates from all curves are merged and ranked
by exact cosine similarity. The required window size depends on the data, so it is tuned on a sample.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    when,
)

from bookhouse.llm.batches import Batches, positions_within_runs, iter_groups
from bookhouse.llm.hilbert import ShiftedCurves
from bookhouse.llm.samples import bounded_sample
from bookhouse.llm.tiles import assign_tiles
from bookhouse.llm.vectors import (
    is_valid_vector,
    sample_normalized_vectors,
    normalize_vectors,
)
from bookhouse.operators.ordered_groups import OrderedGroups
from bookhouse.storage.frames import create_small_dataframe
from bookhouse.storage.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MIN_WINDOW = 64
_VALUES_PER_BATCH = 2**22

# A matrix product may round differently from the row sums used to rank candidates.
_ROUNDING_TOLERANCE = 1e-12


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    n_curves: int = 8,
    window: int | None = None,
    target_recall: float = 0.97,
    sample_size: int = 256,
    block_rows: int = 256,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A vector with the same
    id as the query is excluded, and ties are broken by the smaller id. Rows are dropped if their id
    is null or their vector is null, zero or has non-finite values. Duplicate ids are resolved by
    keeping the smallest vector. The result is empty if either input is empty.

    Every row is indexed. ``window`` is the number of positions searched on each side. It defaults
    to the smallest that reaches ``target_recall`` against brute force on ``sample_size`` queries.
    The curves are fitted on the same number of vectors. Unclustered data needs larger windows.
    """
    points, metrics = materialize_with_metrics(
        _prepare_points(vectors, probing=False).unionByName(
            _prepare_points(queries, probing=True)
        ),
        n_vectors=count_if(~col("probing")),
        n_queries=count_if("probing"),
        dimension=F.max(size("embedding")),
    )
    if not metrics["n_vectors"] or not metrics["n_queries"]:
        return _merge_top_k(
            create_small_dataframe(vectors.sparkSession, [], _CANDIDATE_SCHEMA), k
        )
    sample = sample_normalized_vectors(
        points.where("NOT probing"), sample_size, metrics["dimension"]
    )
    positions = _compute_curve_positions(points, ShiftedCurves.fit(sample, n_curves))
    index = _HilbertIndex(points, positions, metrics["n_vectors"], metrics["dimension"])
    window = window or index.window_for(target_recall, k, sample_size)
    return index.search(k, window, block_rows)


@dataclass(frozen=True)
class _HilbertIndex:
    """Index of ``points`` (vectors and ``probing`` queries) and their ``positions`` on each curve."""

    points: DataFrame
    positions: DataFrame
    n_vectors: int
    dimension: int

    def window_for(self, target_recall: float, k: int, sample_size: int) -> int:
        """Estimate the window size from each true neighbour's minimum position gap across curves."""
        sample = bounded_sample(
            self.points.where("probing"), "vec_id", sample_size
        ).toArrow()
        endpoints = self._brute_force(sample, k).selectExpr(
            "query_id",
            "rank",
            "stack(2, true, query_id, false, vec_id) AS (probing, vec_id)",
        )
        gaps = (
            # At most 2 * k * sample_size rows are broadcast, and half as many collected.
            self.positions.join(broadcast(endpoints), ["probing", "vec_id"])
            .groupBy("query_id", "rank", "curve")
            .agg((F.max("position") - F.min("position")).alias("gap"))
            .groupBy("query_id", "rank")
            .agg(F.min("gap").alias("gap"))
            .toArrow()["gap"]
            .to_numpy()
        )
        if not len(gaps):
            return _MIN_WINDOW
        window = max(
            _MIN_WINDOW, k + 1, int(np.quantile(gaps, target_recall, method="higher"))
        )
        log.info(
            "Windows of %d positions have a recall of %.3f.",
            window,
            np.mean(gaps <= window),
        )
        return window

    def search(self, k: int, window: int, block_rows: int) -> DataFrame:
        """Split each curve into ranges and search those that overlap each query's window."""
        position = col("position")
        dimension = self.dimension
        radius = when(col("probing"), window).otherwise(0)
        window_start = greatest(position - radius, lit(0))
        window_end = least(position + radius, lit(self.n_vectors))
        # Scale the range size with the window to limit how often each query is replicated.
        range_rows = int(np.clip(window // 8, block_rows, 64 * block_rows))
        range_ids = sequence(
            floor(window_start / range_rows), floor(window_end / range_rows)
        )
        entries = self.positions.join(self.points, ["probing", "vec_id"])
        entries = entries.withColumn("range", explode(range_ids))

        def scan_windows(batches: Batches) -> Batches:
            for tile in iter_groups(batches, ["curve", "range", "tile"]):
                n_candidates = tile["probing"].false_count
                yield from _nearest(
                    tile[n_candidates:], tile[:n_candidates], dimension, k, window
                )

        tiles = assign_tiles(entries, ["curve", "range"], "vec_id", range_rows)
        return _merge_top_k(tiles.mapInArrow(scan_windows, _CANDIDATE_SCHEMA), k)

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        dimension = self.dimension

        def scan(batches: Batches) -> Batches:
            for batch in batches:
                yield from _nearest(queries, batch, dimension, k)

        return _merge_top_k(
            self.points.where("NOT probing").mapInArrow(scan, _CANDIDATE_SCHEMA), k
        )


def _prepare_points(df: DataFrame, probing: bool) -> DataFrame:
    grouped = df.where(is_valid_vector()).groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    )
    return grouped.agg(F.min("embedding").alias("embedding")).withColumn(
        "probing", lit(probing)
    )


def _compute_curve_positions(points: DataFrame, curves: ShiftedCurves) -> DataFrame:
    """Assign vectors consecutive positions per curve. A query shares the preceding vector's."""

    def add_keys(batches: Batches) -> Batches:
        for batch in batches:
            id_columns = {name: batch[name] for name in ("probing", "vec_id")}
            vectors = normalize_vectors(batch["embedding"], len(curves.centre))
            for curve, keys in enumerate(curves.keys(vectors)):
                yield pa.record_batch(
                    {"curve": np.full(len(keys), curve), "key": keys, **id_columns}
                )

    keyed = points.mapInArrow(
        add_keys, "curve bigint, key bigint, probing boolean, vec_id bigint"
    )
    keyed = keyed.withColumn("counted", (~col("probing")).cast("int"))
    # Sort queries before vectors with the same key, so their windows include the smallest ids.
    ordered = OrderedGroups.in_slices(keyed, ["curve"], ["key", "counted", "vec_id"])
    positions = ordered.with_running_sum("position", "counted").rows()
    return materialize(positions["curve", "position", "probing", "vec_id"])


def _nearest(
    queries: pa.RecordBatch | pa.Table,
    candidates: pa.RecordBatch,
    dimension: int,
    k: int,
    window: int | None = None,
) -> Batches:
    """Yield each query's ``k`` nearest ``candidates``, within ``window`` positions if specified."""
    if not len(queries) or not len(candidates):
        return
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_vectors = normalize_vectors(candidates["embedding"], dimension)
    batch_size = max(1, _VALUES_PER_BATCH // candidate_vectors.size)
    for batch in (
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    ):
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = normalize_vectors(batch["embedding"], dimension)
        is_eligible = query_ids[:, None] != candidate_ids
        if window:
            gaps = (
                batch["position"].to_numpy()[:, None]
                - candidates["position"].to_numpy()
            )
            is_eligible &= np.abs(gaps) <= window
        approx_scores = np.where(
            is_eligible, query_vectors @ candidate_vectors.T, -np.inf
        )
        kth = max(0, len(candidates) - k)
        threshold = (
            np.partition(approx_scores, kth, axis=1)[:, kth, None] - _ROUNDING_TOLERANCE
        )
        query_idx, candidate_idx = np.nonzero(
            is_eligible & (approx_scores >= threshold)
        )
        scores = (query_vectors[query_idx] * candidate_vectors[candidate_idx]).sum(
            axis=1
        )
        order = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))
        top_k = order[positions_within_runs(np.bincount(query_idx)) < k]
        columns = (
            query_ids[query_idx[top_k]],
            candidate_ids[candidate_idx[top_k]],
            scores[top_k],
        )
        yield pa.record_batch(list(columns), ["query_id", "vec_id", "score"])


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the deduplicated top ``k`` per query. A pair may recur per curve, with equal scores."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", dense_rank().over(rank_window))
    return (
        ranked.where(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )
