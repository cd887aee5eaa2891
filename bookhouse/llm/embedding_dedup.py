"""Near-duplicate embedding detection using product quantisation and exact cosine reranking."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from bookhouse.llm.batches import Batches, iter_groups
from bookhouse.llm.classes import with_component_id
from bookhouse.llm.quantiser import ProductQuantiser
from bookhouse.llm.tiles import assign_tiles
from bookhouse.llm.vectors import (
    is_valid_vector,
    sample_normalized_vectors,
    normalize_vectors,
)
from bookhouse.operators.components import (
    find_components_from_edges,
    min_reachable_nodes,
)
from bookhouse.operators.skew import salted_join
from bookhouse.storage.frames import create_small_dataframe
from bookhouse.storage.scratch import materialize, materialize_with_metrics

_LINK_SCHEMA = "node bigint, root bigint, n_links bigint"
_ENCODING_SCHEMA = "home int, lists array<int>, code binary, error double"
_VALUES_PER_BATCH = 2**20

# Allows for rounding error in single-precision table lookups.
_ROUNDING_TOLERANCE = 1e-4


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float,
    within: str | None = None,
    n_subspaces: int = 16,
    probe_sigmas: float = 4.0,
    sample_size: int = 32_768,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Two rows are linked if their ``embedding`` cosine similarity is at least ``min_cosine`` and, if
    ``within`` is set, they share a non-null value in that column. ``n_links`` counts the other rows
    linked directly. Each connected component is identified by its minimum id, whose row is kept.
    A row with a null id, or a vector that is null, zero or has non-finite values, has no links and
    is kept. Repeated rows count as exact duplicates. Other columns are ignored.

    Exact duplicates are searched once. The quantiser is fitted on ``sample_size`` vectors, but all
    vectors are indexed. There are no false positives, and a link is missed only if neither vector
    probes the other's inverted list. At the threshold, the miss rate is about 1 in 15,000 when
    ``probe_sigmas`` is 4, and zero when it is infinite.
    """
    label = col(within) if within else lit(0)
    labelled = vectors.select(
        col("vec_id").cast("bigint"), "embedding", label.cast("string").alias("label")
    )
    is_eligible = is_valid_vector() & isnotnull("label")
    distinct, metrics = materialize_with_metrics(
        labelled.where(is_eligible)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies")),
        dimension=F.max(size("embedding")),
    )
    links = create_small_dataframe(vectors.sparkSession, [], _LINK_SCHEMA)
    if metrics["dimension"]:
        max_group_size = (
            distinct.groupBy("label").count().agg(F.max("count")).first()[0]
        )
        dimension = n_subspaces * math.ceil(metrics["dimension"] / n_subspaces)
        sample = sample_normalized_vectors(distinct, sample_size, dimension)
        n_lists = math.ceil(min(math.sqrt(max_group_size), len(sample) / 8))
        quantiser = ProductQuantiser.fit(sample, n_lists, n_subspaces)
        links = materialize(
            _SimilaritySearch(quantiser, min_cosine, probe_sigmas).links(distinct)
        )

    nodes = distinct.select(
        col("vec_id").alias("node"), "copies", _digest().alias("digest")
    )
    nodes = nodes.join(
        links.groupBy("node").agg(F.sum("n_links").alias("found")), "node", "left"
    )
    components = with_component_id(
        find_components_from_edges(nodes, links["node", "root"]), "node"
    )
    members = materialize(
        labelled.select("vec_id", when(is_eligible, _digest()).alias("digest"))
    )
    component_id = coalesce("component_id", "vec_id")
    return salted_join(members, components, ["digest"], "left").select(
        "vec_id",
        (zeroifnull(col("copies") - 1) + zeroifnull("found")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _digest() -> Column:
    """Build a 128-bit key to join exact duplicates to components without reshuffling vectors."""
    hashes = (F.hex(xxhash64(lit(seed), "label", "embedding")) for seed in range(2))
    return concat_ws(" ", *hashes)


@dataclass(frozen=True)
class _SimilaritySearch:
    quantiser: ProductQuantiser
    min_cosine: float
    probe_sigmas: float

    @property
    def radius(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine)

    def links(self, distinct: DataFrame) -> DataFrame:
        """Return each linked ``node`` per tile, with its ``n_links`` and component ``root``."""
        schema = StructType([*distinct.schema, *StructType.fromDDL(_ENCODING_SCHEMA)])
        encoded = materialize(distinct.mapInArrow(self._encode, schema))
        members = encoded.withColumns({"list": col("home"), "probing": lit(False)})
        probes = encoded.withColumns({"list": explode("lists"), "probing": lit(True)})
        entries = members.unionByName(
            probes.drop("lists", "code"), allowMissingColumns=True
        )
        # A typical inverted list has about as many members as there are lists and fits one block.
        block_rows = max(256, 4 * len(self.quantiser.centres))
        tiles = assign_tiles(entries, ["label", "list"], "vec_id", block_rows)
        return tiles.mapInArrow(self._scan, _LINK_SCHEMA)

    def _rows(self, batch: pa.RecordBatch) -> np.ndarray:
        return normalize_vectors(batch["embedding"], self.quantiser.centres.shape[1])

    def _encode(self, batches: Batches) -> Batches:
        step = _VALUES_PER_BATCH // len(self.quantiser.centres)
        for chunk in (
            batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
        ):
            vectors = self._rows(chunk)
            assigned_lists, probe_mask = self.quantiser.probes(
                vectors, self.radius, self.probe_sigmas
            )
            codes, errors = self.quantiser.encode(vectors, assigned_lists)
            offsets = np.append(0, np.cumsum(probe_mask.sum(axis=1)))
            probed_lists = pa.ListArray.from_arrays(
                offsets, np.nonzero(probe_mask)[1].astype(np.int32)
            )
            encoding = [
                assigned_lists.astype(np.int32),
                probed_lists,
                list(map(bytes, codes)),
                errors,
            ]
            names = [*chunk.column_names, "home", "lists", "code", "error"]
            yield pa.record_batch([*chunk.columns, *encoding], names)

    def _scan(self, batches: Batches) -> Batches:
        for tile in iter_groups(batches, ["label", "list", "tile"]):
            if 0 < tile["probing"].false_count < len(tile):
                yield self._tile_links(tile)

    def _tile_links(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        members = tile[: tile["probing"].false_count]
        ids, copies, assigned_lists = (
            tile[name].to_numpy() for name in ("vec_id", "copies", "home")
        )
        vectors = self._rows(tile)
        list_id = tile["list"][0].as_py()
        codes = np.frombuffer(b"".join(members["code"].to_pylist()), np.uint8)
        codes = codes.reshape(len(members), -1)
        # By the triangle inequality, adding each member's quantisation error avoids missed links.
        max_sq_distance = (
            np.square(self.radius + members["error"].to_numpy()[:, None])
            + _ROUNDING_TOLERANCE
        )
        probe_mask = np.zeros((len(members), len(self.quantiser.centres)), bool)
        probe_mask[
            pc.list_parent_indices(members["lists"]), members["lists"].flatten()
        ] = True

        nodes, row_to_node = np.unique(ids, return_inverse=True)
        roots = np.arange(len(nodes))
        n_links = np.zeros(len(nodes), np.int64)
        step = max(1, _VALUES_PER_BATCH // len(members))
        for start in range(len(members), len(tile), step):
            probes = vectors[start : start + step]
            candidates = (
                self.quantiser.distances(probes, list_id, codes) <= max_sq_distance
            )
            candidates &= ids[: len(members), None] != ids[start : start + step]
            member_idx, probe_idx = self._rerank(candidates, vectors, probes)
            probe_idx += start
            np.add.at(n_links, row_to_node[probe_idx], copies[member_idx])
            # A member that also probes the other vector's list counts the link there instead.
            is_one_way = ~probe_mask[member_idx, assigned_lists[probe_idx]]
            np.add.at(
                n_links,
                row_to_node[member_idx[is_one_way]],
                copies[probe_idx[is_one_way]],
            )
            endpoints = roots[row_to_node[member_idx]], roots[row_to_node[probe_idx]]
            roots = min_reachable_nodes(*endpoints, len(nodes))[roots]
        is_linked = (n_links > 0) | (roots != np.arange(len(nodes)))
        link_columns = {"node": nodes, "root": nodes[roots], "n_links": n_links}
        return pa.record_batch(link_columns).filter(is_linked)

    def _rerank(
        self, candidates: np.ndarray, members: np.ndarray, probes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return member and probe indices of ``candidates`` with exact cosine >= ``min_cosine``."""
        rows, columns = (np.flatnonzero(candidates.any(axis)) for axis in (1, 0))
        cosines = members[rows] @ probes[columns].T
        row_idx, column_idx = np.nonzero(
            candidates[np.ix_(rows, columns)] & (cosines >= self.min_cosine)
        )
        return rows[row_idx], columns[column_idx]
