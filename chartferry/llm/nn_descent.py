"""Build an approximate nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

Each node has a short neighbour list, seeded from the leaves of a few random projection trees that
split through the centroid. An oversized leaf is split at medians until each part fits a tile.
Each pass compares a node's neighbours and reverse neighbours pairwise, and every node keeps its
best candidates so far. A list that fills up with near neighbours doubles its capacity. Vectors are
quantised to one byte per dimension, so similarities are accurate to within ``SIMILARITY_MARGIN``.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartferry.llm.arrays import find_run_offsets, splitmix64
from chartferry.llm.batches import to_list_array
from chartferry.llm.vectors import group_by_dimension, normalise_rows
from chartferry.operators.columns import map_columns
from chartferry.operators.skew import spread_join
from chartferry.scratch import stage

SIMILARITY_MARGIN = 0.01
TILE_SIZE = 256
# Maximum number of vectors used to estimate the centroid.
CENTRE_SAMPLE_SIZE = 4_096
SORT_KEY_BITS = 24
CELLS_PER_BATCH = 1 << 20
NO_MIN_SIMILARITY = -2.0
CONVERGENCE_THRESHOLD = 0.001
_CANDIDATE_SCHEMA = "node long, other long, closeness float"


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold, neighbour list sizes and search limits."""

    threshold: float = 0.9
    neighbours: int = 6
    max_neighbours: int = 24
    min_passes: int = 2
    max_passes: int = 8
    # Target probability that a pair at the threshold shares no leaf, subject to ``max_trees``.
    seed_misses: float = 0.02
    max_trees: int = 16

    def forest(self, num_nodes: int, spread: float = 1.0) -> tuple[int, int]:
        """Return the tree depth that fills half a tile per leaf, and the number of trees to build.

        ``spread`` is the unit vectors' RMS distance from their centroid. Centring widens angles.
        """
        depth = max(0, math.ceil(math.log2(max(2 * num_nodes / TILE_SIZE, 1))))
        half_chord = math.sin(math.acos(self.threshold) / 2)
        angle = 2 * math.asin(
            min(half_chord / max(spread, SIMILARITY_MARGIN), math.sqrt(0.5))
        )
        collision_prob = min((1 - angle / math.pi) ** depth, 0.5)
        num_trees = math.ceil(math.log(self.seed_misses) / math.log1p(-collision_prob))
        return depth, min(num_trees, self.max_trees)


def quantise(vectors: DataFrame) -> DataFrame:
    """Quantise each ``node``'s ``vector`` to an int8 ``code``."""
    return stage(
        vectors.select("node", "vector").mapInArrow(
            _quantise_batches, "node long, code array<byte>"
        )
    )


def descend(
    codes: DataFrame,
    config: NNDescentConfig,
    attempt: int = 0,
    graph: DataFrame | None = None,
) -> DataFrame:
    """Merge candidates from this ``attempt``'s trees into any existing ``graph`` and refine it.

    The result has one row per ``node``: its list's capacity (``room``), its ``entries`` in
    descending ``closeness``, and whether near neighbours fill the maximum capacity (``overflows``).
    The search converges when passes stop adding near neighbours to lists that can still take them.
    """
    seeds = _local_joins(_assign_tree_leaves(codes, config, attempt), config)
    graph = _merge_candidates(graph, seeds, config, age=False)
    for pass_number in range(1, config.max_passes + 1):
        candidates = _local_joins(_build_neighbourhoods(graph, codes), config)
        graph = _merge_candidates(graph, candidates, config, age=True)
        if pass_number >= config.min_passes and _has_converged(graph, config):
            break
    return graph


def explode_near_neighbours(graph: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Return one row per neighbour that may reach the threshold, given quantisation error."""
    entries = graph.select("node", "overflows", F.inline("entries"))
    return entries.filter(F.col("closeness") >= config.threshold - SIMILARITY_MARGIN)


def _assign_tree_leaves(
    codes: DataFrame, config: NNDescentConfig, attempt: int
) -> DataFrame:
    """Assign every node to a leaf ``group`` in each of an attempt's trees."""
    num_nodes = codes.count()
    node_hash = F.xxhash64("node")
    sampled_codes = codes.filter(
        node_hash % (num_nodes // (2 * CENTRE_SAMPLE_SIZE) + 1) == 0
    ).orderBy(node_hash)
    batches = (
        sampled_codes.limit(CENTRE_SAMPLE_SIZE).toArrow().combine_chunks().to_batches()
    )
    centres = {
        matrix.shape[1]: normalise_rows(matrix).mean(axis=0)
        for _, matrix in group_by_dimension(batches, "code")
    }
    spread = math.sqrt(max([0, *(1 - centre @ centre for centre in centres.values())]))
    depth, num_trees = config.forest(num_nodes, spread)
    project = partial(
        _project_to_leaves,
        depth,
        range(attempt * num_trees, (attempt + 1) * num_trees),
        centres,
    )
    leaves = codes.mapInArrow(project, f"{codes.schema.toDDL()}, group long, place int")
    initial_state = {
        "room": F.lit(config.neighbours),
        "floor": F.lit(NO_MIN_SIMILARITY),
        "fresh": F.lit(True),
    }
    return leaves.withColumns(initial_state)


def _has_converged(graph: DataFrame, config: NNDescentConfig) -> bool:
    active_edges = explode_near_neighbours(graph, config).filter("NOT overflows")
    fresh_count, total_count = active_edges.agg(
        F.count_if("fresh"), F.count("*")
    ).first()
    return fresh_count <= CONVERGENCE_THRESHOLD * total_count


def _build_neighbourhoods(graph: DataFrame, codes: DataFrame) -> DataFrame:
    """Build a ``group`` for each node from its neighbours and reverse neighbours."""
    both_directions = "array(struct(node AS group, other AS node), struct(other AS group, node AS node))"
    members = graph.select("node", F.inline("entries")).selectExpr(
        f"inline({both_directions})", "fresh"
    )
    min_similarity = F.coalesce(
        F.try_element_at("entries", "room").closeness, F.lit(NO_MIN_SIMILARITY)
    )
    states = graph.select("node", "room", min_similarity.alias("floor")).join(
        codes, "node"
    )
    return spread_join(members, states, "node").withColumn(
        "place", F.hash("group", "node")
    )


def _local_joins(members: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Generate candidate neighbour pairs within each group.

    Range partitioning distributes a large group across tasks, which split it into tiles.
    """
    sort_keys = [F.xxhash64("group"), "place", F.xxhash64("group", "node")]
    partitioned = members.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    compare = partial(_generate_candidates, config.threshold)
    return partitioned.mapInArrow(compare, _CANDIDATE_SCHEMA)


def _merge_candidates(
    graph: DataFrame | None, candidates: DataFrame, config: NNDescentConfig, age: bool
) -> DataFrame:
    """Merge ``candidates`` into the neighbour lists. With ``age``, only new entries are fresh."""
    entries = candidates.withColumn("fresh", F.lit(True))
    if graph is not None:
        existing = graph.select("node", F.inline("entries"))
        entries = entries.unionByName(
            existing.withColumn("fresh", F.col("fresh") & F.lit(not age))
        )
    rank_window = Window.partitionBy("node").orderBy(
        F.desc("closeness"), F.desc("other")
    )
    neighbour_lists = (
        entries.withColumn("place", F.dense_rank().over(rank_window))
        .filter(F.col("place") <= config.max_neighbours)
        .groupBy("node", "other")
        .agg(F.max("closeness").alias("closeness"), F.min("fresh").alias("fresh"))
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("closeness", "other", "fresh")).alias("met"),
            F.count_if(
                F.col("closeness") >= config.threshold - SIMILARITY_MARGIN
            ).alias("near"),
        )
    )
    capacity = F.lit(config.neighbours)
    size = config.neighbours
    while size < config.max_neighbours:
        is_full = F.col("near") >= size
        size = min(2 * size, config.max_neighbours)
        capacity = F.when(is_full, size).otherwise(capacity)
    top_entries = F.slice(F.sort_array("met", asc=False), 1, capacity)
    overflows = F.col("near") >= config.max_neighbours
    return stage(
        map_columns(
            neighbour_lists,
            "node",
            room=capacity,
            entries=top_entries,
            overflows=overflows,
        )
    )


def _quantise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, vectors in group_by_dimension(batches, "vector"):
        unit_vectors = normalise_rows(vectors)
        codes = np.rint(
            unit_vectors * 127 / np.abs(unit_vectors).max(axis=1, keepdims=True)
        ).astype(np.int8)
        offsets = np.arange(len(codes) + 1) * codes.shape[1]
        yield pa.record_batch(
            {"node": rows["node"], "code": to_list_array(codes.ravel(), offsets)}
        )


def _project_to_leaves(
    depth: int, trees: range, centres: dict, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    """Derive ``group`` from the first ``depth`` hyperplanes and sort key ``place`` from the rest."""
    for rows, codes in group_by_dimension(batches, "code"):
        centred = normalise_rows(codes) - centres.get(codes.shape[1], 0)
        for tree in trees:
            planes = np.random.default_rng(tree).normal(
                size=(codes.shape[1], depth + SORT_KEY_BITS)
            )
            sign_bits = (centred @ planes > 0) @ (1 << np.arange(depth + SORT_KEY_BITS))
            leaf_path, sort_key = np.divmod(sign_bits, 1 << SORT_KEY_BITS)
            tree_hash = splitmix64(np.array([tree << 32 | codes.shape[1]])).view(
                np.int64
            )
            grouped = rows.append_column("group", pa.array(tree_hash ^ leaf_path))
            yield grouped.append_column("place", pa.array(sort_key, pa.int32()))


def _split_into_tiles(
    groups: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row order and its tile offsets, splitting large groups at projection medians."""
    order = np.arange(len(groups))
    offsets = find_run_offsets(groups)
    while len(oversized := np.flatnonzero(np.diff(offsets) > TILE_SIZE)):
        for start, end in zip(offsets[oversized], offsets[oversized + 1]):
            indices = order[start:end]
            rng = np.random.default_rng([abs(int(groups[start])), len(indices)])
            projections = normalise_rows(codes[indices]) @ rng.standard_normal(
                codes.shape[1]
            )
            order[start:end] = indices[np.argsort(projections)]
        offsets = np.union1d(
            offsets, (offsets[oversized] + offsets[oversized + 1]) // 2
        )
    return order, offsets


def _generate_candidates(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the members of each tile. Tiles of equal size share a batched matrix product."""
    for rows, codes in group_by_dimension(batches, "code"):
        columns = {
            name: rows[name].to_numpy(zero_copy_only=False)
            for name in ("group", "node", "room", "floor", "fresh")
        }
        # Deduplicate members, since mutual neighbours appear twice in each other's group.
        run_starts = find_run_offsets(columns["group"], columns["node"])[:-1]
        members = {name: values[run_starts] for name, values in columns.items()}
        members["fresh"] = np.logical_or.reduceat(columns["fresh"], run_starts)
        members["code"] = codes[run_starts]
        order, offsets = _split_into_tiles(members.pop("group"), members["code"])
        for size in np.setdiff1d(np.diff(offsets), [1]):
            tile_rows = order[
                offsets[:-1][np.diff(offsets) == size, None] + np.arange(size)
            ]
            for indices in np.array_split(
                tile_rows, -(-tile_rows.size * size // CELLS_PER_BATCH)
            ):
                tiled = {name: values[indices] for name, values in members.items()}
                yield _select_tile_candidates(threshold, **tiled)


def _select_tile_candidates(
    threshold: float, node, code, room, floor, fresh
) -> pa.RecordBatch:
    """Select each member's top candidates above ``floor``. Arrays are indexed [tile, member]."""
    vectors = code.astype(np.float32)
    dot_products = vectors @ vectors.transpose(0, 2, 1)
    norms = np.sqrt(np.einsum("tii->ti", dot_products))
    similarity = dot_products / (norms[:, :, None] * norms[:, None, :])
    similarity[~(fresh[:, :, None] | fresh[:, None, :])] = NO_MIN_SIMILARITY
    similarity[node[:, :, None] == node[:, None, :]] = NO_MIN_SIMILARITY
    tile, left, right = certain_links = np.nonzero(
        similarity >= threshold + SIMILARITY_MARGIN
    )
    hashes = splitmix64(node)
    similarity[certain_links] = _rank_certain_links(
        hashes[tile, left], hashes[tile, right]
    )

    k = min(room.max(), node.shape[1])
    top_k = np.sort(np.partition(similarity, -k, axis=2)[:, :, -k:], axis=2)
    cutoff = np.take_along_axis(top_k, np.maximum(k - room, 0)[:, :, None], axis=2)
    tile, left, right = selected = np.nonzero(
        (similarity >= cutoff) & (similarity > floor[:, :, None])
    )
    return pa.record_batch(
        {
            "node": node[tile, left],
            "other": node[tile, right],
            "closeness": similarity[selected],
        }
    )


def _rank_certain_links(left_hash: np.ndarray, right_hash: np.ndarray) -> np.ndarray:
    """Rank links certain to meet the threshold above all others, ordered by a hash of the pair.

    A full neighbour list is then a random sample of these links, which keeps a dense region
    connected and prevents any of its nodes from becoming a hub.
    """
    return 1 + splitmix64(left_hash + right_hash) / 2.0**64
