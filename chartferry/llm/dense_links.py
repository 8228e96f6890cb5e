"""Exact link counts for vector components that are too dense for neighbour lists.

Any two vectors within half the threshold angle of their component's centroid must be linked, so
these core vectors are counted without comparison. The remaining (rim) vectors are compared with the
whole component in tiles, which return counts rather than pairs. Any link leaving a component ends
within its angular radius plus the threshold angle of its centroid, so comparing the component with
the vectors in that range finds every cross-component link.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from chartferry.llm.vectors import as_matrix, cosine_similarity_matrix, normalise_rows
from chartferry.operators.skew import spread_join
from chartferry.scratch import stage

BLOCK_SIZE = 1_024
_ROUNDING_TOLERANCE = 1e-9
_ANGLE_TOLERANCE = 1e-6


def compute_dense_link_weights(
    members: DataFrame, threshold: float, block: int = BLOCK_SIZE
) -> DataFrame:
    """Return partial sums of the ``weight`` linked to each ``node``, excluding self-links.

    ``members`` has columns ``component``, ``node``, ``vector`` and ``weight``, and is read twice.
    """
    flagged = stage(_with_core_flag(members, threshold))
    component_stats = flagged.groupBy("component").agg(
        F.sum(F.when(F.col("in_core"), F.col("weight"))).alias("core_weight"),
        F.ceil(F.count_if(~F.col("in_core")) / block).alias("rim_blocks"),
        F.ceil(F.count_if("in_core") / block).alias("core_blocks"),
    )
    with_stats = spread_join(flagged, component_stats, "component")
    core_weights = with_stats.filter("in_core").selectExpr(
        "node", "core_weight - weight AS weight"
    )

    # Rim blocks are numbered first and pair with every block. Core blocks pair only with rim blocks.
    block_id = "IF(in_core, rim_blocks + pmod(hash(node), core_blocks), pmod(hash(node), rim_blocks))"
    partner_ids = "sequence(0, rim_blocks + IF(in_core, 0, core_blocks) - 1)"
    blocks = with_stats.filter("rim_blocks > 0").selectExpr(
        *flagged.columns, f"{block_id} AS own", f"explode({partner_ids}) AS partner"
    )
    tiles = blocks.groupBy(
        "component", F.least("own", "partner"), F.greatest("own", "partner")
    )
    schema = "node long, weight long"
    return core_weights.union(
        tiles.applyInArrow(lambda tile: _compute_tile_weights(threshold, tile), schema)
    )


def find_dense_bridges(
    members: DataFrame, threshold: float, block: int = BLOCK_SIZE
) -> DataFrame:
    """Return linked component pairs (``node``, ``other``) in which at least one is dense.

    ``members`` has the ``component``, ``node``, ``vector`` and ``dense`` flag of all vectors, and
    is read several times. Small dense components are bucketed into packs of about one block, so a
    vector near many of them is shuffled once per pack. The result may contain duplicate pairs.
    """
    vectors = members.select("component", "node", "vector", "dense")
    dense_vectors = vectors.filter("dense")
    num_packs = max(math.ceil(dense_vectors.count() / block), 1)
    pack_id = F.xxhash64(
        F.size("vector"), F.pmod(F.hash("component"), F.lit(num_packs))
    )
    bounds = stage(
        _compute_similarity_bounds(dense_vectors, threshold).withColumn("pack", pack_id)
    )
    sides = (side.withColumn("width", F.size("vector")) for side in (bounds, vectors))
    candidates = _group_block_pairs(
        *sides, "width", F.coalesce("pack", "node"), block
    ).applyInArrow(
        _find_bridge_candidates,
        "pack long, component long, node long, vector array<double>",
    )
    packed = dense_vectors.withColumn("pack", pack_id)
    tiles = _group_block_pairs(packed, stage(candidates), "pack", F.col("node"), block)
    return tiles.applyInArrow(
        lambda tile: _find_tile_bridges(threshold, tile), "node long, other long"
    )


def compute_query_link_weights(
    queries: DataFrame,
    vectors: DataFrame,
    threshold: float,
    block: int = 2 * BLOCK_SIZE,
) -> DataFrame:
    """Return partial sums of the ``weight`` linked to each query, using blockwise brute force."""
    sides = (side.withColumn("width", F.size("vector")) for side in (queries, vectors))
    tiles = _group_block_pairs(*sides, "width", F.col("node"), block)
    schema = "node long, weight long"
    return tiles.applyInArrow(
        lambda tile: _compute_query_tile_weights(threshold, tile), schema
    )


def _compute_query_tile_weights(threshold: float, tile: pa.Table) -> pa.Table:
    queries = tile.filter(pc.field("inside"))
    candidates = tile.filter(~pc.field("inside"))
    if not (len(queries) and len(candidates)):
        return tile.select(["node", "weight"])[:0]
    linked = (
        cosine_similarity_matrix(
            as_matrix(queries["vector"]), as_matrix(candidates["vector"])
        )
        >= threshold
    )
    linked &= queries["node"].to_numpy()[:, None] != candidates["node"].to_numpy()
    matched_indices = np.flatnonzero(linked.any(axis=1))
    weights = linked[matched_indices] @ candidates["weight"].to_numpy()
    return pa.table({"node": queries["node"].take(matched_indices), "weight": weights})


def _compute_similarity_bounds(members: DataFrame, threshold: float) -> DataFrame:
    """Return each component's centroid (``vector``) and similarity lower bound (``least``).

    Any unit vector linked to the component has a dot product with the centroid of ``least`` or more.
    """
    centroid_norm = F.sqrt(_dot("vector", "vector"))
    min_cosine = F.coalesce(F.try_divide("product", centroid_norm), F.lit(-1.0))
    radius = F.acos(F.greatest(F.least(min_cosine, F.lit(1.0)), F.lit(-1.0)))
    max_angle = F.least(
        radius + math.acos(threshold) + _ANGLE_TOLERANCE, F.lit(math.pi)
    )
    return (
        _with_centroids(members)
        .groupBy("component")
        .agg(
            F.first("centre").alias("vector"),
            F.min(_dot("unit", "centre")).alias("product"),
        )
        .select(
            "component",
            "vector",
            ((F.cos(max_angle) - _ROUNDING_TOLERANCE) * centroid_norm).alias("least"),
        )
    )


def _group_block_pairs(
    inner: DataFrame, outer: DataFrame, join_key: str, bucket_key: Column, block: int
) -> GroupedData:
    """Create a group for each pair of ``inner`` and ``outer`` blocks that share ``join_key``.

    On each side, rows with the same ``bucket_key`` are never split across blocks.
    """
    combined = inner.withColumn("inside", F.lit(True)).unionByName(
        outer.withColumn("inside", F.lit(False)), allowMissingColumns=True
    )
    block_counts = combined.groupBy(join_key).agg(
        F.ceil(F.count_if("inside") / block).alias("inner_blocks"),
        F.ceil(F.count_if(~F.col("inside")) / block).alias("outer_blocks"),
    )
    with_counts = spread_join(
        combined,
        stage(block_counts.filter("inner_blocks > 0 AND outer_blocks > 0")),
        join_key,
    )
    blocks = with_counts.withColumn("lot", bucket_key).selectExpr(
        *combined.columns,
        "pmod(hash(lot), IF(inside, inner_blocks, outer_blocks)) AS own",
        "explode(sequence(0, IF(inside, outer_blocks, inner_blocks) - 1)) AS partner",
    )
    block_ids = F.expr("IF(inside, own, partner)"), F.expr("IF(inside, partner, own)")
    return blocks.groupBy(join_key, *block_ids)


def _find_bridge_candidates(tile: pa.Table) -> pa.Table:
    """Return each vector in the tile once per pack containing another component it may link to."""
    centroids = tile.filter(pc.field("inside"))
    outer = tile.filter(~pc.field("inside"))
    pack_ids, row_indices = np.empty((2, 0), np.int64)
    if len(centroids) and len(outer):
        dot_products = (
            as_matrix(centroids["vector"])
            @ normalise_rows(as_matrix(outer["vector"])).T
        )
        is_candidate = dot_products >= centroids["least"].to_numpy()[:, None]
        # When both components are dense, search only from the one with the lower id.
        has_higher_id = (
            centroids["component"].to_numpy()[:, None] < outer["component"].to_numpy()
        )
        is_candidate &= has_higher_id | ~outer["dense"].to_numpy()
        pack_ids, row_indices = _hits_by_label(
            centroids["pack"].to_numpy(), is_candidate
        )
    candidates = outer.select(["component", "node", "vector"]).take(row_indices)
    return candidates.add_column(0, "pack", pa.array(pack_ids))


def _find_tile_bridges(threshold: float, tile: pa.Table) -> pa.Table:
    inner = tile.filter(pc.field("inside"))
    outer = tile.filter(~pc.field("inside"))
    src, dst = np.empty((2, 0), np.int64)
    if len(inner) and len(outer):
        linked = (
            cosine_similarity_matrix(
                as_matrix(inner["vector"]), as_matrix(outer["vector"])
            )
            >= threshold
        )
        src, row_indices = _hits_by_label(inner["component"].to_numpy(), linked)
        src, dst = np.unique([src, outer["component"].to_numpy()[row_indices]], axis=1)
    return pa.table({"node": src[src != dst], "other": dst[src != dst]})


def _hits_by_label(
    labels: np.ndarray, hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row label, column index) pairs for which ``hits`` is true."""
    order = np.argsort(labels)
    unique_labels, group_starts = np.unique(labels[order], return_index=True)
    label_indices, column_indices = np.nonzero(
        np.logical_or.reduceat(hits[order], group_starts)
    )
    return unique_labels[label_indices], column_indices


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    half_angle_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    in_core = _dot("unit", "centre") > half_angle_cosine * F.sqrt(
        _dot("centre", "centre")
    )
    return _with_centroids(members).select(*members.columns, in_core.alias("in_core"))


def _with_centroids(members: DataFrame) -> DataFrame:
    """Add the L2-normalised vector as ``unit`` and its per-component sum as ``centre``."""
    max_abs = F.array_max(F.transform("vector", lambda x: F.abs(x))).cast("double")
    scaled = _divide_vector(members, "vector", max_abs, "unit")
    normalised = _divide_vector(scaled, "unit", F.sqrt(_dot("unit", "unit")), "unit")
    sums = (
        normalised.select("component", F.posexplode("unit"))
        .groupBy("component", "pos")
        .sum("col")
    )
    ordered_sums = F.sort_array(F.collect_list(F.struct("pos", "sum(col)")))["sum(col)"]
    centroids = sums.groupBy("component").agg(ordered_sums.alias("centre"))
    return spread_join(normalised, centroids, "component")


def _divide_vector(
    df: DataFrame, vector_col: str, divisor: Column, output_col: str
) -> DataFrame:
    # Keep the divisor outside the lambda so it is evaluated once per row, not once per element.
    divisors = F.array_repeat(divisor, F.size(vector_col))
    return df.withColumn(
        output_col, F.zip_with(vector_col, divisors, lambda x, y: x / y)
    )


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _compute_tile_weights(threshold: float, tile: pa.Table) -> pa.Table:
    left = tile.filter(pc.field("own") <= pc.field("partner"))
    right = tile.filter(pc.field("own") >= pc.field("partner"))
    if not (len(left) and len(right)):
        return tile.select(["node", "weight"])[:0]
    linked = (
        cosine_similarity_matrix(as_matrix(left["vector"]), as_matrix(right["vector"]))
        >= threshold
    )
    linked &= left["node"].to_numpy()[:, None] != right["node"].to_numpy()
    sides = [(left, linked @ right["weight"].to_numpy())]
    if len(left) < len(tile):
        sides.append((right, left["weight"].to_numpy() @ linked))
    return pa.concat_tables(
        pa.table({"node": side["node"], "weight": weights}) for side, weights in sides
    )
