"""Embedding deduplication using connected components of a thresholded NN-descent graph."""

import logging
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.llm.dense_links import (
    find_dense_bridges,
    compute_dense_link_weights,
    compute_query_link_weights,
)
from chartferry.llm.nn_descent import (
    NNDescentConfig,
    descend,
    explode_near_neighbours,
    quantise,
)
from chartferry.llm.vectors import (
    as_matrix,
    group_by_dimension,
    paired_cosine_similarity,
)
from chartferry.operators.columns import union_all
from chartferry.operators.components import connected_components
from chartferry.operators.skew import spread_join
from chartferry.scratch import shuffles_released, stage

MAX_STALLED_ATTEMPTS = 2
_log = logging.getLogger(__name__)
_VALID_VECTOR_FILTER = (
    "node IS NOT NULL AND exists(vector, x -> x != 0)"
    " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)


def embedding_groups(
    embeddings: DataFrame,
    descent: NNDescentConfig = NNDescentConfig(),
    audit_every: int = 50,
    min_recall: float = 0.97,
    attempts: int | None = None,
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``audit_recall`` for each ``vec_id``.

    Two ``embedding`` values are linked if their double-precision cosine similarity is at least
    ``descent.threshold``. There are no false positives. Each connected component is identified by
    its lowest id, and that vector is kept. Identical vectors are deduplicated before the search.
    Neighbour list size does not limit the result: vectors whose lists overflow are compared exactly
    with all vectors in range.

    The audit compares vectors whose ids are divisible by ``audit_every`` with all others. Recall is
    the mean fraction of their links to non-identical vectors that the search found, or null if they
    have none. While recall is below ``min_recall``, the search retries with new trees, and raises
    an error once recall stops improving. If ``attempts`` is set and exhausted, a warning is logged
    and the results so far are returned.

    A vector that is null, empty or zero, or has a null or non-finite element or a null id, has no
    links and is kept. Vectors of different dimensions never link. Rows with the same id (including
    null) are collapsed into one using their maximum embedding. Other columns are ignored, and empty
    input produces empty output.
    """
    grouped = embeddings.groupBy(F.col("vec_id").cast("long").alias("node"))
    vectors = grouped.agg(F.max("embedding").alias("vector"))
    digest = F.struct(F.xxhash64("vector"), F.xxhash64(F.size("vector"), "vector"))
    vectors = stage(
        vectors.withColumn("digest", F.when(F.expr(_VALID_VECTOR_FILTER), digest))
    )
    is_audited = F.bool_or(F.col("node") % audit_every == 0)
    distinct_vectors = stage(
        vectors.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("node"), F.first("vector"), F.count("*"), is_audited)
        .toDF("digest", "node", "vector", "weight", "audited")
    )
    quantised = quantise(distinct_vectors)
    graph = None
    ground_truth = _compute_audit_link_weights(distinct_vectors, descent.threshold)
    recalls = []
    for attempt in islice(count(), attempts):
        with shuffles_released(embeddings.sparkSession):
            graph = descend(quantised, descent, attempt, graph)
        clusters = stage(_cluster_vectors(graph, distinct_vectors, descent))
        recall_expr = F.avg(F.col("linked") / F.col("truly_linked"))
        recall = clusters.join(ground_truth, "node").agg(recall_expr).first()[0]
        if recall is None or recall >= min_recall:
            break
        if (
            attempts is None
            and sum(previous >= recall for previous in recalls) >= MAX_STALLED_ATTEMPTS
        ):
            raise RuntimeError(
                f"The audit found {recall:.3f} of the links; new trees add none."
            )
        recalls.append(recall)
    else:
        _log.warning(
            "The audit found %.3f of the links after %d attempts.", recall, attempts
        )

    members = vectors.selectExpr("node AS vec_id", "digest")
    clustered = spread_join(members.filter("digest IS NOT NULL"), clusters, "digest")
    all_members = clustered.unionByName(
        members.filter("digest IS NULL"), allowMissingColumns=True
    )
    return all_members.selectExpr(
        "vec_id",
        "coalesce(linked + weight - 1, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    ).withColumn("audit_recall", F.lit(recall).cast("double"))


def _cluster_vectors(
    graph: DataFrame, distinct_vectors: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Return each distinct vector's ``component`` and its neighbours' total weight (``linked``)."""
    edges = stage(
        _verify_candidate_pairs(
            explode_near_neighbours(graph, descent), distinct_vectors, descent.threshold
        )
    )
    overflow_nodes = graph.filter("overflows").select("node")
    dense_edges = []
    dense_weights = []
    if not overflow_nodes.isEmpty():
        dense_members = _find_dense_components(
            distinct_vectors, edges, overflow_nodes, descent.threshold
        )
        labels = dense_members.select("node", "component")
        dense_weights.append(
            compute_dense_link_weights(dense_members, descent.threshold)
        )
        dense_edges.append(labels.toDF("node", "other"))
        labelled_edges = edges.join(labels, "node", "left").join(
            labels.toDF("other", "its"), "other", "left"
        )
        edges = stage(
            labelled_edges.filter("(component = its) IS NOT TRUE").select(edges.columns)
        )
    edge_weights = edges.selectExpr(
        "stack(2, node, other_weight, other, weight) AS (node, weight)"
    )
    total_weights = (
        union_all([edge_weights, *dense_weights])
        .groupBy("node")
        .agg(F.sum("weight").alias("linked"))
    )
    components = _find_components(distinct_vectors, union_all([edges, *dense_edges]))
    members = distinct_vectors.select("digest", "node", "weight").join(
        components, "node"
    )
    return members.join(total_weights, "node", "left").fillna({"linked": 0})


def _find_dense_components(
    distinct_vectors: DataFrame,
    edges: DataFrame,
    overflow_nodes: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return the overflow nodes and their direct neighbours, labelled by connected ``component``."""
    overflow_edges = edges.join(overflow_nodes, "node").join(
        overflow_nodes.toDF("other"), "other"
    )
    components = _find_components(distinct_vectors, overflow_edges)
    members = _get_component_members(distinct_vectors, components, overflow_nodes)
    bridges = stage(find_dense_bridges(members, threshold))
    if not bridges.isEmpty():
        components = _find_components(
            distinct_vectors, bridges.union(components.filter("node != component"))
        )
        members = _get_component_members(distinct_vectors, components, overflow_nodes)
    return members.filter("dense").select("component", "node", "vector", "weight")


def _get_component_members(
    distinct_vectors: DataFrame, components: DataFrame, overflow_nodes: DataFrame
) -> DataFrame:
    """Join each vector to its ``component``, flagged ``dense`` if it contains an overflow node."""
    dense_ids = (
        components.join(overflow_nodes, "node", "left_semi")
        .select("component")
        .distinct()
    )
    flagged = spread_join(
        components, dense_ids.withColumn("dense", F.lit(True)), "component", "left"
    )
    return stage(distinct_vectors.join(flagged, "node").fillna({"dense": False}))


def _find_components(vectors: DataFrame, edges: DataFrame) -> DataFrame:
    nodes = vectors.select("node")
    pairs = edges.select("node", "other").filter("node != other")
    return stage(connected_components(nodes, pairs).drop("size"))


def _verify_candidate_pairs(
    candidates: DataFrame, distinct_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return distinct pairs whose exact cosine similarity meets ``threshold``, with both weights."""
    pairs = candidates.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    endpoints = distinct_vectors.select("node", "vector", "weight")
    vector_pairs = (
        pairs.distinct()
        .join(endpoints, "node")
        .join(endpoints.toDF("other", "other_vector", "other_weight"), "other")
    )
    schema = "node long, other long, weight long, other_weight long"
    return vector_pairs.mapInArrow(partial(_filter_by_similarity, threshold), schema)


def _filter_by_similarity(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, vectors in group_by_dimension(batches, "vector"):
        meets_threshold = (
            paired_cosine_similarity(vectors, as_matrix(rows["other_vector"]))
            >= threshold
        )
        yield rows.select(["node", "other", "weight", "other_weight"]).filter(
            meets_threshold
        )


def _compute_audit_link_weights(
    distinct_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the ground-truth link weight (``truly_linked``) of each audited node that has links."""
    sides = (
        side.drop("digest", "audited")
        for side in (distinct_vectors.filter("audited"), distinct_vectors)
    )
    partial_weights = compute_query_link_weights(*sides, threshold)
    return stage(
        partial_weights.groupBy("node").agg(F.sum("weight").alias("truly_linked"))
    )
