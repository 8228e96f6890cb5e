"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from chartferry.llm import nn_descent
from chartferry.llm.dense_links import find_dense_bridges, compute_dense_link_weights
from chartferry.llm.embedding_dedup import embedding_groups
from chartferry.llm.nn_descent import (
    NNDescentConfig,
    descend,
    explode_near_neighbours,
    quantise,
)
from chartferry.llm.queries import embedding_duplicates
from chartferry.llm.vectors import as_matrix, normalise_rows
from tests.comparison import to_multiset
from tests.llm.graphs import find_component_roots


def generate_clusters(seed, cluster_specs, dimensions=24):
    """Generate a Gaussian cluster around a random centre for each ``(size, stddev)`` pair."""
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(size=dimensions) + rng.normal(0, s, (n, dimensions))
        for n, s in cluster_specs
    ]
    return rng.permutation(np.vstack(clusters)).astype(np.float32)


def compute_expected_adjacency(vectors):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def make_embeddings_df(spark, vectors, schema="vec_id long, embedding array<float>"):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), schema).coalesce(2)


def assert_equals_brute_force(spark, vectors):
    adjacency = compute_expected_adjacency(vectors)
    roots = find_component_roots(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum(), root, n == root, 1.0) for n, root in roots.items()
    ]
    assert to_multiset(
        embedding_groups(make_embeddings_df(spark, vectors), attempts=1)
    ) == to_multiset(expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_pairs_and_sparse_and_dense_clusters_match_brute_force(spark):
    cluster_specs = [(250, 0), (200, 0.05), (120, 0.3)]
    vectors = generate_clusters(
        1, cluster_specs + [(9, 0.3)] * 10 + [(2, 0.25)] * 40 + [(1, 0)] * 99
    )
    assert_equals_brute_force(spark, vectors)


def test_merges_dense_clusters_just_above_similarity_threshold(spark):
    # Three tight clusters at cosines of 0.903, a fourth at 0.897, and a sparse chain off the first.
    centres = np.cumsum(np.arccos([1, 0.903, 0.903, 0.897]))
    angles = np.concatenate([np.repeat(centres, 40), -0.2 * np.arange(1, 15)])
    vectors = np.random.default_rng(5).normal(0, 0.0005, (len(angles), 24))
    vectors[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    assert_equals_brute_force(spark, vectors.astype(np.float32))


def test_finds_single_bridge_edges_from_large_clusters(spark):
    # Two tight clusters fall just below the threshold; one member of each is shifted to link them.
    size = 3_000
    n_outliers = 10
    offset = 0.004
    link_angle = np.arccos(0.9) - 0.001
    angles = np.repeat([0, link_angle + 2 * offset, 0], [size, size, n_outliers])
    angles[[0, size]] += offset, -offset
    vectors = np.random.default_rng(8).normal(0, 0.0001, (len(angles), 24))
    vectors[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    # Each outlier also links to exactly one member of the first cluster.
    for n in range(1, n_outliers + 1):
        vectors[[n, -n], n + 1] += np.tan([offset, link_angle + offset])
    vectors = vectors.astype(np.float32)
    adjacency = compute_expected_adjacency(vectors)
    assert adjacency[:size, size:].sum() == 1 + n_outliers
    actual = sorted(
        embedding_groups(make_embeddings_df(spark, vectors), attempts=1).collect()
    )
    assert sum(row.kept for row in actual) == 1
    assert [(row.n_links, row.component_id) for row in actual] == [
        (n, 0) for n in adjacency.sum(axis=1)
    ]


def test_bridges_match_brute_force_with_small_tiles(spark):
    vectors = generate_clusters(9, [(30, 0.35)] * 8)
    adjacency = compute_expected_adjacency(vectors)
    components = (
        (adjacency | np.eye(len(adjacency), dtype=bool)).argmax(axis=1).tolist()
    )
    rows = [(c, n, vectors[n].tolist(), c % 2 == 0) for n, c in enumerate(components)]
    # Add lower-dimensional vectors whose dense component has a zero centroid.
    rows += [(900, 900, [1.0, 0.0], True), (900, 901, [-1.0, 0.0], True)]
    rows += [(903, 903, [-1.0, 0.1], False), (905, 905, [0.0, 1.0], False)]
    schema = "component long, node long, vector array<float>, dense boolean"
    actual = find_dense_bridges(
        spark.createDataFrame(rows, schema).coalesce(2), 0.9, block=16
    )
    component_pairs = {
        frozenset([components[a], components[b]]) for a, b in np.argwhere(adjacency)
    }
    expected = {
        pair
        for pair in component_pairs
        if len(pair) == 2 and any(c % 2 == 0 for c in pair)
    }
    assert expected and set(map(frozenset, actual.collect())) == expected | {
        frozenset([900, 903])
    }


def test_finds_pairs_in_oversized_leaves(spark):
    # The vectors share a direction far from every hyperplane, so most fall into one leaf.
    rng = np.random.default_rng(6)
    n_pairs = 1_500
    dimensions = 128
    depth, n_trees = NNDescentConfig().forest(2 * n_pairs)
    hyperplanes = [
        np.random.default_rng(n).standard_normal((dimensions, depth))
        for n in range(n_trees)
    ]
    mean = np.linalg.pinv(np.hstack(hyperplanes)).sum(axis=0)
    pair_directions = normalise_rows(rng.normal(size=(n_pairs, dimensions))).repeat(
        2, axis=0
    )
    noise = normalise_rows(rng.normal(size=pair_directions.shape))
    vectors = (
        0.8 * mean / np.linalg.norm(mean) + 0.56 * pair_directions + 0.2 * noise
    ).astype(np.float32)
    actual = sorted(
        embedding_groups(make_embeddings_df(spark, vectors), attempts=1).collect()
    )
    degrees = compute_expected_adjacency(vectors).sum(axis=1)
    assert sum(row.n_links for row in actual) == degrees.sum() == 2 * n_pairs
    assert [row.component_id for row in actual] == [
        n - n % 2 for n in range(2 * n_pairs)
    ]


@pytest.mark.parametrize("mean_cosine", [0.5, 0.75])
@pytest.mark.parametrize("is_centred", [True, False])
def test_tile_size_is_bounded_for_anisotropic_vectors(mean_cosine, is_centred):
    rng, size = np.random.default_rng(10), 40_000
    centre = np.sqrt(mean_cosine) * normalise_rows(rng.normal(size=(1, 64)))[0]
    vectors = centre + np.sqrt(1 - mean_cosine) * normalise_rows(
        rng.normal(size=(size, 64))
    )
    codes = nn_descent._quantise_batches(
        [pa.record_batch({"node": range(size), "vector": list(vectors)})]
    )
    centres, (depth, _) = {64: centre} if is_centred else {}, NNDescentConfig().forest(
        size
    )
    (leaves,) = nn_descent._project_to_leaves(depth, range(1), centres, codes)
    leaves = leaves.sort_by("group")
    order, bounds = nn_descent._split_into_tiles(
        leaves["group"].to_numpy(), as_matrix(leaves["code"])
    )
    assert np.diff(bounds).max() <= nn_descent.TILE_SIZE and sorted(order) == list(
        range(size)
    )
    assert (len(leaves["group"].unique()) == 2**depth) == is_centred
    assert (
        NNDescentConfig().forest(10**9, np.sqrt(1 - mean_cosine))[1]
        == NNDescentConfig.max_trees
    )


def test_sample_without_duplicates_has_null_recall(spark, sample_export):
    rows = spark.read.parquet(f"{sample_export}/embeddings.parquet").collect()
    assert not compute_expected_adjacency(
        np.array([row.embedding for row in rows])
    ).any()
    expected = [(row.vec_id, 0, row.vec_id, True, None) for row in rows]
    assert to_multiset(embedding_duplicates(spark, sample_export)) == to_multiset(
        expected
    )


def test_raises_when_recall_stays_low(spark, monkeypatch):
    entries_ddl = "entries array<struct<closeness: float, other: long, fresh: boolean>>"
    empty_graph = spark.createDataFrame(
        [], f"node long, {entries_ddl}, overflows boolean"
    ).limit(0)
    monkeypatch.setattr(
        "chartferry.llm.embedding_dedup.descend", lambda *_: empty_graph
    )
    with pytest.raises(RuntimeError, match="The audit found 0.000"):
        embedding_groups(make_embeddings_df(spark, generate_clusters(7, [(2, 0.1)])))


def test_descent_passes_improve_recall_and_grow_full_neighbour_lists(spark):
    vectors = generate_clusters(2, [(14, 0.2)] * 100 + [(60, 0.1)])
    adjacency = compute_expected_adjacency(vectors)
    codes = quantise(
        make_embeddings_df(spark, vectors, "node long, vector array<float>")
    )

    def run_search(n_passes):
        config = NNDescentConfig(
            seed_misses=0.6, min_passes=n_passes, max_passes=n_passes
        )
        graph = descend(codes, config)
        neighbours = (
            explode_near_neighbours(graph, config).filter("NOT overflows").collect()
        )
        is_low_degree = adjacency.sum(axis=1) < config.max_neighbours
        true_positives = sum(
            is_low_degree[row.node] & adjacency[row.node, row.other]
            for row in neighbours
        )
        return graph, true_positives / adjacency[is_low_degree].sum()

    (_, initial_recall), (graph, refined_recall) = run_search(0), run_search(3)
    assert initial_recall < 0.5 and refined_recall > initial_recall + 0.2
    assert {row.room for row in graph.collect()} == {6, 12, 24}


def test_audit_reports_low_recall_and_retries_improve_it(spark, caplog):
    vectors = generate_clusters(3, [(2, 0.25)] * 600)
    low_recall_config = NNDescentConfig(seed_misses=0.6, min_passes=0, max_passes=0)
    run_search = partial(
        embedding_groups,
        make_embeddings_df(spark, vectors),
        low_recall_config,
        audit_every=1,
    )
    single_attempt_rows = run_search(attempts=1).collect()
    recall = (
        sum(row.n_links for row in single_attempt_rows)
        / compute_expected_adjacency(vectors).sum()
    )
    assert single_attempt_rows[0].audit_recall == pytest.approx(recall) and recall < 0.9
    assert "The audit found" in caplog.text
    assert run_search(attempts=2).first().audit_recall > recall


def test_dense_link_weights_are_exact_with_small_tiles(spark):
    vectors = generate_clusters(4, [(150, 0.22), (5, 0.1)])
    members = make_embeddings_df(
        spark, vectors, "node long, vector array<float>"
    ).selectExpr("*", "7L AS component", "node % 3 + 1 AS weight")
    link_weights = (
        compute_dense_link_weights(members, 0.9, block=16).groupBy("node").sum("weight")
    )
    assert to_multiset(link_weights) == to_multiset(
        enumerate(compute_expected_adjacency(vectors) @ (np.arange(155) % 3 + 1))
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e200, 4e200]),
        (22, [3e-200, 4.1e-200]),
    ]
    rows += [
        (23, [-3.0, -4.0]),
        (24, [3.0, 4.0, 0.0]),
        (25, [3.0, 4.0, 0.0]),
        (None, [3.0, 4.0]),
    ]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    actual = embedding_groups(
        embeddings.selectExpr("*", "1 AS node", "2 AS vector", "3 AS kept")
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 23, None]]
    linked = [(20, 2, 20), (21, 2, 20), (22, 2, 20), (24, 1, 24), (25, 1, 24)]
    assert to_multiset(actual.drop("audit_recall")) == to_multiset(
        singletons + [(*r, r[0] == r[2]) for r in linked]
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(make_embeddings_df(spark, np.empty((0, 4)))).count() == 0
