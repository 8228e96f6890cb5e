"""Tests comparing clustering and similarity joins with brute force. All names are synthetic."""

import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chartferry.documents.links import get_document_links
from chartferry.matching.clusters import (
    cluster_duplicate_persons,
    group_migration_units,
)
from chartferry.matching.names import find_duplicate_referrers
from chartferry.operators.components import connected_components, build_star_edges
from chartferry.operators.similarity import find_edit_candidates, find_similar_texts
from chartferry.sources.export import Export
from tests.comparison import to_multiset

EXPORTS = ["larger_export", "awkward_export"]


def brute_force_groups(nodes, memberships):
    """Return each node with its component's lowest node and size. Skip keys containing None."""
    components = {node: {node} for node in nodes}
    nodes_by_key = defaultdict(list)
    for node, key in memberships:
        if node in components and None not in key:
            nodes_by_key[key].append(node)
    for members in nodes_by_key.values():
        merged = set().union(*(components[node] for node in members))
        components.update(dict.fromkeys(merged, merged))
    return to_multiset(
        (node, min(members), len(members)) for node, members in components.items()
    )


def generate_misspellings(rng, count, alphabet="abcé "):
    """Generate strings of varying length, in clusters with small edit distances."""
    texts = set()
    while len(texts) < count:
        text = "".join(rng.choices(alphabet, k=rng.choice([3, 4, 7, 12, 25])))
        for _ in range(5):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
            texts.add(text)
    return sorted(texts)


@pytest.mark.usefixtures("like_a_cluster")
def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = [(n, n + 1) for n in range(-500, 2500)]
    star = [(2**40, 5000 + n) for n in range(1500)]
    nodes = sorted({9999, *(node for edge in chain + star for node in edge)})
    edges = spark.createDataFrame(chain + star, "a bigint, b bigint").repartition(
        4, "a", "b"
    )
    components = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node bigint"), edges
    )
    assert to_multiset(components.select("component", "size")) == {
        (-500, 3001): 3001,
        (5000, 1501): 1501,
        (9999, 1): 1,
    }


def test_star_edge_count_is_linear_in_group_size(spark):
    attributes = spark.range(1000).selectExpr(
        "id AS node", "if(id < 900, 'same', NULL) AS value"
    )
    assert build_star_edges(attributes).count() == 899


@pytest.mark.parametrize("export", EXPORTS)
def test_person_clusters_match_brute_force(spark, request, export):
    def normalize(text):
        return (text or "").lower().strip(" \t") or None

    export_dir = request.getfixturevalue(export)
    persons = Export(spark, export_dir)["person"].collect()
    memberships = []
    for p in persons:
        birth_date = None if str(p.birthday) == "1900-01-01" else p.birthday
        digits = re.sub("[^0-9]", "", p.phone3 or "")
        match_keys = [
            ("name", normalize(p.first_name), normalize(p.last_name)),
            ("email", normalize(p.email) if "@" in (p.email or "") else None),
            ("mobile", digits if len(digits) >= 7 and int(digits) else None),
        ]
        memberships += [(p.person_id, (birth_date, *key)) for key in match_keys]
    expected = brute_force_groups([p.person_id for p in persons], memberships)
    assert max(size for _, _, size in expected) > 2
    assert to_multiset(cluster_duplicate_persons(spark, export_dir)) == expected


@pytest.mark.parametrize("export", EXPORTS)
def test_migration_units_match_brute_force(spark, request, export):
    source = Export(spark, request.getfixturevalue(export))
    person_by_patient = dict(
        source["patient"].select("patient_id", "person_id").collect()
    )
    address_by_person = dict(
        source["person"].select("person_id", "address_id").collect()
    )
    memberships = [
        *(
            (patient, ("person", person))
            for patient, person in person_by_patient.items()
        ),
        *(
            (patient, ("home", address_by_person.get(person)))
            for patient, person in person_by_patient.items()
        ),
        *(
            (row.patient_id, ("file", row.hash or None))
            for row in get_document_links(source).collect()
        ),
    ]
    assert to_multiset(
        group_migration_units(spark, source.folder)
    ) == brute_force_groups(person_by_patient, memberships)


def test_edit_candidates_are_selective_and_include_all_pairs_within_two_edits(spark):
    texts = generate_misspellings(random.Random(1), 500)
    left_df = spark.createDataFrame(
        [(1, text, text) for text in texts], "block int, text string, a string"
    )
    right_df = left_df.withColumnRenamed("a", "b")
    candidates = set(
        find_edit_candidates(left_df, right_df, "block").select("a", "b").collect()
    )
    all_pairs = left_df.join(right_df, "block").select("a", "b")
    true_matches = set(all_pairs.filter(F.levenshtein("a", "b") <= 2).collect())
    assert len(true_matches) > 3 * len(texts)
    assert true_matches <= candidates
    assert len(candidates) < len(texts) ** 2 / 8


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1)])
def test_trigram_join_matches_brute_force(spark, threshold):
    texts = [t for t in generate_misspellings(random.Random(2), 400) if len(t) >= 3] + [
        "zzz",
        "zzzz",
        "a\n😀b",
    ]
    rows = list(
        enumerate(
            (block, text) for text in texts for block in (1, 2)[: 1 + len(text) % 2]
        )
    )
    trigrams = {text: {text[i : i + 3] for i in range(len(text) - 2)} for text in texts}
    expected = []
    for (key, (block, a)), (other_key, (other_block, b)) in combinations(rows, 2):
        similarity = Fraction(
            len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b])
        )
        if block == other_block and similarity >= threshold:
            expected.append((key, other_key, float(similarity)))
    df = spark.createDataFrame(
        [(key, *row) for key, row in rows], "id int, block int, text string"
    )
    assert expected
    assert to_multiset(find_similar_texts(df, threshold)) == to_multiset(expected)


def test_pairs_for_skewed_name_are_balanced_across_partitions(make_run):
    shared_fields = {"first_name": "Ann", "last_name": "Lee", "address_id": 1}
    run = make_run(
        referrals=[{"referrals_id": n} | shared_fields for n in range(3_000)],
        address=[{"address_id": 1, "citystatezip_id": 1}],
    )
    pairs = find_duplicate_referrers(run.source)
    partition_sizes = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == pairs.distinct().count() == 4_498_500
    assert len(partition_sizes) >= min(run.spark.sparkContext.defaultParallelism, 8)
    assert max(partition_sizes) < 2 * sum(partition_sizes) / min(
        len(partition_sizes), 8
    )
