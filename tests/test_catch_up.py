"""Tests that reruns and incremental batches scan and shuffle few unaffected rows."""

from collections import ChainMap
from dataclasses import replace
from datetime import datetime
from itertools import product

import pytest

from chartferry.operators.bloom import apply_bloom_filter
from chartferry.operators.columns import ensure_columns
from chartferry.operators.pruning import with_keys
from chartferry.plans import appointments, patient_contacts
from chartferry.plans.patient_contacts import ELECTION_KEYS, LINKS_TABLE
from chartferry.schema.source import SOURCE_TABLES
from chartferry.scratch import stage
from chartferry.settings import DRY_RUN_SETTINGS
from tests.comparison import to_multiset
from tests.scans import rows_scanned, count_shuffled_rows

ROWS, FILES = 20_000, 10
TIMESTAMP_LITERAL = "timestamp_ntz '2023-10-02 00:00:00'"


def capture_staged_dfs(monkeypatch, module) -> list:
    """Capture the DataFrames staged by ``module``, collecting each once to populate its metrics."""
    staged_dfs = []

    def spy_stage(df):
        df.collect()
        staged_dfs.append(df)
        return stage(df)

    monkeypatch.setattr(module, "stage", spy_stage)
    return staged_dfs


@pytest.mark.parametrize(
    "table, lineage, load",
    [
        ("appointments", "src_appointment_id", appointments.load_appointments),
        ("surgeries", "src_surgery_id", appointments.load_surgeries),
    ],
)
def test_rerun_fetches_only_new_appointments_and_their_patients(
    spark, make_run, monkeypatch, table, lineage, load
):
    run = make_run()
    keys_df = spark.range(1, ROWS + 1, 1, FILES)
    appointments_df = keys_df.selectExpr(
        "id AS appointment_id",
        "xxhash64(id) AS patient_id",
        f"{run.settings.surgery_type_id}L AS appointment_type_id",
        f"{TIMESTAMP_LITERAL} AS start_at",
        "sha2(string(id), 256) AS notes",
    )
    source_df = stage(
        ensure_columns(appointments_df, SOURCE_TABLES["appointment"].columns)
    )
    patients_df = spark.range(0, 5 * ROWS, 1, FILES).selectExpr(
        "id", "xxhash64(id) AS src_patient_id"
    )
    run.target.replace("patients", patients_df)
    existing_df = keys_df.filter(f"id <= {ROWS - 10}").selectExpr(
        "id", f"string(id) AS {lineage}"
    )
    run.target.replace(table, existing_df)

    staged_dfs = capture_staged_dfs(monkeypatch, appointments)
    result_df = load(
        replace(run, source=ChainMap({"appointment": source_df}, run.source))
    )
    inserted_df = result_df.filter(f"id > {ROWS - 10}").select(
        "id", lineage, "patient_id"
    )
    assert to_multiset(inserted_df) == to_multiset(
        (ROWS - 10 + n, str(n), n) for n in range(ROWS - 9, ROWS + 1)
    )
    assert result_df.count() == ROWS
    _, fetched_df, mapped_df = staged_dfs
    assert rows_scanned(fetched_df) <= ROWS / FILES + 10
    assert count_shuffled_rows(fetched_df) + count_shuffled_rows(mapped_df) <= 20


@pytest.mark.parametrize("stored, asked", [("bigint", "int"), ("string", "string")])
def test_batch_exceeding_max_listed_shuffles_few_rows(
    spark, like_a_cluster, stored, asked
):
    table_df = stage(
        spark.range(100_000).selectExpr("id", f"{stored}(nullif(id, 100)) AS key")
    )
    keys_df = spark.range(-500, 110_000, 100).selectExpr(
        f"{asked}(nullif(id, 200)) AS key"
    )
    matched_df = with_keys(table_df, "key", keys_df, max_listed=100)
    assert to_multiset(matched_df.collect()) == to_multiset(
        table_df.join(keys_df, "key", "left_semi").select("id", "key")
    )
    assert count_shuffled_rows(matched_df) < 10_000


def test_bloom_filter_keeps_all_matches_when_saturated_and_no_rows_when_empty(spark):
    table_df = spark.range(2_000)
    keys_df = spark.range(0, 2_000, 20)
    for max_words in (1, 8):
        assert keys_df.subtract(
            apply_bloom_filter(table_df, "id", keys_df, 100, max_words)
        ).isEmpty()
    assert apply_bloom_filter(table_df, "id", keys_df.limit(0), 0).isEmpty()


def test_finds_exactly_the_groups_with_primary_flag_changes(spark):
    created_at = datetime(2023, 10, 2)
    states = list(product([0, 1, 2, None], [created_at, datetime(2024, 1, 1), None]))
    groups = [group for size in (1, 2, 3) for group in product(states, repeat=size)]
    links_df = spark.createDataFrame(
        [
            (
                3 * patient_id + link_idx,
                patient_id,
                1,
                3,
                is_primary,
                created_at,
                updated_at,
            )
            for patient_id, group in enumerate(groups)
            for link_idx, (is_primary, updated_at) in enumerate(group)
        ],
        "id long, patient_id long, contact_id long, contact_type_id long, is_primary int, "
        "created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    changed_df = links_df.join(
        patient_contacts.compute_primary_flag_changes(links_df, DRY_RUN_SETTINGS),
        "id",
        "left_semi",
    )
    expected = to_multiset(changed_df.select(*ELECTION_KEYS).distinct())
    assert (
        to_multiset(
            patient_contacts.find_groups_with_flag_changes(links_df, DRY_RUN_SETTINGS)
        )
        == expected
    )


def test_primary_selection_rerun_ranks_only_groups_with_flag_changes(
    spark, make_run, monkeypatch
):
    run = make_run()
    links_df = spark.range(0, ROWS, 1, FILES).selectExpr(
        "id",
        "id DIV 2 AS patient_id",
        "1 AS contact_id",
        "3 AS contact_type_id",
        "int(id % 2 = 0 OR id = 7) AS is_primary",
        f"{TIMESTAMP_LITERAL} AS created_at",
        f"{TIMESTAMP_LITERAL} AS updated_at",
    )
    run.target.replace(LINKS_TABLE, links_df)
    staged_dfs = capture_staged_dfs(monkeypatch, patient_contacts)
    result_df = patient_contacts.elect_primaries(run)
    assert result_df.filter("is_primary != id % 2").count() == ROWS
    assert count_shuffled_rows(staged_dfs[-1]) <= 4
