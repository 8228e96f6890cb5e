"""Tests for model holdout accuracy and inference with saved models."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartferry.learning import classifier, missing_values, patient_matching
from chartferry.run import open_dry_run
from chartferry.scratch import stage
from tests.comparison import to_multiset
from tests.scans import measure_shuffle


@pytest.fixture
def run(spark, larger_export):
    return open_dry_run(spark, larger_export)


def compute_holdout_accuracy(df, condition):
    """Return the fraction of holdout rows that satisfy ``condition``."""
    return (
        df.filter("split = 'test'")
        .selectExpr(f"count_if({condition}) / count(*)")
        .first()[0]
    )


def make_duplicate_patients(make_run, namesakes):
    """Build a run with synthetic twin siblings as the first and last source patients.

    The target contains a misspelt duplicate of the second twin.
    """
    names = ["Robert", *(f"Other{n * 7919}" for n in range(namesakes)), "Susanna"]
    dob, mobile = date(1990, 5, 6), "555-0100-22"
    shared_fields = {"last_name": "Lee", "birthday": dob, "phone3": mobile}
    target_fields = {
        "first_name": "Susana",
        "surname": "Lee",
        "dob": dob,
        "mobile": mobile,
    }
    return make_run(
        person=[
            {"person_id": n, "first_name": name} | shared_fields
            for n, name in enumerate(names)
        ],
        patient=[{"patient_id": n, "person_id": n} for n in range(len(names))],
        patients=[{"id": 1} | target_fields],
    )


def read_quality_report(run, name):
    return run.target.report(f"{name}_quality").read().first()


def test_sex_prediction_holdout_accuracy(run):
    scored_df = missing_values.suggest_sexes(run).join(
        run.source["person"], "person_id"
    )
    accuracy = compute_holdout_accuracy(scored_df, "predicted_sex = pop_sex")
    assert accuracy >= 0.85
    assert read_quality_report(run, "person_sexes").accuracy == pytest.approx(accuracy)
    expected_df = run.source["person"].filter(
        "person_id % 5 = 0 OR NOT coalesce(pop_sex IN (1, 2), false)"
    )
    is_consistent = (
        "probability_1 BETWEEN 0 AND 1 AND (predicted_sex = 1) = (probability_1 >= 0.5)"
    )
    assert (
        scored_df.filter(is_consistent).count()
        == scored_df.count()
        == expected_df.count()
    )


def test_appointment_type_holdout_accuracy_and_saved_model_inference(run):
    appointments_df = run.source["appointment"]
    predictions_df = missing_values.suggest_appointment_types(run)
    scored_df = predictions_df.join(appointments_df, "appointment_id")
    is_correct = "predicted_type_id = appointment_type_id"
    assert compute_holdout_accuracy(scored_df, is_correct) >= 0.35
    assert (
        compute_holdout_accuracy(
            scored_df.filter("appointment_type_id = 193"), is_correct
        )
        >= 0.6
    )
    rescored_df = missing_values.score_appointment_types(
        run, appointments_df.join(predictions_df, "appointment_id", "semi")
    )
    assert to_multiset(rescored_df) == to_multiset(predictions_df.drop("split"))


def test_file_route_holdout_accuracy(run):
    scored_df = missing_values.suggest_file_routes(run).join(
        run.source["attached_file"], "attached_file_id"
    )
    is_letter = "lower(file_name) RLIKE '[.](doc|docx|rtf|txt)$'"
    assert (
        compute_holdout_accuracy(
            scored_df, f"predicted_route = if({is_letter}, 'letter', 'scan')"
        )
        >= 0.92
    )
    assert read_quality_report(run, "file_routes").test_rows >= 150


def test_patient_matching_holdout_recall_and_saved_model_inference(run, make_run):
    patients = run.target["patients"]
    matches = patient_matching.learn_matching(run)
    recall = compute_holdout_accuracy(
        matches.join(patients, "id"), "predicted_patient_id = src_patient_id"
    )
    assert recall >= 0.9
    metrics = read_quality_report(run, "patient_matches")
    assert metrics.precision >= metrics.recall == pytest.approx(recall)

    native_df = matches.filter("split = 'native'").drop("split")
    # About half of the sample's native patients are re-entered duplicates of source patients.
    assert 0.35 < native_df.agg(F.count("score") / F.count("*")).first()[0] < 0.65
    for block_limit in (2, 10**9):
        unlinked_df = patients.filter("src_patient_id IS NULL")
        assert to_multiset(
            patient_matching.match_patients(run, unlinked_df, block_limit)
        ) == to_multiset(native_df)

    twins_run = make_duplicate_patients(make_run, namesakes=0)
    scoring_run = replace(run, source=twins_run.source)
    (susana,) = patient_matching.match_patients(
        scoring_run, twins_run.target["patients"]
    ).collect()
    assert susana.predicted_patient_id == 1


def test_every_row_gets_a_result_with_little_or_no_training_data(make_run):
    run = make_run(
        person=[{"person_id": 1, "pop_sex": 2}, {"person_id": 2}],
        appointment=[{"appointment_id": 1}],
        patients=[{"id": 1}],
    )
    assert missing_values.suggest_sexes(run).collect() == [(2, "unknown", 2, 0.0)]
    assert missing_values.suggest_appointment_types(run).collect() == [
        (1, "unknown", None, 0.0)
    ]
    assert patient_matching.learn_matching(run).collect() == [(1, "native", None, None)]


def test_classifier_learns_single_occurrence_tokens_in_large_vocabulary(spark):
    common_df = spark.range(40_000).selectExpr(
        "string(id % 2) AS label", "array(string(id div 4)) AS tokens"
    )
    rare_df = spark.sql(
        "VALUES ('0', array('zero')), ('1', array('one')) AS t(label, tokens)"
    )
    predictions = classifier.predict(
        classifier.train(common_df.union(rare_df)), rare_df
    ).collect()
    assert [row.predicted for row in predictions if row.confidence > 0.9] == ["0", "1"]


@pytest.mark.parametrize("namesakes", [0, 300])
def test_misspelt_record_pairs_with_both_twins_regardless_of_block_size(
    make_run, namesakes
):
    run = make_duplicate_patients(make_run, namesakes)
    target_df = run.target["patients"].select(
        "id", patient_matching.target_details().alias("ours")
    )
    pairs = patient_matching.generate_candidate_pairs(
        target_df, patient_matching.source_details(run.source)
    )
    assert {row.patient_id for row in pairs.collect()} == {0, namesakes + 1}


def test_best_score_in_large_block_matches_exhaustive_scoring(make_run):
    # Synthetic people sharing a surname. Many nearly match on mobile or email, only the last on both.
    people = [{"phone3": "555-0100-23", "email": "other@example.org"}] * 3
    people += [{"phone3": "777-9876-54", "email": "anne@example.com"}] * 3
    people += [people[0] | {"birthday": None}, people[0] | {"last_name": "LEE"}]
    people += [
        people[0] | {"first_name": name} for name in ("Zoe", "Beatrix", "Annmarie")
    ]
    people += [people[0] | {"email": "anne@example.com"}]
    name = {"first_name": "Ann Marie", "last_name": "Lee"}
    target_fields = {
        "dob": date(1990, 5, 6),
        "mobile": "555-0100-22",
        "emails": "ann@example.com",
    }
    run = make_run(
        person=[
            name | {"person_id": n, "birthday": date(1941 + n, 11, 23)} | overrides
            for n, overrides in enumerate(people)
        ],
        patient=[{"patient_id": n, "person_id": n} for n in range(len(people))],
        patients=[
            {"id": 1, "first_name": "Ann Marie", "surname": "LEE"} | target_fields,
            {
                "id": 2,
                "first_name": "Ann Marie",
                "surname": "Lee",
                "mobile": "555-0100-23",
            },
            {
                "id": 3,
                "first_name": "Beat Rix",
                "surname": "Lee",
                "mobile": "555-0100-23",
            },
        ],
    )
    target_df = run.target["patients"].select(
        "id", patient_matching.target_details().alias("ours")
    )
    target_df, source_df = stage(target_df), stage(
        patient_matching.source_details(run.source)
    )

    # Random models, each constrained so that a mismatch scores below an exact or fuzzy match.
    weights = np.random.default_rng(1).normal(size=(23, 200))
    weights[:5] = np.abs(weights[:5])
    weights[7::3] = np.minimum(weights[5::3], weights[6::3]) - np.abs(weights[7::3])

    def get_best_scores(block_limit):
        pairs = patient_matching.generate_candidate_pairs(
            target_df, source_df, block_limit
        ).collect()
        features = (
            [pair.evidence[1:] for pair in pairs if pair.id == key] for key in (1, 2, 3)
        )
        return np.array([(matrix @ weights).max(axis=0) for matrix in features])

    assert get_best_scores(block_limit=2) == pytest.approx(
        get_best_scores(block_limit=len(people))
    )


def make_matching_inputs(spark, target_rows, source_rows):
    """Build target and source DataFrames from synthetic values for the five matching fields."""
    schema = "id bigint, first_name string, surname string, dob date, mobile string, emails string"

    def stage_details(people, *column_names):
        df = spark.createDataFrame(
            [(n, *person) for n, person in enumerate(people)], schema
        )
        return stage(
            df.select("id", patient_matching.target_details()).toDF(*column_names)
        )

    return stage_details(target_rows, "id", "ours"), stage_details(
        source_rows, "patient_id", "theirs"
    )


def test_sub_blocks_of_small_blocks_are_not_shuffled(spark):
    people = [
        (
            f"a{n}",
            f"b{n}",
            date.fromordinal(720_000 + n),
            f"555{n:05}",
            f"{n}@example.org",
        )
        for n in range(500)
    ]
    target_df, source_df = make_matching_inputs(spark, people, people)
    pairs = []
    shuffle_metrics = measure_shuffle(
        spark,
        lambda: pairs.extend(
            patient_matching.generate_candidate_pairs(target_df, source_df).collect()
        ),
    )
    assert sorted((pair.id, pair.patient_id) for pair in pairs) == [
        (n, n) for n in range(500)
    ]
    assert 0 < shuffle_metrics.rows < 30 * len(people)


def test_block_size_feature_counts_source_patients_sharing_matched_fields(spark):
    choices = (
        ["ann", "ann marie", "anne", "zoe", "beatrix", None],
        ["lee", "leo", "smith", None],
        [date(1990, 5, 6), date(1990, 5, 7), date(1941, 11, 23), None],
        [*(f"555010{n}" for n in range(9)), None, None],
        ["a@example.org", None, None],
    )
    randint = np.random.default_rng(2).integers
    people = [
        tuple(values[randint(len(values))] for values in choices) for _ in range(80)
    ]
    targets = people[:40]
    sources = people[20:] + people[20:25]
    pairs = patient_matching.generate_candidate_pairs(
        *make_matching_inputs(spark, targets, sources), 4
    ).collect()

    def match_fields(left, right):
        left_keys, right_keys = (
            (row[0] and row[0].split()[0], *row, row) for row in (left, right)
        )
        return {
            n for n, value in enumerate(left_keys) if value and value == right_keys[n]
        }

    exact_matches = {
        (n, sources.index(row)) for n, row in enumerate(targets) if row in sources
    }
    assert exact_matches < {(pair.id, pair.patient_id) for pair in pairs}
    for pair in pairs:
        matched_fields = match_fields(targets[pair.id], sources[pair.patient_id])
        block_size = sum(
            matched_fields <= match_fields(targets[pair.id], row) for row in sources
        )
        assert pair.evidence[0] == pytest.approx(np.log(max(block_size, 2)))
