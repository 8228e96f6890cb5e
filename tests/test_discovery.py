"""Tests for search, profiling, and key and mapping inference on an unknown database."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from chartferry.discovery.estimates import (
    approx_column_cardinality,
    find_frequent_values,
)
from chartferry.discovery.mapping import suggest_column_mapping
from chartferry.discovery.profiles import infer_foreign_keys
from chartferry.discovery.search import Search, search_tables
from chartferry.expected import load_expected_sql
from chartferry.sources.export import Export
from tests.comparison import to_multiset, connect
from tests.exports import write_tables
from tests.scans import measure_shuffle


def search(spark, tables, criteria):
    return to_multiset(
        search_tables(spark, tables, tables.__getitem__, criteria).matches
    )


def test_values_match_exactly_and_patterns_match_substrings(spark):
    tables = {"t": spark.createDataFrame([(170, "17")], "`a.b` int, text string")}
    assert search(spark, tables, Search.values(17)) == to_multiset([])
    assert search(spark, tables, Search.patterns("17", "1_0", "7%1")) == to_multiset(
        [("17", "t", "a.b", 1), ("1_0", "t", "a.b", 1)]
    )


def test_text_terms_match_literally(spark):
    rows = [("O'Neil \\ {50%}",), ("500",), (None,)]
    tables = {
        "t": spark.createDataFrame(rows, "text string"),
        "numbers": spark.range(3),
    }
    matches = search(spark, tables, Search.texts("o'neil \\ {", "50%"))
    assert matches == to_multiset(
        [("o'neil \\ {", "t", "text", 1), ("50%", "t", "text", 1)]
    )


def test_unreadable_tables_and_columns_are_reported_and_skipped(spark, tmp_path):
    export = Export(
        spark, write_tables(tmp_path, {"patient": [{"patient_id": 7, "person_id": 7}]})
    )
    # Deliberately corrupt one column of one file, and the whole of another.
    path = tmp_path / "patient.parquet"
    column_chunk = pq.read_metadata(path).row_group(0).column(1)
    with open(path, "r+b") as file:
        file.seek(column_chunk.dictionary_page_offset)
        file.write(b"\xff" * column_chunk.total_compressed_size)
    (tmp_path / "address.parquet").write_bytes(b"not a table")

    table_names = ["patient", "person", "address", "absent"]
    result = search_tables(spark, table_names, export.stored, Search.values(7))
    assert result.matches.collect() == [("7", "patient", "patient_id", 1)]
    skipped = {(entry.table, entry.column) for entry in result.skipped}
    assert skipped == {("patient", "person_id"), ("address", None), ("absent", None)}
    errors_df = (
        result.report().filter("error IS NOT NULL").select("table_name", "column_name")
    )
    assert set(map(tuple, errors_df.collect())) == skipped
    with pytest.raises(OSError, match="Nothing could be searched"):
        search_tables(spark, ["absent"], export.stored, Search.values(7))


def test_search_propagates_errors_unrelated_to_input(spark):
    # Simulate an executor failure while scanning one of the two columns.
    failing_df = spark.range(3).selectExpr(
        "id", "if(id < 0, id, raise_error('task lost')) AS other"
    )
    with pytest.raises(PySparkException, match="task lost"):
        search(spark, {"t": failing_df}, Search.values(1))


def test_infers_foreign_keys_with_more_than_64_columns(spark):
    noise_columns = [f"id + {1000 * n} AS c{n}" for n in range(1, 70)]
    facts_df = spark.range(10).selectExpr(
        "id", *noise_columns, "id + 11 AS nearly", "id + 12 AS hardly"
    )
    foreign_keys_df = infer_foreign_keys(
        {"keys": spark.range(20), "facts": facts_df}, {"keys": "id"}
    )
    assert foreign_keys_df.collect() == [("facts", "nearly", "keys", 10, 9, 0.9, 0.45)]


@pytest.mark.parametrize("export", ["larger_export", "awkward_export"])
def test_distinct_estimates_are_within_five_percent(spark, request, export):
    export_dir = request.getfixturevalue(export)
    with connect(export_dir) as connection:
        exact_profiles = {
            row[:2]: row
            for row in connection.sql(load_expected_sql("profile_columns")).fetchall()
        }
    estimates = approx_column_cardinality(spark, export_dir).collect()
    assert len(estimates) == len(exact_profiles)
    for table, column, non_null_count, estimate in estimates:
        row_count, null_count, distinct_count = exact_profiles[table, column][2:5]
        assert non_null_count == row_count - null_count
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_finds_value_at_frequency_threshold_when_spread_across_partitions(spark):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 100 = 0, -1, id) AS spread", "if(id < 10, '', NULL) AS sparse"
    )
    frequent_df = find_frequent_values(df, ["spread", "sparse"])
    assert to_multiset(frequent_df) == to_multiset(
        [("spread", "-1", 200), ("sparse", "", 10)]
    )


def test_infers_known_mapping_from_migrated_rows(spark, sample_export):
    top_suggestions = (
        suggest_column_mapping(spark, sample_export).filter("rank = 1").collect()
    )
    actual = {
        f"{r.target_table}.{r.target_column}": (r.source_column, r.transformation)
        for r in top_suggestions
    }
    expected = {
        "patients.surname": ("last_name", "copy"),
        "patients.mobile": ("phone3", "copy"),
        "patients.first_name": ("first_name", "joined to next column by a space"),
        "appointments.appointment_date": ("start_at", "date part"),
        "appointments.end_time": ("end_at", "time of day"),
        "appointments.patient_id": ("patient_id as patients id", "copy"),
        "contact_types.name": ("a_description", "upper case, trimmed"),
        "procedures.rate": ("unit_fee", "copy"),
        "procedures.appointment_description_id": (None, None),
    }
    assert {column: actual[column] for column in expected} == expected


def test_duplicate_patient_from_second_insurance_counts_as_agreement(spark, tmp_path):
    tables = {
        "person": [{"person_id": 1}],
        "patient": [{"patient_id": 70, "person_id": 1}],
        "person_ins_tie": [
            {"person_id": 1, "insurance_id": n} for n in (500, 600, 600)
        ],
        "patients": [
            {"id": n, "src_patient_id": 70, "primary_insurance_company_id": n}
            for n in (500, 600)
        ],
    }
    suggestions_df = suggest_column_mapping(spark, write_tables(tmp_path, tables))
    actual_df = suggestions_df.select(
        "target_column", "source_column", "compared_rows", "agreement"
    )
    assert actual_df.collect() == [
        ("primary_insurance_company_id", "insurance_id", 2, 1.0)
    ]


def test_source_rows_are_not_expanded_before_shuffle(spark, tmp_path, like_a_cluster):
    source_rows = [
        {"appointment_id": n, "patient_id": n, "notes": f"note {n}"}
        for n in range(5_000)
    ]
    target_rows = [
        {"id": n, "src_appointment_id": str(n), "appointment_notes": f"note {n}"}
        for n in range(50)
    ]
    export = write_tables(
        tmp_path, {"appointment": source_rows, "appointments": target_rows}
    )
    actual = []
    suggestions_df = suggest_column_mapping(spark, export)
    shuffle_metrics = measure_shuffle(
        spark, lambda: actual.extend(suggestions_df.collect())
    )
    assert [(row.source_column, row.matching_rows) for row in actual] == [("notes", 50)]
    assert 0 < shuffle_metrics.size_bytes < 80 * len(source_rows)
