"""Tests for reading and writing exports and stored tables."""

import pytest

from chartferry.documents.links import get_document_links
from chartferry.plans.trial import sample_source
from chartferry.schema.source import SOURCE_TABLES
from chartferry.schema.target import TARGET_TABLES
from chartferry.scratch import released_afterwards, get_checkpoint_dir, stage
from chartferry.sources import storage
from chartferry.sources.export import Export, SchemaMismatch, write_export
from chartferry.sources.versions import StoredTable
from tests.comparison import to_multiset
from tests.exports import write_rows, write_tables


def test_standalone_table_takes_precedence_over_stacked_table(spark, tmp_path):
    export_dir = write_tables(tmp_path, {"titles": [{"id": 1, "name": "stacked"}]})
    write_rows(
        tmp_path / "titles.parquet", {"id": "bigint", "name": "string"}, [{"id": 2}]
    )
    assert Export(spark, export_dir)["titles"].collect() == [(2, None)]


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, tmp_path):
    export_dir = write_tables(tmp_path, {})
    Export(spark, export_dir).verify(SOURCE_TABLES | TARGET_TABLES)
    write_rows(
        tmp_path / "patient.parquet",
        {"patient_id": "bigint", "person_id": "string"},
        [],
    )
    with pytest.raises(
        SchemaMismatch, match="patient.person_id should be bigint but is string"
    ):
        Export(spark, export_dir).verify(SOURCE_TABLES)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_export, capsys):
    Export(spark, sample_export)["patients"].select("src_patient_id").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(table_name,patients)" in plan
    assert "ReadSchema: struct<table_name:string,src_patient_id:bigint>" in plan


def test_adding_columns_to_stored_table_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.createDataFrame([(1, 70)], "id bigint, SRC_A bigint"))
    required_columns = {"src_a": "bigint", "src_b": "bigint"}
    assert table.ensure_columns(required_columns) == ["src_b"]
    table.append(
        spark.createDataFrame([(2, 71, 5)], "id bigint, src_a bigint, src_b bigint")
    )
    versions_before = table.versions()
    assert table.ensure_columns(required_columns) == []
    assert table.versions() == versions_before
    assert to_multiset(table.read()) == to_multiset([(1, 70, None), (2, 71, 5)])


def test_staged_files_use_checkpoint_dir_and_are_cleaned_up(spark):
    assert get_checkpoint_dir(spark).endswith(spark.conf.get("spark.checkpoint.dir"))
    (retained_file,) = stage(spark.range(1, numPartitions=1)).inputFiles()
    with released_afterwards(spark):
        (temp_file,) = stage(spark.range(1, numPartitions=1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in temp_file
    assert storage.exists(spark, retained_file)
    assert not storage.exists(spark, temp_file)


def test_sample_preserves_all_document_links_of_sampled_patients(
    spark, larger_export, tmp_path
):
    source = Export(spark, larger_export)
    sample = write_export(spark, sample_source(source), str(tmp_path))
    sample.verify(SOURCE_TABLES)
    links = get_document_links(source)
    expected_df = links.join(sample["patient"], "patient_id", "left_semi").select(
        *links.columns
    )
    assert 0 < sample["patient"].count() < source["patient"].count() / 10
    assert to_multiset(get_document_links(sample)) == to_multiset(expected_df)
