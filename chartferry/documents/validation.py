"""Validate a manually edited manifest before it is loaded or copied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.documents.kinds import DocumentKind
from chartferry.documents.manifests import get_manifest_store, with_stale_flag
from chartferry.functions.dates import parse_date
from chartferry.functions.files import target_filename
from chartferry.operators.skew import spread_join
from chartferry.run import Run
from chartferry.scratch import stage
from chartferry.sources.manifest import (
    MANIFEST,
    OWNER_COLUMN,
    build_csv_writer,
    read_csv_header,
    read_manifest_text,
)
from chartferry.sources.versions import write_version

OK = "ok"


def as_integer(name: str) -> Column:
    """Parse a string column as an integer, returning null for invalid values."""
    return F.when(F.col(name).rlike(r"\A[+-]?[0-9]+\z"), F.col(name).try_cast("bigint"))


def validate_records(records: DataFrame) -> DataFrame:
    """Add a ``verdict`` to string-typed manifest records: the first failed check, or ``ok``."""
    keyed = records.withColumn("_id", as_integer("id"))
    duplicate_ids = keyed.groupBy("_id").count().filter(F.col("count") > 1)
    document_date = F.col("document_date")
    file_id_column = "attached_file_id"
    is_valid_filename = F.col("target_file") == target_filename(
        F.col("_id"), F.col("file_extension")
    )
    verdict = (
        F.when(as_integer("tgt_patient_id").isNull(), "bad_patient")
        .when(
            document_date.isNotNull() & parse_date(document_date).isNull(), "bad_date"
        )
        .when(~F.coalesce(is_valid_filename, F.lit(False)), "bad_target")
        .when(F.col("count").isNotNull(), "duplicate_id")
        .when(
            F.isnotnull(file_id_column) & as_integer(file_id_column).isNull(),
            "bad_file",
        )
        .otherwise(OK)
    )
    with_counts = spread_join(keyed, duplicate_ids, "_id", "left")
    return with_counts.select(*records.columns, verdict.alias("verdict"))


def import_edited_manifest(
    run: Run, kind: DocumentKind, path: str, complete: bool = False
) -> DataFrame:
    """Validate and import the edited CSV at ``path``, returning all its records with verdicts.

    Valid records are cast to the manifest schema and upserted by id into the run's manifest.
    Invalid records are removed from it and written verbatim to a CSV in the run's ``quarantine``
    reports, which can be corrected and re-imported. Records absent from ``path`` are left
    unchanged, unless ``complete`` marks the file as a full replacement.
    """
    validated = stage(validate_records(_records(run, path).drop("verdict")))
    is_valid = F.col("verdict") == OK
    incoming_ids = validated.select(as_integer("id").alias("id"))
    store = get_manifest_store(run)
    quarantine = run.target.report(f"quarantine/{kind.name}_manifest")

    rejected = validated.filter(~is_valid)
    if quarantine.versions() and not complete:
        quarantined = _records(run, quarantine.versions()[-1].path).withColumn(
            "_id", as_integer("id")
        )
        still_quarantined = quarantined.join(
            incoming_ids.toDF("_id"), "_id", "left_anti"
        ).drop("_id")
        rejected = rejected.unionByName(still_quarantined.exceptAll(rejected))
    cast_exprs = (
        f"try_cast({name} AS {ddl}) AS {name}" for name, ddl in MANIFEST.columns.items()
    )
    accepted = validated.filter(is_valid).selectExpr(*cast_exprs)
    if store.path(kind.name):
        current = store.read_with_owners(kind.name)
        # Preserve a record's owner unless staff have reassigned it to another patient.
        current_owners = current.selectExpr(
            "id", "tgt_patient_id", OWNER_COLUMN, "by_hand IS TRUE AS by_hand"
        )
        accepted = accepted.join(
            current_owners, ["id", "tgt_patient_id"], "left"
        ).fillna({"by_hand": True})
        if not complete:
            accepted = accepted.unionByName(
                current.join(incoming_ids, "id", "left_anti")
            )
    store.write(kind.name, stage(with_stale_flag(run, accepted)))
    write_version(run.spark, build_csv_writer(rejected), quarantine.folder)
    return validated


def _records(run: Run, path: str) -> DataFrame:
    """Read a manifest or quarantine CSV, including the ``verdict`` column if present."""
    extra_columns = [
        name for name in read_csv_header(run.spark, path) if name == "verdict"
    ]
    return read_manifest_text(run.spark, path, *extra_columns)
