"""Resolve file paths for documents already in the target, whose manifests may no longer exist."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartferry.documents.kinds import KINDS, LETTER, SCAN
from chartferry.documents.links import get_raw_document_links
from chartferry.functions.files import (
    file_extension,
    patient_file_path,
    repair_extension,
    target_filename,
)
from chartferry.operators.columns import map_columns
from chartferry.operators.skew import spread_join
from chartferry.run import Run
from chartferry.scratch import stage
from chartferry.sources.export import union_tables

_FILE_ID_COLUMN = "src_attached_file_id"


def resolve_document_paths(run: Run) -> DataFrame:
    """Return ``target_file`` and ``target_path`` for each row of the letters and scans tables.

    Extension repair depends on which source table linked the file, which target rows do not record.
    It is looked up in the source links by file, patient and date, falling back to the file alone.
    Rows that share a lookup key are matched to links in the order used to assign manifest ids.
    """
    columns = ("id", "patient_id", "description", "document_date", _FILE_ID_COLUMN)
    documents = union_tables(run.target, [kind.table for kind in KINDS], *columns)
    links = stage(
        get_raw_document_links(run.source).withColumnRenamed(
            "attached_file_id", _FILE_ID_COLUMN
        )
    )
    source_tables = F.sort_array(F.collect_set("source_table"))
    by_file = links.groupBy(_FILE_ID_COLUMN).agg(source_tables.alias("any_ways"))
    by_link = links.groupBy(_link_struct("patient_id")).agg(
        source_tables.alias("own_ways")
    )
    owners = map_columns(run.target["patients"], "src_patient_id", patient_id="id")
    with_owner = spread_join(documents, owners, "patient_id", "left").select(
        "*", _link_struct("src_patient_id")
    )
    joined = spread_join(
        stage(spread_join(with_owner, by_file, _FILE_ID_COLUMN, "left")),
        by_link,
        "tie",
        "left",
    )

    is_scan = F.col("target_table") == SCAN.table
    settings = run.settings
    raw_extension = file_extension(F.col("description"))
    candidate_exts = F.transform(
        F.coalesce("own_ways", "any_ways", F.lit([""])),
        lambda source_table: repair_extension(
            raw_extension, source_table, settings.trusted_extensions
        ),
    )
    matching_exts = F.filter(
        candidate_exts, lambda ext: ext.isin(list(settings.scan_extensions)) == is_scan
    )
    link_window = Window.partitionBy(
        "target_table", "patient_id", "tie", F.nvl(_FILE_ID_COLUMN, "id")
    )
    ext_index = (F.col("turn") - 1) % F.greatest(F.size(matching_exts), F.lit(1))
    filename = target_filename(
        F.col("id"), F.coalesce(F.get(matching_exts, ext_index), candidate_exts[0])
    )
    patient_id = F.col("patient_id")
    scan_path, letter_path = (
        patient_file_path(patient_id, kind.folder, filename) for kind in (SCAN, LETTER)
    )
    return map_columns(
        joined.withColumn("turn", F.row_number().over(link_window.orderBy("id"))),
        "target_table",
        "id",
        target_file=filename,
        target_path=F.when(is_scan, scan_path).otherwise(letter_path),
    )


def _link_struct(patient_column: str) -> Column:
    return F.struct(
        _FILE_ID_COLUMN, F.col(patient_column).alias("patient"), "document_date"
    ).alias("tie")
