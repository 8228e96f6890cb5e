"""Build a small, referentially consistent sample of the source for trial migrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.documents.links import get_raw_document_links
from chartferry.operators.columns import map_columns, union_tagged
from chartferry.operators.skew import spread_join
from chartferry.schema.source import MAIN_TABLES, SOURCE_TABLES
from chartferry.scratch import new_folder
from chartferry.sources.export import Export, TableProvider, write_export


def sample_source(
    source: TableProvider, digest_prefix: str = "0"
) -> dict[str, DataFrame]:
    """Return every source table, filtered to a sample of patients and their related rows.

    A patient is sampled if the MD5 of their key starts with ``digest_prefix``, which keeps one in
    sixteen per hex digit. The predicate depends only on the key, so it is deterministic and can
    be applied to a dependent table before the join. Lookup tables are not filtered.
    """
    is_sampled = F.md5(F.col("patient_id").cast("string")).startswith(digest_prefix)
    sample = {name: source[name] for name in SOURCE_TABLES}
    sample["patient"] = source["patient"].filter(is_sampled)

    def filter_to_related(name: str, join_key: str, *related_dfs: DataFrame) -> None:
        related_keys = related_dfs[0].select(join_key)
        for df in related_dfs[1:]:
            related_keys = related_keys.union(df.select(join_key))
        matched = spread_join(
            sample[name], related_keys.distinct(), join_key, "left_semi"
        )
        sample[name] = matched.select(*source[name].columns)

    for name, table in SOURCE_TABLES.items():
        if name != "patient" and "patient_id" in table.columns:
            sample[name] = sample[name].filter(is_sampled)
            filter_to_related(name, "patient_id", sample["patient"])
    filter_to_related("person", "person_id", sample["patient"])
    filter_to_related("person_ins_tie", "person_id", sample["patient"])
    filter_to_related("referrals", "referrals_id", sample["patient_referrals_tie"])
    filter_to_related("address", "address_id", sample["person"], sample["referrals"])
    filter_to_related("notes_image_tie", "notes_id", sample["notes"])
    filter_to_related("digirad_image", "digirad_id", sample["digirad"])
    filter_to_related(
        "attached_file", "attached_file_id", get_raw_document_links(sample)
    )
    return sample


def trial_subset(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write a sample of an export as a new export and return the row ids of its main tables."""
    trial_export = write_export(
        spark, sample_source(Export(spark, export_dir)), new_folder(spark, "trial")
    )
    row_ids = {
        name: map_columns(trial_export[name], row_id=SOURCE_TABLES[name].key)
        for name in MAIN_TABLES
    }
    return union_tagged(row_ids, "table_name")
