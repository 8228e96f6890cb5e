"""Infer a source-to-target column mapping from rows that have already been migrated."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartferry.documents.links import get_document_links
from chartferry.functions.dates import anchor_time, date_of
from chartferry.functions.lineage import source_key
from chartferry.functions.text import clean_title, join_label, name_key, strict_names
from chartferry.operators.columns import map_columns, quoted, union_all
from chartferry.operators.joins import build_crosswalk, remap_unique
from chartferry.operators.skew import expand_children, spread_join
from chartferry.plans.addresses import with_address
from chartferry.plans.patients import with_person
from chartferry.schema.target import TARGET_TABLES
from chartferry.scratch import stage
from chartferry.sources.export import Export, TableProvider

# Filters out coincidental matches, which are common for small codes and ids.
MIN_AGREEMENT = 0.25

# Maps each source foreign key to the target table whose lineage column resolves it.
FOREIGN_KEY_TARGETS = {
    "patient_id": "patients",
    "referrals_id": "contacts",
    "referral_type_id": "contact_types",
    "appointment_type_id": "appointment_descriptions",
}


def get_sources_by_target(source: TableProvider) -> dict[str, tuple[str, DataFrame]]:
    """Map each target table to its source table's name and DataFrame, with the key column first.

    Rows are enriched with the records they reference, such as a person and an address. There is
    one row per insurance for patients, and one row per link for files.
    """

    def get_source_with_address(name: str) -> tuple[str, DataFrame]:
        return name, with_address(source[name], source)

    patients = expand_children(
        with_person(source), source["person_ins_tie"].distinct(), "person_id"
    )
    document_links = stage(get_document_links(source))
    direct_sources = {
        "insurance_plans": "ins_plan_type",
        "contact_types": "referral_type",
        "appointment_descriptions": "appointment_type",
        "procedures": "fee",
        "contacts": "referrals",
        "patient_contact_details": "patient_referrals_tie",
        "appointments": "appointment",
        "surgeries": "appointment",
    }
    return {
        **{table: (name, source[name]) for table, name in direct_sources.items()},
        "insurance_companies": get_source_with_address("insurance"),
        "hospitals": get_source_with_address("office"),
        "patients": (
            "patient",
            patients.selectExpr("patient_id", "* EXCEPT (patient_id)"),
        ),
        "letters": ("attached_file", document_links),
        "scan_documents": ("attached_file", document_links),
    }


def build_candidate_transformations(
    text: Column, next_text: Column, timestamp: Column
) -> dict[str, Column]:
    """Return the candidate transformations of a source value, simplest first.

    ``next_text`` is the next column's value. ``timestamp`` is the source value if it has that type.
    """
    return {
        "copy": text,
        "trim": F.trim(text),
        "lower case": F.lower(text),
        "upper case, trimmed": name_key(text),
        "title without dots": clean_title(text),
        "date part": date_of(timestamp).cast("string"),
        "time of day": anchor_time(timestamp).cast("string"),
        "joined to next column by a space": strict_names(
            text, next_text, next_text
        ).given,
        "joined to next column by ' - '": join_label(text, next_text),
    }


def suggest_mapping(
    target: TableProvider,
    sources_by_target: Mapping[str, tuple[str, DataFrame]],
    max_suggestions: int = 3,
    min_agreement: float = MIN_AGREEMENT,
) -> DataFrame:
    """Suggest the source columns that best reproduce each populated target column.

    Each migrated row is joined to its source rows, and every transformation of every source value
    is compared with its target values. ``agreement`` is the fraction of a column's values that a
    suggestion reproduces from any of those rows. A column with no suggestion that meets the
    agreement threshold gets a single row with a null source column.

    Only the source rows of migrated rows are exploded, and they are shuffled as plain value arrays.
    Tables and columns are identified by index until the matches have been counted.
    """
    target_dfs = []
    source_dfs = []
    table_metadata = []
    timestamp_flags = []
    for name, (source_table, df) in sources_by_target.items():
        table = TARGET_TABLES[name]
        columns = [c for c in table.data_columns if c not in ("id", table.lineage)]
        if columns:
            key = source_key(F.col(table.lineage))
            table_index = F.lit(len(table_metadata))
            target_df = map_columns(
                target[name],
                "id",
                table=table_index,
                key=key,
                stored=_to_string_array(columns),
            )
            target_dfs.append(target_df.dropna(subset="key"))
            source_df = _get_migrated_source_rows(
                target, df, target_dfs[-1].select("key").distinct()
            )
            source_values = _to_string_array(source_df.columns)
            source_dfs.append(
                map_columns(
                    source_df,
                    table=table_index,
                    key=df.columns[0],
                    offered=source_values,
                )
            )
            timestamp_flags.append(
                F.lit([dtype == "timestamp_ntz" for _, dtype in source_df.dtypes])
            )
            table_metadata.append(
                F.struct(*map(F.lit, (name, columns, source_table, source_df.columns)))
            )
    joined = spread_join(union_all(target_dfs), union_all(source_dfs), ["table", "key"])

    next_text = F.expr("get(offered, place + 1)")
    column_index = F.col("place")
    is_timestamp = F.get(F.array(*timestamp_flags)[F.col("table")], column_index)
    timestamp = F.when(is_timestamp, F.col("text").try_cast("timestamp_ntz"))
    transformations = build_candidate_transformations(
        F.col("text"), F.col("following"), F.col("moment")
    )
    group_keys = ["table", "target_place", "place", "way"]
    # Only target rows with multiple source rows can match twice, so only they need deduplicating.
    has_multiple_sources = (
        F.count("*").over(Window.partitionBy("table", "key", "id")) > 1
    )
    # The appended null sentinel matches every non-null target value, so it counts compared rows.
    match_counts = (
        joined.withColumn("row", F.when(has_multiple_sources, F.struct("key", "id")))
        .selectExpr("*", "posexplode(array_append(offered, NULL)) AS (place, text)")
        .withColumns({"following": next_text, "moment": timestamp})
        .select(
            "*", F.posexplode(F.array(*transformations.values())).alias("way", "result")
        )
        .filter("result IS NOT NULL OR (place = size(offered) AND way = 0)")
        .selectExpr("*", "posexplode(stored) AS (target_place, cell)")
        .filter("cell = coalesce(result, cell)")
        .groupBy(*group_keys, "row")
        .count()
        .groupBy(*group_keys)
        .agg(F.expr("sum(if(row IS NULL, count, 1)) AS matching_rows"))
    )
    metadata = F.inline(F.array(F.array(*table_metadata)[F.col("table")]))
    annotated = match_counts.select(
        "*", metadata.alias("target_table", "columns", "source_table", "names")
    )
    name_exprs = "columns[target_place] AS target_column", "get(names, place) AS name"
    return _rank_suggestions(
        annotated.selectExpr("*", *name_exprs), list(transformations), max_suggestions
    )


def _to_string_array(columns: list[str]) -> Column:
    return F.array(*(F.col(quoted(name)).cast("string") for name in columns))


def _get_migrated_source_rows(
    target: TableProvider, df: DataFrame, migrated_keys: DataFrame
) -> DataFrame:
    """Filter ``df`` to ``migrated_keys`` and add the target id for each known foreign key."""
    key = df.columns[0]
    source_df = spread_join(df, migrated_keys.toDF(key), key, "left_semi")
    for name in (name for name in df.columns[1:] if name in FOREIGN_KEY_TARGETS):
        table = TARGET_TABLES[FOREIGN_KEY_TARGETS[name]]
        crosswalk = build_crosswalk(target[table.name], table.lineage)
        source_df = remap_unique(
            source_df.withColumn("_key", F.col(name)),
            "_key",
            crosswalk.withColumn("src_key", source_key(F.col("src_key"))),
            into=f"{name} as {table.name} id",
            keys_like=map_columns(df, _key=name),
        )
    return source_df


def _rank_suggestions(
    match_counts: DataFrame, transformations: list[str], max_suggestions: int
) -> DataFrame:
    """Rank by match count. Input is bounded by source columns x target columns x transformations."""
    group_keys = ["target_table", "target_column"]
    best_transformation = F.min_by("way", F.struct(-F.col("matching_rows"), "way"))
    per_source_column = match_counts.groupBy(*group_keys, "source_table", "name").agg(
        best_transformation.alias("way"), F.max("matching_rows").alias("rows")
    )
    column_window = Window.partitionBy(*group_keys)
    has_source_column = F.isnotnull("name")
    matching_rows = F.when(has_source_column, F.col("rows")).otherwise(0)
    compared_rows = F.max("rows").over(column_window)
    ranked = map_columns(
        per_source_column.withColumn("share", F.col("rows") / compared_rows).filter(
            F.col("share") >= MIN_AGREEMENT
        ),
        *group_keys,
        rank=F.row_number().over(
            column_window.orderBy(matching_rows.desc(), "way", "name")
        ),
        source_table="source_table",
        source_column="name",
        transformation=F.when(has_source_column, F.get(F.lit(transformations), "way")),
        compared_rows=compared_rows,
        matching_rows=matching_rows,
        agreement=matching_rows / compared_rows,
    )
    return ranked.filter(
        f"rank = 1 OR (rank <= {max_suggestions} AND source_column IS NOT NULL)"
    )


def suggest_column_mapping(spark: SparkSession, export_dir: str) -> DataFrame:
    """Suggest a column mapping for the next practice, based on an export's migrated rows."""
    export = Export(spark, export_dir)
    return suggest_mapping(export, get_sources_by_target(export))
