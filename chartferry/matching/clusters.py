"""Cluster duplicate person records and group patients who should be migrated together."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.documents.links import get_raw_document_links
from chartferry.functions.dates import nullify_placeholder_birthday
from chartferry.functions.text import email_key, match_key, phone_key
from chartferry.operators.columns import map_columns, union_tagged
from chartferry.operators.components import connected_components, build_star_edges
from chartferry.operators.skew import spread_join
from chartferry.plans.patients import with_person
from chartferry.scratch import stage
from chartferry.sources.export import Export, TableProvider


def cluster_persons(persons: DataFrame) -> DataFrame:
    """Cluster persons who match on birth date plus full name, email or mobile number.

    Matches are transitive. The cluster id is the lowest ``person_id``, the surviving record.
    """

    def build_match_key(
        kind: str, value: Column, extra: Column | None = None
    ) -> Column:
        extra_value = F.lit("") if extra is None else extra
        return F.struct(
            F.lit(kind).alias("kind"), value.alias("value"), extra_value.alias("more")
        )

    match_keys = F.array(
        build_match_key(
            "name", match_key(F.col("first_name")), match_key(F.col("last_name"))
        ),
        build_match_key("email", email_key(F.col("email"))),
        build_match_key("mobile", phone_key(F.col("phone3"))),
    )
    nodes = persons.withColumnRenamed("person_id", "node")
    birthday = nullify_placeholder_birthday(F.col("birthday")).alias("birthday")
    edges = build_star_edges(nodes.select("node", birthday, F.inline(match_keys)))
    clusters = connected_components(nodes.select("node"), edges)
    return clusters.toDF("person_id", "cluster_id", "cluster_size")


def build_migration_units(source: TableProvider) -> DataFrame:
    """Group patients who are transitively linked by a shared person, address or file hash."""
    patients = source["patient"]
    document_links = (
        get_raw_document_links(source)
        .filter(F.col("hash") != "")
        .select("patient_id", "hash")
    )
    links_by_kind = {
        "person": patients.select("patient_id", "person_id"),
        "home": with_person(source).select("patient_id", "address_id"),
        "file": spread_join(
            document_links, patients.select("patient_id"), "patient_id", "left_semi"
        ),
    }
    match_keys = {
        kind: df.toDF("node", "value").selectExpr("node", "string(value)")
        for kind, df in links_by_kind.items()
    }
    edges = build_star_edges(stage(union_tagged(match_keys, "kind")))
    units = connected_components(map_columns(patients, node="patient_id"), edges)
    return units.toDF("patient_id", "unit_id", "unit_size")


def cluster_duplicate_persons(spark: SparkSession, export_dir: str) -> DataFrame:
    """Cluster the duplicate person records in an export."""
    return cluster_persons(Export(spark, export_dir)["person"])


def group_migration_units(spark: SparkSession, export_dir: str) -> DataFrame:
    """Group an export's patients into units to load and validate together in a phased migration."""
    return build_migration_units(Export(spark, export_dir))
