"""Pre-migration checks for load behaviour that data owners may not expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.dates import CANCELLED
from chartferry.functions.text import clean_title
from chartferry.operators.columns import map_columns, union_all
from chartferry.operators.intervals import count_overlaps
from chartferry.operators.joins import lookup_id, filter_new_rows
from chartferry.operators.skew import spread_join
from chartferry.plans.contacts import migrated_contact_types
from chartferry.plans.lists import load_contact_types, load_titles
from chartferry.plans.patients import with_person
from chartferry.run import Run, open_dry_run
from chartferry.session import run_concurrently
from chartferry.sources.export import Export, TableProvider


def lookup_misses(run: Run) -> DataFrame:
    """Return free-text titles and referral types with no match in the current target lookups."""
    settings = run.settings

    def find_unmatched_titles(table: str, column: str) -> DataFrame:
        title_counts_df = run.source[table].groupBy(column).count()
        joined_df = lookup_id(
            title_counts_df,
            clean_title(F.col(column)),
            run.target["titles"],
            into="title_id",
        )
        return joined_df.filter(F.isnull("title_id"))

    def format_misses(
        misses_df: DataFrame, column: str, fallback_id: int | None
    ) -> DataFrame:
        return map_columns(
            misses_df,
            source_column=F.lit(column),
            raw_value=F.col(column).cast("string"),
            source_rows="count",
            fallback_id=F.lit(fallback_id).cast("bigint"),
        )

    type_counts_df = run.source["referrals"].groupBy("referral_type_id").count()
    unmatched_types_df = filter_new_rows(
        type_counts_df, migrated_contact_types(run), "referral_type_id"
    )
    unmatched_referrer_titles_df = find_unmatched_titles(
        "referrals", "professional_title"
    )
    return union_all(
        [
            format_misses(find_unmatched_titles("person", "salute"), "salute", None),
            format_misses(
                unmatched_referrer_titles_df,
                "professional_title",
                settings.default_title_id,
            ),
            format_misses(
                unmatched_types_df, "referral_type_id", settings.default_contact_type_id
            ),
        ]
    )


def build_flat_patients(source: TableProvider) -> DataFrame:
    """Return one row per patient with one insurance, all allergies and the join fan-out avoided."""
    # Nulls sort first, so the no_plan flag puts insurance links without a plan last.
    sort_key = F.struct("insurance_id", F.isnull("plan_id").alias("no_plan"), "plan_id")
    insurances_df = (
        source["person_ins_tie"]
        .groupBy("person_id")
        .agg(
            F.count("*").alias("insurance_rows"),
            F.min(F.when(F.isnotnull("insurance_id"), sort_key)).alias("cover"),
        )
    )
    allergy = F.nullif(F.trim("allergy_description"), F.lit("")).alias("allergy")
    # Deduplicate first so that a patient's task collects only the values in the output string.
    allergy_counts_df = (
        source["patient_allergy_tie"].groupBy("patient_id", allergy).count()
    )
    allergies_df = allergy_counts_df.groupBy("patient_id").agg(
        F.sum("count").alias("allergy_rows"),
        F.expr("listagg(allergy, '; ') WITHIN GROUP (ORDER BY allergy)").alias(
            "allergies"
        ),
    )
    patients_df = with_person(source).select("patient_id", "person_id")
    joined_df = (
        spread_join(
            patients_df, insurances_df, "person_id", "left", keys_like=source["patient"]
        )
        .join(allergies_df, "patient_id", "left")
        .fillna(0, subset=["insurance_rows", "allergy_rows"])
    )
    return joined_df.selectExpr(
        "patient_id",
        "insurance_rows",
        "allergy_rows",
        "greatest(insurance_rows, 1) * greatest(allergy_rows, 1) AS copies",
        "cover.insurance_id",
        "cover.plan_id",
        "allergies",
    )


def find_double_bookings(appointments_df: DataFrame) -> DataFrame:
    """Return appointments that overlap others in the same room or with the same clinician."""
    active_df = appointments_df.filter(
        F.isnotnull("resource_id")
        & (F.col("end_at") > F.col("start_at"))
        & ~F.col("appointmentstatus_id").eqNullSafe(CANCELLED)
    )
    overlaps_df = count_overlaps(
        active_df, "appointment_id", "resource_id", "start_at", "end_at"
    )
    return overlaps_df.filter(F.col("overlaps") > 0).withColumnRenamed(
        "overlaps", "clashes"
    )


def lookup_miss_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the title and contact type loads and list values that would still get a default."""
    run = open_dry_run(spark, export_dir)
    run_concurrently(spark, lambda: load_titles(run), lambda: load_contact_types(run))
    return lookup_misses(run)


def flatten_patients(spark: SparkSession, export_dir: str) -> DataFrame:
    """Flatten an export to one row per patient, with the number of copies the load would create."""
    return build_flat_patients(Export(spark, export_dir))


def appointment_clashes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find an export's double bookings, which the target's single location would hide."""
    return find_double_bookings(Export(spark, export_dir)["appointment"])
