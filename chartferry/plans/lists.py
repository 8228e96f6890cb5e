"""Load the target's lookup tables: titles, insurers, insurance plans, hospitals, contact types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.text import clean_title, join_label, name_key, strip_text
from chartferry.operators.columns import map_columns, with_audit_columns, union_values
from chartferry.operators.joins import filter_new_rows, filter_new_names
from chartferry.operators.merges import (
    adopt_lineage,
    deduplicate_by_lineage,
    assign_next_ids,
    assign_ids_then_filter_new,
    replace_migrated,
    filter_new_then_assign_ids,
)
from chartferry.plans.addresses import ADDRESS_COLUMNS, require_address, with_address
from chartferry.run import Run, open_dry_run
from chartferry.scratch import stage

# Migrated titles sort after the target's built-in titles.
TITLE_SORT_ORDER = 100


def load_titles(run: Run) -> DataFrame:
    """Append and return the cleaned person and referrer titles not yet in the target."""
    title_columns = {"person": "salute", "referrals": "professional_title"}
    title_dfs = (
        run.source[table].select(column) for table, column in title_columns.items()
    )
    # Materialize the raw titles, or Spark pushes the comparison and cleaning down below this step.
    raw_titles = stage(union_values(title_dfs, "name"))
    cleaned = map_columns(
        raw_titles, name=strip_text(clean_title(F.col("name")))
    ).distinct()
    titles = run.target["titles"]
    new_rows = assign_next_ids(
        filter_new_rows(cleaned, titles, "name"), titles, ["name"]
    )
    return run.target.append(
        "titles",
        with_audit_columns(new_rows, run.settings.run_time, order_by=TITLE_SORT_ORDER),
    )


def load_insurers(run: Run) -> DataFrame:
    """Load insurance carriers and return the full table.

    Staff may already have entered an insurer in the target. That row inherits the carrier's
    lineage and the migrated duplicate is dropped, so that existing patients keep their insurer.
    """
    insurers = run.target["insurance_companies"]
    carriers = map_columns(
        stage(with_address(run.source["insurance"], run.source)),
        "address1",
        "address2",
        "town",
        "postcode",
        name="carrier",
        src_insurer_id=F.col("id").cast("string"),
    )
    new_rows = with_audit_columns(
        assign_ids_then_filter_new(carriers, insurers, "src_insurer_id"),
        run.settings.run_time,
        is_archive=0,
        is_default=0,
        deleted_user_id=0,
        **run.settings.users,
    )
    combined = insurers.unionByName(
        run.target.checked("insurance_companies", stage(new_rows))
    )
    deduplicated = deduplicate_by_lineage(
        adopt_lineage(combined, "src_insurer_id"), "src_insurer_id"
    )
    return run.target.replace("insurance_companies", deduplicated)


def load_plans(run: Run) -> DataFrame:
    """Reload all migrated insurance plans from the source and return the full table."""
    plans = map_columns(
        run.source["ins_plan_type"],
        name=join_label(F.col("plan_type"), F.col("description")),
        src_plan_id="id",
    )
    native_plans, plans_with_ids = replace_migrated(
        plans, run.target["insurance_plans"], "src_plan_id"
    )
    new_rows = with_audit_columns(
        plans_with_ids, run.settings.run_time, **run.settings.users
    )
    reloaded = native_plans.unionByName(run.target.checked("insurance_plans", new_rows))
    return run.target.replace("insurance_plans", reloaded)


def load_hospitals(run: Run) -> DataFrame:
    """Append offices that have a full address as hospitals, and return the added rows."""
    offices = run.source["office"].withColumnRenamed("id", "src_office_id")
    offices_with_address = require_address(offices, run.source)
    new_rows = with_audit_columns(
        filter_new_then_assign_ids(
            offices_with_address, run.target["hospitals"], "src_office_id"
        ),
        run.settings.run_time,
        type_id=run.settings.hospital_type_id,
        **run.settings.users,
    )
    return run.target.append("hospitals", new_rows)


def load_contact_types(run: Run) -> DataFrame:
    """Append and return the referral types whose names are not yet in the target, in upper case."""
    normalized_name = name_key(F.col("a_description"))
    referral_types = map_columns(
        run.source["referral_type"],
        src_referral_type_id="id",
        name=normalized_name,
        order_by=normalized_name,
    )
    existing = run.target["contact_types"]
    new_rows = assign_next_ids(
        filter_new_names(referral_types, existing), existing, ["src_referral_type_id"]
    )
    return run.target.append(
        "contact_types", with_audit_columns(new_rows, run.settings.run_time)
    )


def migrate_titles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the title load and return the added titles."""
    added = load_titles(open_dry_run(spark, export_dir))
    return added.select("id", "name", "order_by", "created_at", "updated_at")


def migrate_insurers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the insurer load and return the full resulting table."""
    insurers = load_insurers(open_dry_run(spark, export_dir))
    return insurers.select(
        "id", "name", "address1", "address2", "town", "postcode", "src_insurer_id"
    )


def migrate_plans(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the insurance plan reload and return the full resulting table."""
    return load_plans(open_dry_run(spark, export_dir)).select(
        "id", "name", "src_plan_id"
    )


def migrate_hospitals(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the hospital load and return the added hospitals."""
    added = load_hospitals(open_dry_run(spark, export_dir))
    return added.select(
        "id", "src_office_id", "name", "type_id", *ADDRESS_COLUMNS, "phone", "fax"
    )


def migrate_contact_types(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the contact type load and return the added types."""
    added = load_contact_types(open_dry_run(spark, export_dir))
    return added.select("id", "src_referral_type_id", "name", "order_by")
