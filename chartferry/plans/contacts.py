"""Load source referrers into the target's contacts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.text import clean_title, lenient_names
from chartferry.operators.columns import map_columns, with_audit_columns
from chartferry.operators.joins import lookup_id, filter_new_rows
from chartferry.operators.merges import assign_next_ids
from chartferry.operators.skew import spread_join
from chartferry.plans.addresses import ADDRESS_COLUMNS, with_address
from chartferry.run import Run, open_dry_run


def migrated_contact_types(run: Run) -> DataFrame:
    """Map ``referral_type_id`` to ``contact_type_id`` for the types present in both systems."""
    source_types = map_columns(run.source["referral_type"], referral_type_id="id")
    target_types = map_columns(
        run.target["contact_types"],
        referral_type_id="src_referral_type_id",
        contact_type_id="id",
    )
    return target_types.join(source_types, "referral_type_id", "left_semi")


def pending_contacts(run: Run) -> DataFrame:
    """Return the referrers not yet in the target, with one row per matching type and title."""
    settings = run.settings
    referrers = run.source["referrals"].withColumnRenamed(
        "referrals_id", "src_referral_id"
    )
    pending = filter_new_rows(referrers, run.target["contacts"], "src_referral_id")
    with_types = spread_join(
        pending, migrated_contact_types(run), "referral_type_id", "left", referrers
    )
    return lookup_id(
        with_types.fillna({"contact_type_id": settings.default_contact_type_id}),
        clean_title(F.col("professional_title")),
        run.target["titles"],
        into="title_id",
        default=settings.default_title_id,
        keys_like=referrers,
    )


def load_contacts(run: Run) -> DataFrame:
    """Append pending referrers as contacts, with formatted names and denormalized addresses."""
    names = lenient_names(F.col("first_name"), F.col("middle_name"), F.col("last_name"))
    contacts = map_columns(
        with_address(
            pending_contacts(run), run.source, keys_like=run.source["referrals"]
        ),
        "src_referral_id",
        "contact_type_id",
        "title_id",
        "email",
        *ADDRESS_COLUMNS,
        first_name=names.given,
        sur_name="last_name",
        display_name=names.display,
        work_phone="phone1",
        home_phone="phone2",
        mobile="phone3",
        website="web_site",
    )
    sort_columns = ["src_referral_id", "contact_type_id", "title_id"]
    new_rows = assign_next_ids(contacts, run.target["contacts"], sort_columns)
    rows_with_audit = with_audit_columns(
        new_rows, run.settings.run_time, is_archive=0, **run.settings.users
    )
    return run.target.append("contacts", rows_with_audit)


def migrate_contacts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the contact load and return the added contacts."""
    return load_contacts(open_dry_run(spark, export_dir)).select(
        "id",
        "src_referral_id",
        "contact_type_id",
        "title_id",
        "first_name",
        "sur_name",
        "display_name",
        *ADDRESS_COLUMNS,
        "work_phone",
        "home_phone",
        "mobile",
        "email",
        "website",
    )
