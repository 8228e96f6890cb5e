"""Load patient-contact links and select the primary link for each patient and contact type."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.lineage import is_unedited
from chartferry.operators.columns import ensure_columns, map_columns, with_audit_columns
from chartferry.operators.joins import build_crosswalk, filter_new_rows, remap_required
from chartferry.operators.merges import assign_next_ids
from chartferry.operators.numbering import flag_first, number_in_group
from chartferry.operators.skew import spread_join
from chartferry.run import Run, open_dry_run
from chartferry.scratch import stage
from chartferry.settings import DRY_RUN_SETTINGS, Settings
from chartferry.sources.database import Database
from chartferry.sources.export import Export, TableProvider
from chartferry.sources.live_table import LiveTable

LINKS_TABLE = "patient_contact_details"
LINK_COLUMNS = (
    "id",
    "src_patient_contact_id",
    "patient_id",
    "contact_id",
    "contact_type_id",
    "is_primary",
)
# Grouping keys for primary selection: one link per group is primary.
ELECTION_KEYS = ("patient_id", "contact_type_id")


def remap_ties(source_links: DataFrame, target: TableProvider) -> DataFrame:
    """Map source links to target ids, with one row per matching target patient and contact pair.

    Links whose patient or contact has not been migrated are dropped.
    """
    source_keys = map_columns(
        source_links,
        src_patient_contact_id="patient_referrals_tie_id",
        src_patient_id="patient_id",
        src_referral_id="referrals_id",
    )
    contacts = build_crosswalk(target["contacts"], "src_referral_id", "contact_type_id")
    patients = build_crosswalk(target["patients"], "src_patient_id")
    with_contact_ids = remap_required(
        source_keys, "src_referral_id", contacts, "contact_id"
    )
    return remap_required(
        with_contact_ids,
        "src_patient_id",
        patients,
        "patient_id",
        keys_like=source_keys,
    )


def pending_links(source: TableProvider, target: TableProvider) -> DataFrame:
    """Return the source links that are not yet in the target, mapped to target ids."""
    loaded_keys = map_columns(
        target[LINKS_TABLE], patient_referrals_tie_id="src_patient_contact_id"
    )
    new_links = filter_new_rows(
        source["patient_referrals_tie"], loaded_keys, "patient_referrals_tie_id"
    )
    return remap_ties(new_links, target)


def build_new_links(
    source: TableProvider, target: TableProvider, settings: Settings
) -> DataFrame:
    """Build target rows for the pending links. All are primary until primary selection runs."""
    sort_columns = ["src_patient_contact_id", "patient_id", "contact_id"]
    with_ids = assign_next_ids(
        pending_links(source, target), target[LINKS_TABLE], sort_columns
    )
    return with_audit_columns(with_ids, settings.run_time, is_primary=1)


def load_patient_contacts(run: Run) -> DataFrame:
    """Append the pending links to the target and return them."""
    return run.target.append(
        LINKS_TABLE, build_new_links(run.source, run.target, run.settings)
    )


def load_links_into_database(
    run: Run, database: Database, ignored_columns: Collection[str] = ()
) -> None:
    """Insert the pending links directly into the live table, based on its existing ids and lineage.

    Fails before writing if the table lacks a populated column that is not in ``ignored_columns``.
    All rows for a source link are inserted in one transaction, so after a partial insert each
    source link is either fully loaded or still pending.
    """
    table = LiveTable(database, LINKS_TABLE, run.target.names)
    lineage_columns = table.declared.lineage_columns
    live_links = stage(
        ensure_columns(table.read(), lineage_columns).select("id", *lineage_columns)
    )
    target = {
        "contacts": run.target["contacts"],
        "patients": run.target["patients"],
        LINKS_TABLE: live_links,
    }
    new_links = run.target.checked(
        LINKS_TABLE, build_new_links(run.source, target, run.settings)
    )
    table.check_places(new_links, ignored_columns)
    table.add_lineage_columns()
    table.insert(new_links, keep_together="src_patient_contact_id")


def election_candidates(links: DataFrame, settings: Settings) -> DataFrame:
    """Return links with non-null patient and contact ids whose type supports a primary contact."""
    complete_links = links.dropna(subset=["patient_id", "contact_id"])
    return complete_links.filter(
        F.col("contact_type_id").isin(*settings.primary_contact_types)
    )


def compute_primary_flag_changes(links: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``id`` and new ``is_primary`` value of each link whose flag must change.

    The link with the lowest id per patient and contact type becomes primary. Links edited by staff
    are included in the ranking but keep their current flag.
    """
    candidates = election_candidates(links, settings)
    flagged = flag_first(candidates, ELECTION_KEYS, "id", "is_first")
    changed = flagged.filter(
        is_unedited() & ~F.col("is_first").eqNullSafe(F.col("is_primary"))
    )
    return map_columns(changed, "id", is_primary="is_first")


def find_groups_with_flag_changes(links: DataFrame, settings: Settings) -> DataFrame:
    """Find the groups affected by :func:`compute_primary_flag_changes` in a single aggregation."""
    primary_flag = F.col("is_primary")
    needs_promotion = F.min_by(is_unedited() & ~primary_flag.eqNullSafe(1), "id")
    needs_demotion = F.max(
        F.when(is_unedited() & ~primary_flag.eqNullSafe(0), F.col("id"))
    ) > F.min("id")
    groups = election_candidates(links, settings).groupBy(*ELECTION_KEYS)
    return (
        groups.agg((needs_promotion | needs_demotion).alias("due"))
        .filter("due")
        .drop("due")
    )


def elect_primaries(run: Run) -> DataFrame:
    """Update the primary flags and return the full table. Only files with changes are rewritten.

    A previously written table may already have its primaries selected, so only the groups with
    outdated flags are recomputed.
    """
    links = all_links = run.target[LINKS_TABLE]
    if run.target.stored(LINKS_TABLE).versions():
        stale_groups = stage(find_groups_with_flag_changes(all_links, run.settings))
        if stale_groups.isEmpty():
            return all_links
        links = spread_join(all_links, stale_groups, ELECTION_KEYS, "left_semi")
    return run.target.update(
        LINKS_TABLE, stage(compute_primary_flag_changes(links, run.settings))
    )


def find_primary_violations(links: DataFrame, settings: Settings) -> DataFrame:
    """Return the patient and contact type groups without exactly one primary after selection."""
    is_edited = ~is_unedited()
    is_primary = F.col("is_primary") == 1
    # Edited links keep their flag. An unedited link ends up primary only if it ranks first.
    primaries_after = F.count_if(is_edited & is_primary) + F.min_by(
        ~is_edited, "id"
    ).cast("int")
    groups = (
        election_candidates(links, settings)
        .groupBy(*ELECTION_KEYS)
        .agg(
            F.count("*").alias("links"),
            F.count_if(is_edited).alias("edited_links"),
            F.count_if(is_primary).alias("primaries_before"),
            primaries_after.alias("primaries_after"),
            F.min("id").alias("first_link_id"),
        )
    )
    return groups.filter("primaries_after != 1")


def migrate_patient_contacts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the link load and return the added links."""
    return load_patient_contacts(open_dry_run(spark, export_dir)).select(*LINK_COLUMNS)


def elect_primary_contacts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run primary selection and return every link with its resulting flag."""
    links = elect_primaries(open_dry_run(spark, export_dir))
    return links.select(
        "id", "patient_id", "contact_id", "contact_type_id", "is_primary"
    )


def primary_contact_audit(spark: SparkSession, export_dir: str) -> DataFrame:
    """List the groups in an export where edited links would result in zero or multiple primaries."""
    return find_primary_violations(
        Export(spark, export_dir)[LINKS_TABLE], DRY_RUN_SETTINGS
    )


def rank_patient_contacts(spark: SparkSession, export_dir: str) -> DataFrame:
    """List the primary link candidates in order, ranked within each patient and contact type."""
    candidates = election_candidates(
        Export(spark, export_dir)[LINKS_TABLE], DRY_RUN_SETTINGS
    )
    links = candidates.select("id", *ELECTION_KEYS, "contact_id")
    ranked = number_in_group(links, ELECTION_KEYS, ["id"], "rank_in_type")
    return ranked.select(*links.columns, "rank_in_type", "position")
