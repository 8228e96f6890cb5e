"""Load valid records and quarantine the rest until they are corrected."""

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.audits.rejects import split_rejected
from chartferry.functions.lineage import source_key
from chartferry.operators.columns import map_columns, union_tagged
from chartferry.operators.joins import filter_new_rows
from chartferry.operators.skew import spread_join
from chartferry.operators.validation import find_rule_violations
from chartferry.plans.appointments import load_appointments, load_surgeries
from chartferry.plans.contacts import load_contacts
from chartferry.plans.patient_contacts import LINKS_TABLE, load_patient_contacts
from chartferry.plans.patients import load_patients
from chartferry.run import Run, open_dry_run
from chartferry.schema.rules import ACCEPTANCE_RULES, Rules
from chartferry.schema.source import SOURCE_TABLES
from chartferry.schema.target import TARGET_TABLES
from chartferry.scratch import stage
from chartferry.session import map_concurrently

TIES_TABLE = "patient_referrals_tie"
DESTINATIONS = {
    "patient": "patients",
    TIES_TABLE: LINKS_TABLE,
    "appointment": "appointments",
}
# In order of precedence: a source row gets the first outcome that applies.
OUTCOMES = ("present", "rejected", "held", "loaded", "dropped")
_LOADS = (
    load_contacts,
    load_patients,
    load_patient_contacts,
    load_appointments,
    load_surgeries,
)


def load_valid_records(
    run: Run, rules: Mapping[str, Rules] = ACCEPTANCE_RULES
) -> DataFrame:
    """Run the five record loads on valid source rows only and return each row's outcome.

    A row that violates ``rules`` is rejected, as is a patient whose person row does. Referral links
    and appointments of a rejected patient who is not in the target are held, since they would be
    orphaned. The ``quarantine/rejected_<table>`` and ``quarantine/held_<table>`` reports list
    these rows with their rejection reasons or the patient blocking them.
    Each run overwrites the reports, so a corrected row is removed from them when it is loaded.
    """
    source, target = run.source, run.target
    target_before = {name: target[table] for name, table in DESTINATIONS.items()}

    def quarantine_rejected(name: str) -> tuple[str, DataFrame]:
        _, rejected_df = split_rejected(
            source[name], SOURCE_TABLES[name].key, _find_violations(run, name, rules)
        )
        return name, target.report(f"quarantine/rejected_{name}").replace(rejected_df)

    rejected = dict(map_concurrently(run.spark, quarantine_rejected, DESTINATIONS))
    loaded_patient_ids = map_columns(
        target_before["patient"], patient_id="src_patient_id"
    )
    blocking_ids = stage(
        filter_new_rows(
            rejected["patient"].select("patient_id"), loaded_patient_ids, "patient_id"
        )
    )
    held, valid = {}, {}

    def split_held_and_valid(name: str) -> None:
        key = SOURCE_TABLES[name].key
        excluded_keys = rejected[name].select(key)
        if name != "patient":
            held_df = spread_join(source[name], blocking_ids, "patient_id", "left_semi")
            held[name] = target.report(f"quarantine/held_{name}").replace(held_df)
            excluded_keys = excluded_keys.union(held[name].select(key))
        valid[name] = stage(source[name].join(excluded_keys, key, "left_anti"))

    map_concurrently(run.spark, split_held_and_valid, DESTINATIONS)
    for load in _LOADS:
        load(replace(run, source=ChainMap(valid, source)))

    def get_outcomes(name: str) -> DataFrame:
        source_by_outcome = {
            "rejected": rejected[name],
            "held": held.get(name),
            "dropped": source[name],
        }
        return _classify_outcomes(
            name, source_by_outcome, target_before[name], target[DESTINATIONS[name]]
        )

    return union_tagged(
        {name: get_outcomes(name) for name in DESTINATIONS}, "table_name"
    )


def _find_violations(run: Run, name: str, rules: Mapping[str, Rules]) -> DataFrame:
    key = SOURCE_TABLES[name].key
    violations = find_rule_violations(run.source[name], key, rules.get(name, Rules()))
    if name != "patient":
        return violations
    person_violations = _find_violations(run, "person", rules).withColumnRenamed(
        "row_id", "person_id"
    )
    inherited = spread_join(
        run.source[name].select(key, "person_id"), person_violations, "person_id"
    )
    qualified_column = F.concat(F.lit("person."), "column_name")
    return violations.unionByName(
        map_columns(inherited, "reason", row_id=key, column_name=qualified_column)
    )


def _classify_outcomes(
    name: str,
    source_by_outcome: Mapping[str, DataFrame | None],
    target_before: DataFrame,
    target_after: DataFrame,
) -> DataFrame:
    """Return each source row's highest-precedence outcome, using a union and a single shuffle."""
    lineage_key = source_key(F.col(TARGET_TABLES[DESTINATIONS[name]].lineage))
    ids_by_outcome = {
        outcome: map_columns(df, row_id=SOURCE_TABLES[name].key)
        for outcome, df in source_by_outcome.items()
        if df is not None
    }
    ids_by_outcome["present"] = map_columns(target_before, row_id=lineage_key)
    ids_by_outcome["loaded"] = map_columns(
        target_after, row_id=lineage_key, target_id="id"
    )
    precedence = F.array_position(F.lit(list(OUTCOMES)), F.col("outcome"))
    grouped = union_tagged(ids_by_outcome, "outcome").groupBy("row_id")
    classified = grouped.agg(
        F.element_at(F.lit(list(OUTCOMES)), F.min(precedence).cast("int")).alias(
            "outcome"
        ),
        F.min("target_id").alias("target_id"),
        F.bool_or(F.col("outcome") == "dropped").alias("is_source_row"),
    )
    return classified.filter("is_source_row").drop("is_source_row")


def hold_back_rejects(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the valid record load and return the outcome of each patient, link and appointment."""
    return load_valid_records(open_dry_run(spark, export_dir))
