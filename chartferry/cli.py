"""The command line. Run ``python -m chartferry --help``."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chartferry.audits import (
    changes,
    identifiers,
    integrity,
    preflight,
    reconciliation,
    rejects,
)
from chartferry.catalog import discover_dry_run_jobs
from chartferry.discovery.search import Search, search_tables
from chartferry.documents.copying import FileRoots, compare_rows_and_files, finish_copy
from chartferry.documents.kinds import KINDS
from chartferry.documents.links import report_attachments, stored_files
from chartferry.documents.refiling import refile, written_kinds
from chartferry.documents.store_repair import rebuild_file_store
from chartferry.documents.validation import import_edited_manifest
from chartferry.learning import missing_values, patient_matching
from chartferry.matching.names import native_matches
from chartferry.plans.dry_run import forecast_loads
from chartferry.plans.practice import STEPS, run_migration, summarise_target
from chartferry.plans.sound_records import load_valid_records
from chartferry.plans.trial import sample_source
from chartferry.plans.upkeep import Outcome, compact_tables, refresh_target
from chartferry.repairs import appointments, patients, removal
from chartferry.run import Run, open_run
from chartferry.schema.source import SOURCE_TABLES
from chartferry.schema.target import TARGET_TABLES
from chartferry.scratch import released_afterwards
from chartferry.session import build_session
from chartferry.settings import Settings
from chartferry.sources import publishing, transfer
from chartferry.sources.database import Database
from chartferry.sources.dated_rows import impossible_dates
from chartferry.sources.dump import import_dump
from chartferry.sources.export import Export, write_export
from chartferry.streaming import loads, merges, monitors
from chartferry.streaming.feeds import read_parquet_stream

TABLES_BY_SIDE = {"source": SOURCE_TABLES, "target": TARGET_TABLES}

REPORTS: dict[str, Callable[[Run], DataFrame]] = {
    "forecast": forecast_loads,
    "rejects": rejects.screen_tables,
    "lookup-misses": preflight.lookup_misses,
    "totals": lambda run: summarise_target(run.target),
    "changes": changes.record_changes,
    "keys": reconciliation.key_accounts,
    "months": reconciliation.monthly_totals,
    "charts": reconciliation.chart_arrivals,
    "drift": reconciliation.patient_drift,
    "dangling": lambda run: integrity.find_orphaned_target_rows(run.target),
    "ids": lambda run: identifiers.compute_id_usage(run.spark, run.target),
    "native-matches": lambda run: native_matches(run.source, run.target),
    "learned-matches": patient_matching.learn_matching,
    "sexes": missing_values.suggest_sexes,
    "appointment-types": missing_values.suggest_appointment_types,
}
REPAIRS: dict[str, Callable[[Run], DataFrame]] = {
    "update-appointments": appointments.merge_appointments,
    "relink-appointments": appointments.fill_appointment_links,
    "merge-copies": patients.merge_copies,
    "backfill-children": patients.backfill_children,
    "translate-insurers": patients.translate_insurers,
    "dedupe-links": patients.dedupe_links,
    "purge": removal.purge,
    "roll-back": removal.roll_back,
}
# After these, documents may be filed under a patient id that is gone.
PATIENT_DELETING_REPAIRS = ("merge-copies", "roll-back")
FILE_JOBS = {"finish": finish_copy, "compare": compare_rows_and_files, "refile": refile}
# Each stream's job, and the schema of the files that feed it.
STREAMS = {
    "appointments": (loads.follow_appointments, SOURCE_TABLES["appointment"].ddl),
    "patients": (loads.follow_patients, SOURCE_TABLES["patient"].ddl),
    "referral-ties": (
        merges.follow_referral_ties,
        SOURCE_TABLES["patient_referrals_tie"].ddl,
    ),
    "appointment-changes": (
        merges.follow_appointment_changes,
        merges.APPOINTMENT_CHANGE_SCHEMA,
    ),
    "change-volume": (monitors.follow_change_volume, SOURCE_TABLES["appointment"].ddl),
}


def extract(spark: SparkSession, args: Namespace) -> None:
    """Copy the source's or the target's database, or a dump of it, to an export folder."""
    tables = TABLES_BY_SIDE[args.side].values()
    names = args.settings.target_names
    if args.dump:
        transfer.extract_dump(spark, args.dump, tables, args.folder, names)
    else:
        transfer.extract_tables(
            _get_database(spark, args.side), tables, args.folder, names
        )


def convert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn every table of any MySQL dump into Parquet, and show the dates that are not real."""
    import_dump(spark, args.dump, args.folder)
    return impossible_dates(spark, args.folder)


def migrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the migration, or go on with one that stopped."""
    run = _open_run_from_args(spark, args)
    roots = _get_file_roots(args)
    run_migration(run, roots if roots.source and roots.target else None, args.steps)
    return summarise_target(run.target)


def admit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the sound records, and hold back rejected ones and those that depend on them."""
    return (
        load_valid_records(_open_run_from_args(spark, args))
        .groupBy("table_name", "outcome")
        .count()
    )


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the migrated tables to the live target database."""
    return publishing.publish(
        _get_database(spark, "target"),
        _open_run_from_args(spark, args).target,
        args.waive,
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report on a migration as it stands. Changes no table."""
    return REPORTS[args.name](_open_run_from_args(spark, args))


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Correct rows that have been migrated."""
    run = _open_run_from_args(spark, args)
    if args.name not in PATIENT_DELETING_REPAIRS or not written_kinds(run):
        return REPAIRS[args.name](run)
    if not args.patient_files:
        raise SystemExit(
            f"{args.name} needs --patient-files, so that documents can be refiled"
        )
    return REPAIRS[args.name](run, _get_file_roots(args))


def files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Preview the attachments, finish a stopped copy, compare files with rows, or refile them."""
    run = _open_run_from_args(spark, args)
    roots = _get_file_roots(args)
    if args.action == "preview":
        return report_attachments(run, stored_files(run, roots.source))
    if not (roots.source and roots.target):
        raise SystemExit(f"{args.action} needs --attachments and --patient-files")
    return FILE_JOBS[args.action](run, roots)


def rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a repaired copy of the attachment folder, and show the files that needed it."""
    return rebuild_file_store(
        _open_run_from_args(spark, args), args.folder, args.new_folder
    ).filter("action != 'kept'")


def manifest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take the sound records of an edited CSV into the manifest, and show the others."""
    kind = next(kind for kind in KINDS if kind.name == args.kind)
    return import_edited_manifest(
        _open_run_from_args(spark, args), kind, args.csv, args.complete
    ).filter("verdict != 'ok'")


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep up with Parquet files that arrive in a folder."""
    job, schema = STREAMS[args.name]
    feed = read_parquet_stream(spark, args.feed, schema, args.files_per_batch)
    job(_open_run_from_args(spark, args), feed, args.every).awaitTermination()


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Bring statuses, surgery dates and primary contacts up to date, in the files that need it."""
    _print_outcomes(refresh_target(_open_run_from_args(spark, args)))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Fold the batches that loads and streams have appended into few files, sorted by lineage."""
    run = _open_run_from_args(spark, args)
    _print_outcomes(compact_tables(run) | merges.compact_merged_tables(run))


def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the columns that hold a value, in an export or else in the live source database."""
    if args.value:
        wanted = Search.values(*args.value)
    else:
        wanted = (
            Search.patterns(*args.pattern) if args.pattern else Search.texts(*args.text)
        )
    if args.export:
        export = Export(spark, args.export)
        return search_tables(
            spark, export.source_files(), export.stored, wanted
        ).report()
    live = _get_database(spark, "source")
    return search_tables(spark, live.tables(), live.read_table, wanted).report()


def sample(spark: SparkSession, args: Namespace) -> None:
    """Write a consistent sample of the source as an export of its own."""
    write_export(
        spark, sample_source(Export(spark, args.export), args.prefix), args.folder
    )


def rehearse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Try any job, report or single rule on an export, in a scratch folder."""
    return discover_dry_run_jobs()[args.name](spark, args.export)


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    top = ArgumentParser(
        prog="chartferry", description="Migrate a medical practice on Spark."
    )
    commands = top.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        own = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(command=action)
        for add_arguments in shared:
            add_arguments(own)
        return own

    own = command(extract, _setting_arguments)
    own.add_argument("side", choices=TABLES_BY_SIDE)
    own.add_argument("folder")
    own.add_argument(
        "--dump", metavar="FILE", help="read this MySQL dump, not the live database"
    )

    own = command(convert, _result_arguments)
    own.add_argument("dump")
    own.add_argument("folder")

    own = command(migrate, _run_arguments, _root_arguments, _result_arguments)
    own.add_argument("--steps", nargs="+", choices=STEPS, default=list(STEPS))

    own = command(publish, _run_arguments, _result_arguments)
    own.add_argument(
        "--waive", nargs="+", default=[], metavar="COLUMN", help="values to leave out"
    )

    command(admit, _run_arguments, _result_arguments)
    command(refresh, _run_arguments)
    command(compact, _run_arguments)
    command(report, _run_arguments, _result_arguments).add_argument(
        "name", choices=REPORTS
    )

    own = command(repair, _run_arguments, _root_arguments, _result_arguments)
    own.add_argument("name", choices=REPAIRS)

    own = command(files, _run_arguments, _root_arguments, _result_arguments)
    own.add_argument("action", choices=("preview", *FILE_JOBS))

    own = command(rebuild, _run_arguments, _result_arguments)
    own.add_argument("folder")
    own.add_argument("new_folder")

    own = command(manifest, _run_arguments, _result_arguments)
    own.add_argument("kind", choices=[kind.name for kind in KINDS])
    own.add_argument("csv")
    own.add_argument(
        "--complete", action="store_true", help="drop the records that it lacks"
    )

    own = command(follow, _run_arguments)
    own.add_argument("name", choices=STREAMS)
    own.add_argument("feed")
    own.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )
    own.add_argument("--files-per-batch", type=int, default=1000)

    own = command(search, _result_arguments)
    own.add_argument("--export")
    terms = own.add_mutually_exclusive_group(required=True)
    terms.add_argument("--value", nargs="+", type=int)
    terms.add_argument("--pattern", nargs="+")
    terms.add_argument("--text", nargs="+")

    own = command(sample)
    own.add_argument("export")
    own.add_argument("folder")
    own.add_argument(
        "--prefix", default="0", help="each hex digit keeps one patient in sixteen"
    )

    own = command(rehearse, _result_arguments)
    own.add_argument(
        "name",
        choices=discover_dry_run_jobs(),
        metavar="name",
        help="see the list command",
    )
    own.add_argument("export")

    commands.add_parser("list", help="List what can be rehearsed.").set_defaults(
        command=None
    )
    return top


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in ``spark`` or in a session of its own."""
    args = _parse_arguments(argv)
    if args.command is None:
        for name, job in discover_dry_run_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chartferry").setLevel(logging.INFO)
    spark = spark or build_session()
    with released_afterwards(spark):
        result = args.command(spark, args)
        if result is not None and args.save:
            result.write.parquet(args.save)
        elif result is not None:
            result.show(args.show, truncate=60)


def _run_arguments(command: ArgumentParser) -> None:
    command.add_argument(
        "--source", required=True, help="export of the source database"
    )
    command.add_argument(
        "--target", required=True, help="export of the target database"
    )
    command.add_argument(
        "--output", required=True, help="where the migration keeps its results"
    )
    command.add_argument(
        "--enforce-widths", action="store_true", help="refuse overlong text"
    )
    _setting_arguments(command)


def _setting_arguments(command: ArgumentParser) -> None:
    command.add_argument("--run-time", type=datetime.fromisoformat, help="default: now")
    command.add_argument(
        "--site", type=Path, metavar="FILE", help="settings as a JSON object"
    )
    command.add_argument(
        "--set", type=_setting, action="append", default=[], metavar="NAME=JSON"
    )


def _root_arguments(command: ArgumentParser) -> None:
    command.add_argument("--attachments", help="the source's attachment folder")
    command.add_argument(
        "--patient-files", help="the folder that holds the patient folders"
    )
    command.add_argument(
        "--quarantine", help="for files without a chart; default: beside those"
    )


def _result_arguments(command: ArgumentParser) -> None:
    command.add_argument(
        "--save", metavar="FOLDER", help="write the whole result as Parquet"
    )
    command.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="or print some rows"
    )


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, value if value.isidentifier() else json.loads(value)


def _parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """The parsed command line, with its ``settings`` checked before Spark is started."""
    top = build_parser()
    args = top.parse_args(argv)
    if "site" in args:
        run_time = args.run_time or datetime.now().replace(microsecond=0)
        try:
            site = (
                json.loads(args.site.read_text(encoding="utf-8")) if args.site else {}
            )
            args.settings = Settings.from_values(run_time, site | dict(args.set))
        except ValueError as fault:
            top.error(str(fault))
    return args


def _open_run_from_args(spark: SparkSession, args: Namespace) -> Run:
    folders = args.source, args.target, args.output
    return open_run(spark, *folders, args.settings, args.enforce_widths)


def _print_outcomes(outcomes: dict[str, Outcome]) -> None:
    for name, (kept, written, replaced, left_over) in outcomes.items():
        print(f"{name}: {kept} files kept, {replaced} replaced by {written}")
        for path in left_over:
            print(f"  no longer needed: {path}")


def _get_file_roots(args: Namespace) -> FileRoots:
    return FileRoots(args.attachments, args.patient_files, args.quarantine)


def _get_database(spark: SparkSession, side: str) -> Database:
    return Database.from_environment(spark, f"CHARTFERRY_{side.upper()}")
