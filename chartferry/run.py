"""The run context shared by every job: source, target and settings."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from chartferry.schema.source import SOURCE_TABLES
from chartferry.schema.target import TARGET_TABLES
from chartferry.scratch import new_folder
from chartferry.settings import DRY_RUN_SETTINGS, Settings
from chartferry.sources.export import Export, TableProvider
from chartferry.sources.target import Target


@dataclass(frozen=True)
class Run:
    """Context for a migration run. Jobs read from ``source`` and write to ``target``."""

    source: TableProvider
    target: Target
    settings: Settings

    def __post_init__(self):
        if self.target.names != self.settings.target_names:
            raise ValueError(
                "The target must be opened with the column names of the settings."
            )

    @property
    def spark(self) -> SparkSession:
        return self.target.spark


def open_run(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    output_dir: str,
    settings: Settings,
    enforce_widths: bool = False,
) -> Run:
    """Validate the schemas of the source and target exports and create a run from them."""
    source_export = Export(spark, source_dir)
    target_export = Export(spark, target_dir)
    source_export.verify(SOURCE_TABLES)
    target_export.verify(TARGET_TABLES, settings.target_names)
    target_names = settings.target_names
    rows_per_file = settings.rows_per_file
    target = Target(
        spark, target_export, output_dir, enforce_widths, target_names, rows_per_file
    )
    return Run(source_export, target, settings)


def open_dry_run(
    spark: SparkSession, export_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> Run:
    """Create a run that reads an export of both databases and writes to a new scratch directory."""
    export = Export(spark, export_dir)
    output_dir = new_folder(spark, "target")
    return Run(
        export,
        Target(spark, export, output_dir, rows_per_file=settings.rows_per_file),
        settings,
    )
