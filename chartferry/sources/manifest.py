"""CSV manifests that map stored files to target documents.

CSV is used so that staff can review and correct a manifest before anything is loaded or copied.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from chartferry.operators.columns import ensure_columns
from chartferry.schema.table import Table
from chartferry.sources.versions import Version, list_committed_versions, write_version

MANIFEST = Table(
    "manifest",
    "id bigint, attached_file_id bigint, filename string, hash string, tgt_patient_id bigint, "
    "document_date date, source_table string, file_extension string, target_file string",
)
OWNER_COLUMN = "src_patient_id"
_OWNERS_TABLE = Table("owners", f"id bigint, {OWNER_COLUMN} bigint, by_hand boolean")

# Standard CSV quoting preserves commas, quotes, backslashes, newlines and surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Build a CSV writer whose output spreadsheets and :func:`read_manifest` read losslessly."""
    return df.write.format("csv").options(quoteAll=True, **_CSV_OPTIONS)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest file or directory, failing on values that do not match the schema.

    Only empty fields are parsed as null, so a filename such as ``NA`` is preserved.
    """
    return _read(spark, path, MANIFEST.ddl, "FAILFAST")


def read_manifest_text(
    spark: SparkSession, path: str, *extra_columns: str
) -> DataFrame:
    """Read the manifest columns and any ``extra_columns`` as raw strings."""
    string_ddl = ", ".join(
        f"{name} string" for name in (*MANIFEST.columns, *extra_columns)
    )
    return _read(spark, path, string_ddl, "PERMISSIVE")


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or directory."""
    return spark.read.options(multiLine=True, **_CSV_OPTIONS).csv(path).columns


def _read(spark: SparkSession, path: str, ddl: str, mode: str) -> DataFrame:
    reader = spark.read.schema(ddl).options(
        multiLine=True, enforceSchema=False, **_CSV_OPTIONS
    )
    return reader.csv(path, mode=mode)


class ManifestStore:
    """A directory of named manifests. Each write adds a version and leaves earlier ones intact.

    Patient ids can be reassigned, so a manifest has a Parquet sidecar recording each row's owner:
    the source patient that its ``tgt_patient_id`` referred to at write time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str | None:
        """Return the path of the current manifest, or ``None`` if none has been written."""
        versions = list_committed_versions(self.spark, f"{self.folder}/{name}")
        return versions[-1].path if versions else None

    def current(self, name: str) -> Version:
        """Return the latest committed version of the manifest."""
        versions = list_committed_versions(self.spark, f"{self.folder}/{name}")
        if not versions:
            raise FileNotFoundError(
                f"No {name} manifest has been written to {self.folder}"
            )
        return versions[-1]

    def read(self, name: str) -> DataFrame:
        return read_manifest(self.spark, self.current(name).path)

    def read_with_owners(self, name: str) -> DataFrame:
        """Read the manifest with each row's owner, if known. ``by_hand`` flags manual matches."""
        label = self.current(name).label
        if not label:
            return ensure_columns(self.read(name), _OWNERS_TABLE.columns)
        owners = self.spark.read.schema(_OWNERS_TABLE.ddl).parquet(
            f"{self.folder}/owners/{label}"
        )
        return self.read(name).join(owners, "id", "left")

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new manifest version, with owners if present, and return its path."""
        label = uuid.uuid4().hex[:12] if OWNER_COLUMN in df.columns else ""
        if label:
            owners = ensure_columns(df, _OWNERS_TABLE.columns).select(
                *_OWNERS_TABLE.columns
            )
            owners.write.parquet(f"{self.folder}/owners/{label}")
        writer = build_csv_writer(df.select(*MANIFEST.columns))
        return write_version(
            self.spark, writer, f"{self.folder}/{name}", label=label
        ).path
