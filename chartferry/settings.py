"""Per-practice and per-run configuration."""

from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import date, datetime

from chartferry.documents.kinds import KINDS, LETTER, SCAN_EXTENSIONS, DocumentKind
from chartferry.functions.dates import BOOKED, CANCELLED, DONE
from chartferry.functions.files import DOCUMENT_EXTENSIONS
from chartferry.schema.names import TargetNames
from chartferry.schema.table import LINEAGE_PREFIX
from chartferry.sources.layout import ROWS_PER_FILE


@dataclass(frozen=True)
class Settings:
    """The run timestamp, site-specific rules, and the IDs and names the target system expects.

    The timestamp is captured once and passed in, so all rows in a run share the same audit
    timestamp and a restart produces identical rows.
    """

    run_time: datetime
    user_id: int = 1
    doctor_id: int = 1
    patient_type_id: int = 1
    service_location_id: int = 5
    service_hospital_id: int = 5
    hospital_type_id: int = 4
    default_title_id: int = 1
    default_contact_type_id: int = 1
    description_minutes: int = 15
    surgery_type_id: int = 193
    # Contact types with one primary contact each: family doctor, referrer and solicitor.
    primary_contact_types: tuple[int, ...] = (3, 11, 4)

    # Recomputing statuses marks upcoming appointments booked and past ones done, unless cancelled.
    booked_status: int = BOOKED
    done_status: int = DONE
    cancelled_status: int = CANCELLED

    # Extensions preserved on image attachments, and extensions that classify a file as a scan.
    trusted_extensions: tuple[str, ...] = DOCUMENT_EXTENSIONS
    scan_extensions: tuple[str, ...] = SCAN_EXTENSIONS
    # Overrides for the constant values that ``documents/kinds.py`` sets on inserted documents.
    letter_values: Mapping[str, int | str] = field(default_factory=dict)
    scan_values: Mapping[str, int | str] = field(default_factory=dict)

    # Maximum rows per file in a stored table, and the number of micro-batches between compactions.
    rows_per_file: int = ROWS_PER_FILE
    batches_per_compaction: int = 500

    # See :class:`TargetNames`.
    column_names: Mapping[str, str] = field(default_factory=dict)
    lineage_prefix: str = LINEAGE_PREFIX
    untouched_tables: tuple[str, ...] = ()
    target_names: TargetNames = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        names = TargetNames(
            self.column_names, self.lineage_prefix, self.untouched_tables
        )
        object.__setattr__(self, "target_names", names)
        if min(self.rows_per_file, self.batches_per_compaction) < 1:
            raise ValueError(
                "rows_per_file and batches_per_compaction must be at least 1"
            )
        for kind in KINDS:
            if unknown := sorted(
                self.document_values(kind).keys() - kind.constants.keys()
            ):
                raise ValueError(
                    f"A {kind.name} has no fixed value for: {', '.join(unknown)}"
                )

    @classmethod
    def from_values(
        cls, run_time: datetime, values: Mapping[str, object]
    ) -> "Settings":
        """Build settings from parsed JSON values, rejecting unknown names and incorrect types."""
        default_settings = cls(run_time)
        defaults = {
            f.name: getattr(default_settings, f.name) for f in fields(cls)[1:] if f.init
        }
        overrides = {
            name: tuple(v) if isinstance(v, list) else v for name, v in values.items()
        }
        for name, value in overrides.items():
            if name not in defaults:
                raise ValueError(
                    f"Unknown setting {name}: choose from {', '.join(defaults)}"
                )
            if type(value) is not type(defaults[name]):
                raise ValueError(
                    f"The setting {name} needs a value like {defaults[name]!r}"
                )
        return cls(run_time, **overrides)

    @property
    def today(self) -> date:
        return self.run_time.date()

    @property
    def users(self) -> dict[str, int]:
        """Values for the audit columns that record who created and updated a row."""
        return {"created_user_id": self.user_id, "updated_user_id": self.user_id}

    def document_values(self, kind: DocumentKind) -> dict[str, int | str]:
        """Return the constant column values for an inserted letter or scan, including overrides."""
        return {
            **kind.constants,
            **(self.letter_values if kind is LETTER else self.scan_values),
        }


# Dry runs use a fixed timestamp so their outputs can be compared row by row.
DRY_RUN_SETTINGS = Settings(run_time=datetime(2024, 1, 15, 12))
