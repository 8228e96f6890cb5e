"""Classes for declaring table schemas."""

from dataclasses import dataclass

LINEAGE_PREFIX = "src_"


def parse_column_types(ddl: str) -> dict[str, str]:
    """Parse DDL like ``"id bigint, name string"`` into ``{"id": "bigint", "name": "string"}``."""
    return dict(column.split(" ") for column in ddl.split(", ") if column)


@dataclass(frozen=True)
class Table:
    """Schema of an exported table.

    ``stack`` names a file it may share with other tables, with ``table_name`` as the discriminator.
    """

    name: str
    ddl: str
    stack: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        return parse_column_types(self.ddl)

    @property
    def key(self) -> str:
        return next(iter(self.columns))


@dataclass(frozen=True)
class TargetTable(Table):
    """Schema of a target table. ``written`` declares columns that loads write but no job reads."""

    written: str = ""

    @property
    def all_columns(self) -> dict[str, str]:
        return self.columns | parse_column_types(self.written)

    @property
    def data_columns(self) -> list[str]:
        """The exported columns, excluding audit timestamps."""
        return [
            name for name in self.columns if name not in ("created_at", "updated_at")
        ]

    @property
    def lineage_columns(self) -> dict[str, str]:
        """The columns that record which source row a target row came from."""
        return {
            c: dtype
            for c, dtype in self.columns.items()
            if c.startswith(LINEAGE_PREFIX)
        }

    @property
    def lineage(self) -> str | None:
        """The primary lineage column, if any: populated in migrated rows, null in native rows."""
        return next(iter(self.lineage_columns), None)
