"""Map the declared column names used by jobs to a target's physical column names."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from chartferry.schema.table import LINEAGE_PREFIX
from chartferry.schema.target import TARGET_TABLES


@dataclass(frozen=True)
class TargetNames:
    """The target's physical column names, as used in exports, output tables and the database.

    ``columns`` maps a declared name, or ``table.name`` for a single table, to its physical name.
    Renaming lineage columns implies that another tool created them, so their absence is an error:
    every row that tool loaded would look native and be loaded again. ``untouched_tables`` lists
    the tables that tool never loaded.
    """

    columns: Mapping[str, str] = field(default_factory=dict)
    lineage_prefix: str = LINEAGE_PREFIX
    untouched_tables: tuple[str, ...] = ()

    def __post_init__(self):
        valid_keys = {
            key
            for table in TARGET_TABLES.values()
            for column in table.all_columns.keys() - {"id"}
            for key in (column, f"{table.name}.{column}")
        }
        if unknown := sorted(self.columns.keys() - valid_keys):
            raise ValueError(
                f"The target has no renamable column: {', '.join(unknown)}"
            )
        if unknown := sorted(set(self.untouched_tables) - TARGET_TABLES.keys()):
            raise ValueError(f"The target has no table: {', '.join(unknown)}")

    def own(self, table: str) -> dict[str, str]:
        """Map declared names to physical names for the renamed columns of ``table``."""
        names = {}
        for column in TARGET_TABLES[table].all_columns:
            stem = column.removeprefix(LINEAGE_PREFIX)
            default = column if stem == column else self.lineage_prefix + stem
            names[column] = self.columns.get(
                f"{table}.{column}", self.columns.get(column, default)
            )
        return {column: name for column, name in names.items() if name != column}

    def declared(self, table: str) -> dict[str, str]:
        """Map physical names to declared names; the inverse of :meth:`own`."""
        return {name: column for column, name in self.own(table).items()}

    def may_lack(self, table: str) -> dict[str, str]:
        """Return the lineage columns, with types, that a migration adds to ``table`` if missing."""
        table_def = TARGET_TABLES[table]
        renamed = () if table in self.untouched_tables else self.own(table)
        return {
            column: dtype
            for column, dtype in table_def.all_columns.items()
            if column.startswith(LINEAGE_PREFIX)
            and not (column in renamed and column in table_def.columns)
        }


DECLARED_NAMES = TargetNames()
