"""Reference SQL queries for cross-checking job output with a second engine.

Queries live in each package's ``sql`` folder, use DuckDB's dialect and read an export's tables.
A query can include another as a subquery with a ``{{name}}`` placeholder.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_expected_sql(name: str) -> str:
    """Load the reference query ``name`` with all subquery placeholders expanded."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return expand_subqueries(path.read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace every ``{{name}}`` in ``sql`` with the named query, in parentheses."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )
