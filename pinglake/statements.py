"""Reference DuckDB SQL for each exact query, used by the tests to verify results.

Each statement is named after its query and stored in the `sql` folder next to the query's code.
It can reference another statement as a subquery with `${name}`.
"""

import re
from pathlib import Path


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load a statement, inlining `${name}` references so that it reads only the input tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
