"""Reference implementations of the jobs in DuckDB SQL, used to verify results independently.

Each statement is stored in the ``sql`` folder next to its job and is written for clarity on small
data, without the job's optimisations for scale. A statement may select from another by name, and
may call a parsing macro from ``functions/sql`` on a column, as in ``read_date(fecha_visita)``. To
run another statement against tables that it has redefined, it inlines that one as ``($name)``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_MACRO_FILES = {path.stem: path for path in _PACKAGE_DIR.glob("functions/sql/*.sql")}
_STATEMENT_FILES = {
    path.stem: path
    for path in _PACKAGE_DIR.glob("*/sql/*.sql")
    if path.stem not in _MACRO_FILES
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACRO_FILES)})\(([\w.]+)\)")
_SUBQUERY_PATTERN = re.compile(r"\(\$(\w+)\)")
_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _read_sql(path: Path) -> str:
    return path.read_text(encoding="utf-8").strip()


def _expand_macro(call: re.Match) -> str:
    return _read_sql(_MACRO_FILES[call[1]]).replace("$cell", call[2])


def _collect_dependencies(name: str, statements: dict[str, str]) -> None:
    """Add a statement and its dependencies to ``statements`` in topological order."""
    sql = _MACRO_CALL_PATTERN.sub(_expand_macro, _read_sql(_STATEMENT_FILES[name]))
    for table_name in _TABLE_REF_PATTERN.findall(sql):
        if table_name in _STATEMENT_FILES and table_name not in statements:
            _collect_dependencies(table_name, statements)
    statements[name] = _SUBQUERY_PATTERN.sub(
        lambda match: f"({build_statement(match[1])})", sql
    )


def has_statement(name: str) -> bool:
    """Return whether the named job has a SQL reference implementation."""
    return name in _STATEMENT_FILES


def build_statement(name: str) -> str:
    """Build a self-contained query for a job's result, over views named after the raw tables."""
    statements: dict[str, str] = {}
    _collect_dependencies(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)"
        for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
