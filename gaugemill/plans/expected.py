"""Load the reference SQL that defines each plan's expected result.

A file may start with ``-- uses: a, b`` to include shared queries from ``definitions/`` as CTEs.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_DEFINITIONS_DIR = _SQL_DIR / "definitions"
_USES_PATTERN = re.compile(r"\A-- uses: (.+)\n")


def expected_sql() -> dict[str, str]:
    """Map each plan name to a self-contained DuckDB query over the data directory's tables."""
    paths = sorted(
        path for path in _SQL_DIR.glob("*/*.sql") if path.parent != _DEFINITIONS_DIR
    )
    return {path.stem: _assemble_query(path) for path in paths}


def _load_definition(name: str) -> str:
    """Load a shared definition as a self-contained query."""
    return _assemble_query(_DEFINITIONS_DIR / f"{name}.sql")


def _assemble_query(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    header = _USES_PATTERN.match(sql)
    if not header:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{_load_definition(name)})" for name in header[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql[header.end() :]})\n"
