"""Load the reference SQL definitions of the queries. The tests run them in DuckDB."""

import re
from pathlib import Path

_SQL_ROOT = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def sql_files() -> dict[str, Path]:
    """Return the SQL file paths keyed by query name."""
    return {path.stem: path for path in sorted(_SQL_ROOT.glob("*/*.sql"))}


def render_sql(name: str) -> str:
    """Return the named SQL statement, expanding each ``{{ other }}`` include into a subquery."""
    template = sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{render_sql(match[1])})", template)
