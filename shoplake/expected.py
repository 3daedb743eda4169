"""Reference SQL for cross-checking query results against a second engine.

Each package stores its statements as ``sql/<name>.sql``. They use DuckDB's dialect, refer to snapshot tables
by name, and favor clarity over scalability. A ``{{name}}`` placeholder inlines another file as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    return name in _files()


def load_expected_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding its placeholders into subqueries."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", template
    )
