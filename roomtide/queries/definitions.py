"""Reference DuckDB SQL definitions that the tests compare query results against.

``sql/<query>.sql`` defines a query over views named after the input tables. A ``{name}``
placeholder expands to the subquery in ``sql/shared/<name>.sql``, falling back to the query
with that name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def load_sql_definitions() -> dict[str, str]:
    """Return the expanded statement of each query expressible in SQL, keyed by query name."""
    return {
        path.stem: _expand_sql_template(path) for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def load_shared_subquery(name: str) -> str:
    """Load a shared subquery. Some define only the exactly specified columns of a result."""
    shared_path = _SQL_DIR / "shared" / f"{name}.sql"
    return _expand_sql_template(
        shared_path if shared_path.exists() else _SQL_DIR / shared_path.name
    )


def _expand_sql_template(path: Path) -> str:
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{(\w+)\}", lambda match: f"(\n{load_shared_subquery(match[1])})", template
    )
