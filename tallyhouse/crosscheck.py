"""Reference SQL implementations of the queries, which the tests run on DuckDB.

Each package keeps them in its ``sql`` folder. They are written for clarity, not for scale, and
share no code with the Spark jobs. A ``${name}`` placeholder expands to that statement in parentheses.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def names() -> set[str]:
    """Return the names of all reference queries and shared subqueries."""
    return set(_SQL_FILES)


def statement(name: str) -> str:
    """Return the SQL for ``name`` with all includes expanded. It references snapshot tables by name."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{statement(match[1])}\n)", sql)
