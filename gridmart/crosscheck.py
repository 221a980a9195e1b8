"""Reference SQL for validating query results on another engine.

Each statement is a DuckDB query over the input tables, stored in the `sql` directory next to the
code it validates. A `$name` placeholder expands to the statement with that name.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_file(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the named SQL statement with its dependencies inlined as subqueries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {ref: f"(\n{statement(ref)})" for ref in template.get_identifiers()}
    return template.substitute(subqueries)
