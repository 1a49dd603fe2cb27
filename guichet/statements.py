"""Reference DuckDB SQL used to test the results of the named queries.

Each statement is a file in the ``sql`` folder of its query's package. It reads the tables of a
`Dataset` as views, and may reference the shared relations in ``guichet/sources/sql``.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

# In dependency order: each relation may reference those listed before it.
_SHARED_RELATIONS = (
    "decoded_messages",
    "log_objects",
    "new_tickets",
    "log_tickets",
    "archive_tickets",
    "group_positions",
)


def has_statement(query: Callable) -> bool:
    return _get_sql_path(query).is_file()


def load_query_sql(query: Callable) -> str:
    return inline_shared_relations(_get_sql_path(query).read_text(encoding="utf-8"))


def inline_shared_relations(statement: str) -> str:
    """Return the statement with the shared relations it depends on prepended as CTEs."""
    sql = f"SELECT * FROM (\n{statement})"
    ctes: list[str] = []
    for name in reversed(_SHARED_RELATIONS):
        if re.search(rf"\b{name}\b", "\n".join([sql, *ctes])):
            body = (
                files("guichet.sources")
                .joinpath(f"sql/{name}.sql")
                .read_text(encoding="utf-8")
            )
            ctes.insert(0, f"{name} AS (\n{body})")
    return f"WITH {', '.join(ctes)}\n{sql}" if ctes else sql


def _get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
