"""Reference DuckDB SQL for the jobs' results, written against views named after the feeds.

The queries favour readability over performance and share no logic with the Spark plans, so they serve as
an independent test oracle. A ``$name`` placeholder expands to the common table expression in
``shared/name.sql``, falling back to the statement in ``name.sql``.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def has_equivalent_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_equivalent_sql(name: str) -> str:
    """Return the statement in ``<name>.sql`` with all placeholders recursively expanded."""
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: _expand_sql_include(match[1]),
        _read_sql_file(name),
    )


def _expand_sql_include(name: str) -> str:
    return load_equivalent_sql(
        f"shared/{name}" if has_equivalent_sql(f"shared/{name}") else name
    )


def _read_sql_file(name: str) -> str:
    return _SQL_FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
