"""Reference definitions of the queries in plain DuckDB SQL.

Each ``sql/<name>.sql`` in a package is a naive implementation of one result, using all-pairs joins
and whole-table windows. They serve as documentation and for testing on small data, and are not
meant to run at scale. A definition may reference input tables and other definitions by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from ipanchor.settings import DEFAULTS, NEWER_WINDOW, Settings

# Files with this suffix hold an expression that definitions include with a $name placeholder.
_EXPRESSION_SUFFIX = ".expression.sql"
# Selecting from newer_<name> evaluates <name> over the newer window of arrival hours.
_NEWER_PREFIX = "newer_"


def names() -> set[str]:
    """Return the names of all definitions."""
    return {
        filename.removesuffix(".sql")
        for filename in _files()
        if not filename.endswith(_EXPRESSION_SUFFIX)
    }


def statement(name: str, settings: Settings = DEFAULTS) -> str:
    """Build one SQL statement for ``name`` using ``settings``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _add_step(name, {**vars(settings), "countries": list(settings.countries)}, ctes)
    body = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {body}\nSELECT * FROM {name}"


def _add_step(name: str, params: dict[str, object], ctes: dict[str, str]) -> None:
    if name.startswith(_NEWER_PREFIX):
        ctes[name] = statement(name.removeprefix(_NEWER_PREFIX), NEWER_WINDOW)
        return
    sql = _expand_placeholders(_files()[f"{name}.sql"], params)
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if source.removeprefix(_NEWER_PREFIX) in names() and source not in ctes:
            _add_step(source, params, ctes)
    ctes[name] = sql


def _expand_placeholders(sql: str, params: dict[str, object]) -> str:
    def resolve_placeholder(placeholder: re.Match) -> str:
        name = placeholder[1]
        if name in params:
            return str(params[name])
        return (
            f"(\n{_expand_placeholders(_files()[name + _EXPRESSION_SUFFIX], params)}\n)"
        )

    return re.sub(r"\$(\w+)", resolve_placeholder, sql)


@cache
def _files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.name: path.read_text(encoding="utf-8").strip() for path in paths}
