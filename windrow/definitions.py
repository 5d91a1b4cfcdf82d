"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition is stored in the ``sql`` folder next to the code it describes, and is written for
clarity rather than scale. Two header directives are supported: ``-- uses:`` lists other files to
include as common table expressions, and ``-- omits:`` lists result columns that SQL cannot
reproduce, such as processing times.
"""

import re
from dataclasses import dataclass
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED = "operators"


@dataclass(frozen=True)
class Definition:
    """A complete SQL statement over views named after the standard tables."""

    sql: str
    omits: tuple[str, ...]


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def _read_sql(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


def _parse_header(name: str, directive: str) -> list[str]:
    match = re.search(rf"^-- {directive}: (.+)$", _read_sql(name), re.MULTILINE)
    return match[1].split(", ") if match else []


def _resolve_dependencies(name: str) -> list[str]:
    deps = (
        dep
        for direct_dep in _parse_header(name, "uses")
        for dep in (*_resolve_dependencies(direct_dep), direct_dep)
    )
    return list(dict.fromkeys(deps))


def definition(name: str) -> Definition:
    """Build a query's SQL definition, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return Definition(
        f"WITH {ctes}\nSELECT * FROM {name}", tuple(_parse_header(name, "omits"))
    )


def load_definitions() -> dict[str, Definition]:
    """Return all available query definitions, keyed by query name."""
    return {
        name: definition(name)
        for name, path in _files().items()
        if path.parts[-3] != _SHARED
    }
