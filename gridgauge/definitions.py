"""Reference SQL definitions used to validate job results with DuckDB.

Each ``sql/NAME.sql`` next to a job defines its expected result as directly as possible, without
optimizing for scale. A definition can reference landed sources and other definitions by name, and
can call the single-argument macros in ``functions/macros.sql``.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).parent

_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_MACRO_PATTERN = re.compile(r"CREATE MACRO (\w+)\(cell\) AS\s+(.*?);\n", re.DOTALL)
# Arguments may contain one level of nested parentheses.
_MACRO_ARGUMENT_PATTERN = r"\(((?:[^()]|\([^()]*\))*)\)"


def build_definition_sql(name: str) -> str:
    """Build a self-contained query that computes the named result from the landed sources."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in _resolve_dependencies(name)
    )
    return _expand_macros(f"WITH {ctes}\nSELECT * FROM {name}", _load_macros())


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies in topological order, followed by ``name`` itself."""
    direct_deps = [
        table
        for table in _TABLE_PATTERN.findall(_load_statements()[name])
        if table in _load_statements()
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )


def _expand_macros(sql: str, macros: dict[str, str]) -> str:
    for name, body in macros.items():
        call_pattern = re.compile(rf"\b{name}{_MACRO_ARGUMENT_PATTERN}")
        sql = call_pattern.sub(
            lambda match, body=body: f"({body.replace('cell', match[1])})", sql
        )
    return sql


@cache
def _load_statements() -> dict[str, str]:
    return {path.stem: path.read_text("utf-8") for path in _PACKAGE.glob("*/sql/*.sql")}


@cache
def _load_macros() -> dict[str, str]:
    macros = {}
    for name, body in _MACRO_PATTERN.findall(
        (_PACKAGE / "functions/macros.sql").read_text("utf-8")
    ):
        macros[name] = _expand_macros(body, macros)
    return macros
