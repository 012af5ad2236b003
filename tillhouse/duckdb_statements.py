"""The DuckDB statements against which the tests check the queries.

Each lies in the ``sql`` folder of the package whose query it restates, in a file named for what it
computes. A statement reads the input tables, and other statements, by name. ``<name>`` pastes another
statement in at that place, where it reads any input table that the surrounding statement has redefined.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """The text of every statement by its name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def inline_dependencies(sql: str) -> str:
    """``sql`` with the statements that it reads put in front, so that it only needs the input tables."""
    parts = ",\n".join(
        f"{name} AS MATERIALIZED (\n{statements()[name]})"
        for name in _resolve_dependencies(sql)
    )
    whole = f"WITH {parts}\nSELECT * FROM (\n{sql})" if parts else sql
    return re.sub(
        r"FROM <(\w+)>",
        lambda pasted: f"FROM ({standalone_statement(pasted[1])})",
        whole,
    )


def standalone_statement(name: str) -> str:
    """The standalone form of the named statement."""
    return inline_dependencies(statements()[name])


def _resolve_dependencies(sql: str) -> list[str]:
    """The statements that ``sql`` reads, directly or not, each after those that it reads itself."""
    direct = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)
        if name in statements()
    ]
    return list(
        dict.fromkeys(
            found
            for name in direct
            for found in (*_resolve_dependencies(statements()[name]), name)
        )
    )
